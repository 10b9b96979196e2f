"""Engineered factor features for rows as they arrive, also late or twice.

Each series keeps its latest rows and, for the row before them, its exponential means.  A batch's new rows
are put in their places and every feature from the earliest new row on is computed again, so a row that
arrives late corrects the rows after it.  A row that is older than what is kept arrives too late and is left
out, as is one that has been there before.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.models import pooled
from tidemark.plans.factor_features import BASES, FACTOR_LAGS, FACTOR_SPANS, FACTOR_WINDOWS, FEATURE_COLUMNS, pair_columns
from tidemark.plans.factor_features import PAIR_COLUMNS
from tidemark.plans.factor_models import direction_allocation
from tidemark.session import ship_package
from tidemark.sources.factors import FACTOR_COLUMNS, PANEL_SCHEMA, SCORING_SCHEMA, typed_columns
from tidemark.streaming.fs import batch_path

#: Rows kept per series; a row may arrive late by all but the longest window of them.
KEPT = 80
WARM_UP = max(*FACTOR_WINDOWS, *FACTOR_LAGS)
MEANS = [(base, span) for base in BASES for span in FACTOR_SPANS]
STATE = T.StructType().add("numbers", T.BinaryType())
WINDOWED = [n for n in FEATURE_COLUMNS if n not in FACTOR_COLUMNS and n not in PAIR_COLUMNS]
ROWS = T.StructType([T.StructField("series", T.StringType()), T.StructField("date_id", T.LongType()), *(T.StructField(c, T.DoubleType()) for c in [*FACTOR_COLUMNS, *WINDOWED]), T.StructField("first", T.BooleanType())])


def exponential_means(values: np.ndarray, spans: np.ndarray, mean: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponential means (rows, columns) that go on from ``mean``, and the rows since each column's last value.

    NaN stands for no value: the mean then stays as it is, and counts less once a value comes.
    """
    rate = 2 / (spans + 1)
    means, gaps = np.empty_like(values), np.empty_like(values)
    for i, value in enumerate(values):
        old = (1 - rate) ** (gap + 1)
        known = ~np.isnan(value)
        mixed = np.where(np.isnan(mean), value, (old * mean + rate * value) / (old + rate))
        mean, gap = np.where(known, mixed, mean), np.where(known, 0, gap + 1)
        means[i], gaps[i] = mean, gap
    return means, gaps


class Series:
    """The latest rows of a series and what came before them."""

    def __init__(self, state: GroupState) -> None:
        self.dates, self.values, self.fed = np.empty(0, dtype=np.int64), np.empty((0, len(FACTOR_COLUMNS))), np.empty(0, dtype=bool)
        self.mean, self.gap, self.cut = np.full(len(MEANS), np.nan), np.zeros(len(MEANS)), False
        if state.exists:
            with np.load(io.BytesIO(state.get[0])) as held:
                self.dates, self.values, self.fed, self.mean, self.gap, self.cut = (held[n] for n in ("dates", "values", "fed", "mean", "gap", "cut"))

    def add(self, new: pd.DataFrame) -> pd.DataFrame:
        """Features of the new feed rows and of those after the earliest new row."""
        new = new.drop_duplicates("date_id")
        earliest = self.dates[WARM_UP] if self.cut else -np.inf
        new = new[~new["date_id"].isin(self.dates) & (new["date_id"] >= earliest)]
        if not len(new):
            return new.assign(first=False)
        dates = np.r_[self.dates, new["date_id"].to_numpy()]
        order = np.argsort(dates)
        fresh = (np.arange(len(dates)) >= len(self.dates))[order]
        self.dates = dates[order]
        self.values = np.r_[self.values, new[FACTOR_COLUMNS].to_numpy(dtype=np.float64)][order]
        self.fed = np.r_[self.fed, new["fed"].to_numpy(dtype=bool)][order]

        rows = pd.DataFrame(self.values, columns=FACTOR_COLUMNS)
        made = {"day_of_cycle": (self.dates % 5).astype(np.float64)}
        for base in BASES:
            made |= {f"{base}_lag_{k}": rows[base].shift(k) for k in FACTOR_LAGS}
            for n in FACTOR_WINDOWS:
                window = rows[base].rolling(n, min_periods=1)
                made |= {f"{base}_roll_mean_{n}": window.mean(), f"{base}_roll_std_{n}": window.std()}
        inputs = rows[[base for base, _ in MEANS]].to_numpy()
        means, gaps = exponential_means(inputs, np.array([span for _, span in MEANS]), self.mean, self.gap)
        made |= {f"{base}_ema_{span}": means[:, i] for i, (base, span) in enumerate(MEANS)}
        rows = rows.assign(**made, date_id=self.dates, first=fresh)[(self.dates >= self.dates[fresh][0]) & self.fed]

        leave = len(self.dates) - KEPT
        if leave > 0:
            self.mean, self.gap, self.cut = means[leave - 1], gaps[leave - 1], True
            self.dates, self.values, self.fed = self.dates[leave:], self.values[leave:], self.fed[leave:]
        return rows

    def save(self, state: GroupState) -> None:
        held = io.BytesIO()
        np.savez(held, dates=self.dates, values=self.values, fed=self.fed, mean=self.mean, gap=self.gap, cut=self.cut)
        state.update((held.getvalue(),))


def _updated(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    series = Series(state)
    new = pd.concat(list(batches)).sort_values(["fed", "arrived_at"], kind="stable")
    rows = series.add(new)
    series.save(state)
    if len(rows):
        yield rows.assign(series=key[0]).reindex(columns=ROWS.names)


def feature_stream(spark: SparkSession, panel: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Features of the feed's rows as a stream; the panel's rows come first and are their history.

    A row comes again, with ``first`` false, when one that belongs before it has arrived late.
    """
    ship_package(spark)
    parts = []
    for path, schema, fed in ((panel, PANEL_SCHEMA, False), (feed, SCORING_SCHEMA, True)):
        reader = spark.readStream.schema(schema)
        if fed and max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        rows = reader.parquet(path)
        arrived = F.col("arrived_at") if fed else F.lit(None).cast("timestamp").alias("arrived_at")
        parts.append(rows.select("series", "date_id", *typed_columns(rows, []), F.lit(fed).alias("fed"), arrived))
    rows = parts[0].unionByName(parts[1]).groupBy("series").applyInPandasWithState(_updated, ROWS, STATE, "update", GroupStateTimeout.NoTimeout)
    finite = [F.when(~F.isnan(c), F.col(c)).alias(c) for c in [*FACTOR_COLUMNS, *WINDOWED]]
    return rows.select("series", "date_id", *finite, "first").select("*", *pair_columns())


def _started(stream: DataFrame, write, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def start_feature_stream(
    spark: SparkSession, panel: str, feed: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Write each batch's features to a folder of its own; a batch that is repeated writes the same folder."""

    def write(batch: DataFrame, number: int) -> None:
        batch.drop("first").write.mode("overwrite").parquet(batch_path(out_dir, number))

    return _started(feature_stream(spark, panel, feed, max_files_per_trigger), write, checkpoint, available_now)


def read_features(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest features of every row that has arrived."""
    latest = Window.partitionBy("series", "date_id").orderBy(F.desc("batch"))
    rows = spark.read.parquet(out_dir).withColumn("_place", F.row_number().over(latest))
    return rows.where("_place = 1").select("series", "date_id", *FEATURE_COLUMNS)


def start_model_stream(
    spark: SparkSession, model_path: str, panel: str, feed: str, out_dir: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Score each row once, when it arrives, with a saved direction classifier: ``p_up`` and ``allocation``."""
    model = PipelineModel.load(model_path)

    def write(batch: DataFrame, number: int) -> None:
        scored = pooled.score(model, batch.where("first")).withColumn("p_up", F.coalesce("score", F.lit(0.5)))
        rows = scored.select("series", "date_id", "p_up", direction_allocation("p_up").alias("allocation"))
        rows.write.mode("overwrite").parquet(batch_path(out_dir, number))

    return _started(feature_stream(spark, panel, feed, max_files_per_trigger), write, checkpoint, available_now)
