"""Backtest requests: validation against the candle table and per-request candle histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.candles import CANDLE_COLUMNS

REQUEST_KEY = ["market", "start_date", "end_date", "model_kind", "test_days", "annualization", "seed"]
MODEL_KINDS = ("cls", "reg")
WARMUP_ROWS = 60


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _strict_date(c: str):
    text = F.col(c)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def _typed(requests: DataFrame) -> DataFrame:
    return requests.withColumn("_start", _strict_date("start_date")).withColumn("_end", _strict_date("end_date")).withColumn(
        "_range_ok", F.coalesce(F.col("_start") <= F.col("_end"), F.lit(False))
    )


def validate_requests(requests: DataFrame, candles: DataFrame) -> DataFrame:
    """One row per run_id: status ('ok' or the first failing reason), n_rows and duplicate_of.

    Reasons in order: bad_range, bad_model, unknown_market, too_short (n_rows - 1 < test_days + 60).
    n_rows counts the market's candles inside the (valid) date range.
    """
    req = _typed(requests)
    markets = candles.select("market").distinct().withColumn("_known", F.lit(True))
    in_range = (
        req.filter("_range_ok")
        .select("run_id", "market", "_start", "_end")
        .join(candles.select("market", "date_kst"), "market")
        .filter(F.col("date_kst").between(F.col("_start"), F.col("_end")))
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    )
    first = Window.partitionBy(*REQUEST_KEY).orderBy("submitted_at", "run_id")
    out = req.join(markets, "market", "left").join(in_range, "run_id", "left")
    out = out.withColumn("n_rows", F.coalesce("n_rows", F.lit(0).cast("long")))
    out = out.withColumn("_first", F.first("run_id").over(first))
    status = (
        F.when(~F.col("_range_ok"), "bad_range")
        .when(~F.col("model_kind").isin(*MODEL_KINDS), "bad_model")
        .when(F.col("_known").isNull(), "unknown_market")
        .when(F.col("n_rows") - 1 < F.col("test_days") + WARMUP_ROWS, "too_short")
        .otherwise("ok")
    )
    return out.select(
        "run_id",
        status.alias("status"),
        "n_rows",
        F.when(F.col("_first") != F.col("run_id"), F.col("_first")).alias("duplicate_of"),
    )


def request_candles(requests: DataFrame, candles: DataFrame, validation: DataFrame, statuses=("ok", "too_short")) -> DataFrame:
    """Each runnable request's candles inside its range, renumbered from 0 per run_id."""
    runnable = validation.filter(F.col("status").isin(*statuses)).select("run_id")
    req = _typed(requests).join(runnable, "run_id").select("run_id", "market", "_start", "_end")
    rows = req.join(candles, "market").filter(F.col("date_kst").between(F.col("_start"), F.col("_end")))
    w = Window.partitionBy("run_id").orderBy("date_kst")
    rows = rows.withColumn("date_id", (F.row_number().over(w) - 1).cast("long"))
    return rows.select("run_id", *CANDLE_COLUMNS)
