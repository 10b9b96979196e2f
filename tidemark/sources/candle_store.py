"""A stored daily candle table that small batches keep current.

Markets are spread over buckets.  A batch writes the rows it brings as a delta to the buckets of its
markets and touches no other.  Once a bucket has more than ``MOST_DELTAS`` deltas, the next batch for it
merges them into a whole bucket.  Readers merge what is left, with the ordering of batch ingest: the latest
fetch of a day counts, whatever order batches came in.

    <folder>/delta/batch=<id>/bucket=<k>    rows of one batch
    <folder>/whole/batch=<id>/bucket=<k>    a bucket with all rows up to that batch

A batch that is replayed after a failure writes its delta again and changes nothing.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.candles import CANDLE_COLUMNS, PRICE_COLUMNS, number_days
from tidemark.streaming.fs import batch_path, committed_batches, remove_path, subfolders

#: Fixed for the life of a table.  A bucket holds the days of its markets, however often they are fetched.
BUCKETS = 64
MOST_DELTAS = 8

STORED = T.StructType(
    [
        T.StructField("market", T.StringType()),
        T.StructField("date_kst", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("neg_position", T.IntegerType()),
        *(T.StructField(c, T.DoubleType()) for c in PRICE_COLUMNS),
    ]
)


def bucket_of(market: Column) -> Column:
    return F.pmod(F.xxhash64(market), F.lit(BUCKETS)).cast("int")


def latest_rows(rows: DataFrame) -> DataFrame:
    """The latest fetch of every market and day among stored rows."""
    pick = F.max(F.struct(*STORED.names[2:])).alias("latest")
    return rows.groupBy("market", "date_kst").agg(pick).select("market", "date_kst", "latest.*")


class CandleStore:
    """The candle table in ``folder``; one writer at a time, any number of readers."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._delta, self._whole = spark, f"{folder}/delta", f"{folder}/whole"
        self._written: set[str] = set()  # batch folders of this writer; it removes no others
        self._unread: set[str] = set()

    def _live(self) -> dict[int, list[str]]:
        """The folders that make up each bucket: its last whole version, if any, and later deltas."""
        parts: dict[int, list[str]] = {}
        since: dict[int, int] = {}
        for root in (self._whole, self._delta):
            for batch in committed_batches(self._spark, root):
                for name in subfolders(self._spark, batch_path(root, batch), "bucket="):
                    bucket, path = int(name.removeprefix("bucket=")), f"{batch_path(root, batch)}/{name}"
                    if root == self._whole:
                        parts[bucket], since[bucket] = [path], batch
                    elif batch > since.get(bucket, -1):
                        parts.setdefault(bucket, []).append(path)
        return parts

    def _rows(self, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(STORED).parquet(*paths) if paths else self._spark.createDataFrame([], STORED)

    def _write(self, rows: DataFrame, path: str) -> None:
        bucketed = latest_rows(rows).withColumn("bucket", bucket_of(F.col("market"))).repartition("bucket")
        bucketed.write.partitionBy("bucket").mode("overwrite").parquet(path)
        self._written.add(path)

    def add(self, rows: DataFrame, batch: int) -> None:
        """Merge rows with the columns of ``STORED`` into the table, as batch number ``batch``."""
        delta, whole = batch_path(self._delta, batch), batch_path(self._whole, batch)
        self._write(rows, delta)
        live = self._live()
        touched = {int(name.removeprefix("bucket=")) for name in subfolders(self._spark, delta, "bucket=")}
        full = [k for k in touched if len(live.get(k, ())) > MOST_DELTAS]
        # a whole version that this batch has completed before is never written again: its sources may be gone
        if full and batch not in committed_batches(self._spark, self._whole):
            self._write(self._rows([path for k in full for path in live[k]]), whole)
            live = self._live()
        # what no bucket needs any more goes one batch later, when running readers have moved on
        for path in self._unread:
            remove_path(self._spark, path)
        self._written -= self._unread
        needed = {path.rpartition("/")[0] for paths in live.values() for path in paths}
        self._unread = self._written - needed - {delta, whole}

    def read(self, markets: Collection[str] | None = None) -> DataFrame:
        """The daily candles like batch ingest returns them; of some markets only, their buckets alone are read."""
        live = self._live()
        if markets is not None:
            named = self._spark.createDataFrame([(m,) for m in markets], "market string")
            wanted = {r.bucket for r in named.select(bucket_of(F.col("market")).alias("bucket")).collect()}
            live = {k: paths for k, paths in live.items() if k in wanted}
        rows = self._rows([path for paths in live.values() for path in paths])
        if markets is not None:
            rows = rows.where(F.col("market").isin(list(markets)))
        return number_days(latest_rows(rows)).select(*CANDLE_COLUMNS)
