"""Keep the daily candle table current from a stream of landed candle rows.

Each micro-batch is validated like batch ingest.  Its valid objects go to a :class:`CandleStore`, which
rewrites only the buckets of the markets that the batch brings; late rows apply whatever their delay, and
exact repeats and replayed batches change nothing.  Rejected rows go to ``quarantine/batch=<id>``.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources.candle_store import CandleStore
from tidemark.sources.candles import PRICE_COLUMNS, QUARANTINE_COLUMNS, classify
from tidemark.streaming.fs import batch_path

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("market_req", T.StringType()),
        T.StructField("requested_to", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]
)


def merge_batch(store: CandleStore, batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Merge one micro-batch of landed rows into the stored candle table and quarantine."""
    keep = ["reason", "market", "date_kst", "fetched_at", "page_id", "position", "market_req", "http_status", *PRICE_COLUMNS]
    payload = F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")  # only quarantine keeps it
    classified = classify(batch).select(*keep, payload).persist(StorageLevel.MEMORY_AND_DISK)  # both writes read it
    try:
        valid = classified.filter(F.col("reason").isNull()).select(
            "market", "date_kst", "fetched_at", "page_id", (-F.col("position")).alias("neg_position"), *PRICE_COLUMNS
        )
        store.add(valid, batch_id)
        rejected = classified.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
        rejected.write.mode("overwrite").parquet(batch_path(f"{table_dir}/quarantine", batch_id))
    finally:
        classified.unpersist()


def start_candle_upsert(
    spark: SparkSession, source: str, table_dir: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start the upsert stream over landed Parquet files at ``source``.

    A table and its checkpoint belong together: with a new checkpoint, begin a new table.
    """
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    store = CandleStore(spark, table_dir)
    writer = stream.writeStream.foreachBatch(lambda df, bid: merge_batch(store, df, bid, table_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_candle_table(spark: SparkSession, table_dir: str, markets: Collection[str] | None = None) -> DataFrame:
    """The current candle table, or that of some markets."""
    return CandleStore(spark, table_dir).read(markets)


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rejected rows of all committed batches, each (page_id, position) once."""
    return spark.read.parquet(f"{table_dir}/quarantine").select(*QUARANTINE_COLUMNS).dropDuplicates(["page_id", "position"])
