"""Sinks for job results: CSV ledgers per series, JSON metric records, Parquet submissions and
partitioned tables.  All write through Spark's writers, so the output is split across executors
and the folder layout (``key=value`` sub-folders) names each series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_csv_by(df: DataFrame, path: str, keys: Sequence[str], order: Sequence[str] = ()) -> None:
    """One CSV folder per value of ``keys`` (e.g. per market and model), rows sorted within files."""
    out = df.repartition(*keys)
    if order:
        out = out.sortWithinPartitions(*keys, *order)
    out.write.mode("overwrite").partitionBy(*keys).option("header", True).csv(path)


def write_json_records(df: DataFrame, path: str) -> None:
    """JSON lines, one record per row, with NULL fields written as null rather than dropped."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_parquet_by(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """A Parquet table partitioned by ``keys`` (for example the candle table by market)."""
    df.repartition(*keys).write.mode("overwrite").partitionBy(*keys).parquet(path)


def write_submission(df: DataFrame, path: str, keys: Sequence[str] = ("series", "date_id"), value: str = "allocation") -> None:
    """The (keys, allocation) submission table as Parquet."""
    df.select(*keys, value).write.mode("overwrite").parquet(path)
