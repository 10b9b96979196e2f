"""Small per-group statistics used around model fitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def class_weights(rows: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Per group and class present: n and weight = n_larger / n (1 for the larger class)."""
    counts = rows.groupBy(*keys, label).agg(F.count(F.lit(1)).cast("long").alias("n"))
    largest = F.max("n").over(Window.partitionBy(*keys))
    return counts.select(*keys, F.col(label).cast("int").alias(label), "n", (largest / F.col("n")).alias("weight"))
