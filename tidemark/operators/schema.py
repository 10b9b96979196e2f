"""Schema-level operators: choosing feature columns and aligning a frame to a fitted column list."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def select_features(
    df: DataFrame, prefixes: Iterable[str] | None = None, exclude: Iterable[str] = (), numeric_only: bool = True
) -> list[str]:
    """Feature column names by name prefix, exclusion list and numeric type, in table order."""
    skip = set(exclude)
    pre = tuple(prefixes) if prefixes is not None else None
    out = []
    for f in df.schema.fields:
        if f.name in skip:
            continue
        if pre is not None and not f.name.startswith(pre):
            continue
        if numeric_only and not isinstance(f.dataType, NUMERIC):
            continue
        out.append(f.name)
    return out


def align_columns(df: DataFrame, keys: Sequence[str], columns: Sequence[str], fill: float | None = 0.0) -> DataFrame:
    """Keys plus exactly ``columns`` in that order: absent ones are added as ``fill``, extras dropped."""
    present = set(df.columns)
    cols = [F.col(c) if c in present else F.lit(fill).cast("double").alias(c) for c in columns]
    return df.select(*keys, *cols)
