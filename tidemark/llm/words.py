"""What the text operators share: the word pattern, and tables kept for reuse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter alone."""
    return F.translate(text, UPPER, LOWER)


def kept(df: DataFrame) -> DataFrame:
    """Compute a narrow table once and keep it in the shared checkpoint folder.

    Later plans read it from there, also after executors are lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Mark a stored table of a few numbers a row for broadcasting, if it has at most so many rows.

    Beyond that the table is returned as it is, and joins with it shuffle.
    """
    return F.broadcast(df) if df.count() <= most_rows else df
