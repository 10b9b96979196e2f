"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import broadcast_if_small, kept


def _chance(*columns: str) -> Column:
    """A number from 0 to 1 that depends on the columns alone, so that every run draws the same rows."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("sample"), *columns), 11) / float(1 << 53)


def _drawn(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """Rows whose ``_chance`` is below their label's share; only counts of labels are moved."""
    counts = kept(rows.groupBy(F.col(label).alias("_label")).agg(F.count("*").alias("_count")))
    shares = counts.select("_label", (F.lit(float(per_label)) / F.col("_count")).alias("_share"))
    return rows.join(broadcast_if_small(shares), F.col(label) == F.col("_label")).where("_chance < _share")


def labelled_sample(docs: DataFrame, label: str, per_label: int, text: str = "text") -> DataFrame:
    """About ``per_label`` rows of each non-null label, or all where there are fewer.

    A hash of all columns decides, so the same rows are drawn on every run and at any partitioning; rows that
    are equal in all columns are drawn together.  Null texts are left out.
    """
    rows = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    return _drawn(rows.withColumn("_chance", _chance(*docs.columns)), label, per_label).select(*docs.columns)


def sample_by_id(docs: DataFrame, labels: DataFrame, label: str, per_label: int, doc_id: str = "doc_id") -> DataFrame:
    """About ``per_label`` documents of each non-null label, with labels from a table of their own.

    Only ids meet the labels; the few that are drawn are sent to the documents, so texts stay where they are.
    Documents without an id or label are left out.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("_id"), F.col(label).alias(label), _chance(doc_id).alias("_chance"))
    here = docs.select(F.col(doc_id).alias("_id")).join(known, "_id")
    drawn = kept(_drawn(here, label, per_label).select("_id", label).distinct())
    return docs.join(broadcast_if_small(drawn), F.col(doc_id) == F.col("_id")).select(*docs.columns, label)
