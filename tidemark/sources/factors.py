"""The daily factor panel and the scoring feed.

The panel has one row per series and trading day (``date_id``), numeric factors in families
M (market), E (economic), I (interest), P (price), S (sentiment), V (volatility) and D (0/1
dummies), and return targets.  Two factors arrive as text.  Ingest reads with an explicit
schema, parses the text columns strictly, turns NaN and infinities into NULL and drops repeated
rows, so every later job sees one typed row per (series, date_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import finite_or_null

# Factor columns in panel order, by family.
FAMILIES = (("M", 10), ("E", 10), ("I", 5), ("P", 8), ("S", 8), ("V", 8), ("D", 5))
FACTOR_COLUMNS = [f"{fam}{i}" for fam, n in FAMILIES for i in range(1, n + 1)]
TEXT_COLUMNS = ("E10", "P8")
TARGET_COLUMNS = ["forward_returns", "risk_free_rate", "market_forward_excess_returns"]
LAGGED_COLUMNS = ["lagged_forward_returns", "lagged_risk_free_rate", "lagged_market_forward_excess_returns"]

# A number in decimal or exponent notation, after trimming surrounding white space.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _factor_fields() -> list[T.StructField]:
    return [
        T.StructField(c, T.StringType() if c in TEXT_COLUMNS else T.DoubleType(), True) for c in FACTOR_COLUMNS
    ]


PANEL_SCHEMA = T.StructType(
    [T.StructField("series", T.StringType(), True), T.StructField("date_id", T.LongType(), True)]
    + _factor_fields()
    + [T.StructField(c, T.DoubleType(), True) for c in TARGET_COLUMNS]
)

SCORING_SCHEMA = T.StructType(
    [
        T.StructField("series", T.StringType(), True),
        T.StructField("date_id", T.LongType(), True),
        T.StructField("is_scored", T.BooleanType(), True),
    ]
    + _factor_fields()
    + [T.StructField(c, T.DoubleType(), True) for c in LAGGED_COLUMNS]
    + [T.StructField("arrived_at", T.TimestampType(), True)]
)


def parse_number(text: Column) -> Column:
    """Strict text-to-double: decimal or exponent notation after trimming; anything else is NULL."""
    t = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    return F.when(t.rlike(NUMBER_PATTERN), finite_or_null(t.try_cast("double")))


def typed_columns(df: DataFrame, passthrough: list[str]) -> list[Column]:
    """Factors as finite doubles (text parsed), plus other numeric columns made finite."""
    out = []
    for c in FACTOR_COLUMNS:
        if c in TEXT_COLUMNS:
            out.append(parse_number(F.col(c)).alias(c))
        else:
            out.append(finite_or_null(F.col(c)).alias(c))
    for c in passthrough:
        out.append(finite_or_null(F.col(c)).alias(c))
    return out


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """The landed panel with its explicit schema."""
    return spark.read.schema(PANEL_SCHEMA).parquet(path)


def ingest_panel(raw: DataFrame) -> DataFrame:
    """One typed row per (series, date_id); repeated rows (exact copies) appear once."""
    deduped = raw.dropDuplicates(["series", "date_id"])
    return deduped.select("series", "date_id", *typed_columns(deduped, TARGET_COLUMNS))


def load_panel(spark: SparkSession, path: str) -> DataFrame:
    return ingest_panel(read_panel(spark, path))


def read_scoring(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCORING_SCHEMA).parquet(path)


def ingest_scoring(raw: DataFrame) -> DataFrame:
    """One typed scoring row per (series, date_id), from its first arrival (resent copies dropped)."""
    first = raw.groupBy("series", "date_id").agg(F.min(F.struct("arrived_at", *[c for c in raw.columns if c not in ("series", "date_id", "arrived_at")])).alias("r"))
    flat = first.select("series", "date_id", "r.*")
    return flat.select("series", "date_id", "is_scored", *typed_columns(flat, LAGGED_COLUMNS), "arrived_at")


def load_scoring(spark: SparkSession, path: str) -> DataFrame:
    return ingest_scoring(read_scoring(spark, path))


def cast_audit(raw: DataFrame) -> DataFrame:
    """Per series and text column: distinct rows, input NULLs, values lost by parsing, values kept."""
    deduped = raw.dropDuplicates(["series", "date_id"])
    aggs = [F.count(F.lit(1)).cast("long").alias("n_rows")]
    for c in TEXT_COLUMNS:
        aggs += [
            F.sum(F.col(c).isNull().cast("long")).alias(f"{c}__null"),
            F.sum((F.col(c).isNotNull() & parse_number(F.col(c)).isNull()).cast("long")).alias(f"{c}__bad"),
        ]
    per_series = deduped.groupBy("series").agg(*aggs)
    stacked = per_series.select(
        "series",
        "n_rows",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("n_null"), F.col(f"{c}__bad").alias("n_bad"))
                    for c in TEXT_COLUMNS
                ]
            )
        ).alias("a"),
    )
    return stacked.select(
        "series",
        "a.column_name",
        "n_rows",
        F.col("a.n_null").cast("long").alias("n_null"),
        F.col("a.n_bad").cast("long").alias("n_bad"),
        (F.col("n_rows") - F.col("a.n_null") - F.col("a.n_bad")).cast("long").alias("n_ok"),
    )


class StrictCastError(ValueError):
    """Raised when a strict numeric conversion meets text it cannot read."""


def require_clean_casts(audit: DataFrame) -> None:
    """Fail when any text factor value would be lost; only the offending counts reach the driver."""
    lost = audit.filter(F.col("n_bad") > 0).select("series", "column_name", "n_bad")
    bad = lost.limit(20).collect()
    if bad:
        total = lost.count()
        detail = ", ".join(f"{r.series}/{r.column_name}: {r.n_bad}" for r in bad)
        raise StrictCastError(f"unreadable numeric text in factor columns ({total} in all, the first {len(bad)} here): {detail}")
