"""The factor panel from CSV files with a header.

Columns are matched by name, in any order; columns that are neither keys, targets nor bookkeeping are
factors, also new ones.  Quoted fields may hold line breaks, so a file is read by one task: large
panels should come as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.splits import recent_rows
from tidemark.sources.factors import FACTOR_COLUMNS, TARGET_COLUMNS, parse_number
from tidemark.spec import FACTORS

#: Columns that number or mark rows.
BOOKKEEPING = ("row_id", "id", "is_scored")
FAMILY_PREFIXES = ("M", "E", "I", "P", "V", "S")
#: A whole field that is a number, without white space around it.
NUMERIC_FIELD = r"\A([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)\z"


def read_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    """All fields as text; null where empty.  Files whose headers differ, and broken rows, raise an error."""
    return spark.read.csv(path, header=True, enforceSchema=False, multiLine=True, escape='"', lineSep="\n", mode="FAILFAST")


def ingest_panel_csv(fields: DataFrame) -> DataFrame:
    """Typed rows as the Parquet panel gives them, plus new factors; one per (series, date_id).

    An empty ``series`` is an empty text.  Known factors without a column are null; a missing key or
    target column is an error.
    """
    needed = [*FACTORS.cols, *TARGET_COLUMNS]
    absent = [c for c in needed if c not in fields.columns]
    if absent:
        raise ValueError(f"the CSV panel has no column {', '.join(absent)}")
    new = [c for c in fields.columns if c not in (*needed, *FACTOR_COLUMNS, *BOOKKEEPING)]
    numbers = [
        (parse_number(F.col(f"`{c}`")) if c in fields.columns else F.lit(None).cast("double")).alias(c)
        for c in (*FACTOR_COLUMNS, *new, *TARGET_COLUMNS)
    ]
    keys = F.coalesce("series", F.lit("")).alias("series"), F.col("date_id").cast("long").alias("date_id")
    return fields.select(*keys, *numbers).dropDuplicates(FACTORS.cols)


def _by_column(facts: DataFrame, names: list[str], value: str) -> DataFrame:
    """Turn one row with a column per name into a row per name."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias(value)) for c in names]
    return facts.select(F.explode(F.array(*pairs)).alias("f")).select("f.*")


def feature_choice(fields: DataFrame, recent: int = 800) -> DataFrame:
    """Which columns of a CSV panel three rules take as features.

    ``by_type``: all its fields are numbers and it is neither key, target nor row number.  ``by_prefix``:
    the name starts with a family's letter, and over the ``recent`` latest rows of every series less
    than half of the values are null.  ``by_exclusion``: it is neither the date, a target nor a mark.
    """
    names = [c for c in fields.columns if c != "series"]
    numeric = [F.coalesce(F.bool_and(F.col(f"`{c}`").rlike(NUMERIC_FIELD)), F.lit(False)).alias(c) for c in names]
    chosen = _by_column(fields.agg(*numeric), names, "numeric")

    panel = ingest_panel_csv(fields)
    families = [c for c in names if c.startswith(FAMILY_PREFIXES) and c in panel.columns]
    filled = chosen.select("column_name", F.lit(False).alias("filled")).limit(0)
    if families:
        shares = [(F.avg(F.col(f"`{c}`").isNull().cast("double")) < 0.5).alias(c) for c in families]
        filled = _by_column(recent_rows(panel, FACTORS, recent).agg(*shares), families, "filled")
    name = F.col("column_name")
    return chosen.join(filled, "column_name", "left").select(
        name,
        (F.col("numeric") & ~name.isin("row_id", "id", "date_id", *TARGET_COLUMNS)).alias("by_type"),
        F.coalesce("filled", F.lit(False)).alias("by_prefix"),
        (~name.isin("date_id", "is_scored", *TARGET_COLUMNS)).alias("by_exclusion"),
    )
