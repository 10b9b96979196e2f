"""Daily candles from landed REST pages.

The exchange API returns pages of up to 200 daily candles, newest first.  Each landed row holds
one candle object as JSON text, with the page id, its place in the page and fetch metadata.
Pages overlap (backfills and refetches), the newest candle of a page fetched during its own day
is partial, and some bodies are errors or broken JSON.

Ingest validates every object against the candle schema, sends invalid rows to quarantine with
a reason, and keeps for each (market, date_kst) the object of the latest fetch.  The latest-fetch
choice is a plain ``max`` over a struct, so Spark aggregates partially before the shuffle: a
market fetched over and over costs map-side work, not one oversized task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Required JSON fields of a candle object and the candle columns they become, in order.
STRING_FIELDS = ("market", "candle_date_time_kst")
NUMBER_FIELDS = (
    ("opening_price", "open"),
    ("high_price", "high"),
    ("low_price", "low"),
    ("trade_price", "close"),
    ("candle_acc_trade_volume", "volume"),
    ("candle_acc_trade_price", "value"),
)
PRICE_COLUMNS = tuple(c for _, c in NUMBER_FIELDS)
CANDLE_COLUMNS = ("market", "date_kst", *PRICE_COLUMNS, "date_id")

# Variant type names that count as JSON numbers.
_INTEGRAL_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")

QUARANTINE_COLUMNS = ("page_id", "position", "market_req", "http_status", "reason", "payload")


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """The landed candle rows (one JSON object per row) from Parquet."""
    return spark.read.parquet(path)


def landed_from_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed rows from raw page files, each file one JSON array of candle objects (newest first).

    Every object becomes one row with its page (a hash of the file path), its place in the page
    and its JSON text; the file's modification time stands for the fetch time.  A file that is
    not a JSON array becomes a single row whose payload is the whole text, which ingest then
    rejects as unparsable.
    """
    files = spark.read.option("wholetext", True).text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
    )
    items = F.from_json("value", "array<string>")
    rows = files.select(
        F.xxhash64("file").alias("page_id"),
        F.col("fetched_at"),
        F.when(items.isNull(), F.array("value")).otherwise(items).alias("items"),
    )
    out = rows.select("page_id", "fetched_at", F.posexplode("items").alias("position", "payload"))
    return out.select(
        "page_id",
        F.col("position").cast("int"),
        F.try_variant_get(F.try_parse_json("payload"), "$.market", "string").alias("market_req"),
        F.lit(None).cast("string").alias("requested_to"),
        "fetched_at",
        F.col("fetched_at").alias("landed_at"),
        F.lit(200).alias("http_status"),
        "payload",
    )


def _field_type(v: Column, name: str) -> Column:
    """Variant type name of a top-level field: NULL when absent, 'VOID' for JSON null."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def _is_number(t: Column) -> Column:
    return t.isin(*_INTEGRAL_TYPES) | t.startswith("DECIMAL")


def _date_of(kst: Column) -> Column:
    """The date in the first ten characters of a ``YYYY-MM-DDTHH:MM:SS`` text, NULL if invalid."""
    head = F.substring(kst, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), head.try_cast("date"))


def _let(value: Column, body) -> Column:
    """Evaluate ``body(x)`` with ``x`` bound to ``value`` once per row.

    Filters are pushed below projections by substituting column aliases, which would re-parse
    the payload once per reference; binding through a one-element ``transform`` keeps it to one
    parse wherever the expression ends up.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _field_types(v: Column) -> Column:
    names = STRING_FIELDS + tuple(n for n, _ in NUMBER_FIELDS)
    return F.struct(
        *[_field_type(v, n).alias(n) for n in names],
        _date_of(F.try_variant_get(v, "$.candle_date_time_kst", "string")).isNotNull().alias("_date_ok"),
    )


def _decide(t: Column) -> Column:
    """Reason from the struct of field types built by :func:`_field_types`."""
    names = STRING_FIELDS + tuple(n for n, _ in NUMBER_FIELDS)
    missing = None
    for n in names:
        m = t[n].isNull() | (t[n] == "VOID")
        missing = m if missing is None else (missing | m)
    bad = ~t["_date_ok"]
    for n in STRING_FIELDS:
        bad = bad | (t[n] != "STRING")
    for n, _ in NUMBER_FIELDS:
        bad = bad | ~_is_number(t[n])
    return F.when(missing, F.lit("missing_field")).when(bad, F.lit("bad_type"))


def _plain_candle_schema() -> str:
    """A pattern for the schema of a flat object whose required fields all have the right types.

    Schemas list fields by name.  Names with special characters are quoted there, which the pattern excludes.
    """
    number = rf"(?:{'|'.join(_INTEGRAL_TYPES)}|DECIMAL\([0-9]+,[0-9]+\))"
    types = {n: "STRING" for n in STRING_FIELDS} | {n: number for n, _ in NUMBER_FIELDS}
    other = r"\w++: \w++(?:\([0-9]+,[0-9]+\))?+"
    # the way to each field stops at its name and is never tried again: time stays linear in the schema
    fields = ", ".join(f"(?:(?!{n}: ){other}, )*+{n}: {types[n]}" for n in sorted(types))
    return f"^OBJECT<{fields}(?:, {other})*+>$"


def _reason_of_object(v: Column) -> Column:
    """Reason for a parsed payload ``v``.

    The schema of the whole object is enough to accept most rows; only the rest are looked at field by field.
    """
    typed = _let(_field_types(v), _decide)
    schema = F.schema_of_variant(v)
    good = schema.rlike(_plain_candle_schema()) & _date_of(F.try_variant_get(v, "$.candle_date_time_kst", "string")).isNotNull()
    return F.when(v.isNotNull() & good, F.lit(None).cast("string")).when(v.isNull() | ~schema.startswith("OBJECT"), F.lit("unparsable")).otherwise(typed)


def rejection_reason(payload: Column, http_status: Column) -> Column:
    """Why a landed row is not a valid candle object, or NULL when it is.

    First that applies: ``http_error`` (status not 200), ``unparsable`` (not a JSON object),
    ``missing_field`` (a required field absent or null), ``bad_type`` (a required field of another
    JSON type, e.g. a number sent as text, or a date that is not ``YYYY-MM-DD``).
    """
    return F.when(http_status != 200, F.lit("http_error")).otherwise(_let(F.try_parse_json(payload), _reason_of_object))


def classify(landed: DataFrame) -> DataFrame:
    """Attach ``reason`` (NULL for a valid candle object) and, for valid rows, market, date_kst and
    the six price columns.  The payload is parsed once per row."""
    parsed = landed.withColumn("_v", F.try_parse_json("payload"))
    vv = F.col("_v")
    reason = F.when(F.col("http_status") != 200, F.lit("http_error")).otherwise(_reason_of_object(vv))
    out = parsed.select(
        "*",
        reason.alias("reason"),
        F.try_variant_get(vv, "$.market", "string").alias("market"),
        _date_of(F.try_variant_get(vv, "$.candle_date_time_kst", "string")).alias("date_kst"),
        *[F.try_variant_get(vv, f"$.{name}", "double").alias(colname) for name, colname in NUMBER_FIELDS],
    )
    return out.drop("_v")


def number_days(candles: DataFrame, keys: tuple[str, ...] = ("market",), order: str = "date_kst") -> DataFrame:
    """Add ``date_id``: each series' rows numbered from 0 in date order."""
    w = Window.partitionBy(*keys).orderBy(order)
    return candles.withColumn("date_id", (F.row_number().over(w) - 1).cast("long"))


def latest_fetch(classified: DataFrame, keep: tuple[str, ...] = PRICE_COLUMNS) -> DataFrame:
    """One row per (market, date_kst) among valid rows: latest fetched_at, then larger page_id,
    then smaller position.  ``keep`` names the columns besides the key.

    Invalid rows take part as NULL inside the aggregate instead of being filtered out first, so
    no filter is pushed into the parsing projection.
    """
    valid = F.col("reason").isNull()
    pick = F.max(
        F.when(valid, F.struct(
            F.col("fetched_at"),
            F.col("page_id"),
            (-F.col("position")).alias("neg_position"),
            *[F.col(c) for c in PRICE_COLUMNS],
        ))
    ).alias("best")
    best = classified.groupBy("market", "date_kst").agg(pick).filter(F.col("best").isNotNull())
    return best.select("market", "date_kst", *[F.col("best." + c).alias(c) for c in keep])


def ingest(landed: DataFrame) -> DataFrame:
    """Clean daily candle table: market, date_kst, open, high, low, close, volume, value, date_id."""
    return number_days(latest_fetch(classify(landed))).select(*CANDLE_COLUMNS)


def quarantine(landed: DataFrame) -> DataFrame:
    """Rejected landed rows with their reason; exact repeated rows appear once."""
    with_reason = landed.withColumn("reason", rejection_reason(F.col("payload"), F.col("http_status")))
    rejected = with_reason.filter(F.col("reason").isNotNull())
    return rejected.select(*QUARANTINE_COLUMNS).dropDuplicates(["page_id", "position"])


def load_candles(spark: SparkSession, path: str) -> DataFrame:
    """Read landed rows from ``path`` and ingest them into the daily candle table."""
    return ingest(read_landed(spark, path))
