"""Independent SQL statements (DuckDB dialect) for the candle tables, used by the tests as an independent
statement of what ingest returns.  Views are named after the landed tables."""

# Landed rows with their rejection reason (NULL when the object is a valid candle).
CLASSIFIED_LANDED_SQL = """
classified AS (
  SELECT page_id, position, market_req, http_status, payload, fetched_at, j,
    CASE
      WHEN http_status <> 200 THEN 'http_error'
      WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'unparsable'
      WHEN coalesce(json_type(j, '$.market'), 'NULL') = 'NULL'
        OR coalesce(json_type(j, '$.candle_date_time_kst'), 'NULL') = 'NULL'
        OR coalesce(json_type(j, '$.opening_price'), 'NULL') = 'NULL'
        OR coalesce(json_type(j, '$.high_price'), 'NULL') = 'NULL'
        OR coalesce(json_type(j, '$.low_price'), 'NULL') = 'NULL'
        OR coalesce(json_type(j, '$.trade_price'), 'NULL') = 'NULL'
        OR coalesce(json_type(j, '$.candle_acc_trade_volume'), 'NULL') = 'NULL'
        OR coalesce(json_type(j, '$.candle_acc_trade_price'), 'NULL') = 'NULL' THEN 'missing_field'
      WHEN json_type(j, '$.market') <> 'VARCHAR'
        OR json_type(j, '$.candle_date_time_kst') <> 'VARCHAR'
        OR json_type(j, '$.opening_price') NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
        OR json_type(j, '$.high_price') NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
        OR json_type(j, '$.low_price') NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
        OR json_type(j, '$.trade_price') NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
        OR json_type(j, '$.candle_acc_trade_volume') NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
        OR json_type(j, '$.candle_acc_trade_price') NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
        OR try_strptime(substr(json_extract_string(j, '$.candle_date_time_kst'), 1, 10), '%Y-%m-%d') IS NULL
        THEN 'bad_type'
    END AS reason
  FROM (SELECT *, CASE WHEN http_status = 200 AND json_valid(payload) THEN CAST(payload AS JSON) END AS j
        FROM candle_json))"""

# The daily candle table: latest fetch per market and day, numbered from 0 per market.
CANDLES_CTE = (
    "WITH"
    + CLASSIFIED_LANDED_SQL
    + """,
valid AS (
  SELECT json_extract_string(j, '$.market') AS market,
    CAST(substr(json_extract_string(j, '$.candle_date_time_kst'), 1, 10) AS DATE) AS date_kst,
    CAST(json_extract(j, '$.opening_price') AS DOUBLE) AS open,
    CAST(json_extract(j, '$.high_price') AS DOUBLE) AS high,
    CAST(json_extract(j, '$.low_price') AS DOUBLE) AS low,
    CAST(json_extract(j, '$.trade_price') AS DOUBLE) AS close,
    CAST(json_extract(j, '$.candle_acc_trade_volume') AS DOUBLE) AS volume,
    CAST(json_extract(j, '$.candle_acc_trade_price') AS DOUBLE) AS value,
    fetched_at, page_id, position
  FROM classified WHERE reason IS NULL),
latest AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY market, date_kst ORDER BY fetched_at DESC, page_id DESC, position ASC) = 1),
candles AS (
  SELECT market, date_kst, open, high, low, close, volume, value,
    CAST(row_number() OVER (PARTITION BY market ORDER BY date_kst) - 1 AS BIGINT) AS date_id
  FROM latest)
"""
)

CANDLE_INGEST_SQL = CANDLES_CTE + "SELECT * FROM candles"

CANDLE_QUARANTINE_SQL = (
    "WITH"
    + CLASSIFIED_LANDED_SQL
    + """
SELECT DISTINCT ON (page_id, position) page_id, position, market_req, http_status, reason, payload
FROM classified WHERE reason IS NOT NULL"""
)
