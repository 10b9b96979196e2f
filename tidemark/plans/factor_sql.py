"""Independent SQL statements (DuckDB dialect) for the factor panel and scoring-feed jobs.

Views are named after the landed tables (``factor_days``, ``scoring_rows``).  The statements are
generated from the factor column list so that they cover all 54 columns.
"""

from tidemark.sources.factors import FACTOR_COLUMNS, NUMBER_PATTERN, TEXT_COLUMNS

TARGETS = ("forward_returns", "risk_free_rate", "market_forward_excess_returns")
LAGGED = ("lagged_forward_returns", "lagged_risk_free_rate", "lagged_market_forward_excess_returns")


def _typed(c: str) -> str:
    if c in TEXT_COLUMNS:
        parsed = f"TRY_CAST(trim({c}) AS DOUBLE)"
        return f"CASE WHEN regexp_matches(trim({c}), '{NUMBER_PATTERN}') AND isfinite({parsed}) THEN {parsed} END AS {c}"
    return f"CASE WHEN isfinite({c}) THEN {c} END AS {c}"


_FACTORS = ", ".join(FACTOR_COLUMNS)

# One typed row per (series, date_id).
PANEL_CTE = (
    "WITH d AS (SELECT DISTINCT ON (series, date_id) * FROM factor_days),\n"
    "fi AS (SELECT series, date_id, "
    + ", ".join(_typed(c) for c in (*FACTOR_COLUMNS, *TARGETS))
    + " FROM d)\n"
)

# One typed scoring row per (series, date_id), from its first arrival.
SCORING_CTE = (
    "WITH sd AS (SELECT * FROM scoring_rows QUALIFY row_number() OVER (PARTITION BY series, date_id ORDER BY arrived_at) = 1),\n"
    "st AS (SELECT series, date_id, is_scored, "
    + ", ".join(_typed(c) for c in (*FACTOR_COLUMNS, *LAGGED))
    + " FROM sd)\n"
)

FACTOR_INGEST_SQL = PANEL_CTE + f"SELECT series, date_id, {_FACTORS}, {', '.join(TARGETS)} FROM fi"

FACTOR_CAST_AUDIT_SQL = (
    "WITH d AS (SELECT DISTINCT ON (series, date_id) * FROM factor_days),\nu AS ("
    + " UNION ALL ".join(
        f"SELECT series, '{c}' AS column_name, {c} AS t, "
        f"CASE WHEN regexp_matches(trim({c}), '{NUMBER_PATTERN}') AND isfinite(TRY_CAST(trim({c}) AS DOUBLE)) THEN 1 END AS ok FROM d"
        for c in TEXT_COLUMNS
    )
    + """)
SELECT series, column_name, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE t IS NULL) AS BIGINT) AS n_null,
  CAST(count(*) FILTER (WHERE t IS NOT NULL AND ok IS NULL) AS BIGINT) AS n_bad,
  CAST(count(*) FILTER (WHERE ok = 1) AS BIGINT) AS n_ok
FROM u GROUP BY series, column_name"""
)

FACTOR_SERIES_HEALTH_SQL = (
    PANEL_CTE
    + """SELECT series, CAST(count(*) AS BIGINT) AS n_rows, min(date_id) AS first_date_id, max(date_id) AS last_date_id,
  CAST(count(market_forward_excess_returns) AS BIGINT) AS n_labelled, count(market_forward_excess_returns) >= 240 AS enough,
  stddev_samp(market_forward_excess_returns) AS target_std,
  coalesce(stddev_samp(market_forward_excess_returns) < 1e-6, false) AS flat,
  CAST("""
    + " + ".join(f"(CASE WHEN count({c}) > 0 THEN 1 ELSE 0 END)" for c in FACTOR_COLUMNS)
    + """ AS BIGINT) AS n_feature_cols
FROM fi GROUP BY series"""
)

SPARSE_COLUMNS_SQL = (
    PANEL_CTE
    + ", nf AS ("
    + " UNION ALL ".join(
        f"SELECT series, '{c}' AS column_name, avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) AS null_frac FROM fi GROUP BY series"
        for c in FACTOR_COLUMNS
    )
    + ")\nSELECT series, column_name, null_frac, null_frac < 0.5 AS keep_strict, null_frac <= 0.5 AS keep_loose FROM nf"
)

RECENT_FACTOR_ROWS_SQL = PANEL_CTE + """SELECT * FROM (
  SELECT series, date_id, CAST(row_number() OVER (PARTITION BY series ORDER BY date_id DESC) AS BIGINT) AS from_end FROM fi)
WHERE from_end <= 800"""

_PAIRS = (("M1", "M2"), ("E1", "E2"), ("V1", "V2"), ("S1", "S2"), ("I1", "I2"), ("P1", "P2"), ("D1", "D2"))

PAIR_FEATURES_SQL = (
    PANEL_CTE
    + "SELECT series, date_id, "
    + ", ".join(
        f"{a} / (CASE WHEN {b} = 0 THEN 1e-6 ELSE {b} END + 1e-6) AS {a}_div_{b}, {a} - {b} AS {a}_minus_{b}" for a, b in _PAIRS
    )
    + ", "
    + ", ".join(f"{a} / coalesce(CASE WHEN {b} <> 0 THEN {b} END, 1e-6) AS {a}_divfill_{b}" for a, b in _PAIRS)
    + " FROM fi"
)

SPLIT_CTE = PANEL_CTE + """, fs AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY series ORDER BY date_id) <= floor(0.8 * count(*) OVER (PARTITION BY series))
    THEN 'train' ELSE 'valid' END AS split FROM fi)
"""

FRACTION_SPLIT_SQL = SPLIT_CTE + "SELECT series, date_id, split FROM fs"

EXPANDING_FOLDS_SQL = PANEL_CTE + """, nb AS (
  SELECT series, date_id, row_number() OVER (PARTITION BY series ORDER BY date_id) - 1 AS rn,
    floor(count(*) OVER (PARTITION BY series) / 6) AS s, count(*) OVER (PARTITION BY series) AS n FROM fi),
f AS (SELECT nb.*, CAST(fold AS INTEGER) AS fold, n - (5 - fold) * s AS v FROM nb, range(5) t(fold) WHERE s > 0)
SELECT series, fold, date_id, CASE WHEN rn < v THEN 'train' ELSE 'valid' END AS role FROM f WHERE rn < v + s"""


def _raw_text_cte() -> str:
    return (
        ", raw AS (SELECT DISTINCT ON (series, date_id) series, date_id, "
        + ", ".join(f"{c} AS {c}_raw" for c in TEXT_COLUMNS)
        + " FROM factor_days)"
    )


IMPUTE_FILL_VALUES_SQL = (
    SPLIT_CTE
    + _raw_text_cte()
    + ", tr AS (SELECT fs.*, "
    + ", ".join(f"raw.{c}_raw" for c in TEXT_COLUMNS)
    + " FROM fs JOIN raw USING (series, date_id) WHERE split = 'train')"
    + "".join(
        f", m_{c} AS (SELECT series, {c}_raw AS v FROM (SELECT series, {c}_raw, count(*) AS k FROM tr WHERE {c}_raw IS NOT NULL GROUP BY ALL)"
        f" QUALIFY row_number() OVER (PARTITION BY series ORDER BY k DESC, {c}_raw) = 1)"
        for c in TEXT_COLUMNS
    )
    + ", agg AS ("
    + " UNION ALL ".join(
        f"SELECT series, '{c}' AS column_name, avg({c}) AS fill_mean, quantile_cont({c}, 0.5) AS fill_median FROM tr GROUP BY series"
        for c in FACTOR_COLUMNS
    )
    + ")\nSELECT agg.series, agg.column_name, fill_mean, fill_median, CASE "
    + " ".join(f"WHEN agg.column_name = '{c}' THEN m_{c}.v" for c in TEXT_COLUMNS)
    + " END AS fill_mode FROM agg "
    + " ".join(f"LEFT JOIN m_{c} ON m_{c}.series = agg.series" for c in TEXT_COLUMNS)
)

STANDARDIZE_FACTORS_SQL = (
    SPLIT_CTE
    + ", stats AS (SELECT series, "
    + ", ".join(
        f"coalesce(avg({c}) FILTER (WHERE split = 'train'), 0) AS mu_{c}, "
        f"coalesce(nullif(stddev_pop({c}) FILTER (WHERE split = 'train'), 0), 1) AS sd_{c}"
        for c in FACTOR_COLUMNS
    )
    + " FROM fs GROUP BY series)\nSELECT series, date_id, "
    + ", ".join(f"({c} - mu_{c}) / sd_{c} AS {c}" for c in FACTOR_COLUMNS)
    + " FROM fs JOIN stats USING (series)"
)

# Momentum leg of the panel: allocation from the previous row's excess return, benchmark b.
MOMENTUM_LEG_CTE = PANEL_CTE + """, leg AS (
  SELECT * FROM (SELECT series, date_id, forward_returns AS b,
    CASE WHEN abs(coalesce(lag(market_forward_excess_returns) OVER w, 0)) < 0.0005 THEN 1.0
         ELSE least(greatest(1 + 50 * coalesce(lag(market_forward_excess_returns) OVER w, 0), 0.0), 2.0) END AS a
    FROM fi WINDOW w AS (PARTITION BY series ORDER BY date_id)) WHERE b IS NOT NULL)
"""

MOMENTUM_VOL_SCALE_SQL = MOMENTUM_LEG_CTE + """SELECT series, CAST(count(*) AS BIGINT) AS n_rows,
  stddev_pop(b) AS std_bench, stddev_pop(a * b) AS std_strat,
  CASE WHEN stddev_pop(b) = 0 OR stddev_pop(a * b) = 0 THEN 1.0 ELSE least(1.0, 1.2 * stddev_pop(b) / stddev_pop(a * b)) END AS vol_scale
FROM leg GROUP BY series"""

LAGGED_TARGETS_SQL = PANEL_CTE + """SELECT series, date_id, lag(forward_returns) OVER w AS lagged_forward_returns,
  lag(risk_free_rate) OVER w AS lagged_risk_free_rate, lag(market_forward_excess_returns) OVER w AS lagged_market_forward_excess_returns
FROM fi WINDOW w AS (PARTITION BY series ORDER BY date_id)"""

PERFORMANCE_TABLE_SQL = MOMENTUM_LEG_CTE + """, legs AS (
  SELECT series, date_id, 'benchmark' AS leg, b AS r FROM leg UNION ALL SELECT series, date_id, 'strategy', a * b FROM leg),
eq AS (SELECT *, product(1 + r) OVER c AS equity FROM legs
  WINDOW c AS (PARTITION BY series, leg ORDER BY date_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
dd AS (SELECT *, (equity - max(equity) OVER c) / max(equity) OVER c AS d FROM eq
  WINDOW c AS (PARTITION BY series, leg ORDER BY date_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT series, leg, CAST(count(*) AS BIGINT) AS n_rows, pow(arg_max(equity, date_id), 252.0 / count(*)) - 1 AS cagr,
  stddev_samp(r) * sqrt(252) AS volatility, coalesce(avg(r) / nullif(stddev_samp(r), 0) * sqrt(252), 0) AS sharpe,
  min(d) AS max_drawdown
FROM dd GROUP BY series, leg"""

_SIGNAL = "coalesce(lagged_market_forward_excess_returns, 0)"


def _clip(x: str) -> str:
    return f"CASE WHEN ({x}) < 0 THEN 0.0 WHEN ({x}) > 2 THEN 2.0 ELSE ({x}) END"


_DEAD_ZONE = f"CASE WHEN abs({_SIGNAL}) < 0.0005 THEN 1.0 ELSE {_clip('1 + 50 * ' + _SIGNAL)} END"

MOMENTUM_ALLOCATIONS_SQL = SCORING_CTE + f"SELECT series, date_id, {_SIGNAL} AS signal, {_DEAD_ZONE} AS allocation FROM st"

_TANH_RETURN = f"CASE WHEN abs({_SIGNAL}) < 0.0005 THEN 1.0 ELSE {_clip('1 + tanh(250 * ' + _SIGNAL + ')')} END"
_THRESHOLD = f"CASE WHEN {_SIGNAL} > 9.43717e-05 THEN 0.600132 ELSE 0.0 END"
_PROPORTIONAL = _clip("400 * " + _SIGNAL)

ALLOCATION_RULES_SQL = (
    SCORING_CTE
    + f"SELECT series, date_id, {_clip('1 + 50 * ' + _SIGNAL)} AS alloc_linear, {_DEAD_ZONE} AS alloc_dead_zone, "
    + f"{_PROPORTIONAL} AS alloc_proportional, {_TANH_RETURN} AS alloc_tanh_return, {_THRESHOLD} AS alloc_threshold FROM st"
)

ENSEMBLE_BLEND_SQL = (
    SCORING_CTE
    + f", m AS (SELECT series, date_id, {_TANH_RETURN} AS c, {_THRESHOLD} AS x, {_PROPORTIONAL} AS g FROM st)\n"
    + "SELECT series, date_id, "
    + _clip("(0.7 * coalesce(c, 1.0) + 0.3 * coalesce(x, 0.0) + 0.0 * coalesce(g, c, 1.0)) / 1.0")
    + " AS allocation FROM m"
)

REALIZED_PNL_SQL = (
    SCORING_CTE
    + f", al AS (SELECT series, date_id, {_DEAD_ZONE} AS allocation FROM st)\n"
    + """SELECT al.series, al.date_id, al.allocation, n.lagged_forward_returns AS realized_return,
  al.allocation * n.lagged_forward_returns AS strategy_return, n.lagged_market_forward_excess_returns AS excess_return
FROM al LEFT JOIN st n ON n.series = al.series AND n.date_id = al.date_id + 1"""
)

ALLOCATION_SUMMARY_SQL = (
    SCORING_CTE
    + f", al AS (SELECT series, date_id, {_DEAD_ZONE} AS allocation, lagged_forward_returns AS b FROM st)\n"
    + """SELECT series, CAST(count(*) AS BIGINT) AS n_rows, avg(allocation) AS alloc_mean, min(allocation) AS alloc_min,
  max(allocation) AS alloc_max, avg(b) AS bench_mean, stddev_pop(b) AS bench_std, max(b) AS bench_max,
  CAST(count(*) FILTER (WHERE allocation = 1) AS BIGINT) AS n_neutral
FROM al GROUP BY series"""
)
