"""Independent SQL statements (DuckDB dialect) for the candle feature, risk and momentum jobs.

Each constant states one job's result over views named after the landed tables; the tests run
them next to the Spark jobs.  They reuse the ingest statement of
:mod:`tidemark.sources.candles_sql`.
"""

from tidemark.sources.candles_sql import CANDLES_CTE

# Candles with returns and shape against the previous candle of the same market.
RETURNS_CTE = (
    CANDLES_CTE
    + """,
r AS (
  SELECT *,
    close / nullif(lag(close) OVER w, 0) - 1 AS ret_1,
    CASE WHEN close > 0 AND lag(close) OVER w > 0 THEN ln(close) - ln(lag(close) OVER w) END AS log_ret_1,
    volume / nullif(lag(volume) OVER w, 0) - 1 AS vol_chg,
    value / nullif(lag(value) OVER w, 0) - 1 AS val_chg,
    (high - low) / nullif(close, 0) AS hl_range,
    (close - open) / nullif(open, 0) AS oc_return
  FROM candles WINDOW w AS (PARTITION BY market ORDER BY date_kst))
"""
)

DAILY_RETURNS_SQL = RETURNS_CTE + "SELECT market, date_kst, ret_1, log_ret_1, vol_chg, val_chg FROM r"

CANDLE_SHAPE_SQL = RETURNS_CTE + "SELECT market, date_kst, hl_range, oc_return FROM r"

CANDLE_LAGS_SQL = RETURNS_CTE + """
SELECT market, date_kst,
  lag(ret_1, 1) OVER w AS ret_lag_1, lag(vol_chg, 1) OVER w AS vol_chg_lag_1, lag(hl_range, 1) OVER w AS hl_range_lag_1,
  lag(ret_1, 2) OVER w AS ret_lag_2, lag(vol_chg, 2) OVER w AS vol_chg_lag_2, lag(hl_range, 2) OVER w AS hl_range_lag_2,
  lag(ret_1, 3) OVER w AS ret_lag_3, lag(vol_chg, 3) OVER w AS vol_chg_lag_3, lag(hl_range, 3) OVER w AS hl_range_lag_3,
  lag(ret_1, 5) OVER w AS ret_lag_5, lag(vol_chg, 5) OVER w AS vol_chg_lag_5, lag(hl_range, 5) OVER w AS hl_range_lag_5,
  lag(ret_1, 10) OVER w AS ret_lag_10, lag(vol_chg, 10) OVER w AS vol_chg_lag_10, lag(hl_range, 10) OVER w AS hl_range_lag_10
FROM r WINDOW w AS (PARTITION BY market ORDER BY date_kst)"""


def _rolling(n: int) -> str:
    w = f"w{n}"

    def full(x: str) -> str:
        return f"CASE WHEN count({x}) OVER {w} = {n} THEN"

    return (
        f"{full('ret_1')} avg(ret_1) OVER {w} END AS ret_roll_mean_{n},\n"
        f"  {full('ret_1')} stddev_samp(ret_1) OVER {w} END AS ret_roll_std_{n},\n"
        f"  {full('volume')} avg(volume) OVER {w} END AS vol_roll_mean_{n},\n"
        f"  {full('hl_range')} avg(hl_range) OVER {w} END AS hl_roll_mean_{n}"
    )


CANDLE_ROLLING_SQL = (
    RETURNS_CTE
    + "SELECT market, date_kst,\n  "
    + ",\n  ".join(_rolling(n) for n in (5, 10, 20, 60))
    + "\nFROM r WINDOW "
    + ", ".join(
        f"w{n} AS (PARTITION BY market ORDER BY date_kst ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
        for n in (5, 10, 20, 60)
    )
)

FORWARD_LABELS_SQL = RETURNS_CTE + """
SELECT market, date_kst, lead(ret_1) OVER w AS bench_next, lead(date_kst) OVER w AS realized_date,
  CAST(CASE WHEN lead(ret_1) OVER w > 0 THEN 1 ELSE 0 END AS INTEGER) AS y_cls,
  lead(ret_1) OVER w IS NOT NULL AS labelled
FROM r WINDOW w AS (PARTITION BY market ORDER BY date_kst)"""

MARKET_DRAWDOWNS_SQL = RETURNS_CTE + """,
e AS (SELECT market, date_kst, product(1 + coalesce(ret_1, 0)) OVER c AS equity FROM r
      WINDOW c AS (PARTITION BY market ORDER BY date_kst ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
p AS (SELECT *, max(equity) OVER c AS peak FROM e
      WINDOW c AS (PARTITION BY market ORDER BY date_kst ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT market, date_kst, equity, peak, 1 - equity / peak AS drawdown, (equity - peak) / peak AS drawdown_signed FROM p"""

ROLLING_RISK_SQL = RETURNS_CTE + """
SELECT market, date_kst,
  CASE WHEN count(ret_1) OVER w = 60 THEN stddev_samp(ret_1) OVER w * sqrt(252) END AS roll_vol,
  CASE WHEN count(ret_1) OVER w = 60 THEN avg(ret_1) OVER w / nullif(stddev_samp(ret_1) OVER w, 0) * sqrt(252) END AS roll_sharpe
FROM r WINDOW w AS (PARTITION BY market ORDER BY date_kst ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)"""

BUY_AND_HOLD_METRICS_SQL = RETURNS_CTE + """,
e AS (SELECT market, date_kst, ret_1, product(1 + ret_1) OVER c AS equity FROM r WHERE ret_1 IS NOT NULL
      WINDOW c AS (PARTITION BY market ORDER BY date_kst ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT *, 1 - equity / max(equity) OVER c AS dd FROM e
      WINDOW c AS (PARTITION BY market ORDER BY date_kst ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT market, CAST(count(*) AS BIGINT) AS n_returns, stddev_samp(ret_1) AS vol,
  coalesce(avg(ret_1) / nullif(stddev_samp(ret_1), 0) * sqrt(365), 0) AS sharpe,
  arg_max(equity, date_kst) - 1 AS total_return,
  pow(arg_max(equity, date_kst), 365.0 / count(*)) - 1 AS cagr,
  max(dd) AS max_drawdown
FROM d GROUP BY market"""

MARKET_HEALTH_SQL = RETURNS_CTE + """
SELECT market, CAST(count(*) AS BIGINT) AS n_rows, min(date_kst) AS first_date, max(date_kst) AS last_date,
  CAST(count(*) - 1 AS BIGINT) AS n_labelled, count(*) - 1 >= 240 AS enough,
  stddev_samp(ret_1) AS bench_std, coalesce(stddev_samp(ret_1) < 1e-6, false) AS flat
FROM r GROUP BY market"""

SIGNAL_ROWS_CTE = RETURNS_CTE + """,
s AS (SELECT * FROM (SELECT market, date_kst, ret_1, lead(ret_1) OVER w AS y_reg FROM r
      WINDOW w AS (PARTITION BY market ORDER BY date_kst))
      WHERE ret_1 IS NOT NULL AND y_reg IS NOT NULL),
sr AS (SELECT *, CASE WHEN y_reg > 0 THEN 1 ELSE 0 END AS y_cls,
  rank() OVER (PARTITION BY market ORDER BY ret_1) + (count(*) OVER (PARTITION BY market, ret_1) - 1) / 2.0 AS mid
  FROM s)
"""

SIGNAL_QUALITY_SQL = SIGNAL_ROWS_CTE + """
SELECT market, CAST(count(*) AS BIGINT) AS n_rows,
  avg(CASE WHEN (ret_1 > 0) = (y_cls = 1) THEN 1.0 ELSE 0.0 END) AS acc,
  (sum(CASE WHEN y_cls = 1 THEN mid ELSE 0 END) - sum(y_cls) * (sum(y_cls) + 1) / 2.0)
    / nullif(sum(y_cls) * (count(*) - sum(y_cls)), 0) AS auc,
  sqrt(avg((y_reg - ret_1) * (y_reg - ret_1))) AS rmse,
  CASE WHEN var_pop(ret_1) > 0 AND var_pop(y_reg) > 0 THEN corr(ret_1, y_reg) END AS corr
FROM sr GROUP BY market"""

MOMENTUM_ROWS_CTE = RETURNS_CTE + """,
m AS (SELECT * FROM (SELECT market, date_kst, ret_1, lead(ret_1) OVER w AS b, lead(date_kst) OVER w AS realized_date
      FROM r WINDOW w AS (PARTITION BY market ORDER BY date_kst)) WHERE ret_1 IS NOT NULL AND b IS NOT NULL),
ma AS (SELECT *, CASE WHEN abs(ret_1) < 0.0005 THEN 1.0 ELSE least(greatest(1 + 50 * ret_1, 0.0), 2.0) END AS a FROM m),
mom AS (SELECT market, var_samp(b) AS vb, var_samp((a - 1) * b) AS vd, covar_samp(b, (a - 1) * b) AS cv,
  stddev_samp(a * b) AS vol1, 1.2 * stddev_samp(b) AS cap FROM ma GROUP BY market),
kk AS (SELECT *, CASE WHEN cap IS NULL OR cap = 0 OR vol1 <= cap THEN 1.0 ELSE
    (SELECT max(g) / 1073741824.0 FROM (SELECT unnest([f - 1, f, f + 1]) AS g) t
     WHERE g BETWEEN 0 AND 1073741824
       AND vb + 2 * (g / 1073741824.0) * cv + (g / 1073741824.0) * (g / 1073741824.0) * vd <= cap * cap) END AS k
  FROM (SELECT *, floor(least(greatest((-cv + sqrt(cv * cv + 0.44 * vb * vd)) / nullif(vd, 0), 0), 1) * 1073741824.0) AS f
        FROM mom)),
led AS (SELECT ma.market, ma.date_kst, realized_date, b AS bench_ret_next, a AS allocation_raw,
  1 + k * (a - 1) AS allocation_adj, (1 + k * (a - 1)) * b AS strategy_ret, k
  FROM ma JOIN kk USING (market)),
led2 AS (SELECT *, product(1 + bench_ret_next) OVER c AS benchmark_equity, product(1 + strategy_ret) OVER c AS strategy_equity
  FROM led WINDOW c AS (PARTITION BY market ORDER BY date_kst ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
led3 AS (SELECT *, 1 - benchmark_equity / max(benchmark_equity) OVER c AS bdd, 1 - strategy_equity / max(strategy_equity) OVER c AS sdd
  FROM led2 WINDOW c AS (PARTITION BY market ORDER BY date_kst ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

MOMENTUM_LEDGER_SQL = MOMENTUM_ROWS_CTE + """
SELECT market, realized_date AS date_kst, bench_ret_next, allocation_raw, allocation_adj, strategy_ret,
  benchmark_equity, strategy_equity FROM led3"""

MOMENTUM_BACKTEST_SQL = MOMENTUM_ROWS_CTE + """
SELECT market, CAST(count(*) AS BIGINT) AS n_days, max(k) AS vol_constraint_k,
  stddev_samp(bench_ret_next) AS vol_bench, stddev_samp(strategy_ret) AS vol_strat,
  stddev_samp(strategy_ret) / nullif(stddev_samp(bench_ret_next), 0) AS vol_ratio,
  coalesce(avg(strategy_ret) / nullif(stddev_samp(strategy_ret), 0) * sqrt(365), 0) AS sharpe_strat,
  coalesce(avg(bench_ret_next) / nullif(stddev_samp(bench_ret_next), 0) * sqrt(365), 0) AS sharpe_bench,
  max(sdd) AS mdd_strat, max(bdd) AS mdd_bench,
  arg_max(strategy_equity, date_kst) - 1 AS cum_return_strat, arg_max(benchmark_equity, date_kst) - 1 AS cum_return_bench
FROM led3 GROUP BY market"""

# Labelled rows (a next-day return exists) with the series length and the position from the end.
LABELLED_CTE = RETURNS_CTE + """,
lab AS (SELECT * FROM (SELECT market, date_kst, lead(ret_1) OVER w AS y_reg FROM r
        WINDOW w AS (PARTITION BY market ORDER BY date_kst)) WHERE y_reg IS NOT NULL),
hs AS (SELECT market, date_kst, y_reg, count(*) OVER (PARTITION BY market) AS n,
         row_number() OVER (PARTITION BY market ORDER BY date_kst DESC) AS fe FROM lab)
"""

HOLDOUT_SPLIT_SQL = LABELLED_CTE + """
SELECT market, date_kst, CASE WHEN fe <= 180 THEN 'test' ELSE 'train' END AS split FROM hs WHERE n >= 240"""

CLASS_WEIGHTS_SQL = LABELLED_CTE + """,
cw AS (SELECT market, CAST(CASE WHEN y_reg > 0 THEN 1 ELSE 0 END AS INTEGER) AS y_cls, CAST(count(*) AS BIGINT) AS n
       FROM hs WHERE n >= 240 AND fe > 180 GROUP BY ALL)
SELECT market, y_cls, n, max(n) OVER (PARTITION BY market) * 1.0 / n AS weight FROM cw"""

# Requests with strictly parsed dates, the candle count in range and the first identical request.
REQUESTS_CTE = CANDLES_CTE + """,
req AS (SELECT *,
    CASE WHEN regexp_matches(start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS s,
    CASE WHEN regexp_matches(end_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS e,
    first_value(run_id) OVER (PARTITION BY market, start_date, end_date, model_kind, test_days, annualization, seed
                              ORDER BY submitted_at, run_id) AS first_id
  FROM backtest_runs),
cnt AS (SELECT req.run_id, count(c.date_kst) AS n_rows FROM req
        LEFT JOIN candles c ON c.market = req.market AND req.s <= req.e AND c.date_kst BETWEEN req.s AND req.e
        GROUP BY req.run_id),
val AS (SELECT req.*, CAST(n_rows AS BIGINT) AS n_rows,
    CASE WHEN s IS NULL OR e IS NULL OR s > e THEN 'bad_range'
         WHEN model_kind NOT IN ('cls', 'reg') THEN 'bad_model'
         WHEN market NOT IN (SELECT market FROM candles) THEN 'unknown_market'
         WHEN n_rows - 1 < test_days + 60 THEN 'too_short'
         ELSE 'ok' END AS status
  FROM req JOIN cnt USING (run_id))
"""

BACKTEST_REQUEST_VALIDATION_SQL = REQUESTS_CTE + """
SELECT run_id, status, n_rows, CASE WHEN first_id <> run_id THEN first_id END AS duplicate_of FROM val"""

REQUEST_CANDLES_SQL = REQUESTS_CTE + """
SELECT v.run_id, c.market, c.date_kst, c.open, c.high, c.low, c.close, c.volume, c.value,
  CAST(row_number() OVER (PARTITION BY v.run_id ORDER BY c.date_kst) - 1 AS BIGINT) AS date_id
FROM val v JOIN candles c ON c.market = v.market AND c.date_kst BETWEEN v.s AND v.e
WHERE v.status IN ('ok', 'too_short')"""


def _dead_zone(r: str) -> str:
    return f"CASE WHEN {r} IS NULL THEN NULL WHEN abs({r}) < 0.0005 THEN 1.0 ELSE least(greatest(1 + 50 * {r}, 0.0), 2.0) END"


MOMENTUM_LIVE_REPLAY_SQL = RETURNS_CTE + f""",
asked AS (SELECT DISTINCT market, date_kst, fetched_at FROM valid
  WHERE epoch_us(CAST(fetched_at AS TIMESTAMP)) < epoch_us(CAST(date_kst + INTERVAL 1 DAY AS TIMESTAMP))),
known AS (SELECT a.market, a.date_kst, a.fetched_at, v.date_kst AS day, v.close
  FROM asked a JOIN valid v ON v.market = a.market AND v.date_kst <= a.date_kst AND v.fetched_at <= a.fetched_at
  QUALIFY row_number() OVER (PARTITION BY a.market, a.date_kst, a.fetched_at, v.date_kst
    ORDER BY v.fetched_at DESC, v.page_id DESC, v.position ASC) = 1),
two AS (SELECT market, date_kst, fetched_at, day,
    close / nullif(lag(close) OVER (PARTITION BY market, date_kst, fetched_at ORDER BY day), 0) - 1 AS live_ret FROM known),
n AS (SELECT market, date_kst, ret_1, lead(ret_1) OVER (PARTITION BY market ORDER BY date_kst) AS bench_next FROM r)
SELECT market, date_kst, fetched_at, live_ret, ret_1 AS final_ret, bench_next,
  {_dead_zone('live_ret')} AS live_allocation, {_dead_zone('ret_1')} AS final_allocation
FROM two JOIN n USING (market, date_kst) WHERE day = date_kst"""

TIMING_SIGNIFICANCE_SQL = f"""WITH ledger AS ({MOMENTUM_LEDGER_SQL}),
d AS (SELECT market, row_number() OVER (PARTITION BY market ORDER BY date_kst) - 1 AS i, count(*) OVER (PARTITION BY market) AS n,
    allocation_raw AS a, bench_ret_next AS b FROM ledger),
m AS (SELECT x.market, (y.i - x.i + x.n) % x.n AS s, avg(y.a * x.b) AS ret, avg(abs(x.b)) AS size
  FROM d x JOIN d y USING (market) GROUP BY ALL),
real AS (SELECT market, ret AS mean_ret, size FROM m WHERE s = 0),
q AS (SELECT market, count(*) AS n_days, max(mean_ret) AS mean_ret, avg(ret) AS mean_luck,
    count(*) FILTER (WHERE ret >= mean_ret - 1e-9 * real.size) / count(*) AS p_value FROM m JOIN real USING (market) GROUP BY market),
c AS (SELECT *, p_value * (SELECT count(*) FROM q) / count(*) OVER (ORDER BY p_value) AS rate FROM q)
SELECT market, n_days, mean_ret, mean_luck, p_value,
  min(rate) OVER (ORDER BY p_value RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS q_value FROM c"""
