"""Every job with an independent SQL statement returns the same rows as DuckDB over the same tables,
on the smallest scale and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from tests.oracle import assert_same
from tidemark import catalog
from tidemark.plans import candle_sql, factor_sql
from tidemark.sources import candles_sql

CASES = [
    ("candle_ingest", candles_sql.CANDLE_INGEST_SQL, ["market", "date_kst"]),
    ("candle_quarantine", candles_sql.CANDLE_QUARANTINE_SQL, ["page_id", "position"]),
    ("daily_returns", candle_sql.DAILY_RETURNS_SQL, ["market", "date_kst"]),
    ("candle_shape", candle_sql.CANDLE_SHAPE_SQL, ["market", "date_kst"]),
    ("candle_lags", candle_sql.CANDLE_LAGS_SQL, ["market", "date_kst"]),
    ("candle_rolling", candle_sql.CANDLE_ROLLING_SQL, ["market", "date_kst"]),
    ("forward_labels", candle_sql.FORWARD_LABELS_SQL, ["market", "date_kst"]),
    ("market_drawdowns", candle_sql.MARKET_DRAWDOWNS_SQL, ["market", "date_kst"]),
    ("rolling_risk", candle_sql.ROLLING_RISK_SQL, ["market", "date_kst"]),
    ("buy_and_hold_metrics", candle_sql.BUY_AND_HOLD_METRICS_SQL, ["market"]),
    ("market_health", candle_sql.MARKET_HEALTH_SQL, ["market"]),
    ("signal_quality", candle_sql.SIGNAL_QUALITY_SQL, ["market"]),
    ("momentum_ledger", candle_sql.MOMENTUM_LEDGER_SQL, ["market", "date_kst"]),
    ("momentum_backtest", candle_sql.MOMENTUM_BACKTEST_SQL, ["market"]),
    ("momentum_live_replay", candle_sql.MOMENTUM_LIVE_REPLAY_SQL, ["market", "date_kst", "fetched_at"]),
    ("timing_significance", candle_sql.TIMING_SIGNIFICANCE_SQL, ["market"]),
    ("holdout_split", candle_sql.HOLDOUT_SPLIT_SQL, ["market", "date_kst"]),
    ("class_weights", candle_sql.CLASS_WEIGHTS_SQL, ["market", "y_cls"]),
    ("backtest_request_validation", candle_sql.BACKTEST_REQUEST_VALIDATION_SQL, ["run_id"]),
    ("request_candles", candle_sql.REQUEST_CANDLES_SQL, ["run_id", "date_kst"]),
    ("factor_ingest", factor_sql.FACTOR_INGEST_SQL, ["series", "date_id"]),
    ("factor_cast_audit", factor_sql.FACTOR_CAST_AUDIT_SQL, ["series", "column_name"]),
    ("factor_series_health", factor_sql.FACTOR_SERIES_HEALTH_SQL, ["series"]),
    ("sparse_columns", factor_sql.SPARSE_COLUMNS_SQL, ["series", "column_name"]),
    ("recent_factor_rows", factor_sql.RECENT_FACTOR_ROWS_SQL, ["series", "date_id"]),
    ("pair_features", factor_sql.PAIR_FEATURES_SQL, ["series", "date_id"]),
    ("fraction_split", factor_sql.FRACTION_SPLIT_SQL, ["series", "date_id"]),
    ("expanding_folds", factor_sql.EXPANDING_FOLDS_SQL, ["series", "fold", "date_id"]),
    ("impute_fill_values", factor_sql.IMPUTE_FILL_VALUES_SQL, ["series", "column_name"]),
    ("standardize_factors", factor_sql.STANDARDIZE_FACTORS_SQL, ["series", "date_id"]),
    ("momentum_vol_scale", factor_sql.MOMENTUM_VOL_SCALE_SQL, ["series"]),
    ("lagged_targets", factor_sql.LAGGED_TARGETS_SQL, ["series", "date_id"]),
    ("performance_table", factor_sql.PERFORMANCE_TABLE_SQL, ["series", "leg"]),
    ("momentum_allocations", factor_sql.MOMENTUM_ALLOCATIONS_SQL, ["series", "date_id"]),
    ("allocation_rules", factor_sql.ALLOCATION_RULES_SQL, ["series", "date_id"]),
    ("ensemble_blend", factor_sql.ENSEMBLE_BLEND_SQL, ["series", "date_id"]),
    ("realized_pnl", factor_sql.REALIZED_PNL_SQL, ["series", "date_id"]),
    ("allocation_summary", factor_sql.ALLOCATION_SUMMARY_SQL, ["series"]),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_statement(spark, data_root, scale, name, sql, key):
    folder = os.path.join(data_root, scale)
    assert_same(getattr(catalog, name)(spark, folder), sql, folder, key)
