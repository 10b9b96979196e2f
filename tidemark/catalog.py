"""Named jobs over a folder of landed tables.

Each function takes a session and the folder holding ``candle_json``, ``factor_days``,
``scoring_rows`` and ``backtest_runs`` (Parquet) and returns the job's result DataFrame.  They
are thin: reading, then the plans in :mod:`tidemark.plans`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.models import pooled
from tidemark.operators import splits, stats
from tidemark.plans import candle_features as cf
from tidemark.plans import candle_models as cm
from tidemark.plans import drift, live_replay, timing
from tidemark.plans import factor_features as ff
from tidemark.plans import factor_models as fm
from tidemark.plans import factor_stats as fs
from tidemark.plans import market_stats as ms
from tidemark.plans import momentum as mom
from tidemark.plans import scoring as sc
from tidemark.sources import backfill
from tidemark.sources import candles as cs
from tidemark.sources import factors as fa
from tidemark.sources import requests as rq
from tidemark.session import ensure_checkpoint_dir
from tidemark.sources.candle_store import CandleStore
from tidemark.spec import CANDLES, FACTORS
from tidemark.streaming.fs import subfolders

#: Folder beside the landed tables with the stored daily candles, see ``python -m tidemark.jobs store``.
CANDLE_STORE = "candle_store"


def table(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def candles(spark: SparkSession, base: str) -> DataFrame:
    """The daily candles: from the candle store in the folder if there is one, else parsed from the landed rows."""
    store = f"{base}/{CANDLE_STORE}"
    return CandleStore(spark, store).read() if subfolders(spark, store, "delta") else candle_ingest(spark, base)


def panel(spark: SparkSession, base: str) -> DataFrame:
    return fa.load_panel(spark, table(base, "factor_days"))


def scoring(spark: SparkSession, base: str) -> DataFrame:
    return fa.load_scoring(spark, table(base, "scoring_rows"))


# Candle ingest -----------------------------------------------------------------------------


def candle_ingest(spark: SparkSession, base: str) -> DataFrame:
    return cs.load_candles(spark, table(base, "candle_json"))


def candle_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return cs.quarantine(cs.read_landed(spark, table(base, "candle_json")))


def candle_backfill_plan(spark: SparkSession, base: str) -> DataFrame:
    """The page requests that fetch all missing and interim days."""
    landed = cs.classify(cs.read_landed(spark, table(base, "candle_json")))
    return backfill.plan_requests(backfill.open_days(cs.latest_fetch(landed, ("fetched_at",))))


# Candle features ---------------------------------------------------------------------------


def daily_returns(spark: SparkSession, base: str) -> DataFrame:
    return cf.daily_returns(candles(spark, base))


def candle_shape(spark: SparkSession, base: str) -> DataFrame:
    return cf.candle_shape(candles(spark, base))


def candle_lags(spark: SparkSession, base: str) -> DataFrame:
    return cf.candle_lags(candles(spark, base))


def candle_rolling(spark: SparkSession, base: str) -> DataFrame:
    return cf.candle_rolling(candles(spark, base))


def candle_ema(spark: SparkSession, base: str) -> DataFrame:
    return cf.candle_ema(candles(spark, base))


def candle_features(spark: SparkSession, base: str) -> DataFrame:
    return cf.candle_features(candles(spark, base))


def forward_labels(spark: SparkSession, base: str) -> DataFrame:
    return cf.forward_labels(candles(spark, base))


# Market statistics and momentum ------------------------------------------------------------


def market_drawdowns(spark: SparkSession, base: str) -> DataFrame:
    return ms.market_drawdowns(candles(spark, base))


def rolling_risk(spark: SparkSession, base: str) -> DataFrame:
    return ms.rolling_risk(candles(spark, base))


def buy_and_hold_metrics(spark: SparkSession, base: str) -> DataFrame:
    return ms.buy_and_hold_metrics(candles(spark, base))


def market_health(spark: SparkSession, base: str) -> DataFrame:
    return ms.market_health(candles(spark, base))


def signal_quality(spark: SparkSession, base: str) -> DataFrame:
    return ms.signal_quality(candles(spark, base))


def approx_signal_auc(spark: SparkSession, base: str) -> DataFrame:
    return ms.approx_signal_auc(candles(spark, base))


def momentum_ledger(spark: SparkSession, base: str) -> DataFrame:
    return mom.momentum_ledger(candles(spark, base))


def momentum_backtest(spark: SparkSession, base: str) -> DataFrame:
    return mom.momentum_backtest(candles(spark, base))


def timing_significance(spark: SparkSession, base: str) -> DataFrame:
    """Whether momentum's timing beats luck, per market."""
    return timing.timing_significance(momentum_ledger(spark, base))


def momentum_live_replay(spark: SparkSession, base: str) -> DataFrame:
    """Momentum allocations as each live fetch would have given them, beside the final ones."""
    return live_replay.momentum_live_replay(cs.classify(cs.read_landed(spark, table(base, "candle_json"))))


# Candle splits and requests ----------------------------------------------------------------


def labelled_days(spark: SparkSession, base: str) -> DataFrame:
    """Days with a next-day return, which alone decides the split."""
    return cf.forward_labels(candles(spark, base)).filter("labelled")


def holdout_split(spark: SparkSession, base: str, test_days: int = 180) -> DataFrame:
    rows = labelled_days(spark, base).select("market", "date_kst")
    return splits.holdout_split(rows, CANDLES, test_days).select("market", "date_kst", "split")


def class_weights(spark: SparkSession, base: str, test_days: int = 180) -> DataFrame:
    rows = splits.holdout_split(labelled_days(spark, base).select("market", "date_kst", "y_cls"), CANDLES, test_days)
    return stats.class_weights(rows.filter("split = 'train'"), ["market"], "y_cls")


def _stored_candles(spark: SparkSession, base: str) -> DataFrame:
    """The daily candles for plans that read them several times: landed rows are parsed once for all."""
    ensure_checkpoint_dir(spark)
    return candles(spark, base).checkpoint()


def backtest_request_validation(spark: SparkSession, base: str) -> DataFrame:
    return rq.validate_requests(rq.read_requests(spark, table(base, "backtest_runs")), _stored_candles(spark, base))


def request_candles(spark: SparkSession, base: str) -> DataFrame:
    reqs = rq.read_requests(spark, table(base, "backtest_runs"))
    cd = _stored_candles(spark, base)
    return rq.request_candles(reqs, cd, rq.validate_requests(reqs, cd))


# Factor panel ------------------------------------------------------------------------------


def factor_ingest(spark: SparkSession, base: str) -> DataFrame:
    return panel(spark, base)


def factor_cast_audit(spark: SparkSession, base: str) -> DataFrame:
    return fa.cast_audit(fa.read_panel(spark, table(base, "factor_days")))


def factor_series_health(spark: SparkSession, base: str) -> DataFrame:
    return fs.series_health(panel(spark, base))


def sparse_columns(spark: SparkSession, base: str) -> DataFrame:
    return fs.sparse_columns(panel(spark, base))


def recent_factor_rows(spark: SparkSession, base: str, n: int = 800) -> DataFrame:
    return splits.recent_rows(panel(spark, base).select("series", "date_id"), FACTORS, n)


def pair_features(spark: SparkSession, base: str) -> DataFrame:
    return fs.pair_features(panel(spark, base))


def fraction_split(spark: SparkSession, base: str) -> DataFrame:
    return splits.fraction_split(panel(spark, base).select("series", "date_id"), FACTORS)


def random_split(spark: SparkSession, base: str, seed: int = 123) -> DataFrame:
    return splits.random_split(panel(spark, base).select("series", "date_id"), FACTORS, seed)


def expanding_folds(spark: SparkSession, base: str) -> DataFrame:
    folds = splits.expanding_folds(panel(spark, base).select("series", "date_id"), FACTORS)
    return folds.select("series", "fold", "date_id", "role")


def impute_fill_values(spark: SparkSession, base: str) -> DataFrame:
    return fs.impute_fill_values(panel(spark, base), fa.read_panel(spark, table(base, "factor_days")))


def approx_factor_medians(spark: SparkSession, base: str) -> DataFrame:
    return fs.approx_medians(panel(spark, base))


def standardize_factors(spark: SparkSession, base: str) -> DataFrame:
    return fs.standardize_factors(panel(spark, base))


def momentum_vol_scale(spark: SparkSession, base: str) -> DataFrame:
    return fs.momentum_vol_scale(panel(spark, base))


def performance_table(spark: SparkSession, base: str) -> DataFrame:
    return fs.performance_table(panel(spark, base))


def lagged_targets(spark: SparkSession, base: str) -> DataFrame:
    """The panel's targets of the day before, as the scoring feed delivers them."""
    return fs.lagged_targets(panel(spark, base))


def correlation_report(spark: SparkSession, base: str) -> DataFrame:
    return fs.correlation_report(panel(spark, base))


def family_correlation(spark: SparkSession, base: str) -> DataFrame:
    return fs.family_correlation(fs.correlation_report(panel(spark, base)))


# Scoring feed ------------------------------------------------------------------------------


def momentum_allocations(spark: SparkSession, base: str) -> DataFrame:
    return sc.momentum_allocations(scoring(spark, base))


def allocation_rules(spark: SparkSession, base: str) -> DataFrame:
    return sc.allocation_rules(scoring(spark, base))


def ensemble_blend(spark: SparkSession, base: str) -> DataFrame:
    return sc.ensemble_blend(scoring(spark, base))


def realized_pnl(spark: SparkSession, base: str) -> DataFrame:
    return sc.realized_pnl(scoring(spark, base))


def allocation_summary(spark: SparkSession, base: str) -> DataFrame:
    return sc.allocation_summary(scoring(spark, base))


def align_scoring_columns(spark: SparkSession, base: str) -> DataFrame:
    return sc.align_columns(scoring(spark, base), fs.kept_columns(panel(spark, base)))


def factor_drift(spark: SparkSession, base: str) -> DataFrame:
    return drift.factor_drift(panel(spark, base), scoring(spark, base))


# Candle models and backtests ---------------------------------------------------------------

_FITTED: dict[tuple, object] = {}


def _once(spark: SparkSession, base: str, name: str, fit):
    """What ``fit`` returns, computed once per session and folder: several jobs share a model."""
    key = (spark.sparkContext.applicationId, base, name)
    if key not in _FITTED:
        _FITTED[key] = fit()
    return _FITTED[key]


def _candle_predictions(spark: SparkSession, base: str, kinds=("cls", "reg"), trees: int | None = None) -> DataFrame:
    frame = _once(spark, base, "candle rows", lambda: cm.training_frame(candles(spark, base)))
    missing = tuple(k for k in kinds if (spark.sparkContext.applicationId, base, f"candle {k} {trees}") not in _FITTED)
    fitted = cm.fit_models(frame, missing, trees) if missing else {}
    models = {k: _once(spark, base, f"candle {k} {trees}", lambda: fitted.get(k)) for k in kinds}
    return cm.predictions(frame, {k: m for k, m in models.items() if m is not None})


def pooled_direction_model(spark: SparkSession, base: str) -> DataFrame:
    """One classifier for all markets: P(up) for the rows of the test dates."""
    return _candle_predictions(spark, base, ("cls",)).select("market", "date_kst", F.col("prediction").alias("p_up"))


def pooled_return_model(spark: SparkSession, base: str) -> DataFrame:
    """One regressor for all markets: the next day's return for the rows of the test dates."""
    return _candle_predictions(spark, base, ("reg",)).select("market", "date_kst", F.col("prediction").alias("r_hat"))


def pooled_backtest_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Capped daily ledger of both models, per market."""
    return cm.ledger_view(cm.backtest_ledgers(_candle_predictions(spark, base), CANDLES), ["market", "model"])


def pooled_backtest_metrics(spark: SparkSession, base: str, trees: int | None = None) -> DataFrame:
    """Metrics of both models' backtests, per market."""
    return cm.backtest_metrics(cm.backtest_ledgers(_candle_predictions(spark, base, trees=trees), CANDLES), CANDLES, 365.0)


def portfolio_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Daily ledger of all markets in equal weights, sized by one classifier and capped as a whole."""
    return cm.portfolio_ledger(_candle_predictions(spark, base, ("cls",))).drop("k")


# Factor models -----------------------------------------------------------------------------


def factor_features(spark: SparkSession, base: str) -> DataFrame:
    """The engineered factor table: lags, rolling and exponential statistics, pairs."""
    return ff.factor_features(panel(spark, base))


def pooled_factor_importance(spark: SparkSession, base: str) -> DataFrame:
    return fm.factor_importance(panel(spark, base))


def _walk_forward(spark: SparkSession, base: str, trees: int | None = None) -> fm.WalkForward:
    return _once(spark, base, f"walk forward {trees}", lambda: fm.walk_forward(panel(spark, base), trees))


def pooled_walk_forward(spark: SparkSession, base: str, trees: int | None = None) -> DataFrame:
    """Errors and correlations of one return model per fold of dates, and which fold is best."""
    return _walk_forward(spark, base, trees).table()


def boosted_cv_strategy(spark: SparkSession, base: str) -> DataFrame:
    """Allocations for the feed by the best walk-forward model."""
    return fm.cv_strategy(_walk_forward(spark, base), scoring(spark, base))


def _direction_model(spark: SparkSession, base: str):
    return _once(spark, base, "direction", lambda: fm.fit_direction(panel(spark, base)))


def ensemble_strategy(spark: SparkSession, base: str) -> DataFrame:
    """Allocations for the feed by a classifier and a regressor in fixed weights."""
    scaled = lambda: _once(spark, base, "scaled return", lambda: fm.fit_scaled_return(panel(spark, base)))
    members = pooled.fit_together(spark, [lambda: _direction_model(spark, base), scaled])
    return fm.ensemble_strategy(fm.feed_features(panel(spark, base), scoring(spark, base)), *members)


def factor_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Daily ledger of one direction classifier over the last fifth of every factor series."""
    return fm.factor_backtest(panel(spark, base))


def pooled_linear_allocations(spark: SparkSession, base: str) -> DataFrame:
    return fm.linear_allocations(panel(spark, base), scoring(spark, base))


# Streams -----------------------------------------------------------------------------------
# Each stream job runs its stream over the landed file to completion (availableNow) into a fresh
# folder under the session's checkpoint folder and returns the resulting table.


def stream_source(base: str, name: str) -> str:
    """A path pattern that a file stream reads whole, be the table one file or a folder of them."""
    return table(base, name)[:-1] + "[t]"


def _fresh(spark: SparkSession, name: str) -> str:
    import uuid

    from tidemark.session import work_path

    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def candle_upsert_stream(spark: SparkSession, base: str) -> DataFrame:
    from tidemark.streaming import candles as sc_candles

    root = _fresh(spark, "candle-upsert")
    q = sc_candles.start_candle_upsert(
        spark, stream_source(base, "candle_json"), f"{root}/table", f"{root}/checkpoint"
    )
    q.awaitTermination()
    return sc_candles.read_candle_table(spark, f"{root}/table")


def stream_momentum_allocations(spark: SparkSession, base: str) -> DataFrame:
    from tidemark.streaming import scoring as ss

    root = _fresh(spark, "momentum-stream")
    q = ss.start_momentum_stream(spark, stream_source(base, "scoring_rows"), f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/out")


def stream_factor_features(spark: SparkSession, base: str) -> DataFrame:
    """Engineered features of the feed's rows, computed as they arrive."""
    from tidemark.streaming import features as sf

    root = _fresh(spark, "feature-stream")
    sources = [stream_source(base, name) for name in ("factor_days", "scoring_rows")]
    sf.start_feature_stream(spark, *sources, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return sf.read_features(spark, f"{root}/out")


def stream_model_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Chance of a rising day and allocation of every feed row, by a saved classifier as it arrives."""
    from tidemark.streaming import features as sf

    root = _fresh(spark, "model-stream")
    _direction_model(spark, base).save(f"{root}/model")
    sources = [stream_source(base, name) for name in ("factor_days", "scoring_rows")]
    sf.start_model_stream(spark, f"{root}/model", *sources, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/out").select("series", "date_id", "p_up", "allocation")
