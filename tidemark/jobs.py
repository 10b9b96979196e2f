"""Command-line jobs that run a plan end to end and write its outputs.

    python -m tidemark.jobs candles      --data DIR --out OUT   # candle table + quarantine
    python -m tidemark.jobs store        --data DIR --out DIR   # add newly landed rows to the candle store
    python -m tidemark.jobs features     --data DIR --out OUT   # candle feature table
    python -m tidemark.jobs momentum     --data DIR --out OUT   # momentum ledger CSV + metrics JSON
    python -m tidemark.jobs backtest     --data DIR --out OUT   # model ledgers CSV + metrics JSON
    python -m tidemark.jobs portfolio    --data DIR --out OUT   # equally weighted portfolio: ledger, metrics, model
    python -m tidemark.jobs requests     --data DIR --out OUT   # validated requests and their candles
    python -m tidemark.jobs correlations --data DIR --out OUT   # top 30 features + family means
    python -m tidemark.jobs submission   --data DIR --out OUT   # momentum and least-squares submissions
    python -m tidemark.jobs factor_backtest --data DIR --out OUT  # classifier ledger, rolling risk, performance
    python -m tidemark.jobs factor_models --data DIR --out OUT  # top factors and walk-forward errors

``DIR`` holds the landed Parquet tables; ``OUT`` is a folder (local or shared storage).
"""

from __future__ import annotations

import argparse
import os
import sys
import warnings

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidemark import catalog
from tidemark.plans import candle_models as cm
from tidemark.plans import factor_models as fm
from tidemark.plans import factor_stats as fs
from tidemark.session import ensure_checkpoint_dir
from tidemark.sources import sinks
from tidemark.spec import CANDLES
from tidemark.streaming.candles import start_candle_upsert


def run_candles(spark: SparkSession, data: str, out: str) -> None:
    sinks.write_parquet_by(catalog.candle_ingest(spark, data), f"{out}/candles", ["market"])
    catalog.candle_quarantine(spark, data).write.mode("overwrite").parquet(f"{out}/quarantine")


def run_store(spark: SparkSession, data: str, out: str) -> None:
    """Bring the candle store in ``out`` up to date; jobs read it if it lies beside the landed tables."""
    source, store = catalog.stream_source(data, "candle_json"), f"{out}/{catalog.CANDLE_STORE}"
    start_candle_upsert(spark, source, store, f"{store}/checkpoint").awaitTermination()


def run_features(spark: SparkSession, data: str, out: str) -> None:
    sinks.write_parquet_by(catalog.candle_features(spark, data), f"{out}/candle_features", ["market"])


def run_momentum(spark: SparkSession, data: str, out: str) -> None:
    sinks.write_csv_by(catalog.momentum_ledger(spark, data), f"{out}/momentum_ledger", ["market"], ["date_kst"])
    sinks.write_json_records(catalog.momentum_backtest(spark, data), f"{out}/momentum_metrics")


def run_backtest(spark: SparkSession, data: str, out: str) -> None:
    ensure_checkpoint_dir(spark)
    # both outputs reuse the stored predictions, also after an executor is lost
    ledger = cm.backtest_ledgers(catalog._candle_predictions(spark, data).checkpoint(), CANDLES)
    sinks.write_csv_by(cm.ledger_view(ledger, ["market", "model"]), f"{out}/ledger", ["market", "model"], ["date_kst"])
    sinks.write_json_records(cm.backtest_metrics(ledger, CANDLES), f"{out}/metrics")


def run_portfolio(spark: SparkSession, data: str, out: str) -> None:
    """Ledger and metrics of the portfolio, and the model with its fill values in a new folder."""
    frame = cm.training_frame(catalog.candles(spark, data))
    models = cm.fit_models(frame, ("cls",))
    ledger = cm.portfolio_ledger(cm.predictions(frame, models))
    sinks.write_json_records(cm.portfolio_metrics(ledger), f"{out}/portfolio_metrics")
    ledger.write.mode("overwrite").option("header", True).csv(f"{out}/portfolio_ledger")
    for kind, model in models.items():
        model.save(f"{out}/{kind}_model")


def run_requests(spark: SparkSession, data: str, out: str) -> None:
    catalog.backtest_request_validation(spark, data).write.mode("overwrite").parquet(f"{out}/validation")
    catalog.request_candles(spark, data).write.mode("overwrite").parquet(f"{out}/candles")


def run_correlations(spark: SparkSession, data: str, out: str) -> None:
    ensure_checkpoint_dir(spark)
    report = fs.correlation_report(catalog.panel(spark, data)).checkpoint()
    report.filter(F.col("rank") <= 30).write.mode("overwrite").parquet(f"{out}/top_features")
    fs.family_correlation(report).write.mode("overwrite").parquet(f"{out}/family_means")


def run_submission(spark: SparkSession, data: str, out: str) -> None:
    sinks.write_submission(catalog.momentum_allocations(spark, data), f"{out}/momentum_submission")
    sinks.write_submission(catalog.pooled_linear_allocations(spark, data), f"{out}/linear_submission")
    sinks.write_submission(catalog.ensemble_strategy(spark, data), f"{out}/ensemble_submission")


def run_factor_backtest(spark: SparkSession, data: str, out: str) -> None:
    """Ledger, 60-day risk and performance of both legs; warns of series whose benchmark hardly moves."""
    ensure_checkpoint_dir(spark)
    ledger = catalog.factor_backtest(spark, data).checkpoint()
    ledger.write.mode("overwrite").parquet(f"{out}/factor_ledger")
    fm.rolling_ledger_risk(ledger).write.mode("overwrite").parquet(f"{out}/factor_rolling_risk")
    legs = ledger.select("series", "date_id", F.col("allocation").alias("a"), F.col("bench_return").alias("b"))
    fs.leg_performance(legs).write.mode("overwrite").parquet(f"{out}/factor_performance")
    flat = ledger.groupBy("series").agg(F.stddev_samp("bench_return").alias("deviation")).where(F.col("deviation") < fs.FLAT_STD)
    if count := flat.count():
        warnings.warn(f"{count} series have a benchmark that hardly moves, such as {flat.first().series}", stacklevel=2)


def run_factor_models(spark: SparkSession, data: str, out: str) -> None:
    """The 30 most important factors and the walk-forward errors."""
    catalog.pooled_factor_importance(spark, data).filter(F.col("rank") <= 30).write.mode("overwrite").parquet(f"{out}/top_importances")
    catalog.pooled_walk_forward(spark, data).write.mode("overwrite").parquet(f"{out}/walk_forward")


JOBS = {
    "factor_backtest": run_factor_backtest,
    "factor_models": run_factor_models,
    "candles": run_candles,
    "store": run_store,
    "features": run_features,
    "momentum": run_momentum,
    "backtest": run_backtest,
    "portfolio": run_portfolio,
    "requests": run_requests,
    "correlations": run_correlations,
    "submission": run_submission,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark.jobs", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", required=True, help="folder with the landed Parquet tables")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    args = parser.parse_args(argv)
    from tidemark.session import build_session

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    JOBS[args.job](spark, args.data, args.out)


if __name__ == "__main__":
    main()
