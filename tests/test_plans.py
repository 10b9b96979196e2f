"""Physical plans keep the shapes the jobs are designed for: few shuffles, pruned scans."""

import os
import re

from tidemark import catalog


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", plan))


def test_candle_plans_shuffle_twice(spark, small):
    # one shuffle for the latest-fetch aggregate, one for the per-market windows
    for job in ("candle_ingest", "candle_features", "momentum_backtest", "signal_quality", "market_drawdowns"):
        assert shuffles(plan_of(getattr(catalog, job)(spark, small))) <= 2, job


def test_factor_scan_is_pruned(spark, small):
    plan = plan_of(catalog.pair_features(spark, small))
    read = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    cols = {c.split("#")[0] for c in read.split(",")}
    assert cols == {"series", "date_id", "M1", "M2", "E1", "E2", "V1", "V2", "S1", "S2", "I1", "I2", "P1", "P2", "D1", "D2"}


def test_landed_scan_reads_needed_columns(spark, small):
    plan = plan_of(catalog.candle_ingest(spark, small))
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    cols = {c.split(":")[0] for c in read.split(",")}
    assert cols == {"page_id", "position", "fetched_at", "http_status", "payload"}
    assert os.path.isdir(small)
