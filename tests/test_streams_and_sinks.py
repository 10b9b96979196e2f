"""Streams equal the batch jobs across several micro-batches and a restart; sinks round-trip."""

import json
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark import catalog
from tidemark.sources import sinks
from tidemark.sources.factors import StrictCastError, cast_audit, read_panel, require_clean_casts
from tidemark.streaming import candles as stream_candles


def split_into_files(spark, df, folder, order, n):
    """Write ``df`` as ``n`` Parquet files in arrival order, one folder per file."""
    pdf = df.toPandas().sort_values(order).reset_index(drop=True)
    chunks = [pdf.iloc[len(pdf) * i // n : len(pdf) * (i + 1) // n] for i in range(n)]
    for i, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
    return folder


def test_candle_upsert_equals_ingest_across_restart(spark, small):
    work = tempfile.mkdtemp(prefix="upsert-test-")
    src = os.path.join(work, "src")
    raw = spark.read.parquet(os.path.join(small, "candle_json.parquet"))
    split_into_files(spark, raw, src, "landed_at", 3)
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    q = stream_candles.start_candle_upsert(spark, src + "/part00[01]", table, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    q = stream_candles.start_candle_upsert(spark, src + "/part00*", table, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    got = stream_candles.read_candle_table(spark, table).toPandas().sort_values(["market", "date_kst"]).reset_index(drop=True)
    want = catalog.candle_ingest(spark, small).toPandas().sort_values(["market", "date_kst"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(got, want, check_dtype=False)
    quarantined = stream_candles.read_quarantine(spark, table).count()
    assert quarantined == catalog.candle_quarantine(spark, small).count()


def test_sinks_round_trip(spark, small):
    out = tempfile.mkdtemp(prefix="sink-test-")
    ledger = catalog.momentum_ledger(spark, small)
    sinks.write_csv_by(ledger, os.path.join(out, "ledger"), ["market"], ["date_kst"])
    back = spark.read.option("header", True).option("inferSchema", True).csv(os.path.join(out, "ledger"))
    assert back.count() == ledger.count()
    assert sorted(r.market for r in back.select("market").distinct().collect()) == sorted(r.market for r in ledger.select("market").distinct().collect())
    metrics = spark.createDataFrame([("m", None, 1.0)], "market string, auc_cls double, vol_bench double")
    sinks.write_json_records(metrics, os.path.join(out, "metrics"))
    lines = [l for f in os.listdir(os.path.join(out, "metrics")) if f.endswith(".json") for l in open(os.path.join(out, "metrics", f))]
    assert json.loads(lines[0]) == {"market": "m", "auc_cls": None, "vol_bench": 1.0}
    sub = catalog.momentum_allocations(spark, small)
    sinks.write_submission(sub, os.path.join(out, "submission"))
    assert spark.read.parquet(os.path.join(out, "submission")).columns == ["series", "date_id", "allocation"]


def test_strict_cast_fails_on_bad_text(spark, data_root):
    audit = cast_audit(read_panel(spark, os.path.join(data_root, "odd", "factor_days.parquet")))
    if audit.filter(F.col("n_bad") > 0).count():
        with pytest.raises(StrictCastError):
            require_clean_casts(audit)
    clean = audit.withColumn("n_bad", F.lit(0))
    require_clean_casts(clean)


def test_streams_read_single_files_and_folders(spark, small):
    folder = tempfile.mkdtemp(prefix="folder-tables-")
    for name in ("candle_json", "scoring_rows"):
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    for stream, batch in (
        (catalog.candle_upsert_stream, catalog.candle_ingest),
        (catalog.stream_momentum_allocations, catalog.momentum_allocations),
    ):
        want = batch(spark, small)
        for tables in (small, folder):
            got = stream(spark, tables).select(want.columns)
            assert got.count() == want.count() > 0
            assert got.exceptAll(want).isEmpty()
