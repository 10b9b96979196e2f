"""The stored candle table: small batches, merged buckets, replays, and jobs that read it."""

import datetime as dt
import glob
import json
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark import catalog, jobs
from tidemark.sources import candle_store
from tidemark.sources.candle_store import STORED, CandleStore
from tidemark.streaming import candles as stream


@pytest.fixture
def few_deltas(monkeypatch):
    monkeypatch.setattr(candle_store, "MOST_DELTAS", 2)


def made_up_rows(rng, markets, count):
    start = dt.datetime(2024, 1, 1)
    for _ in range(count):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(6))
        yield (rng.choice(markets), day, start + dt.timedelta(hours=rng.randrange(200)), rng.randrange(50), -rng.randrange(9), *(rng.random() for _ in range(6)))


def stored_rows(store):
    return {(r.market, r.date_kst): (r.open, r.close, r.date_id) for r in store.read().collect()}


def expected(rows):
    latest = {}
    for row in rows:
        latest[row[:2]] = max(latest.get(row[:2], row), row)
    days = {m: sorted(d for n, d in latest if n == m) for m, _ in latest}
    return {key: (row[5], row[8], days[key[0]].index(key[1])) for key, row in latest.items()}


def test_batches_in_any_order_give_the_latest_rows(spark, few_deltas):
    rng, folder = random.Random(3), tempfile.mkdtemp(prefix="candle-store-")
    store, rows = CandleStore(spark, folder), []
    assert store.read().isEmpty()
    for batch in range(6):
        new = list(made_up_rows(rng, ["A", "B"] if batch else ["A", "B", "C"], 12))
        rows += new
        store.add(spark.createDataFrame(new, STORED), batch)
        if batch == 3:  # a batch that is run again, by a writer that knows nothing of the first
            store = CandleStore(spark, folder)
            store.add(spark.createDataFrame(new, STORED), batch)
        assert stored_rows(store) == expected(rows)
    assert glob.glob(f"{folder}/whole/batch=*/bucket=*")
    assert {r.market for r in store.read(["B"]).collect()} == {"B"}
    store.add(spark.createDataFrame([], STORED), 6)
    assert stored_rows(store) == expected(rows)


def test_a_batch_writes_only_the_buckets_of_its_markets(spark, few_deltas):
    rng, folder = random.Random(4), tempfile.mkdtemp(prefix="candle-store-")
    store = CandleStore(spark, folder)
    store.add(spark.createDataFrame(list(made_up_rows(rng, [f"M{i}" for i in range(30)], 200)), STORED), 0)
    for batch in (1, 2):
        store.add(spark.createDataFrame(list(made_up_rows(rng, ["M7"], 5)), STORED), batch)
    assert len(glob.glob(f"{folder}/delta/batch=*0/bucket=*")) > 5
    for later in ("delta/batch=*1", "delta/batch=*2", "whole/batch=*2"):
        assert len(glob.glob(f"{folder}/{later}/bucket=*")) == 1


def test_jobs_read_the_store(spark, small):
    folder = tempfile.mkdtemp(prefix="stored-tables-")
    jobs.run_store(spark, small, folder)
    # without landed rows in the folder, only the store can give the answer
    assert not os.path.exists(f"{folder}/candle_json.parquet")
    want = catalog.candle_ingest(spark, small)
    got = catalog.candles(spark, folder).select(want.columns)
    assert got.count() == want.count() > 0 and got.exceptAll(want).isEmpty()
    assert catalog.market_health(spark, folder).exceptAll(catalog.market_health(spark, small)).isEmpty()


def test_a_stream_batch_is_parsed_once(spark, monkeypatch):
    """Table and quarantine are both written from the same validated rows."""
    plain, seen = stream.classify, spark.sparkContext.accumulator(0)
    counted = F.udf(lambda reason: (seen.add(1), reason)[1], "string").asNondeterministic()
    monkeypatch.setattr(stream, "classify", lambda rows: plain(rows).withColumn("reason", counted("reason")))
    names = ("opening_price", "high_price", "low_price", "trade_price", "candle_acc_trade_volume", "candle_acc_trade_price")
    good = json.dumps({"market": "KRW-A", "candle_date_time_kst": "2024-01-01T09:00:00"} | dict.fromkeys(names, 1.5))
    at = dt.datetime(2024, 1, 2)
    # the second payload is cut short on purpose
    rows = [(1, i, "KRW-A", None, at, at, 200, payload) for i, payload in enumerate([good, good[:40]])]
    folder = tempfile.mkdtemp()
    stream.merge_batch(CandleStore(spark, folder), spark.createDataFrame(rows, stream.LANDED_SCHEMA), 0, folder)
    assert [r.close for r in stream.read_candle_table(spark, folder).collect()] == [1.5]
    assert [(r.reason, r.payload) for r in stream.read_quarantine(spark, folder).collect()] == [("unparsable", good[:40])]
    assert seen.value == 2
