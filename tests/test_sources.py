"""Raw page files become landed rows; schema helpers choose and align columns."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from tidemark import catalog
from tidemark.operators.schema import align_columns, select_features
from tidemark.sources import candles
from tidemark.sources.candles import ingest, landed_from_pages


def test_pages_to_candles(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    # made-up candle objects for the test, newest first as a page lists them
    page = [
        {"market": "KRW-AAA", "candle_date_time_kst": f"2024-01-0{d}T09:00:00", "opening_price": 10 + d, "high_price": 12 + d,
         "low_price": 9 + d, "trade_price": 11 + d, "candle_acc_trade_volume": 1.5, "candle_acc_trade_price": 15.0}
        for d in (3, 2, 1)
    ]
    with open(os.path.join(folder, "p1.json"), "w") as f:
        json.dump(page, f)
    with open(os.path.join(folder, "p2.json"), "w") as f:
        f.write('[{"market": "KRW-AAA", "candle_date_time_kst": "2024-01-0')  # a truncated page, made up
    landed = landed_from_pages(spark, folder)
    assert landed.count() == 4
    candles = ingest(landed).orderBy("date_kst").collect()
    assert [r.close for r in candles] == [12.0, 13.0, 14.0]
    assert [r.date_id for r in candles] == [0, 1, 2]


def test_select_and_align(spark):
    df = spark.createDataFrame([(1, "x", 1.0, 2.0, 3.0)], "date_id long, series string, M1 double, E1 double, T1 double")
    assert select_features(df, prefixes=("M", "E"), exclude=("E1",)) == ["M1"]
    assert select_features(df, exclude=("date_id",)) == ["M1", "E1", "T1"]
    out = align_columns(df, ["series"], ["E1", "M1", "P1"])
    assert out.columns == ["series", "E1", "M1", "P1"]
    assert out.first().P1 == 0.0


def test_whole_schemas_accept_only_what_single_fields_accept(spark):
    """Most rows are accepted by their schema alone; nested, quoted and reordered fields must not mislead it."""
    number = ("opening_price", "high_price", "low_price", "trade_price", "candle_acc_trade_volume", "candle_acc_trade_price")
    good = {"market": "KRW-A", "candle_date_time_kst": "2024-01-01T09:00:00"} | dict.fromkeys(number, 1.25)
    without = {k: v for k, v in good.items() if k != "market"}
    cases = [
        (good, None, True), (good | {"low_price": 3, "high_price": 1e300, "zz": None}, None, True), (good | {"more": [1]}, None, False),
        (without | {"a": {"market": "KRW-A"}}, "missing_field", False), (without | {"a: BIGINT, market": "x"}, "missing_field", False),
        (good | {"low_price": "3"}, "bad_type", False), (good | {"market": None}, "missing_field", False), ([good], "unparsable", False),
    ]
    df = spark.createDataFrame([(i, json.dumps(c[0])) for i, c in enumerate(cases)], "i int, payload string")
    parsed = F.try_parse_json("payload")
    short = F.coalesce(F.schema_of_variant(parsed).rlike(candles._plain_candle_schema()), F.lit(False))
    found = df.select(candles.rejection_reason(F.col("payload"), F.lit(200)), short).collect()
    assert [tuple(r) for r in found] == [c[1:] for c in cases]


def test_requests_parse_landed_candles_once(spark, small):
    """Validation and the cut histories read stored candles, not the landed JSON each on their own."""
    for job in (catalog.request_candles, catalog.backtest_request_validation):
        assert "candle_json" not in str(job(spark, small).inputFiles()) and "parseJson" not in job(spark, small)._jdf.queryExecution().executedPlan().toString()
