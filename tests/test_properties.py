"""Properties: allocations stay in [0, 2] for any signal, and per-market results do not depend on
row order, partitioning or other markets."""

import datetime as dt

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions import allocation as A

signals = st.lists(st.one_of(st.none(), st.floats(min_value=-1.0, max_value=1.0, allow_nan=False)), min_size=1, max_size=50)


@settings(max_examples=5, deadline=None)
@given(signals)
def test_rules_stay_in_range(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, r double")
    probs = F.abs(F.col("r"))
    out = df.select(
        A.alloc_linear("r").alias("a"),
        A.alloc_dead_zone("r").alias("b"),
        A.alloc_proportional("r").alias("c"),
        A.alloc_tanh_return("r").alias("d"),
        A.alloc_threshold("r").alias("e"),
        A.alloc_tanh_proba(probs).alias("f"),
    ).toPandas()
    vals = out.to_numpy(dtype=float)
    ok = np.isnan(vals) | ((vals >= 0) & (vals <= 2))
    assert ok.all()
    assert out["e"].notna().all()


def made_up_candles(spark, markets=("AAA-X", "BBB-Y", "CCC-Z"), n=90, seed=11):
    """Random daily candles, made up for the test."""
    rng = np.random.default_rng(seed)
    rows = []
    for m in markets:
        close = 50.0
        for i in range(n):
            close *= 1 + rng.normal(0, 0.03)
            rows.append((m, dt.date(2021, 1, 1) + dt.timedelta(days=i), close, close, close, close, 1.0, close, 0))
    return spark.createDataFrame(
        rows, "market string, date_kst date, open double, high double, low double, close double, volume double, value double, date_id long"
    )
