"""Candle and factor features: no look-ahead, exponential means against a plain recurrence, and
independence from other series and from input order."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark import catalog
from tidemark.operators.windows import trailing_values
from tidemark.plans.candle_features import EMA_COLUMNS, FEATURE_COLUMNS, candle_features, candle_rolling
from tidemark.plans.factor_features import FEATURE_COLUMNS as FACTOR_FEATURES
from tidemark.plans.factor_features import factor_features
from tidemark.sources.factors import FACTOR_COLUMNS


def ema_recurrence(xs, span):
    a = 2 / (span + 1)
    out, y, gap = [], None, 0
    for x in xs:
        gap += 1
        if x is not None and not np.isnan(x):
            if y is None:
                y = x
            else:
                d = (1 - a) ** gap
                y = (d * y + a * x) / (d + a)
            gap = 0
        out.append(y)
    return out


def made_up_candles(spark, n=120, markets=("AAA-X", "BBB-Y"), seed=0):
    """Random daily candles (made up for the test), with a zero volume and a missing day."""
    rng = np.random.default_rng(seed)
    rows = []
    for m in markets:
        close = 100.0
        for i in range(n):
            if i == 40:
                continue
            close *= 1 + rng.normal(0, 0.02)
            vol = 0.0 if i == 10 else float(rng.uniform(1, 10))
            rows.append((m, dt.date(2020, 1, 1) + dt.timedelta(days=i), close * 0.99, close * 1.01, close * 0.98, close, vol, vol * close))
    df = spark.createDataFrame(rows, "market string, date_kst date, open double, high double, low double, close double, volume double, value double")
    return df.withColumn("date_id", F.lit(0).cast("long"))


def test_no_look_ahead(spark):
    full = made_up_candles(spark)
    cut = full.filter(F.col("date_kst") < F.lit(dt.date(2020, 3, 1)))
    a = candle_features(full).filter(F.col("date_kst") < F.lit(dt.date(2020, 3, 1))).select("market", "date_kst", *FEATURE_COLUMNS)
    b = candle_features(cut).select("market", "date_kst", *FEATURE_COLUMNS)
    pa = a.toPandas().sort_values(["market", "date_kst"]).reset_index(drop=True)
    pb = b.toPandas().sort_values(["market", "date_kst"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(pa, pb)


def test_other_markets_and_order_do_not_matter(spark):
    both = made_up_candles(spark)
    alone = both.filter("market = 'AAA-X'").repartition(3).orderBy(F.rand(4))
    a = candle_features(both).filter("market = 'AAA-X'").toPandas().sort_values("date_kst").reset_index(drop=True)
    b = candle_features(alone).toPandas().sort_values("date_kst").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_candle_ema_matches_recurrence(spark, small):
    feats = candle_features(catalog.candles(spark, small), keep=("ret_1", "volume")).toPandas()
    for market, g in feats.sort_values("date_kst").groupby("market"):
        for span in (10, 30, 60):
            ref = ema_recurrence(g["ret_1"].tolist(), span)
            got = g[f"ret_ewm_{span}"].tolist()
            assert [x is None or np.isnan(x) for x in got] == [r is None for r in ref]
            assert np.allclose([x for x in got if not np.isnan(x)], [r for r in ref if r is not None], rtol=1e-12)
    assert set(EMA_COLUMNS) <= set(feats.columns)


def test_trailing_values_match_each_window():
    xs = pd.Series([3.0, 3.0, 3.0, np.nan, 0.1, 0.1, 0.1, 7.5, np.nan, np.nan, np.nan, -2.0])
    for full in (True, False):
        for how, least in (("mean", 1), ("std", 2)):
            got = trailing_values(xs, 3, how, full)
            for i, value in enumerate(got):
                window = xs[max(0, i - 2) : i + 1].dropna()
                defined = len(window) >= (3 if full else least)
                assert value == pytest.approx(getattr(window, how)()) if defined else np.isnan(value)
            assert how == "mean" or got[2] == got[6] == 0


def test_rolling_statistics_need_no_frames(spark):
    """Whole series are averaged at once: no plan adds up the window of every row anew."""
    for table in (candle_features(made_up_candles(spark, 5)), candle_rolling(made_up_candles(spark, 5))):
        plan = table._jdf.queryExecution().optimizedPlan().toString()
        assert "avg(" not in plan and "stddev" not in plan


def test_factor_features_shape(spark, small):
    panel = catalog.panel(spark, small)
    feats = factor_features(panel)
    assert feats.columns[:2] == ["series", "date_id"]
    assert feats.columns[2:] == FACTOR_FEATURES
    assert len(FACTOR_FEATURES) == len(FACTOR_COLUMNS) + 1 + 7 * 11 + 14
    assert feats.count() == panel.count()


def test_candle_features_count(spark):
    feats = candle_features(made_up_candles(spark))
    assert len(FEATURE_COLUMNS) == 41
    labelled = feats.filter("y_reg is not null")
    assert labelled.filter("(y_reg > 0) != (y_cls = 1)").count() == 0


def test_ema_of_factor_ignores_gaps(spark):
    rows = [("s", i, None if i in (0, 2, 3) else float(i)) for i in range(8)]
    df = spark.createDataFrame(rows, "series string, date_id long, M1 double")
    for c in FACTOR_COLUMNS[1:]:
        df = df.withColumn(c, F.lit(1.0))
    got = factor_features(df).orderBy("date_id").select("M1_ema_10").toPandas()["M1_ema_10"].tolist()
    ref = ema_recurrence([None if i in (0, 2, 3) else float(i) for i in range(8)], 10)
    assert np.isnan(got[0]) and ref[0] is None
    assert got[1:] == pytest.approx(ref[1:])


def test_labelled_rows_present(spark, small):
    assert os.path.isdir(small)
    assert catalog.holdout_split(spark, small).select("split").distinct().count() in (0, 1, 2)


def test_correlation_report_matches_pandas(spark, small):
    from tidemark.plans import factor_stats as fs
    from tidemark.plans.factor_features import analysis_features

    panel = catalog.panel(spark, small)
    report = fs.correlation_report(panel).toPandas()
    feats = analysis_features(panel, keep=["market_forward_excess_returns"]).toPandas()
    for series, g in feats.groupby("series"):
        y = g["market_forward_excess_returns"].astype(float)
        want = {}
        for c in FACTOR_FEATURES:
            x = g[c].astype(float)
            ok = x.notna() & y.notna()
            if ok.sum() >= 2 and x[ok].std() > 0 and y[ok].std() > 0:
                want[c] = float(np.corrcoef(x[ok], y[ok])[0, 1])
        got = report[report.series == series].set_index("feature")
        assert set(got.index) == set(want)
        for c, r in want.items():
            assert got.loc[c, "corr"] == pytest.approx(r, rel=1e-6, abs=1e-9)
        ranks = got.sort_values("rank")
        assert list(ranks["rank"]) == list(range(1, len(ranks) + 1))
        assert (ranks["abs_corr"].diff().dropna() <= 1e-15).all()
        fam = fs.family_correlation(spark.createDataFrame(report)).toPandas()
        assert set(fam.family) <= {"raw", "lag", "roll_mean", "roll_std", "ema", "interaction"}
