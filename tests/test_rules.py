"""Worked examples of the allocation rules, ratios, splits and metrics on small built rows."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.functions import allocation as A
from tidemark.functions.columns import clip, safe_corr
from tidemark.operators.splits import expanding_folds, random_split
from tidemark.operators.windows import ema_values
from tidemark.plans.factor_features import ratio_filled, ratio_shifted
from tidemark.sources.factors import parse_number
from tidemark.spec import SeriesSpec


def one_col(spark, values, name="r"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, {name} double")


def values_of(df, expr):
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_dead_zone_linear(spark):
    df = one_col(spark, [0.0004, 0.0005, -0.01, 0.03, None])
    out = values_of(df, A.alloc_dead_zone("r"))
    assert out[:4] == pytest.approx([1, 1.025, 0.5, 2])
    assert out[4] is None


def test_proportional_tanh_threshold(spark):
    assert values_of(one_col(spark, [-0.001, 0.001, 0.01]), A.alloc_proportional("r")) == pytest.approx([0, 0.4, 2])
    assert values_of(one_col(spark, [0.0004, 0.002]), A.alloc_tanh_return("r")) == pytest.approx([1, 1.462117], abs=1e-6)
    assert values_of(one_col(spark, [9.43717e-05, 0.0001, None]), A.alloc_threshold("r")) == pytest.approx([0, 0.600132, 0])
    assert values_of(one_col(spark, [0.51, 0.6, 0.0]), A.alloc_tanh_proba("r")) == pytest.approx([1, 1.379949, 0.035972], abs=1e-6)


def test_blend_example(spark):
    df = spark.createDataFrame([(1.5, 0.600132, 0.0), (None, None, None)], "c double, x double, g double")
    filled = df.select(A.with_fallback("c", 1.0).alias("c"), A.with_fallback("x", 0.0).alias("x"), "g")
    filled = filled.select(A.blend(["c", "x", A.with_fallback("g", "c")], (0.7, 0.3, 0.0)).alias("a"))
    assert [r.a for r in filled.collect()] == pytest.approx([1.230040, 0.7], abs=1e-6)


def test_clip_keeps_null(spark):
    assert values_of(one_col(spark, [None, -1.0, 3.0]), clip("r")) == [None, 0.0, 2.0]


def test_pair_ratios(spark):
    df = spark.createDataFrame([(0, 1.0, 0.0), (1, 1.0, None)], "i int, a double, b double")
    assert values_of(df, ratio_shifted("a", "b")) == [pytest.approx(500000.0), None]
    assert values_of(df, ratio_filled("a", "b")) == pytest.approx([1000000.0, 1000000.0])


def test_numbers_in_any_white_space(spark):
    df = spark.createDataFrame([(0, "\t1.5"), (1, "1.5\n"), (2, " \r2 "), (3, "1 5"), (4, "\t"), (5, None)], "i int, s string")
    assert values_of(df, parse_number(F.col("s"))) == [1.5, 1.5, 2.0, None, None, None]


def test_ema_example():
    out = ema_values(pd.Series([None, 1, None, None, 5, 2], dtype="float64"), 10)
    assert math.isnan(out[0])
    assert out[1:].tolist() == pytest.approx([1, 1, 1, 1.996910, 1.997472], abs=1e-6)


def test_safe_corr_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, None)], "x double, y double")
    assert df.agg(safe_corr("x", "y").alias("c")).first().c is None


def test_expanding_folds_example(spark):
    df = spark.createDataFrame([("s", i) for i in range(800)], "series string, date_id long")
    folds = expanding_folds(df, SeriesSpec(("series",), "date_id"))
    starts = folds.filter("role = 'valid'").groupBy("fold").agg(F.min("date_id").alias("v"), F.count("*").alias("n")).orderBy("fold").collect()
    assert [r.v for r in starts] == [135, 268, 401, 534, 667]
    assert {r.n for r in starts} == {133}


def test_random_split_exact_and_stable(spark):
    df = spark.createDataFrame([("a", i) for i in range(101)] + [("b", i) for i in range(7)], "series string, date_id long")
    spec = SeriesSpec(("series",), "date_id")
    one = random_split(df, spec, 123)
    two = random_split(df.repartition(5).orderBy(F.rand(9)), spec, 123)
    counts = {r.series: r.n for r in one.filter("split = 'valid'").groupBy("series").agg(F.count("*").alias("n")).collect()}
    assert counts == {"a": math.ceil(0.2 * 101), "b": math.ceil(0.2 * 7)}
    key = ["series", "date_id"]
    assert sorted(map(tuple, one.filter("split='valid'").select(*key).collect())) == sorted(
        map(tuple, two.filter("split='valid'").select(*key).collect())
    )
