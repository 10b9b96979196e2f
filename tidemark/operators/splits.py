"""Train / validation splits per series, as columns rather than separate frames.

Every split is a window over one series: a row number in time order and the series length
``count(*) over partitionBy(keys)``.  Random membership is a rank by a seeded hash of the row's
key, so it depends only on the seed and the key, never on partitioning or input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.spec import SeriesSpec


def _desc_number(spec: SeriesSpec):
    return F.row_number().over(Window.partitionBy(*spec.keys).orderBy(F.col(spec.order).desc()))


def holdout_split(rows: DataFrame, spec: SeriesSpec, test_days: int | str = 180, min_train: int = 60) -> DataFrame:
    """The last ``test_days`` rows of each series are 'test', earlier ones 'train'.

    Series with fewer than ``test_days + min_train`` rows get no rows.  ``test_days`` may name a
    column holding each series' own holdout length.
    """
    td = F.col(test_days) if isinstance(test_days, str) else F.lit(test_days)
    n = F.count(F.lit(1)).over(spec.whole())
    out = rows.withColumn("_n", n).withColumn("_from_end", _desc_number(spec))
    out = out.filter(F.col("_n") >= td + F.lit(min_train))
    return out.withColumn("split", F.when(F.col("_from_end") <= td, "test").otherwise("train")).drop("_n", "_from_end")


def split_by_date(rows: DataFrame, date: str, test_days: int = 180, min_train: int = 60) -> DataFrame:
    """One cut for all series: rows of the ``test_days`` latest dates are 'test', those of earlier dates 'train'.

    Fewer than ``test_days + min_train`` different dates give no rows.  Only the first test date reaches the
    driver; the dates themselves are bounded by the calendar.
    """
    dates = rows.select(date).distinct().orderBy(F.desc(date))
    first, count = dates.limit(test_days).agg(F.min(date), F.count(date)).first()
    enough = count == test_days and dates.count() >= test_days + min_train
    cut = F.when(F.col(date) >= F.lit(first), "test").otherwise("train")
    return rows.withColumn("split", cut).where(F.lit(enough))


def recent_rows(rows: DataFrame, spec: SeriesSpec, n: int = 800) -> DataFrame:
    """The n latest rows of each series with from_end = 1 for the latest (all rows of a shorter series)."""
    return rows.withColumn("from_end", _desc_number(spec).cast("long")).filter(F.col("from_end") <= n)


def fraction_split(rows: DataFrame, spec: SeriesSpec, fraction: float = 0.8) -> DataFrame:
    """The first floor(fraction * n) rows of each series train; the rest are 'valid'."""
    rn = F.row_number().over(spec.window())
    n = F.count(F.lit(1)).over(spec.whole())
    return rows.withColumn("split", F.when(rn <= F.floor(F.lit(fraction) * n), "train").otherwise("valid"))


def random_split(rows: DataFrame, spec: SeriesSpec, seed: int = 123, valid_fraction: float = 0.2) -> DataFrame:
    """Exactly ceil(valid_fraction * n) rows per series are 'valid', chosen by a seeded hash of the key."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in spec.keys], F.col(spec.order))
    rank = F.row_number().over(Window.partitionBy(*spec.keys).orderBy(h, F.col(spec.order)))
    n = F.count(F.lit(1)).over(spec.whole())
    return rows.withColumn("split", F.when(rank <= F.ceil(F.lit(valid_fraction) * n), "valid").otherwise("train"))


def expanding_folds(rows: DataFrame, spec: SeriesSpec, n_splits: int = 5) -> DataFrame:
    """Expanding time folds: with s = floor(n / (n_splits + 1)), fold f validates on rows
    [v, v + s) where v = n - (n_splits - f) * s and trains on rows below v.

    Returns one row per (series, fold, row) the fold uses, with ``fold`` and ``role``.  Series with
    s = 0 get no rows.
    """
    rn = (F.row_number().over(spec.window()) - 1).cast("long")
    n = F.count(F.lit(1)).over(spec.whole())
    numbered = rows.withColumn("_rn", rn).withColumn("_n", n)
    numbered = numbered.withColumn("_s", F.floor(F.col("_n") / F.lit(n_splits + 1)))
    numbered = numbered.filter(F.col("_s") > 0)
    folds = numbered.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))))
    folds = folds.withColumn("fold", F.col("fold").cast("int"))
    v = F.col("_n") - (F.lit(n_splits) - F.col("fold")) * F.col("_s")
    folds = folds.withColumn("_v", v).filter(F.col("_rn") < F.col("_v") + F.col("_s"))
    folds = folds.withColumn("role", F.when(F.col("_rn") < F.col("_v"), "train").otherwise("valid"))
    return folds.drop("_rn", "_n", "_s", "_v")
