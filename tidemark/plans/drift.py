"""How far the scoring feed has moved away from the panel that models learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.factors import FACTOR_COLUMNS


def _long(rows: DataFrame, in_panel: bool) -> DataFrame:
    values = F.posexplode(F.array(*FACTOR_COLUMNS)).alias("place", "x")
    return rows.select("series", F.lit(in_panel).alias("in_panel"), values)


def factor_drift(panel: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per series of the feed and factor.

    ``n_panel`` and ``n_feed`` count values, ``null_panel`` and ``null_feed`` are the shares of rows
    without one.  ``ks`` is the Kolmogorov-Smirnov distance of the two samples; ``mean_shift`` the
    difference of their means in deviations of the panel.  Both are null where a side has no values,
    ``mean_shift`` also where all panel values are equal.

    Equal values are counted before the shuffle, and running sums over them give both distribution
    functions, so no task holds the values of a series in memory.
    """
    known = panel.join(feed.select("series").distinct(), "series", "left_semi")
    values = _long(known, True).unionByName(_long(feed, False))
    old, new = F.when(F.col("in_panel"), F.col("x")), F.when(~F.col("in_panel"), F.col("x"))
    stats = values.groupBy("series", "place").agg(
        F.count(old).alias("n_panel"),
        F.count(new).alias("n_feed"),
        F.count_if("in_panel").alias("rows_panel"),
        F.count_if(~F.col("in_panel")).alias("rows_feed"),
        F.when(F.min(old) < F.max(old), (F.avg(new) - F.avg(old)) / F.nullif(F.stddev_pop(old), F.lit(0.0))).alias("mean_shift"),
    )
    counts = (
        values.where("x is not null")
        .groupBy("series", "place", "x")
        .agg(F.count_if("in_panel").alias("old"), F.count_if(~F.col("in_panel")).alias("new"))
    )
    up_to = Window.partitionBy("series", "place").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    below = counts.select("series", "place", F.sum("old").over(up_to).alias("old"), F.sum("new").over(up_to).alias("new"))
    apart = F.abs(F.try_divide("old", "n_panel") - F.try_divide("new", "n_feed"))
    distances = below.join(stats, ["series", "place"]).groupBy("series", "place").agg(F.max(apart).alias("ks"))
    names = F.array(*map(F.lit, FACTOR_COLUMNS))
    return stats.join(distances, ["series", "place"], "left").select(
        "series",
        F.get(names, F.col("place")).alias("column_name"),
        "n_panel",
        "n_feed",
        (1 - F.try_divide("n_panel", "rows_panel")).alias("null_panel"),
        (1 - F.try_divide("n_feed", "rows_feed")).alias("null_feed"),
        "ks",
        "mean_shift",
    )
