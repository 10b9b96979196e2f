"""Allocations for the scoring feed: momentum sizing, the rule catalogue, the fixed-weight blend,
realized P&L and column alignment with a series' training columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.allocation import (
    alloc_dead_zone,
    alloc_linear,
    alloc_proportional,
    alloc_tanh_return,
    alloc_threshold,
    blend,
    with_fallback,
)
from tidemark.operators.windows import lead
from tidemark.sources.factors import FACTOR_COLUMNS
from tidemark.spec import FACTORS

# Fixed ensemble weights: classifier member, scaled-return member, raw-factor member.
ENSEMBLE_WEIGHTS = (0.7, 0.3, 0.0)


def momentum_signal(scoring: DataFrame) -> DataFrame:
    """signal = the previous day's excess return, or lagged_forward_returns - risk-free rate when the
    excess column is absent, or 0; each NULL operand counts as 0."""
    if "lagged_market_forward_excess_returns" in scoring.columns:
        sig = F.coalesce(F.col("lagged_market_forward_excess_returns"), F.lit(0.0))
    elif "lagged_forward_returns" in scoring.columns and "risk_free_rate" in scoring.columns:
        sig = F.coalesce(F.col("lagged_forward_returns"), F.lit(0.0)) - F.coalesce(F.col("risk_free_rate"), F.lit(0.0))
    else:
        sig = F.lit(0.0)
    return scoring.withColumn("signal", sig)


def momentum_allocations(scoring: DataFrame) -> DataFrame:
    """One allocation in [0, 2] per scoring row from its lagged excess return (dead-zone linear rule)."""
    return momentum_signal(scoring).select("series", "date_id", "signal", alloc_dead_zone("signal").alias("allocation"))


def allocation_rules(scoring: DataFrame) -> DataFrame:
    """The allocation rules side by side on the same momentum signal."""
    s = momentum_signal(scoring)
    return s.select(
        "series",
        "date_id",
        alloc_linear("signal").alias("alloc_linear"),
        alloc_dead_zone("signal").alias("alloc_dead_zone"),
        alloc_proportional("signal").alias("alloc_proportional"),
        alloc_tanh_return("signal").alias("alloc_tanh_return"),
        alloc_threshold("signal").alias("alloc_threshold"),
    )


def blend_members(members: DataFrame, c: str = "c", x: str = "x", g: str = "g") -> DataFrame:
    """Blend member allocations with the fixed weights after fallbacks: c -> 1, x -> 0, g -> c."""
    cc = with_fallback(c, 1.0)
    filled = members.withColumn("_c", cc).withColumn("_x", with_fallback(x, 0.0)).withColumn("_g", with_fallback(g, "_c"))
    return filled.withColumn("allocation", blend(["_c", "_x", "_g"], ENSEMBLE_WEIGHTS)).drop("_c", "_x", "_g")


def ensemble_blend(scoring: DataFrame) -> DataFrame:
    """The blend on rule-based stand-in members: tanh-return (c), threshold (x), proportional (g)."""
    rules = allocation_rules(scoring).select(
        "series",
        "date_id",
        F.col("alloc_tanh_return").alias("c"),
        F.col("alloc_threshold").alias("x"),
        F.col("alloc_proportional").alias("g"),
    )
    return blend_members(rules).select("series", "date_id", "allocation")


def realized_pnl(scoring: DataFrame) -> DataFrame:
    """Each allocation joined to the return realized on the next day (read from date_id + 1's row)."""
    alloc = momentum_signal(scoring).withColumn("allocation", alloc_dead_zone("signal"))
    nxt_id = lead(FACTORS, "date_id")
    is_next = nxt_id == F.col("date_id") + 1
    out = alloc.select(
        "series",
        "date_id",
        "allocation",
        F.when(is_next, lead(FACTORS, "lagged_forward_returns")).alias("realized_return"),
        F.when(is_next, lead(FACTORS, "lagged_market_forward_excess_returns")).alias("excess_return"),
    )
    return out.select(
        "series",
        "date_id",
        "allocation",
        "realized_return",
        (F.col("allocation") * F.col("realized_return")).alias("strategy_return"),
        "excess_return",
    )


def allocation_summary(scoring: DataFrame) -> DataFrame:
    """Per series: allocation mean/min/max, benchmark mean/population std/max and neutral days."""
    rows = momentum_allocations(scoring).join(scoring.select("series", "date_id", "lagged_forward_returns"), ["series", "date_id"])
    b = F.col("lagged_forward_returns")
    return rows.groupBy("series").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.avg("allocation").alias("alloc_mean"),
        F.min("allocation").alias("alloc_min"),
        F.max("allocation").alias("alloc_max"),
        F.avg(b).alias("bench_mean"),
        F.stddev_pop(b).alias("bench_std"),
        F.max(b).alias("bench_max"),
        F.sum((F.col("allocation") == 1.0).cast("long")).alias("n_neutral"),
    )


def align_columns(scoring: DataFrame, kept: DataFrame) -> DataFrame:
    """Scoring rows with exactly the series' training columns (``kept``: series, names), 0 for NULL."""
    values = F.map_from_arrays(F.array(*[F.lit(c) for c in FACTOR_COLUMNS]), F.array(*[F.col(c) for c in FACTOR_COLUMNS]))
    rows = scoring.select("series", "date_id", values.alias("_m")).join(kept, "series")
    return rows.select(
        "series",
        "date_id",
        "names",
        F.transform("names", lambda n: F.coalesce(F.element_at(F.col("_m"), n), F.lit(0.0))).alias("values"),
    )
