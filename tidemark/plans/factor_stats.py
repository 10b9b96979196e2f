"""Per-series statistics of the factor panel: health, sparsity, fill values, standardization,
correlation ranking and the buy-and-hold versus momentum comparison.

Per-column statistics are computed wide (one aggregate per column in a single ``groupBy``,
partially aggregated before the shuffle) and only the small per-series result is unpivoted into
one row per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.allocation import alloc_dead_zone
from tidemark.functions.columns import safe_corr, sharpe
from tidemark.operators.risk import drawdown_signed
from tidemark.operators.splits import fraction_split
from tidemark.plans.factor_features import FEATURE_COLUMNS as MODEL_FEATURES
from tidemark.plans.factor_features import analysis_features
from tidemark.sources.factors import FACTOR_COLUMNS, TEXT_COLUMNS
from tidemark.spec import FACTORS

TARGET = "market_forward_excess_returns"
MIN_LABELLED = 240
FLAT_STD = 1e-6


def _unpivot(wide: DataFrame, keys: list[str], names: list[str], fields: dict[str, str]) -> DataFrame:
    """Turn per-column aggregates named ``<column>__<field>`` into one row per column."""
    items = [
        F.struct(F.lit(n).alias("column_name"), *[F.col(f"`{n}__{f}`").alias(f) for f in fields]) for n in names
    ]
    out = wide.select(*keys, F.explode(F.array(*items)).alias("_c"))
    return out.select(*keys, "_c.column_name", *[F.col(f"_c.{f}").cast(t).alias(f) for f, t in fields.items()])


def series_health(panel: DataFrame, min_labelled: int = MIN_LABELLED) -> DataFrame:
    """Rows, date span, labelled rows, target deviation and populated factor columns per series."""
    populated = sum((F.count(c) > 0).cast("long") for c in FACTOR_COLUMNS)
    agg = panel.groupBy("series").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.min("date_id").alias("first_date_id"),
        F.max("date_id").alias("last_date_id"),
        F.count(TARGET).cast("long").alias("n_labelled"),
        F.stddev_samp(TARGET).alias("target_std"),
        populated.alias("n_feature_cols"),
    )
    return agg.select(
        "series",
        "n_rows",
        "first_date_id",
        "last_date_id",
        "n_labelled",
        (F.col("n_labelled") >= min_labelled).alias("enough"),
        "target_std",
        F.coalesce(F.col("target_std") < FLAT_STD, F.lit(False)).alias("flat"),
        F.col("n_feature_cols").cast("long"),
    )


def sparse_columns(panel: DataFrame) -> DataFrame:
    """Null share per series and factor column, and whether it survives the < 0.5 and <= 0.5 rules."""
    wide = panel.groupBy("series").agg(*[F.avg(F.col(c).isNull().cast("double")).alias(f"{c}__null_frac") for c in FACTOR_COLUMNS])
    long = _unpivot(wide, ["series"], FACTOR_COLUMNS, {"null_frac": "double"})
    return long.select(
        "series",
        "column_name",
        "null_frac",
        (F.col("null_frac") < 0.5).alias("keep_strict"),
        (F.col("null_frac") <= 0.5).alias("keep_loose"),
    )


def kept_columns(panel: DataFrame, rule: str = "keep_loose") -> DataFrame:
    """Per series, the array of factor columns that survive a pruning rule, in factor order."""
    flags = panel.groupBy("series").agg(*[(F.avg(F.col(c).isNull().cast("double"))).alias(c) for c in FACTOR_COLUMNS])
    limit = (lambda x: x <= 0.5) if rule == "keep_loose" else (lambda x: x < 0.5)
    names = F.array(*[F.when(limit(F.col(c)), F.lit(c)) for c in FACTOR_COLUMNS])
    return flags.select("series", F.filter(names, lambda n: n.isNotNull()).alias("names"))


def fill_values(panel: DataFrame, raw_text: DataFrame, split: DataFrame | None = None) -> DataFrame:
    """Per series and factor column: mean, exact median and (text columns) the most frequent raw text.

    Only 'train' rows of ``split`` (series, date_id, split) count; with no split all rows count.
    """
    rows = panel
    text = raw_text.dropDuplicates(["series", "date_id"]).select("series", "date_id", *[F.col(c).alias(f"{c}__raw") for c in TEXT_COLUMNS])
    rows = rows.join(text, ["series", "date_id"], "left")
    if split is not None:
        rows = rows.join(split.filter(F.col("split") == "train").select("series", "date_id"), ["series", "date_id"])
    aggs = []
    for c in FACTOR_COLUMNS:
        aggs += [F.avg(c).alias(f"{c}__fill_mean"), F.median(c).alias(f"{c}__fill_median")]
        if c in TEXT_COLUMNS:
            aggs.append(F.mode(F.col(f"{c}__raw"), deterministic=True).alias(f"{c}__fill_mode"))
        else:
            aggs.append(F.lit(None).cast("string").alias(f"{c}__fill_mode"))
    wide = rows.groupBy("series").agg(*aggs)
    return _unpivot(wide, ["series"], FACTOR_COLUMNS, {"fill_mean": "double", "fill_median": "double", "fill_mode": "string"})


def impute_fill_values(panel: DataFrame, raw: DataFrame) -> DataFrame:
    """Fill values fitted on the first 80% of each series (the training rows)."""
    split = fraction_split(panel.select("series", "date_id"), FACTORS)
    return fill_values(panel, raw, split)


def approx_medians(panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per series and column an approximate median from a mergeable quantile sketch.

    ``percentile_approx`` returns an observed value whose rank error is at most n / accuracy, so
    the default keeps it within 0.01 * n of the middle rank.
    """
    aggs = []
    for c in FACTOR_COLUMNS:
        aggs += [F.count(c).alias(f"{c}__n_values"), F.percentile_approx(c, 0.5, accuracy).alias(f"{c}__median_approx")]
    wide = panel.groupBy("series").agg(*aggs)
    return _unpivot(wide, ["series"], FACTOR_COLUMNS, {"n_values": "long", "median_approx": "double"})


def standardize(rows: DataFrame, columns: list[str], train: Column, keys: list[str] | None = None) -> DataFrame:
    """(x - mean) / deviation per series with mean and population deviation of training rows.

    A deviation of 0 or NULL becomes 1 and a NULL mean 0; NULL x stays NULL.  The statistics are
    one partially aggregated row per series, joined back on the series key (the rows are already
    clustered by it, and the statistics side grows with the number of series, not rows).
    """
    keys = keys or ["series"]
    stats = rows.groupBy(*keys).agg(
        *[
            agg
            for c in columns
            for agg in (
                F.coalesce(F.avg(F.when(train, F.col(c))), F.lit(0.0)).alias(f"{c}__mean"),
                F.stddev_pop(F.when(train, F.col(c))).alias(f"{c}__sd"),
            )
        ]
    )
    joined = rows.join(stats, keys)
    out = []
    for c in columns:
        sd = F.col(f"{c}__sd")
        dev = F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
        out.append(((F.col(c) - F.col(f"{c}__mean")) / dev).alias(c))
    return joined.select(*[k for k in rows.columns if k not in columns], *out)


def standardize_factors(panel: DataFrame) -> DataFrame:
    """Every factor standardized per series with statistics of the first 80% of its rows."""
    split = fraction_split(panel, FACTORS)
    out = standardize(split, FACTOR_COLUMNS, F.col("split") == "train")
    return out.select("series", "date_id", *FACTOR_COLUMNS)


def _momentum_leg(panel: DataFrame) -> DataFrame:
    """Rows with a benchmark return b and the momentum allocation a from the previous row's excess return."""
    prev = F.coalesce(F.lag(TARGET, 1).over(FACTORS.window()), F.lit(0.0))
    rows = panel.select("series", "date_id", F.col("forward_returns").alias("b"), alloc_dead_zone(prev).alias("a"))
    return rows.filter(F.col("b").isNotNull())


def momentum_vol_scale(panel: DataFrame, ratio: float = 1.2) -> DataFrame:
    """The scale that would hold the momentum strategy's volatility, per series."""
    return vol_scale(_momentum_leg(panel), ratio)


def vol_scale(rows: DataFrame, ratio: float = 1.2) -> DataFrame:
    """Leverage scale min(1, ratio * sd(b) / sd(a * b)) per series with population deviations.

    ``rows`` hold allocations ``a`` and benchmark returns ``b``.
    """
    agg = rows.groupBy("series").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.stddev_pop("b").alias("std_bench"),
        F.stddev_pop(F.col("a") * F.col("b")).alias("std_strat"),
    )
    scale = F.when((F.col("std_bench") == 0) | (F.col("std_strat") == 0), F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), F.lit(ratio) * F.col("std_bench") / F.col("std_strat"))
    )
    return agg.select("series", "n_rows", "std_bench", "std_strat", scale.alias("vol_scale"))


def lagged_targets(panel: DataFrame) -> DataFrame:
    """The three targets of each series' previous row, under the names that the scoring feed gives them.

    The panel lacks these columns; with them, a model can learn from what the feed will offer.
    """
    lagged = [F.lag(c, 1).over(FACTORS.window()).alias(f"lagged_{c}") for c in ("forward_returns", "risk_free_rate", TARGET)]
    return panel.select("series", "date_id", *lagged)


def performance_table(panel: DataFrame, periods: float = 252.0) -> DataFrame:
    """Growth rate, volatility, Sharpe and max drawdown (<= 0) of buy-and-hold and momentum per series."""
    return leg_performance(_momentum_leg(panel), periods)


def leg_performance(rows: DataFrame, periods: float = 252.0) -> DataFrame:
    """The same figures for any strategy: rows hold its allocations ``a`` and benchmark returns ``b``."""
    legs = rows.select(
        "series",
        "date_id",
        F.explode(
            F.array(
                F.struct(F.lit("benchmark").alias("leg"), F.col("b").alias("r")),
                F.struct(F.lit("strategy").alias("leg"), (F.col("a") * F.col("b")).alias("r")),
            )
        ).alias("l"),
    ).select("series", "date_id", "l.leg", "l.r")
    w = Window.partitionBy("series", "leg").orderBy("date_id").rowsBetween(Window.unboundedPreceding, 0)
    legs = legs.withColumn("equity", F.product(F.lit(1.0) + F.col("r")).over(w))
    legs = legs.withColumn("dd", drawdown_signed("equity", F.max("equity").over(w)))
    n = F.count(F.lit(1))
    std = F.stddev_samp("r")
    return legs.groupBy("series", "leg").agg(
        n.cast("long").alias("n_rows"),
        (F.pow(F.max_by("equity", "date_id"), F.lit(periods) / n) - F.lit(1.0)).alias("cagr"),
        (std * F.lit(periods**0.5)).alias("volatility"),
        sharpe(F.avg("r"), std, periods).alias("sharpe"),
        F.min("dd").alias("max_drawdown"),
    )


ANALYSIS_CANDIDATES = MODEL_FEATURES  # same names; the analysis form changes windows and ratios


def correlation_report(panel: DataFrame) -> DataFrame:
    """Every raw and engineered factor ranked per series by |Pearson r| with the excess return."""
    feats = analysis_features(panel, keep=[TARGET]).filter(F.col(TARGET).isNotNull())
    # one (feature, value) pair per row and candidate; the correlation aggregate is combined
    # map-side per (series, feature), so only small partial sums are shuffled
    pairs = feats.select(
        "series",
        F.col(TARGET).alias("_y"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in ANALYSIS_CANDIDATES])).alias("_p"),
    )
    long = pairs.groupBy("series", F.col("_p.feature").alias("column_name")).agg(safe_corr("_p.x", "_y").alias("corr"))
    long = long.filter(F.col("corr").isNotNull())
    family = F.lit("raw")
    for fam in ("interaction", "ema", "roll_std", "roll_mean", "lag"):
        if fam == "interaction":
            cond = F.col("feature").contains("div") | F.col("feature").contains("minus")
        else:
            cond = F.col("feature").contains(fam)
        family = F.when(cond, F.lit(fam)).otherwise(family)
    long = long.withColumnRenamed("column_name", "feature").withColumn("family", family)
    long = long.withColumn("abs_corr", F.abs("corr"))
    rank = F.row_number().over(Window.partitionBy("series").orderBy(F.col("abs_corr").desc(), F.col("feature")))
    return long.select("series", "feature", "family", "corr", "abs_corr", rank.cast("long").alias("rank"))


def family_correlation(report: DataFrame) -> DataFrame:
    """Mean |r| and feature count per series and family present in the report."""
    return report.groupBy("series", "family").agg(
        F.avg("abs_corr").alias("mean_abs_corr"), F.count(F.lit(1)).cast("long").alias("n_features")
    )


def pair_features(panel: DataFrame) -> DataFrame:
    """Differences and both ratio forms of the paired factors."""
    from tidemark.plans.factor_features import PAIRS, ratio_filled, ratio_shifted

    cols = []
    for a, b in PAIRS:
        cols += [ratio_shifted(a, b).alias(f"{a}_div_{b}"), (F.col(a) - F.col(b)).alias(f"{a}_minus_{b}")]
    cols += [ratio_filled(a, b).alias(f"{a}_divfill_{b}") for a, b in PAIRS]
    return panel.select("series", "date_id", *cols)

