"""Per-market statistics of the daily candles: drawdowns, rolling risk, buy-and-hold metrics,
history health and how well today's return predicts tomorrow's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import safe_corr, sharpe
from tidemark.operators.risk import drawdown, drawdown_signed
from tidemark.operators.scoring_quality import approx_auc, auc_from_midrank, hit_rate, with_midrank
from tidemark.operators.windows import lead, rolling_std_full
from tidemark.plans.candle_features import with_returns
from tidemark.spec import CANDLES

MIN_LABELLED = 240  # 180 test days plus 60 warm-up rows for a default backtest
FLAT_STD = 1e-6


def market_drawdowns(candles: DataFrame) -> DataFrame:
    """Buy-and-hold equity from the first candle (its NULL return counts as 0), running peak, drawdowns."""
    cum = CANDLES.cumulative()
    eq = with_returns(candles).select(
        "market", "date_kst", F.product(F.lit(1.0) + F.coalesce("ret_1", F.lit(0.0))).over(cum).alias("equity")
    )
    eq = eq.withColumn("peak", F.max("equity").over(cum))
    return eq.select(
        "market",
        "date_kst",
        "equity",
        "peak",
        drawdown("equity", "peak").alias("drawdown"),
        drawdown_signed("equity", "peak").alias("drawdown_signed"),
    )


def rolling_risk(candles: DataFrame, window: int = 60, periods: float = 252.0) -> DataFrame:
    """Trailing full-window annualized volatility and Sharpe ratio of the daily return."""
    w = CANDLES.trailing(window)
    r = F.col("ret_1")
    full = F.count(r).over(w) == window
    std = rolling_std_full(CANDLES, r, window)
    ann = F.lit(periods**0.5)
    return with_returns(candles).select(
        "market",
        "date_kst",
        (std * ann).alias("roll_vol"),
        F.when(full, F.try_divide(F.avg(r).over(w), std) * ann).alias("roll_sharpe"),
    )


def buy_and_hold_metrics(candles: DataFrame, periods: float = 365.0) -> DataFrame:
    """Per market over its non-NULL daily returns: vol, Sharpe, total return, CAGR, max drawdown."""
    cum = CANDLES.cumulative()
    rets = with_returns(candles).filter(F.col("ret_1").isNotNull()).select("market", "date_kst", "ret_1")
    rets = rets.withColumn("equity", F.product(F.lit(1.0) + F.col("ret_1")).over(cum))
    rets = rets.withColumn("dd", drawdown("equity", F.max("equity").over(cum)))
    vol = F.stddev_samp("ret_1")
    n = F.count(F.lit(1))
    total = F.max_by("equity", "date_kst") - F.lit(1.0)
    return rets.groupBy("market").agg(
        n.cast("long").alias("n_returns"),
        vol.alias("vol"),
        sharpe(F.avg("ret_1"), vol, periods).alias("sharpe"),
        total.alias("total_return"),
        (F.pow(F.lit(1.0) + total, F.lit(periods) / n) - F.lit(1.0)).alias("cagr"),
        F.max("dd").alias("max_drawdown"),
    )


def market_health(candles: DataFrame, min_labelled: int = MIN_LABELLED) -> DataFrame:
    """History length, date span and benchmark deviation per market, with 'enough' and 'flat' flags."""
    std = F.stddev_samp("ret_1")
    agg = with_returns(candles).groupBy("market").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.min("date_kst").alias("first_date"),
        F.max("date_kst").alias("last_date"),
        std.alias("bench_std"),
    )
    return agg.select(
        "market",
        "n_rows",
        "first_date",
        "last_date",
        (F.col("n_rows") - 1).alias("n_labelled"),
        ((F.col("n_rows") - 1) >= min_labelled).alias("enough"),
        "bench_std",
        F.coalesce(F.col("bench_std") < FLAT_STD, F.lit(False)).alias("flat"),
    )


def signal_rows(candles: DataFrame) -> DataFrame:
    """Rows where today's return (score) and tomorrow's return (target) both exist."""
    base = with_returns(candles).select("market", "date_kst", "ret_1", lead(CANDLES, "ret_1").alias("y_reg"))
    base = base.filter(F.col("ret_1").isNotNull() & F.col("y_reg").isNotNull())
    return base.withColumn("y_cls", (F.col("y_reg") > 0).cast("int"))


def signal_quality(candles: DataFrame) -> DataFrame:
    """Per market: accuracy, exact ROC AUC, RMSE and correlation of today's return against tomorrow's."""
    rows = with_midrank(signal_rows(candles), ["market"], "ret_1")
    return rows.groupBy("market").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        hit_rate(F.col("ret_1") > 0, "y_cls").alias("acc"),
        auc_from_midrank("y_cls").alias("auc"),
        F.sqrt(F.avg(F.pow(F.col("y_reg") - F.col("ret_1"), 2))).alias("rmse"),
        safe_corr("ret_1", "y_reg").alias("corr"),
    )


def approx_signal_auc(candles: DataFrame, bins: int = 1000) -> DataFrame:
    """Per market ROC AUC of today's return for tomorrow's direction, from binned counts."""
    return approx_auc(signal_rows(candles), ["market"], "ret_1", "y_cls", bins=bins).select("market", "n_rows", "auc_approx")
