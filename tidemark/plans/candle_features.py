"""Candle features: returns, candle shape, lags, full-window rolling statistics, exponential
means and next-day labels, per market in date order.

Lags and labels are one window stage on ``partitionBy(market).orderBy(date_kst)``; rolling
statistics and exponential means follow in a grouped pandas pass on the same clustering, so
the whole feature table costs one shuffle of the (small) candle table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import direction_label, pos_ln, rel_change, safe_div
from tidemark.operators.windows import Trailing, lag, lead, with_ema
from tidemark.spec import CANDLES, SeriesSpec

LAGS = (1, 2, 3, 5, 10)
ROLLING_WINDOWS = (5, 10, 20, 60)
EMA_SPANS = (10, 30, 60)

KEY = ["market", "date_kst"]

RETURN_COLUMNS = ["ret_1", "log_ret_1", "vol_chg", "val_chg"]
SHAPE_COLUMNS = ["hl_range", "oc_return"]
LAG_COLUMNS = [f"{base}_lag_{k}" for k in LAGS for base in ("ret", "vol_chg", "hl_range")]
ROLLING_COLUMNS = [
    name
    for w in ROLLING_WINDOWS
    for name in (f"ret_roll_mean_{w}", f"ret_roll_std_{w}", f"vol_roll_mean_{w}", f"hl_roll_mean_{w}")
]
EMA_COLUMNS = [name for s in EMA_SPANS for name in (f"ret_ewm_{s}", f"vol_ewm_{s}")]
# The 41 model features, in table order.
FEATURE_COLUMNS = ["hl_range", "oc_return", "vol_chg", "val_chg", *LAG_COLUMNS, *ROLLING_COLUMNS, *EMA_COLUMNS]
LABEL_COLUMNS = ["y_reg", "bench_next", "y_cls"]


def with_returns(candles: DataFrame, spec: SeriesSpec = CANDLES) -> DataFrame:
    """Add ret_1, log_ret_1, vol_chg and val_chg against the previous candle of the market."""
    return candles.select(
        "*",
        rel_change("close", lag(spec, "close", 1)).alias("ret_1"),
        (pos_ln("close") - pos_ln(lag(spec, "close", 1))).alias("log_ret_1"),
        rel_change("volume", lag(spec, "volume", 1)).alias("vol_chg"),
        rel_change("value", lag(spec, "value", 1)).alias("val_chg"),
    )


def shape_columns() -> list:
    """hl_range = (high - low) / close and oc_return = (close - open) / open, NULL on a zero divisor."""
    return [
        safe_div(F.col("high") - F.col("low"), F.col("close")).alias("hl_range"),
        safe_div(F.col("close") - F.col("open"), F.col("open")).alias("oc_return"),
    ]


def with_shape(candles: DataFrame) -> DataFrame:
    return candles.select("*", *shape_columns())


def lag_columns(spec: SeriesSpec = CANDLES) -> list:
    out = []
    for k in LAGS:
        out += [
            lag(spec, "ret_1", k).alias(f"ret_lag_{k}"),
            lag(spec, "vol_chg", k).alias(f"vol_chg_lag_{k}"),
            lag(spec, "hl_range", k).alias(f"hl_range_lag_{k}"),
        ]
    return out


def rolling_specs() -> list[Trailing]:
    out = []
    for w in ROLLING_WINDOWS:
        out += [
            Trailing("ret_1", w, "mean", True, f"ret_roll_mean_{w}"),
            Trailing("ret_1", w, "std", True, f"ret_roll_std_{w}"),
            Trailing("volume", w, "mean", True, f"vol_roll_mean_{w}"),
            Trailing("hl_range", w, "mean", True, f"hl_roll_mean_{w}"),
        ]
    return out


def ema_specs() -> list[tuple[str, int, str]]:
    return [spec for s in EMA_SPANS for spec in (("ret_1", s, f"ret_ewm_{s}"), ("volume", s, f"vol_ewm_{s}"))]


def base_frame(candles: DataFrame, spec: SeriesSpec = CANDLES) -> DataFrame:
    """Candles with returns and shape: the inputs of every derived feature."""
    return with_returns(candles.select("*", *shape_columns()), spec)


def daily_returns(candles: DataFrame) -> DataFrame:
    return with_returns(candles).select(*KEY, *RETURN_COLUMNS)


def candle_shape(candles: DataFrame) -> DataFrame:
    return candles.select(*KEY, *shape_columns())


def candle_lags(candles: DataFrame) -> DataFrame:
    return base_frame(candles).select(*KEY, *lag_columns())


def candle_rolling(candles: DataFrame) -> DataFrame:
    base = base_frame(candles).select(*KEY, "ret_1", "volume", "hl_range")
    return with_ema(base, CANDLES, [], rolling_specs()).select(*KEY, *ROLLING_COLUMNS)


def candle_ema(candles: DataFrame) -> DataFrame:
    base = daily_returns_with_volume(candles)
    return with_ema(base, CANDLES, ema_specs()).select(*KEY, *EMA_COLUMNS)


def daily_returns_with_volume(candles: DataFrame) -> DataFrame:
    return with_returns(candles).select(*KEY, "ret_1", "volume")


def label_columns(spec: SeriesSpec = CANDLES) -> list:
    nxt = lead(spec, "ret_1", 1)
    return [nxt.alias("y_reg"), nxt.alias("bench_next"), direction_label(nxt).alias("y_cls")]


def candle_features(
    candles: DataFrame, keep: tuple[str, ...] = (), spec: SeriesSpec = CANDLES, realized: bool = False
) -> DataFrame:
    """The 41 features plus y_reg, bench_next and y_cls for every series and day.

    ``keep`` names extra candle columns to carry along (for example ``ret_1`` or ``date_id``);
    ``realized`` adds ``realized_date``, the next candle's date, when the label is earned.
    ``spec`` keys the series (markets by default; per backtest request for request runs).
    No feature looks at a later row; only the labels do.
    """
    key = spec.cols
    base = base_frame(candles, spec)
    extra = [c for c in keep if c not in ("ret_1", "volume") and c not in key]
    more = [lead(spec, spec.order).alias("realized_date")] if realized else []
    windowed = base.select(
        *key,
        *extra,
        "ret_1",
        "volume",
        *SHAPE_COLUMNS,
        "vol_chg",
        "val_chg",
        *lag_columns(spec),
        *label_columns(spec),
        *more,
    )
    with_means = with_ema(windowed, spec, ema_specs(), rolling_specs())
    carried = [c for c in ("ret_1", "volume") if c in keep]
    return with_means.select(*key, *extra, *carried, *FEATURE_COLUMNS, *LABEL_COLUMNS, *(["realized_date"] if realized else []))


def forward_labels(candles: DataFrame) -> DataFrame:
    """Next day's return, its direction and the date on which it is earned."""
    spec = CANDLES
    base = with_returns(candles)
    nxt = lead(spec, "ret_1", 1)
    return base.select(
        *KEY,
        nxt.alias("bench_next"),
        lead(spec, "date_kst", 1).alias("realized_date"),
        direction_label(nxt).alias("y_cls"),
        nxt.isNotNull().alias("labelled"),
    )
