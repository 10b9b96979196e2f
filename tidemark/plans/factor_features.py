"""Engineered factor features, per series in date_id order.

Model form (``factor_features``): the 54 factors, ``day_of_cycle`` (date_id mod 5), and for
the bases M1, E1, V1, S1, P1, D1, I1 lags 1 and 5, trailing means and sample deviations over 5,
10 and 20 rows with short windows allowed, and exponential means with spans 10, 30 and 60; for
the pairs (M1, M2) ... (I1, I2) the difference and the shifted ratio a / (b' + 1e-6).

Analysis form (``analysis_features``, for correlation ranking): the same names, but trailing
statistics need full windows and ratios use the filled divisor a / coalesce(nullif(b, 0), 1e-6).

Lags share ``partitionBy(series).orderBy(date_id)``; trailing statistics and exponential means run
in one grouped pandas pass on that clustering.  A series spans at most the panel's fixed date range,
so each group is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import day_of_cycle
from tidemark.operators.windows import Trailing, lag, with_ema
from tidemark.sources.factors import FACTOR_COLUMNS
from tidemark.spec import FACTORS, SeriesSpec

BASES = ("M1", "E1", "V1", "S1", "P1", "D1", "I1")
PAIRS = (("M1", "M2"), ("E1", "E2"), ("V1", "V2"), ("S1", "S2"), ("I1", "I2"), ("P1", "P2"), ("D1", "D2"))
FACTOR_LAGS = (1, 5)
FACTOR_WINDOWS = (5, 10, 20)
FACTOR_SPANS = (10, 30, 60)
EPS = 1e-6


def base_names(b: str) -> list[str]:
    return (
        [f"{b}_lag_{k}" for k in FACTOR_LAGS]
        + [n for w in FACTOR_WINDOWS for n in (f"{b}_roll_mean_{w}", f"{b}_roll_std_{w}")]
        + [f"{b}_ema_{s}" for s in FACTOR_SPANS]
    )


ENGINEERED_COLUMNS = [n for b in BASES for n in base_names(b)]
PAIR_COLUMNS = [n for a, b in PAIRS for n in (f"{a}_div_{b}", f"{a}_minus_{b}")]
FEATURE_COLUMNS = [*FACTOR_COLUMNS, "day_of_cycle", *ENGINEERED_COLUMNS, *PAIR_COLUMNS]


def ratio_shifted(a, b):
    """a / (b' + 1e-6) with b' = 1e-6 where b = 0: a zero divisor divides by 2e-6; NULL stays NULL."""
    bb = F.when(F.col(b) == 0, F.lit(EPS)).otherwise(F.col(b))
    return F.try_divide(F.col(a), bb + F.lit(EPS))


def ratio_filled(a, b):
    """a / c with c = 1e-6 where b is 0 or NULL."""
    c = F.coalesce(F.when(F.col(b) != 0, F.col(b)), F.lit(EPS))
    return F.try_divide(F.col(a), c)


def pair_columns(form: str = "model") -> list:
    out = []
    for a, b in PAIRS:
        ratio = ratio_shifted(a, b) if form == "model" else ratio_filled(a, b)
        out += [ratio.alias(f"{a}_div_{b}"), (F.col(a) - F.col(b)).alias(f"{a}_minus_{b}")]
    return out


def _trailing_specs(full: bool) -> list[Trailing]:
    return [Trailing(b, w, how, full, f"{b}_roll_{how}_{w}") for b in BASES for w in FACTOR_WINDOWS for how in ("mean", "std")]


def _ema_specs() -> list[tuple[str, int, str]]:
    return [(b, s, f"{b}_ema_{s}") for b in BASES for s in FACTOR_SPANS]


def _features(rows: DataFrame, keep: list[str], full: bool, form: str, spec: SeriesSpec = FACTORS) -> DataFrame:
    extra = [c for c in keep if c not in FACTOR_COLUMNS and c not in spec.cols]
    windowed = rows.select(
        *spec.cols,
        *extra,
        *FACTOR_COLUMNS,
        day_of_cycle(spec.order).alias("day_of_cycle"),
        *[lag(spec, b, k).alias(f"{b}_lag_{k}") for b in BASES for k in FACTOR_LAGS],
        *pair_columns(form),
    )
    with_means = with_ema(windowed, spec, _ema_specs(), _trailing_specs(full))
    return with_means.select(*spec.cols, *extra, *FEATURE_COLUMNS)


def factor_features(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Model-form features for every row; ``keep`` carries extra columns (targets, split, ...)."""
    return _features(rows, keep or [], full=False, form="model")


def analysis_features(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Analysis-form features (full windows, filled ratios) for correlation ranking."""
    return _features(rows, keep or [], full=True, form="analysis")
