"""Window features: lags, trailing statistics, exponential means and equity curves.

All trailing windows are row frames (``rowsBetween``) on one ``partitionBy(keys).orderBy(t)``
spec, so any mix of lags and frames in one ``select`` plans as one exchange, one sort and
consecutive Window operators.  Exponential means are recursive and no frame computes them; they
run in a grouped pandas pass over the same partitioning (:func:`with_ema`), so they add no
shuffle.  Feature tables have dozens of trailing statistics, which that pass finds for a whole
series at once: frames would add up every window of every row anew.  A series is one day per row and bounded by the calendar, so each group stays small.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import ColumnOrName, col
from tidemark.session import ship_package
from tidemark.spec import SeriesSpec


def lag(spec: SeriesSpec, x: ColumnOrName, k: int) -> Column:
    """Value k rows earlier in the series; NULL when fewer than k earlier rows exist."""
    return F.lag(col(x), k).over(spec.window())


def lead(spec: SeriesSpec, x: ColumnOrName, k: int = 1) -> Column:
    """Value k rows later in the series; NULL on the last k rows."""
    return F.lead(col(x), k).over(spec.window())


def rolling_mean_full(spec: SeriesSpec, x: ColumnOrName, n: int) -> Column:
    """Mean of the row and n - 1 before it; NULL unless all n rows exist with non-NULL values."""
    w = spec.trailing(n)
    return F.when(F.count(col(x)).over(w) == n, F.avg(col(x)).over(w))


def rolling_std_full(spec: SeriesSpec, x: ColumnOrName, n: int) -> Column:
    """Sample deviation over a full window of n non-NULL rows, else NULL."""
    w = spec.trailing(n)
    return F.when(F.count(col(x)).over(w) == n, F.stddev_samp(col(x)).over(w))


def rolling_mean_partial(spec: SeriesSpec, x: ColumnOrName, n: int) -> Column:
    """Mean of the non-NULL values among the last n rows (short windows allowed)."""
    return F.avg(col(x)).over(spec.trailing(n))


def rolling_std_partial(spec: SeriesSpec, x: ColumnOrName, n: int) -> Column:
    """Sample deviation of the non-NULL values among the last n rows; NULL for one value."""
    return F.stddev_samp(col(x)).over(spec.trailing(n))


def running_product(spec: SeriesSpec, x: ColumnOrName) -> Column:
    """Cumulative product from the series' first row (an equity curve from 1 + r)."""
    return F.product(col(x)).over(spec.cumulative())


def running_max(spec: SeriesSpec, x: ColumnOrName) -> Column:
    return F.max(col(x)).over(spec.cumulative())


def ema_values(x: pd.Series, span: int) -> pd.Series:
    """Exponential mean with a = 2 / (span + 1) that holds through gaps.

    NULL before the first value, which it starts at; a value g rows after the previous one gives
    y = (d * y_prev + a * x) / (d + a) with d = (1 - a)^g; a NULL repeats y_prev.  This is pandas'
    ``ewm(span, adjust=False)`` with NaN kept in the positions.
    """
    return x.astype("float64").ewm(span=span, adjust=False).mean()


class Trailing(NamedTuple):
    """A ``mean`` or sample deviation (``std``) of the non-NULL values among a row and the ones before it, ``rows`` in all.

    ``full`` windows need all their values.
    """

    source: str
    rows: int
    how: str
    full: bool
    name: str


def trailing_values(x: pd.Series, rows: int, how: str, full: bool) -> np.ndarray:
    """The statistic for every row of one series, NaN where it is undefined."""
    values = np.concatenate([np.full(rows - 1, np.nan), x.to_numpy(np.float64, na_value=np.nan)])
    windows = np.lib.stride_tricks.sliding_window_view(values, rows)
    there = ~np.isnan(windows)
    count = there.sum(axis=1)
    enough = count >= (rows if full else 1 if how == "mean" else 2)
    with np.errstate(all="ignore"):
        if how == "mean":
            found = sum(np.where(there, windows, 0.0).T) / count  # first to last, as window frames add up
        else:  # relative to the largest value, so that equal values deviate by exactly 0
            above = np.where(there, windows - np.where(there, windows, -np.inf).max(axis=1, keepdims=True), 0.0)
            apart = np.where(there, above - (above.sum(axis=1) / count)[:, None], 0.0)
            found = np.sqrt((apart**2).sum(axis=1) / (count - 1))
    return np.where(enough, found, np.nan)


def with_ema(
    df: DataFrame, spec: SeriesSpec, specs: Sequence[tuple[str, int, str]], trailing: Sequence[Trailing] = ()
) -> DataFrame:
    """Append exponential means, and trailing statistics: ``specs`` lists (input column, span, output column).

    Runs ``applyInPandas`` grouped by the series keys.  When ``df`` comes out of windows on the
    same keys it is already clustered by them, so this adds no exchange.
    """
    out_schema = T.StructType(
        list(df.schema.fields) + [T.StructField(name, T.DoubleType(), True) for name in [s[2] for s in specs] + [t.name for t in trailing]]
    )
    order = spec.order
    plan = [(src, span, name) for src, span, name in specs]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        for src, span, name in plan:
            pdf[name] = ema_values(pdf[src], span)
        found = {t.name: trailing_values(pdf[t.source], t.rows, t.how, t.full) for t in trailing}
        return pd.concat([pdf, pd.DataFrame(found, index=pdf.index)], axis=1) if found else pdf

    ship_package(df.sparkSession)
    return df.groupBy(*spec.keys).applyInPandas(run, schema=out_schema)
