"""Null-safe column arithmetic.

Spark runs with ANSI mode on, where ``x / 0`` raises; pandas and NumPy give infinity.  These
builders return SQL NULL instead of raising or producing infinity or NaN, so a bad input row
never fails a job and never poisons an aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: ColumnOrName) -> Column:
    """NaN and +/-infinity become NULL; everything else is kept."""
    x = col(c)
    return F.when(F.isnan(x) | (x == F.lit(float("inf"))) | (x == F.lit(float("-inf"))), F.lit(None)).otherwise(x)


def safe_div(a: ColumnOrName, b: ColumnOrName) -> Column:
    """a / b, NULL when b is 0 or either side is NULL."""
    return F.try_divide(col(a), col(b))


def rel_change(cur: ColumnOrName, prev: ColumnOrName) -> Column:
    """cur / prev - 1, NULL for a zero or missing divisor."""
    return safe_div(cur, prev) - F.lit(1.0)


def pos_ln(c: ColumnOrName) -> Column:
    """Natural log of a positive value; NULL for values <= 0 (never -infinity)."""
    x = col(c)
    return F.when(x > 0, F.ln(x))


def clip(c: ColumnOrName, lo: float = 0.0, hi: float = 2.0) -> Column:
    """Bound to [lo, hi] while keeping NULL as NULL.

    ``greatest(lo, least(hi, NULL))`` would turn a missing value into ``lo``, so it is not used.
    """
    x = col(c)
    return F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)


def direction_label(r: ColumnOrName) -> Column:
    """1 when r > 0, else 0; NULL and zero both give 0."""
    return F.when(col(r) > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def day_of_cycle(t: ColumnOrName, period: int = 5) -> Column:
    """Position of a day index within a weekly cycle (date_id mod 5)."""
    return F.pmod(col(t), F.lit(period))


def index_to_date(t: ColumnOrName, origin: str = "2000-01-01") -> Column:
    """Turn a day offset into a date counted from ``origin``."""
    return F.date_add(F.to_date(F.lit(origin)), col(t).cast("int"))


def safe_corr(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Pearson correlation over rows where both are non-NULL, as an aggregate.

    NULL with fewer than two such rows or a constant side.  The built-in ``corr`` raises on a
    constant column under ANSI mode, so the co-moment form is used.
    """
    xx, yy = col(x), col(y)
    return F.try_divide(F.regr_sxy(yy, xx), F.sqrt(F.regr_sxx(yy, xx) * F.regr_syy(yy, xx)))


def sharpe(mean: Column, std: Column, periods: float) -> Column:
    """mean / std * sqrt(periods); 0 when the deviation is 0 or undefined."""
    return F.coalesce(F.try_divide(mean, std) * F.lit(periods**0.5), F.lit(0.0))
