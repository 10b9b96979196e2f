"""Return-to-allocation rules.

An allocation is a leverage in [0, 2]: 0 is out of the market, 1 is the benchmark and 2 is
double exposure.  Every rule keeps NULL in, NULL out unless it states a fallback; a failed
model is handled explicitly by :func:`blend` and the members' fallbacks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.columns import ColumnOrName, clip, col

# Constants of the rules, as fixed by the strategies that use them.
LINEAR_SLOPE = 50.0  # allocation = 1 + 50 * excess return
MOMENTUM_DEAD_ZONE = 0.0005  # |return| below this keeps the benchmark weight
PROPORTIONAL_SCALE = 400.0  # allocation = 400 * predicted excess return
TANH_RETURN_CONFIDENCE = 250.0
PROBA_DEAD_ZONE = 0.02  # candle classifier: |p - 0.5| below this keeps weight 1
PROBA_CONFIDENCE = 4.0
ENSEMBLE_PROBA_DEAD_ZONE = 0.015  # factor classifier member
ENSEMBLE_PROBA_CONFIDENCE = 6.0
THRESHOLD_TAU = 9.43717e-05  # threshold rule: invest alpha when the prediction exceeds tau
THRESHOLD_ALPHA = 0.600132


def alloc_linear(r: ColumnOrName, slope: float = LINEAR_SLOPE) -> Column:
    """clip(1 + slope * r)."""
    return clip(F.lit(1.0) + F.lit(slope) * col(r))


def alloc_dead_zone(r: ColumnOrName, dead_zone: float = MOMENTUM_DEAD_ZONE, slope: float = LINEAR_SLOPE) -> Column:
    """1 inside the dead zone |r| < dead_zone, else :func:`alloc_linear`."""
    x = col(r)
    return F.when(F.abs(x) < dead_zone, F.lit(1.0)).otherwise(alloc_linear(x, slope))


def alloc_proportional(r: ColumnOrName, scale: float = PROPORTIONAL_SCALE) -> Column:
    """clip(scale * r), centred on 0 rather than on the benchmark weight."""
    return clip(F.lit(scale) * col(r))


def alloc_tanh_return(
    r: ColumnOrName, dead_zone: float = MOMENTUM_DEAD_ZONE, confidence: float = TANH_RETURN_CONFIDENCE
) -> Column:
    """1 when |r| < dead_zone, else clip(1 + tanh(confidence * r))."""
    x = col(r)
    return F.when(F.abs(x) < dead_zone, F.lit(1.0)).otherwise(clip(F.lit(1.0) + F.tanh(F.lit(confidence) * x)))


def alloc_tanh_proba(
    p: ColumnOrName, dead_zone: float = PROBA_DEAD_ZONE, confidence: float = PROBA_CONFIDENCE, bound_p: bool = True
) -> Column:
    """Probability of an up day to allocation: 1 inside |p - 0.5| < dead_zone, else clip(1 + tanh(c * (p - 0.5)))."""
    pp = clip(col(p), 0.0, 1.0) if bound_p else col(p)
    edge = pp - F.lit(0.5)
    return F.when(F.abs(edge) < dead_zone, F.lit(1.0)).otherwise(clip(F.lit(1.0) + F.tanh(F.lit(confidence) * edge)))


def alloc_threshold(r: ColumnOrName, tau: float = THRESHOLD_TAU, alpha: float = THRESHOLD_ALPHA) -> Column:
    """alpha when r > tau, else 0 (a NULL prediction also gives 0), bounded to [0, 2]."""
    return clip(F.when(col(r) > tau, F.lit(alpha)).otherwise(F.lit(0.0)))


def blend(members: Sequence[ColumnOrName], weights: Sequence[float]) -> Column:
    """Weighted mean of member allocations, bounded to [0, 2].

    When the weights sum to 0 or less the first member alone counts.  Members must already carry
    their fallbacks (see :func:`with_fallback`).
    """
    total = float(sum(weights))
    if total <= 0:
        return clip(col(members[0]))
    acc = None
    for m, w in zip(members, weights):
        if w == 0:
            continue
        term = F.lit(float(w)) * col(m)
        acc = term if acc is None else acc + term
    return clip(acc / F.lit(total))


def with_fallback(c: ColumnOrName, fallback: ColumnOrName | float) -> Column:
    """A failed (NULL) member takes its fallback value."""
    fb = F.lit(fallback) if isinstance(fallback, (int, float)) else col(fallback)
    return F.coalesce(col(c), fb)
