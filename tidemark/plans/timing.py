"""Does a strategy's timing earn more than luck would?

Shifting a market's allocations against its returns, around the end, keeps both series whole and breaks only
their timing.  The mean return of every possible shift is the yardstick for the real one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import ship_package

#: Shifts count as equally good within this share of the mean absolute return.
TOLERANCE = 1e-9


def shifted_means(allocations: np.ndarray, returns: np.ndarray) -> np.ndarray:
    """Mean of allocation times return for every shift of the allocations, the unshifted one first."""
    products = np.fft.irfft(np.fft.rfft(allocations) * np.conj(np.fft.rfft(returns)), len(returns))
    return products / len(returns)


def timing_significance(ledger: DataFrame) -> DataFrame:
    """``n_days``, ``mean_ret``, ``mean_luck``, ``p_value`` and ``q_value`` of the momentum ledger of every market.

    ``p_value`` is the share of shifts that earn at least as much as the real timing.  ``q_value`` corrects it for
    the number of markets tested: the lowest false-discovery rate at which the market still counts as a discovery.
    A market's days, which the calendar bounds, travel in two arrays.
    """
    days = F.array_sort(F.collect_list(F.struct("date_kst", "allocation_raw", "bench_ret_next")))
    series = ledger.groupBy("market").agg(days.alias("days")).select("market", F.col("days.allocation_raw").alias("a"), F.col("days.bench_ret_next").alias("b"))

    def tested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for market, a, b in zip(*(c.to_pylist() for c in batch.columns)):
                a, b = np.array(a), np.array(b)
                means = shifted_means(a, b)
                as_good = means >= means[0] - TOLERANCE * np.abs(b).mean()
                rows.append((market, len(b), float((a * b).mean()), float(a.mean() * b.mean()), float(as_good.mean())))
            names = ["market", "n_days", "mean_ret", "mean_luck", "p_value"]
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    schema = pa.schema([("market", pa.string()), ("n_days", pa.int64()), *((n, pa.float64()) for n in ("mean_ret", "mean_luck", "p_value"))])
    ship_package(ledger.sparkSession)
    found = series.mapInArrow(tested, "market string, n_days long, mean_ret double, mean_luck double, p_value double")
    # one row per market is left, so a single ordering of all of them is small
    by_p = Window.orderBy("p_value")
    up_to = F.count("*").over(by_p.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    rate = found.withColumn("rate", F.col("p_value") * F.count("*").over(Window.partitionBy()) / up_to)
    q_value = F.min("rate").over(by_p.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    return rate.withColumn("q_value", q_value).drop("rate")
