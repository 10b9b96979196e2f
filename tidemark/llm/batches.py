"""Texts of an Arrow stream in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def text_slices(batches: Iterable[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that the texts of a slice hold about ``most`` bytes.

    A longer text is a slice of its own, so memory depends on the longest text and not on how many
    rows a batch has.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def with_columns(batch: pa.RecordBatch, drop: str, **columns) -> pa.RecordBatch:
    """The batch without one column and with others at its end."""
    kept = [n for n in batch.schema.names if n != drop]
    arrays = [batch.column(n) for n in kept] + [a if isinstance(a, pa.Array) else pa.array(a) for a in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, [*kept, *columns])
