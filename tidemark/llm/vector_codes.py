"""Compress vectors to short codes: for each part of a vector, the number of a typical part.

Codebooks are found by k-means with integer arithmetic, so that results don't depend on how rows are
spread.  Most of a round's distances are never computed: each part keeps its closest entries, ordered by
lower bounds of their distances, and one more bound for all other entries.  When the entries have moved,
the bounds shrink by as much; a part whose own entry is still nearer than every bound keeps it.  Of the
others, only the entries that the bounds leave open are measured.  How many entries a part keeps follows
from how many the last round needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.tables import Stored
from tidemark.llm.vectors import matrix, packed, unpacked, usable
from tidemark.llm.words import broadcast_if_small

#: Components are taken in steps of 1 / SCALE; beyond LARGEST steps, distances would not be exact.
SCALE, LARGEST = 256, 1 << 20
#: Rows measured at once.
TOGETHER = 2048
#: Entries that a part keeps at first, and at least.
CLOSEST, FEWEST = 12, 4
#: Bounds are rounded; within this share they decide nothing.
SLACK = 1e-3


def distances(parts: np.ndarray, books: np.ndarray) -> np.ndarray:
    """Squared distances (parts, rows, entries) of all parts to all entries: whole numbers."""
    own = parts.transpose(1, 0, 2)
    apart = own @ (-2 * books.transpose(0, 2, 1))
    apart += (own * own).sum(axis=2)[:, :, None]
    apart += (books * books).sum(axis=2)[:, None, :]
    return apart.transpose(1, 0, 2)


@dataclass
class Bounds:
    """What is known of the entries near each part.

    ``near`` (cells, b) starts with a part's own entry.  ``least`` (cells, b) holds lower bounds of the
    distances to the entries after it, ascending; the last one holds for all entries that aren't listed.
    """

    near: np.ndarray
    least: np.ndarray

    @classmethod
    def measure(cls, apart: np.ndarray, keep: int) -> tuple[Bounds, np.ndarray]:
        """Bounds from all distances (cells, entries), and each cell's smallest one.  Ties go to the lower entry."""
        entries = apart.shape[1]
        keep = min(keep, entries)
        order = apart * entries + np.arange(entries)
        if keep < entries:
            order = np.partition(order, keep, axis=1)[:, : keep + 1]
        order.sort(axis=1)
        squares = order // entries
        least = np.full((len(apart), keep), np.inf, dtype=np.float32)
        least[:, : order.shape[1] - 1] = np.sqrt(squares[:, 1:])
        return cls((order[:, :keep] % entries).astype(np.uint8), least), squares[:, 0]

    def moved(self, by: np.ndarray) -> Bounds:
        """Bounds after each cell's entries (cells, entries) have moved so far."""
        least = self.least.copy()
        least[:, :-1] -= np.take_along_axis(by, self.near[:, 1:].astype(np.intp), axis=1)
        least[:, -1] -= by.max(axis=1)
        # ascending again: each bound also holds for the entries before it
        return Bounds(self.near, np.minimum.accumulate(least[:, ::-1], axis=1)[:, ::-1])


def reassign(cells: np.ndarray, book_of: np.ndarray, books: np.ndarray, moves: np.ndarray, old: Bounds) -> tuple[Bounds, np.ndarray, np.ndarray]:
    """New bounds and squared distances of cells (cells, components), and how many bounds each one needed.

    ``book_of`` names the codebook of each cell; ``moves`` is how far its entries went.
    """
    known = old.moved(moves[book_of])
    near, keep, entries = known.near.copy(), known.near.shape[1], books.shape[1]
    square = lambda at, which: ((cells[at, None] - books[book_of[at, None], which]) ** 2).sum(axis=2)
    every = np.arange(len(cells))
    own = square(every, near[:, :1])[:, 0]
    needed = (known.least <= (np.sqrt(own) * (1 + SLACK) + SLACK)[:, None]).sum(axis=1)

    some = np.flatnonzero((needed > 0) & (needed < keep))
    if len(some):
        # the own entry and those that the bounds leave open, measured exactly; the last bound keeps out the rest
        listed = near[some].astype(np.int64)
        order = square(some, listed) * entries + listed
        unread = np.arange(keep) > needed[some, None]
        first = np.where(unread, np.inf, order).argmin(axis=1)
        rows = np.arange(len(some))
        own[some] = order[rows, first] // entries
        after = np.where(np.arange(keep) == first[:, None], np.inf, order)
        by_distance = after.argsort(axis=1)[:, :-1]
        near[some, 0] = listed[rows, first]
        near[some, 1:] = np.take_along_axis(listed, by_distance, axis=1)
        least = np.sqrt(np.take_along_axis(after, by_distance, axis=1) // entries)
        known.least[some, :-1] = np.minimum(least, known.least[some, -1:])

    full = np.flatnonzero(needed == keep)
    for k in range(len(books)):
        at = full[book_of[full] == k]
        if len(at):
            fresh, own[at] = Bounds.measure(distances(cells[at, None], books[k : k + 1])[:, 0], keep)
            near[at], known.least[at] = fresh.near, fresh.least
    return Bounds(near, known.least), own, needed


class Totals:
    """Sums and counts of the parts at each entry, and how many bounds were needed how often."""

    def __init__(self, parts: int, entries: int, width: int) -> None:
        self.sums, self.needed = np.zeros((parts, entries, width + 1), dtype=np.int64), np.zeros(entries + 1, dtype=np.int64)

    def add(self, parts: np.ndarray, own: np.ndarray, needed: np.ndarray) -> None:
        n, count, width = parts.shape
        entries = self.sums.shape[1]
        places = (own + np.arange(count) * entries).ravel()
        for i in range(width):
            sums = np.bincount(places, parts[:, :, i].ravel(), self.sums[:, :, 0].size)
            self.sums[:, :, i] += sums.reshape(count, entries).astype(np.int64)
        self.sums[:, :, -1] += np.bincount(places, minlength=count * entries).reshape(count, entries)
        self.needed += np.bincount(needed, minlength=entries + 1)

    def rows(self) -> pa.RecordBatch:
        """Sums by part and entry; part -1 has the counts of needed bounds."""
        count, entries, _ = self.sums.shape
        part = np.r_[np.repeat(np.arange(count), entries), np.full(entries + 1, -1)].astype(np.int32)
        entry = np.r_[np.tile(np.arange(entries), count), np.arange(entries + 1)].astype(np.int32)
        values = [*self.sums.reshape(count * entries, -1).tolist(), *self.needed[:, None].tolist()]
        return pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(values, pa.list_(pa.int64()))], ["part", "entry", "sums"])


TOTALS = T.StructType().add("part", T.IntegerType()).add("entry", T.IntegerType()).add("sums", T.ArrayType(T.LongType()))
STATE = [T.StructField(n, T.BinaryType()) for n in ("numbers", "near", "least")]


def _whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    numbers = np.floor(matrix(vectors, width) * SCALE)
    if len(numbers) and np.abs(numbers).max() > LARGEST:
        raise ValueError(f"components beyond {LARGEST // SCALE} can't be compressed")
    return numbers


def _round(rows: DataFrame, books: np.ndarray, moves: np.ndarray | None, kept: int, keep: int) -> DataFrame:
    """Give each part its nearest entry.

    ``rows`` are vectors at first (``moves`` is None), later the result of the round before, with ``kept``
    entries a part.  A task's totals follow its rows.
    """
    parts, entries, width = books.shape
    first = moves is None
    carried = [rows.schema["vec_id"], rows.schema["label"]]
    schema = T.StructType([*carried, *STATE, *TOTALS])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = Totals(parts, entries, width)
        types = None
        for whole in batches:
            types = [whole.schema.field(n).type for n in ("vec_id", "label")]
            for start in range(0, whole.num_rows, TOGETHER):
                batch = whole.slice(start, TOGETHER)
                if first:
                    numbers = _whole_numbers(batch.column("embedding"), parts * width).astype(np.int32)
                    cut = numbers.reshape(-1, parts, width).astype(np.float64)
                    known, _ = Bounds.measure(distances(cut, books).reshape(-1, entries), keep)
                    needed = np.full(len(known.near), entries)
                else:
                    numbers = unpacked(batch.column("numbers"), "<i4", parts * width)
                    cut = numbers.reshape(-1, parts, width).astype(np.float64)
                    old = Bounds(*(unpacked(batch.column(n), t, parts, kept).reshape(-1, kept) for n, t in (("near", "u1"), ("least", "<f4"))))
                    book_of = np.tile(np.arange(parts), len(cut))
                    known, _, needed = reassign(cut.reshape(-1, width), book_of, books, moves, old)
                    known = Bounds(known.near[:, :keep], np.c_[known.least[:, : keep - 1], known.least[:, keep - 1 :].min(axis=1)])
                totals.add(cut, known.near[:, 0].reshape(-1, parts).astype(np.int64), needed)
                state = [packed(x.reshape(len(cut), -1)) for x in (numbers, known.near, known.least.astype("<f4"))]
                none = [pa.nulls(len(cut), t) for t in (pa.int32(), pa.int32(), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *state, *none], schema.names)
        if types:
            last = totals.rows()
            none = [pa.nulls(last.num_rows, t) for t in (*types, *[pa.binary()] * 3)]
            yield pa.RecordBatch.from_arrays([*none, *last.columns], schema.names)

    return rows.mapInArrow(run, schema)


def _moved(books: np.ndarray, rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Codebooks whose entries are the means of their parts, and how often each number of bounds was needed.

    What reaches the driver has the size of the codebooks.
    """
    width = books.shape[2]
    sums = [F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(width + 1)]
    books, needed = books.copy(), np.zeros(books.shape[1] + 1, dtype=np.int64)
    for part, entry, *values in rows.where("part is not null").groupBy("part", "entry").agg(*sums).collect():
        if part < 0:
            needed[entry] = values[0]
        elif values[-1]:
            books[part, entry] = [v // values[-1] for v in values[:-1]]
    return books, needed


def _coded(rows: DataFrame, books: np.ndarray, moves: np.ndarray, kept: int) -> DataFrame:
    """Codes and squared errors by the final codebooks."""
    parts, _, width = books.shape
    schema = T.StructType([rows.schema["vec_id"], rows.schema["label"]]).add("code", T.BinaryType()).add("error", T.LongType())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, TOGETHER):
                batch = whole.slice(start, TOGETHER)
                cells = unpacked(batch.column("numbers"), "<i4", width).astype(np.float64)
                old = Bounds(*(unpacked(batch.column(n), t, parts, kept).reshape(-1, kept) for n, t in (("near", "u1"), ("least", "<f4"))))
                known, own, _ = reassign(cells, np.tile(np.arange(parts), batch.num_rows), books, moves, old)
                error = own.reshape(-1, parts).sum(axis=1).astype(np.int64)
                columns = [batch.column("vec_id"), batch.column("label"), packed(known.near[:, 0].reshape(-1, parts)), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.where("part is null").mapInArrow(run, schema)


def books_text(books: np.ndarray) -> str:
    """All components by part, entry and position, joined by commas."""
    return ",".join(str(int(x)) for x in books.ravel())


def compress_vectors(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
    vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """Codes of vectors, and the codebooks (parts, entries, components) they refer to.

    The codes are a table of ``vec_id``, ``label``, ``code`` (binary, one byte a part), ``error`` (squared
    distance to what the code stands for, in steps of 1/256) and ``label_error`` (errors summed over rows with
    an equal label, null labels together).  Codebooks start as the parts of the vectors with the smallest ids
    and move to the means of their parts ``rounds`` times, rounded down; unused entries stay.

    Null vectors and those with null or infinite components or NaN are left out; repeated rows each have
    their code.  Shorter vectors count as ending in zeros, and all do if their length isn't a multiple
    of ``parts``.  A table without usable vectors gives no rows and codebooks without entries.
    """
    if not (1 <= entries <= 256 and rounds >= 1):
        raise ValueError("needs 1 to 256 entries, as a code has one byte for each part, and a round at least")
    rows = vectors.where(usable(vector)).select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("embedding"))
    start = rows.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").collect()
    width = -(-(rows.agg(F.max(F.size("embedding"))).first()[0] or 1) // parts)
    books = np.zeros((len(start), parts * width))
    for i, (values,) in enumerate(start):
        books[i, : len(values)] = np.floor(np.array(values, dtype=np.float64) * SCALE)
    books = np.ascontiguousarray(books.reshape(len(start), parts, width).transpose(1, 0, 2))
    if not start:
        none = rows.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"), F.lit(0).cast("long").alias("label_error"))
        return none.where(F.lit(False)), books

    keep = min(CLOSEST, len(start))
    state, moves, kept = None, None, keep
    for _ in range(rounds):
        before = state
        state = Stored(_round(rows if before is None else before.rows.where("part is null"), books, moves, kept, keep))
        if before:
            before.drop()
        kept, (new, needed) = keep, _moved(books, state.rows)
        moves, books = np.sqrt(((new - books) ** 2).sum(axis=2)), new
        if needed[:kept].sum():  # keep as many entries as nearly all parts needed that could do with what they had
            enough = int(np.searchsorted(np.cumsum(needed[:kept]), 0.99 * needed[:kept].sum())) + 1
            keep = min(kept, max(FEWEST, enough))
    coded = Stored(_coded(state.rows, books, moves, kept))
    state.drop()
    sums = coded.rows.groupBy(F.col("label").alias("_of")).agg(F.sum("error").alias("label_error"))
    joined = coded.rows.join(broadcast_if_small(sums), F.col("label").eqNullSafe(F.col("_of")))
    return joined.select("vec_id", "label", "code", "error", "label_error"), books


def books_digest(books: np.ndarray) -> str:
    return hashlib.sha256(books_text(books).encode()).hexdigest()
