"""Nearest neighbours by cosine, found with one bit per rotated dimension.

Each vector is centred on its block's mean, rotated at random and reduced to the signs of its components,
which are packed into a few machine words.  Two numbers go with them: the vector's distance from the mean
and how well its signs stand for it.  From the words and a query rounded to four bits per component, counts
of common bits estimate inner products, each with a bound of its error.  Only vectors whose bound reaches
a query's best matches so far are compared in full.

Queries and vectors meet in blocks: every block of queries goes to every group of vectors, which returns its
few best matches for each query.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.tables import Stored
from tidemark.llm.vectors import matrix, packed, unpacked, usable

#: Bits of a code for each dimension of the vectors; more bits make estimates better.
BITS = 2
#: Errors stay within so many standard deviations; beyond them a neighbour may be missed.
DEVIATIONS = 2.0
#: So many vectors with the best estimates are compared first; they set the mark for the others.
LIKELY = 64
#: A query's components are rounded to so many bits.
QUERY_BITS = 4
#: Vectors of a group, and queries of a block: they bound the memory of a task.
GROUP, BLOCK = 1 << 17, 1 << 14


@lru_cache(maxsize=4)
def rotation(width: int, seed: int = 0) -> np.ndarray:
    """A random matrix (width, bits) that keeps lengths and inner products; bits are a multiple of 64."""
    bits = -(-BITS * width // 64) * 64
    square, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, width)))
    return square.T


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosine of each vector and the query; equal vectors have exactly equal ones."""
    return (vectors * query).sum(axis=1) / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum()))


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors times a power of two each, so that no square overflows or vanishes; angles stay."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, initial=0))[1][:, None])


class Codes:
    """One-bit codes of vectors, and estimates of their cosines with queries."""

    def __init__(self, vectors: np.ndarray) -> None:
        unit = vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]
        self.turn = rotation(vectors.shape[1])
        bits = self.turn.shape[1]
        self.centre = unit.mean(axis=0)
        apart = unit - self.centre
        turned = apart @ self.turn
        self.words = np.packbits(turned > 0, axis=1, bitorder="little").view(np.uint64).T.copy()
        self.set_bits = np.bitwise_count(self.words).sum(axis=0).astype(np.float32)
        length = np.sqrt((apart * apart).sum(axis=1))
        # cosine of a vector and its signs, the larger the better
        fit = np.abs(turned).sum(axis=1) / (np.sqrt(bits) * np.where(length > 0, length, 1))
        self.scale = (length / (np.where(length > 0, fit, 1) * np.sqrt(bits))).astype(np.float32)
        spread = np.sqrt(np.maximum(0, 1 - fit * fit) / (bits - 1)) / np.where(length > 0, fit, 1)
        self.error = (DEVIATIONS * length * spread).astype(np.float32)

    def estimate(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated cosines with a query, and what they may be at most."""
        unit = query / np.sqrt((query * query).sum())
        turned = unit @ self.turn
        low = turned.min()
        step = max(float(np.ptp(turned)), 1e-12) / (2**QUERY_BITS - 1)
        levels = np.rint((turned - low) / step).astype(np.uint8)
        # the sum of levels at set bits, by planes of the levels' own bits
        summed = np.zeros(self.words.shape[1], dtype=np.float32)
        for plane in range(QUERY_BITS):
            mask = np.packbits((levels >> plane) & 1, bitorder="little").view(np.uint64)
            common = np.bitwise_count(self.words[0] & mask[0]).astype(np.uint16)
            for word, m in zip(self.words[1:], mask[1:]):
                common += np.bitwise_count(word & m)
            summed += common * np.float32(1 << plane)
        about = summed
        about *= np.float32(2 * step)
        about += self.set_bits * np.float32(2 * low)
        about -= np.float32(step * int(levels.sum()) + low * len(levels))
        about *= self.scale
        about += np.float32(unit @ self.centre)
        rounding = step * np.sqrt(len(levels) / 12)  # deviation of the sum of rounding errors
        return about, about + self.error + self.scale * np.float32(DEVIATIONS * rounding)


def _first_copies(ids: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Places of the vectors without those that ``most`` equal ones with smaller ids come before."""
    rows = np.ascontiguousarray(vectors + 0.0).view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1]))).ravel()
    _, kind = np.unique(rows, return_inverse=True)
    order = np.lexsort((ids, kind))
    starts = np.flatnonzero(np.r_[True, np.diff(kind[order]) > 0])
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return np.sort(order[rank < most])


def _best(codes: Codes, ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and cosines of the ``count`` nearest vectors, nearest first, the query itself left out."""
    about, most = codes.estimate(query)
    first = max(LIKELY, 2 * count)
    likely = np.argpartition(about, -first)[-first:] if len(ids) > first else np.arange(len(ids))
    likely = likely[ids[likely] != query_id]
    exact = cosines(vectors[likely], query)
    if len(ids) > first:
        reached = np.partition(exact, -count)[-count]
        most[likely] = -np.inf  # those are known already
        others = np.flatnonzero(most >= reached)
        others = others[ids[others] != query_id]
        likely, exact = np.r_[likely, others], np.r_[exact, cosines(vectors[others], query)]
    order = np.lexsort((ids[likely], -exact))[:count]
    return ids[likely[order]], exact[order]


def _blocks(width: int):
    """Vectors of a batch as one row: ids and components."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = scaled(matrix(batch.column("vector"), width))
            live = np.flatnonzero(rows.any(axis=1))
            if len(live):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("place").take(pa.array(live)), batch.column("id").take(pa.array(live)), packed(rows[live])],
                    ["place", "id", "numbers"],
                )

    return pack


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, count: int = 5, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``count`` vectors with the largest cosine to each query.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the cosine), ties to the smaller id.  A
    vector with the query's own id isn't among its matches; a query has fewer matches only if there are no
    more vectors.  Vectors that are null or zero or hold null, NaN or infinite components take no part, nor do
    null ids; shorter ones count as ending in zeros.  Repeated rows match as often as they occur.
    """
    usable_rows = lambda df: df.where(usable(vector) & F.col(vec_id).isNotNull()).select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"))
    vectors, queries = usable_rows(vectors), usable_rows(queries)
    total, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    asked, query_width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 1, query_width or 1)
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    groups, blocks = max(-(-total // GROUP), min(cores, -(-total // 2048)), 1), max(-(-asked // BLOCK), 1)
    stored = T.StructType().add("place", T.IntegerType()).add("id", T.LongType()).add("numbers", T.BinaryType())
    place = lambda n: F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(n)).cast("int").alias("place")
    pack = lambda df, n: Stored(df.select(place(n), "id", "vector").mapInArrow(_blocks(width), stored)).rows

    def meet(key: tuple, own: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if own.num_rows and asking.num_rows:
            ids, rows = own.column("id").to_numpy(), unpacked(own.column("numbers").combine_chunks(), "<f8", width)
            some = _first_copies(ids, rows, count + 1)
            ids, rows = ids[some], rows[some]
            codes = Codes(rows)
            for query_id, query in zip(asking.column("id").to_pylist(), unpacked(asking.column("numbers").combine_chunks(), "<f8", width)):
                near, score = _best(codes, ids, rows, query_id, query, count)
                found.append((np.full(len(near), query_id), near, score))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, t) for t in ("i8", "i8", "f8")]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = pack(vectors, groups).select(F.col("place").alias("group"), every(blocks).alias("block"), "id", "numbers")
    asking = pack(queries, blocks).select(every(groups).alias("group"), F.col("place").alias("block"), "id", "numbers")
    found = own.groupBy("group", "block").cogroup(asking.groupBy("group", "block")).applyInArrow(meet, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")
