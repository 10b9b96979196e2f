"""Vector codes and nearest vectors against brute force, on small made-up vectors with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import nearest, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, rank int, id string"


def table(spark, rows):
    """Vectors with extra columns named like results."""
    return spark.createDataFrame([(i, v, label, "x", 1, "y") for i, v, label in rows], SCHEMA)


def made_up(count, width=32, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((9, width))
    vectors = (centres[rng.integers(0, 9, count)] + 0.5 * rng.standard_normal((count, width))).astype("f4") / 8
    vectors[5:9] = vectors[min(4, count - 1)]  # copies tie
    return [(int(i), v.tolist(), int(i) % 4 or None) for i, v in enumerate(vectors)]


ODD = [(9001, None, 1), (9002, [0.1] * 31 + [None], 1), (9003, [float("nan")] * 32, 2), (9004, [float("inf")] + [0.0] * 31, None), (9005, [0.0] * 32, 3)]


def brute_codes(rows, parts=16, entries=64, rounds=2):
    rows = [r for r in rows if r[1] is not None and None not in r[1] and np.isfinite(r[1]).all()]
    whole = np.floor(np.array([r[1] for r in rows], dtype="f8") * 256).astype(np.int64).reshape(len(rows), parts, -1)
    order = np.argsort([r[0] for r in rows], kind="stable")[:entries]
    books = whole[order].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        apart = ((whole[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = apart.argmin(axis=2)
        if step < rounds:
            for p in range(parts):
                for e in range(books.shape[1]):
                    own = whole[codes[:, p] == e, p]
                    if len(own):
                        books[p, e] = own.sum(axis=0) // len(own)
    return {r[0]: (bytes(c.tolist()), int(e)) for r, c, e in zip(rows, codes, apart.min(axis=2).sum(axis=1))}, books


@pytest.mark.parametrize("count", [40, 3000])
def test_codes_equal_brute_force(spark, count):
    rows = made_up(count) + ODD
    codes, books = vector_codes.compress_vectors(table(spark, rows).repartition(5))
    found, (want, expected) = codes.collect(), brute_codes(rows)
    assert {r.vec_id: (bytes(r.code), r.error) for r in found} == want and len(found) == count + 1
    assert (books == expected).all()
    sums = {}
    for r in found:
        sums[r.label] = sums.get(r.label, 0) + r.error
    assert all(r.label_error == sums[r.label] for r in found)


def test_bounds_hold_over_many_rounds(spark):
    rows = made_up(1500, seed=3)
    codes, books = vector_codes.compress_vectors(table(spark, rows), parts=4, entries=40, rounds=6)
    want, expected = brute_codes(rows, 4, 40, 6)
    assert {r.vec_id: (bytes(r.code), r.error) for r in codes.collect()} == want and (books == expected).all()


def brute_nearest(rows, every, count=5):
    rows = [r for r in rows if r[1] is not None and None not in r[1] and np.isfinite(r[1]).all() and np.any(r[1])]
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype="f8")
    found = {}
    for i in np.flatnonzero(ids % every == 0):
        score = nearest.cosines(vectors, vectors[i])
        score[i] = -np.inf
        order = np.lexsort((ids, -score))[: min(count, len(ids) - 1)]
        found[int(ids[i])] = [(int(ids[j]), float(score[j])) for j in order]
    return found


@pytest.mark.parametrize("count", [4, 3000])
def test_nearest_vectors(spark, count):
    rows = made_up(count) + ODD
    vectors = table(spark, rows)
    got = {}
    for r in nearest.nearest_vectors(vectors, vectors.where("vec_id % 2 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    want = brute_nearest(rows, 2)
    assert got.keys() == want.keys() and all(len(got[q]) == len(want[q]) for q in want)
    hits = [len({v for v, _ in got[q]} & {v for v, _ in want[q]}) / len(want[q]) for q in want]
    assert np.mean(hits) > 0.97
    exact = [q for q in want if [v for v, _ in got[q]] == [v for v, _ in want[q]]]
    assert all(s == pytest.approx(t, abs=1e-12) for q in exact for (_, s), (_, t) in zip(got[q], want[q]))
    if count > 4:
        assert [v for v, _ in got[4][:4]] == [5, 6, 7, 8] and [v for v, _ in got[6][:4]] == [4, 5, 7, 8]


def test_tables_without_usable_vectors(spark):
    none = table(spark, ODD[:4])
    assert vector_codes.compress_vectors(none)[0].count() == 0
    assert nearest.nearest_vectors(none, none.where(F.lit(False))).count() == 0
