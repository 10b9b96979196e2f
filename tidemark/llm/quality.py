"""Quality scores from a regularised quadratic discriminant over document statistics.

Each class of labelled documents is a normal distribution of transformed statistics: lengths and
shares of signs, capitals, digits, repetitions.  Its covariance is shrunk towards the one common to
both classes and towards a diagonal.  A document's score compares its log densities, which are
Mahalanobis distances under the classes' Cholesky factors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import text_slices, with_columns
from tidemark.llm.fertility import FIND_WORDS, text_facts
from tidemark.llm.words import UPPER, kept

DIGITS, STOPS = "0123456789", ".!?,;:"
#: What a document's statistics are, in order.
STATISTICS = (
    "words",
    "word length",
    "signs per word",
    "capitals per character",
    "digits per character",
    "punctuation per word",
    "exclamations per word",
    "repeated lines per word",
    "words in repeated windows",
    "different words",
    "words per line",
)


def document_statistics(text: str) -> list[float]:
    """Statistics of a whole text on scales where ordinary texts are about normal."""
    words = FIND_WORDS(text)
    facts = text_facts(text, words)
    n, chars = max(1, facts.n_words), max(1, facts.word_chars)
    held = lambda signs: sum(map(text.count, signs))
    share = lambda count, total: float(np.log(count / total + 0.01))
    return [
        float(np.log1p(facts.n_words)),
        facts.word_chars / n,
        share(facts.n_symbols, n),
        share(held(UPPER), chars),
        share(held(DIGITS), chars),
        share(held(STOPS), n),
        share(text.count("!"), n),
        share(facts.n_dup_lines, n),
        share(facts.n_repeat_words, n),
        float(np.log(max(1, len(set(words))) / n**0.75)),
        float(np.log(n / (text.count("\n") + 1) + 1)),
    ]


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every text by its ``statistics``, an array of doubles; a null text counts as empty."""
    made = T.StructField("statistics", T.ArrayType(T.DoubleType()))
    docs = docs.select(*(c for c in docs.columns if c == text or c != made.name))

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            rows = [document_statistics(t or "") for t in batch.column(text).to_pylist()]
            yield with_columns(batch, text, statistics=pa.array(rows, pa.list_(pa.float64())))

    return docs.mapInArrow(measured, T.StructType([*docs.drop(text).schema, made]))


def kept_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``with_statistics`` as a stored table, so that fitting and scoring read the texts once."""
    return kept(with_statistics(docs, text))


@dataclass
class Discriminant:
    """Means, inverted Cholesky factors and log weights of the classes 0 and 1."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Chance of class 1 for each row."""
        if not len(self.means):
            return np.full(len(statistics), 0.5)
        away = np.einsum("kij,nkj->nki", self.factors, statistics[:, None, :] - self.means)
        density = self.constants - 0.5 * (away**2).sum(axis=2)
        return 1 / (1 + np.exp(np.clip(density[:, 0] - density[:, 1], -500, 500)))


def fit_discriminant(labelled: DataFrame, label: str = "label", common: float = 0.1, diagonal: float = 0.05) -> Discriminant:
    """Fit to all rows of ``statistics`` with a label of 0 or 1; others are left out.

    Sums and products are added up where the rows are, so any number of rows can take part.
    ``common`` is the share of the common covariance in each class's, ``diagonal`` that of the
    variances alone.  If either label is missing, every score is 0.5.
    """
    size = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(size)]
    products = [(i, j) for i in range(size) for j in range(i, size)]
    rows = (
        labelled.where(F.col(label).isin(0, 1))
        .groupBy(F.col(label).cast("int").alias("label"))
        .agg(F.count("*").alias("n"), *(F.sum(v) for v in x), *(F.sum(x[i] * x[j]) for i, j in products))
        .orderBy("label")
        .collect()
    )
    if len(rows) < 2:
        return Discriminant(*(np.empty(0) for _ in range(3)))
    counts = np.array([r["n"] for r in rows], dtype=float)
    means = np.array([r[2 : 2 + size] for r in rows]) / counts[:, None]
    spreads = np.zeros((2, size, size))
    for k, r in enumerate(rows):
        for (i, j), total in zip(products, r[2 + size :], strict=True):
            spreads[k, i, j] = spreads[k, j, i] = total / counts[k] - means[k, i] * means[k, j]
    pooled = np.average(spreads, axis=0, weights=counts)
    factors, constants = [], []
    for k in range(2):
        spread = (1 - common) * spreads[k] + common * pooled
        spread = (1 - diagonal) * spread + diagonal * np.diag(np.diag(spread)) + 1e-3 * np.eye(size)
        factor = np.linalg.cholesky(spread)
        factors.append(np.linalg.inv(factor))
        constants.append(np.log(counts[k] / counts.sum()) - np.log(np.diag(factor)).sum())
    return Discriminant(means, np.array(factors), np.array(constants))


def score_quality(measured: DataFrame, model: Discriminant) -> DataFrame:
    """Replace ``statistics`` by ``score``: the chance that a document is of class 1."""
    measured = measured.drop("score")

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                flat = batch.column("statistics").flatten().to_numpy(zero_copy_only=False)
                scores = model.score(flat.reshape(-1, len(STATISTICS)))
                yield with_columns(batch, "statistics", score=pa.array(scores))

    return measured.mapInArrow(scored, T.StructType([*measured.drop("statistics").schema, T.StructField("score", T.DoubleType())]))
