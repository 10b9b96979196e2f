"""Toxicity with a recurrent network over words that attends to the telling ones.

Every whole text is read in overlapping windows of words.  A word enters the network by the
vectors of its letter triples and, if it is far more frequent in one class of the training texts, by
its own vector.  Attention pools
the states of a window, and the document takes the score of its worst window, so a few insults in
a long text count as much as in a short one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import text_slices, with_columns
from tidemark.llm.recurrent import Adam, run, run_back, starting_weights

WINDOW, STRIDE = 48, 24
UNITS, VECTOR = 8, 12
TRIPLES = 4096
TOGETHER = 4096
FIND_WORDS = re.compile(r"\w+").findall


def words_of(text: str | None) -> list[str]:
    return FIND_WORDS((text or "").lower())


def windows(places: np.ndarray, stops: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Windows as columns of word numbers (-1 where a window is short), and each one's text."""
    stops = np.asarray(stops, dtype=np.int64)
    starts = np.r_[0, stops[:-1]]
    sizes = stops - starts
    count = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE)), 0)
    owner = np.repeat(np.arange(len(stops)), count)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    spots = (starts[owner] + number * STRIDE)[None, :] + np.arange(WINDOW)[:, None]
    inside = spots < stops[owner][None, :]
    return np.where(inside, places[np.where(inside, spots, 0)] if len(places) else -1, -1), owner


class WordSteps:
    """Gate inputs of windows, taken from one row per distinct word."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray) -> None:
        self.rows, self.columns = rows, columns

    def __len__(self) -> int:
        return len(self.columns)

    def __getitem__(self, t: int) -> np.ndarray:
        return np.ascontiguousarray(self.rows.take(self.columns[t], axis=0, mode="clip").T)


@dataclass
class ToxicityModel:
    vocabulary: dict[str, int]
    word_vectors: np.ndarray
    triple_vectors: np.ndarray
    inputs: list[np.ndarray]
    weights: list[np.ndarray]
    attention: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    usable: bool = field(default=True)

    @classmethod
    def start(cls, words: dict[str, float], seed: int = 0) -> ToxicityModel:
        """``words`` get vectors that begin with the given weights; number 0 stands for all others."""
        rng = np.random.default_rng(seed)
        vectors = 0.1 * rng.standard_normal((len(words) + 1, VECTOR)).astype(np.float32)
        vectors[0] = 0
        vectors[1:, 0] = list(words.values())
        return cls(
            {w: i for i, w in enumerate(words, 1)},
            vectors,
            0.01 * rng.standard_normal((TRIPLES, VECTOR)).astype(np.float32),
            [starting_weights(rng, 2 * VECTOR + 1, 3 * UNITS) for _ in range(2)],
            [starting_weights(rng, 3 * UNITS, UNITS) for _ in range(2)],
            np.zeros(2 * UNITS, dtype=np.float32),
            starting_weights(rng, 2 * UNITS),
            np.zeros(1, dtype=np.float32),
        )

    @property
    def arrays(self) -> list[np.ndarray]:
        return [
            self.word_vectors, self.triple_vectors, *self.inputs, *self.weights, self.attention, self.output, self.bias
        ]

    def word_inputs(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Features of distinct words, their numbers, and their letter triples with first places."""
        numbers = np.fromiter((self.vocabulary.get(w, 0) for w in words), np.int64, len(words))
        codes = np.frombuffer("".join(f"\x02{w}\x03" for w in words).encode("utf-32-le", "replace"), dtype=np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        firsts = np.cumsum(sizes + 2) - sizes - 2
        middles = np.flatnonzero((codes != 2) & (codes != 3))
        mixed = codes[middles - 1] * np.uint32(2654435761) + codes[middles] * np.uint32(40503) + codes[middles + 1]
        triples = (((mixed ^ (mixed >> 15)) * np.uint32(2246822519)) >> 20).astype(np.int64)
        places = firsts - 2 * np.arange(len(words))
        means = np.add.reduceat(self.triple_vectors[triples], places) / sizes[:, None]
        features = np.concatenate([self.word_vectors[numbers], means, np.ones((len(words), 1))], axis=1)
        return features.astype(np.float32), numbers, triples, sizes

    def read(self, rows: Sequence[np.ndarray], columns: np.ndarray, traces: tuple | None = None) -> tuple:
        """Logits of windows, and what their gradients need."""
        live = (columns >= 0).astype(np.float32)
        states = np.concatenate(
            [run(WordSteps(rows[d], columns), self.weights[d], live, bool(d), traces and traces[d]) for d in range(2)],
            axis=1,
        )
        heed = np.einsum("u,tub->tb", self.attention, states) - 1e9 * (1 - live)
        heed = np.exp(heed - heed.max(axis=0))
        heed /= heed.sum(axis=0)
        pooled = np.einsum("tb,tub->ub", heed, states)
        return self.output @ pooled + self.bias, live, states, heed, pooled

    def logits(self, rows: Sequence[np.ndarray], columns: np.ndarray) -> np.ndarray:
        """Logits of any number of windows, some thousands at a time."""
        starts = range(0, columns.shape[1], TOGETHER)
        return np.concatenate([self.read(rows, columns[:, i : i + TOGETHER])[0] for i in starts])

    def train(self, bags: list[list[str]], toxic: np.ndarray, steps: int = 160, seed: int = 0) -> None:
        """Fit to documents, given as words: each learns from the window that scores highest."""
        rng = np.random.default_rng(seed)
        optimizer = Adam(self.arrays, rate=0.01)
        kinds = [np.flatnonzero(toxic == k) for k in range(2)]
        for _ in range(steps):
            batch = np.concatenate([rng.choice(k, 32) for k in kinds])
            coded = pa.array([w for i in batch for w in bags[i]], pa.string()).dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            columns, owner = windows(coded.indices.to_numpy(), np.cumsum([len(bags[i]) for i in batch]))
            features, numbers, triples, sizes = self.word_inputs(distinct)
            # half of the words show either input alone, so that each learns to do without the other
            hide = rng.random((2, len(distinct), 1)) < 0.25
            shown = np.concatenate([~np.repeat(hide[0], VECTOR, 1), ~np.repeat(hide[1], VECTOR, 1), hide[0] >= 0], axis=1)
            features *= shown
            rows = [features @ x for x in self.inputs]
            logits = self.logits(rows, columns)
            worst = np.lexsort((-logits, owner))
            worst = worst[np.r_[True, np.diff(owner[worst]) > 0]]
            columns, truth = columns[:, worst], toxic[batch][owner[worst]]

            traces: tuple[list, list] = ([], [])
            logits, live, states, heed, pooled = self.read(rows, columns, traces)
            error = ((1 / (1 + np.exp(-logits)) - truth) / len(truth)).astype(np.float32)
            to_pooled = self.output[:, None] * error
            to_heed = np.einsum("ub,tub->tb", to_pooled, states)
            to_heed = heed * (to_heed - (heed * to_heed).sum(axis=0))
            back = heed[:, None, :] * to_pooled + self.attention[:, None] * to_heed[:, None, :]
            to_features = np.zeros_like(features)
            inputs, weights = [], []
            for d in range(2):
                errors, gradient = run_back(traces[d], self.weights[d], live, back[:, d * UNITS : (d + 1) * UNITS])
                to_rows = np.zeros_like(rows[d])
                np.add.at(to_rows, columns[columns >= 0], errors.transpose(0, 2, 1)[columns >= 0])
                inputs.append(features.T @ to_rows)
                weights.append(gradient)
                to_features += to_rows @ self.inputs[d].T
            to_features *= shown
            to_words, to_triples = np.zeros_like(self.word_vectors), np.zeros_like(self.triple_vectors)
            read = np.zeros(len(distinct), dtype=bool)  # words of the other windows have no gradient
            read[columns[columns >= 0]] = True
            np.add.at(to_words, numbers[read], to_features[read, :VECTOR])
            to_triple = to_features[read, VECTOR:-1] / sizes[read, None]
            np.add.at(to_triples, triples[np.repeat(read, sizes)], np.repeat(to_triple, sizes[read], axis=0))
            optimizer.step(
                [
                    to_words, to_triples, *inputs, *weights,
                    np.einsum("tb,tub->u", to_heed, states), pooled @ error, error.sum(keepdims=True),
                ]
            )

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Chance that each whole text is toxic; 0 for one without words."""
        words: list[str] = []
        stops = []
        for text in texts:
            words += words_of(text)
            stops.append(len(words))
        scores = np.zeros(len(texts))
        if not words or not self.usable:
            return scores
        coded = pa.array(words, pa.large_string()).dictionary_encode()
        features = self.word_inputs(coded.dictionary.to_pylist())[0]
        rows = [features @ x for x in self.inputs]
        columns, owner = windows(coded.indices.to_numpy(), stops)
        np.maximum.at(scores, owner, 1 / (1 + np.exp(-self.logits(rows, columns).astype(np.float64))))
        return scores


def telling_words(bags: Sequence[list[str]], toxic: Sequence[int], least: float = 3.5) -> dict[str, float]:
    """Words whose share of documents differs between the classes by ``least`` standard errors.

    Each has the difference of its log odds as its weight.
    """
    counts = [Counter(w for words, t in zip(bags, toxic, strict=True) if t == k for w in set(words)) for k in range(2)]
    totals = [sum(1 for t in toxic if t == k) for k in range(2)]
    found = {}
    for word in sorted(counts[0].keys() | counts[1].keys()):
        held = [c[word] + 0.5 for c in counts]
        clean, bad = (np.log(h / (n + 1 - h)) for h, n in zip(held, totals, strict=True))
        if abs(bad - clean) > least * np.sqrt(sum(1 / h for h in held)):
            found[word] = float(bad - clean)
    return found


def train_toxicity_model(sample: DataFrame, text: str = "text", label: str = "toxic", seed: int = 0) -> ToxicityModel:
    """Learn from the whole texts of a bounded sample of documents, labelled 1 (toxic) or 0.

    Each document teaches by the window that scores highest, wherever in the text that is.  Null labels and
    texts without words are left out.  If either label is missing, the model scores every text 0.
    """
    rows = sample.where(F.col(label).isNotNull()).select(F.col(label).cast("int").alias("toxic"), F.col(text).alias("text")).collect()
    rows.sort(key=lambda r: (r["toxic"], r["text"] or ""))
    pairs = [(words, r["toxic"]) for r in rows if (words := words_of(r["text"]))]
    toxic = np.array([t for _, t in pairs], dtype=np.int64)
    bags = [words for words, _ in pairs]
    model = ToxicityModel.start(telling_words(bags, toxic), seed)
    model.usable = set(toxic.tolist()) == {0, 1}
    if model.usable:
        model.train(bags, toxic, seed=seed)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity") -> DataFrame:
    """Add a column with the toxicity (0 to 1) of every whole text, replacing one of that name.

    Null texts and texts without words score 0.
    """
    docs = docs.select(*(c for c in docs.columns if c == text or c != score))

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            yield with_columns(batch, "", **{score: pa.array(model.score(batch.column(text).to_pylist()))})

    return docs.mapInArrow(scored, T.StructType([*docs.schema, T.StructField(score, T.DoubleType())]))
