"""Language identification with a recurrent network over bytes.

Texts are cut into segments.  The network reads each segment in both directions and gives every
byte a probability for each language; a document's probabilities are the means over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import text_slices, with_columns
from tidemark.llm.recurrent import Adam, Lookup, run, run_back, starting_weights
from tidemark.llm.sampling import labelled_sample

SEGMENT = 128
UNITS = 8
UNDETERMINED = "und"
#: Segments read at once: enough to keep matrices busy, few enough for the cache.
TOGETHER = 4096
EMPTY = 256


def segments(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts as columns of ``SEGMENT`` symbols, and the text of each column."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    sizes = np.array([len(r) for r in raw], dtype=np.int64)
    columns = -(-sizes // SEGMENT)
    flat = np.full(int(columns.sum()) * SEGMENT, EMPTY, dtype=np.int16)
    starts = (np.cumsum(columns) - columns) * SEGMENT
    data = np.frombuffer(b"".join(raw), dtype=np.uint8)
    flat[np.arange(len(data)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)] = data
    return np.ascontiguousarray(flat.reshape(-1, SEGMENT).T), np.repeat(np.arange(len(texts)), columns)


@dataclass
class LanguageModel:
    """Languages, input tables, recurrent weights of both directions, and output weights."""

    languages: list[str]
    tables: list[np.ndarray]
    weights: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, languages: list[str], seed: int = 0) -> LanguageModel:
        rng = np.random.default_rng(seed)
        return cls(
            languages,
            [0.3 * rng.standard_normal((3 * UNITS, EMPTY + 1)).astype(np.float32) for _ in range(2)],
            [starting_weights(rng, 3 * UNITS, UNITS) for _ in range(2)],
            starting_weights(rng, len(languages), 2 * UNITS),
            np.zeros((len(languages), 1), dtype=np.float32),
        )

    def label(self, symbols: np.ndarray, traces: tuple | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities (steps, languages, segments) of every position, live positions, states."""
        live = (symbols != EMPTY).astype(np.float32)
        states = np.concatenate(
            [
                run(Lookup(self.tables[d], symbols), self.weights[d], live, bool(d), traces and traces[d])
                for d in range(2)
            ],
            axis=1,
        )
        scores = self.output @ states + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores, live, states

    def train(self, symbols: np.ndarray, truth: np.ndarray, steps: int = 250, seed: int = 0) -> None:
        """Fit to segments and their languages; every position counts alike."""
        rng = np.random.default_rng(seed)
        optimizer = Adam([*self.tables, *self.weights, self.output, self.bias], rate=0.02)
        for _ in range(steps):
            batch = rng.integers(0, len(truth), 192)
            own, traces = symbols[:, batch], ([], [])
            error, live, states = self.label(own, traces)
            error[:, truth[batch], np.arange(len(batch))] -= 1
            error *= (live / live.sum())[:, None, :]
            output = np.tensordot(error, states, axes=([0, 2], [0, 2]))
            back = self.output.T @ error
            tables, weights = [], []
            for d in range(2):
                inputs, gradient = run_back(traces[d], self.weights[d], live, back[:, d * UNITS : (d + 1) * UNITS])
                table = np.zeros_like(self.tables[d].T)
                np.add.at(table, own.ravel(), inputs.transpose(0, 2, 1).reshape(-1, 3 * UNITS))
                tables.append(table.T)
                weights.append(gradient)
            optimizer.step([*tables, *weights, output, error.sum(axis=(0, 2))[:, None]])

    def predict(self, texts: Sequence[str]) -> np.ndarray:
        """Probabilities (texts, languages); all languages are alike for a text without bytes."""
        symbols, owner = segments(texts)
        total = np.zeros((len(texts), len(self.languages)))
        count = np.zeros(len(texts))
        for i in range(0, symbols.shape[1], TOGETHER):
            own = owner[i : i + TOGETHER]
            shares, live, _ = self.label(symbols[:, i : i + TOGETHER])
            np.add.at(total, own, np.einsum("tls,ts->sl", shares, live))
            np.add.at(count, own, live.sum(axis=0))
        return (total + 1e-9) / (count + 1e-9 * len(self.languages))[:, None]


def train_language_model(
    docs: DataFrame, text: str = "text", label: str = "lang", per_label: int = 400, segments_each: int = 6000, seed: int = 0
) -> LanguageModel:
    """Learn from the whole texts of a bounded sample: about ``per_label`` documents of each language.

    Each language gives ``segments_each`` segments to training, drawn from random documents and places.  Null
    texts and labels are left out.  Without any labelled text the model knows no language.
    """
    sample = labelled_sample(docs, label, per_label, text)
    rows = sample.select(F.col(label).alias("label"), F.col(text).alias("text")).where("text <> ''").collect()
    rows.sort()
    model = LanguageModel.start(sorted({r["label"] for r in rows}), seed)
    if len(model.languages) > 1:
        symbols, owner = segments([r["text"] for r in rows])
        language = np.array([model.languages.index(r["label"]) for r in rows])
        first, count = np.searchsorted(owner, np.arange(len(rows))), np.bincount(owner, minlength=len(rows))
        # as many segments of each language, however rare it is, and of each document, however long
        rng = np.random.default_rng(seed)
        chosen = np.concatenate([rng.choice(np.flatnonzero(language == k), segments_each) for k in range(len(model.languages))])
        drawn = first[chosen] + rng.integers(0, count[chosen])
        model.train(symbols[:, drawn], language[chosen], seed=seed)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Label every whole text with its likeliest language and that language's probability.

    The text column gives way to ``lang_pred`` and ``score``; input columns with those names are
    dropped.  A text that is null or has no letter is ``und`` with score 0, as is every text if the
    model knows no language.
    """
    made = T.StructType().add("lang_pred", T.StringType()).add("score", T.DoubleType())
    docs = docs.select(*(c for c in docs.columns if c == text or c not in made.names))

    def labelled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            texts = [t or "" for t in batch.column(text).to_pylist()]
            known = np.array([bool(model.languages and any(map(str.isalpha, t))) for t in texts])
            names, scores = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
            if known.any():
                shares = model.predict([t for t, k in zip(texts, known) if k])
                names[known] = np.array(model.languages, dtype=object)[shares.argmax(axis=1)]
                scores[known] = np.clip(shares.max(axis=1), 0, 1)
            yield with_columns(batch, text, lang_pred=pa.array(names, pa.string()), score=pa.array(scores))

    return docs.mapInArrow(labelled, T.StructType([*docs.drop(text).schema, *made]))
