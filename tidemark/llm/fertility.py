"""Quality rules: repetition and length, and how well a public vocabulary fits a text.

A vocabulary learned from ordinary text cuts ordinary text into few, varied pieces.  Noise, markup
and wrongly decoded text fall into short pieces and single bytes, and text that repeats itself uses
few different ones.  Each language or script has its own bands, as vocabularies serve them unequally.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidemark.llm.batches import text_slices, with_columns
from tidemark.llm.words import WORD

VOCABULARY = "piece_bpe_32k.model"
FIND_WORDS = re.compile(WORD).findall
WHITE = "\t\n\v\f\r "
SYMBOLS = "#*$%&|<>"


class Band(NamedTuple):
    """Bounds of an acceptable text: characters per token, share of byte tokens, evenness."""

    least_chars: float
    most_chars: float
    most_bytes: float
    least_evenness: float


#: The first code point of each script's main block, up to the next one.
SCRIPTS = {
    "latin": 0x41,
    "greek": 0x370,
    "cyrillic": 0x400,
    "armenian": 0x530,
    "hebrew": 0x590,
    "arabic": 0x600,
    "other": 0x700,
    "devanagari": 0x900,
    "bengali": 0x980,
    "gurmukhi": 0xA00,
    "gujarati": 0xA80,
    "odia": 0xB00,
    "tamil": 0xB80,
    "telugu": 0xC00,
    "kannada": 0xC80,
    "malayalam": 0xD00,
    "sinhala": 0xD80,
    "thai": 0xE00,
    "asian": 0xE80,
    "georgian": 0x10A0,
    "asian more": 0x1100,
    "latin more": 0x1E00,
    "signs": 0x2000,
    "han": 0x2E80,
    "hangul": 0xAC00,
    "rest": 0xD800,
}
#: Frequent words that tell languages of one script apart.
FREQUENT = {
    "en": "the of and to is that for with was this",
    "de": "der die und das den von zu mit ist nicht",
    "fr": "le les des et est dans que qui pour une",
    "es": "el los las y que una por con para del",
}
#: A language counts as known when this share of the words are frequent ones of it.
LEAST_FREQUENT = 0.02
BANDS = {
    "en": Band(1.88, 8.0, 0.05, 0.4),
    "de": Band(1.88, 8.0, 0.05, 0.4),
    "fr": Band(1.7, 8.0, 0.05, 0.4),
    "es": Band(1.65, 8.0, 0.05, 0.4),
    "latin": Band(1.85, 8.0, 0.05, 0.4),
    "latin more": Band(1.2, 8.0, 0.1, 0.4),
    "greek": Band(0.8, 6.0, 0.1, 0.4),
    "cyrillic": Band(1.2, 8.0, 0.05, 0.4),
    # the share of byte tokens lies between that of program messages and of random letters of the script
    "armenian": Band(0.55, 8.0, 0.45, 0.3),
    "hebrew": Band(0.6, 8.0, 0.3, 0.3),
    "arabic": Band(0.55, 8.0, 0.45, 0.3),
    "devanagari": Band(0.3, 8.0, 0.5, 0.3),
    "bengali": Band(0.3, 8.0, 0.6, 0.3),
    "gujarati": Band(0.18, 8.0, 0.87, 0.2),
    "tamil": Band(0.25, 8.0, 0.6, 0.3),
    "telugu": Band(0.2, 8.0, 0.76, 0.3),
    "kannada": Band(0.2, 8.0, 0.71, 0.3),
    "malayalam": Band(0.18, 8.0, 0.88, 0.2),
    "sinhala": Band(0.2, 8.0, 0.79, 0.3),
    "thai": Band(0.5, 8.0, 0.25, 0.3),
    "georgian": Band(0.6, 8.0, 0.4, 0.3),
    "signs": Band(0.1, 8.0, 0.5, 0.3),
    "han": Band(0.4, 8.0, 0.67, 0.3),
    "hangul": Band(0.45, 8.0, 0.65, 0.3),
    # ordinary text is spelled in bytes as much as random letters are
    "gurmukhi": Band(0.1, 8.0, 1.0, 0.2),
    "odia": Band(0.1, 8.0, 1.0, 0.2),
}
#: For scripts without bands of their own.
ANY_BAND = Band(0.2, 8.0, 1.0, 0.3)


class TextFacts(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def repeated_words(words: list[str], window: int = 3) -> int:
    """Words inside windows that occur twice or more, the first occurrence included."""
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total = covered = 0  # covered: end of what has been counted
    for i, w in enumerate(windows):
        if counts[w] > 1:
            total += i + window - max(i, covered)
            covered = i + window
    return total


def text_facts(text: str, words: list[str]) -> TextFacts:
    """Counts that the rules look at; words are those of the text."""
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    return TextFacts(
        len(words),
        sum(map(len, words)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def script_code(word: str) -> int:
    """The highest code point; that of the letters if signs or wide forms stand with them."""
    code = max(map(ord, word))
    if SCRIPTS["signs"] <= code < SCRIPTS["han"] or code >= SCRIPTS["rest"]:
        return max((ord(c) for c in word if c.isalpha()), default=code)
    return code


class Pieces:
    """A SentencePiece vocabulary applied to words."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.language_of = {w: i for i, ws in enumerate(FREQUENT.values(), 1) for w in ws.split()}
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.vocab_size())])

    def measure(self, words: list[str], stops: list[int]) -> Iterator[tuple[int, float, float, float, str]]:
        """Tokens, characters per token, share of byte tokens, evenness and language of each text.

        ``words`` holds the words of all texts, ``stops`` where each text ends in it.  Each distinct
        word is cut once.  Only letters and digits count as characters, so that signs strewn among
        words show as tokens without characters.  Evenness is the entropy of a text's tokens over the highest it could be.  The language is one of
        ``FREQUENT``, or else the main script.
        """
        coded = pa.array(words, pa.large_string()).dictionary_encode()
        places, distinct = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        cut = self.model.encode(distinct, num_threads=1)
        sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        ids = np.fromiter(chain.from_iterable(cut), np.int32, int(sizes.sum()))
        starts = np.cumsum(sizes) - sizes
        codes = np.fromiter(map(script_code, distinct), np.int64, len(distinct))
        letters = np.fromiter((len(w) if w.isalnum() else sum(map(str.isalnum, w)) for w in distinct), np.int64, len(distinct))
        names = list(SCRIPTS)
        scripts = np.searchsorted(list(SCRIPTS.values()), codes, side="right")
        languages = np.fromiter((self.language_of.get(w.lower(), 0) for w in distinct), np.int64, len(distinct))
        begin = 0
        for stop in stops:
            own = places[begin:stop]
            begin = stop
            count = sizes[own]
            total = int(count.sum())
            if not total:
                yield 0, 0.0, 0.0, 0.0, ""
                continue
            tokens = ids[np.arange(total) + np.repeat(starts[own] - (np.cumsum(count) - count), count)]
            seen = np.bincount(tokens)
            share = seen[seen > 0] / total
            entropy = float(-(share * np.log(share)).sum())
            frequent = np.bincount(languages[own], minlength=2)[1:]
            if frequent.max() >= LEAST_FREQUENT * len(own):
                language = list(FREQUENT)[int(frequent.argmax())]
            else:
                script = int(np.bincount(scripts[own], weights=count).argmax())
                language = names[script - 1] if script else "signs"
            yield (
                total,
                int(letters[own].sum()) / total,
                float(self.is_byte[tokens].mean()),
                entropy / np.log(total) if total > 1 else 1.0,
                language,
            )


@lru_cache(maxsize=2)
def load(path: str) -> Pieces:
    """The vocabulary, read once per worker process."""
    return Pieces(path)


def base_failed(facts: TextFacts, least_words: int = 50, most_repeated: int = 50) -> bool:
    """Too short, or more than ``most_repeated`` percent of the words repeat."""
    return facts.n_words < least_words or 100 * facts.n_repeat_words > most_repeated * facts.n_words


def within(band: Band, chars_per_token: float, byte_share: float, evenness: float) -> bool:
    return (
        band.least_chars <= chars_per_token <= band.most_chars
        and byte_share <= band.most_bytes
        and evenness >= band.least_evenness
    )


def judge_quality(docs: DataFrame, vocabulary: str | None = None, text: str = "text") -> DataFrame:
    """Measure every whole text and say whether to keep it.

    ``vocabulary`` is the path of a SentencePiece model that every machine can read; by default
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.  The text column gives way to
    the counts of ``TextFacts``, ``n_tokens``, ``chars_per_token``, ``byte_share``, ``evenness``,
    ``language``, ``base_failed`` and ``kept``; input columns with those names are dropped.  Null, empty
    and blank texts have no words and fail.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    made = T.StructType([T.StructField(n, T.LongType()) for n in (*TextFacts._fields, "n_tokens")])
    for n in ("chars_per_token", "byte_share", "evenness"):
        made = made.add(n, T.DoubleType())
    made = made.add("language", T.StringType()).add("base_failed", T.BooleanType()).add("kept", T.BooleanType())
    docs = docs.select(*(c for c in docs.columns if c == text or c not in made.names))

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(path)
        for batch in text_slices(batches, text):
            words: list[str] = []
            stops, rows = [], []
            for body in batch.column(text).to_pylist():
                own = FIND_WORDS(body or "")
                words += own
                stops.append(len(words))
                rows.append(text_facts(body or "", own))
            results = []
            for facts, (tokens, chars, byte_share, evenness, language) in zip(rows, pieces.measure(words, stops)):
                failed = base_failed(facts)
                kept = not failed and within(BANDS.get(language, ANY_BAND), chars, byte_share, evenness)
                results.append((*facts, tokens, chars, byte_share, evenness, language, failed, kept))
            columns = zip(*results)
            yield with_columns(batch, text, **{name: pa.array(c) for name, c in zip(made.names, columns)})

    return docs.mapInArrow(judged, T.StructType([*docs.drop(text).schema, *made]))
