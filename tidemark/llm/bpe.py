"""Byte-pair encoding with word ends, for many words at once, and decoding.

Merges run in rounds over the distinct words of a slice of documents.  The symbols of all words lie
in one flat array.  A round looks every neighbouring pair up by binary search in the sorted keys
of the merge table, takes each word's pair of lowest rank and merges all its places.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidemark.llm.batches import text_slices, with_columns

VOCABULARY = "word_bpe_49k.json"
#: Words of a lower-cased text: English endings, letters, single digits, other signs.
ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
ANY_WORD = regex.compile(rf"{ENDINGS}|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
ASCII_WORD = re.compile(rf"{ENDINGS}|[a-z]+|[0-9]|[^\t-\r\x20a-z0-9]+")
NO_RANK = np.iinfo(np.int32).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 signs stand for themselves, the others for the letters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordPairs:
    """The vocabulary and merge table of a tokenizer file (lower case, word ends ``</w>``)."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            tokenizer = json.load(f)
        model = tokenizer["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.names = np.empty(max([*ids.values(), *self.special.values()]) + 1, dtype=object)
        for name, i in [*ids.items(), *self.special.items()]:
            self.names[i] = name
        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters], dtype=np.int32)
        self.last = np.array([ids[c + end] for c in letters], dtype=np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([self._key(ids[a], ids[b]) for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in pairs], dtype=np.int32)
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    @staticmethod
    def _key(a, b):
        return (a << 32) | b

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._key(left.astype(np.int64), right.astype(np.int64))
        spots = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[spots] == keys, self.ranks[spots], NO_RANK)

    def words(self, text: str) -> list[str]:
        """The words of a text; a special token's name is a word of its own."""
        if self.marks is None or "<|" not in text:
            return self._plain_words(text)
        found: list[str] = []
        for i, part in enumerate(self.marks.split(text)):
            found += [part] if i % 2 else self._plain_words(part)
        return found

    @staticmethod
    def _plain_words(text: str) -> list[str]:
        if text.isascii():
            return ASCII_WORD.findall(text.lower())
        # each letter is lowered by itself: a sigma keeps its form at the end of a word
        return ANY_WORD.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and where each word ends in it."""
        raw = words.cast(pa.large_binary())
        offsets = np.frombuffer(raw.buffers()[1], dtype=np.int64)[raw.offset : raw.offset + len(raw) + 1]
        data = np.frombuffer(raw.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
        sizes = np.diff(offsets)
        symbols = self.inner[data]
        ends = offsets[1:] - offsets[0] - 1
        symbols[ends] = self.last[data[ends]]
        owner = np.repeat(np.arange(len(sizes)), sizes)

        done_symbols, done_owners = [], []
        rank = np.full(len(symbols), NO_RANK, dtype=np.int32)
        changed = np.flatnonzero(owner[:-1] == owner[1:])
        while len(symbols):
            rank[changed] = self._rank(symbols[changed], symbols[changed + 1])
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[starts, len(owner)])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            left = lowest != NO_RANK
            done_symbols.append(symbols[~left])
            done_owners.append(owner[~left])
            merge = np.flatnonzero((rank == lowest) & left)
            # of places that overlap, as in "aaa", every other one is merged, from the left
            runs = np.r_[True, np.diff(merge) != 1]
            first = np.flatnonzero(runs)[np.cumsum(runs) - 1] if len(merge) else merge
            merge = merge[(np.arange(len(merge)) - first) % 2 == 0]
            symbols[merge] = self.merged[rank[merge]]
            left[merge + 1] = False
            places = np.cumsum(left) - 1
            symbols, owner, rank = symbols[left], owner[left], rank[left]
            # only pairs with a merged symbol have another rank now
            merge = places[merge]
            rank[merge] = NO_RANK
            touched = np.zeros(len(owner) + 1, dtype=bool)
            touched[merge] = touched[merge - 1] = True  # before the first symbol lies the spare last place
            changed = np.flatnonzero(touched[: max(0, len(owner) - 1)])
            changed = changed[owner[changed] == owner[changed + 1]]
        owners = np.concatenate([np.empty(0, dtype=np.int64), *done_owners])
        order = np.argsort(owners, kind="stable")
        ids = np.concatenate([np.empty(0, dtype=np.int32), *done_symbols])[order]
        return ids, np.cumsum(np.bincount(owners, minlength=len(sizes)))

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, str]]:
        """Ids and decoded text of each text."""
        words: list[str] = []
        stops = []
        for text in texts:
            words += self.words(text or "")
            stops.append(len(words))
        coded = pa.array(words, pa.large_string()).dictionary_encode()
        places = coded.indices.to_numpy()
        distinct = coded.dictionary
        ids, ends = self.encode_words(distinct)
        starts = np.r_[0, ends][:-1].astype(np.int64)
        for name, i in self.special.items():
            at = distinct.index(name).as_py() if self.marks is not None else -1
            if at >= 0:  # the name of a special token is one word only where it was cut out above
                ids = np.append(ids, np.int32(i))
                starts[at], ends[at] = len(ids) - 1, len(ids)
        names = self.names[ids].tolist()
        shown = np.empty(len(starts), dtype=object)
        shown[:] = [" ".join(names[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
        sizes = ends - starts
        begin = 0
        for stop in stops:
            own = places[begin:stop]
            count = sizes[own]
            total = np.cumsum(count)
            spots = np.arange(total[-1] if len(own) else 0) + np.repeat(starts[own] - (total - count), count)
            yield ids[spots], " ".join(shown[own].tolist())
            begin = stop


@lru_cache(maxsize=2)
def load(path: str) -> WordPairs:
    """The tables of a tokenizer file, read once per worker process."""
    return WordPairs(path)


def encode_documents(docs: DataFrame, tokenizer: str | None = None, text: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    ``tokenizer`` is the path of a tokenizer file that every machine can read; by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.  The text column gives way to
    ``n_tokens`` (long), ``token_ids`` (binary: little-endian unsigned 32-bit integers) and
    ``decoded`` (string); input columns with those names are dropped.  A null text counts as
    empty: no tokens, and "" as decoded text.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    made = T.StructType().add("n_tokens", T.LongType()).add("token_ids", T.BinaryType()).add("decoded", T.StringType())
    docs = docs.select(*(c for c in docs.columns if c == text or c not in made.names))

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load(path)
        for batch in text_slices(batches, text):
            rows = list(pairs.encode(batch.column(text).to_pylist()))
            yield with_columns(
                batch,
                text,
                n_tokens=pa.array([len(ids) for ids, _ in rows], pa.int64()),
                token_ids=pa.array([ids.astype("<u4").tobytes() for ids, _ in rows], pa.binary()),
                decoded=pa.array([shown for _, shown in rows], pa.string()),
            )

    return docs.mapInArrow(encoded, T.StructType([*docs.drop(text).schema, *made]))
