"""Align the tokens of two tokenizers and count which ones stand for the same text.

Both read a text with a space before it.  Where tokens of both end at the same byte, the text is cut into
groups; each token of one is linked with each token of the other in its group.  The more documents link a
pair of ids, the likelier the two mean the same.

Tokens never reach over a space that follows a word, so each distinct word of a batch is tokenized and
aligned once.  An inverted index holds, for each pair, bitmaps of the documents that link it: one bitmap
for each binary digit of how often they do.  Their union gives document counts, which Spark adds up over
all blocks of documents; the counts return to the blocks, whose bitmaps hand them to the documents.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import text_slices
from tidemark.llm.tables import Stored

BYTE_RANKS, BYTE_VOCABULARY, PIECES = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 4 << 20
#: Groups with more links than this are counted by distinct ids.
LARGE = 4096
#: A bitmap is stored bit by bit if more than one in so many documents is in it, otherwise as numbers.
DENSE = 16
LONG_BLANK = re.compile(r"\s{2000}").search
WIDE_BLANK = re.compile(r"[^\S\x00-\x7f]").search


class Tokenizers:
    """A byte-level tokenizer (A) and one of pieces (B), with the bytes that each id stands for."""

    def __init__(self, folder: str) -> None:
        import sentencepiece
        import tiktoken

        with open(os.path.join(folder, BYTE_RANKS), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bytes = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._vocabulary, self._slow = os.path.join(folder, BYTE_VOCABULARY), None
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
        self.a = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.a[rank] = token
        pieces = map(self._pieces.id_to_piece, range(self._pieces.get_piece_size()))
        self.b = [bytes([int(p[3:5], 16)]) if self._pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode_a(self, text: str) -> list[int]:
        if len(text) < 2000 or not LONG_BLANK(text):
            return self._bytes.encode_ordinary(text)
        # the fast library can't split very long blanks
        if self._slow is None:
            from tokenizers import Tokenizer

            self._slow = Tokenizer.from_file(self._vocabulary)
            self._slow.encode_special_tokens = True
        return self._slow.encode(text, add_special_tokens=False).ids

    def encode_b(self, texts: list[str]) -> list[list[int]]:
        """Ids of texts that each begin with a space, which the library adds by itself, but not to nothing."""
        space = [self._pieces.piece_to_id("▁")]
        return [ids if t != " " else space for t, ids in zip(texts, self._pieces.encode([t[1:] for t in texts], num_threads=1))]


@lru_cache(maxsize=1)
def load(folder: str) -> Tokenizers:
    """Both tokenizers, read once per worker process."""
    return Tokenizers(folder)


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Places start, start + 1, ... of each range, one range after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts) - counts


@dataclass
class Words:
    """Distinct words of a batch: token counts, groups as text, and links as pairs with their number."""

    good: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    texts: list[bytes]
    pairs: np.ndarray
    times: np.ndarray
    first: np.ndarray
    links: np.ndarray

    @classmethod
    def align(cls, words: list[str], tokenizers: Tokenizers) -> Words:
        own = [(tokenizers.encode_a(w), b) for w, b in zip(words, tokenizers.encode_b(words))]
        joined = lambda ids, table: b"".join(map(table.__getitem__, ids))
        good = np.array([joined(a, tokenizers.a) == joined(b, tokenizers.b) == w.encode() for w, (a, b) in zip(words, own)], dtype=bool)
        own = [x if g else ((), ()) for x, g in zip(own, good)]
        sizes = np.array([[len(a), len(b)] for a, b in own], dtype=np.int64).reshape(-1, 2).T
        ids = [np.fromiter(chain.from_iterable(x[i] for x in own), np.int64, int(sizes[i].sum())) for i in range(2)]
        lengths = [np.array(list(map(len, table)))[i] for table, i in zip((tokenizers.a, tokenizers.b), ids)]
        lasts = [np.cumsum(n) - 1 for n in lengths]  # the last byte of each token
        ends = np.zeros((2, int(lengths[0].sum())), dtype=bool)
        for side in range(2):
            ends[side, lasts[side]] = True
        both = ends.all(axis=0)
        passed = np.cumsum(both)
        group = [passed[x] - both[x] for x in lasts]
        groups = int(passed[-1]) if len(passed) else 0
        count = [np.bincount(g, minlength=groups) for g in group]

        word_of = np.repeat(np.arange(len(words)), sizes[0])
        word_of_group = np.zeros(groups, dtype=np.int64)
        word_of_group[group[0]] = word_of
        texts = cls._texts(ids, group, count, sizes.sum(axis=0))
        a, b, times, word = cls._links(ids, group, count, word_of_group)
        order = np.argsort(word, kind="stable")
        per_word = np.bincount(word, minlength=len(words))
        n_links = np.bincount(word_of_group, count[0] * count[1], minlength=len(words)).astype(np.int64)
        return cls(
            good, *sizes, np.bincount(word_of_group, minlength=len(words)), n_links, texts,
            (a * len(tokenizers.b) + b)[order], times[order], _starts(per_word), per_word,
        )

    @staticmethod
    def _texts(ids: list[np.ndarray], group: list[np.ndarray], count: list[np.ndarray], sizes: np.ndarray) -> list[bytes]:
        """``a1,a2|b1;a3|b2;`` of each word."""
        parts = np.empty(len(ids[0]) + len(ids[1]), dtype=object)
        before = [_starts(count[1]), np.cumsum(count[0])]  # tokens of the other side that come first
        for side, mark in enumerate((b"|", b";")):
            last = np.diff(group[side], append=-1) != 0
            parts[np.arange(len(ids[side])) + before[side][group[side]]] = [
                b"%d%s" % (i, mark if end else b",") for i, end in zip(ids[side].tolist(), last.tolist())
            ]
        stops = np.cumsum(sizes).tolist()
        parts = parts.tolist()
        return [b"".join(parts[i:j]) for i, j in zip([0, *stops], stops)]

    @staticmethod
    def _links(ids: list[np.ndarray], group: list[np.ndarray], count: list[np.ndarray], word: np.ndarray) -> tuple[np.ndarray, ...]:
        """Linked ids, how often a word links them there, and the word."""
        large = count[0] * count[1] > LARGE
        some = ~large[group[0]]
        matches = count[1][group[0][some]]
        a = np.repeat(ids[0][some], matches)
        b = ids[1][_spread(_starts(count[1])[group[0][some]], matches)]
        found = [(a, b, np.ones(len(a), dtype=np.int64), np.repeat(word[group[0][some]], matches))]
        for g in np.flatnonzero(large):
            (a, at), (b, bt) = (np.unique(ids[i][slice(*np.searchsorted(group[i], (g, g + 1)))], return_counts=True) for i in range(2))
            found.append((np.repeat(a, len(b)), np.tile(b, len(a)), np.outer(at, bt).ravel(), np.full(len(a) * len(b), word[g])))
        return tuple(np.concatenate(x) for x in zip(*found))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Each text with a space before it, cut at every space after a word: all words, and their number by text."""
    spaced = pc.binary_join_element_wise("", pc.fill_null(texts, ""), " ").cast(pa.string())
    offsets = np.frombuffer(spaced.buffers()[1], dtype=np.int32)[spaced.offset : spaced.offset + len(spaced) + 1]
    data = np.frombuffer(spaced.buffers()[2], dtype=np.uint8)[: offsets[-1]]
    blank = (data == 32) | ((data >= 9) & (data <= 13)) | ((data >= 28) & (data <= 31))
    if WIDE_BLANK(data[offsets[0] :].tobytes().decode()):
        blank |= data >= 128  # perhaps a blank
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = (data[1:] == 32) & ~blank[:-1]
    cut[offsets] = True
    starts = np.flatnonzero(cut).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts) - 1, [None, pa.py_buffer(starts), spaced.buffers()[2]])
    return words, np.diff(np.searchsorted(starts, offsets))


@dataclass
class Bitmaps:
    """Documents of each pair of ids, by binary digit of how often they link it.

    ``owners`` names the pair and digit (64 * pair + digit) of each bitmap and ``sizes`` how many documents are
    in it; dense ones follow each other in ``bits``, the documents of others in ``numbers``.
    """

    documents: int
    owners: np.ndarray
    sizes: np.ndarray
    numbers: np.ndarray
    bits: np.ndarray

    @classmethod
    def build(cls, pair: np.ndarray, document: np.ndarray, times: np.ndarray, documents: int) -> Bitmaps:
        """From each pair (a number) and document once, ordered by pair and document."""
        digits = int(times.max(initial=0)).bit_length()
        owner, member = [], []
        for digit in range(digits):
            held = np.flatnonzero((times >> digit) & 1)
            owner.append(64 * pair[held] + digit)
            member.append(document[held])
        none = [np.empty(0, dtype=np.int64)]
        owner, member = np.concatenate(owner or none), np.concatenate(member or none)
        order = np.argsort(owner, kind="stable")
        owner, member = owner[order], member[order]
        owners, sizes = np.unique(owner, return_counts=True)
        dense = sizes * DENSE > documents
        stride = -(-documents // 8)
        bits = np.zeros((int(dense.sum()), stride), dtype=np.uint8)
        in_dense = np.repeat(dense, sizes)
        row = np.repeat(np.cumsum(dense) - 1, sizes)[in_dense]
        inside = member[in_dense]
        np.bitwise_or.at(bits, (row, inside >> 3), (1 << (inside & 7)).astype(np.uint8))
        return cls(documents, owners, sizes, member[~in_dense], bits)

    def members(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs, their documents and the value of the digit, once for each set bit."""
        dense = self.sizes * DENSE > self.documents
        rows, inside = np.nonzero(np.unpackbits(self.bits, axis=1, bitorder="little"))
        owner = np.concatenate([np.repeat(self.owners[~dense], self.sizes[~dense]), self.owners[dense][rows]])
        return owner >> 6, np.concatenate([self.numbers, inside]), np.int64(1) << (owner & 63)

    def to_bytes(self) -> bytes:
        size = np.array([self.documents, len(self.owners), len(self.numbers)], dtype="<i8")
        arrays = (size, self.owners.astype("<i8"), self.sizes.astype("<i4"), self.numbers.astype("<i4"), self.bits)
        return pa.compress(b"".join(a.tobytes() for a in arrays), codec="zstd", asbytes=True)

    @classmethod
    def from_bytes(cls, data: bytes, size: int) -> Bitmaps:
        data = pa.decompress(data, size, codec="zstd", asbytes=True)
        documents, owners, numbers = np.frombuffer(data, dtype="<i8", count=3).tolist()
        at, arrays = 24, []
        for count, kind in ((owners, "<i8"), (owners, "<i4"), (numbers, "<i4")):
            arrays.append(np.frombuffer(data, dtype=kind, count=count, offset=at).astype(np.int64))
            at += arrays[-1].size * np.dtype(kind).itemsize
        return cls(documents, *arrays, np.frombuffer(data, dtype=np.uint8, offset=at).reshape(-1, -(-documents // 8) or 1))

    @property
    def size(self) -> int:
        return 24 + 12 * len(self.owners) + 4 * len(self.numbers) + self.bits.size


FACTS = ("n_a", "n_b", "n_groups", "n_links")


def _block(batch: pa.RecordBatch, tokenizers: Tokenizers) -> dict:
    """Align the texts of a batch: what is known of each, and the index of the pairs they link."""
    split, n_words = split_words(batch.column("text"))
    coded = split.dictionary_encode()
    words = Words.align(coded.dictionary.to_pylist(), tokenizers)
    word, document = coded.indices.to_numpy().astype(np.int64), np.repeat(np.arange(batch.num_rows), n_words)
    live = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False) > 0
    live &= np.bincount(document, ~words.good[word], minlength=batch.num_rows) == 0
    facts = {n: np.where(live, np.bincount(document, getattr(words, n)[word], minlength=batch.num_rows), 0).astype(np.int64) for n in FACTS}
    stops, listed = np.cumsum(n_words).tolist(), word.tolist()
    texts = [b"".join(map(words.texts.__getitem__, listed[i:j])) if k else b"" for i, j, k in zip([0, *stops], stops, live.tolist())]
    digests = [hashlib.sha256(t[:-1]).hexdigest() if t else "" for t in texts]

    # each document's distinct words bring their links
    seen, repeats = np.unique((document * len(words.good) + word)[live[document]], return_counts=True)
    document, word = np.divmod(seen, len(words.good))
    pairs, codes = np.unique(words.pairs, return_inverse=True)
    each = words.links[word]
    at = _spread(words.first[word], each)
    key = codes[at] * batch.num_rows + np.repeat(document, each)
    order = np.argsort(key, kind="stable")
    key, times = key[order], (words.times[at] * np.repeat(repeats, each))[order]
    firsts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.empty(0, dtype=np.int64)
    pair, document = np.divmod(key[firsts], batch.num_rows)
    linked, pair = np.unique(pair, return_inverse=True)
    index = Bitmaps.build(pair, document, np.add.reduceat(times, firsts) if len(key) else times, batch.num_rows)
    return {
        "doc_ids": batch.column("doc_id"), "digests": digests, **facts, "pairs": pairs[linked],
        "documents": np.bincount(pair, minlength=len(linked)), "size": index.size, "index": index.to_bytes(),
    }


def align_tokenizers(docs: DataFrame, folder: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Alignment of the tokens of every whole text by two public tokenizers, A and B.

    ``folder`` holds their files on every machine; by default the one that ``TOKENIZER_DIR`` names.  Returns
    ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links to a partner that no
    other of the A id's exceeds in documents), ``count_sum`` (documents that hold a link's pair, summed over
    links) and ``groups_sha256`` (of the ids by group, as in ``a1,a2|b1;a3|b2``).

    A null or empty text has no tokens: zeros and "".  So has one whose tokens don't give its bytes back.
    Repeated rows count as often as they occur.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    id_type = docs.schema[doc_id].dataType
    longs = lambda *names: [T.StructField(n, T.ArrayType(T.LongType())) for n in names]
    stored = T.StructType([T.StructField("block", T.LongType()), T.StructField("doc_ids", T.ArrayType(id_type)), T.StructField("digests", T.ArrayType(T.StringType())),
        *longs(*FACTS, "pairs", "documents"), T.StructField("size", T.LongType()), T.StructField("index", T.BinaryType())])

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, number = load(folder), TaskContext.get().partitionId() << 32
        for batch in text_slices(batches, "text", BLOCK_BYTES):
            block = {"block": number, **_block(batch, tokenizers)}
            number += 1
            ids = block["doc_ids"]
            columns = [pa.ListArray.from_arrays([0, len(ids)], ids) if n == "doc_ids" else pa.array([block[n]]) for n in stored.names]
            yield pa.RecordBatch.from_arrays(columns, stored.names)

    def scored(key: tuple, counts: pa.Table, block: pa.Table) -> pa.Table:
        row = {n: block.column(n)[0] for n in block.column_names}
        index = Bitmaps.from_bytes(row["index"].as_py(), row["size"].as_py())
        scores = np.zeros((2, len(row["pairs"])), dtype=np.int64)
        scores[:, counts.column("place").to_numpy()] = counts.column("documents").to_numpy(), counts.column("best").to_numpy()
        pair, document, times = index.members()
        sums = np.zeros((2, index.documents), dtype=np.int64)
        for own, score in zip(sums, scores):
            np.add.at(own, document, times * score[pair])
        columns = [row["doc_ids"].values, *(row[n].values for n in FACTS), pa.array(sums[1]), pa.array(sums[0]), row["digests"].values]
        return pa.Table.from_arrays(columns, result.names)

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    index = Stored(texts.mapInArrow(blocks, stored)).rows
    held = index.select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "held")).select("block", "place", "held.*")
    ids = F.expr(f"pairs div {_pieces(folder)}")
    counts = Stored(held.groupBy("pairs").agg(F.sum("documents").alias("documents"))).rows.withColumn("a", ids)
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    best = (F.col("documents") == F.col("highest")).cast("long").alias("best")
    scores = held.select(F.col("block").alias("at"), "place", "pairs").join(counts.join(highest, "a").select("pairs", "documents", best), "pairs")
    result = T.StructType([T.StructField("doc_id", id_type), *(T.StructField(n, T.LongType()) for n in (*FACTS, "n_best", "count_sum")), T.StructField("groups_sha256", T.StringType())])
    return scores.groupBy("at").cogroup(index.groupBy("block")).applyInArrow(scored, result)


def _pieces(folder: str) -> int:
    """Number of ids of tokenizer B, by which pairs are numbered."""
    return len(load(folder).b)
