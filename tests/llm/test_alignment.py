"""Token alignment against a plain version that walks through both token lists.  All texts are made up."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import alignment

TEXTS = [
    None, "", " ", "one", "one", "Two words", "two  spaces\n and\t\ttabs \n\n end ", "é è 日本語 слово слово word", "½ ﬁ x y　z\x1c",
    "a ▁ in the text", "<|endoftext|> <s> is plain text", " " * 9000 + "late", "aaab" * 4000, "it's the theatre's " * 300, "\x00 nul",
]


def plain(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_VOCABULARY))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECES))
    tables = alignment.load(folder)
    aligned = []
    for text in texts:
        a, b = (first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        ends = [np.cumsum([len(table[i]) for i in ids]).tolist() for ids, table in ((a, tables.a), (b, tables.b))]
        if b"".join(tables.b[i] for i in b) != f" {text}".encode():
            a, b, ends = [], [], [[], []]
        groups, start = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for i, e in zip(ids, own) if start < e <= end] for ids, own in zip((a, b), ends)])
            start = end
        links = Counter((i, j) for x, y in groups for i in x for j in y)
        aligned.append((len(a), len(b), groups, links))
    held = Counter(pair for *_, links in aligned for pair in links)
    best = {}
    for (i, _), n in held.items():
        best[i] = max(best.get(i, 0), n)
    for n_a, n_b, groups, links in aligned:
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        yield (
            n_a, n_b, len(groups), sum(links.values()), sum(n for p, n in links.items() if held[p] == best[p[0]]),
            sum(n * held[p] for p, n in links.items()), hashlib.sha256(written.encode()).hexdigest() if written else "",
        )


def test_alignment_equals_a_plain_version(spark):
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, block int, pairs string")
    found = alignment.align_tokenizers(docs.repartition(3)).collect()
    assert len(found) == len(TEXTS)
    want = list(plain(TEXTS))
    for row in found:
        assert tuple(row)[1:] == want[row.doc_id], TEXTS[row.doc_id]
    assert want[6][0] and not want[9][0]
    assert alignment.align_tokenizers(docs.where("doc_id < 0")).count() == 0


def test_large_groups_are_counted_by_ids(monkeypatch):
    tokenizers = alignment.load(os.environ["TOKENIZER_DIR"])
    words = [" theatre", " aaaaaaab", " 日本語日本"]
    usual = alignment.Words.align(words, tokenizers)
    monkeypatch.setattr(alignment, "LARGE", 0)
    by_ids = alignment.Words.align(words, tokenizers)
    for i in range(len(words)):
        sums = [Counter(), Counter()]
        for own, found in zip(sums, (usual, by_ids)):
            for at in range(found.first[i], found.first[i] + found.links[i]):
                own[int(found.pairs[at])] += int(found.times[at])
        assert sums[0] == sums[1] and sums[0].total() == usual.n_links[i] == by_ids.n_links[i]


@pytest.mark.parametrize("documents", [1, 9, 300])
def test_bitmaps_keep_documents_and_counts(documents):
    rng = np.random.default_rng(documents)
    held = rng.random((20, documents)) < rng.random((20, 1)) ** 3
    pair, document = np.nonzero(held)
    times = rng.integers(1, 70, len(pair))
    index = alignment.Bitmaps.build(pair, document, times, documents)
    back = alignment.Bitmaps.from_bytes(index.to_bytes(), index.size)
    sums = np.zeros(held.shape, dtype=np.int64)
    np.add.at(sums, back.members()[:2], back.members()[2])
    want = np.zeros(held.shape, dtype=np.int64)
    want[pair, document] = times
    assert (sums == want).all()
