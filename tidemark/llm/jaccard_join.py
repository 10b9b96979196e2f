"""Join documents whose sets of word runs have a Jaccard similarity of 0.8 or more.

Sets of similar size that differ in at most H elements agree on at least one of H + 1 parts, if a
fixed rule splits all possible elements into parts.  So each set is cut into parts by a hash, more of
them for larger sets, and indexed by the contents of each part.

Costs decide how an index entry is used.  Few sets share an ordinary entry, and all of them become
pairs.  Entries that many sets share would cost too much, so there are some spare parts: two similar sets
agree on one part more than there are spare ones, less those that are costly or empty in both.  Only pairs
that agree as often, and whose sizes allow it, are candidates.  Where that leaves nothing to ask for, since
both sets have more costly or empty parts than spare ones, each set is compared with the one that it agrees
with most, which joins large groups of copies.  What may still link different groups is found by a second,
exact index over these sets alone: their rarest elements, as similar sets share one of those.  Every
candidate is verified on the sets themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import text_slices
from tidemark.llm.components import connected_components, relabelled
from tidemark.llm.tables import Stored
from tidemark.llm.words import broadcast_if_small, kept

RUN = 5
#: All pairs of an entry with up to this many sets are compared.
FEW = 16
MIX, MIX2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
KEY_BYTES = 5
TEXT_SLICE = 2 << 20
#: Costly sets are compared in blocks of so many by so many.
BLOCK = 2000


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(29))) * MIX2
    return x ^ (x >> np.uint64(32))


def _short(hashes: np.ndarray) -> bytes:
    """The low five bytes of each hash, which tell apart the elements of any two sets."""
    return np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]).tobytes()


def _long(short: bytes) -> np.ndarray:
    wide = np.zeros((len(short) // KEY_BYTES, 8), dtype=np.uint8)
    wide[:, :KEY_BYTES] = np.frombuffer(short, dtype=np.uint8).reshape(-1, KEY_BYTES)
    return wide.view(np.uint64).ravel()


def _size_bands() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First size, number of parts and spare parts of each band of set sizes.

    A set is at most 5/4 of a similar one's size, so both lie in one band or in neighbouring ones.
    Similar sets of sizes x and y differ in (x + y) / 9 elements at most.
    """
    firsts = [1]
    while firsts[-1] < 1 << 40:
        firsts.append(firsts[-1] * 5 // 4 + 1)
    most_apart = [2 * (nxt - 1) // 9 for nxt in firsts[1:]]
    spare = [2 + apart // 8 for apart in most_apart]
    return np.array(firsts), np.array([a + 1 + s for a, s in zip(most_apart, spare)]), np.array(spare)


FIRSTS, PARTS, SPARE = _size_bands()


def shingle_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """Sorted distinct hashes of the runs of five words of each text, A-Z lower-cased."""
    words: list[bytes] = []
    stops = []
    for text in texts:
        words += (text or b"").lower().split()  # bytes: only ASCII letters and white space count
        stops.append(len(words))
    if not words:
        return [np.empty(0, dtype=np.uint64) for _ in texts]
    coded = pa.array(words, pa.large_binary()).dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))[coded.indices.to_numpy()]
    runs = np.zeros(len(hashes), dtype=np.uint64)
    for i in range(RUN):
        runs[: len(hashes) - i] = _mixed(runs[: len(hashes) - i] + hashes[i:])
    sets, start = [], 0
    for stop in stops:
        if 0 < stop - start < RUN:
            whole = np.zeros(1, dtype=np.uint64)
            for h in hashes[start:stop]:
                whole = _mixed(whole + h)
            sets.append(whole)
        else:
            sets.append(np.unique(runs[start : max(start, stop - RUN + 1)]))
        start = stop
    return sets


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """A number for each set that depends on its elements alone."""
    sums = np.array([_mixed(s + MIX).sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
    return _mixed(sums + np.array([len(s) for s in sets], dtype=np.uint64)).view(np.int64)


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray]]:
    for batch in text_slices(batches, "text", TEXT_SLICE):
        sets = shingle_sets(batch.column("text").cast(pa.binary()).to_pylist())
        yield batch, sets, set_ids(sets)


def _summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, sets, ids in _slices(batches):
        sizes = pa.array([len(s) for s in sets], pa.int64())
        columns = [batch.column("doc_id"), batch.column("text_hash"), sizes, pa.array(ids)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_shingles", "set_id"])


def _entries(sets: list[np.ndarray], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index entries of sets: keys, owners (2 * set, + 1 in the band above), empty parts by owner."""
    sizes = np.array([len(s) for s in sets])
    elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    contents = _mixed(elements)
    bands = np.searchsorted(FIRSTS, sizes, side="right") - 1
    keys, owners, empty = [], [], np.zeros(2 * len(sets), dtype=np.int64)
    for up in range(2):
        parts = PARTS[bands + up]
        starts = np.cumsum(parts) - parts
        spots = starts[owner] + (elements % parts[owner].astype(np.uint64)).astype(np.int64)
        sums = np.zeros(int(parts.sum()), dtype=np.uint64)
        np.add.at(sums, spots, contents)
        full = np.flatnonzero(np.bincount(spots, minlength=len(sums)))
        own = np.repeat(np.arange(len(sets)), parts)[full]
        place = (full - starts[own] + (bands[own] + up) * (1 << 32)).astype(np.uint64)
        keys.append(_mixed(sums[full] + place * MIX))
        owners.append(2 * own + up)
        empty[up::2] = parts - np.bincount(own, minlength=len(sets))
    return np.concatenate(keys), np.concatenate(owners), empty


def _distinct(*columns: np.ndarray) -> list[np.ndarray]:
    """Rows without repetition, ordered by the first column, then the next ones."""
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return [c[new] for c in columns]


def _counted(*columns: np.ndarray) -> list[np.ndarray]:
    """Distinct rows like ``_distinct``, and how often each occurs."""
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return [*(c[new] for c in columns), np.diff(np.r_[np.flatnonzero(new), len(order)])]


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place of a sorted array, where its run of equal values starts and how long it is."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, dtype=np.int64)
    sizes = np.diff(np.r_[starts, len(keys)])
    return np.repeat(starts, sizes), np.repeat(sizes, sizes)


FOUND = T.StructType([T.StructField(n, T.LongType()) for n in ("a", "b", "up", "size", "spare", "empty", "costly", "agreed")])


def _found(**columns: np.ndarray) -> pa.RecordBatch:
    """What a slice or bucket tells of its sets and pairs, as rows of ``FOUND``.

    Without b, a row is about the set a in its own band (up = 0) or the one above: its size, the band's spare
    parts, and the empty and costly parts of the set.  With b, it says on how many ordinary (``agreed``) and
    ``costly`` entries the pair agrees, with a in band up // 2 and b in band up % 2.
    """
    count = len(columns["a"])
    arrays = [pa.array(np.asarray(columns[n], dtype=np.int64)) if n in columns else pa.nulls(count, pa.int64()) for n in FOUND.names]
    return pa.RecordBatch.from_arrays(arrays, FOUND.names)


def _agreeing(first: np.ndarray, second: np.ndarray, first_up: np.ndarray, second_up: np.ndarray) -> list[np.ndarray]:
    """Pairs of different sets with the smaller id first, their bands, and on how many entries they agree."""
    swap = first > second
    up = np.where(swap, 2 * second_up + first_up, 2 * first_up + second_up)
    apart = first != second
    return _counted(np.minimum(first, second)[apart], np.maximum(first, second)[apart], up[apart])


BUCKETS = T.StructType(
    [T.StructField("bucket", T.IntegerType())] + [T.StructField(n, T.BinaryType()) for n in ("keys", "places", "owners", "found")]
)


def _packed(buckets: int):
    """Index the sets of texts; entries go to buckets by key, many to a row."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets, ids in _slices(batches):
            ids, first = np.unique(ids, return_index=True)
            some = [i for i, k in enumerate(first) if len(sets[k])]
            if not some:
                continue
            ids, sets = ids[some], [sets[first[i]] for i in some]
            keys, owners, empty = _entries(sets, ids)
            keys, owners = _distinct(keys, owners)
            starts, _ = _runs(keys)
            # of a key with many sets in this slice alone, enough go on to show that it is costly
            held = np.arange(len(keys)) - starts > FEW
            bands = np.searchsorted(FIRSTS, [len(s) for s in sets], side="right") - 1
            spare = np.stack([SPARE[bands], SPARE[bands + 1]], axis=1).ravel()
            costly = np.bincount(owners[held], minlength=len(empty))
            one, other = owners[starts[held]], owners[held]
            pairs = _agreeing(ids[one // 2], ids[other // 2], one % 2, other % 2)
            sizes = np.repeat([len(s) for s in sets], 2)
            side = [np.repeat(ids, 2), np.tile([0, 1], len(ids)), sizes, spare, empty, costly]
            found = np.concatenate([*pairs, *side]).astype(np.int64)
            extra = np.array([len(pairs[0]), len(ids) * 2], dtype=np.int64).tobytes() + found.tobytes()

            keys, owners = keys[~held], owners[~held]
            bucket = ((keys >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            keys, owners, bucket = keys[order], owners[order], bucket[order]
            edges = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])
            rows = []
            for start, stop in zip(edges[:-1], edges[1:]):
                own, places = np.unique(owners[start:stop], return_inverse=True)
                table = np.concatenate([ids[own // 2], own % 2])
                places = places.astype(np.uint16 if len(own) <= 1 << 16 else np.uint32).tobytes()
                rows.append((int(bucket[start]), _short(keys[start:stop]), places, table.tobytes(), None))
            at = int(ids[0] % len(rows))
            rows[at] = (*rows[at][:-1], extra)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 4])], BUCKETS.names
            )

    return pack


def _candidates(bucket: pa.Table) -> pa.Table:
    """How often the pairs of one bucket of entries agree, and how many costly entries its sets have."""
    keys, sets, ups, out = [], [], [], []
    for short, places, owners, extra in zip(*(bucket.column(n).to_pylist() for n in BUCKETS.names[1:])):
        own = _long(short)
        places = np.frombuffer(places, dtype=f"u{len(places) // len(own)}")
        ids, up = np.frombuffer(owners, dtype=np.int64).reshape(2, -1)
        keys.append(own)
        sets.append(ids[places])
        ups.append(up[places])
        if extra:
            pairs, sides = np.frombuffer(extra, dtype=np.int64, count=2)
            numbers = np.frombuffer(extra, dtype=np.int64, offset=16)
            out.append(_found(**dict(zip(("a", "b", "up", "costly"), numbers[: 4 * pairs].reshape(4, pairs)))))
            names = ("a", "up", "size", "spare", "empty", "costly")
            out.append(_found(**dict(zip(names, numbers[4 * pairs :].reshape(6, sides)))))
    keys, sets, ups = _distinct(np.concatenate(keys), np.concatenate(sets), np.concatenate(ups))
    starts, sizes = _runs(keys)
    few = sizes <= FEW
    near = [np.empty((2, 0), dtype=np.int64)]
    for apart in range(1, min(FEW, len(keys))):
        one = np.flatnonzero(few[:-apart] & (starts[:-apart] == starts[apart:]))
        near.append(np.stack([one, one + apart]))
    one, other = np.concatenate(near, axis=1)
    a, b, up, agreed = _agreeing(sets[one], sets[other], ups[one], ups[other])
    out.append(_found(a=a, b=b, up=up, agreed=agreed))
    one, other = starts[~few], np.flatnonzero(~few)
    a, b, up, agreed = _agreeing(sets[one], sets[other], ups[one], ups[other])
    out.append(_found(a=a, b=b, up=up, costly=agreed))
    a, up, costly = _counted(sets[~few], ups[~few])
    out.append(_found(a=a, up=up, costly=costly))
    return pa.Table.from_batches(out)


def _worth_comparing(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Candidate pairs ``a``, ``b``, and the sets (``set_id``) that need the second index."""
    sides = found.where("b is null").groupBy("a", "up").agg(
        F.max("size").alias("size"), (1 + F.max("spare") - F.max("empty") - F.coalesce(F.sum("costly"), F.lit(0))).alias("needed")
    )
    sides = kept(sides)
    agreed = found.where("b is not null").groupBy("a", "b", "up").agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("agreed", "costly")))
    of = lambda name: sides.select(F.col("a").alias(name), F.col("up").alias(f"{name}_up"), F.col("size").alias(f"{name}_size"), F.col("needed").alias(f"{name}_needed"))
    pairs = agreed.withColumn("a_up", F.floor(F.col("up") / 2)).withColumn("b_up", F.col("up") % 2)
    pairs = pairs.join(of("a"), ["a", "a_up"]).join(of("b"), ["b", "b_up"])
    pairs = pairs.where(5 * F.least("a_size", "b_size") >= 4 * F.greatest("a_size", "b_size"))
    needed = F.greatest("a_needed", "b_needed")
    pairs = kept(pairs.where((needed <= 0) | (F.col("agreed") >= needed)).select("a", "b", (needed <= 0).alias("open"), (F.col("agreed") + F.col("costly")).alias("agreed")))
    most = pairs.where("open").groupBy("b").agg(F.max_by("a", F.struct("agreed", -F.col("a"))).alias("a")).select("a", "b")
    return pairs.where("not open").select("a", "b").union(most).distinct(), sides.where("needed <= 0").select(F.col("a").alias("set_id")).distinct()


def _set_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, sets, ids in _slices(batches):
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(map(_short, sets), pa.binary())], ["set_id", "elements"])


def _unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = [_long(e).view(np.int64) for e in batch.column("elements").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("set_id"), pa.array(values, pa.list_(pa.int64()))], ["set_id", "elements"])


def _linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs of sets with 100 * common elements >= 80 * all elements."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
            similar = 5 * min(len(x), len(y)) >= 4 * max(len(x), len(y))
            if similar:
                n = (len(x) + len(y)) // KEY_BYTES
                both = np.sort(np.concatenate([_long(x), _long(y)]))
                common = int((both[1:] == both[:-1]).sum())
                similar = 100 * common >= 80 * (n - common)
            keep.append(similar)
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The stored ``pairs`` that link; few pairs go to where the sets are."""
    of = lambda key, name: sets.select(F.col("set_id").alias(key), F.col("elements").alias(name))
    return of("b", "y").join(broadcast_if_small(pairs), "b").join(of("a", "x"), "a").mapInArrow(_linked, "a long, b long")


def _meeting_places(costly: DataFrame, labels: DataFrame) -> DataFrame:
    """Where costly sets of different groups that may be similar meet: ``place``, ``set_id``, ``label``.

    Similar sets share an element among the first n - ceil(0.8 n) + 1, in any common order; with rare
    ones first, few others do.  By now most sets with such an element are in one group, whose label
    names the place.  Elements of a single group bring nobody together.
    """
    elements = costly.select("set_id", F.size("elements").alias("n"), F.explode("elements").alias("element"))
    counts = elements.groupBy("element").agg(F.count("*").alias("sets"))
    ordered = F.array_sort(F.collect_list(F.struct("sets", "element")))
    first = F.slice("ordered", 1, (F.col("n") - F.ceil(F.col("n") * 4 / 5) + 1).cast("int"))
    rare = (
        elements.join(counts, "element")
        .groupBy("set_id", "n")
        .agg(ordered.alias("ordered"))
        .select("set_id", F.explode(first).alias("e"))
        .where("e.sets > 1")
        .join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select("e.element", "set_id", F.coalesce("label", "set_id").alias("label"))
    )
    rare = kept(rare)
    places = rare.groupBy("element").agg(F.mode("label", True).alias("place"), F.min("label").alias("a"), F.max("label").alias("b"))
    return rare.join(places.where("a <> b"), "element").select("place", "set_id", "label").distinct()


def _compared(group: pa.Table) -> pa.Table:
    """Links between the asking and the other sets of a block, one for each group that is reached."""
    asks = group.column("asks").to_numpy()
    ids, labels = (group.column(n).to_numpy() for n in ("set_id", "label"))
    sets = [_long(e) for e in group.column("elements").to_pylist()]
    others = np.flatnonzero(~asks)
    a, b = [], []
    if len(others):
        sizes = np.array([len(sets[i]) for i in others])
        elements, owner = np.concatenate([sets[i] for i in others]), np.repeat(np.arange(len(others)), sizes)
        order = np.argsort(elements, kind="stable")
        elements, owner = elements[order], owner[order]
        for i in np.flatnonzero(asks):
            start, stop = (np.searchsorted(elements, sets[i], side) for side in ("left", "right"))
            count = stop - start
            spots = np.arange(count.sum()) + np.repeat(start - (np.cumsum(count) - count), count)
            common = np.bincount(owner[spots], minlength=len(others))
            linked = (100 * common >= 80 * (len(sets[i]) + sizes - common)) & (labels[others] != labels[i])
            reached = others[linked]
            reached = reached[np.unique(labels[reached], return_index=True)[1]]
            a.append(np.full(len(reached), ids[i]))
            b.append(ids[reached])
    none = np.empty(0, dtype=np.int64)
    return pa.table({"a": np.concatenate([none, *a]), "b": np.concatenate([none, *b])})


def _links_at(places: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between sets that meet, found block by block.

    Sets outside a place's own group ask; they are compared with all that are there.
    """
    outside = F.col("label") != F.col("place")
    sizes = places.groupBy("place").agg(F.count("*").alias("all"), F.count_if(outside).alias("asking"))
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    pick = lambda n: F.pmod(F.xxhash64("set_id"), blocks(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), blocks(n) - 1)
    there = places.join(sizes.where("asking > 0"), "place")
    asked = there.select("place", "set_id", "label", F.lit(False).alias("asks"), pick("all").alias("x"), F.explode(every("asking")).alias("y"))
    asking = there.where(outside).select("place", "set_id", "label", F.lit(True).alias("asks"), F.explode(every("all")).alias("x"), pick("asking").alias("y"))
    rows = broadcast_if_small(kept(asked.union(asking)))
    return sets.join(rows, "set_id").groupBy("place", "x", "y").applyInArrow(_compared, "a long, b long")


def _with_labels(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs between different groups, with the labels ``label_a`` and ``label_b`` of their sets."""
    of = lambda key: labels.select(F.col("node").alias(key), F.col("label").alias(f"_{key}"))
    both = pairs.join(of("a"), "a", "left").join(of("b"), "b", "left")
    both = both.select("a", "b", *(F.coalesce(f"_{key}", key).alias(f"label_{key}") for key in "ab"))
    return both.where("label_a <> label_b")


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels of the groups after more links; only groups that links touch are searched again."""
    between = kept(_with_labels(links, labels).select(F.col("label_a").alias("a"), F.col("label_b").alias("b")).distinct())
    if between.isEmpty():
        return labels
    merged = kept(connected_components(between))
    return kept(relabelled(labels, merged).union(merged.join(labels, "node", "left_anti")))


def grouped_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles`` and ``label`` for rows of ``doc_id``, ``text`` and ``text_hash``.

    Documents with the same label belong together.
    """
    spark, texts = docs.sparkSession, docs.select("doc_id", "text")
    summary = T.StructType([docs.schema["doc_id"], *(T.StructField(n, T.LongType()) for n in ("text_hash", "n_shingles", "set_id"))])
    documents = kept(docs.mapInArrow(_summaries, summary))

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = texts.select("text").mapInArrow(_packed(buckets), BUCKETS)
    found = Stored(packed.groupBy("bucket").applyInArrow(_candidates, FOUND))
    pairs, many = map(kept, _worth_comparing(found.rows))
    found.drop()
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).union(many).distinct()
    one = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")))
    named = documents.groupBy("set_id").agg(one.alias("one"))
    one_each = broadcast_if_small(kept(wanted.join(named, "set_id").select("one._id", "one._hash")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    sets = docs.join(one_each, same, "left_semi").select("text").mapInArrow(_set_rows, "set_id long, elements binary")
    stored = Stored(sets)
    sets = stored.rows

    # one partner for each set joins most groups; then only pairs between groups are left to compare
    first = kept(pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"))
    labels = kept(connected_components(_verified(first, sets)))
    rest = _with_labels(pairs.join(first, ["a", "b"], "left_anti"), labels).select("a", "b")
    labels = _joined(labels, _verified(kept(rest), sets))
    costly = sets.join(broadcast_if_small(many), "set_id").dropDuplicates(["set_id"])
    places = _meeting_places(costly.mapInArrow(_unpacked, "set_id long, elements array<long>"), labels)
    labels = _joined(labels, _links_at(kept(places), sets))
    stored.drop()

    grouped = documents.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
    return grouped.select("doc_id", "text_hash", "n_shingles", F.coalesce("label", "set_id").alias("label"))


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of similar documents that every document belongs to.

    Returns ``doc_id``, ``n_shingles`` (long) and ``component_id``: the smallest id that links lead to,
    the document's own included.  Documents link if at least 80% of the distinct runs of five words that
    either has are common to both; a text with fewer words is one run.  Null and blank texts have no
    runs and link with nothing.  Each row of ``docs`` has its row in the result.
    """
    grouped = kept(grouped_sets(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))))
    smallest = grouped.where("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return grouped.join(smallest, "label", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def without_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each group of similar ones: that with the smallest id.

    All null and blank texts stay.  Of repeated rows, one stays.
    """
    keyed = docs.withColumn("_key", F.struct(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash")))
    grouped = grouped_sets(keyed.select("_key.doc_id", F.col(text).alias("text"), "_key.text_hash"))
    alone = F.when(F.col("n_shingles") == 0, F.struct("doc_id", "text_hash"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    chosen = grouped.groupBy("label", alone.alias("alone")).agg(first, F.max("n_shingles").alias("n"))
    chosen = chosen.select("first.doc_id", "first.text_hash", "n").withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    same = F.col("_key.doc_id").eqNullSafe(F.col("_id")) & (F.col("_key.text_hash") == F.col("_hash"))
    repeat = F.row_number().over(Window.partitionBy("_id", "_hash").orderBy("_n"))
    rows = keyed.join(chosen.withColumnRenamed("n", "_n"), same).withColumn("_repeat", repeat)
    return rows.where("_repeat = 1 or _n = 0").select(*docs.columns)
