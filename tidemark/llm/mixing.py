"""Mix sources to target weights by repeating or leaving out whole documents.

Every source has a target number of words.  A document should then appear target / source size
times, which is rarely a whole number.  Pivotal rounding settles the fractions: two documents
exchange expected words until one of them has a whole number of copies, and the other goes on to
the next pair.  The exchange keeps the source's expected words and each document's expected
copies, so a source ends within about one document of its target.  Pairs are settled within
buckets, and what is left of each bucket meets in fewer buckets, as in a reduction tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.words import kept, word_count

#: Documents that one task settles in sequence.
BUCKET = 128


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.0, most_repeats: float = 3.0
) -> DataFrame:
    """Target words per source, from rows of ``source`` and ``size``.

    Sources in order of their names (null last) take the weights in turn.  Together they get
    ``share`` of all words.  No target exceeds ``most_repeats`` times the source's size; what lies
    above is shared among the others by weight, until none is above.  Returns ``source``,
    ``source_size`` and ``target``, one row per source.
    """
    if not 0 <= share <= most_repeats:
        raise ValueError("the share must lie between 0 and the most repeats")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    cap = F.col("source_size") * float(most_repeats)
    sources = (
        sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1))
        .withColumn("cap", cap)
        .withColumn("full_at", cap / F.col("weight"))
    )
    # words per unit of weight, if every source that fills up earlier is full
    everything = Window.partitionBy()
    earlier = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * share - before("cap")) / (
        F.sum("weight").over(everything) - before("weight")
    )
    leveled = sources.withColumn("level", level).withColumn("full", F.col("level") >= F.col("full_at"))
    shared = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return leveled.select(
        "source", "source_size", F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * shared).alias("target")
    )


def _chance(seed: int, *columns: Column) -> Column:
    """A number from 0 to 1 that depends on the columns and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def _settle(units: Column, seed: int) -> Column:
    """Pair the units of an array in turn; all but the last one end with a share of 0 or 1."""

    def exchange(state: Column, unit: Column) -> Column:
        a, b = state["open"], unit
        # expected words move from one unit to the other until a share reaches 0 or 1
        to_a = F.least((1 - a["share"]) * a["words"], b["share"] * b["words"])
        to_b = F.least(a["share"] * a["words"], (1 - b["share"]) * b["words"])
        gains = _chance(seed, a["key"], b["key"]) * (to_a + to_b) < to_b
        moved = F.when(gains, to_a).otherwise(-to_b)

        def after(unit: Column, moved: Column) -> Column:
            share = unit["share"] + moved / unit["words"]
            snapped = F.when(share < 1e-9, 0.0).when(share > 1 - 1e-9, 1.0).otherwise(share)
            return F.struct(unit["key"].alias("key"), unit["words"].alias("words"), snapped.alias("share"))

        pair = F.array_sort(
            F.array(after(a, moved), after(b, -moved)),
            lambda x, y: F.when((x["share"] % 1) > (y["share"] % 1), 1)
            .when((x["share"] % 1) < (y["share"] % 1), -1)
            .otherwise(0),
        )
        return F.struct(
            F.get(pair, F.lit(1)).alias("open"), F.array_append(state["done"], F.get(pair, F.lit(0))).alias("done")
        )

    first = F.get(units, F.lit(0))
    start = F.struct(first.alias("open"), F.slice(units, 1, 0).alias("done"))
    return F.aggregate(F.slice(units, 2, F.greatest(F.size(units) - 1, F.lit(0))), start, exchange)


def pivotal_rounding(units: DataFrame, seed: int = 0) -> DataFrame:
    """Round the ``share`` of every unit to 0 or 1 and keep each source's expected words.

    One unit of a source is left without a partner; it takes the nearer value, so the words end
    within half a unit of what was expected.

    ``units`` has ``source``, ``key`` (a struct, unique within its source), ``words`` (above 0) and
    ``share`` (above 0, below 1).  Returns ``source``, ``key`` and ``chosen``.
    """
    largest = units.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    settled, level = [], 0
    while True:
        buckets = -(-largest // BUCKET)
        spot = F.pmod(F.xxhash64(F.lit(seed + level), "key"), F.lit(max(1, buckets)))
        met = (
            units.groupBy("source", spot.alias("bucket"))
            .agg(F.array_sort(F.collect_list(F.struct("key", "words", "share"))).alias("units"))
            .select("source", _settle(F.col("units"), seed + level).alias("state"))
        )
        if buckets > 1:
            met = kept(met)
        settled.append(met.select("source", F.explode("state.done").alias("unit")))
        units = met.select("source", "state.open.*")
        if buckets <= 1:
            break
        largest, level = buckets, level + 1
    whole = settled[0]
    for other in settled[1:]:
        whole = whole.unionByName(other)
    last = units.select("source", "key", (F.col("share") >= 0.5).alias("chosen"))
    return whole.select("source", "unit.key", (F.col("unit.share") > 0.5).alias("chosen")).unionByName(last)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.0,
    most_repeats: int = 3,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``source``, ``text_hash``, ``size`` (words), ``source_size``, ``target``,
    ``copies`` and ``rows``: one row for all rows that agree in id, source and text, ``rows`` of
    them, which are taken ``copies`` times each.  Documents without words never count against a
    target; they are taken by chance.  A null source is a source of its own.  The same input and
    seed give the same result.
    """
    documents = kept(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.col(source).alias("source"),
            F.xxhash64(text).alias("text_hash"),
            word_count(F.col(text)).alias("size"),
        )
        .groupBy("doc_id", "source", "text_hash", "size")
        .agg(F.count("*").alias("rows"))
    )
    sizes = documents.select("source", (F.col("size") * F.col("rows")).alias("size"))
    targets = kept(source_targets(sizes, weights, share, most_repeats))
    same_source = documents["source"].eqNullSafe(targets["source"])
    key = F.struct("doc_id", "text_hash")
    wanted = (
        documents.join(targets, same_source)
        .drop(targets["source"])
        .withColumn("key", key)
        .withColumn("expected", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
        # just below a whole number of copies is that number
        .withColumn("whole", F.floor(F.col("expected") + 1e-9))
        .withColumn("share", F.greatest(F.lit(0.0), F.col("expected") - F.col("whole")))
    )
    split = wanted.where("share > 1e-9 and size > 0")
    chosen = pivotal_rounding(
        split.select("source", "key", (F.col("size") * F.col("rows")).cast("double").alias("words"), "share"), seed
    ).where("chosen")
    more = chosen.select(F.col("source").alias("_source"), F.col("key").alias("_key"), F.lit(1).alias("more"))
    by_chance = (F.col("size") == 0) & (_chance(seed, F.col("key")) < F.col("share"))
    extra = F.coalesce(F.col("more"), by_chance.cast("int"))
    return wanted.join(more, F.col("key").eqNullSafe(F.col("_key")) & F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "doc_id", "source", "text_hash", "size", "source_size", "target", (F.col("whole") + extra).alias("copies"), "rows"
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix_sources`` takes it."""
    names = {k: options.get(k, k) for k in ("doc_id", "text", "source")}
    taken = mix_sources(docs, **options).where("copies > 0")
    taken = taken.select(*(F.col(c).alias(f"_{c}") for c in ("doc_id", "source", "text_hash", "copies")))
    same = (
        F.col(names["doc_id"]).eqNullSafe(F.col("_doc_id"))
        & F.col(names["source"]).eqNullSafe(F.col("_source"))
        & (F.xxhash64(names["text"]) == F.col("_text_hash"))
    )
    repeated = F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))
    return docs.join(taken, same).select(*docs.columns, repeated.alias("_copy")).drop("_copy")
