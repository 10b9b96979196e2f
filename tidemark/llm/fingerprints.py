"""Fingerprints of documents by consistent weighted sampling.

The terms of a text are its different runs of five words, weighted by how often they occur and by their
letters, since a run of long words says more than one of short ones.  Each place of a fingerprint draws one term with its
weight, by gamma-distributed numbers that depend on the term and the place alone.  Two texts agree in
a place with a chance equal to their generalised Jaccard similarity: the sum of the smaller weights
of all terms over that of the larger ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TERM_WORDS = 5
PLACES = 32
#: Places computed by one aggregation; more make its generated code too large to compile.
TOGETHER = 16
#: Equally likely values that stand for the gamma distribution.
QUANTILES = 1024
#: Blocks of neighbouring ids per shuffle partition.
BLOCKS = 8


def gamma_quantiles(count: int = QUANTILES) -> list[float]:
    """Equally likely values of the gamma distribution with shape 2 and scale 1."""
    values, x = [], 1.0
    for i in range(count):
        share = (i + 0.5) / count
        for _ in range(50):  # Newton's method on the distribution function
            x = max(x / 2, x - (1 - math.exp(-x) * (1 + x) - share) / (x * math.exp(-x)))
        values.append(x)
    return values


def sample_places(terms: DataFrame, keys: list[str], places: int = PLACES) -> DataFrame:
    """Draw from weighted terms: rows of ``keys``, ``term`` (long) and ``weight`` (above 0).

    Returns ``keys`` and ``sample``, an array of ``places`` integers (a multiple of 16), one row per
    key.  A term may be repeated with the same weight.
    """
    quantiles = gamma_quantiles()
    gamma, log_gamma = F.lit(quantiles), F.lit([math.log(q) for q in quantiles])

    def cost(place: int) -> Column:
        """Logarithm of the number by which terms compete for a place; the lowest is drawn."""
        chance = F.xxhash64("term", F.col("_part"), F.lit(place))
        pick = lambda table, bit: F.get(table, F.shiftrightunsigned(chance, bit).bitwiseAND(QUANTILES - 1).cast("int"))
        step, offset = pick(gamma, 0), F.shiftrightunsigned(chance, 20) / float(1 << 44)
        level = F.floor(F.col("_log") / step + offset)
        return pick(log_gamma, 10) - step * (level - offset + 1)

    parts = F.explode(F.lit(list(range(places // TOGETHER)))).alias("_part")
    drawn = (
        terms.select(*keys, "term", F.log(F.col("weight").cast("double")).alias("_log"), parts)
        .groupBy(*keys, "_part")
        .agg(*(F.min(cost(i)).alias(f"_{i}") for i in range(TOGETHER)))
    )
    # the lowest number is another for every term and level, so its hash stands for both
    part = F.array(*(F.xxhash64(f"_{i}").bitwiseAND(0xFFFFFFFF) for i in range(TOGETHER)))
    gathered = F.array_sort(F.collect_list(F.struct(F.col("_part").alias("part"), part.alias("values"))))
    return drawn.groupBy(*keys).agg(F.flatten(F.transform(gathered, lambda p: p["values"])).alias("sample"))


def _counted(terms: Column) -> Column:
    """Different terms of an array, each with the sum of its weights."""

    def starts(x: Column) -> Column:
        first = lambda i: (i == 0) | (F.get(x, i)["term"] != F.get(x, F.greatest(i - 1, F.lit(0)))["term"])
        at = F.filter(F.sequence(F.lit(0), F.size(x) - 1), first)
        return F.struct(x.alias("terms"), at.alias("at"), F.slice(at, 2, F.size(at)).alias("ends"))

    def summed(x: Column) -> Column:
        def one(begin: Column, end: Column) -> Column:
            term = F.get(x["terms"], begin)
            times = F.coalesce(end, F.size(x["terms"])) - begin
            return F.struct(term["term"].alias("term"), (term["weight"] * times).alias("weight"))

        return F.zip_with(x["at"], x["ends"], one)

    # one-element arrays, so that each step is computed once
    return F.get(F.transform(F.transform(F.array(F.sort_array(terms)), starts), summed), F.lit(0))


def text_terms(texts: DataFrame, keys: list[str], text: str, size: int = TERM_WORDS) -> DataFrame:
    """Different terms of every text for ``sample_places``; a text of fewer words is one term.

    They are counted within the text's own row, without a shuffle, and only if some are repeated.
    """
    words = F.split(F.btrim(F.col(text), F.lit(" \t\n\v\f\r")), r"[\x20\x09-\x0D]+")
    split = texts.select(*keys, words.alias("_words"))
    count = F.greatest(F.size("_words") - size + 1, F.lit(1))
    run = [f"_{i}" for i in range(size)]
    runs = F.arrays_zip(*(F.slice("_words", i + 1, count).alias(c) for i, c in enumerate(run)))
    hashed = F.transform(
        runs,
        lambda r: F.struct(
            F.xxhash64(*(r[c] for c in run)).alias("term"),
            sum((F.coalesce(F.length(r[c]), F.lit(0)) for c in run), F.lit(1)).cast("long").alias("weight"),
        ),
    )
    terms = split.select(*keys, hashed.alias("_terms"))
    repeated = F.size(F.array_distinct("_terms.term")) < F.size("_terms")
    return terms.select(*keys, F.inline(F.when(repeated, _counted(F.col("_terms"))).otherwise(F.col("_terms"))))


def likeness(a: Column, b: Column) -> Column:
    """Share of places in which two samples agree."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x) / F.size(a)


def fingerprint_text(sample: Column) -> Column:
    """A sample as text: eight hexadecimal digits for each place."""
    return F.array_join(F.transform(sample, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def fingerprint_documents(docs: DataFrame, text: str = "text", keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keys`` and ``sample`` of every document; documents that agree in ``keys`` count as one.

    A null text counts as empty, and all empty texts have the same sample.
    """
    texts = docs.select(*keys, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    return sample_places(text_terms(texts, list(keys), "_text"), list(keys))


def in_blocks(docs: DataFrame, order: str) -> DataFrame:
    """Split rows into blocks of neighbouring values of ``order`` (an integer; null comes first).

    Adds ``block`` and ``ahead``.  The first rows of each block appear also at the end of the block
    before, marked by ``ahead`` = 1, and those of the first block at the end of the last, so that every
    row finds its successor within its block.
    """
    spark = docs.sparkSession
    count = BLOCKS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    value = F.coalesce(F.col(order), F.lit(-(1 << 63)))
    keys = docs.select(value.alias("key"))
    shares = [i / count for i in range(1, count)]
    bounds = sorted(set(keys.agg(F.percentile_approx("key", shares, max(10_000, 10 * count))).first()[0] or []))
    # a search in two steps: among groups of bounds, then in one group
    width = max(1, math.isqrt(len(bounds)))
    groups = [bounds[i : i + width] for i in range(0, len(bounds), width)]

    def block(key: Column) -> Column:
        if not bounds:
            return F.lit(0)
        heads = F.array(*(F.lit(g[0]) for g in groups))
        group = F.size(F.filter(heads, lambda b: b <= key)) - 1
        inside = F.get(F.array(*(F.lit(g) for g in groups)), group)
        return F.when(group < 0, 0).otherwise(group * width + F.size(F.filter(inside, lambda b: b <= key)))

    firsts = {r["block"]: r["first"] for r in keys.groupBy(block(F.col("key")).alias("block")).agg(F.min("key").alias("first")).collect()}
    blocks = sorted(firsts)
    before = dict(zip(blocks, [*blocks[-1:], *blocks[:-1]], strict=True))
    size = range(len(bounds) + 1)
    first, previous = F.lit([firsts.get(b, 0) for b in size]), F.lit([before.get(b, 0) for b in size])
    here = F.struct(F.col("_block").alias("block"), F.lit(0).alias("ahead"))
    there = F.struct(F.get(previous, F.col("_block")).alias("block"), F.lit(1).alias("ahead"))
    leads = value == F.get(first, F.col("_block"))
    return docs.withColumn("_block", block(value)).select(
        *docs.columns, F.inline(F.when(leads, F.array(here, there)).otherwise(F.array(here)))
    )


def edited_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Compare every text with an edited one and with the next document's.

    The edited text has its last half replaced by as much of the next document's start, in the order
    of the integer ``doc_id``; the first document follows the last one.  Returns ``doc_id``,
    ``n_chars``, ``edited_sha256`` (binary), the samples ``own`` and ``edited``, and ``near_edited`` and
    ``near_next``, one row per input row.  Rows with the same id follow each other in the order of
    their texts.  A null text counts as empty.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = Window.partitionBy("block").orderBy("ahead", F.col("doc_id").asc_nulls_first(), "text")
    followed = in_blocks(rows, "doc_id").select(
        "block", "ahead", "doc_id", "text", F.row_number().over(order).alias("row"), F.lead("text").over(order).alias("next")
    )
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next", F.lit(1), half))
    keys = ["block", "row", "ahead", "doc_id", "n_chars", "edited_sha256"]
    texts = (
        followed.withColumn("edited", F.coalesce(edited, F.lit("")))
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumn("edited_sha256", F.unhex(F.sha2("edited", 256)))
        .select(*keys, F.posexplode(F.array("text", "edited")).alias("version", "text"))
    )
    sampled = sample_places(text_terms(texts, [*keys, "version"], "text"), [*keys, "version"])
    pair = F.array_sort(F.collect_list(F.struct("version", "sample")))
    both = sampled.groupBy(*keys).agg(pair.alias("pair"))
    samples = both.select(*keys, F.col("pair")[0]["sample"].alias("own"), F.col("pair")[1]["sample"].alias("edited"))
    following = F.lead("own").over(Window.partitionBy("block").orderBy("row"))
    return (
        samples.withColumn("next", following)
        .where("ahead = 0")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            "own",
            "edited",
            likeness(F.col("own"), F.col("edited")).alias("near_edited"),
            likeness(F.col("own"), F.col("next")).alias("near_next"),
        )
    )
