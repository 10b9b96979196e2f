"""Find secrets in texts: known forms, and strings that pass for random.

Known forms are assignments to secret-like names, access keys and long hexadecimal runs.  Other
long tokens go through a battery of randomness tests over the alphabet of the encoding that their
symbols suggest.  A token whose symbols come in runs or depend on their neighbours is not random.
For the rest, two figures bound the chance that an ordinary identifier looks as random: how evenly it
uses its symbols, which tells for long tokens, and how seldom its neighbouring symbols meet in the
words of the corpus, which tells for short ones too.  The Benjamini-Hochberg procedure, run for each
class of lengths over all tokens of the corpus that have an encoding, keeps the expected share of
ordinary tokens among the findings below a limit.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.words import kept

#: Known forms: the pattern, and the group and length that make a match count.
KNOWN = {
    "assign": (
        r"((?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+))",
        2,
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 1, 18),
    "hex": (r"([0-9a-f]{16,})", 1, 16),
}
RANDOM = "random"
TOKEN, SHORTEST = r"([A-Za-z0-9+/_-]{20,}={0,2})", 20
#: Encodings by the symbols a token uses: the first that fits counts.  All need a digit; words
#: and plain numbers have no encoding.
ENCODINGS = (
    ("[0-9a-f]+", "0123456789abcdef"),
    ("[0-9A-F]+", "0123456789ABCDEF"),
    ("[A-Z2-7]+", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("[0-9a-z]+", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("[0-9A-Z]+", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("[0-9A-Za-z]+", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("[0-9A-Za-z+/]+", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    ("[0-9A-Za-z_-]+", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
)
#: Every symbol of a token, by kind.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "+/_-")
SYMBOLS = "".join(KINDS)
#: Before any word is seen, a symbol is followed by one of its kind with this chance; that counts as
#: much as so many words.
SAME_KIND, PRIOR_WORDS = 0.9, 50
#: Two symbols of an ordinary identifier agree this many times as often as random ones.
ORDINARY = 2.0
#: Standard deviations by which the chi-squared statistic of a random token may exceed its mean.
EVEN = 4.0
#: Lengths are classed by these lower bounds.
LENGTHS = (20, 32, 64, 128)
#: Items of an array that are combined at once.
PIECE = 256
#: Steps of the table of p values for a factor of e.
STEPS = 20


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, start: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each value of an array, all values up to it combined; ``start`` changes nothing in ``combine``.

    Arrays grow by copying, so long ones are cut into pieces: the work grows with the array's size.
    """
    grow = lambda piece, first: F.aggregate(piece, F.array(first), lambda s, v: F.array_append(s, combine(F.element_at(s, -1), v)))

    def whole(values: Column) -> Column:
        last = F.greatest(F.floor((F.size(values) - 1) / PIECE), F.lit(0)).cast("int")
        return _let(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(values, i * PIECE + 1, PIECE)), joined)

    def joined(pieces: Column) -> Column:
        firsts = grow(F.transform(pieces, lambda p: F.aggregate(p, start, combine)), start)
        own = F.zip_with(pieces, F.slice(firsts, 1, F.size(pieces)), lambda p, first: F.slice(grow(p, first), 2, F.size(p)))
        return F.flatten(own)

    return _let(values, whole)


def _found(text: Column, pattern: str, group: int, least: int) -> Column:
    """Matches that count, as structs of start, end (code points) and token.

    Splitting by the pattern gives what lies between the matches, hence their positions.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    between = F.split(text, pattern, -1)
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group != 1 else matches
    lengths = F.zip_with(between, matches, lambda gap, m: F.length(gap) + F.coalesce(F.length(m), F.lit(0)))
    ends = running(lengths, F.lit(0), lambda a, b: a + b)
    tokens = F.zip_with(matches, counted, lambda m, t: F.struct(F.length(m).alias("own"), t.alias("token")))
    pairs = F.zip_with(ends, tokens, lambda e, t: F.struct((e - t["own"]).alias("start"), e.alias("end"), t["token"].alias("token")))
    return F.filter(pairs, lambda p: F.length(p["token"]) >= least)


def apart_from(tokens: Column, spans: Column) -> Column:
    """Tokens that overlap no span.  Both are structs with start and end; tokens are in order.

    With both in one order, only the largest end before a token and the smallest start after it matter.
    """
    item = lambda x, token: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit(token).alias("is_token"))
    both = F.array_sort(F.concat(F.transform(spans, lambda s: item(s, False)), F.transform(tokens, lambda t: item(t, True))))

    def kept_tokens(both: Column) -> Column:
        ends = running(F.transform(both, lambda x: F.when(x["is_token"], 0).otherwise(x["end"])), F.lit(0), lambda a, b: F.greatest(a, b))
        last = 2**31 - 1
        starts = F.transform(F.reverse(both), lambda x: F.when(x["is_token"], last).otherwise(x["start"]))
        starts = F.reverse(running(starts, F.lit(last), lambda a, b: F.least(a, b)))
        free = F.zip_with(F.zip_with(both, ends, lambda x, e: F.struct(x.alias("x"), e.alias("e"))), starts, lambda a, s: F.struct(
            a["x"]["is_token"].alias("is_token"), ((a["e"] <= a["x"]["start"]) & (s >= a["x"]["end"])).alias("free")))
        free = F.filter(free, lambda f: f["is_token"])
        marked = F.zip_with(tokens, free, lambda t, f: F.struct(t.alias("token"), f["free"].alias("free")))
        return F.transform(F.filter(marked, lambda m: m["free"]), lambda m: m["token"])

    return F.when(F.size(spans) == 0, tokens).otherwise(_let(both, kept_tokens))


def _spans(text: Column, name: str, long_enough: str, pattern: str, group: int, least: int) -> Column:
    """Like ``_found``, but texts without a long match are passed over by one quick search."""
    none = F.array().cast("array<struct<start:int,end:int,token:string>>")
    return F.when(text.rlike(long_enough), _found(text, pattern, group, least)).otherwise(none).alias(name)


def _placed(spans: Column | str, place: int, kind: str) -> Column:
    """Spans of one kind in a form that sorts by start and then by the kind's place."""
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(place).alias("place"), s["end"].alias("end"), F.lit(kind).alias("kind")
        ),
    )


def _normal_below(z: Column) -> Column:
    """Chance that a standard normal variable lies below z, to about 0.0002."""
    return 1 / (1 + F.exp(-z * (1.5976 + 0.070566 * z * z)))


def _pairs(symbols: Column) -> Column:
    """Neighbouring values of an array, as structs ``a`` and ``b``."""
    nexts = F.zip_with(
        symbols, F.slice(symbols, 2, F.size(symbols)), lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    )
    return F.filter(nexts, lambda p: p["b"].isNotNull())


def neighbour_counts(texts: DataFrame, text: str = "text") -> dict[str, int]:
    """In how many different words of the texts each pair of neighbouring symbols occurs.

    Words that are a known form of secret don't count.  There are some 4,000 pairs at most.
    """
    words = texts.select(F.explode(F.split(F.col(text), "[^A-Za-z0-9+/_-]+")).alias("word")).distinct()
    secret = F.col("word").rlike(KNOWN["access"][0]) | F.col("word").rlike(KNOWN["hex"][0])
    pairs = F.array_distinct(F.transform(_pairs(F.split("word", "")), lambda p: F.concat(p["a"], p["b"])))
    counted = words.where(~secret & (F.length("word") > 1)).select(F.explode(pairs).alias("pair")).groupBy("pair").count()
    return {r["pair"]: r["count"] for r in counted.collect()}


def neighbour_logs(counts: dict[str, int]) -> list[float]:
    """Logarithm of the chance that one symbol of ``SYMBOLS`` follows another, row by row.

    A tested token is itself among the words, so one word fewer counts for each pair.
    """
    logs = []
    for a in SYMBOLS:
        own = next(k for k in KINDS if a in k)
        others = {b: max(0, counts.get(a + b, 0) - 1) for b in SYMBOLS}
        total = sum(others.values()) + PRIOR_WORDS
        for b in SYMBOLS:
            prior = SAME_KIND / len(own) if b in own else (1 - SAME_KIND) / (len(SYMBOLS) - len(own))
            logs.append(math.log((others[b] + PRIOR_WORDS * prior) / total))
    return logs


def _alphabet(core: Column) -> Column:
    """Symbols of the encoding that a token without padding suggests; null if there is none."""
    alphabet = F.lit(None).cast("string")
    for pattern, symbols in reversed(ENCODINGS):
        alphabet = F.when(core.rlike(f"^{pattern}$"), symbols).otherwise(alphabet)
    return F.when(core.rlike("[0-9]") & core.rlike("[A-Za-z]"), alphabet)


def ordinary_chance(token: Column, counts: dict[str, int] | None = None) -> Column:
    """Chance that an ordinary identifier as long as the token looks as random; 1 if it isn't random.

    Tests: chi-squared for even use of the alphabet, Wald-Wolfowitz runs of symbols in the upper
    and lower half of the alphabet, the correlation of neighbours, and the likelihood of the
    token's neighbours in ordinary words (``neighbour_counts``) against that in random strings.  An
    ordinary token has a ratio of r or less with a chance of at most r.
    """
    core = F.rtrim(token, F.lit("="))
    facts = F.struct(core.alias("core"), _alphabet(core).alias("alphabet"))
    logs = F.lit(np.array(neighbour_logs(counts or {})))

    def tested(x: Column) -> Column:
        n, size = F.length(x["core"]).cast("double"), F.length(x["alphabet"]).cast("double")
        places = F.transform(F.split(x["core"], ""), lambda c: F.instr(x["alphabet"], c).cast("double"))
        counts = F.transform(
            F.split(x["alphabet"], ""), lambda c: n - F.length(F.replace(x["core"], c, F.lit("")))
        )
        symbols = F.transform(F.split(x["core"], ""), lambda c: F.instr(F.lit(SYMBOLS), c) - 1)
        ordinary = F.aggregate(
            _pairs(symbols), F.lit(0.0), lambda s, p: s + F.get(logs, p["a"] * len(SYMBOLS) + p["b"]) + F.log(size)
        )
        return F.struct(
            n.alias("n"), size.alias("size"), places.alias("places"), counts.alias("counts"), ordinary.alias("ordinary")
        )

    def judged(x: Column) -> Column:
        n, size = x["n"], x["size"]
        total = lambda a, f: F.aggregate(a, F.lit(0.0), lambda s, v: s + f(v))
        free = size - 1
        chi = total(x["counts"], lambda c: c * c) * size / n - n
        excess = (n - 1) * (ORDINARY - 1)
        even = _normal_below((chi - free - excess) / F.sqrt(2 * (free + 2 * excess)))

        middle = (size + 1) / 2
        pairs = _pairs(x["places"])
        high = total(x["places"], lambda p: F.when(p > middle, 1.0).otherwise(0.0))
        low = n - high
        runs = 1 + total(pairs, lambda p: F.when((p["a"] > middle) != (p["b"] > middle), 1.0).otherwise(0.0))
        expected = 1 + 2 * high * low / n
        runs_z = F.try_divide(runs - expected, F.sqrt((expected - 1) * (expected - 2) / (n - 1)))
        mean = total(x["places"], lambda p: p) / n
        spread = total(x["places"], lambda p: (p - mean) * (p - mean))
        together = total(pairs, lambda p: (p["a"] - mean) * (p["b"] - mean))
        serial_z = F.try_divide(together, spread) * F.sqrt(n)
        mixed = (F.abs(runs_z) < 3) & (F.abs(serial_z) < 3)
        # neighbours that ordinary words lack tell nothing of a token that repeats a few symbols
        fits = chi - free < EVEN * F.sqrt(2 * free)
        # the smaller of two chances, hence twice
        either = 2 * F.least(even, F.when(fits, F.exp(F.least(x["ordinary"], F.lit(0.0)))).otherwise(1.0))
        return F.when(mixed, F.least(F.greatest(either, F.lit(1e-12)), F.lit(1.0))).otherwise(1.0)

    known = F.filter(F.array(facts), lambda x: x["alphabet"].isNotNull())
    return F.coalesce(F.get(F.transform(F.transform(known, tested), judged), F.lit(0)), F.lit(1.0))


def _length_class(length: Column) -> Column:
    at = F.lit(0)
    for i, least in enumerate(LENGTHS):
        at = F.when(length >= least, i).otherwise(at)
    return at


def _limits(tokens: DataFrame, rate: float) -> dict[int, int]:
    """For each class of lengths, the least step (of -log p) that counts as a finding.

    The table has a row per class and step, some thousand in all, however many tokens there are.
    """
    table = tokens.groupBy("length_class", "step").count()
    falling = Window.partitionBy("length_class").orderBy(F.desc("step"))
    ranked = table.withColumn("rank", F.sum("count").over(falling)).withColumn(
        "all", F.sum("count").over(Window.partitionBy("length_class"))
    )
    passing = ranked.where(F.exp(-F.col("step") / STEPS) * F.col("all") <= rate * F.col("rank"))
    return {r["length_class"]: r["least"] for r in passing.groupBy("length_class").agg(F.min("step").alias("least")).collect()}


def find_secrets(docs: DataFrame, rate: float = 0.05, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Secret spans of every text.

    Returns the columns ``keep`` and ``secrets``: an array of structs ``start``, ``end`` (code
    points, end exclusive) and ``kind`` (``assign``, ``access``, ``hex``, ``random``), ordered by
    start and then by kind as listed.  Spans of different known kinds may overlap; ``random`` ones
    never overlap another.  ``rate`` is the share of ordinary tokens that the ``random`` ones may
    hold.  Null and empty texts have no spans; repeated rows are returned as often as they occur.
    """
    quick = {
        "assign": r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]",
        "access": r"AKIA[A-Z0-9]{14}",
        "hex": r"[0-9a-f]{16}",
    }
    body = F.coalesce(F.col(text), F.lit(""))
    found = kept(
        docs.select(
            *keep,
            *(_spans(body, f"_{kind}", quick[kind], *how) for kind, how in KNOWN.items()),
            _spans(body, "_other", rf"[A-Za-z0-9+/_-]{{{SHORTEST}}}", TOKEN, 1, SHORTEST),
        )
    )
    known = F.flatten(F.array(*(_placed(f"_{kind}", i, kind) for i, kind in enumerate(KNOWN))))
    apart = apart_from(F.col("_other"), F.col("_known"))
    coded = F.filter(apart, lambda o: _alphabet(F.rtrim(o["token"], F.lit("="))).isNotNull())
    counts = neighbour_counts(docs, text)
    tested = F.transform(
        coded,
        lambda o: F.struct(
            o["start"].alias("start"),
            o["end"].alias("end"),
            _length_class(F.length(o["token"])).alias("length_class"),
            F.floor(-F.log(ordinary_chance(o["token"], counts)) * STEPS).alias("step"),
        ),
    )
    scored = kept(found.withColumn("_known", known).select(*keep, "_known", tested.alias("_tested")))
    limits = _limits(scored.select(F.explode("_tested").alias("t")).select("t.*"), rate)
    passes = lambda t: F.coalesce(
        *(F.when(t["length_class"] == k, t["step"] >= v) for k, v in limits.items()), F.lit(False)
    )
    random = _placed(F.filter("_tested", passes), len(KNOWN), RANDOM)
    ordered = F.array_sort(F.concat("_known", random))
    return scored.select(
        *keep,
        F.transform(
            ordered, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
        ).alias("secrets"),
    )


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def without_secrets(docs: DataFrame, rate: float = 0.05, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every secret by ``mark``; overlapping ones by one mark.  All rows and columns stay."""
    body_hash = F.xxhash64(text)
    found = find_secrets(docs.select(text, body_hash.alias("_hash")), rate, text, keep=("_hash",))
    found = found.where(F.size("secrets") > 0).dropDuplicates(["_hash"])

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        between = F.substring(F.col(text), state["at"] + 1, F.greatest(F.lit(0), span["start"] - state["at"]))
        said = F.when(fresh, F.concat(state["said"], between, F.lit(mark))).otherwise(state["said"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), said.alias("said"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("said"))
    cleaned = F.aggregate(
        "secrets", start, step, lambda s: F.concat(s["said"], F.substring(F.col(text), s["at"] + 1, F.length(text)))
    )
    joined = docs.withColumn("_own", body_hash).join(found, F.col("_own") == F.col("_hash"), "left")
    return joined.select(
        *(F.when(F.col("_hash").isNull(), F.col(c)).otherwise(cleaned).alias(c) if c == text else F.col(c) for c in docs.columns)
    )
