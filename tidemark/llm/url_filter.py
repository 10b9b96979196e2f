"""Filter URLs by a rule list and by the reputation of their hosts.

Rules name a host and a path prefix.  Pages that no rule covers are judged by their host: the
outcomes of labelled pages are shrunk through beta-binomial priors, from the host to its
registered domain, to its suffix, to all pages, and a host is blocked when the lower bound of its
posterior share of bad pages lies above a limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import ascii_lower


class Rule(NamedTuple):
    """``allow`` or ``block`` for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


#: Priors weigh as much as this many labelled pages at least and at most.
LEAST_STRENGTH, MOST_STRENGTH = 0.5, 1000.0


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty without ``://`` or for null."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return ascii_lower(host), path


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict, or null.

    The list is part of the plan, so keep it to some thousands of entries.
    """
    if not rules:
        return F.lit(None).cast("struct<rule:string,verdict:string>")
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    table = F.array(
        *(
            F.struct(F.lit(r.host).alias("host"), F.lit(r.path).alias("path"), F.lit(r.verdict).alias("verdict"))
            for r in longest_first
        )
    )
    dotted = F.concat(F.lit("."), host)
    fits = F.filter(
        table, lambda r: F.endswith(dotted, F.concat(F.lit("."), r["host"])) & F.startswith(path, r["path"])
    )
    first = F.get(fits, F.lit(0))
    return F.when(
        first.isNotNull(),
        F.struct(F.concat(first["host"], first["path"]).alias("rule"), first["verdict"].alias("verdict")),
    )


def registered_domain(host: Column, labels: int = 2) -> Column:
    """The last ``labels`` labels of a host."""
    return F.substring_index(host, ".", -labels)


def _strength(groups: DataFrame) -> tuple[float, float]:
    """Overall share of bad pages and the prior's weight, by the method of moments.

    With r the correlation of outcomes within a group, a beta prior weighs 1/r - 1 pages.
    """
    total = groups.agg(
        F.sum("n").alias("n"),
        F.sum("bad").alias("bad"),
        F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("between"),
        F.count("*").alias("groups"),
    ).first()
    n = total["n"] or 0
    if not n:
        return 0.0, LEAST_STRENGTH
    p = total["bad"] / n
    spread = n - total["squares"] / n - (total["groups"] - 1)
    if p in (0.0, 1.0) or spread <= 0:
        return p, MOST_STRENGTH
    excess = (total["between"] - n * p * p) / (p * (1 - p)) - (total["groups"] - 1)
    r = excess / spread
    return p, min(MOST_STRENGTH, max(LEAST_STRENGTH, 1 / r - 1)) if r > 0 else MOST_STRENGTH


def host_reputation(pages: DataFrame, host: str = "host", bad: str = "bad", z: float = 1.645) -> DataFrame:
    """Posterior share of bad pages per host, from pages with ``bad`` 1, 0 or null (not labelled).

    Returns ``host``, ``labelled``, ``bad_share`` and its lower bound ``bad_at_least``, one row per
    host, also for hosts without labelled pages.  Counting happens before the shuffle, so a host
    with most of the pages costs no more than any other.
    """
    hosts = (
        pages.groupBy(F.col(host).alias("host"))
        .agg(F.count(bad).alias("n"), F.coalesce(F.sum(F.col(bad).cast("long")), F.lit(0)).alias("bad"))
        .withColumn("domain", registered_domain(F.col("host")))
        .withColumn("suffix", registered_domain(F.col("host"), 1))
    )
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    labelled = hosts.where("n > 0")
    domains, suffixes = (labelled.groupBy(k).agg(*sums) for k in ("domain", "suffix"))
    overall, suffix_weight = _strength(suffixes)
    domain_weight, host_weight = _strength(domains)[1], _strength(labelled)[1]

    def shrunk(counts: str, prior: Column, weight: float) -> Column:
        n, x = (F.coalesce(F.col(f"{counts}.{k}"), F.lit(0)) for k in ("n", "bad"))
        return (x + prior * weight) / (n + weight)

    by_suffix = shrunk("s", F.lit(overall), suffix_weight)
    by_domain = shrunk("d", by_suffix, domain_weight)
    share = shrunk("h", by_domain, host_weight)
    deviation = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("labelled") + host_weight + 1))
    return (
        hosts.alias("h")
        .join(domains.alias("d"), "domain", "left")
        .join(suffixes.alias("s"), "suffix", "left")
        .select("h.host", F.col("h.n").alias("labelled"), share.alias("bad_share"))
        .withColumn("bad_at_least", F.greatest(F.lit(0.0), F.col("bad_share") - z * deviation))
    )


def filter_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", limit: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``bad_at_least`` to every page.

    Pages that a rule covers are the labelled outcomes from which hosts get their reputation.
    A null URL, or one without ``://``, has an empty host, fits no rule and is judged as the host
    "" is.  Input columns with those five names are replaced.  Every row is returned, repeated
    rows included.
    """
    made = ("host", "path", "rule", "verdict", "bad_at_least")
    host, path = split_url(F.col(url))
    others = [c for c in pages.columns if c == url or c not in made]
    parsed = pages.select(*others, host.alias("host"), path.alias("path"))
    judged = parsed.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    bad = (F.col("_rule.verdict") == "block").cast("int")
    reputation = host_reputation(judged.select("host", bad.alias("bad"))).select("host", "bad_at_least")
    by_host = F.when(F.col("bad_at_least") > limit, "block").otherwise("allow")
    return judged.join(reputation, "host", "left").select(
        *(c for c in others if c not in made),
        "host",
        "path",
        F.col("_rule.rule").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), by_host).alias("verdict"),
        "bad_at_least",
    )
