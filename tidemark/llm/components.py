"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import Stored
from tidemark.llm.words import kept


def _distinct_edges(a: Column, b: Column, rows: DataFrame) -> Stored:
    return Stored(rows.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label`` (the smallest node reachable) for every node of edges ``a`` - ``b``.

    In each round all nodes move to the lowest of themselves and their neighbours, and edges between
    nodes that meet disappear.  The first round goes by the nodes' own order, which joins a group of
    copies around its smallest member at once; later ones go by a new hash each, so that long paths lose
    a constant share of their nodes as well.  A component that is down to one node takes no more part.
    """
    moves: list[Stored] = []
    left = _distinct_edges(F.col("a"), F.col("b"), edges)
    while not left.rows.isEmpty():
        place = lambda n: F.struct((F.xxhash64(n, F.lit(len(moves))) if moves else F.col(n)).alias("rank"), F.col(n).alias("node"))
        both = left.rows.union(left.rows.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min(place("b")).alias("near")).select(F.col("a").alias("node"), F.least("near", place("a"))["node"].alias("label"))
        moves.append(Stored(lowest))
        to = lambda n: moves[-1].rows.select(F.col("node").alias(n), F.col("label").alias(f"to_{n}"))
        before, left = left, _distinct_edges(F.col("to_a"), F.col("to_b"), left.rows.join(to("a"), "a").join(to("b"), "b"))
        before.drop()
    left.drop()
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("a").alias("label")).limit(0)
    ends = moves[-1].rows
    for move in reversed(moves[:-1]):
        ends = relabelled(move.rows, ends)
    ends = kept(ends)
    for move in moves:
        move.drop()
    smallest = ends.groupBy("label").agg(F.min("node").alias("smallest"))
    return ends.join(smallest, "label").select("node", F.col("smallest").alias("label"))


def relabelled(labels: DataFrame, merged: DataFrame) -> DataFrame:
    """``labels`` after some of them were merged: ``merged`` has the new label of each old one."""
    return labels.join(merged.toDF("label", "_new"), "label", "left").select("node", F.coalesce("_new", "label").alias("label"))
