"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketgeo.llm.common import materialise


def _towards_smallest(pairs: DataFrame, keep_self: bool) -> DataFrame:
    """Link the neighbours ``v`` of every ``u`` to the smallest id among them and ``u``."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = pairs.join(least, "u")
    if keep_self:
        linked = linked.select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))
    else:
        linked = linked.filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return linked.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every id in ``edges`` (src, dst) the smallest id that it is linked to.

    Returns ``id`` and ``component`` for ids that have an edge to another id;
    self-loops, repeated edges and nulls add nothing.  Each round first links
    the larger neighbours of every id to its smallest neighbour, then the
    smaller ones, until every component is a star around its smallest id.
    The number of rounds grows with the logarithm of a component's size, and
    edges stay distributed; every round ends in a checkpoint.
    """
    current = materialise(
        edges.filter("src <> dst")
        .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct())
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen or state[0] == 0:
            return current.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct())
        seen = state
        both = current.select(F.col("a").alias("u"), F.col("b").alias("v")).union(current.select("b", "a"))
        large = _towards_smallest(both, keep_self=False)
        current = materialise(_towards_smallest(large.select(F.col("a").alias("u"), F.col("b").alias("v")), keep_self=True))
