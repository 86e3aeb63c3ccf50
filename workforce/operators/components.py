"""Connected components of a graph that is too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.sources.tables import materialize


def _least_neighbour(edges: DataFrame) -> DataFrame:
    # Written out, so that the join with the edges can split a node that has very many of them.
    return materialize(edges.groupBy("node").agg(F.min("other").alias("least")), "least-neighbours")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node with an edge; a component is named by its smallest node.

    ``edges`` has two columns of numbers, in any order and with repeats; edges with a null end are
    ignored and edges from a node to itself make it a component of its own at least. Each round
    first ties the larger neighbours of every node to its smallest one, then its smaller neighbours
    and itself likewise, until only stars are left. Rounds grow with the logarithm of the longest
    chain, and every round is written out, so a lost executor repeats one round at most.
    """
    a, b = edges.columns
    ends = edges.select(F.col(a).cast("long").alias("node"), F.col(b).cast("long").alias("other")).dropna()
    ends = materialize(ends.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
                       .distinct(), "edges")
    nodes = ends.select("node").union(ends.select("other"))
    current = ends.where(F.col("node") != F.col("other"))
    seen = None
    while True:
        both = current.union(current.select("other", "node"))
        larger = current.select(F.col("other").alias("node"), F.col("node").alias("other"))
        tied = materialize(
            larger.join(_least_neighbour(both), "node")
            .select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct(), "large-stars")
        least = _least_neighbour(tied)
        current = materialize(
            tied.join(least, "node").where(F.col("other") != F.col("least"))
            .select(F.col("other").alias("node"), F.col("least").alias("other"))
            .union(least).distinct(), "small-stars")
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == seen:
            break
        seen = state
    return (nodes.distinct().join(current, "node", "left")
            .select("node", F.coalesce("other", "node").alias("component")))
