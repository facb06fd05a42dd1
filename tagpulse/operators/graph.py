"""Connected components of the tag co-occurrence graph.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) relabel every node with the
smallest node of its component in O(log n) rounds.  Each round is a group-by
and a join over the edge list; each round's edges are written to the
session's checkpoint folder, which cuts the lineage, so a lost executor
recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    # Written first: a join with a table, unlike one with an aggregate, may split
    # the edges of a heavy node over several tasks.
    low = materialize(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")), "least-neighbours")
    return (both.join(low, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    ordered = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = materialize(ordered.groupBy("u").agg(F.min("v").alias("m")), "least-neighbours")
    moved = ordered.join(low, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), "m")
    return (moved.unionByName(low.select("u", "m"))
            .select("u", F.col("m").alias("v")).distinct())


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    """Number of edges and a hash of all of them, whatever their order."""
    return tuple(edges.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64("u", "v")), F.lit(0))).first())


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(word, component) for every node on an edge; component = smallest reachable node.

    ``edges`` has columns u, v (undirected).  Ends when a round changes
    nothing, and raises an error if that takes more than ``max_rounds``.
    """
    current = materialize(edges.where(F.col("u") != F.col("v")).select("u", "v").distinct(), "edges")
    before = _fingerprint(current)
    for _ in range(max_rounds):
        current = materialize(_small_star(_large_star(current)), "edges")
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    # Now every edge is (node, its component's minimum), the minimum included.
    labels = current.select(F.col("u").alias("word"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("word"), F.col("v").alias("component"))
    return labels.unionByName(roots).groupBy("word").agg(F.min("component").alias("component"))


def tag_components(pair_counts: DataFrame, min_count: int = 2) -> DataFrame:
    """Tags joined by pairs seen in at least ``min_count`` posts, grouped into components."""
    edges = (pair_counts.where(F.col("count") >= min_count)
             .select(F.col("tag_a").alias("u"), F.col("tag_b").alias("v")))
    return connected_components(edges)
