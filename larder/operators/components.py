"""Connected components of an undirected graph given as an edge DataFrame.

Algorithm: alternating *large-star* and *small-star* rounds (Kiveris, Lattanzi, Mirrokni,
Rastogi, Vassilvitskii, "Connected Components in MapReduce and Beyond", SoCC 2014).  Each
round is a few aggregations and joins keyed by node; it converges in O(log^2 n) rounds to a
forest of stars whose centres are the smallest node of each component.  Every round's edges
are checkpointed to the shared checkpoint folder, which bounds the plan and lets a lost
executor's work be recomputed from the last round only.

A node with a very high degree is handled by partial aggregation (``min`` per node) and the
adaptive skew-join split, never by collecting its neighbours into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import checkpoint_root


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    smallest = smallest.select("u", F.least("u", "m").alias("m"))
    return (both.join(smallest, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")))  # repeated edges go in the next step


def _small_star(e: DataFrame) -> DataFrame:
    oriented = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    smallest = oriented.groupBy("u").agg(F.min("v").alias("m"))
    # The smallest neighbour takes over the others, and the node itself.
    to_min = F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v"))
    return oriented.join(smallest, "u").select(to_min.alias("u"), F.col("m").alias("v")).distinct()


def _is_stars(e: DataFrame) -> bool:
    """Whether every node is either the smaller end of all its edges or the larger end of only one."""
    ends = e.select(F.inline(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                     F.struct(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))))
    roles = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return roles.where("up > 1 or up = 1 and down = 1").isEmpty()


def star_forest(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node that is not the smallest of its component.

    This is all that a caller needs who takes a node without a row for its own component.
    Node ids may be of any orderable type (both columns the same type).  Self-loops are ignored.
    """
    checkpoint_root(edges.sparkSession)
    e = (edges.where(F.col(src) != F.col(dst))
         .select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v")).distinct())
    e = e.checkpoint(eager=True)
    while not _is_stars(e):
        e = _small_star(_large_star(e)).checkpoint(eager=True)
    return e.select(F.col("u").alias("node"), F.col("v").alias("component"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node of ``edges``; component = smallest node id in it.

    Node ids may be of any orderable type (both columns the same type).  Self-loops are
    ignored; isolated nodes are not in the output (they have no edges).
    """
    nodes = edges.select(F.col(src).alias("node")).unionByName(edges.select(F.col(dst).alias("node"))).distinct()
    return (nodes.join(star_forest(edges, src, dst), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
