"""Graph algorithms as iterative joins. Each iteration is materialized to truncate lineage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctionflow.distributed.joins import lookup_join
from junctionflow.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots are omitted.

    `edges` has the columns `low` < `high`. Uses the large-star/small-star algorithm of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014): the edge count never grows, and the
    number of iterations is logarithmic in the length of the longest chain.
    """
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    joined = lookup_join(edges, min_neighbours, ["low"], "left")
    return materialize(
        joined.select(F.coalesce("smallest", "low").alias("low"), "high").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, min_neighbours, ["high"])
    return materialize(
        joined.select(F.col("smallest").alias("low"), new_high.alias("high")).distinct()
    )


def traverse_chains(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `keys` and `node` for all nodes reachable via `next` from each key's single start.

    `links` has one row per node, with `next` (null at the end of a chain) and `is_start`. Uses
    pointer jumping: each iteration doubles the jump length, so a chain of n nodes takes log2(n)
    iterations, and prunes nodes that are neither visited nor the target of a jump.
    """
    node_cols = [*keys, "node"]
    target_cols = [*keys, "next"]
    links = materialize(links.select(*node_cols, "next", "is_start"))
    visited = links.filter("is_start").select(*node_cols)
    jumps = links.filter(F.col("next").isNotNull()).select(*node_cols, "next")
    while True:
        frontier = materialize(
            jumps.join(visited, node_cols, "left_semi")
            .select(*target_cols)
            .toDF(*node_cols)
        )
        if frontier.isEmpty():
            return visited
        candidates = visited.union(jumps.select(*target_cols).distinct())
        doubled = jumps.join(candidates, node_cols, "left_semi").join(
            jumps.toDF(*target_cols, "far"), target_cols
        )
        jumps = materialize(doubled.select(*node_cols, F.col("far").alias("next")))
        visited = visited.union(frontier)
