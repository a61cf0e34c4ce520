"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Neither step collects adjacency lists: each aggregates a minimum per node and joins it back to the edges. High-degree
nodes are therefore partially aggregated before the shuffle, and their skewed partitions can be split in the join.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from cardsift.sources.scratch import Workspace, materialize_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the component's minimum node, which gets no row itself.

    ``edges`` must have two columns. Edge direction, duplicates, self-loops and edges with a null endpoint are ignored.
    """
    src, dst = col("one"), col("other")
    edges = edges.toDF("one", "other").filter(src != dst)
    edges = edges.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    steps = cycle((_large_star, _small_star))
    with Workspace(edges.sparkSession) as workspace:
        edges = workspace.store(edges.distinct())
        while True:
            nodes = workspace.store(_find_min_neighbours(edges))
            if nodes.filter("unsettled").isEmpty():
                return materialize_as_parquet(edges.toDF("node", "component"))
            previous_edges, edges = edges, workspace.store(
                next(steps)(edges, nodes).distinct()
            )
            workspace.discard(previous_edges, nodes)


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the ``smallest`` neighbour of each node that has a neighbour smaller than itself.

    At convergence every component is a star and these nodes have degree one; any with more are flagged ``unsettled``.
    """
    endpoints = edges.select(
        inline(array(_endpoint_struct("high", "low"), _endpoint_struct("low", "high")))
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("neighbour").alias("smallest"), (count("*") > 1).alias("unsettled")
    )
    return nodes.filter(col("smallest") < col("node"))


def _endpoint_struct(node_col: str, neighbour_col: str) -> Column:
    return struct(col(node_col).alias("node"), col(neighbour_col).alias("neighbour"))


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(nodes, col("low") == col("node"), "left")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = edges.join(nodes, col("high") == col("node"))
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("smallest").alias("low"))
