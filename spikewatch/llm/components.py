"""Connected components by alternating large-star and small-star steps, which never increase the edge count.

Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected components in MapReduce and beyond", 2014.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.operators.skew import Salting
from spikewatch.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges (``a``, ``b``), with the smallest node in its component as ``root``.

    Self-loops are ignored. Each iteration is materialized in the shared scratch directory.
    """
    edges = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    while True:
        edges = materialize(edges.filter("high > low").distinct())
        endpoints = edges.selectExpr("stack(2, high, low, low, low) AS (node, reached)")
        nodes = materialize(
            endpoints.groupBy("node").agg(
                F.min("reached").alias("root"), F.count("*").alias("n_links")
            )
        )
        # Converged when every component is a star: no node with a smaller neighbour has any other edge.
        if nodes.filter("root < node AND n_links > 1").isEmpty():
            return nodes.drop("n_links")
        edges = _small_star(_large_star(edges, nodes))


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_roots = Salting.of(edges, "low").join(
        edges, nodes.select(F.col("node").alias("low"), "root")
    )
    return with_roots.select("high", F.col("root").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("root"))
    new_high = F.when(F.col("low") == F.col("root"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges.join(min_neighbours, "high").select(
        new_high.alias("high"), F.col("root").alias("low")
    )
