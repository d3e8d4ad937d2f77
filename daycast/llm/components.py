"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycast.storage import Materializer


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``edges`` must have two columns. In each iteration, a node selects its smallest neighbour as its parent. The
    parent edge is redirected to the grandparent (path halving), and all other edges are redirected to the parents
    of their endpoints. The edge count never grows, and the algorithm converges when every component is a star.
    Each step is an aggregation with a map-side combine or a join that Spark can split on skew, so node degree
    is not limited.
    """
    edges = materialize(
        _orient_edges(edges.toDF("near", "far").withColumn("moved", F.lit(True)))
    )
    while True:
        parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
        is_parent_edge = F.col("low") == F.col("parent")
        edge_updates = {
            "near": F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent")),
            "far": F.coalesce("low_parent", "low"),
            "moved": ~is_parent_edge | F.col("low_parent").isNotNull(),
        }
        with_parents = edges.join(parents, "high").join(
            parents.toDF("low", "low_parent"), "low", "left"
        )
        edges = materialize(_orient_edges(with_parents.withColumns(edge_updates)))
        if edges.filter("moved").isEmpty():
            return parents.toDF("node", "root")


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("near", "far").alias("high"), F.least("near", "far").alias(
        "low"
    )
    return edges.select(*endpoints, "moved").filter("high > low")
