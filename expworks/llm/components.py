"""Connected components of a link table, computed by contracting stars on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from expworks.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links(a, b); a component is named by its smallest node.

    Each step hangs the larger neighbours of a node, then the node itself, on the smallest
    neighbour (large-star and small-star), until every edge points at its component. The
    number of steps grows with the logarithm of the largest component, and hot nodes are
    pre-aggregated and then joined, so no task gathers a node's neighbours.
    """
    edges = written(links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("n"), F.least("u", "m").alias("m"))
        hung = both.filter("v > u").join(least, F.col("u") == F.col("n")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = hung.groupBy("u").agg(F.min("v").alias("m"))
        lower = hung.join(least.withColumnRenamed("u", "n"), F.col("u") == F.col("n")).filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(lower.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
    tops = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(tops)


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node below another hangs on that one alone and has none below itself."""
    ends = edges.select(F.col("u").alias("n"), F.lit(1).alias("below")).unionByName(edges.select(F.col("v").alias("n"), F.lit(0).alias("below")))
    nodes = ends.groupBy("n").agg(F.sum("below").alias("hangs"), F.min("below").alias("least"))
    return nodes.filter("hangs > least").agg(F.count(F.lit(1))).first()[0] == 0
