"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import stored


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))


def _all_stars(links: DataFrame) -> bool:
    """Whether every larger node has one smaller neighbour, which has none itself."""
    ends = (links.select(F.col("u").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above"))
            .unionByName(links.select(F.col("v").alias("node"), F.lit(0).alias("below"),
                                      F.lit(1).alias("above"))))
    return (ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
            .filter("below > 1 OR (below = 1 AND above = 1)").isEmpty())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node of (a, b) edges.

    Alternates two rewrites that keep the components: every node sends its larger,
    then its smaller neighbours to the smallest node it knows, until each component
    is a star around its smallest node. Each pass halves long chains; a node
    with very many neighbours only takes part in aggregates and joins.
    """
    links = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("u"),
                                                 F.least("a", "b").alias("v")).distinct(), "links")
    while not _all_stars(links):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_least_neighbour(both), "u").filter("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = _least_neighbour(large)
        links = stored(large.join(least, "u").filter("v <> m")
                       .select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component"))
                         .distinct()))
