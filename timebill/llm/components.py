"""Connected components of a graph of links between ids, in a few distributed rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timebill.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest id reachable) for every id of ``links`` (columns a and b).

    Each round links every node's neighbours to the smallest of them, first the larger neighbours and then the
    smaller ones, until all nodes of a component hang on its smallest id.
    """
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    edges = staged(edges.filter(F.col("high") != F.col("low")), "links")
    while True:
        both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).union(
            edges.select(F.col("low").alias("u"), F.col("high").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = (both.filter(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("high"), F.col("m").alias("low"))
                  .distinct())
        larger = staged(larger, "links")
        least = larger.groupBy("high").agg(F.min("low").alias("m"))
        joined = larger.join(least, "high")
        smaller = (joined.filter(F.col("low") != F.col("m")).select(F.col("low").alias("high"), F.col("m").alias("low"))
                   .union(least.select("high", F.col("m").alias("low"))).distinct())
        smaller = staged(smaller, "links")
        # Done when every node has one link, and no node that others hang on hangs on another itself.
        open_nodes = (smaller.groupBy("high").count().filter("count > 1").select("high")
                      .union(smaller.join(smaller.select(F.col("low").alias("high")).distinct(), "high", "left_semi").select("high")))
        edges = smaller
        if open_nodes.isEmpty():
            break
    return (edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(edges.select("low", "low").distinct()))
