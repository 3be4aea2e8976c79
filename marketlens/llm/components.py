"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import saved


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every end of ``links(a, b)``; the component is its smallest id.

    Large-star and small-star steps alternate until nothing changes: each node
    hands its larger neighbours, then its smaller ones, to the smallest
    neighbour. The link count never grows and the number of steps follows the
    logarithm of the largest component. Minima are taken by aggregation and
    joined back, so a node with very many links is never gathered in one row.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    while True:
        both = edges.union(edges.select("b", "a")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = both.filter("near > node").join(least, "node").select(F.col("near").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        small = joined.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        after = saved(small.filter("a != b").distinct())
        # settled: every node has one link, to a node that has none itself
        tops = after.select(F.col("b").alias("a")).distinct()
        several = after.groupBy("a").count().filter("count > 1").select("a")
        done = several.union(after.join(tops, "a", "left_semi").select("a")).isEmpty()
        edges = after
        if done:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
