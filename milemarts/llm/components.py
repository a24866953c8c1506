"""Connected components of a graph given as a table of links, without collecting it anywhere.

Links are turned into stars: every node is linked to the smallest node near it,
first from the side of its larger neighbours, then from that of its smaller
ones, until all nodes of a component are linked to its smallest node. The
number of rounds grows with the logarithm of the component's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milemarts.sources import tables


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node with links (columns a, b), except the smallest of its component: node and root.

    Minima are combined before each shuffle, so a node with very many links
    is no hot spot. Every round is stored in the shared working folder.
    """
    spark, path = links.sparkSession, tables.fresh_dir(links.sparkSession, "components")
    a, b = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links.where("a != b").select(a, b).distinct().write.parquet(f"{path}/0")
    number = 0
    while True:
        stars = spark.read.parquet(f"{path}/{number}")
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        below = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(below, "a").select(F.explode(F.array(F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("link"))
        number += 1
        small.select("link.*").where("a != b").distinct().write.parquet(f"{path}/{number}")
        stars = spark.read.parquet(f"{path}/{number}")
        # Done once no root is itself linked to something smaller, and no node has two roots.
        open_roots = stars.select("b").distinct().join(stars.select(F.col("a").alias("b")), "b", "left_semi")
        if open_roots.isEmpty() and stars.groupBy("a").count().where("count > 1").isEmpty():
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
