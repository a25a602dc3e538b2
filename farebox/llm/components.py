"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's smallest neighbour."""
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _all_stars(links: DataFrame) -> bool:
    """Whether every node hangs on one node that hangs on none."""
    tops = links.select(F.col("v").alias("u"))
    return links.join(tops, "u", "left_semi").isEmpty() and links.groupBy("u").count().where("count > 1").isEmpty()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(spark: SparkSession, links: DataFrame, work_dir: str) -> DataFrame:
    """``(node, component)`` for every node that has a link to another node.

    ``links`` holds pairs in its first two columns, of any one orderable type;
    null ends, loops and repeated pairs are ignored. A component is named by
    its smallest node. Each round is written below ``work_dir``, so a lost
    executor never costs more than the round at hand; rounds grow with the
    logarithm of the longest chain.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    links = links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    links = _written(spark, links, f"{work_dir}/links")
    k = 0
    while not _all_stars(links):
        k += 1
        links = _written(spark, _large_star(links), f"{work_dir}/large-{k}")
        links = _written(spark, _small_star(links), f"{work_dir}/small-{k}")
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select(F.col("v"), F.col("v")).distinct())
