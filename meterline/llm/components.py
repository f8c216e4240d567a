"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.tables import settled


def components(links: DataFrame) -> DataFrame:
    """Gives each node of the links (``a``, ``b``, any integers) the smallest
    node that it can reach, as (``node``, ``root``).

    Every pass hangs the larger neighbours of each node, then its smaller
    ones, below the smallest node in sight (large-star and small-star).  Trees
    flatten in a number of passes that grows with the logarithm of their
    depth.  Nodes and links stay in tables; only a count and a checksum reach
    the driver.  Nodes without links to others do not appear.
    """
    links = settled(links.where(F.col("a") != F.col("b"))
                    .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
        seen = state
        links = settled(_small_star(_large_star(links)))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("high").alias("node"), F.col("low").alias("next")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("next")))
    smallest = both.groupBy("node").agg(F.min("next").alias("least"))
    return (both.join(smallest, "node").where(F.col("next") > F.col("node"))
            .select(F.col("next").alias("high"), F.least("node", "least").alias("low")))


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    hung = (links.join(smallest, "high").where(F.col("low") != F.col("least"))
            .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return hung.unionByName(smallest.withColumnRenamed("least", "low")).distinct()
