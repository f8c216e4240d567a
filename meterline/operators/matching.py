"""Pairing the rows of two tables one to one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.plans.workspace import shared_root


def match_one_to_one(pairs: DataFrame, left: str, right: str, rank: Column) -> DataFrame:
    """Picks pairs so that each ``left`` and each ``right`` value is in one at
    most, preferring those that rank first.

    ``rank`` orders all pairs without ties.  A pair is left out only if one
    that ranks before it was picked for its left or right value, which fixes
    the result.  Every pass picks, all at once, the pairs that rank first on
    both sides; the others of those values drop out.  Pairs stay in stored
    tables, and each pass is left with fewer.
    """
    shared_root(pairs.sparkSession)
    by_left, by_right = Window.partitionBy(left), Window.partitionBy(right)
    open_pairs, found = pairs.withColumn("_rank", rank).checkpoint(), []
    while not open_pairs.isEmpty():
        first = (open_pairs.withColumn("_left", F.min("_rank").over(by_left)).withColumn("_right", F.min("_rank").over(by_right))
                 .withColumn("_picked", F.col("_rank").eqNullSafe(F.col("_left")) & F.col("_rank").eqNullSafe(F.col("_right")))
                 .withColumn("_gone", F.max("_picked").over(by_right)))
        passed = first.withColumn("_gone", F.col("_gone") | F.max("_picked").over(by_left)).drop("_left", "_right").checkpoint()
        found.append(passed.where("_picked").select(*pairs.columns))
        open_pairs = passed.where("not _gone").drop("_picked", "_gone")
    result = pairs.limit(0)
    for part in found:
        result = part if part is found[0] else result.unionByName(part)
    return result
