"""Removing repeats and keeping the latest version of each key.

Both are aggregations, so Spark reduces repeats inside each input partition
before the shuffle; a key with many versions sends at most one row per
partition across the network and never gathers all its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LATEST = "_latest"


def dedupe(df: DataFrame) -> DataFrame:
    """One row per distinct row: every column equal, nulls equal, text
    compared exactly."""
    return df.distinct()


def latest_per_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``; ties are
    broken by the remaining columns in table order, nulls lowest.

    Takes the maximum of a struct (version first, then the other columns), so
    the choice is a deterministic, order-independent reduction.
    """
    others = [c for c in df.columns if c not in (key, version)]
    best = df.groupBy(key).agg(F.max(F.struct(version, *others)).alias(_LATEST))
    return best.select(*[F.col(key) if c == key else F.col(f"{_LATEST}.{c}").alias(c) for c in df.columns])


def merge_latest(target: DataFrame, batch: DataFrame, key: str, version: str) -> DataFrame:
    """Merges ``batch`` into ``target`` keeping the latest row per key: new
    keys are inserted and a stored row is replaced only by a greater
    version.  Merging the same batch again changes nothing."""
    return latest_per_key(target.unionByName(batch.select(*target.columns)), key, version)
