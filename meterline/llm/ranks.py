"""Numbering the rows of groups without holding a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.tables import settled

SLICES = 256
#: Rows of a slice, on average, where a group is too large for so few slices.
SLICE_ROWS = 100_000


def slices_for(rows: int) -> int:
    """Slices for groups of at most ``rows`` rows."""
    return max(SLICES, -(-rows // SLICE_ROWS))


def ranked(df: DataFrame, group: str, key: str, slices: int = SLICES) -> DataFrame:
    """Adds ``rank``: 0, 1, 2, ... within each value of ``group``.

    Rows of a group are dealt into ``slices`` slices by a hash of ``key``.
    Slices are numbered on their own and start where the slices before them
    end, so that a group with a third of all rows is spread over many tasks.
    The order is fixed by the data alone.  ``df`` is read twice; pass a table
    that is stored or cheap to compute.
    """
    sliced = df.withColumn("__slice", F.pmod(F.xxhash64(key), F.lit(slices)))
    before = Window.partitionBy(group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(group, "__slice").agg(F.count("*").alias("__n"))
              .select(F.col(group).alias("__group"), F.col("__slice").alias("__part"),
                      F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")))
    own = Window.partitionBy(group, "__slice").orderBy(key)
    return (sliced.withColumn("__own", F.row_number().over(own) - 1)
            .join(starts, (F.col(group) == F.col("__group")) & (F.col("__slice") == F.col("__part")))
            .withColumn("rank", F.col("__start") + F.col("__own"))
            .drop("__slice", "__own", "__group", "__part", "__start"))


def in_order(df: DataFrame, group: str, *order: Column) -> DataFrame:
    """Adds ``rank``: 0, 1, 2, ... within each value of ``group`` in the given
    order, nulls being a value like others, and ``members``, the group's size.

    Rows are range-partitioned by group and order, so that a large group is
    spread over many sorted partitions.  Each partition numbers its own rows;
    one small row per partition and group tells where they start.  Rows that
    tie in everything take any order, and are spread like others.  ``df`` is
    read twice; pass a table that is stored.
    """
    keys = [F.col(group), *order, F.col("__tie")]
    placed = settled(df.withColumn("__tie", F.monotonically_increasing_id())
                     .repartitionByRange(*keys).sortWithinPartitions(*keys).drop("__tie")
                     .select("*", F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__row")))
    runs = placed.groupBy(F.col(group).alias("__group"), "__part").agg(F.min("__row").alias("__first"), F.count("*").alias("__n"))
    whole = Window.partitionBy("__group")
    before = whole.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("__group", F.col("__part").alias("__from"),
                         (F.coalesce(F.sum("__n").over(before), F.lit(0)) - F.col("__first")).alias("__shift"),
                         F.sum("__n").over(whole).alias("members"))
    return (placed.join(starts, (F.col("__part") == F.col("__from")) & F.col(group).eqNullSafe(F.col("__group")))
            .withColumn("rank", F.col("__row") + F.col("__shift"))
            .drop("__group", "__from", "__part", "__row", "__shift"))
