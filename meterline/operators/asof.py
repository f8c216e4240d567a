"""Joining each row with what happened last before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.plans.workspace import shared_root


def last_before(rows: DataFrame, events: DataFrame, key: str, at: str, name: str = "last") -> DataFrame:
    """Adds to every row the struct ``name``: the last of ``events`` with the
    row's ``key`` and an earlier ``at``; null if there is none.

    Of events at the same time the greatest by the remaining columns counts.
    Null keys and times match nothing.

    Rows and events are sorted together over range partitions of key and
    time, so a busy key is spread over many tasks.  Each partition looks back
    within itself; one small row per key and partition carries the last event
    over to the partitions after it.
    """
    shared_root(rows.sparkSession)
    event = F.struct(F.col(at), *[F.col(c) for c in events.columns if c not in (key, at)])
    asked = rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(0).alias("_side"), F.struct(*rows.columns).alias("_row"))
    told = events.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(
        F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_side"), event.alias("_event"))
    order = ["_key", "_at", "_side", "_event"]
    placed = (asked.unionByName(told, allowMissingColumns=True).withColumn("_tie", F.monotonically_increasing_id())
              .repartitionByRange(*order, "_tie").withColumn("_part", F.spark_partition_id()).checkpoint())

    by_part = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (placed.groupBy("_key", "_part").agg(F.max("_event").alias("_newest"))
               .select(F.col("_key").alias("_of"), F.col("_part").alias("_in"), F.last("_newest", ignorenulls=True).over(by_part).alias("_carried")))
    so_far = Window.partitionBy("_key", "_part").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = placed.withColumn("_seen", F.last("_event", ignorenulls=True).over(so_far)).where("_side = 0")
    return (seen.join(carried, F.col("_key").eqNullSafe(F.col("_of")) & (F.col("_part") == F.col("_in")), "left")
            .select("_row.*", F.coalesce("_seen", "_carried").alias(name)))
