"""Every version of each partner trip, with the time span it was valid in."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.plans import workspace
from meterline.plans.feed import merge_into_stored
from meterline.sources.readers import load
from meterline.sources.stored import read_stored

SPAN_COLUMNS = ("version", "valid_to", "is_current")
# sent_at is fixed-width text; so many characters of it are the date.
DATE_WIDTH = 10


def trip_feed_history(feed: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """One row per ``trip_ref`` and ``sent_at`` of the feed and the history.

    Of rows that share both, the greatest by the remaining columns in table
    order stands, nulls lowest.  ``version`` counts a reference's rows by
    time, ``valid_to`` is the time of its next version and ``is_current``
    marks its last.  Spans are worked out anew from all versions, so one that
    arrives late closes the version before it, and batches may come in any
    order and more than once.

    Versions are numbered within a day first and then over a reference's
    days, so that no task holds all versions of a much corrected reference.
    """
    columns = [c for c in feed.columns if c not in SPAN_COLUMNS]
    rows = reduce(DataFrame.unionByName, [t.select(*columns) for t in (feed, history) if t is not None])
    others = [c for c in columns if c not in ("trip_ref", "sent_at")]
    day = F.coalesce(F.substring("sent_at", 1, DATE_WIDTH), F.lit(""))
    versions = rows.groupBy("trip_ref", "sent_at").agg(F.max(F.struct(*others)).alias("_row")).withColumn("_day", day)
    by_day = Window.partitionBy("trip_ref", "_day").orderBy("sent_at")
    numbered = versions.withColumn("_number", F.row_number().over(by_day)).withColumn("_next", F.lead("sent_at").over(by_day))

    by_time = Window.partitionBy("_ref").orderBy("_date")
    days = (rows.select(F.col("trip_ref").alias("_ref"), day.alias("_date"), "sent_at").distinct()
            .groupBy("_ref", "_date").agg(F.count(F.lit(1)).alias("_count"), F.min("sent_at").alias("_first"))
            .select("_ref", "_date", F.lead("_first").over(by_time).alias("_next_day"),
                    (F.sum("_count").over(by_time) - F.col("_count")).alias("_before")))
    return numbered.join(days, F.col("trip_ref").eqNullSafe(F.col("_ref")) & (F.col("_day") == F.col("_date"))).select(
        *[F.col(c) if c in ("trip_ref", "sent_at") else F.col(f"_row.{c}").alias(c) for c in columns],
        (F.col("_before") + F.col("_number")).cast("int").alias("version"),
        F.coalesce("_next", "_next_day").alias("valid_to"),
        F.coalesce("_next", "_next_day").isNull().alias("is_current"))


def trip_feed_history_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merges the feed into the stored history (by default a new one) and
    returns the history."""
    table = table or workspace.fresh_table("trip_feed_history")
    merge_into_stored(load(spark, data_dir, "trip_feed"), table, merge=trip_feed_history)
    return read_stored(spark, table)


TRIP_FEED_HISTORY_SQL = """
SELECT * EXCLUDE (rn), CAST(row_number() OVER v AS INTEGER) AS version, lead(sent_at) OVER v AS valid_to,
       lead(sent_at) OVER v IS NULL AS is_current
FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_ref, sent_at ORDER BY vendor_code DESC NULLS LAST,
           pickup_time DESC NULLS LAST, dropoff_time DESC NULLS LAST, passenger_count DESC NULLS LAST,
           trip_distance DESC NULLS LAST, pickup_zone DESC NULLS LAST, dropoff_zone DESC NULLS LAST,
           payment_type DESC NULLS LAST, fare_amount DESC NULLS LAST, tip_amount DESC NULLS LAST,
           total_amount DESC NULLS LAST, store_and_fwd DESC NULLS LAST, driver_note DESC NULLS LAST) AS rn
  FROM trip_feed
) WHERE rn = 1 WINDOW v AS (PARTITION BY trip_ref ORDER BY sent_at)
"""
