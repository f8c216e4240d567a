"""The partner's takings, booked on the day on which they became known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.declared_types import DeclaredColumn
from meterline.operators.conform import declared_columns, malformed_names, parse_typed_columns
from meterline.plans import workspace
from meterline.plans.feed import FEED_SPEC, MALFORMED_FEED_ROW
from meterline.sources.readers import load

COLUMNS = ["booked_on", "service_date", "trips", "fares", "tips"]


def takings_by_day(feed: DataFrame, declared: list[DeclaredColumn]) -> DataFrame:
    """What each day of sending adds to each service date: ``booked_on``,
    ``service_date``, ``trips``, ``fares`` and ``tips``.

    A day's latest version of a trip replaces the one that stood before, so it
    books the new amounts and takes back the old ones.  What a day books
    depends on nothing sent later.
    """
    others = [c for c in feed.columns if c not in ("trip_ref", "sent_at")]
    latest = (feed.where(F.size(malformed_names(feed, declared)) == 0)
              .groupBy("trip_ref", F.left("sent_at", F.lit(10)).alias("_day"))
              .agg(F.max(F.struct("sent_at", *others)).alias("_row")).select("trip_ref", "_day", "_row.*"))
    typed = parse_typed_columns(latest, declared)
    standing = typed.select("trip_ref", F.to_date("_day").alias("booked_on"), F.struct(
        F.to_date("pickup_time").alias("service_date"), F.coalesce("fare_amount", F.lit(0)).cast("decimal(18,2)").alias("fares"),
        F.coalesce("tip_amount", F.lit(0)).cast("decimal(18,2)").alias("tips")).alias("new"))
    before = F.lag("new").over(Window.partitionBy("trip_ref").orderBy("booked_on"))  # a row per day and trip
    moves = standing.withColumn("old", before).select("booked_on", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")))).alias("move"))
    signed = moves.where("move.row is not null").select("booked_on", "move.row.service_date", F.col("move.sign").alias("trips"),
                                                        *[F.when(F.col("move.sign") > 0, F.col(f"move.row.{c}")).otherwise(-F.col(f"move.row.{c}")).alias(c)
                                                          for c in COLUMNS[3:]])
    return (signed.groupBy(*COLUMNS[:2]).agg(F.sum("trips").alias("trips"), *[F.sum(c).cast("decimal(18,2)").alias(c) for c in COLUMNS[3:]])
            .where("trips <> 0 or fares <> 0 or tips <> 0").select(*COLUMNS))


def book_takings(feed: DataFrame, declared: list[DeclaredColumn], ledger: str) -> DataFrame:
    """Adds the days that the ledger does not have yet and returns all of it.

    Booked days are never touched, so run this once a day has ended.
    """
    spark, booked = feed.sparkSession, takings_by_day(feed, declared)
    booked.limit(0).write.mode("ignore").parquet(ledger)  # begins a ledger where there is none
    closed = spark.read.parquet(ledger).agg(F.max("booked_on")).first()[0]
    fresh = booked if closed is None else booked.where(F.col("booked_on") > F.lit(closed))
    fresh.write.mode("append").parquet(ledger)
    return spark.read.parquet(ledger)


def partner_takings_ledger_job(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    declared = declared_columns(load(spark, data_dir, "column_specs"), FEED_SPEC)
    return book_takings(load(spark, data_dir, "trip_feed"), declared, ledger or workspace.fresh_path(spark, "takings_ledger"))


PARTNER_TAKINGS_LEDGER_SQL = f"""
WITH daily AS (
  SELECT *, CAST(sent_at[:10] AS DATE) AS booked_on, row_number() OVER (PARTITION BY trip_ref, sent_at[:10] ORDER BY sent_at DESC, vendor_code DESC NULLS LAST,
           pickup_time DESC NULLS LAST, dropoff_time DESC NULLS LAST, passenger_count DESC NULLS LAST, trip_distance DESC NULLS LAST,
           pickup_zone DESC NULLS LAST, dropoff_zone DESC NULLS LAST, payment_type DESC NULLS LAST, fare_amount DESC NULLS LAST,
           tip_amount DESC NULLS LAST, total_amount DESC NULLS LAST, store_and_fwd DESC NULLS LAST, driver_note DESC NULLS LAST) AS rn
  FROM trip_feed WHERE NOT ({MALFORMED_FEED_ROW})
), days AS (SELECT DISTINCT booked_on FROM daily), standing AS (
  SELECT days.booked_on AS day_end, trip_ref, arg_max(daily, daily.booked_on) AS r
  FROM days JOIN daily ON daily.booked_on <= days.booked_on AND rn = 1 GROUP BY ALL
), sums AS (
  SELECT day_end, CAST(CAST(r.pickup_time AS TIMESTAMP) AS DATE) AS service_date, count(*) AS trips,
         sum(coalesce(CAST(r.fare_amount AS DECIMAL(8,2)), 0)) AS fares, sum(coalesce(CAST(r.tip_amount AS DECIMAL(8,2)), 0)) AS tips
  FROM standing GROUP BY ALL
), grid AS (
  SELECT d.booked_on, lag(d.booked_on) OVER (PARTITION BY s.service_date ORDER BY d.booked_on) AS before, s.service_date
  FROM days d CROSS JOIN (SELECT DISTINCT service_date FROM sums) s
)
SELECT g.booked_on, g.service_date, coalesce(a.trips, 0) - coalesce(b.trips, 0) AS trips,
       CAST(coalesce(a.fares, 0) - coalesce(b.fares, 0) AS DECIMAL(18,2)) AS fares, CAST(coalesce(a.tips, 0) - coalesce(b.tips, 0) AS DECIMAL(18,2)) AS tips
FROM grid g LEFT JOIN sums a ON a.day_end = g.booked_on AND a.service_date IS NOT DISTINCT FROM g.service_date
LEFT JOIN sums b ON b.day_end = g.before AND b.service_date IS NOT DISTINCT FROM g.service_date
WHERE coalesce(a.trips, 0) <> coalesce(b.trips, 0) OR coalesce(a.fares, 0) <> coalesce(b.fares, 0) OR coalesce(a.tips, 0) <> coalesce(b.tips, 0)
"""
