"""How many trips are under way at once, for sizing the fleet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.columns import duration_micros, floor_div, wall_clock
from meterline.operators.dedupe import dedupe
from meterline.sources.readers import load

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
# Trips that last longer are taken for meters left running.
MAX_HOURS = 24
_EPOCH = dt.datetime(1970, 1, 1)


def concurrent_trips(trips: DataFrame, max_hours: int = MAX_HOURS) -> DataFrame:
    """Per clock hour with a trip under way: the greatest number of trips
    under way at one moment and the average over the hour.

    Identical rows are one trip.  A trip is under way from its pickup,
    included, to its dropoff, excluded; trips of no or negative duration and
    those above ``max_hours`` are left out.

    Each trip is cut at the full hours, so every hour stands on its own.  Its
    peak is the greatest running total of trips begun less trips ended.  The
    totals are built within seconds first and then over the seconds of the
    hour, so no task holds more than one second's moments, however busy the
    hour.
    """
    start, end = (duration_micros(wall_clock(_EPOCH), c) for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime"))
    spans = dedupe(trips).select(start.alias("start"), end.alias("end")).where(
        (F.col("end") > F.col("start")) & (F.col("end") - F.col("start") <= max_hours * MICROS_PER_HOUR))
    hours = F.sequence(floor_div("start", MICROS_PER_HOUR), floor_div(F.col("end") - 1, MICROS_PER_HOUR))
    parts = spans.select("start", "end", F.explode(hours).alias("hour")).select(
        "hour", F.greatest("start", F.col("hour") * MICROS_PER_HOUR).alias("start"),
        F.least("end", (F.col("hour") + 1) * MICROS_PER_HOUR).alias("end"))
    moments = parts.select("hour", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), (F.col("end") - F.col("start")).alias("micros")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("bigint").alias("micros")))))
    changes = moments.groupBy("hour", floor_div("at", MICROS_PER_SECOND).alias("second"), "at").agg(
        F.sum("change").alias("change"), F.sum("micros").alias("micros"))

    within = Window.partitionBy("hour", "second").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seconds = changes.withColumn("total", F.sum("change").over(within)).groupBy("hour", "second").agg(
        F.sum("change").alias("change"), F.max("total").alias("top"), F.sum("micros").alias("micros"))
    before = Window.partitionBy("hour").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    peaks = seconds.withColumn("top", F.col("top") + F.coalesce(F.sum("change").over(before), F.lit(0))).groupBy("hour").agg(
        F.max("top").alias("peak_trips"), (F.sum("micros") / F.lit(float(MICROS_PER_HOUR))).alias("avg_trips"))
    return peaks.select((wall_clock(_EPOCH) + F.make_dt_interval(hours=F.col("hour").cast("int"))).alias("hour_start"),
                        "peak_trips", "avg_trips").orderBy("hour_start")


def concurrent_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return concurrent_trips(load(spark, data_dir, "trips"))


CONCURRENT_TRIPS_SQL = """
WITH spans AS (
  SELECT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM (SELECT DISTINCT * FROM trips)
  WHERE tpep_dropoff_datetime > tpep_pickup_datetime AND tpep_dropoff_datetime <= tpep_pickup_datetime + INTERVAL 24 HOURS
), parts AS (
  SELECT h, greatest(p, h) AS p, least(d, h + INTERVAL 1 HOUR) AS d
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', p), date_trunc('hour', d - INTERVAL 1 MICROSECOND),
                                         INTERVAL 1 HOUR)) AS h FROM spans)
), changes AS (
  SELECT h, t, sum(n) AS n FROM (SELECT h, p AS t, 1 AS n FROM parts UNION ALL SELECT h, d, -1 FROM parts) GROUP BY 1, 2
), peaks AS (
  SELECT h, max(n) AS peak FROM (SELECT h, sum(n) OVER (PARTITION BY h ORDER BY t) AS n FROM changes) GROUP BY 1
), times AS (
  SELECT h, sum(date_diff('microsecond', p, d)) / 3600000000.0 AS busy FROM parts GROUP BY 1
)
SELECT h AS hour_start, CAST(peak AS BIGINT) AS peak_trips, CAST(busy AS DOUBLE) AS avg_trips
FROM peaks JOIN times USING (h) ORDER BY 1
"""
