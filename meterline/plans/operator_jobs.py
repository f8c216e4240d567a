"""Each building block of the reports as a job over the whole trip table.

These are the steps the three reports are made of -- scans, sinks, keyed
aggregates, the zone lookup join, sorts and column functions -- each run on
its own over every trip, so each can be checked and timed separately.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import bucket_upper_bound, hour_of_day, render_line, truncate_bucket
from meterline.operators.aggregate import count_by_key, format_columns, stats_by_key, sum_by_key
from meterline.operators.lookup import lookup_join
from meterline.plans import workspace
from meterline.plans.trip_reports import report_aggregates, reports_from_aggregates
from meterline.sources.readers import load, read_table, table_path
from meterline.sources.sinks import write_parquet

THIRD_COLUMN = "tpep_dropoff_datetime"


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "trips")


def scan_parquet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table read through :func:`read_table` as Parquet."""
    return read_table(spark, table_path(data_dir, "trips"), "parquet")


def sink_parquet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the whole trip table as Parquet with every task writing (at
    most 100,000 rows per file) and returns it read back."""
    out = workspace.fresh_path(spark, "trips_parquet")
    write_parquet(_trips(spark, data_dir), out, num_files=None)
    return spark.read.parquet(out)


def count_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null passenger counts per pickup zone id (null a group)."""
    return count_by_key(_trips(spark, data_dir), ["PULocationID"], "passenger_count", "passenger_count")


def sum_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of the third column, the sum of a weight of 1 per trip
    (null times left out), as a 64-bit total."""
    hours = hour_of_day_job(spark, data_dir)
    return sum_by_key(hours.where(F.col("hour").isNotNull()), ["hour"], "weight", "total")


def stats_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unformatted min, max, exact-cents mean and sample deviation of the
    distance per unit-wide distance bucket."""
    trips = _trips(spark, data_dir).withColumn("distance", truncate_bucket("trip_distance"))
    return stats_by_key(trips, ["distance"], "trip_distance", exact_scale=2)


def lookup_left_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-zone counts left-joined to every matching zone row."""
    counts = count_by_key_job(spark, data_dir)
    zones = load(spark, data_dir, "zones")
    return lookup_join(counts, zones, "PULocationID", "LocationID", "left", columns=zones.columns)


def project_rename_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone id and its aggregate renamed, as the report shows them."""
    counted = count_by_key(_trips(spark, data_dir), ["PULocationID"], "passenger_count", "recorded")
    return counted.withColumnRenamed("recorded", "passenger_count")


def sort_count_desc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone counts, busiest first, ties by zone id (null first)."""
    return count_by_key_job(spark, data_dir).orderBy(F.desc("passenger_count"), F.asc_nulls_first("PULocationID"))


def sort_count_asc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour totals, quietest first, ties by hour."""
    return sum_by_key_job(spark, data_dir).orderBy("total", "hour")


def hour_of_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip as (hour of its third column, weight 1)."""
    trips = _trips(spark, data_dir)
    return trips.select(hour_of_day(trips.columns[2]).alias("hour"), F.lit(1).alias("weight"))


def truncate_bucket_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip's distance and its bucket, truncated toward zero (null
    when the distance cannot be bucketed)."""
    return _trips(spark, data_dir).select("trip_distance", truncate_bucket("trip_distance").alias("distance"))


def bucket_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip's bucket with its lower and upper bound (null on overflow)."""
    buckets = truncate_bucket_job(spark, data_dir)
    return buckets.withColumns({"from_distance_km": F.col("distance"),
                                "to_distance_km": bucket_upper_bound("distance")})


def format_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bucket statistics as text with one decimal and thousands separators."""
    return format_columns(stats_by_key_job(spark, data_dir), ["min", "max", "avg", "stddev"])


def render_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour totals rendered as '<hour> <total>' lines, quietest first."""
    return sort_count_asc_job(spark, data_dir).select(render_line("hour", "total").alias("value"))


def shared_input_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone popularity and hourly counts answered from one scan of the trips.

    Only the small aggregate that both reports read is cached, and released
    once they are written.  Returns the lines of both: ``report``, and
    ``line`` as the report shows it (zone popularity as JSON).
    """
    shared = report_aggregates(_trips(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    out = workspace.fresh_path(spark, "shared_input")
    try:
        found = reports_from_aggregates(shared, load(spark, data_dir, "zones"))
        zones, hours = found["zone_popularity"], found["hourly_counts"]
        lines = zones.select(F.lit("zone_popularity").alias("report"), F.to_json(F.struct(*zones.columns)).alias("line"))
        lines.unionByName(hours.select(F.lit("hourly_counts").alias("report"), F.col("value").alias("line"))).write.parquet(out)
    finally:
        shared.unpersist()
    return spark.read.parquet(out)


# DuckDB statements of the building blocks.
SCAN_PARQUET_SQL = "SELECT * FROM trips"
SINK_PARQUET_SQL = "SELECT * FROM trips"
COUNT_BY_KEY_SQL = "SELECT PULocationID, count(passenger_count) AS passenger_count FROM trips GROUP BY 1"
PROJECT_RENAME_SQL = COUNT_BY_KEY_SQL
SORT_COUNT_DESC_SQL = COUNT_BY_KEY_SQL + " ORDER BY passenger_count DESC, PULocationID NULLS FIRST"
SUM_BY_KEY_SQL = """
SELECT CAST(hour(tpep_dropoff_datetime) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS total
FROM trips WHERE tpep_dropoff_datetime IS NOT NULL GROUP BY 1
"""
SORT_COUNT_ASC_SQL = SUM_BY_KEY_SQL + " ORDER BY total, hour"
RENDER_LINES_SQL = f"SELECT concat_ws(' ', hour, total) AS value FROM ({SUM_BY_KEY_SQL}) ORDER BY total, hour"
HOUR_OF_DAY_SQL = "SELECT CAST(hour(tpep_dropoff_datetime) AS INTEGER) AS hour, 1 AS weight FROM trips"
TRUNCATE_BUCKET_SQL = "SELECT trip_distance, TRY_CAST(trunc(trip_distance) AS INTEGER) AS distance FROM trips"
BUCKET_BOUNDS_SQL = f"""
SELECT trip_distance, distance, distance AS from_distance_km,
       TRY_CAST(CAST(distance AS BIGINT) + 1 AS INTEGER) AS to_distance_km FROM ({TRUNCATE_BUCKET_SQL})
"""
_STATS = f"""
SELECT distance, min(trip_distance) AS "min", max(trip_distance) AS "max",
       CAST(sum(CAST(trip_distance AS DECIMAL(28,2))) AS DOUBLE) / count(trip_distance) AS "avg",
       stddev_samp(trip_distance) AS "stddev"
FROM ({TRUNCATE_BUCKET_SQL}) GROUP BY 1
"""
STATS_BY_KEY_SQL = _STATS
FORMAT_STATISTICS_SQL = f"""
SELECT distance, format('{{:,.1f}}', "min") AS "min", format('{{:,.1f}}', "max") AS "max",
       format('{{:,.1f}}', "avg") AS "avg", format('{{:,.1f}}', "stddev") AS "stddev" FROM ({_STATS})
"""
LOOKUP_LEFT_JOIN_SQL = f"""
SELECT c.PULocationID, c.passenger_count, z.LocationID, z.Borough, z.Zone, z.service_zone
FROM ({COUNT_BY_KEY_SQL}) c LEFT JOIN zones z
  ON CAST(c.PULocationID AS BIGINT) = CASE WHEN regexp_full_match(regexp_replace(z.LocationID, '^\\s+|\\s+$', '', 'g'),
       '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(z.LocationID, '^\\s+|\\s+$', '', 'g') AS BIGINT) END
"""
