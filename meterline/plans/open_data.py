"""Trip records as open data, in which nobody's trip stands out."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.columns import hour_of_day, pickup_date, truncate_bucket, whole_number
from meterline.operators.dedupe import dedupe
from meterline.plans import workspace
from meterline.sources.readers import load

log = logging.getLogger(__name__)

ALIKE = 5
PLACE = ["pickup_date", "pickup_hour", "PULocationID", "DOLocationID"]
BOROUGHS = ["pickup_borough", "dropoff_borough"]
#: Time and place columns that trips of a level keep, the finest level first.
LEVELS = [PLACE, PLACE[:3], PLACE[:2], PLACE[:1]]


def publish_open_trips(trips: DataFrame, zones: DataFrame, output: str, alike: int = ALIKE) -> int:
    """Writes every trip with as much of its time and place as at least
    ``alike`` trips share, and returns how many trips were withheld.

    Trips that share the finest columns with enough others keep them; the rest
    is compared on fewer, level by level.  Levels are found on one row per
    combination of hour and zones, whose number does not grow with the trips.
    """
    narrow = dedupe(trips).select(pickup_date("tpep_pickup_datetime").alias(PLACE[0]), hour_of_day("tpep_pickup_datetime").alias(PLACE[1]),
                                  *PLACE[2:], truncate_bucket("trip_distance").alias("distance"), truncate_bucket("fare_amount").alias("fare"))
    cells = narrow.groupBy(*PLACE).agg(F.count("*").alias("n"))
    names = zones.groupBy(whole_number("LocationID").alias("zone")).agg(F.min("Borough").alias("borough")).where("zone is not null")
    for column, borough in zip(PLACE[2:], BOROUGHS):
        own = names.select(F.col("zone").alias(f"_{column}"), F.col("borough").alias(borough))
        cells = cells.join(own, F.col(column) == F.col(f"_{column}"), "left").drop(f"_{column}")
    level = F.lit(None).cast("int")
    for number, columns in enumerate(LEVELS, 1):
        waiting = F.sum(F.when(F.col("level").isNull(), F.col("n"))).over(Window.partitionBy(*columns, *BOROUGHS))
        cells = (cells.withColumn("level", level) if number == 1 else cells).withColumn("_waiting", waiting)
        cells = cells.withColumn("level", F.coalesce("level", F.when(F.col("_waiting") >= alike, number))).drop("_waiting")
    found = cells.select("level", *BOROUGHS, *[F.col(c).alias(f"_{c}") for c in PLACE])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PLACE]
    withheld = Observation()
    kept = [F.when(F.col("level") <= sum(c in columns for columns in LEVELS), F.col(c)).alias(c) for c in PLACE]
    (narrow.join(found, same).observe(withheld, F.count(F.when(F.col("level").isNull(), 1)).alias("trips")).where("level is not null")
     .select("level", *kept, *BOROUGHS, "distance", "fare").write.parquet(output))
    log.info("withheld %s trips that too few others resemble", withheld.get["trips"])
    return withheld.get["trips"]


def publish_open_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    output = workspace.fresh_path(spark, "open_trips")
    publish_open_trips(load(spark, data_dir, "trips"), load(spark, data_dir, "zones"), output)
    return spark.read.parquet(output)


PUBLISH_OPEN_TRIPS_SQL = """
WITH names AS (
  SELECT TRY_CAST(regexp_replace(LocationID, '^\\s+|\\s+$', '', 'g') AS BIGINT) AS zone, min(Borough) AS borough FROM zones
  WHERE regexp_full_match(regexp_replace(LocationID, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+') GROUP BY 1
), placed AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS d, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS h, PULocationID AS pu, DOLocationID AS dz,
         p.borough AS pb, q.borough AS db, TRY_CAST(trunc(trip_distance) AS INTEGER) AS distance, TRY_CAST(trunc(fare_amount) AS INTEGER) AS fare
  FROM (SELECT DISTINCT * FROM trips) LEFT JOIN names p ON p.zone = PULocationID LEFT JOIN names q ON q.zone = DOLocationID
), one AS (SELECT *, count(*) OVER (PARTITION BY d, h, pu, dz, pb, db) AS n1 FROM placed),
two AS (SELECT *, count(*) FILTER (n1 < 5) OVER (PARTITION BY d, h, pu, pb, db) AS n2 FROM one),
three AS (SELECT *, count(*) FILTER (n1 < 5 AND n2 < 5) OVER (PARTITION BY d, h, pb, db) AS n3 FROM two),
four AS (SELECT *, count(*) FILTER (n1 < 5 AND n2 < 5 AND n3 < 5) OVER (PARTITION BY d, pb, db) AS n4 FROM three),
levels AS (SELECT *, CASE WHEN n1 >= 5 THEN 1 WHEN n2 >= 5 THEN 2 WHEN n3 >= 5 THEN 3 WHEN n4 >= 5 THEN 4 END AS level FROM four)
SELECT level, d, CASE WHEN level < 4 THEN h END, CASE WHEN level < 3 THEN pu END, CASE WHEN level < 2 THEN dz END, pb, db, distance, fare
FROM levels WHERE level IS NOT NULL
"""
