"""Trip statistics: counts, takings, speeds and shares per key.

Every report here is one aggregation over the trip table -- a scan that
reads only the columns it needs, a partial aggregate per input partition, a
shuffle of one row per key and partition, and a final aggregate -- followed
by a sort of the small result.  Zone names are attached after aggregation,
from a size-checked broadcast of the zone list.  Each report has a function
over DataFrames and a job over a data folder (``*_job``), and most have a
DuckDB statement stating the same result (``*_SQL``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.columns import (
    duration_micros,
    floor_div,
    hour_of_day,
    pickup_date,
    strip_whitespace,
    truncate_bucket,
)
from meterline.operators.lookup import lookup_join
from meterline.plans.reports import zone_popularity
from meterline.sources.readers import load

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
# Distances above this many miles are not plausible trips.
MAX_PLAUSIBLE_MILES = 1_000


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "trips")


def payment_type_mix(trips: DataFrame) -> DataFrame:
    """Trips, summed takings and mean tip per payment type (null its own)."""
    return (trips.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount_sum"),
                 F.avg("tip_amount").alias("tip_amount_avg"))
            .orderBy(F.asc_nulls_first("payment_type")))


def payment_type_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_type_mix(_trips(spark, data_dir))


PAYMENT_TYPE_MIX_SQL = """
SELECT payment_type, count(*) AS trips, sum(total_amount) AS total_amount_sum, avg(tip_amount) AS tip_amount_avg
FROM trips GROUP BY payment_type ORDER BY payment_type NULLS FIRST
"""


def zone_revenue(trips: DataFrame) -> DataFrame:
    """Trips, fares and takings per pickup zone id, highest takings first."""
    return (trips.groupBy("PULocationID")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fare_sum"),
                 F.sum("total_amount").alias("total_sum"))
            .withColumn("avg_total", F.col("total_sum") / F.col("trips"))
            .orderBy(F.desc("total_sum"), F.asc_nulls_first("PULocationID")))


def zone_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_revenue(_trips(spark, data_dir))


ZONE_REVENUE_SQL = """
SELECT PULocationID, count(*) AS trips, sum(fare_amount) AS fare_sum, sum(total_amount) AS total_sum,
       sum(total_amount) / count(*) AS avg_total
FROM trips GROUP BY PULocationID ORDER BY total_sum DESC, PULocationID NULLS FIRST
"""


def fare_stats_by_distance(trips: DataFrame) -> DataFrame:
    """Fare statistics per unit-wide distance bucket (null bucket included)."""
    fare = F.col("fare_amount")
    return (trips.select(truncate_bucket("trip_distance").alias("distance"), fare)
            .groupBy("distance")
            .agg(F.count(F.lit(1)).alias("trips"), F.min(fare).alias("fare_min"), F.max(fare).alias("fare_max"),
                 F.avg(fare).alias("fare_avg"), F.stddev_samp(fare).alias("fare_stddev"))
            .orderBy(F.asc_nulls_first("distance")))


def fare_stats_by_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_stats_by_distance(_trips(spark, data_dir))


FARE_STATS_BY_DISTANCE_SQL = """
SELECT TRY_CAST(trunc(trip_distance) AS INTEGER) AS distance, count(*) AS trips,
       min(fare_amount) AS fare_min, max(fare_amount) AS fare_max, avg(fare_amount) AS fare_avg,
       stddev_samp(fare_amount) AS fare_stddev
FROM trips GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def distance_stats_by_vendor(trips: DataFrame) -> DataFrame:
    """The histogram's statistics per vendor and bucket, as numbers."""
    value = F.col("trip_distance")
    return (trips.select("VendorID", truncate_bucket(value).alias("distance"), value)
            .groupBy("VendorID", "distance")
            .agg(F.count("distance").alias("count"), F.min(value).alias("min"), F.max(value).alias("max"),
                 F.avg(value).alias("avg"), F.stddev_samp(value).alias("stddev"))
            .orderBy(F.asc_nulls_first("VendorID"), F.asc_nulls_first("distance")))


def distance_stats_by_vendor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distance_stats_by_vendor(_trips(spark, data_dir))


DISTANCE_STATS_BY_VENDOR_SQL = """
SELECT VendorID, distance, count(distance) AS "count", min(d) AS "min", max(d) AS "max", avg(d) AS "avg",
       stddev_samp(d) AS "stddev"
FROM (SELECT VendorID, TRY_CAST(trunc(trip_distance) AS INTEGER) AS distance, trip_distance AS d FROM trips) b
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""


def trip_duration_histogram(trips: DataFrame) -> DataFrame:
    """Trips per whole minute of duration, rounded down (-30 s gives -1)."""
    minutes = floor_div(duration_micros(PICKUP, DROPOFF), MICROS_PER_MINUTE)
    return (trips.select(minutes.alias("duration_min")).where(F.col("duration_min").isNotNull())
            .groupBy("duration_min").agg(F.count(F.lit(1)).alias("trips")).orderBy("duration_min"))


def trip_duration_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_duration_histogram(_trips(spark, data_dir))


TRIP_DURATION_HISTOGRAM_SQL = """
SELECT CAST(floor(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0) AS BIGINT)
         AS duration_min, count(*) AS trips
FROM trips WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def usable_for_speed(trips: DataFrame) -> DataFrame:
    """Trips with a plausible distance (above 0, at most 1,000 miles) and a
    duration above 0 and at most 24 hours, with ``duration_us``."""
    dur = duration_micros(PICKUP, DROPOFF)
    return (trips.withColumn("duration_us", dur)
            .where((F.col("trip_distance") > 0) & (F.col("trip_distance") <= MAX_PLAUSIBLE_MILES)
                   & (F.col("duration_us") > 0) & (F.col("duration_us") <= 24 * MICROS_PER_HOUR)))


def hourly_speed_stats(trips: DataFrame) -> DataFrame:
    """Mean and largest speed (miles per hour) per pickup hour."""
    speed = F.col("trip_distance") / (F.col("duration_us") / F.lit(float(MICROS_PER_HOUR)))
    return (usable_for_speed(trips).select(hour_of_day(PICKUP).alias("hour"), speed.alias("mph"))
            .groupBy("hour").agg(F.count(F.lit(1)).alias("trips"), F.avg("mph").alias("avg_mph"),
                                 F.max("mph").alias("max_mph"))
            .orderBy("hour"))


def hourly_speed_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_speed_stats(_trips(spark, data_dir))


HOURLY_SPEED_STATS_SQL = """
WITH u AS (
  SELECT hour(tpep_pickup_datetime) AS hour,
         trip_distance / (date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600000000.0) AS mph
  FROM trips
  WHERE trip_distance > 0 AND trip_distance <= 1000
    AND date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) > 0
    AND date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) <= 86400000000
)
SELECT CAST(hour AS INTEGER) AS hour, count(*) AS trips, avg(mph) AS avg_mph, max(mph) AS max_mph
FROM u GROUP BY 1 ORDER BY 1
"""


def tip_rate_by_zone(trips: DataFrame) -> DataFrame:
    """Mean tip share of the fare for card trips with a positive fare."""
    card = trips.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull())
    return (card.groupBy("PULocationID")
            .agg(F.count(F.lit(1)).alias("trips"), F.avg(F.col("tip_amount") / F.col("fare_amount")).alias("tip_rate_avg"))
            .orderBy(F.asc_nulls_first("PULocationID")))


def tip_rate_by_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tip_rate_by_zone(_trips(spark, data_dir))


TIP_RATE_BY_ZONE_SQL = """
SELECT PULocationID, count(*) AS trips, avg(tip_amount / fare_amount) AS tip_rate_avg
FROM trips WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def forwarded_share_by_vendor(trips: DataFrame) -> DataFrame:
    """Per vendor and pickup date: records, forwarded records (flag ``y`` in
    any case or padding), records with a flag, and the forwarded share."""
    flag = F.lower(strip_whitespace("store_and_fwd_flag"))
    return (trips.where(F.col(PICKUP).isNotNull())
            .select("VendorID", pickup_date(PICKUP).alias("pickup_date"), flag.alias("flag"))
            .groupBy("VendorID", "pickup_date")
            .agg(F.count(F.lit(1)).alias("trips"), F.count(F.when(F.col("flag") == "y", 1)).alias("forwarded"),
                 F.count("flag").alias("flagged"))
            .withColumn("forwarded_share", F.when(F.col("flagged") > 0, F.col("forwarded") / F.col("flagged")))
            .orderBy(F.asc_nulls_first("VendorID"), "pickup_date"))


def forwarded_share_by_vendor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forwarded_share_by_vendor(_trips(spark, data_dir))


FORWARDED_SHARE_BY_VENDOR_SQL = """
SELECT VendorID, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       count(*) FILTER (WHERE lower(regexp_replace(store_and_fwd_flag, '^\\s+|\\s+$', '', 'g')) = 'y') AS forwarded,
       count(store_and_fwd_flag) AS flagged,
       CASE WHEN count(store_and_fwd_flag) > 0 THEN
         (count(*) FILTER (WHERE lower(regexp_replace(store_and_fwd_flag, '^\\s+|\\s+$', '', 'g')) = 'y'))
           / count(store_and_fwd_flag) END AS forwarded_share
FROM trips WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""


def zone_popularity_by_day(trips: DataFrame) -> DataFrame:
    """Trips with a recorded passenger count per pickup date and zone id."""
    return (trips.where(F.col(PICKUP).isNotNull())
            .groupBy(pickup_date(PICKUP).alias("pickup_date"), "PULocationID")
            .agg(F.count("passenger_count").alias("passenger_count"))
            .select("pickup_date", "PULocationID", "passenger_count")
            .orderBy("pickup_date", F.desc("passenger_count"), F.asc_nulls_first("PULocationID")))


def zone_popularity_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_popularity_by_day(_trips(spark, data_dir))


ZONE_POPULARITY_BY_DAY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, PULocationID, count(passenger_count) AS passenger_count
FROM trips WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 3 DESC, 2 NULLS FIRST
"""


def hourly_pickup_counts(trips: DataFrame) -> DataFrame:
    """Trips per hour of day of the pickup time, over all dates."""
    return (trips.select(hour_of_day(PICKUP).alias("hour")).where(F.col("hour").isNotNull())
            .groupBy("hour").agg(F.count(F.lit(1)).alias("trips")).orderBy("hour"))


def hourly_pickup_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_pickup_counts(_trips(spark, data_dir))


HOURLY_PICKUP_COUNTS_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips
FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def zone_hour_counts(trips: DataFrame) -> DataFrame:
    """Trips per pickup zone id and hour of day, over all dates."""
    return (trips.where(F.col(PICKUP).isNotNull())
            .groupBy("PULocationID", hour_of_day(PICKUP).alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"))
            .orderBy(F.asc_nulls_first("PULocationID"), "hour"))


def zone_hour_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_hour_counts(_trips(spark, data_dir))


ZONE_HOUR_COUNTS_SQL = """
SELECT PULocationID, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips
FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""


def daily_hourly_counts(trips: DataFrame) -> DataFrame:
    """Trips per pickup date and hour, stray dates included."""
    return (trips.where(F.col(PICKUP).isNotNull())
            .groupBy(pickup_date(PICKUP).alias("pickup_date"), hour_of_day(PICKUP).alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips")).orderBy("pickup_date", "hour"))


def daily_hourly_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_hourly_counts(_trips(spark, data_dir))


DAILY_HOURLY_COUNTS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       count(*) AS trips
FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""


def weekday_hour_counts(trips: DataFrame) -> DataFrame:
    """Trips per ISO weekday (1 Monday to 7 Sunday) and hour, with the number
    of distinct dates of that weekday and the trips per such date."""
    return (trips.where(F.col(PICKUP).isNotNull())
            .select((F.weekday(PICKUP) + 1).alias("weekday"), hour_of_day(PICKUP).alias("hour"),
                    pickup_date(PICKUP).alias("d"))
            .groupBy("weekday", "hour")
            .agg(F.count(F.lit(1)).alias("trips"), F.count_distinct("d").alias("days"))
            .withColumn("trips_per_day", F.col("trips") / F.col("days"))
            .orderBy("weekday", "hour"))


def weekday_hour_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_hour_counts(_trips(spark, data_dir))


WEEKDAY_HOUR_COUNTS_SQL = """
SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS weekday, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       count(*) AS trips, count(DISTINCT CAST(tpep_pickup_datetime AS DATE)) AS days,
       count(*) / count(DISTINCT CAST(tpep_pickup_datetime AS DATE)) AS trips_per_day
FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""


def top_zones_per_hour(trips: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest pickup zone ids in each hour of day.

    Counts are aggregated first, so the ranking window sees at most one row
    per zone in each hour.
    """
    counts = (trips.where(F.col(PICKUP).isNotNull() & F.col("PULocationID").isNotNull())
              .groupBy(hour_of_day(PICKUP).alias("hour"), "PULocationID")
              .agg(F.count(F.lit(1)).alias("trips")))
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.partitionBy("hour").orderBy(F.desc("trips"), F.asc("PULocationID"))))
    return ranked.where(F.col("rank") <= k).select("hour", "rank", "PULocationID", "trips").orderBy("hour", "rank")


def top_zones_per_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_zones_per_hour(_trips(spark, data_dir))


TOP_ZONES_PER_HOUR_SQL = """
SELECT hour, CAST(rank AS INTEGER) AS rank, PULocationID, trips FROM (
  SELECT hour, PULocationID, trips, row_number() OVER (PARTITION BY hour ORDER BY trips DESC, PULocationID) AS rank
  FROM (SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, PULocationID, count(*) AS trips
        FROM trips WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL GROUP BY 1, 2) c
) r WHERE rank <= 5 ORDER BY hour, rank
"""


def passenger_count_distribution(trips: DataFrame) -> DataFrame:
    """Trips per recorded passenger count and their share of all trips.

    The total is a window over the aggregated rows (one per distinct count),
    not over the trips.
    """
    counts = trips.groupBy("passenger_count").agg(F.count(F.lit(1)).alias("trips"))
    return (counts.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy()))
            .orderBy(F.asc_nulls_first("passenger_count")))


def passenger_count_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return passenger_count_distribution(_trips(spark, data_dir))


PASSENGER_COUNT_DISTRIBUTION_SQL = """
SELECT passenger_count, count(*) AS trips, count(*) / sum(count(*)) OVER () AS share
FROM trips GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def vendor_daily_summary(trips: DataFrame) -> DataFrame:
    """Per vendor and pickup date: trips, passengers (0 when none recorded)
    and summed takings."""
    return (trips.where(F.col(PICKUP).isNotNull())
            .groupBy("VendorID", pickup_date(PICKUP).alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.coalesce(F.sum(F.col("passenger_count").cast("bigint")), F.lit(0).cast("bigint")).alias("passengers"),
                 F.sum("total_amount").alias("total_sum"))
            .orderBy(F.asc_nulls_first("VendorID"), "pickup_date"))


def vendor_daily_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_daily_summary(_trips(spark, data_dir))


VENDOR_DAILY_SUMMARY_SQL = """
SELECT VendorID, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passengers, sum(total_amount) AS total_sum
FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""


CHARGES = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
           "congestion_surcharge"]
# Largest difference, in dollars, still taken as equal to the cent.
CENT_TOLERANCE = 0.005


def amount_consistency_check(trips: DataFrame) -> DataFrame:
    """Records whose total differs from the sum of their charges (a null
    charge counting as 0) by more than half a cent, or has no total."""
    component_sum = F.coalesce(F.col(CHARGES[0]), F.lit(0.0))
    for c in CHARGES[1:]:
        component_sum = component_sum + F.coalesce(F.col(c), F.lit(0.0))
    checked = trips.withColumn("component_sum", component_sum).withColumn(
        "difference", F.col("total_amount") - F.col("component_sum"))
    return checked.where(F.col("difference").isNull() | (F.abs("difference") > CENT_TOLERANCE))


def amount_consistency_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return amount_consistency_check(_trips(spark, data_dir))


AMOUNT_CONSISTENCY_CHECK_SQL = """
SELECT * FROM (
  SELECT *, coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
            + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)
            AS component_sum
  FROM trips
) s, LATERAL (SELECT total_amount - component_sum AS difference)
WHERE difference IS NULL OR abs(difference) > 0.005
"""


# ---------------------------------------------------------------- zone joins


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "zones")


def borough_popularity(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips with a recorded passenger count per pickup borough.

    Counts per zone id first, then attaches the borough of every matching
    zone (null when none matches) and sums per borough.  A borough whose trips
    all lack a passenger count stays, with 0.
    """
    counts = trips.groupBy("PULocationID").agg(F.count("passenger_count").alias("n"))
    joined = lookup_join(counts, zones, "PULocationID", "LocationID", "left", columns=["Borough"])
    return (joined.groupBy("Borough").agg(F.sum("n").alias("passenger_count"))
            .orderBy(F.desc("passenger_count"), F.asc_nulls_first("Borough")))


def borough_popularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_popularity(_trips(spark, data_dir), _zones(spark, data_dir))


_ZONE_KEYS_SQL = """
zone_keys AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(LocationID, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
                 THEN TRY_CAST(regexp_replace(LocationID, '^\\s+|\\s+$', '', 'g') AS BIGINT) END AS zone_key
  FROM zones
)"""

BOROUGH_POPULARITY_SQL = f"""
WITH {_ZONE_KEYS_SQL}
SELECT z.Borough, count(t.passenger_count) AS passenger_count
FROM trips t LEFT JOIN zone_keys z ON CAST(t.PULocationID AS BIGINT) = z.zone_key
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST
"""


def service_zone_popularity(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per service category of the pickup zone, compared trimmed and
    lower-cased; trips without a matching zone fall under null."""
    counts = trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("n"))
    keyed = zones.withColumn("service_key", F.lower(strip_whitespace("service_zone")))
    joined = lookup_join(counts, keyed, "PULocationID", "LocationID", "left", columns=["service_key"])
    return (joined.groupBy("service_key").agg(F.sum("n").alias("trips"))
            .orderBy(F.desc("trips"), F.asc_nulls_first("service_key")))


def service_zone_popularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_zone_popularity(_trips(spark, data_dir), _zones(spark, data_dir))


SERVICE_ZONE_POPULARITY_SQL = f"""
WITH {_ZONE_KEYS_SQL}
SELECT lower(regexp_replace(z.service_zone, '^\\s+|\\s+$', '', 'g')) AS service_key, count(*) AS trips
FROM trips t LEFT JOIN zone_keys z ON CAST(t.PULocationID AS BIGINT) = z.zone_key
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST
"""


def dropoff_zone_popularity(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone popularity by dropoff zone id."""
    return zone_popularity(trips, zones, id_col="DOLocationID")


def dropoff_zone_popularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dropoff_zone_popularity(_trips(spark, data_dir), _zones(spark, data_dir))


DROPOFF_ZONE_POPULARITY_SQL = f"""
WITH {_ZONE_KEYS_SQL},
counts AS (SELECT DOLocationID, count(passenger_count) AS passenger_count FROM trips GROUP BY 1)
SELECT c.DOLocationID, c.passenger_count, z.LocationID, z.Borough, z.Zone, z.service_zone
FROM counts c LEFT JOIN zone_keys z ON CAST(c.DOLocationID AS BIGINT) = z.zone_key
ORDER BY c.passenger_count DESC, c.DOLocationID NULLS FIRST, z.LocationID NULLS FIRST
"""


def od_pair_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup and dropoff zone pair with both zone names.

    Pairs are counted first; the zone names are attached to the (at most
    zones squared) pair rows afterwards.
    """
    pairs = trips.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("trips"))
    pickup = zones.select("LocationID", F.col("Zone").alias("pickup_zone"))
    dropoff = zones.select("LocationID", F.col("Zone").alias("dropoff_zone"))
    named = lookup_join(pairs, pickup, "PULocationID", "LocationID", "left", columns=["pickup_zone"])
    named = lookup_join(named, dropoff, "DOLocationID", "LocationID", "left", columns=["dropoff_zone"])
    return (named.select("PULocationID", "DOLocationID", "trips", "pickup_zone", "dropoff_zone")
            .orderBy(F.desc("trips"), F.asc_nulls_first("PULocationID"), F.asc_nulls_first("DOLocationID"),
                     F.asc_nulls_first("pickup_zone"), F.asc_nulls_first("dropoff_zone")))


def od_pair_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return od_pair_counts(_trips(spark, data_dir), _zones(spark, data_dir))


OD_PAIR_COUNTS_SQL = f"""
WITH {_ZONE_KEYS_SQL},
pairs AS (SELECT PULocationID, DOLocationID, count(*) AS trips FROM trips GROUP BY 1, 2)
SELECT p.PULocationID, p.DOLocationID, p.trips, a.Zone AS pickup_zone, b.Zone AS dropoff_zone
FROM pairs p
LEFT JOIN zone_keys a ON CAST(p.PULocationID AS BIGINT) = a.zone_key
LEFT JOIN zone_keys b ON CAST(p.DOLocationID AS BIGINT) = b.zone_key
ORDER BY 3 DESC, 1 NULLS FIRST, 2 NULLS FIRST, 4 NULLS FIRST, 5 NULLS FIRST
"""
