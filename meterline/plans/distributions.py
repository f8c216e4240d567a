"""Distance percentiles, distinct pair estimates, heavy-hitter zones and a
sampled histogram."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.columns import duration_micros, pickup_date, truncate_bucket
from meterline.operators.percentiles import approx_percentiles, exact_percentiles
from meterline.sources.readers import load

PICKUP = "tpep_pickup_datetime"
# Fractions reported by the distance percentile reports.
DISTANCE_FRACTIONS = [0.5, 0.9, 0.99]


def distance_percentiles_by_zone(trips: DataFrame, partitions: int | None = None) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile trip distance per
    pickup zone id (null its own), over non-null, non-NaN distances."""
    return (exact_percentiles(trips, "PULocationID", "trip_distance", DISTANCE_FRACTIONS, partitions, "trips")
            .orderBy(F.asc_nulls_first("PULocationID")))


def distance_percentiles_by_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distance_percentiles_by_zone(load(spark, data_dir, "trips"))


_RANKED_SQL = """
WITH v AS (SELECT PULocationID, trip_distance AS d FROM trips WHERE trip_distance IS NOT NULL AND NOT isnan(trip_distance)),
r AS (SELECT PULocationID, d, row_number() OVER (PARTITION BY PULocationID ORDER BY d) AS rn,
             count(*) OVER (PARTITION BY PULocationID) AS n FROM v)
SELECT PULocationID, max(n) AS trips,
       min(d) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50,
       min(d) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90,
       min(d) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99
FROM r GROUP BY 1 ORDER BY 1 NULLS FIRST
"""
# DuckDB statement of the exact nearest-rank percentiles.
DISTANCE_PERCENTILES_BY_ZONE_SQL = _RANKED_SQL


def approx_distance_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile distance per pickup zone
    id, each within ``n / accuracy`` ranks of the exact one."""
    return (approx_percentiles(trips, "PULocationID", "trip_distance", DISTANCE_FRACTIONS, accuracy, "trips")
            .orderBy(F.asc_nulls_first("PULocationID")))


def approx_distance_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distance_quantiles(load(spark, data_dir, "trips"))


def approx_distinct_od_pairs_per_day(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (pickup, dropoff) zone pairs per pickup date, from
    HyperLogLog++ sketches merged across partitions (relative standard
    deviation ``rsd``)."""
    rows = trips.where(F.col(PICKUP).isNotNull() & F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    return (rows.groupBy(pickup_date(PICKUP).alias("pickup_date"))
            .agg(F.approx_count_distinct(F.struct("PULocationID", "DOLocationID"), rsd).cast("double").alias("est_pairs"))
            .orderBy("pickup_date"))


def approx_distinct_od_pairs_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_od_pairs_per_day(load(spark, data_dir, "trips"))


def heavy_hitter_zones(trips: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Pickup zone ids holding at least ``threshold`` of all trips.

    Zone ids are few, so per-zone counts are exact and cheap: a partial
    aggregate leaves one row per zone and partition before the shuffle.
    Shares are therefore exact; the total is a window over the per-zone rows.
    """
    counts = trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("n"))
    shares = counts.withColumn("est_share", F.col("n") / F.sum("n").over(Window.partitionBy()))
    return (shares.where(F.col("PULocationID").isNotNull() & (F.col("est_share") >= threshold))
            .select("PULocationID", "est_share").orderBy(F.desc("est_share"), "PULocationID"))


def heavy_hitter_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitter_zones(load(spark, data_dir, "trips"))


HEAVY_HITTER_ZONES_SQL = """
SELECT PULocationID, est_share FROM (
  SELECT PULocationID, count(*) / sum(count(*)) OVER () AS est_share FROM trips GROUP BY 1
) WHERE PULocationID IS NOT NULL AND est_share >= 0.01 ORDER BY est_share DESC, PULocationID
"""


def sampled_distance_histogram(trips: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Trips per whole-mile distance bucket estimated from a Bernoulli sample
    of ``fraction`` of the rows, scaled up by ``1 / fraction``.

    Sampling is the point of this report: it reads every row but keeps only
    the sampled ones, trading exactness for a smaller aggregation.
    """
    sampled = trips.sample(withReplacement=False, fraction=fraction, seed=seed)
    return (sampled.select(truncate_bucket("trip_distance").alias("distance"))
            .groupBy("distance").agg(F.count(F.lit(1)).alias("sampled_trips"))
            .withColumn("est_trips", F.col("sampled_trips") / F.lit(fraction))
            .orderBy(F.asc_nulls_first("distance")))


def sampled_distance_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampled_distance_histogram(load(spark, data_dir, "trips"))


# Longest trip, in minutes, counted as a plausible travel time.
MAX_TRAVEL_MINUTES = 24 * 60


def zone_pair_travel_times(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Travel time in minutes per pickup and dropoff zone pair: the number
    of trips with a plausible duration (above 0, at most a day) and the
    estimated median and 90th percentile, each within ``n / accuracy`` ranks
    of the exact one.

    Quantile sketches merge in a partial aggregate, so a busy pair costs one
    sketch per input partition rather than one task holding all its trips.
    """
    minutes = duration_micros(PICKUP, "tpep_dropoff_datetime") / F.lit(60_000_000.0)
    usable = (trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
              .select("PULocationID", "DOLocationID", minutes.alias("minutes"))
              .where((F.col("minutes") > 0) & (F.col("minutes") <= MAX_TRAVEL_MINUTES)))
    return (usable.groupBy("PULocationID", "DOLocationID")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.percentile_approx("minutes", [0.5, 0.9], accuracy).alias("q"))
            .select("PULocationID", "DOLocationID", "trips",
                    F.col("q")[0].alias("median_minutes"), F.col("q")[1].alias("p90_minutes"))
            .orderBy("PULocationID", "DOLocationID"))


def zone_pair_travel_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_pair_travel_times(load(spark, data_dir, "trips"))
