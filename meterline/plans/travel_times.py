"""Travel times between every two zones, also where no trip was recorded."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import duration_micros
from meterline.operators.lookup import keyed_lookup
from meterline.plans.distributions import MAX_TRAVEL_MINUTES
from meterline.plans.workspace import shared_root
from meterline.sources.readers import load

FROM, TO = "PULocationID", "DOLocationID"
# Trips that an estimate from other zones counts for beside a pair's own, and
# that the mean of all trips counts for beside a zone's own.
PRIOR_TRIPS = 5.0
FACTORS = 8
SEED = 7


def observed_times(trips: DataFrame) -> DataFrame:
    """Trips with a plausible duration per pair of zones, and the mean
    logarithm of their minutes."""
    minutes = duration_micros("tpep_pickup_datetime", "tpep_dropoff_datetime") / F.lit(60_000_000.0)
    usable = (trips.where(F.col(FROM).isNotNull() & F.col(TO).isNotNull()).select(FROM, TO, minutes.alias("minutes"))
              .where((F.col("minutes") > 0) & (F.col("minutes") <= MAX_TRAVEL_MINUTES)))
    return usable.groupBy(FROM, TO).agg(F.count(F.lit(1)).alias("trips"), F.avg(F.log("minutes")).alias("time"))


def _offsets(pairs: DataFrame, zone: str, left: Column, name: str) -> DataFrame:
    """How far each zone's trips lie from what is expected of them."""
    return pairs.groupBy(F.col(zone).alias(f"{name}_zone")).agg(
        (F.sum(F.col("trips") * left) / (F.sum("trips") + PRIOR_TRIPS)).alias(name))


def unseen_pair_travel_times(trips: DataFrame, zones: DataFrame, factors: int = FACTORS) -> DataFrame:
    """The typical minutes from every listed zone to every other and to
    itself, with the number of trips seen between them.

    A pair's time is the mean of all trips, changed by how slow trips from the
    one zone and to the other are, and by what a factorisation of the table of
    pairs finds the two zones to have in common with others.  The more trips a
    pair has itself, the more their own mean counts.  Means are taken over
    logarithms, so that a few very long trips do not lead.  Without any trip
    all times are null.
    """
    shared_root(trips.sparkSession)
    pairs = observed_times(trips).checkpoint()  # a row per pair of zones
    listed = keyed_lookup(zones, "LocationID", "_zone_key").select("_zone_key").where(F.col("_zone_key").isNotNull()).distinct()
    # the result has a row for every two zones, so the zone list is paired with itself
    asked = listed.withColumnRenamed("_zone_key", FROM).crossJoin(listed.withColumnRenamed("_zone_key", TO))
    mean = pairs.agg(F.sum(F.col("trips") * F.col("time")) / F.sum("trips")).first()[0]
    if mean is None:
        return asked.select(FROM, TO, F.lit(0).cast("long").alias("trips"), F.lit(None).cast("double").alias("minutes"))

    start = _offsets(pairs, FROM, F.col("time") - mean, "start")
    known = pairs.join(start, F.col(FROM) == F.col("start_zone")).drop("start_zone")
    end = _offsets(known, TO, F.col("time") - mean - F.col("start"), "end")
    rest = known.join(end, F.col(TO) == F.col("end_zone")).select(FROM, TO, (F.col("time") - mean - F.col("start") - F.col("end")).alias("rest"))
    model = ALS(rank=factors, regParam=0.1, userCol=FROM, itemCol=TO, ratingCol="rest", seed=SEED).fit(rest)

    own = pairs.select(F.col(FROM).alias("_from"), F.col(TO).alias("_to"), "trips", "time")
    joined = (asked.join(start, F.col(FROM) == F.col("start_zone"), "left").join(end, F.col(TO) == F.col("end_zone"), "left")
              .join(model.userFactors.toDF("_user", "_u"), F.col(FROM) == F.col("_user"), "left")
              .join(model.itemFactors.toDF("_item", "_v"), F.col(TO) == F.col("_item"), "left")
              .join(own, (F.col(FROM) == F.col("_from")) & (F.col(TO) == F.col("_to")), "left"))
    shared = F.aggregate(F.zip_with("_u", "_v", lambda u, v: u.cast("double") * v), F.lit(0.0), lambda a, b: a + b)
    expected = F.lit(mean) + sum((F.coalesce(c, F.lit(0.0)) for c in (F.col("start"), F.col("end"), shared)), F.lit(0.0))
    count = F.coalesce("trips", F.lit(0))
    blended = (count * F.coalesce("time", F.lit(0.0)) + PRIOR_TRIPS * expected) / (count + PRIOR_TRIPS)
    return joined.select(FROM, TO, count.alias("trips"), F.exp(blended).alias("minutes"))


def unseen_pair_travel_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unseen_pair_travel_times(load(spark, data_dir, "trips"), load(spark, data_dir, "zones"))
