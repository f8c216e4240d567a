"""The fastest way between zones, also through other zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.plans.travel_times import FROM, TO, observed_times
from meterline.plans.workspace import shared_root
from meterline.sources.readers import load


def fastest_routes(legs: DataFrame) -> DataFrame:
    """The least seconds from every node to each that it reaches, given
    ``start``, ``end`` and ``seconds`` (whole and above 0) of single legs.

    Returns ``start``, ``end``, ``seconds`` and ``via``, the first stop on the
    way: the end itself if no detour is faster, else the smallest of equally
    good ones.  Each pass joins routes end to end, which doubles the legs they
    may have, until no route gets shorter.
    """
    shared_root(legs.sparkSession)
    legs = (legs.where("start != end").groupBy("start", "end").agg(F.min("seconds").cast("long").alias("seconds"))).checkpoint()
    best, seen = legs, None
    while (state := best.agg(F.count("*"), F.sum("seconds")).first()) != seen:
        seen = state
        best = best.unionByName(_end_to_end(best, best).drop("via")).groupBy("start", "end").agg(F.min("seconds").alias("seconds")).checkpoint()
    ways = legs.withColumn("via", F.col("end")).unionByName(_end_to_end(legs, best))
    first = (ways.join(best, ["start", "end", "seconds"], "left_semi").groupBy("start", "end", "seconds")
             .agg(F.min(F.when(F.col("via") == F.col("end"), F.col("via"))).alias("direct"), F.min("via").alias("via")))
    return first.select("start", "end", "seconds", F.coalesce("direct", "via").alias("via"))


def _end_to_end(first: DataFrame, rest: DataFrame) -> DataFrame:
    onward = rest.select(F.col("start").alias("via"), F.col("end").alias("last"), F.col("seconds").alias("more"))
    return (first.join(onward, F.col("end") == F.col("via")).where("start != last")
            .select("start", F.col("last").alias("end"), (F.col("seconds") + F.col("more")).alias("seconds"), "via"))


def fastest_zone_routes(trips: DataFrame, least_trips: int = 3) -> DataFrame:
    """For every two zones joined by trips, directly or through others, the
    ``seconds`` of the fastest way, its first stop ``via`` and the
    ``direct_seconds`` (null without enough trips).

    A leg takes the typical time of its trips, if there are ``least_trips``.
    Where a way through other zones is faster, the direct one is slow for its
    place in the city, or was rarely driven.
    """
    shared_root(trips.sparkSession)
    legs = (observed_times(trips).where(F.col("trips") >= least_trips)
            .select(F.col(FROM).alias("start"), F.col(TO).alias("end"),
                    F.greatest(F.round(F.exp("time") * 60), F.lit(1)).cast("long").alias("seconds")).checkpoint())
    direct = legs.withColumnRenamed("seconds", "direct_seconds")
    return (fastest_routes(legs).join(direct, ["start", "end"], "left")
            .select(F.col("start").alias(FROM), F.col("end").alias(TO), "seconds", "via", "direct_seconds"))


def fastest_zone_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fastest_zone_routes(load(spark, data_dir, "trips"))
