"""Checks of the zone lookup itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import whole_number
from meterline.functions.text import folded_key
from meterline.sources.readers import load


def zone_name_conflicts(zones: DataFrame) -> DataFrame:
    """Zone names (trimmed, case-folded) that stand under two or more
    distinct LocationID values, with those ids as text in numeric order."""
    keyed = zones.select(folded_key("Zone").alias("zone_key"),
                         F.struct(whole_number("LocationID").alias("num"), F.col("LocationID").alias("id")).alias("e"))
    grouped = keyed.where(F.col("zone_key").isNotNull()).groupBy("zone_key").agg(
        F.array_sort(F.collect_set("e")).alias("entries"))
    return (grouped.select("zone_key", F.transform("entries", lambda e: e["id"]).alias("location_ids"))
            .withColumn("id_count", F.size("location_ids").cast("int"))
            .where(F.col("id_count") >= 2).orderBy("zone_key"))


def zone_name_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_name_conflicts(load(spark, data_dir, "zones"))
