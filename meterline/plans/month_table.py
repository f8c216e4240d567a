"""The month's one clean trip table, from meters and the partner feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.declared_types import DeclaredColumn, parse_text
from meterline.operators.conform import MALFORMED_COLUMNS, declared_columns, malformed_names, parse_typed_columns
from meterline.plans import workspace
from meterline.plans.feed import FEED_SPEC, MALFORMED_FEED_ROW, UPSERT_TRIP_FEED_SQL, upsert_trip_feed
from meterline.plans.redelivery import REPLACE_REDELIVERED_SLICE_SQL, replace_slice, validate_trips
from meterline.sources.readers import load

# Trip columns that the partner feed holds under other names.
RENAMED = {"VendorID": "vendor_code", "PULocationID": "pickup_zone", "DOLocationID": "dropoff_zone"}
TIMES = {"tpep_pickup_datetime": "pickup_time", "tpep_dropoff_datetime": "dropoff_time"}


def partner_trips(valid: DataFrame, declared: list[DeclaredColumn], trips: T.StructType,
                  keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Well-formed feed rows, the latest per ``trip_ref``, as
    :func:`on_trip_columns` gives them."""
    return on_trip_columns(upsert_trip_feed(valid), declared, trips, keep)


def on_trip_columns(valid: DataFrame, declared: list[DeclaredColumn], trips: T.StructType,
                    keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Well-formed feed rows on the trip columns, after the feed's own columns
    in ``keep``.

    Times keep their clock time.  Columns that the feed lacks are null.
    """
    clocks = {name: parse_text(F.col(text), T.TimestampNTZType()) for name, text in TIMES.items()}
    typed = parse_typed_columns(valid.withColumns(clocks), declared)
    flag = F.when(F.col("store_and_fwd"), "Y").when(~F.col("store_and_fwd"), "N")

    def value(name: str):
        if name == "store_and_fwd_flag":
            return flag
        source = name if name in TIMES else RENAMED.get(name, name)
        return F.col(source) if source in typed.columns else F.lit(None)

    return typed.select(*keep, *[value(f.name).cast(f.dataType).alias(f.name) for f in trips.fields])


def consolidate_trips(spark: SparkSession, trips: DataFrame, redelivery: DataFrame, feed: DataFrame, zones: DataFrame,
                      declared: list[DeclaredColumn], output: str) -> DataFrame:
    """Writes the clean trips of all sources and returns them.

    Metered trips are taken with the redelivered days replaced.  Of the
    partner feed, rows with malformed cells go to ``<output>/feed_quarantine``,
    and each reference gives its latest well-formed version.  All rows are
    then validated: clean ones go to ``<output>/valid`` and the others, with
    their reasons, to ``<output>/quarantine``.  Only among metered trips are
    identical rows repeats; every partner reference is a trip of its own.
    """
    flagged = feed.withColumn(MALFORMED_COLUMNS, malformed_names(feed, declared))
    flagged.where(F.size(MALFORMED_COLUMNS) > 0).write.parquet(f"{output}/feed_quarantine")
    valid = flagged.where(F.size(MALFORMED_COLUMNS) == 0).drop(MALFORMED_COLUMNS)
    rows = replace_slice(trips, redelivery).select(F.lit("meter").alias("source"), "*").unionByName(
        partner_trips(valid, declared, trips.schema).select(F.lit("partner").alias("source"), "*"))
    validate_trips(spark, rows, zones, output, once=F.col("source") == "meter")
    return spark.read.parquet(f"{output}/valid")


def consolidate_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    trips, redelivery, feed, zones, specs = (
        load(spark, data_dir, t) for t in ("trips", "trip_redelivery", "trip_feed", "zones", "column_specs"))
    return consolidate_trips(spark, trips, redelivery, feed, zones, declared_columns(specs, FEED_SPEC),
                             workspace.fresh_path(spark, "trips_month"))


CONSOLIDATE_TRIPS_SQL = f"""
WITH well_formed AS (SELECT * FROM trip_feed WHERE NOT ({MALFORMED_FEED_ROW})),
latest AS ({UPSERT_TRIP_FEED_SQL.replace("FROM trip_feed", "FROM well_formed")}),
keys AS (
  SELECT DISTINCT TRY_CAST(regexp_replace(LocationID, '^\\s+|\\s+$', '', 'g') AS BIGINT) AS zone_key FROM zones
  WHERE regexp_full_match(regexp_replace(LocationID, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
), collected AS (
  SELECT DISTINCT 'meter' AS source, NULL AS trip_ref, * FROM ({REPLACE_REDELIVERED_SLICE_SQL})
  UNION ALL
  SELECT 'partner', trip_ref, CAST(vendor_code AS INTEGER), CAST(pickup_time AS TIMESTAMP), CAST(dropoff_time AS TIMESTAMP),
         CAST(passenger_count AS INTEGER), CAST(CAST(trip_distance AS REAL) AS DOUBLE), NULL,
         CASE WHEN lower(store_and_fwd) IN ('true', 't', 'yes', 'y', '1') THEN 'Y' WHEN store_and_fwd IS NOT NULL THEN 'N' END,
         CAST(pickup_zone AS INTEGER), CAST(dropoff_zone AS INTEGER), CAST(payment_type AS INTEGER),
         CAST(CAST(fare_amount AS DECIMAL(8,2)) AS DOUBLE), NULL, NULL, CAST(CAST(tip_amount AS DECIMAL(8,2)) AS DOUBLE),
         NULL, NULL, CAST(total_amount AS DOUBLE), NULL
  FROM latest
)
SELECT * EXCLUDE (trip_ref) FROM collected
WHERE tpep_pickup_datetime >= TIMESTAMP '2026-03-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2026-04-01 00:00:00'
  AND NOT coalesce(tpep_dropoff_datetime < tpep_pickup_datetime, false)
  AND trip_distance BETWEEN 0 AND 1000 AND PULocationID IN (SELECT zone_key FROM keys)
"""
