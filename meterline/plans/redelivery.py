"""Comparing, reconciling and applying a vendor's redelivery of trips.

The redelivery re-sends the trips of a pickup window (2026-03-01 to
2026-03-03) with its columns in another order plus ``redelivered_at``.  All
comparisons align it to the trip table's columns by name.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import duration_micros, floor_div, wall_clock
from meterline.operators.compare import except_distinct, side_presence, symmetric_difference, table_diff
from meterline.operators.dedupe import dedupe
from meterline.operators.digests import table_diff_by_digest
from meterline.operators.lookup import keyed_lookup
from meterline.plans import workspace
from meterline.plans.reports import zone_popularity
from meterline.sources.readers import load
from meterline.sources.sinks import write_parquet
from meterline.sources.stored import read_stored, replace_stored

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
# Pickup window [start, end) that the redelivery replaces.
WINDOW_START = dt.datetime(2026, 3, 1)
WINDOW_END = dt.datetime(2026, 3, 4)
# Column of the stored trips that names the window of the redelivery a row came with.
CAME_WITH = "redelivered_for"
# Columns that identify one trip when comparing deliveries.
TRIP_IDENTITY = ["VendorID", PICKUP, DROPOFF, "PULocationID"]


def in_window(start: dt.datetime = WINDOW_START, end: dt.datetime = WINDOW_END):
    """Pickup in [start, end); a null pickup is outside."""
    ts = F.col(PICKUP)
    return (ts >= wall_clock(start)) & (ts < wall_clock(end))


def window_slice(trips: DataFrame) -> DataFrame:
    return trips.where(in_window())


def aligned(redelivery: DataFrame, trips: DataFrame) -> DataFrame:
    """The redelivery on the trip table's columns, matched by name."""
    return redelivery.select(*trips.columns)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "trips"), load(spark, data_dir, "trip_redelivery")


def except_distinct_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records of the window that the redelivery no longer holds."""
    trips, redelivery = _inputs(spark, data_dir)
    return except_distinct(window_slice(trips), aligned(redelivery, trips))


def symmetric_difference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records held by only one of the window and the redelivery."""
    trips, redelivery = _inputs(spark, data_dir)
    return symmetric_difference(window_slice(trips), aligned(redelivery, trips))


def table_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differing distinct records labelled 'missing' or 'extra'."""
    trips, redelivery = _inputs(spark, data_dir)
    return table_diff(window_slice(trips), redelivery)


def redelivery_diff_by_digest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The differing records as ``table_diff_job`` labels them, comparing rows
    only for pickup hours whose digests differ."""
    trips, redelivery = _inputs(spark, data_dir)
    hour = floor_div(duration_micros(wall_clock(WINDOW_START), PICKUP), 3_600_000_000)
    return table_diff_by_digest(window_slice(trips), redelivery, hour)


_TRIP_COLUMNS = ("VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
                 "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
                 "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge")
_WINDOW_SQL = ("SELECT " + _TRIP_COLUMNS + " FROM trips WHERE tpep_pickup_datetime >= TIMESTAMP '2026-03-01 00:00:00' "
               "AND tpep_pickup_datetime < TIMESTAMP '2026-03-04 00:00:00'")
_REDELIVERY_SQL = "SELECT " + _TRIP_COLUMNS + " FROM trip_redelivery"

# DuckDB statements of the three comparisons (EXCEPT is distinct and null-safe).
EXCEPT_DISTINCT_SQL = f"{_WINDOW_SQL}\nEXCEPT\n{_REDELIVERY_SQL}"
SYMMETRIC_DIFFERENCE_SQL = f"({_WINDOW_SQL} EXCEPT {_REDELIVERY_SQL})\nUNION ALL\n({_REDELIVERY_SQL} EXCEPT {_WINDOW_SQL})"
TABLE_DIFF_SQL = (f"SELECT 'missing' AS side, * FROM ({_WINDOW_SQL} EXCEPT {_REDELIVERY_SQL})\nUNION ALL\n"
                  f"SELECT 'extra' AS side, * FROM ({_REDELIVERY_SQL} EXCEPT {_WINDOW_SQL})")
REDELIVERY_DIFF_BY_DIGEST_SQL = TABLE_DIFF_SQL


def reconcile(old: DataFrame, new: DataFrame, identity: list[str] | None = None) -> DataFrame:
    """Classifies each trip identity as same, changed, missing or new.

    ``old_rows`` and ``new_rows`` count the distinct full rows with that
    identity on each side.  First the distinct rows of both sides are found
    with their side flags (one shuffle on all columns), then they are
    counted per identity (a second, smaller shuffle).
    """
    identity = identity or TRIP_IDENTITY
    presence = side_presence(old, new)
    per_trip = presence.groupBy(*identity).agg(
        F.count(F.when(F.col("_in_left"), 1)).alias("old_rows"),
        F.count(F.when(F.col("_in_right"), 1)).alias("new_rows"),
        F.min(F.col("_in_left") & F.col("_in_right")).alias("_all_shared"))
    status = (F.when(F.col("new_rows") == 0, "missing").when(F.col("old_rows") == 0, "new")
              .when(F.col("_all_shared"), "same").otherwise("changed"))
    return per_trip.select(*identity, status.alias("status"), "old_rows", "new_rows")


def reconcile_redelivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    trips, redelivery = _inputs(spark, data_dir)
    return reconcile(window_slice(trips), aligned(redelivery, trips))


RECONCILE_REDELIVERY_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM ({_WINDOW_SQL})), n AS (SELECT DISTINCT * FROM ({_REDELIVERY_SQL})),
oc AS (SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, count(*) AS c FROM o GROUP BY ALL),
nc AS (SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, count(*) AS c FROM n GROUP BY ALL),
sc AS (SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, count(*) AS c
       FROM (SELECT * FROM o INTERSECT SELECT * FROM n) GROUP BY ALL),
ids AS (SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID FROM oc
        UNION SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID FROM nc)
SELECT i.VendorID, i.tpep_pickup_datetime, i.tpep_dropoff_datetime, i.PULocationID,
       CASE WHEN coalesce(nc.c, 0) = 0 THEN 'missing' WHEN coalesce(oc.c, 0) = 0 THEN 'new'
            WHEN oc.c = nc.c AND oc.c = coalesce(sc.c, 0) THEN 'same' ELSE 'changed' END AS status,
       coalesce(oc.c, 0) AS old_rows, coalesce(nc.c, 0) AS new_rows
FROM ids i
LEFT JOIN oc ON i.VendorID IS NOT DISTINCT FROM oc.VendorID AND i.tpep_pickup_datetime IS NOT DISTINCT FROM oc.tpep_pickup_datetime
  AND i.tpep_dropoff_datetime IS NOT DISTINCT FROM oc.tpep_dropoff_datetime AND i.PULocationID IS NOT DISTINCT FROM oc.PULocationID
LEFT JOIN nc ON i.VendorID IS NOT DISTINCT FROM nc.VendorID AND i.tpep_pickup_datetime IS NOT DISTINCT FROM nc.tpep_pickup_datetime
  AND i.tpep_dropoff_datetime IS NOT DISTINCT FROM nc.tpep_dropoff_datetime AND i.PULocationID IS NOT DISTINCT FROM nc.PULocationID
LEFT JOIN sc ON i.VendorID IS NOT DISTINCT FROM sc.VendorID AND i.tpep_pickup_datetime IS NOT DISTINCT FROM sc.tpep_pickup_datetime
  AND i.tpep_dropoff_datetime IS NOT DISTINCT FROM sc.tpep_dropoff_datetime AND i.PULocationID IS NOT DISTINCT FROM sc.PULocationID
"""


def replace_slice(trips: DataFrame, redelivery: DataFrame) -> DataFrame:
    """Trips outside the window (null pickups included) plus every
    redelivered row on the trip table's columns and types.  Applying the
    same redelivery to the result again gives the same table."""
    outside = trips.where(~F.coalesce(in_window(), F.lit(False)))
    return outside.unionByName(aligned(redelivery, trips).select(
        *[F.col(f.name).cast(f.dataType) for f in trips.schema.fields]))


def store_trips(trips: DataFrame, table: str) -> None:
    """Stores delivered trips as a table, with :data:`CAME_WITH` empty."""
    replace_stored(trips.withColumn(CAME_WITH, F.lit(None).cast("string")), table)


def replace_redelivered_slice(spark: SparkSession, table: str, redelivery: DataFrame) -> DataFrame:
    """Replaces the window's trips in the stored table by the redelivery, in
    one step, and returns the trips.

    Redelivered rows are marked, so that applying the redelivery again also
    replaces those with a pickup outside the window.
    """
    window = f"{WINDOW_START:%Y-%m-%d}/{WINDOW_END:%Y-%m-%d}"
    stored = read_stored(spark, table)
    kept = stored.where(~F.coalesce(in_window(), F.lit(False)) & ~F.col(CAME_WITH).eqNullSafe(window))
    fresh = redelivery.withColumn(CAME_WITH, F.lit(window)).select(*[F.col(f.name).cast(f.dataType) for f in stored.schema.fields])
    replace_stored(kept.unionByName(fresh), table)
    return read_stored(spark, table).drop(CAME_WITH)


def replace_redelivered_slice_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Applies the redelivery to the stored trip table and returns the table.

    A table that does not exist yet is first filled from the delivered trips.
    Without a table the replaced trips are written once to a new folder, in
    the order of delivery.
    """
    trips, redelivery = _inputs(spark, data_dir)
    if table is None:
        out = workspace.fresh_path(spark, "trips_version")
        write_parquet(replace_slice(trips, redelivery), out, num_files=None, max_rows_per_file=None)
        return spark.read.parquet(out)
    if read_stored(spark, table) is None:
        store_trips(trips, table)
    return replace_redelivered_slice(spark, table, redelivery)


def redeliver_into_stored_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the delivered trips, replaces the redelivered days in that table
    in one step and returns the table."""
    return replace_redelivered_slice_job(spark, data_dir, workspace.fresh_table("trips_stored"))


REPLACE_REDELIVERED_SLICE_SQL = f"""
SELECT {_TRIP_COLUMNS} FROM trips
WHERE NOT coalesce(tpep_pickup_datetime >= TIMESTAMP '2026-03-01 00:00:00'
                   AND tpep_pickup_datetime < TIMESTAMP '2026-03-04 00:00:00', false)
UNION ALL
{_REDELIVERY_SQL}
"""


def zone_popularity_delta(trips: DataFrame, redelivery: DataFrame) -> DataFrame:
    """Change of per-zone counts (non-null passenger counts) when the
    redelivery replaces its window.

    ``after = before - window + redelivery``, so the trip table is scanned
    once, counting all rows and the window's rows per zone together, and
    the redelivery once; only per-zone counts are joined.
    """
    counted = F.col("passenger_count").isNotNull()
    before = trips.groupBy("PULocationID").agg(
        F.count(F.when(counted, 1)).alias("count_before"),
        F.count(F.when(counted & F.coalesce(in_window(), F.lit(False)), 1)).alias("removed"))
    added = redelivery.groupBy("PULocationID").agg(F.count(F.when(counted, 1)).alias("added"))
    joined = before.join(added, before["PULocationID"].eqNullSafe(added["PULocationID"]), "full_outer").select(
        F.coalesce(before["PULocationID"], added["PULocationID"]).alias("PULocationID"),
        F.coalesce("count_before", F.lit(0)).alias("count_before"),
        F.coalesce("removed", F.lit(0)).alias("removed"),
        F.coalesce("added", F.lit(0)).alias("added"))
    delta = joined.select("PULocationID", "count_before",
                          (F.col("count_before") - F.col("removed") + F.col("added")).alias("count_after"))
    return (delta.withColumn("change", F.col("count_after") - F.col("count_before"))
            .where(F.col("change") != 0)
            .orderBy("change", F.asc_nulls_first("PULocationID")))


def zone_popularity_delta_job(spark: SparkSession, data_dir: str) -> DataFrame:
    trips, redelivery = _inputs(spark, data_dir)
    return zone_popularity_delta(trips, redelivery)


ZONE_POPULARITY_DELTA_SQL = f"""
WITH b AS (SELECT PULocationID, count(passenger_count) AS c FROM trips GROUP BY 1),
a AS (SELECT PULocationID, count(passenger_count) AS c FROM ({REPLACE_REDELIVERED_SLICE_SQL}) GROUP BY 1),
j AS (SELECT coalesce(b.PULocationID, a.PULocationID) AS PULocationID, coalesce(b.c, 0) AS count_before,
             coalesce(a.c, 0) AS count_after
      FROM b FULL OUTER JOIN a ON b.PULocationID IS NOT DISTINCT FROM a.PULocationID)
SELECT PULocationID, count_before, count_after, count_after - count_before AS change
FROM j WHERE count_after <> count_before ORDER BY change, PULocationID NULLS FIRST
"""


def dedupe_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct trip record."""
    return dedupe(load(spark, data_dir, "trips"))


DEDUPE_TRIPS_SQL = "SELECT DISTINCT * FROM trips"


def zone_popularity_deduped_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone popularity after dropping exact repeated trip records."""
    return zone_popularity(dedupe(load(spark, data_dir, "trips")), load(spark, data_dir, "zones"))


ZONE_POPULARITY_DEDUPED_SQL = """
WITH counts AS (
  SELECT PULocationID, count(passenger_count) AS passenger_count FROM (SELECT DISTINCT * FROM trips) GROUP BY 1
), keyed AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(LocationID, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
                 THEN TRY_CAST(regexp_replace(LocationID, '^\\s+|\\s+$', '', 'g') AS BIGINT) END AS zone_key
  FROM zones
)
SELECT c.PULocationID, c.passenger_count, z.LocationID, z.Borough, z.Zone, z.service_zone
FROM counts c LEFT JOIN keyed z ON CAST(c.PULocationID AS BIGINT) = z.zone_key
ORDER BY c.passenger_count DESC, c.PULocationID NULLS FIRST, z.LocationID NULLS FIRST
"""


# ------------------------------------------------------------------ validation

# Validation reasons, in the order they are reported.
REASONS = ["pickup_outside_span", "dropoff_before_pickup", "bad_distance", "unknown_pickup_zone", "repeat"]
# Pickup span [start, end) of the trip month.
SPAN_START = dt.datetime(2026, 3, 1)
SPAN_END = dt.datetime(2026, 4, 1)
# Copies of one record that one task writes in a row.
COPIES_AT_ONCE = 10_000


def count_copies(rows: DataFrame) -> DataFrame:
    """The distinct rows with their number in ``_copies``.

    Identical rows are brought together before they are counted.  Counting
    within the input's partitions first would hold nearly all of their rows in
    memory, since few are copies.
    """
    return rows.repartition(*rows.columns).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))


def validate(trips: DataFrame, zones: DataFrame, once: Column | None = None) -> DataFrame:
    """Adds ``reasons``: the rules each record fails, in :data:`REASONS` order.

    Zone ids are checked against the distinct whole-number keys of the zone
    list, once per distinct record.  Identical records are counted, not
    sorted, and written out again in the end: of k copies, k-1 carry
    'repeat'.  ``once`` limits that rule to the rows for which it is true.
    """
    keys = keyed_lookup(zones, "LocationID", "_zone_key").select("_zone_key").where(
        F.col("_zone_key").isNotNull()).distinct().withColumn("_known", F.lit(True))
    cols = trips.columns
    distinct = count_copies(trips)
    joined = distinct.join(keys, distinct["PULocationID"].cast("bigint") == keys["_zone_key"], "left").drop("_zone_key")
    pickup, dropoff, dist = F.col(PICKUP), F.col(DROPOFF), F.col("trip_distance")
    checks = [
        pickup.isNull() | (pickup < wall_clock(SPAN_START)) | (pickup >= wall_clock(SPAN_END)),
        F.coalesce(dropoff < pickup, F.lit(False)),
        dist.isNull() | F.isnan(dist) | (dist < 0) | (dist > 1000),
        F.col("PULocationID").isNull() | F.col("_known").isNull(),
        (F.col("_copy") > 1) & (F.lit(True) if once is None else once),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(r)) for c, r in zip(checks, REASONS)]), lambda x: x.isNotNull())
    # many copies are written in blocks, which are dealt over all tasks
    block = F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / COPIES_AT_ONCE)))
    blocks = joined.select("*", block.alias("_block")).repartition(*cols, "_block")
    first = F.col("_block") * COPIES_AT_ONCE + 1
    last = F.least(F.col("_copies"), first + COPIES_AT_ONCE - 1)
    copies = blocks.select("*", F.explode(F.sequence(first, last)).alias("_copy"))
    return copies.select(*cols, reasons.alias("reasons"))


def validate_trips(spark: SparkSession, trips: DataFrame, zones: DataFrame, output: str,
                   once: Column | None = None) -> DataFrame:
    """Writes every record once: clean ones, with the trip columns only, to
    ``<output>/valid`` and failing ones with their reasons to
    ``<output>/quarantine``, which is returned read back.

    The checked records are kept for both writes, so trips are read once.
    Neither folder may exist yet.
    """
    checked = validate(trips, zones, once).persist(StorageLevel.DISK_ONLY)
    try:
        checked.where(F.size("reasons") == 0).drop("reasons").write.parquet(f"{output}/valid")
        checked.where(F.size("reasons") > 0).write.parquet(f"{output}/quarantine")
    finally:
        checked.unpersist()
    return spark.read.parquet(f"{output}/quarantine")


def validate_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_trips(spark, load(spark, data_dir, "trips"), load(spark, data_dir, "zones"),
                          workspace.fresh_path(spark, "trips_validated"))


# DuckDB statement of the failing records and their reasons.
VALIDATE_TRIPS_SQL = f"""
WITH keys AS (
  SELECT DISTINCT TRY_CAST(regexp_replace(LocationID, '^\\s+|\\s+$', '', 'g') AS BIGINT) AS zone_key FROM zones
  WHERE regexp_full_match(regexp_replace(LocationID, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {_TRIP_COLUMNS}) AS copy_no FROM trips
), checked AS (
  SELECT n.*, list_filter([
    CASE WHEN tpep_pickup_datetime IS NULL OR tpep_pickup_datetime < TIMESTAMP '2026-03-01 00:00:00'
              OR tpep_pickup_datetime >= TIMESTAMP '2026-04-01 00:00:00' THEN 'pickup_outside_span' END,
    CASE WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'dropoff_before_pickup' END,
    CASE WHEN trip_distance IS NULL OR isnan(trip_distance) OR trip_distance < 0 OR trip_distance > 1000
         THEN 'bad_distance' END,
    CASE WHEN PULocationID IS NULL OR k.zone_key IS NULL THEN 'unknown_pickup_zone' END,
    CASE WHEN copy_no > 1 THEN 'repeat' END], lambda x: x IS NOT NULL) AS reasons
  FROM numbered n LEFT JOIN keys k ON CAST(n.PULocationID AS BIGINT) = k.zone_key
)
SELECT {_TRIP_COLUMNS}, reasons FROM checked WHERE len(reasons) > 0
"""

__all__ = [
    "WINDOW_END",
    "WINDOW_START",
    "dedupe_trips_job",
    "except_distinct_job",
    "reconcile",
    "reconcile_redelivery_job",
    "replace_redelivered_slice",
    "replace_redelivered_slice_job",
    "replace_slice",
    "store_trips",
    "symmetric_difference_job",
    "table_diff_job",
    "validate",
    "validate_trips",
    "validate_trips_job",
    "zone_popularity_deduped_job",
    "zone_popularity_delta",
    "zone_popularity_delta_job",
]
