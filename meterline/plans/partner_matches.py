"""Partner trips that a meter recorded too.

The two sources share no id.  A partner trip and a metered one may be the
same if vendor and zones agree and both ends lie within a few minutes; of the
possible pairs, the closest are taken, and every trip is in one at most.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import duration_micros, floor_div, wall_clock
from meterline.functions.declared_types import DeclaredColumn
from meterline.operators.asof import last_before
from meterline.operators.conform import declared_columns, malformed_names
from meterline.operators.matching import match_one_to_one
from meterline.plans.feed import FEED_SPEC, MALFORMED_FEED_ROW, UPSERT_TRIP_FEED_SQL
from meterline.plans.month_table import partner_trips
from meterline.sources.readers import load

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"
SHARED = ["VendorID", "PULocationID", "DOLocationID"]
MOST_APART = dt.timedelta(minutes=5)
EPOCH = dt.datetime(1970, 1, 1)
# Size of the table of keys that tells which metered trips may have a partner, in words of 64 bits.
KEY_WORDS = 1 << 21


def may_meet(rows: DataFrame, others: DataFrame, keys: list[str], words: int = KEY_WORDS) -> DataFrame:
    """``rows`` without most of those whose ``keys`` no row of ``others`` has.

    The keys of ``others`` are marked in a bit table of bounded size that every
    task gets, so rows are dropped before they are shuffled.  None that has a
    match is; the fuller the table, the more of the rest stay.
    """
    digest = F.xxhash64(*keys)
    word, place = F.pmod(digest, F.lit(words)), F.shiftrightunsigned(digest, 58).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    marked = others.dropna(subset=keys).select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return (rows.withColumn("_word", word).join(F.broadcast(marked), "_word")
            .where(F.col("_bits").bitwiseAND(bit) != 0).select(*rows.columns))


def possible_pairs(trips: DataFrame, partner: DataFrame, apart: dt.timedelta = MOST_APART) -> DataFrame:
    """Every partner trip with every distinct metered trip it may be:
    ``trip_ref``, ``partner_fare``, ``meter`` (the whole trip) and ``gap_seconds``.

    Trips meet in slots of time as wide as the allowed difference, so a busy
    zone's trips are spread over many keys and none is compared with trips
    further away than two slots.  Metered trips without a partner trip near
    are dropped where they are read.
    """
    width = int(apart.total_seconds() * 1_000_000)
    slot = floor_div(duration_micros(wall_clock(EPOCH), PICKUP), width)
    partners = partner.select("trip_ref", F.col("fare_amount").alias("partner_fare"), *SHARED, F.col(PICKUP).alias("_from"),
                              F.col(DROPOFF).alias("_to"), F.explode(F.sequence(slot - 1, slot + 1)).alias("_slot"))
    keys = [*SHARED, "_slot"]
    meters = may_meet(trips.withColumn("_slot", slot), partners, keys).select(*keys, F.struct(*trips.columns).alias("meter"))
    early, late = (F.abs(duration_micros(f"meter.{end}", own)) for end, own in ((PICKUP, "_from"), (DROPOFF, "_to")))
    return (partners.join(meters, keys).where((early <= width) & (late <= width))
            .select("trip_ref", "partner_fare", "meter", ((early + late) / 1_000_000).alias("gap_seconds")).distinct())


def _well_formed(trips: DataFrame, feed: DataFrame, declared: list[DeclaredColumn]) -> DataFrame:
    well_formed = feed.where(F.size(malformed_names(feed, declared)) == 0)
    return partner_trips(well_formed, declared, trips.schema, keep=["trip_ref"])


def match_partner_trips(trips: DataFrame, feed: DataFrame, declared: list[DeclaredColumn],
                        apart: dt.timedelta = MOST_APART) -> DataFrame:
    """One row per partner trip that a meter also recorded, with the metered
    trip's times and zones, both fares and the seconds between them.

    Feed rows with malformed cells are left out, and of each reference the
    latest version counts.  Repeated metered records are one trip.
    """
    partner = _well_formed(trips, feed, declared)
    pairs = match_one_to_one(possible_pairs(trips, partner, apart), "trip_ref", "meter", F.struct("gap_seconds", "trip_ref", "meter"))
    return pairs.select("trip_ref", *[F.col(f"meter.{c}").alias(c) for c in (PICKUP, DROPOFF, *SHARED[1:])],
                        F.col("meter.fare_amount").alias("meter_fare"), "partner_fare", "gap_seconds")


def match_partner_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    trips, feed, specs = (load(spark, data_dir, t) for t in ("trips", "trip_feed", "column_specs"))
    return match_partner_trips(trips, feed, declared_columns(specs, FEED_SPEC))


def previous_partner_pickup(trips: DataFrame, feed: DataFrame, declared: list[DeclaredColumn]) -> DataFrame:
    """For every metered trip the last partner pickup in its zone before its
    own, and the seconds between them: how long the zone was left to meters.

    Of partner pickups at the same time the one with the greatest reference is
    named.  Trips without one before them have nulls.
    """
    pickups = _well_formed(trips, feed, declared).select("PULocationID", PICKUP, "trip_ref")
    found = last_before(trips.select("VendorID", PICKUP, "PULocationID"), pickups, "PULocationID", PICKUP, "partner")
    return found.select("VendorID", PICKUP, "PULocationID", "partner.trip_ref", F.col(f"partner.{PICKUP}").alias("partner_pickup"),
                        (duration_micros(f"partner.{PICKUP}", PICKUP) / 1_000_000).alias("gap_seconds"))


def previous_partner_pickup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    trips, feed, specs = (load(spark, data_dir, t) for t in ("trips", "trip_feed", "column_specs"))
    return previous_partner_pickup(trips, feed, declared_columns(specs, FEED_SPEC))


PREVIOUS_PARTNER_PICKUP_SQL = f"""
WITH well_formed AS (SELECT * FROM trip_feed WHERE NOT ({MALFORMED_FEED_ROW})),
latest AS ({UPSERT_TRIP_FEED_SQL.replace("FROM trip_feed", "FROM well_formed")}),
pickups AS (
  SELECT CAST(pickup_zone AS INTEGER) AS zone, CAST(pickup_time AS TIMESTAMP) AS partner_pickup, max(trip_ref) AS trip_ref
  FROM latest WHERE pickup_zone IS NOT NULL AND pickup_time IS NOT NULL GROUP BY 1, 2
)
SELECT VendorID, tpep_pickup_datetime, PULocationID, trip_ref, partner_pickup,
       (epoch_us(tpep_pickup_datetime) - epoch_us(partner_pickup)) / 1000000 AS gap_seconds
FROM trips ASOF LEFT JOIN pickups ON PULocationID = zone AND tpep_pickup_datetime > partner_pickup
"""
