"""Every trip statistic on a few trips, with the expected rows written out."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterline.plans import trip_stats
from tests.helpers import assert_same_rows


def at(day, hour, minute=0, second=0):
    return dt.datetime(2026, 3, day, hour, minute, second)


SCHEMA = ("VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count int, "
          "trip_distance double, store_and_fwd_flag string, PULocationID int, DOLocationID int, payment_type int, "
          "fare_amount double, tip_amount double, total_amount double")
REPEATED = (1, at(2, 8), at(2, 8, 30), 1, 5.0, "N", 1, 2, 1, 10.0, 2.0, 12.0)
TRIPS = [
    REPEATED, REPEATED,
    (1, at(2, 8, 10), at(2, 8, 9, 30), 0, 0.5, " y ", 2, 2, 1, 20.0, 1.0, 21.0),
    (2, at(9, 8), at(9, 9), None, None, None, 3, 1, 0, 4.0, 0.0, 5.0),
    (2, at(3, 23), at(4, 0), 2, -1.5, "Y", None, 9, 2, -4.0, 0.0, -4.0),
    (2, None, at(5, 10), 3, 5.25, "N", 1, None, None, 6.0, None, None),
]
# Two rows stand for zone 1; 2 March 2026 is a Monday.
ZONES = [("1", "Nord", "Alt", "Yellow"), (" 1 ", "Süd", "Alt B", "Boro"), ("2", "Nord", "Mitte", "YELLOW"), ("3", "West", "Neu", " yellow ")]
D2, D3, D9 = dt.date(2026, 3, 2), dt.date(2026, 3, 3), dt.date(2026, 3, 9)

EXPECTED = {
    "payment_type_mix": [(None, 1, None, None), (0, 1, 5.0, 0.0), (1, 3, 45.0, 5 / 3), (2, 1, -4.0, 0.0)],
    "zone_revenue": [(1, 3, 26.0, 24.0, 8.0), (2, 1, 20.0, 21.0, 21.0), (3, 1, 4.0, 5.0, 5.0), (None, 1, -4.0, -4.0, -4.0)],
    "fare_stats_by_distance": [(None, 1, 4.0, 4.0, 4.0, None), (-1, 1, -4.0, -4.0, -4.0, None), (0, 1, 20.0, 20.0, 20.0, None),
                               (5, 3, 6.0, 10.0, 26 / 3, (16 / 3) ** 0.5)],
    "distance_stats_by_vendor": [(1, 0, 1, 0.5, 0.5, 0.5, None), (1, 5, 2, 5.0, 5.0, 5.0, 0.0), (2, None, 0, None, None, None, None),
                                 (2, -1, 1, -1.5, -1.5, -1.5, None), (2, 5, 1, 5.25, 5.25, 5.25, None)],
    "trip_duration_histogram": [(-1, 1), (30, 2), (60, 2)],
    "hourly_speed_stats": [(8, 2, 10.0, 10.0)],
    "tip_rate_by_zone": [(1, 2, 0.2), (2, 1, 0.05)],
    "forwarded_share_by_vendor": [(1, D2, 3, 1, 3, 1 / 3), (2, D3, 1, 1, 1, 1.0), (2, D9, 1, 0, 0, None)],
    "zone_popularity_by_day": [(D2, 1, 2), (D2, 2, 1), (D3, None, 1), (D9, 3, 0)],
    "hourly_pickup_counts": [(8, 4), (23, 1)],
    "zone_hour_counts": [(None, 23, 1), (1, 8, 2), (2, 8, 1), (3, 8, 1)],
    "daily_hourly_counts": [(D2, 8, 3), (D3, 23, 1), (D9, 8, 1)],
    "weekday_hour_counts": [(1, 8, 4, 2, 2.0), (2, 23, 1, 1, 1.0)],
    "top_zones_per_hour": [(8, 1, 1, 2), (8, 2, 2, 1), (8, 3, 3, 1)],
    "passenger_count_distribution": [(None, 1, 1 / 6), (0, 1, 1 / 6), (1, 2, 1 / 3), (2, 1, 1 / 6), (3, 1, 1 / 6)],
    "vendor_daily_summary": [(1, D2, 3, 2, 45.0), (2, D3, 1, 2, -4.0), (2, D9, 1, 0, 5.0)],
}
EXPECTED_WITH_ZONES = {
    "borough_popularity": [("Nord", 4), ("Süd", 3), (None, 1), ("West", 0)],
    "service_zone_popularity": [("yellow", 5), ("boro", 3), (None, 1)],
    "dropoff_zone_popularity": [(2, 3, "2", "Nord", "Mitte", "YELLOW"), (None, 1, None, None, None, None), (9, 1, None, None, None, None),
                                (1, 0, " 1 ", "Süd", "Alt B", "Boro"), (1, 0, "1", "Nord", "Alt", "Yellow")],
    "od_pair_counts": [(1, 2, 2, "Alt", "Mitte"), (1, 2, 2, "Alt B", "Mitte"), (None, 9, 1, None, None), (1, None, 1, "Alt", None),
                       (1, None, 1, "Alt B", None), (2, 2, 1, "Mitte", "Mitte"), (3, 1, 1, "Neu", "Alt"), (3, 1, 1, "Neu", "Alt B")],
}


@pytest.fixture(scope="module")
def trips(spark):
    return spark.createDataFrame(TRIPS, SCHEMA)


@pytest.mark.parametrize("name", EXPECTED)
def test_statistic(trips, name):
    assert_same_rows(getattr(trip_stats, name)(trips).collect(), EXPECTED[name], ordered=True)


@pytest.mark.parametrize("name", EXPECTED_WITH_ZONES)
def test_statistic_with_zones(spark, trips, name):
    zones = spark.createDataFrame(ZONES, "LocationID string, Borough string, Zone string, service_zone string")
    assert_same_rows(getattr(trip_stats, name)(trips, zones).collect(), EXPECTED_WITH_ZONES[name], ordered=True)


def test_inconsistent_amounts(trips):
    charges = [c for c in trip_stats.CHARGES if c not in trips.columns]
    found = trip_stats.amount_consistency_check(trips.withColumns({c: F.lit(None).cast("double") for c in charges}))
    assert found.columns == [*trips.columns, *charges, "component_sum", "difference"]
    assert_same_rows(found.select("PULocationID", "component_sum", "difference").collect(), [(3, 4.0, 1.0), (1, 6.0, None)])
