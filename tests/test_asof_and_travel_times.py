"""The last event before each row, and travel times between all zones."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from meterline.operators.asof import last_before
from meterline.plans import partner_matches, travel_times
from tests.conftest import duckdb_over
from tests.helpers import assert_matches_sql, rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_previous_partner_pickup_matches_duckdb(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_matches_sql(partner_matches.previous_partner_pickup_job(spark, data_dir), duckdb_over(data_dir), partner_matches.PREVIOUS_PARTNER_PICKUP_SQL)


def test_last_before_equals_a_plain_search_for_a_busy_key(spark):
    random.seed(2)
    key = lambda: random.choice([1, 1, 1, 1, 2, 3, None])
    at = lambda: random.choice([None, *range(300)])
    rows = [(i, key(), at()) for i in range(2000)]
    events = [(key(), at(), random.randrange(5)) for _ in range(150)]
    found = last_before(spark.createDataFrame(rows, "id int, k int, at int"), spark.createDataFrame(events, "k int, at int, v int"), "k", "at")
    expected = []
    for i, k, t in rows:
        earlier = [(a, v) for of, a, v in events if None not in (of, a, k, t) and of == k and a < t]
        expected.append((i, k, t, max(earlier, default=None)))
    assert sorted(rows_of(found)) == sorted(expected)
    none = last_before(spark.createDataFrame(rows, "id int, k int, at int"), spark.createDataFrame([], "k int, at int, v int"), "k", "at")
    assert none.where("last is null").count() == 2000


def test_unseen_pairs_are_closer_than_the_zones_means(spark):
    random.seed(3)
    zones = range(1, 41)
    side = {z: random.choice([-1, 1]) for z in zones}  # crossing the river takes longer
    minutes = {(a, b): math.exp(2.5 + 0.01 * a - 0.6 * side[a] * side[b]) for a in zones for b in zones}
    held_out = set(random.sample(sorted(minutes), 400))
    start = dt.datetime(2026, 3, 2, 8)
    trips = [(a, b, start, start + dt.timedelta(minutes=m * random.uniform(0.9, 1.1)))
             for (a, b), m in minutes.items() if (a, b) not in held_out for _ in range(3)]
    trips = spark.createDataFrame(trips, "PULocationID int, DOLocationID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    listed = spark.createDataFrame([(str(z),) for z in [*zones, 99, 10**12]] + [("x",), (None,)], "LocationID string")
    found = {(r.PULocationID, r.DOLocationID): r for r in travel_times.unseen_pair_travel_times(trips, listed).collect()}
    assert len(found) == 42 * 42 and all(r.minutes > 0 for r in found.values())
    error = sum(abs(math.log(found[p].minutes / minutes[p])) for p in held_out) / len(held_out)
    assert all(found[p].trips == 0 for p in held_out)
    assert error < 0.2  # the zones' means alone are off by about 0.6
    nothing = travel_times.unseen_pair_travel_times(trips.limit(0), listed)
    assert nothing.where(F.col("minutes").isNull()).count() == 42 * 42
