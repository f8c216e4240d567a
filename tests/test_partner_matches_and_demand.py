"""Trips recorded twice, shifts in demand, quiet zones, open data and the
takings ledger."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from meterline.operators.conform import declared_columns
from meterline.operators.matching import match_one_to_one
from meterline.plans import change_points, ledger, open_data, partner_matches
from meterline.sources.readers import load
from meterline.streaming import trip_streams as ts
from tests.conftest import duckdb_over
from tests.helpers import assert_matches_sql, rows_of


@pytest.mark.parametrize("module,name", [(open_data, "publish_open_trips"), (ledger, "partner_takings_ledger")])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_duckdb(spark, data_root, module, name, folder):
    data_dir = os.path.join(data_root, folder)
    assert_matches_sql(getattr(module, f"{name}_job")(spark, data_dir), duckdb_over(data_dir), getattr(module, f"{name.upper()}_SQL"))


def test_published_trips_are_never_alone(spark, small_dir, scratch):
    trips, zones = load(spark, small_dir, "trips"), load(spark, small_dir, "zones")
    withheld = open_data.publish_open_trips(trips, zones, f"{scratch}/open", alike=7)
    published = spark.read.parquet(f"{scratch}/open")
    assert published.count() + withheld == trips.distinct().count()
    assert published.groupBy("level", *open_data.PLACE, *open_data.BOROUGHS).count().where("count < 7").isEmpty()


def test_later_records_leave_booked_days_alone(spark, data_root, scratch):
    feed = load(spark, os.path.join(data_root, "sf0.01"), "trip_feed")
    declared = declared_columns(load(spark, os.path.join(data_root, "sf0.01"), "column_specs"), "trip_feed_v1")
    days = [r[0] for r in feed.select(F.left("sent_at", F.lit(10))).distinct().orderBy(F.left("sent_at", F.lit(10))).collect()]
    middle = days[len(days) // 2]
    early = rows_of(ledger.book_takings(feed.where(F.col("sent_at") < middle), declared, f"{scratch}/ledger"))
    whole = rows_of(ledger.book_takings(feed, declared, f"{scratch}/ledger"))
    assert early and set(early) < set(whole)
    assert sorted(whole, key=repr) == sorted(rows_of(ledger.takings_by_day(feed, declared)), key=repr)
    assert len(rows_of(ledger.book_takings(feed, declared, f"{scratch}/ledger"))) == len(whole)


def greedy(pairs):
    used, found = set(), []
    for rank, a, b in sorted(pairs):
        if ("a", a) not in used and ("b", b) not in used:
            used |= {("a", a), ("b", b)}
            found.append((rank, a, b))
    return found


def test_matching_equals_greedy_choice(spark):
    draw = random.Random(2)
    pairs = [(rank, draw.randrange(30), draw.randrange(30)) for rank in draw.sample(range(10_000), 400)]
    pairs += [(20_000 + i, 100 + i // 2, 100 + (i + 1) // 2) for i in range(12)]  # a chain of choices
    df = spark.createDataFrame(pairs, "rank int, a int, b int")
    assert sorted(map(tuple, match_one_to_one(df, "a", "b", F.col("rank")).collect())) == greedy(pairs)
    assert match_one_to_one(df.limit(0), "a", "b", F.col("rank")).count() == 0


POSSIBLE_SQL = """
SELECT ({gap}) / 1e6 AS gap, p.trip_ref, m.rn
FROM partner p JOIN meter m USING (VendorID, PULocationID, DOLocationID)
WHERE abs(epoch_us(p.tpep_pickup_datetime) - epoch_us(m.tpep_pickup_datetime)) <= 300000000
  AND abs(epoch_us(p.tpep_dropoff_datetime) - epoch_us(m.tpep_dropoff_datetime)) <= 300000000
""".format(gap=" + ".join(f"abs(epoch_us(p.tpep_{e}_datetime) - epoch_us(m.tpep_{e}_datetime))" for e in ("pickup", "dropoff")))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_partner_matches_equal_greedy_choice(spark, data_root, folder, scratch):
    data_dir = os.path.join(data_root, folder)
    trips, feed = load(spark, data_dir, "trips"), load(spark, data_dir, "trip_feed")
    declared = declared_columns(load(spark, data_dir, "column_specs"), "trip_feed_v1")
    valid = feed.where(F.size(partner_matches.malformed_names(feed, declared)) == 0)
    partner_matches.partner_trips(valid, declared, trips.schema, keep=["trip_ref"]).write.parquet(f"{scratch}/partner")
    con = duckdb_over(data_dir)
    con.sql(f"CREATE VIEW partner AS SELECT * FROM '{scratch}/partner/*.parquet'")
    order = ", ".join(f"{c} NULLS FIRST" for c in trips.columns)
    con.sql(f"CREATE TABLE meter AS SELECT *, row_number() OVER (ORDER BY {order}) AS rn FROM (SELECT DISTINCT * FROM trips)")
    chosen = greedy([((gap, ref, rn), ref, rn) for gap, ref, rn in con.sql(POSSIBLE_SQL).fetchall()])
    found = partner_matches.match_partner_trips_job(spark, data_dir).select("trip_ref", "gap_seconds", "tpep_pickup_datetime").collect()
    times = dict(con.sql("SELECT rn, tpep_pickup_datetime FROM meter").fetchall())
    assert chosen or folder == "odd"
    assert sorted(map(tuple, found)) == sorted((ref, rank[0], times[rn]) for rank, ref, rn in chosen)


def plain_split(trips, expected, cost=5.0):
    best = []
    for periods in range(1, len(trips) + 1):
        for starts in combinations(range(1, len(trips)), periods - 1):
            edges = [0, *starts, len(trips)]
            total = sum(cost - (sum(trips[a:b]) * math.log(sum(trips[a:b]) / sum(expected[a:b])) if sum(trips[a:b]) else 0)
                        for a, b in zip(edges, edges[1:]))
            best.append((total, periods, edges[:-1]))
    least = min(best)[0]
    return min(b[1:] for b in best if b[0] <= least + 1e-9)[1]


def test_trips_that_meet_no_other_are_dropped_early(spark):
    rows = spark.range(5000).selectExpr("cast(id % 50 as int) as zone", "if(id % 7 = 0, null, id) as slot", "id")
    others = rows.where("id % 100 = 3").select("zone", "slot")
    matched = set(rows_of(rows.join(others, ["zone", "slot"], "left_semi").select("zone", "slot", "id")))
    kept = set(rows_of(partner_matches.may_meet(rows, others, ["zone", "slot"])))
    assert matched <= kept and len(kept) < len(matched) + 10
    # a table too small for its keys drops fewer rows, but none that has a match
    assert matched <= set(rows_of(partner_matches.may_meet(rows, others, ["zone", "slot"], words=1)))


def test_splits_equal_trying_all():
    draw = random.Random(4)
    for _ in range(40):
        city = [draw.choice([0, 5, 50, 60]) for _ in range(9)]
        trips = [draw.choice([0, c // 5, c // 5, c]) for c in city]
        if sum(trips):
            expected = [sum(trips) * c / sum(city) for c in city]
            assert change_points.best_split(trips, expected) == plain_split(trips, expected)
    assert change_points.best_split([0, 0, 9, 9], [4.5] * 4, 1.0) == [0, 2]


def test_city_wide_swings_start_no_period(spark):
    day = lambda d: dt.datetime(2026, 3, d, 12)
    rows = [(zone, day(d)) for d in range(1, 32) for zone in (1, 2, 3) for _ in range(40 if d % 7 else 4)]
    rows += [(9, day(d)) for d in range(10, 20) for _ in range(8)] + [(None, day(3)), (1, dt.datetime(2026, 4, 1))]
    trips = spark.createDataFrame(rows, "PULocationID int, tpep_pickup_datetime timestamp_ntz")
    found = sorted(map(tuple, change_points.demand_change_points(trips).collect()))
    assert [(r[0], r[1].day, r[2].day, r[3]) for r in found] == [
        (1, 1, 31, 1096), (2, 1, 31, 1096), (3, 1, 31, 1096), (9, 1, 9, 0), (9, 10, 19, 80), (9, 20, 31, 0)]


def test_quiet_zones_for_any_arrival_order(spark, small_dir, scratch):
    trips = load(spark, small_dir, "trips").select("PULocationID", ts.PICKUP)
    first, end, quiet = dt.datetime(2026, 3, 1), dt.datetime(2026, 4, 1), dt.timedelta(minutes=60)
    by_zone = {}
    for zone, at in trips.collect():
        if zone is not None and first <= at < end:
            by_zone.setdefault(zone, set()).add(at)
    newest = max(map(max, by_zone.values()))
    expected = [(z, a, b) for z, times in by_zone.items() for a, b in zip(sorted(times), [*sorted(times)[1:], None]) if (b or newest) - a > quiet]
    for name, parts in (("late", [2, 0, 1]), ("whole", [None])):
        run = ts.StreamRun(f"{scratch}/{name}-state", f"{scratch}/{name}", 4)
        for part in parts:
            rows = trips if part is None else trips.where(F.pmod(F.xxhash64(ts.PICKUP), F.lit(3)) == part)
            rows.write.mode("append").parquet(f"{scratch}/{name}-landing")
            ts.stream_quiet_zones(ts.file_stream(spark, f"{scratch}/{name}-landing", trips.schema, None), run, first, end, quiet)
        assert sorted(map(tuple, ts.read_quiet_zones(spark, run).collect()), key=repr) == sorted(expected, key=repr)
