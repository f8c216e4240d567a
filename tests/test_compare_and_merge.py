"""Set comparisons, reconciliation, slice replacement, deduplication and the
latest-version merge."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from meterline.operators import dedupe
from meterline.plans import feed, redelivery
from meterline.plans.workspace import fresh_table
from meterline.sources import stored
from tests.helpers import rows_of


def test_reconcile_statuses(spark):
    schema = "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID int, fare double"
    t = dt.datetime(2026, 3, 1, 10)
    old = spark.createDataFrame([(1, t, t, 5, 10.0), (1, t, t, 6, 10.0), (1, t, t, 7, 10.0), (1, t, t, 7, 10.0),
                                 (None, t, t, None, 3.0)], schema)
    new = spark.createDataFrame([(1, t, t, 5, 10.0), (1, t, t, 6, 11.0), (1, t, t, 8, 1.0), (None, t, t, None, 3.0)],
                                schema)
    got = {(r.PULocationID, r.status, r.old_rows, r.new_rows) for r in redelivery.reconcile(old, new).collect()}
    assert got == {(5, "same", 1, 1), (6, "changed", 1, 1), (7, "missing", 1, 0), (8, "new", 0, 1),
                   (None, "same", 1, 1)}


def test_replace_slice_is_idempotent(spark, sf_dir):
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet")
    redel = spark.read.parquet(f"{sf_dir}/trip_redelivery.parquet")
    once = redelivery.replace_slice(trips, redel)
    twice = redelivery.replace_slice(once, redel)
    outside = trips.where(~F.coalesce(redelivery.in_window(), F.lit(False)))
    assert once.count() == outside.count() + redel.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.schema == trips.schema


def test_dedupe_law(spark, odd_dir):
    trips = spark.read.parquet(f"{odd_dir}/trips.parquet")
    out = dedupe.dedupe(trips)
    assert out.count() == out.distinct().count()
    assert trips.join(out, [trips[c].eqNullSafe(out[c]) for c in trips.columns], "left_anti").count() == 0


def test_upsert_is_independent_of_batches_and_order(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/trip_feed.parquet")
    whole = feed.upsert_trip_feed(rows)
    rnd = random.Random(3)
    pieces = rows.randomSplit([1.0, 2.0, 1.0], seed=11)
    rnd.shuffle(pieces)
    target = feed.upsert_trip_feed(pieces[0])
    for piece in pieces[1:]:
        target = feed.upsert_trip_feed(piece, target)
    assert target.exceptAll(whole).count() == 0 and whole.exceptAll(target).count() == 0
    again = feed.upsert_trip_feed(rows, whole)
    assert again.exceptAll(whole).count() == 0
    assert whole.count() == rows.select("trip_ref").distinct().count()


def test_latest_tie_break_prefers_greatest_other_columns(spark):
    df = spark.createDataFrame([("r", "2", "a", None), ("r", "2", "b", "x"), ("r", "2", "b", None), ("r", "1", "z", "z")],
                               "k string, v string, a string, b string")
    assert rows_of(dedupe.latest_per_key(df, "k", "v")) == [("r", "2", "b", "x")]


def test_validation_reasons(spark):
    zones = spark.createDataFrame([("1", "B", "Z", "s"), ("2", "B", "Z", "s")],
                                  "LocationID string, Borough string, Zone string, service_zone string")
    schema = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double, PULocationID int"
    ok = (dt.datetime(2026, 3, 5, 10), dt.datetime(2026, 3, 5, 10, 20), 2.0, 1)
    rows = [ok, ok, ok,
            (dt.datetime(2026, 4, 1), dt.datetime(2026, 4, 1, 1), 2.0, 2),
            (dt.datetime(2026, 3, 5, 10), dt.datetime(2026, 3, 5, 9), -1.0, 3),
            (None, dt.datetime(2026, 3, 5, 9), float("nan"), None)]
    trips = spark.createDataFrame(rows, schema)
    got = sorted(tuple(r.reasons) for r in redelivery.validate(trips, zones).collect())
    assert got == sorted([(), ("repeat",), ("repeat",), ("pickup_outside_span",),
                          ("dropoff_before_pickup", "bad_distance", "unknown_pickup_zone"),
                          ("pickup_outside_span", "bad_distance", "unknown_pickup_zone")])


def test_validate_trips_writes_both_tables(spark, sf_dir, scratch):
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet")
    zones = spark.read.parquet(f"{sf_dir}/zones.parquet")
    failing = redelivery.validate_trips(spark, trips, zones, f"{scratch}/validated")
    clean = spark.read.parquet(f"{scratch}/validated/valid")
    assert clean.columns == trips.columns
    assert clean.count() + failing.count() == trips.count()
    assert failing.where(F.size("reasons") == 0).count() == 0
    assert failing.columns == trips.columns + ["reasons"]


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_redelivery_changes_the_stored_table_in_one_step(spark, sf_dir):
    trips, redelivered = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("trips", "trip_redelivery"))
    # a pickup outside the window, made up for the test, must not double either
    stray = redelivered.limit(1).withColumn("tpep_pickup_datetime", F.lit("2026-03-20 10:00:00").cast("timestamp_ntz"))
    redelivered = redelivered.unionByName(stray)
    table = fresh_table("trips")
    redelivery.store_trips(trips, table)
    before = stored.read_stored(spark, table).drop(redelivery.CAME_WITH)
    expected = redelivery.replace_slice(trips, redelivered)
    for _ in range(2):
        assert _same(redelivery.replace_redelivered_slice(spark, table, redelivered), expected)
    assert _same(before, trips)  # a reader that began before the change still sees the old table


def test_batches_merged_into_one_stored_table_all_remain(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/trip_feed.parquet")
    table = fresh_table("feed")
    feed.merge_into_stored(rows.limit(0), table)
    assert stored.read_stored(spark, table).count() == 0
    for piece in rows.randomSplit([1.0, 1.0], seed=5) + [rows]:
        feed.merge_into_stored(piece, table)
    assert _same(stored.read_stored(spark, table), feed.upsert_trip_feed(rows))


def test_a_change_cut_short_leaves_the_stored_table(spark):
    table = fresh_table("t")
    for n in range(1, 6):
        stored.replace_stored(spark.range(n), table)
        with pytest.raises(Exception, match="stopped"):  # a stop made up for the test
            stored.replace_stored(spark.range(9).where(F.raise_error(F.lit("stopped")).isNull()), table)
        assert stored.read_stored(spark, table).count() == n
    assert len(stored._written[table]) <= stored.VERSIONS


def test_many_copies_of_one_record_are_written_by_several_tasks(spark, small_dir):
    trips, zones = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("trips", "zones"))
    copies = trips.limit(1).crossJoin(spark.range(95_000)).drop("id")
    checked = redelivery.validate(copies, zones).withColumn("task", F.spark_partition_id())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = checked.groupBy("task").agg(F.count("*").alias("n"), F.count_if(F.array_contains("reasons", "repeat")).alias("repeats")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) > 2
    assert (sum(r.n for r in found), sum(r.repeats for r in found)) == (95_000, 94_999)


def test_copies_are_counted_after_the_shuffle(spark):
    rows = spark.createDataFrame([(1, 0.0), (1, -0.0), (1, None), (1, None), (2, 0.5)], "a int, b double").repartition(3)
    counted = redelivery.count_copies(rows)
    assert sorted((r.a, r.b, r._copies) for r in counted.collect() if r.b is not None) == [(1, 0.0, 2), (2, 0.5, 1)]
    assert [r._copies for r in counted.where("b is null").collect()] == [2]
    plan = counted._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange"):]
