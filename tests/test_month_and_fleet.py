"""The month's clean trip table, the partner feed's history and the number of
trips under way at once."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from meterline.plans import feed_history, fleet, month_table
from meterline.plans.feed import merge_into_stored, upsert_trip_feed
from meterline.plans.workspace import fresh_table
from meterline.sources.stored import read_stored
from tests.conftest import duckdb_over
from tests.helpers import assert_matches_sql, rows_of

JOBS = [(fleet, "concurrent_trips"), (feed_history, "trip_feed_history"), (month_table, "consolidate_trips")]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_duckdb(spark, data_root, module, name, folder):
    data_dir = os.path.join(data_root, folder)
    assert_matches_sql(getattr(module, f"{name}_job")(spark, data_dir), duckdb_over(data_dir),
                       getattr(module, f"{name.upper()}_SQL"), ordered=name == "concurrent_trips")


def test_trips_under_way(spark):
    at = lambda *t: dt.datetime(2026, 3, *t)
    rows = [(1, at(1, 9, 30), at(1, 10)), (1, at(1, 9, 30), at(1, 10)),  # one trip, delivered twice
            (2, at(1, 10), at(1, 12, 15)),  # begins as the first ends
            (3, at(1, 10, 30), at(1, 11)), (4, at(1, 10, 59, 59), at(1, 11, 0, 1)),
            (5, at(2, 8), at(2, 8)), (6, at(2, 8), at(2, 7)), (7, at(3, 8), at(4, 8, 0, 1)), (8, at(1, 9), None)]
    trips = spark.createDataFrame(rows, "id int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    second = round(1 / 3600, 9)
    assert rows_of(fleet.concurrent_trips(trips)) == [
        (at(1, 9), 1, 0.5), (at(1, 10), 3, round(1.5 + second, 9)), (at(1, 11), 2, round(1 + second, 9)), (at(1, 12), 1, 0.25)]


def test_history_does_not_depend_on_batches(spark, small_dir):
    feed = spark.read.parquet(f"{small_dir}/trip_feed.parquet")
    whole = feed_history.trip_feed_history(feed)
    table = fresh_table("history")
    for piece in [*feed.randomSplit([1.0, 1.0], seed=9), feed]:
        merge_into_stored(piece, table, merge=feed_history.trip_feed_history)
    stored = read_stored(spark, table)
    assert stored.exceptAll(whole).isEmpty() and whole.exceptAll(stored).isEmpty()
    current, latest = whole.where("is_current").drop(*feed_history.SPAN_COLUMNS), upsert_trip_feed(feed)
    assert current.exceptAll(latest).isEmpty() and latest.exceptAll(current).isEmpty()


def test_late_version_corrects_spans(spark):
    schema = "trip_ref string, sent_at string, note string"
    known = feed_history.trip_feed_history(spark.createDataFrame(
        [("r", "2026-03-01 10:00:00", "a"), ("r", "2026-03-03 10:00:00", "c"), ("s", "2026-03-01 10:00:00", None)], schema))
    late = spark.createDataFrame([("r", "2026-03-01 11:00:00", "b"), ("r", "2026-03-01 11:00:00", None)], schema)
    got = feed_history.trip_feed_history(late, known).orderBy("trip_ref", "version")
    assert rows_of(got) == [
        ("r", "2026-03-01 10:00:00", "a", 1, "2026-03-01 11:00:00", False),
        ("r", "2026-03-01 11:00:00", "b", 2, "2026-03-03 10:00:00", False),
        ("r", "2026-03-03 10:00:00", "c", 3, None, True), ("s", "2026-03-01 10:00:00", None, 1, None, True)]


def test_kept_and_rejected_rows_add_up(spark, small_dir, scratch):
    from meterline.operators.conform import declared_columns
    from meterline.plans.feed import FEED_SPEC, conform_trip_feed
    from meterline.plans.redelivery import replace_slice

    trips, redelivery, feed, zones, specs = (
        spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("trips", "trip_redelivery", "trip_feed", "zones", "column_specs"))
    kept = month_table.consolidate_trips(spark, trips, redelivery, feed, zones, declared_columns(specs, FEED_SPEC), f"{scratch}/m")
    rejected = spark.read.parquet(f"{scratch}/m/quarantine")
    partners = conform_trip_feed(spark, feed, specs, f"{scratch}/typed", f"{scratch}/bad").select("trip_ref").distinct().count()
    assert kept.count() + rejected.count() == replace_slice(trips, redelivery).count() + partners
    assert rejected.where((F.col("source") == "partner") & F.array_contains("reasons", "repeat")).isEmpty()
