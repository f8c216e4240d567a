"""Streaming jobs: records arrive as files in table order, the job is run,
stopped and restarted on the same checkpoint; the final result equals the
batch report, however the records were split."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterline.operators.conform import declared_columns, malformed_names
from meterline.operators.dedupe import dedupe
from meterline.plans import feed
from meterline.plans.month_table import on_trip_columns
from meterline.plans.workspace import fresh_table
from meterline.streaming import trip_streams as ts


def _land(df, landing, pieces, parts):
    """Appends order-preserving pieces of ``df`` to ``landing``."""
    seq = df.withColumn("_seq", F.monotonically_increasing_id())
    bounds = seq.approxQuantile("_seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for p in pieces:
        cond = F.lit(True)
        if edges[p] is not None:
            cond = cond & (F.col("_seq") >= edges[p])
        if edges[p + 1] is not None:
            cond = cond & (F.col("_seq") < edges[p + 1])
        seq.where(cond).drop("_seq").coalesce(1).write.mode("append").parquet(landing)


def _run_with_restart(spark, source, scratch, job, parts=3, split=(1,), output=None):
    landing, run = f"{scratch}/landing", ts.StreamRun(f"{scratch}/checkpoint", output or fresh_table("out"))
    arrivals = [list(range(0, split[0])), list(range(split[0], parts))]
    for arrival in arrivals:
        _land(source, landing, arrival, parts)
        job(ts.file_stream(spark, landing, source.schema, files_per_batch=1), run)
    return run


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def trips(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/trips.parquet")


def test_stream_windowed_pickups(spark, trips, scratch):
    run = _run_with_restart(spark, trips, scratch, ts.stream_windowed_pickups)
    got = ts.read_result(spark, run)
    expected = (trips.where(F.col("tpep_pickup_datetime").isNotNull())
                .groupBy(F.window("tpep_pickup_datetime", "15 minutes").alias("w"))
                .agg(F.count(F.lit(1)).alias("trips"))
                .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trips"))
    assert _same(got, expected)
    assert got.where(F.minute("window_start") % 15 != 0).count() == 0


def test_stream_dedupe_and_ingest(spark, trips, scratch):
    run = _run_with_restart(spark, trips, f"{scratch}/d", ts.stream_dedupe_trips, output=f"{scratch}/d/out")
    assert _same(spark.read.parquet(run.output), dedupe(trips))
    run = _run_with_restart(spark, trips, f"{scratch}/i", ts.stream_ingest, output=f"{scratch}/i/out")
    assert _same(spark.read.parquet(run.output), trips)


def test_stream_late_drop_counts_no_more_than_all(spark, trips, scratch):
    run = _run_with_restart(spark, trips, scratch, ts.stream_late_trip_drop)
    got = ts.read_result(spark, run)
    assert got.agg(F.sum("trips")).first()[0] <= trips.where(F.col("tpep_pickup_datetime").isNotNull()).count()
    assert got.select("window_start").distinct().count() == got.count()


def test_stream_feed_upsert(spark, small_dir, scratch):
    rows = spark.read.parquet(f"{small_dir}/trip_feed.parquet")
    run = _run_with_restart(spark, rows, scratch, ts.stream_feed_upsert, parts=4, split=(2,))
    assert _same(ts.read_result(spark, run), feed.upsert_trip_feed(rows))


def test_ingest_survives_a_batch_cut_short(spark, trips, scratch):
    """The first attempt fails inside a micro-batch (tasks of the same batch
    may already have written files); the restart must still leave every
    record exactly once."""
    landing, run = f"{scratch}/landing", ts.StreamRun(f"{scratch}/checkpoint", f"{scratch}/out")
    _land(trips, landing, [0, 1, 2], 3)
    doomed = sorted(f for f in os.listdir(landing) if f.endswith(".parquet"))[1]

    @F.udf("boolean")
    def fail_on(path):
        if path.endswith(doomed):
            raise RuntimeError("stopped during the write")  # a stop made up for the test
        return True

    stream = ts.file_stream(spark, landing, trips.schema, files_per_batch=3)
    with pytest.raises(Exception):
        ts.stream_ingest(stream.where(fail_on(F.input_file_name())), run)
    assert not os.path.exists(f"{run.output}/_spark_metadata/0")  # the batch never committed
    ts.stream_ingest(ts.file_stream(spark, landing, trips.schema, files_per_batch=3), run)
    assert _same(spark.read.parquet(run.output), trips)


def test_late_records_beyond_the_allowed_lateness_are_dropped(spark, scratch):
    import datetime as dt

    schema = "tpep_pickup_datetime timestamp_ntz, n int"
    t = dt.datetime(2026, 3, 5)
    landing, run = f"{scratch}/landing", ts.StreamRun(f"{scratch}/checkpoint", fresh_table("out"))
    first = spark.createDataFrame([(t.replace(hour=10), 1), (t.replace(hour=12, minute=10), 2)], schema)
    second = spark.createDataFrame([(t.replace(hour=8), 3), (t.replace(hour=12, minute=20), 4)], schema)
    for batch in (first, second):
        batch.coalesce(1).write.mode("append").parquet(landing)
        ts.stream_late_trip_drop(ts.file_stream(spark, landing, first.schema, files_per_batch=1), run,
                                 lateness="2 hours")
    got = {(r.window_start.hour, r.window_start.minute): r.trips for r in ts.read_result(spark, run).collect()}
    assert got == {(10, 0): 1, (12, 0): 1, (12, 15): 1}


def test_windows_keep_wall_clock_times_where_clocks_change(spark, scratch):
    import datetime as dt

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:20 does not exist on New York's clocks on this day
        rows = spark.createDataFrame([("2026-03-08 02:20:00",), ("2026-03-08 03:20:00",)], "t string").select(
            F.col("t").cast("timestamp_ntz").alias("tpep_pickup_datetime"))
        rows.write.parquet(f"{scratch}/landing")
        run = ts.StreamRun(f"{scratch}/checkpoint", fresh_table("out"))
        ts.stream_late_trip_drop(ts.file_stream(spark, f"{scratch}/landing", rows.schema, None), run)
        got = [tuple(r) for r in ts.read_result(spark, run).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [(dt.datetime(2026, 3, 8, h, 15), dt.datetime(2026, 3, 8, h, 30), 1) for h in (2, 3)]


def test_a_lost_table_of_earlier_windows_stops_the_stream(spark, trips, scratch):
    run = _run_with_restart(spark, trips, scratch, ts.stream_late_trip_drop)
    spark.sql(f"DROP TABLE {run.output}")
    _land(trips, f"{scratch}/landing", [0], 3)
    with pytest.raises(Exception, match="is gone"):
        ts.stream_late_trip_drop(ts.file_stream(spark, f"{scratch}/landing", trips.schema), run)


def _feed_rows(spark, small_dir):
    """A few hundred trips and partner records of some of them, made up for
    the test: minutes off, sent in two versions, some malformed."""
    trips = spark.read.parquet(f"{small_dir}/trips.parquet").where("PULocationID is not null").orderBy(ts.PICKUP, ts.DROPOFF, "total_amount").limit(300)
    stored = spark.read.parquet(f"{small_dir}/trip_feed.parquet")
    minutes = lambda column, add: F.date_format(F.col(column) + F.make_interval(mins=add), "yyyy-MM-dd HH:mm:ss")
    number = F.pmod(F.xxhash64(*trips.columns), F.lit(9))
    made = {"trip_ref": F.concat(F.lit("T"), F.xxhash64(*trips.columns)), "vendor_code": F.col("VendorID"),
            "pickup_zone": F.col("PULocationID"), "dropoff_zone": F.col("DOLocationID"),
            "pickup_time": minutes(ts.PICKUP, number.cast("int")), "dropoff_time": minutes(ts.DROPOFF, F.lit(-2)),
            "fare_amount": F.when(number == 4, "much").otherwise("9.5"), "sent_at": minutes(ts.DROPOFF, F.lit(1))}
    feed_rows = trips.select(*[made.get(c, F.lit(None)).cast("string").alias(c) for c in stored.columns])
    return trips, feed_rows.unionByName(feed_rows.where(number == 1))


def test_stream_trip_matches_whatever_arrives_first(spark, small_dir, scratch):
    trips, feed_rows = _feed_rows(spark, small_dir)
    trips.write.parquet(f"{scratch}/trips")
    feed_rows.write.parquet(f"{scratch}/feed")
    trips, feed_rows = spark.read.parquet(f"{scratch}/trips"), spark.read.parquet(f"{scratch}/feed")
    declared = declared_columns(spark.read.parquet(f"{small_dir}/column_specs.parquet"), feed.FEED_SPEC)
    partner = on_trip_columns(feed_rows.where(F.size(malformed_names(feed_rows, declared)) == 0), declared, trips.schema, ["trip_ref"]).collect()
    near = lambda a, b: abs((a - b).total_seconds()) <= 300
    expected = sorted((p.trip_ref, t[ts.PICKUP]) for p in partner for t in trips.collect()
                      if all(p[c] == t[c] for c in ts.SHARED) and near(p[ts.PICKUP], t[ts.PICKUP]) and near(p[ts.DROPOFF], t[ts.DROPOFF]))
    assert len(expected) > 100
    orders = {"feed_first": [("feed", 0), ("feed", 1), ("trips", 0), ("trips", 1)], "mixed": [("trips", 1), ("feed", 0), ("trips", 0), ("feed", 1)]}
    for name, arrivals in orders.items():
        run = ts.StreamRun(f"{scratch}/{name}-state", f"{scratch}/{name}", 4)
        for table in ("trips", "feed"):
            os.makedirs(f"{scratch}/{name}-{table}")
        for table, part in arrivals:
            rows = trips if table == "trips" else feed_rows
            rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == part).write.mode("append").parquet(f"{scratch}/{name}-{table}")
            ts.stream_trip_matches(*(ts.file_stream(spark, f"{scratch}/{name}-{t}", df.schema, None) for t, df in (("trips", trips), ("feed", feed_rows))),
                                   declared, run)
        assert sorted((r.trip_ref, r[ts.PICKUP]) for r in spark.read.parquet(run.output).collect()) == expected


def test_stream_trip_matches_forgets_late_records(spark, small_dir, scratch):
    trips, feed_rows = _feed_rows(spark, small_dir)
    declared = declared_columns(spark.read.parquet(f"{small_dir}/column_specs.parquet"), feed.FEED_SPEC)
    newest = trips.limit(1).withColumn(ts.PICKUP, F.lit("2031-01-01").cast("timestamp_ntz"))
    last = feed_rows.limit(1).withColumn("pickup_time", F.lit("2031-01-01 00:00:00")).withColumn("fare_amount", F.lit("1"))
    run = ts.StreamRun(f"{scratch}/state", f"{scratch}/out", 4)
    for trip_rows, sent in ((newest, last), (newest, last), (trips, feed_rows)):
        trip_rows.write.mode("append").parquet(f"{scratch}/trips")
        sent.write.mode("append").parquet(f"{scratch}/feed")
        ts.stream_trip_matches(ts.file_stream(spark, f"{scratch}/trips", trips.schema, None),
                               ts.file_stream(spark, f"{scratch}/feed", feed_rows.schema, None), declared, run, lateness="2 hours")
    assert spark.read.parquet(run.output).where(F.year(ts.PICKUP) < 2031).isEmpty()
    # the state is a database on disk, whose changes the checkpoint keeps, and the session's own setting stays
    assert list(Path(run.checkpoint, "state").rglob("*.changelog")) and not list(Path(run.checkpoint, "state").rglob("*.delta"))
    assert "RocksDB" not in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
