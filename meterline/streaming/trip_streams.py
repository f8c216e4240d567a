"""Structured Streaming jobs over arriving trip records and feed rows.

Every job keeps its progress and operator state in a checkpoint folder, so a
stopped job restarted with the same checkpoint neither loses nor counts a
record twice.  Jobs run with the ``availableNow`` trigger by default: they
process everything that has arrived, in micro-batches, and stop; scheduling
them repeatedly, or setting :attr:`StreamRun.every`, keeps results current.

* Aggregates (hourly counts, zone popularity, windowed pickups, the
  late-dropping window count) keep running counts in the state store and
  replace the published catalog table after each batch
  (:mod:`meterline.sources.stored`).
* Deduplication keeps the seen records in state and appends first copies to
  a Parquet table through the file sink, whose commit log makes each batch
  visible completely or not at all.
* Ingest copies records to a Parquet table through the same file sink, and so
  do the pairs of metered and partner trips that may be the same one.
* The watch on quiet zones keeps each zone's first and last pickup per slot of
  time and writes all spells anew after every batch.
* The feed upsert merges each batch into a stored table keyed by
  ``trip_ref``, keeping the latest version of each reference.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.columns import duration_micros, floor_div, hour_of_day, wall_clock
from meterline.functions.declared_types import DeclaredColumn
from meterline.operators.conform import malformed_names
from meterline.plans.feed import merge_into_stored
from meterline.plans.month_table import on_trip_columns
from meterline.plans.partner_matches import DROPOFF, MOST_APART, SHARED
from meterline.plans.reports import attach_zones, render_hourly
from meterline.sources.stored import read_stored, replace_stored

PICKUP = "tpep_pickup_datetime"
# Length of the pickup windows counted by the windowed streams.
WINDOW = "15 minutes"


# Event-time column derived from the wall-clock pickup for watermarks, which
# need a time-zone-aware timestamp.
EVENT_TIME = "_event_time"
EPOCH = dt.datetime(1970, 1, 1)


def with_event_time(trips: DataFrame) -> DataFrame:
    """Adds the pickup as the instant at which UTC clocks show it, so that no
    session zone shifts it where clocks change."""
    return trips.withColumn(EVENT_TIME, F.timestamp_micros(duration_micros(wall_clock(EPOCH), PICKUP)))


def _as_wall_clock(instant: Column) -> Column:
    return wall_clock(EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(instant)


@dataclass
class StreamRun:
    """Where a streaming job keeps its state and its result."""

    checkpoint: str
    # A folder, or the name of a catalog table for jobs that replace their
    # whole result: counts, windows and the feed upsert.
    output: str
    # Partitions of the operator state, fixed when the checkpoint is first
    # used; None keeps the session's spark.sql.shuffle.partitions.
    state_partitions: int | None = None
    # Interval between batches, such as '1 minute', of a job that runs until
    # it is stopped; None processes what has arrived and ends.
    every: str | None = None


def file_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int | None = 1,
                format: str = "parquet") -> DataFrame:
    """Streams the files arriving in ``landing``, ``files_per_batch`` files
    per micro-batch (all new files when None)."""
    reader = spark.readStream.schema(schema).format(format)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing)


# Keeps a stream's state on local disks instead of in the executors' memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # counting rows costs a lookup for each one written
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _run(writer, run: StreamRun, spark: SparkSession, settings: dict[str, str] | None = None) -> None:
    writer = writer.trigger(processingTime=run.every) if run.every else writer.trigger(availableNow=True)
    settings = dict(settings or {})
    if run.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(run.state_partitions)
    # the query copies the settings when it starts; the session keeps its own
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        query = writer.start()
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _publish(result: DataFrame, run: StreamRun) -> None:
    """Replaces the published result; its last step is a sort, whose order
    one file keeps."""
    replace_stored(result.coalesce(1), run.output)


def _published(spark: SparkSession, run: StreamRun, batch_id: int) -> DataFrame | None:
    """What earlier batches published, which only the first may lack."""
    previous = read_stored(spark, run.output)
    if previous is None and batch_id:
        raise RuntimeError(f"table {run.output} of earlier batches is gone; the session needs a catalog that outlives it")
    return previous


def _publish_complete(stream: DataFrame, run: StreamRun, finish) -> None:
    """Runs a complete-mode aggregate and publishes the sorted rows of
    ``finish(batch)`` after every micro-batch."""
    _run(stream.writeStream.outputMode("complete").option("checkpointLocation", run.checkpoint)
         .foreachBatch(lambda batch, batch_id: _publish(finish(batch), run)), run, stream.sparkSession)


def stream_hourly_counts(trips: DataFrame, run: StreamRun, time_col: str | None = None) -> None:
    """Keeps the hour-of-day counts of the arriving records' third column
    (or ``time_col``) as ``'<hour> <count>'`` lines."""
    time_col = time_col or trips.columns[2]
    counts = (trips.select(hour_of_day(time_col).alias("hour")).where(F.col("hour").isNotNull())
              .groupBy("hour").agg(F.count(F.lit(1)).alias("n")))
    _publish_complete(counts, run, render_hourly)


def stream_zone_popularity(trips: DataFrame, zones: DataFrame, run: StreamRun) -> None:
    """Keeps per-pickup-zone counts of recorded passenger counts, with the
    zone attached to the (small) running counts after each batch."""
    counts = trips.groupBy("PULocationID").agg(F.count("passenger_count").alias("passenger_count"))
    _publish_complete(counts, run, lambda batch: attach_zones(batch, zones))


def stream_windowed_pickups(trips: DataFrame, run: StreamRun, window: str = WINDOW) -> None:
    """Counts records per pickup-time window, with unlimited lateness: every
    window stays open, so records arriving days late still count."""
    counts = (trips.where(F.col(PICKUP).isNotNull())
              .groupBy(F.window(PICKUP, window).alias("w")).agg(F.count(F.lit(1)).alias("trips")))
    _publish_complete(counts, run, lambda batch: batch.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trips").orderBy("window_start"))


def quiet_spells(busy: DataFrame, quiet: dt.timedelta) -> DataFrame:
    """What follows each slot with pickups: the zone, its last pickup there
    (``quiet_from``), its next one (``quiet_until``, null if there is none yet)
    and whether more than ``quiet`` lies between, or has passed since."""
    following = F.lead("first").over(Window.partitionBy("PULocationID").orderBy("slot"))
    newest = F.max("last").over(Window.partitionBy())  # a row per zone and slot, not per trip
    return busy.select("PULocationID", F.col("last").alias("quiet_from"), following.alias("quiet_until"), newest.alias("_newest")).select(
        "PULocationID", "quiet_from", "quiet_until",
        (duration_micros("quiet_from", F.coalesce("quiet_until", "_newest")) > quiet // dt.timedelta(microseconds=1)).alias("is_quiet"))


def stream_quiet_zones(trips: DataFrame, run: StreamRun, first: dt.datetime, end: dt.datetime,
                       quiet: dt.timedelta = dt.timedelta(minutes=60)) -> None:
    """Watches for zones without a pickup for more than ``quiet``, among the
    pickups from ``first`` to before ``end``.

    Pickups in one slot as long as ``quiet`` are never that far apart, so the
    first and the last of each slot are all that has to be remembered, and a
    record that arrives late changes them like any other.  Every batch writes
    the spells to a folder of its own, which a repeated batch replaces; read
    the newest with :func:`read_quiet_zones`.
    """
    slot = floor_div(duration_micros(wall_clock(EPOCH), PICKUP), quiet // dt.timedelta(microseconds=1))
    busy = (trips.where(F.col("PULocationID").isNotNull() & (F.col(PICKUP) >= wall_clock(first)) & (F.col(PICKUP) < wall_clock(end)))
            .groupBy("PULocationID", slot.alias("slot")).agg(F.min(PICKUP).alias("first"), F.max(PICKUP).alias("last")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        quiet_spells(batch, quiet).coalesce(1).write.mode("overwrite").parquet(f"{run.output}/batch={batch_id}")

    _run(busy.writeStream.outputMode("complete").option("checkpointLocation", run.checkpoint).foreachBatch(publish), run, trips.sparkSession)


def read_quiet_zones(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The quiet spells after the newest batch: ``PULocationID``,
    ``quiet_from`` and ``quiet_until`` (null while it lasts)."""
    written = spark.read.parquet(run.output)
    newest = written.agg(F.max("batch")).first()[0]
    return written.where((F.col("batch") == newest) & F.col("is_quiet")).select("PULocationID", "quiet_from", "quiet_until")


def stream_late_trip_drop(trips: DataFrame, run: StreamRun, lateness: str = "2 hours", window: str = WINDOW) -> None:
    """Counts records per pickup-time window, dropping records whose pickup
    is more than ``lateness`` behind the newest pickup seen (the watermark).

    Windows older than the watermark are closed and leave the state store,
    so state stays bounded however long the stream runs.  Each batch's
    updated windows are merged into the published result.
    """
    counts = (with_event_time(trips.where(F.col(PICKUP).isNotNull())).withWatermark(EVENT_TIME, lateness)
              .groupBy(F.window(EVENT_TIME, window).alias("w")).agg(F.count(F.lit(1)).alias("trips"))
              .select(_as_wall_clock(F.col("w.start")).alias("window_start"),
                      _as_wall_clock(F.col("w.end")).alias("window_end"), "trips"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read twice below
        try:
            previous = _published(batch.sparkSession, run, batch_id)
            merged = batch if previous is None else (
                previous.join(batch.select("window_start"), "window_start", "left_anti").unionByName(batch))
            _publish(merged.orderBy("window_start"), run)
        finally:
            batch.unpersist()

    _run(counts.writeStream.outputMode("update").option("checkpointLocation", run.checkpoint).foreachBatch(merge),
         run, counts.sparkSession)


def stream_dedupe_trips(trips: DataFrame, run: StreamRun, within: str | None = None) -> None:
    """Passes on the first copy of each record (every column equal, nulls
    equal) and appends it to a Parquet table.

    Without ``within`` every record ever seen stays in state, which makes the
    result exact whatever the delay between copies.  With ``within`` (for
    example ``'3 days'``) a pickup-time watermark bounds the state, and a
    copy arriving later than that is no longer recognised.
    """
    if within:
        deduped = (with_event_time(trips).withWatermark(EVENT_TIME, within).dropDuplicatesWithinWatermark()
                   .drop(EVENT_TIME))
    else:
        deduped = trips.dropDuplicates()
    _run(deduped.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", run.checkpoint).option("path", run.output), run, deduped.sparkSession)


def stream_ingest(trips: DataFrame, run: StreamRun) -> None:
    """Appends every arriving record to a Parquet table exactly once.

    The file sink records each committed batch in the table's metadata log;
    readers list files through that log, so files of a batch cut short are
    never visible and a replayed batch is not written twice.
    """
    _run(trips.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", run.checkpoint).option("path", run.output), run, trips.sparkSession)


def stream_trip_matches(trips: DataFrame, feed: DataFrame, declared: list[DeclaredColumn], run: StreamRun,
                        apart: dt.timedelta = MOST_APART, lateness: str | None = None) -> None:
    """Pairs partner trips with metered ones as both arrive, whichever comes
    first, and appends each pair to a Parquet table once.

    Two records are a pair if vendor and zones agree and both ends lie within
    ``apart``.  Every well-formed version of a partner trip is paired, and
    repeated records give a pair each.  Without ``lateness`` all records wait
    for partners in the state, which is kept on disk, and how they are split
    into batches changes nothing.  With it (for example ``'2 hours'``) those further behind the
    newest pickups leave the state, and later arrivals are dropped.
    """
    width = apart // dt.timedelta(microseconds=1)
    well_formed = feed.where(F.size(malformed_names(feed, declared)) == 0)
    partner = on_trip_columns(well_formed, declared, trips.schema, keep=["trip_ref", "sent_at"])

    def side(records: DataFrame, name: str, slots: Column, *own: Column) -> DataFrame:
        timed = with_event_time(records.where(F.col(PICKUP).isNotNull()))
        if lateness:
            timed = timed.withWatermark(EVENT_TIME, lateness)
        # slots as wide as the allowed difference spread a busy pair of zones over many keys
        return timed.select(*[F.col(c).alias(f"{name}_{c}") for c in (*SHARED, EVENT_TIME, PICKUP, DROPOFF, "fare_amount")],
                            slots.alias(f"{name}_slot"), *own)

    slot = floor_div(duration_micros(wall_clock(EPOCH), PICKUP), width)
    meters = side(trips, "meter", slot)
    partners = side(partner, "partner", F.explode(F.sequence(slot - 1, slot + 1)), F.col("trip_ref"), F.col("sent_at"))
    early, late = (F.abs(duration_micros(f"meter_{end}", f"partner_{end}")) for end in (PICKUP, DROPOFF))
    reach = F.expr(f"INTERVAL '{apart.total_seconds():.6f}' SECOND")
    same = [F.col(f"meter_{c}") == F.col(f"partner_{c}") for c in (*SHARED, "slot")]
    meter_time, partner_time = F.col(f"meter_{EVENT_TIME}"), F.col(f"partner_{EVENT_TIME}")
    pairs = meters.join(partners, [*same, meter_time >= partner_time - reach, meter_time <= partner_time + reach]).where(late <= width)
    found = pairs.select("trip_ref", "sent_at", *[F.col(f"meter_{c}").alias(c) for c in (PICKUP, DROPOFF, *SHARED)],
                         F.col("meter_fare_amount").alias("meter_fare"), F.col("partner_fare_amount").alias("partner_fare"),
                         ((early + late) / 1_000_000).alias("gap_seconds"))
    _run(found.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", run.checkpoint).option("path", run.output), run, trips.sparkSession, STATE_ON_DISK)


def stream_feed_upsert(feed: DataFrame, run: StreamRun) -> None:
    """Merges each batch of feed rows into a stored table keeping the latest
    row per ``trip_ref`` (see :func:`meterline.plans.feed.merge_into_stored`).

    The merge is a maximum, so batch boundaries and arrival order do not
    change the final table, and a replayed batch changes nothing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        _published(batch.sparkSession, run, batch_id)
        merge_into_stored(batch, run.output)

    _run(feed.writeStream.option("checkpointLocation", run.checkpoint).foreachBatch(merge), run, feed.sparkSession)


def read_result(spark: SparkSession, run: StreamRun) -> DataFrame | None:
    """The published result of a job that keeps a stored table."""
    return read_stored(spark, run.output)
