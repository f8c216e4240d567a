"""Jobs over the partner trip feed and the zone lookup as declared by the
column specs: typing, defaults, conforming with a quarantine, parse-error
counts, and keeping the latest version of each trip reference."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions import declared_types as d
from meterline.operators.conform import (
    add_default_columns,
    conform_to_schema,
    declared_columns,
    parse_error_counts,
    parse_typed_columns,
    split_malformed,
)
from meterline.operators.dedupe import latest_per_key, merge_latest
from meterline.plans import workspace
from meterline.sources.readers import load
from meterline.sources.sinks import write_parquet
from meterline.sources.stored import read_stored, replace_stored

FEED_SPEC = "trip_feed_v1"
ZONES_SPEC = "zones_v1"
# Time at which defaults for missing date and timestamp columns are taken.
DEFAULT_AS_OF = dt.datetime(2026, 4, 1, 0, 0, 0)


def _feed_and_spec(spark: SparkSession, data_dir: str, spec: str = FEED_SPEC):
    return load(spark, data_dir, "trip_feed"), declared_columns(load(spark, data_dir, "column_specs"), spec)


def parse_typed_columns_job(spark: SparkSession, data_dir: str, spec: str = FEED_SPEC,
                            strict: bool = False) -> DataFrame:
    """Types the trip feed by the spec's headers; malformed cells become null
    (or fail the job with ``strict``)."""
    feed, declared = _feed_and_spec(spark, data_dir, spec)
    return parse_typed_columns(feed, declared, strict)


def add_default_columns_job(spark: SparkSession, data_dir: str, spec: str = FEED_SPEC,
                            as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Appends the spec's columns the feed lacks, holding their defaults."""
    feed, declared = _feed_and_spec(spark, data_dir, spec)
    return add_default_columns(feed, declared, as_of)


def conform_to_schema_job(spark: SparkSession, data_dir: str, spec: str = FEED_SPEC,
                          as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Conforms the feed to the spec: typed, ordered, missing ones defaulted."""
    feed, declared = _feed_and_spec(spark, data_dir, spec)
    return conform_to_schema(feed, declared, as_of)


def conform_trip_feed(spark: SparkSession, feed: DataFrame, specs: DataFrame, valid_path: str, quarantine_path: str,
                      spec: str = FEED_SPEC, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Ingests the feed: valid rows to a typed table, malformed rows (original
    text plus their malformed column names) to a quarantine table.  Returns
    the typed table read back."""
    valid, quarantine = split_malformed(feed, declared_columns(specs, spec), as_of)
    write_parquet(valid, valid_path, num_files=None, max_rows_per_file=None)
    write_parquet(quarantine, quarantine_path, num_files=None, max_rows_per_file=None)
    return spark.read.parquet(valid_path)


def conform_trip_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_trip_feed(spark, load(spark, data_dir, "trip_feed"), load(spark, data_dir, "column_specs"),
                             workspace.fresh_path(spark, "trip_feed_typed"),
                             workspace.fresh_path(spark, "trip_feed_quarantine"))


def trip_feed_quarantine_job(spark: SparkSession, data_dir: str, spec: str = FEED_SPEC,
                             as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Feed rows with at least one malformed cell: their original text and
    the names of the malformed columns in spec order (``malformed_columns``).
    Together with :func:`conform_trip_feed`'s valid rows they make up the
    whole feed."""
    feed, declared = _feed_and_spec(spark, data_dir, spec)
    return split_malformed(feed, declared, as_of)[1]


def trip_feed_parse_errors_job(spark: SparkSession, data_dir: str, spec: str = FEED_SPEC) -> DataFrame:
    """Null and malformed cell counts per feed column."""
    feed, declared = _feed_and_spec(spark, data_dir, spec)
    return parse_error_counts(feed, declared)


def zones_typed_job(spark: SparkSession, data_dir: str, spec: str = ZONES_SPEC) -> DataFrame:
    """Types the text zone lookup by its spec, so zone ids become integers."""
    declared = declared_columns(load(spark, data_dir, "column_specs"), spec)
    return parse_typed_columns(load(spark, data_dir, "zones"), declared)


def upsert_trip_feed(feed: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Merges feed rows into a table of the latest row per ``trip_ref``.

    The latest row has the greatest ``sent_at`` (fixed-width text, so text
    order is time order); rows tied on it are compared on the remaining
    columns in table order, nulls lowest.  Taking that maximum is
    associative, commutative and idempotent, so any split of the feed into
    batches, in any order, and any rerun give the same table.
    """
    return merge_latest(target, feed, "trip_ref", "sent_at") if target is not None else \
        latest_per_key(feed, "trip_ref", "sent_at")


def merge_into_stored(feed: DataFrame, table: str,
                      merge: Callable[[DataFrame, DataFrame | None], DataFrame] = upsert_trip_feed) -> None:
    """Merges feed rows into the stored table keyed by ``trip_ref``; ``merge``
    says what the table keeps of its own rows and the new ones.

    The table is replaced in one step.  Merging the same rows again leaves it
    as it is.
    """
    replace_stored(merge(feed, read_stored(feed.sparkSession, table)), table)


def upsert_trip_feed_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merges the feed into the stored table (by default a new one) and
    returns the table."""
    table = table or workspace.fresh_table("trip_feed_latest")
    merge_into_stored(load(spark, data_dir, "trip_feed"), table)
    return read_stored(spark, table)


# DuckDB statement of the latest row per trip reference.
UPSERT_TRIP_FEED_SQL = """
SELECT trip_ref, vendor_code, pickup_time, dropoff_time, passenger_count, trip_distance, pickup_zone, dropoff_zone,
       payment_type, fare_amount, tip_amount, total_amount, store_and_fwd, sent_at, driver_note
FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_ref ORDER BY sent_at DESC, vendor_code DESC NULLS LAST,
           pickup_time DESC NULLS LAST, dropoff_time DESC NULLS LAST, passenger_count DESC NULLS LAST,
           trip_distance DESC NULLS LAST, pickup_zone DESC NULLS LAST, dropoff_zone DESC NULLS LAST,
           payment_type DESC NULLS LAST, fare_amount DESC NULLS LAST, tip_amount DESC NULLS LAST,
           total_amount DESC NULLS LAST, store_and_fwd DESC NULLS LAST, driver_note DESC NULLS LAST) AS rn
  FROM trip_feed
) WHERE rn = 1
"""

__all__ = [
    "add_default_columns_job",
    "conform_to_schema_job",
    "conform_trip_feed",
    "conform_trip_feed_job",
    "merge_into_stored",
    "parse_typed_columns_job",
    "trip_feed_parse_errors_job",
    "trip_feed_quarantine_job",
    "upsert_trip_feed",
    "upsert_trip_feed_job",
    "zones_typed_job",
]


# ---------------------------------------------------------------- DuckDB statements
# The headers of spec 'trip_feed_v1' in position order, and the columns the
# trip feed holds, as the DuckDB statements below state their results.
FEED_V1_HEADERS = [
    "trip_ref STRING", "vendor_code BYTE", "pickup_time TIMESTAMP", "dropoff_time TIMESTAMP",
    "passenger_count SMALLINT", "trip_distance REAL", "pickup_zone INT", "dropoff_zone integer",
    "payment_type TINYINT", "fare_amount DECIMAL(8,2)", "tip_amount decimal(8,2)", "total_amount  DOUBLE",
    "store_and_fwd BOOLEAN", "sent_at TIMESTAMP", "driver_note TEXT", "service_date DATE", "shared_ride BOOLEAN",
    "airport_fee FLOAT", "raw_payload BINARY", "batch_no BIGINT", "surcharge_total NUMERIC",
]
FEED_COLUMNS = ["trip_ref", "vendor_code", "pickup_time", "dropoff_time", "passenger_count", "trip_distance",
                "pickup_zone", "dropoff_zone", "payment_type", "fare_amount", "tip_amount", "total_amount",
                "store_and_fwd", "sent_at", "driver_note"]


def _duck_typed(name: str, type_word: str) -> str | None:
    """DuckDB expression typing text column ``name``; None for text."""
    dtype = d.spark_type(type_word)
    c = f'"{name}"'
    ints = {"tinyint": "TINYINT", "smallint": "SMALLINT", "int": "INTEGER", "bigint": "BIGINT"}
    simple = dtype.simpleString()
    if simple == "string":
        return None
    if simple in ints:
        return f"CASE WHEN regexp_full_match({c}, '{d.INTEGER_TEXT[1:-2]}') THEN TRY_CAST({c} AS {ints[simple]}) END"
    if simple in ("float", "double"):
        target = "REAL" if simple == "float" else "DOUBLE"
        return f"CASE WHEN regexp_full_match({c}, '{d.NUMBER_TEXT[1:-2]}') THEN TRY_CAST({c} AS {target}) END"
    if simple.startswith("decimal"):
        return f"CASE WHEN regexp_full_match({c}, '{d.NUMBER_TEXT[1:-2]}') THEN TRY_CAST({c} AS {simple.upper()}) END"
    if simple == "boolean":
        yes = ", ".join(f"'{w}'" for w in d.TRUE_WORDS)
        no = ", ".join(f"'{w}'" for w in d.FALSE_WORDS)
        return f"CASE WHEN lower({c}) IN ({yes}) THEN true WHEN lower({c}) IN ({no}) THEN false END"
    if simple == "date":
        return f"CASE WHEN regexp_full_match({c}, '{d.DATE_TEXT[1:-2]}') THEN TRY_CAST({c} AS DATE) END"
    if simple == "timestamp":
        return f"CASE WHEN regexp_full_match({c}, '{d.TIMESTAMP_TEXT[1:-2]}') THEN TRY_CAST({c} AS TIMESTAMP) END"
    if simple == "binary":
        return f"encode({c})"
    raise ValueError(simple)


def _duck_default(type_word: str) -> str:
    simple = d.spark_type(type_word).simpleString()
    as_of = DEFAULT_AS_OF.strftime("%Y-%m-%d %H:%M:%S")
    return {
        "boolean": "false", "tinyint": "CAST(0 AS TINYINT)", "smallint": "CAST(0 AS SMALLINT)",
        "int": "CAST(0 AS INTEGER)", "bigint": "CAST(0 AS BIGINT)", "float": "CAST(0 AS REAL)",
        "double": "CAST(0 AS DOUBLE)", "date": f"CAST(TIMESTAMP '{as_of}' AS DATE)",
        "timestamp": f"TIMESTAMP '{as_of}'", "binary": "''::BLOB", "string": "''",
    }.get(simple, f"CAST(0 AS {simple.upper()})")


def _spec():
    return [d.parse_header(h) for h in FEED_V1_HEADERS]


def _typed_select(name: str, word: str) -> str:
    expr = _duck_typed(name, word)
    return f'{expr or chr(34) + name + chr(34)} AS "{name}"'


_TYPED = ", ".join(_typed_select(h.name, h.type_word) for h in _spec() if h.name in FEED_COLUMNS)
_DEFAULTS = ", ".join(f'{_duck_default(h.type_word)} AS "{h.name}"' for h in _spec() if h.name not in FEED_COLUMNS)
_CONFORMED = ", ".join(_typed_select(h.name, h.type_word) if h.name in FEED_COLUMNS
                       else f'{_duck_default(h.type_word)} AS "{h.name}"' for h in _spec())
_BAD = [(h.name, f'("{h.name}" IS NOT NULL AND {_duck_typed(h.name, h.type_word)} IS NULL)')
        for h in _spec() if h.name in FEED_COLUMNS and _duck_typed(h.name, h.type_word)]

# DuckDB condition that a feed row has a malformed cell.
MALFORMED_FEED_ROW = " OR ".join(b for _, b in _BAD)
# DuckDB statement of the feed typed by spec trip_feed_v1 (lenient).
PARSE_TYPED_COLUMNS_SQL = f"SELECT {_TYPED} FROM trip_feed"
# DuckDB statement of the feed with the spec's missing columns defaulted.
ADD_DEFAULT_COLUMNS_SQL = f"SELECT *, {_DEFAULTS} FROM trip_feed"
# DuckDB statement of the feed conformed to spec trip_feed_v1.
CONFORM_TO_SCHEMA_SQL = f"SELECT {_CONFORMED} FROM trip_feed"
# DuckDB statement of the conformed feed rows without a malformed cell.
CONFORM_TRIP_FEED_SQL = f"SELECT {_CONFORMED} FROM trip_feed WHERE NOT ({MALFORMED_FEED_ROW})"
# DuckDB statement of the quarantined feed rows and their malformed columns.
TRIP_FEED_QUARANTINE_SQL = (
    "SELECT * FROM (SELECT *, list_filter(["
    + ", ".join(f"CASE WHEN {b} THEN '{n}' END" for n, b in _BAD)
    + "], lambda x: x IS NOT NULL) AS malformed_columns FROM trip_feed) WHERE len(malformed_columns) > 0")
# DuckDB statement of the per-column null and malformed cell counts.
TRIP_FEED_PARSE_ERRORS_SQL = " UNION ALL ".join(
    f"SELECT '{h.name}' AS column_name, '{h.type_word}' AS declared_type, "
    f'count(*) FILTER (WHERE "{h.name}" IS NULL) AS null_cells, '
    + (f"count(*) FILTER (WHERE {dict(_BAD)[h.name]}) AS malformed_cells" if h.name in dict(_BAD)
       else "CAST(0 AS BIGINT) AS malformed_cells")
    + " FROM trip_feed"
    for h in _spec() if h.name in FEED_COLUMNS)
# DuckDB statement of the zone lookup typed by spec zones_v1.
ZONES_TYPED_SQL = ("SELECT CASE WHEN regexp_full_match(LocationID, '[+-]?[0-9]+') THEN TRY_CAST(LocationID AS INTEGER) END "
                   "AS LocationID, Borough, Zone, service_zone FROM zones")
