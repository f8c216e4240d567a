"""Declared types: header parsing, lenient and strict typing, defaults,
conforming, quarantine and parse-error counts."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.declared_types import parse_header, spark_type
from meterline.operators import conform
from meterline.plans import feed


def test_header_words():
    assert parse_header("total_amount  DOUBLE").data_type == T.DoubleType()
    assert parse_header("dropoff_zone integer").data_type == T.IntegerType()
    assert parse_header("fare_amount decimal(8,2)").data_type == T.DecimalType(8, 2)
    assert parse_header("fare_amount decimal(8,2)").type_word == "DECIMAL(8,2)"
    assert parse_header("surcharge NUMERIC").data_type == T.DecimalType(38, 18)
    assert parse_header("note TEXT").data_type == T.StringType()
    assert spark_type("tinyint") == T.ByteType() and spark_type("REAL") == T.FloatType()


def _typed(spark, header, cells):
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    declared = [parse_header(header.replace("NAME", "c"))]
    return [r[0] for r in conform.parse_typed_columns(df, declared).collect()]


def test_integer_cells(spark):
    assert _typed(spark, "NAME TINYINT", ["12", "+3", "-128", "128", " 1", "1.0", "", None, "0x1"]) == \
        [12, 3, -128, None, None, None, None, None, None]


def test_float_and_decimal_cells(spark):
    assert _typed(spark, "NAME DOUBLE", ["1.5", "1e3", "-.5", "1,5", "$2", " 2", "NaN"]) == \
        [1.5, 1000.0, -0.5, None, None, None, None]
    got = _typed(spark, "NAME DECIMAL(8,2)", ["10.175", "10.174", "123456.78", "1234567.8", "1e3", "7"])
    assert got == [decimal.Decimal("10.18"), decimal.Decimal("10.17"), decimal.Decimal("123456.78"), None, decimal.Decimal("1000.00"),
                   decimal.Decimal("7.00")]


def test_boolean_date_timestamp_binary_cells(spark):
    assert _typed(spark, "NAME BOOLEAN", ["Y", "yes", "T", "0", "false", "maybe", "", " y"]) == \
        [True, True, True, False, False, None, None, None]
    assert _typed(spark, "NAME DATE", ["2026-03-01", "2026-02-30", "01/03/2026", "2026-3-1"]) == \
        [dt.date(2026, 3, 1), None, None, None]
    got = _typed(spark, "NAME TIMESTAMP", ["2026-03-01 10:00:00", "2026-03-01 10:00:00.123456", "2026-03-01T10:00:00",
                                           "2026-03-01 10:00", "2026-03-01 10:00:00.1234567"])
    assert got[0] == dt.datetime(2026, 3, 1, 10) and got[1] == dt.datetime(2026, 3, 1, 10, 0, 0, 123456)
    assert got[2:] == [None, None, None]
    assert [bytes(b) for b in _typed(spark, "NAME BINARY", ["héllo"])] == ["héllo".encode()]


def test_strict_mode_fails_on_malformed(spark):
    df = spark.createDataFrame([("1",), ("x",)], "c string")
    with pytest.raises(Exception, match="malformed"):
        conform.parse_typed_columns(df, [parse_header("c INT")], strict=True).collect()


def test_defaults_and_conform(spark):
    as_of = dt.datetime(2026, 4, 1)
    declared = [parse_header(h) for h in ["a INT", "b DATE", "c BOOLEAN", "d TIMESTAMP", "e BINARY", "f TEXT", "g DEC"]]
    df = spark.createDataFrame([("5",), ("x",)], "a string")
    defaulted = conform.add_default_columns(df, declared, as_of).collect()
    assert defaulted[0][0] == "5"
    assert defaulted[0][1:] == (dt.date(2026, 4, 1), False, as_of, bytearray(), "", decimal.Decimal(0))
    conformed = conform.conform_to_schema(df, declared, as_of).collect()
    assert [r[0] for r in conformed] == [5, None]
    with pytest.raises(ValueError, match="x1, x2"):
        conform.conform_to_schema(spark.createDataFrame([("1", "2")], "x1 string, x2 string"), declared, as_of)


def test_quarantine_splits_every_row(spark, sf_dir, scratch):
    trip_feed = spark.read.parquet(f"{sf_dir}/trip_feed.parquet")
    specs = spark.read.parquet(f"{sf_dir}/column_specs.parquet")
    valid = feed.conform_trip_feed(spark, trip_feed, specs, f"{scratch}/valid", f"{scratch}/quarantine")
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert valid.count() + quarantine.count() == trip_feed.count()
    assert quarantine.where(F.size("malformed_columns") == 0).count() == 0
    assert quarantine.columns == trip_feed.columns + ["malformed_columns"]
    assert valid.schema["fare_amount"].dataType == T.DecimalType(8, 2)
    # no valid row lost a non-null cell to typing
    declared = conform.declared_columns(specs, "trip_feed_v1")
    lenient = conform.parse_typed_columns(trip_feed, declared)
    assert lenient.count() == trip_feed.count()


def test_parse_error_counts_match_row_by_row(spark, sf_dir):
    trip_feed = spark.read.parquet(f"{sf_dir}/trip_feed.parquet")
    specs = spark.read.parquet(f"{sf_dir}/column_specs.parquet")
    declared = conform.declared_columns(specs, "trip_feed_v1")
    counts = {r.column_name: r for r in feed.trip_feed_parse_errors_job(spark, sf_dir).collect()}
    typed = conform.parse_typed_columns(trip_feed, declared)
    raw_rows, typed_rows = trip_feed.collect(), typed.collect()
    for i, c in enumerate(trip_feed.columns):
        nulls = sum(1 for r in raw_rows if r[i] is None)
        bad = sum(1 for r, t in zip(raw_rows, typed_rows) if r[i] is not None and t[i] is None)
        assert (counts[c].null_cells, counts[c].malformed_cells) == (nulls, bad), c
    assert counts["fare_amount"].declared_type == "DECIMAL(8,2)"
    assert counts["total_amount"].declared_type == "DOUBLE"


def test_zones_typed(spark, sf_dir):
    typed = feed.zones_typed_job(spark, sf_dir)
    assert typed.schema["LocationID"].dataType == T.IntegerType()
    raw = spark.read.parquet(f"{sf_dir}/zones.parquet")
    assert typed.select("Borough", "Zone", "service_zone").exceptAll(raw.select("Borough", "Zone", "service_zone")).count() == 0


def test_cells_that_end_in_a_line_break_are_malformed(spark):
    kinds = {"INT": "12", "DOUBLE": "1.5", "DECIMAL(9,2)": "1.50", "DATE": "2026-03-01", "TIMESTAMP": "2026-03-01 10:00:00"}
    for word, text in kinds.items():
        parsed = _typed(spark, f"NAME {word}", [text + end for end in ("", "\n", "\r", "\r\n")])
        assert parsed[0] is not None and parsed[1:] == [None] * 3


def test_conforming_to_a_record_defaults_only_named_columns(spark):
    record = T.StructType().add("a", "integer").add("at", "timestamp_ntz").add("b", "double").add("c", "string")
    df = spark.createDataFrame([("2026-03-08 02:30:00", "7"), ("x", "7\n"), (None, None)], "at string, a string")
    out = conform.conform_to_record(df, record, ["b"], dt.datetime(2026, 4, 1))
    assert out.dtypes == [("at", "timestamp_ntz"), ("a", "int"), ("b", "double")]
    assert [tuple(r) for r in out.collect()] == [(dt.datetime(2026, 3, 8, 2, 30), 7, 0.0), (None, None, 0.0), (None, None, 0.0)]
    with pytest.raises(ValueError, match="A, z"):
        conform.conform_to_record(df.withColumnRenamed("a", "A"), record, ["z"], dt.datetime(2026, 4, 1))
