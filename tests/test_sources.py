"""Readers and writers."""

from __future__ import annotations

import glob
import json

import pytest

from meterline.plans import layout
from meterline.sources import readers


def test_unknown_format_is_refused(spark, scratch):
    with pytest.raises(ValueError, match="unsupported format"):
        readers.read_table(spark, scratch, "orc")


def test_csv_reads_text_with_header(spark, scratch):
    with open(f"{scratch}/z.csv", "w") as f:
        f.write('LocationID,Zone\n1,"A, B"\n2,N/A\n')
    df = readers.read_table(spark, f"{scratch}/z.csv", "csv")
    assert df.dtypes == [("LocationID", "string"), ("Zone", "string")]
    assert [tuple(r) for r in df.collect()] == [("1", "A, B"), ("2", "N/A")]


def test_json_round_trip_with_stored_schema(spark, sf_dir, scratch):
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet")
    path = f"{scratch}/trips_json"
    trips.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)
    inferred = readers.read_table(spark, path, "json")
    assert inferred.columns == sorted(inferred.columns)
    assert dict(inferred.dtypes)["tpep_pickup_datetime"] == "string"
    assert dict(inferred.dtypes)["VendorID"] == "bigint"
    registry = spark.read.parquet(f"{sf_dir}/stored_schemas.parquet")
    typed = readers.read_with_stored_schema(spark, path, registry, "trips", 2)
    assert typed.schema == trips.schema
    assert typed.exceptAll(trips).count() == 0 and trips.exceptAll(typed).count() == 0
    fallback = readers.read_with_stored_schema(spark, path, registry, "trips", 3)
    assert fallback.schema == inferred.schema
    assert readers.read_with_stored_schema(spark, path, registry, "trips_legacy", 1).schema == inferred.schema
    assert readers.read_with_stored_schema(spark, path, registry, "absent", 9).schema == inferred.schema
    older = readers.read_with_stored_schema(spark, path, registry, "trips", 1)
    assert "congestion_surcharge" not in older.columns and older.count() == trips.count()


def test_schema_text_parsing():
    assert readers.schema_from_json("{") is None
    assert readers.schema_from_json("{'type': 'struct', 'fields': []}") is None
    schema = readers.schema_from_json(json.dumps({"type": "struct", "fields": [
        {"name": "a", "type": "integer", "nullable": True, "metadata": {}}]}))
    assert schema.fieldNames() == ["a"]


def test_rewrite_by_rows(spark, sf_dir, scratch):
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet")
    back = layout.rewrite_by_rows(spark, trips, f"{scratch}/r", rows_per_part=10_000)
    assert len(glob.glob(f"{scratch}/r/*.parquet")) == trips.count() // 10_000 + 1
    assert back.exceptAll(trips).count() == 0 and trips.exceptAll(back).count() == 0
