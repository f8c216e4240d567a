"""Readers: Parquet, CSV with a header, JSON Lines, and JSON text schemas.

Readers return lazy DataFrames, so a caller's later ``select`` and ``where``
reach the scan as column pruning and pushed filters.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

FORMATS = ("parquet", "csv", "json")


def read_table(spark: SparkSession, path: str, format: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Reads a file or folder as a DataFrame.

    ``parquet`` uses the files' own schema; ``csv`` expects a header row and
    reads every column as text; ``json`` reads JSON Lines and infers types
    unless ``schema`` is given.  Any other format raises ``ValueError``.
    """
    fmt = format.lower() if isinstance(format, str) else format
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {format!r}; expected one of {', '.join(FORMATS)}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.json(path)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads the named Parquet table from a data folder."""
    return read_table(spark, table_path(data_dir, name), "parquet")


def schema_from_json(text: str | None) -> T.StructType | None:
    """Parses a schema stored as JSON text; returns None when it is not a
    valid struct schema (cut short, not JSON, or without fields)."""
    if text is None:
        return None
    try:
        parsed = json.loads(text)
        schema = T.StructType.fromJson(parsed)
    except (ValueError, TypeError, KeyError, AttributeError) as exc:
        log.warning("stored schema is not valid: %s", exc)
        return None
    if not schema.fields:
        log.warning("stored schema has no fields")
        return None
    return schema


def stored_schema(schemas: DataFrame, name: str, version: int, name_col: str = "schema_name",
                  version_col: str = "version", json_col: str = "schema_json") -> T.StructType | None:
    """Looks up one stored schema text by name and version and parses it.

    The lookup is a filtered scan of the schema registry that returns at most
    one small text value to the driver.  Returns None, after logging why, when
    the entry is absent or is not a valid schema.
    """
    rows = (schemas.where((F.col(name_col) == name) & (F.col(version_col) == version))
            .select(json_col).limit(1).collect())
    if not rows:
        log.warning("no stored schema %s version %s", name, version)
        return None
    return schema_from_json(rows[0][0])


def read_with_stored_schema(spark: SparkSession, path: str, registry: DataFrame, name: str, version: int,
                            format: str = "json") -> DataFrame:
    """Reads ``path`` with the schema stored in ``registry`` under ``name``
    and ``version``: exactly its fields, in its order and types (keys the
    schema lacks are dropped, its fields missing from a record are null).
    When the stored text is not a valid schema, or there is none, the reason
    is logged and the types are inferred instead."""
    return read_table(spark, path, format, schema=stored_schema(registry, name, version))
