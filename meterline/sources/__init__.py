"""Readers and writers."""

from meterline.sources.readers import (
    FORMATS,
    load,
    read_table,
    read_with_stored_schema,
    schema_from_json,
    stored_schema,
    table_path,
)

__all__ = [
    "FORMATS",
    "load",
    "read_table",
    "read_with_stored_schema",
    "schema_from_json",
    "stored_schema",
    "table_path",
]
