"""Conforming all-text tables to declared column types.

A spec is a list of ``name TYPE`` headers (see
:mod:`meterline.functions.declared_types`).  Specs are schema metadata --
a few dozen header rows -- so they are read to the driver once; the data
itself is typed by one ``select`` of built-in expressions, which Spark runs
per partition without any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.declared_types import DeclaredColumn, default_value, parse_header, parse_text

MALFORMED_COLUMNS = "malformed_columns"


def declared_columns(specs: DataFrame, spec_name: str, name_col: str = "spec_name", position_col: str = "position",
                     header_col: str = "header") -> list[DeclaredColumn]:
    """Reads one spec's headers, in position order (repeated rows once)."""
    rows = (specs.where(F.col(name_col) == spec_name).select(position_col, header_col).distinct()
            .orderBy(position_col).collect())
    if not rows:
        raise ValueError(f"no column spec named {spec_name!r}")
    return [parse_header(r[1]) for r in rows]


def typed_cell(c: Column, name: str, data_type: T.DataType, strict: bool = False) -> Column:
    """Parses one text cell; in strict mode a malformed cell fails the job."""
    parsed = parse_text(c, data_type)
    if strict and not isinstance(data_type, T.StringType):
        message = F.concat(F.lit(f"malformed {data_type.simpleString()} value in column {name}: "), c)
        parsed = F.when(c.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)
    return parsed.cast(data_type)


def parse_typed_columns(df: DataFrame, declared: list[DeclaredColumn], strict: bool = False) -> DataFrame:
    """Gives each declared column its type; undeclared columns stay text.

    Columns keep their names and places.  In lenient mode (the default)
    malformed cells become null; in strict mode the job fails on the first.
    """
    types = {d.name: d.data_type for d in declared}
    return df.select(*[typed_cell(F.col(c), c, types[c], strict).alias(c) if c in types else F.col(c)
                       for c in df.columns])


def add_default_columns(df: DataFrame, declared: list[DeclaredColumn], as_of: dt.datetime) -> DataFrame:
    """Appends each declared column that ``df`` lacks, in spec order, holding
    its type's default; existing columns are left alone."""
    present = set(df.columns)
    missing = [d for d in declared if d.name not in present]
    return df.select("*", *[default_value(d.data_type, as_of).alias(d.name) for d in missing])


def unknown_columns(df: DataFrame, declared: list[DeclaredColumn]) -> list[str]:
    names = {d.name for d in declared}
    return [c for c in df.columns if c not in names]


def conform_to_schema(df: DataFrame, declared: list[DeclaredColumn], as_of: dt.datetime,
                      strict: bool = False) -> DataFrame:
    """The spec's columns in spec order: present ones typed, absent ones
    defaulted.  Fails, naming every one, when ``df`` has a column the spec
    does not declare."""
    unknown = unknown_columns(df, declared)
    if unknown:
        raise ValueError(f"columns not declared by the spec: {', '.join(unknown)}")
    present = set(df.columns)
    return df.select(*[
        typed_cell(F.col(d.name), d.name, d.data_type, strict).alias(d.name) if d.name in present
        else default_value(d.data_type, as_of).alias(d.name)
        for d in declared
    ])


def conform_to_record(df: DataFrame, record: T.StructType, defaults: list[str], as_of: dt.datetime) -> DataFrame:
    """Types ``df``'s text columns by a record definition, in their own order,
    and appends the columns named in ``defaults`` holding their defaults.

    Other columns that ``df`` lacks stay absent, and a named one that it has
    keeps its values.  Names match exactly.  Fails, naming every one, when
    ``df`` or ``defaults`` has a column the record lacks.
    """
    declared = {f.name: DeclaredColumn(f.name, f.dataType.simpleString().upper(), f.dataType) for f in record.fields}
    unknown = [c for c in dict.fromkeys([*df.columns, *defaults]) if c not in declared]
    if unknown:
        raise ValueError(f"columns the record lacks: {', '.join(unknown)}")
    return add_default_columns(parse_typed_columns(df, list(declared.values())),
                               [declared[c] for c in dict.fromkeys(defaults)], as_of)


def malformed_names(df: DataFrame, declared: list[DeclaredColumn]) -> Column:
    """Array of the names, in spec order, of the row's non-null cells that do
    not parse as their declared type."""
    checks = [F.when(F.col(d.name).isNotNull() & parse_text(F.col(d.name), d.data_type).isNull(), F.lit(d.name))
              for d in declared if d.name in set(df.columns) and not isinstance(d.data_type, T.StringType)]
    if not checks:
        return F.array().cast("array<string>")
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def split_malformed(df: DataFrame, declared: list[DeclaredColumn], as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Conforms ``df`` and splits it into valid rows (conformed) and
    quarantined rows (original text plus ``malformed_columns``).

    Both are derived from the same scan expression; no row is in both and
    every row is in one.
    """
    unknown = unknown_columns(df, declared)
    if unknown:
        raise ValueError(f"columns not declared by the spec: {', '.join(unknown)}")
    flagged = df.withColumn(MALFORMED_COLUMNS, malformed_names(df, declared))
    valid = conform_to_schema(flagged.where(F.size(MALFORMED_COLUMNS) == 0).drop(MALFORMED_COLUMNS), declared, as_of)
    quarantine = flagged.where(F.size(MALFORMED_COLUMNS) > 0)
    return valid, quarantine


def parse_error_counts(df: DataFrame, declared: list[DeclaredColumn]) -> DataFrame:
    """Per column of ``df``: its declared type word, its null cells and its
    malformed cells, from one pass over ``df``.

    Undeclared columns count as text, which is never malformed.
    """
    words = {d.name: d.type_word for d in declared}
    types = {d.name: d.data_type for d in declared}
    aggs = []
    for i, c in enumerate(df.columns):
        dtype = types.get(c, T.StringType())
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"n{i}"))
        bad = F.col(c).isNotNull() & parse_text(F.col(c), dtype).isNull() if not isinstance(dtype, T.StringType) else F.lit(False)
        aggs.append(F.count(F.when(bad, 1)).alias(f"m{i}"))
    totals = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(words.get(c, "STRING")).alias("declared_type"),
                 F.col(f"n{i}").alias("null_cells"), F.col(f"m{i}").alias("malformed_cells"))
        for i, c in enumerate(df.columns)
    ])
    return totals.select(F.inline(rows))
