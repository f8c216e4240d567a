"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value == value else "NaN"
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(normalise(v) for v in r) for r in df.collect()]


def key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(got: list[tuple], expected: list[tuple], ordered: bool = False):
    got = [tuple(normalise(v) for v in r) for r in got]
    expected = [tuple(normalise(v) for v in r) for r in expected]
    if ordered:
        assert got == expected
    else:
        assert sorted(got, key=key) == sorted(expected, key=key)


def assert_matches_sql(df, con, sql: str, ordered: bool = False):
    assert_same_rows(df.collect(), con.sql(sql).fetchall(), ordered)
