"""Declared column types: ``name TYPE`` headers, text parsing and defaults.

A header names a column and its type word, separated by white space, for
example ``fare_amount DECIMAL(8,2)``.  Type words are read case-insensitively:

==========================================  ===========================
Type word                                   Spark type
==========================================  ===========================
BOOLEAN                                     boolean
BYTE, TINYINT                               tinyint
SHORT, SMALLINT                             smallint
INT, INTEGER                                int
LONG, BIGINT                                bigint
FLOAT, REAL                                 float
DOUBLE                                      double
DECIMAL, DEC, NUMERIC                       decimal(38,18)
DECIMAL(p,s)                                decimal(p,s)
DATE                                        date
TIMESTAMP                                   timestamp
BINARY                                      binary
anything else                               string
==========================================  ===========================

Parsing is strict about form, so the same text means the same value on every
executor regardless of locale: integers are an optional sign and digits in
range, floats and decimals are decimal or exponent notation, decimals rounded
half-up to the scale (too wide is invalid), booleans are
``true t yes y 1`` / ``false f no n 0`` in any case, dates are ``yyyy-MM-dd``
and timestamps ``yyyy-MM-dd HH:mm:ss`` with up to six fraction digits.  Any
other text, padded text included, is malformed.  In lenient mode a malformed
cell becomes null; in strict mode the job fails on it.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TYPES = {
    "BYTE": T.ByteType(),
    "TINYINT": T.ByteType(),
    "SHORT": T.ShortType(),
    "SMALLINT": T.ShortType(),
    "INT": T.IntegerType(),
    "INTEGER": T.IntegerType(),
    "LONG": T.LongType(),
    "BIGINT": T.LongType(),
}
FLOAT_TYPES = {"FLOAT": T.FloatType(), "REAL": T.FloatType(), "DOUBLE": T.DoubleType()}
PLAIN_DECIMAL_WORDS = ("DECIMAL", "DEC", "NUMERIC")
# Precision and scale given to a decimal declared without them.
PLAIN_DECIMAL = T.DecimalType(38, 18)

_DECIMAL_WITH_SCALE = re.compile(r"^(?:DECIMAL|DEC|NUMERIC)\s*\(\s*(\d+)\s*,\s*(\d+)\s*\)$")

# \z is the very end; $ would also accept a line break there.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# Accepted boolean spellings, compared lower-cased.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]


@dataclass(frozen=True)
class DeclaredColumn:
    """One parsed header: the column name, its type word as written
    (upper-cased) and the Spark type it maps to."""

    name: str
    type_word: str
    data_type: T.DataType


def spark_type(type_word: str) -> T.DataType:
    """Maps a declared type word to a Spark type; unknown words mean text."""
    word = type_word.strip().upper()
    if word == "BOOLEAN":
        return T.BooleanType()
    if word in INTEGER_TYPES:
        return INTEGER_TYPES[word]
    if word in FLOAT_TYPES:
        return FLOAT_TYPES[word]
    if word in PLAIN_DECIMAL_WORDS:
        return PLAIN_DECIMAL
    m = _DECIMAL_WITH_SCALE.match(word)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    if word == "DATE":
        return T.DateType()
    if word == "TIMESTAMP":
        return T.TimestampType()
    if word == "BINARY":
        return T.BinaryType()
    return T.StringType()


def parse_header(header: str) -> DeclaredColumn:
    """Splits ``name TYPE`` on its first run of white space."""
    parts = header.strip().split(None, 1)
    if not parts:
        raise ValueError(f"empty column header: {header!r}")
    name = parts[0]
    word = re.sub(r"\s+", "", parts[1]).upper() if len(parts) > 1 else "STRING"
    return DeclaredColumn(name, word, spark_type(word))


def parse_headers(headers: list[str]) -> list[DeclaredColumn]:
    return [parse_header(h) for h in headers]


def parse_text(c: Column, data_type: T.DataType) -> Column:
    """Parses text to ``data_type``; malformed text gives null.

    Every branch is a built-in expression (regular expression guard, then a
    ``try_cast``), so parsing runs inside generated code.
    """
    if isinstance(data_type, T.StringType):
        return c
    if isinstance(data_type, T.BooleanType):
        low = F.lower(c)
        return F.when(low.isin(TRUE_WORDS), F.lit(True)).when(low.isin(FALSE_WORDS), F.lit(False))
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.when(c.rlike(INTEGER_TEXT), c.try_cast(data_type))
    if isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        return F.when(c.rlike(NUMBER_TEXT), c.try_cast(data_type))
    if isinstance(data_type, T.DateType):
        return F.when(c.rlike(DATE_TEXT), c.try_cast(data_type))
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast(data_type))
    if isinstance(data_type, T.BinaryType):
        return F.encode(c, "UTF-8")
    raise ValueError(f"unsupported declared type: {data_type.simpleString()}")


def default_value(data_type: T.DataType, as_of: dt.datetime) -> Column:
    """The default a missing column of ``data_type`` holds.

    false for booleans, 0 for numbers, empty bytes for binary, the empty
    string for text, ``as_of`` for timestamps and its date for dates.
    """
    if isinstance(data_type, T.BooleanType):
        value = F.lit(False)
    elif isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)):
        value = F.lit(0)
    elif isinstance(data_type, T.BinaryType):
        value = F.lit(bytearray())
    elif isinstance(data_type, T.DateType):
        value = F.lit(as_of.date())
    elif isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        value = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f"))
    else:
        value = F.lit("")
    return value.cast(data_type)
