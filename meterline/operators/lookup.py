"""Joining facts to a lookup table such as the zone list.

The lookup's key is text (the zone list is read from CSV without typing), so
it is read as a whole number in the join condition only; the lookup's own
columns come out unchanged.  Spark chooses the join by the lookup's size in
bytes, so building a report starts no job.  Callers aggregate the facts before joining, so the
fact side is one row per key, whatever the skew of the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import whole_number

# Largest lookup, in rows, that is broadcast to every executor.
BROADCAST_MAX_ROWS = 100_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Stops reading after ``max_rows + 1`` rows, so checking a large table costs
    at most that many rows.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def keyed_lookup(lookup: DataFrame, key_col: str, alias: str = "_lookup_key") -> DataFrame:
    """Adds the lookup key read as a whole number (padding ignored)."""
    return lookup.withColumn(alias, whole_number(key_col))


def lookup_join(facts: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str = "LocationID",
                how: str = "left", columns: list[str] | None = None) -> DataFrame:
    """Joins each fact row to every lookup row whose key, read as a whole
    number, equals ``fact_key``.

    With ``how='left'`` a fact without a match keeps one row with null lookup
    columns; a null fact key matches nothing; two matching lookup rows give
    two rows.  ``columns`` limits the lookup columns carried over.
    """
    keep = columns if columns is not None else lookup.columns
    dim = keyed_lookup(lookup.select(*dict.fromkeys([lookup_key, *keep])), lookup_key, "_lookup_key")
    dim = dim.where(F.col("_lookup_key").isNotNull()).select("_lookup_key", *keep)
    joined = facts.join(dim, facts[fact_key].cast("bigint") == dim["_lookup_key"], how)
    return joined.drop("_lookup_key")
