"""Catalog tables that jobs replace as a whole.

A change writes the new table to a folder of its own, and then one ``ALTER
TABLE`` points the catalog table there, so a reader sees the table before or
after the change and never a mix.  A change cut short leaves the table as it
was; running it again is safe.  Let one job at a time change a table: of two
changes that begin with the same rows, the later one wins.

The catalog must be one that all readers share and that outlives the session.
The last :data:`VERSIONS` versions that a process wrote stay for readers that
still use them; older ones are overwritten by new ones.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from meterline.plans.workspace import fresh_path

VERSIONS = 3
#: Folders that this process wrote for each table, oldest first.
_written: dict[str, list[str]] = defaultdict(list)


def read_stored(spark: SparkSession, table: str) -> DataFrame | None:
    """The current table; None if there is none."""
    if not spark.catalog.tableExists(table):
        return None
    spark.catalog.refreshTable(table)  # another session may have changed it
    return spark.table(table)


def replace_stored(rows: DataFrame, table: str) -> None:
    """Makes ``rows`` the table's content; they may be computed from it."""
    spark, written = rows.sparkSession, _written[table]
    folder = written[0] if len(written) == VERSIONS else fresh_path(spark, table)
    rows.write.mode("overwrite").parquet(folder)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    else:
        spark.catalog.createTable(table, folder, "parquet", rows.schema)
    written[:] = [*(f for f in written if f != folder), folder]
