"""Rewriting a table in a number of parts derived from its row count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.plans import workspace
from meterline.sources.readers import load
from meterline.sources.sinks import DEFAULT_ROWS_PER_PARTITION, repartition_by_rows


def rewrite_by_rows(spark: SparkSession, df: DataFrame, output: str,
                    rows_per_part: int = DEFAULT_ROWS_PER_PARTITION) -> DataFrame:
    """Writes ``df`` as ``rows // rows_per_part + 1`` files of near-equal row
    count (a round-robin repartition) and returns the rows read back."""
    repartition_by_rows(df, rows_per_part).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def repartition_by_rows_job(spark: SparkSession, data_dir: str,
                            rows_per_part: int = DEFAULT_ROWS_PER_PARTITION) -> DataFrame:
    return rewrite_by_rows(spark, load(spark, data_dir, "trips"), workspace.fresh_path(spark, "trips_by_rows"),
                           rows_per_part)


# DuckDB statement of the rewritten table's rows (all of trips, repeats kept).
REPARTITION_BY_ROWS_SQL = "SELECT * FROM trips"
