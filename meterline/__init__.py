"""meterline: batch and streaming analytics on taxi trip records, built on Spark.

The library is a set of functions from DataFrames to DataFrames.  Reports
(zone popularity, hourly counts, distance histograms and their relatives)
are composed from small operators that only use Spark's own expressions, so
Catalyst can prune columns, push filters into the Parquet scan and plan
partial aggregation before every shuffle.

Packages:

* ``functions`` -- column expressions (hour of day, distance buckets,
  number formatting, whole-number parsing, declared-type parsing).
* ``operators`` -- table operators (keyed counts and statistics, zone lookup
  joins, set comparisons, schema conforming, deduplication, percentiles,
  sketches, graph rank, models).
* ``sources`` -- readers and writers (Parquet, CSV, JSON, stored schemas,
  text, JDBC, row-count based repartitioning).
* ``plans`` -- complete jobs that read a folder of tables and return or write
  a report.
* ``streaming`` -- Structured Streaming versions of the reports and ingest
  jobs, restartable from their checkpoints.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
