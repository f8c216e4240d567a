"""Exact per-key percentiles without gathering a key's values in one task.

The nearest-rank percentile p of a key's n values is the smallest value v
with at least ``ceil(p * n)`` values at or below it.  Computing that
usually means sorting each key's values in one task, which breaks when one
key holds a large share of the rows.  Here:

1. values are first counted per (key, value), with partial aggregation, so
   repeated values cost nothing;
2. the distinct (key, value) rows are range-partitioned on (key, value), so
   a busy key is spread over many partitions, each holding a contiguous run
   of its sorted values;
3. each partition's running count per key is a window over (partition,
   key), a group no larger than one partition;
4. the counts of earlier partitions for the same key come from a small
   table of per-partition totals (at most partitions + keys rows, a
   size-checked broadcast), giving every row its global running count;
5. for each key and p the row whose running count first reaches the rank
   is kept.

The range-partitioned counts are checkpointed so that the partition number
each row carries is fixed once, whatever stage recomputes later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators.lookup import fits_broadcast
from meterline.plans.workspace import shared_root

# Largest per-partition total table that is broadcast back to the rows.
OFFSETS_BROADCAST_MAX_ROWS = 1_000_000


def _maybe_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def percentile_columns(ps: list[float]) -> list[str]:
    """Column names ``p50``, ``p90``, ``p99`` ... for the given fractions."""
    return ["p" + f"{p * 100:g}".replace(".", "_") for p in ps]


def exact_percentiles(df: DataFrame, key: str, value: str, ps: list[float], partitions: int | None = None,
                      count_name: str = "n") -> DataFrame:
    """Nearest-rank percentiles of ``value`` per ``key``.

    Null values are ignored (and NaN, which has no rank among numbers).
    Returns one row per key with at least one value: the key, the number of
    values (``count_name``) and one column per fraction (see
    :func:`percentile_columns`).
    """
    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    v = F.col(value)
    values = df.select(key, value).where(v.isNotNull() & ~F.isnan(v))
    counted = values.groupBy(key, value).agg(F.count(F.lit(1)).alias("_cnt"))

    # The partition number must mean the same in every branch below, so the
    # range-partitioned rows are materialised once (a reliable checkpoint in
    # the shared checkpoint folder, which also cuts the lineage).
    shared_root(spark)
    ranged = counted.repartitionByRange(partitions, F.col(key).asc_nulls_first(), F.col(value).asc()).withColumn(
        "_pid", F.spark_partition_id()).checkpoint(eager=True)
    local = ranged.withColumn("_local_cum", F.sum("_cnt").over(
        Window.partitionBy("_pid", key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    totals = ranged.groupBy("_pid", key).agg(F.sum("_cnt").alias("_part_total"))
    by_key = Window.partitionBy(key).orderBy("_pid")
    offsets = totals.select(
        F.col("_pid").alias("_o_pid"), F.col(key).alias("_o_key"),
        F.coalesce(F.sum("_part_total").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_part_total").over(Window.partitionBy(key)).alias("_n"))
    offsets = _maybe_broadcast(offsets, OFFSETS_BROADCAST_MAX_ROWS)

    names = percentile_columns(ps)
    # a null key is a key of its own, so the key is matched null-safely
    matched = (F.col("_pid") == F.col("_o_pid")) & F.col(key).eqNullSafe(F.col("_o_key"))
    with_cum = local.join(offsets, matched).withColumn("_cum", F.col("_offset") + F.col("_local_cum"))
    hits = []
    for p, name in zip(ps, names):
        rank = F.ceil(F.lit(p).cast("decimal(12,10)") * F.col("_n"))
        hits.append(F.when((F.col("_cum") - F.col("_cnt") < rank) & (F.col("_cum") >= rank), v))
    picked = with_cum.select(key, "_n", *[h.alias(nm) for h, nm in zip(hits, names)])
    # exactly one row per key and fraction is non-null; max() keeps it
    return picked.groupBy(key).agg(F.max("_n").alias(count_name), *[F.max(nm).alias(nm) for nm in names])


def approx_percentiles(df: DataFrame, key: str, value: str, ps: list[float], accuracy: int = 10_000,
                       count_name: str = "n") -> DataFrame:
    """Approximate percentiles per key from mergeable quantile sketches.

    Each estimate is one of the key's values and its rank is within
    ``n / accuracy`` of the exact rank.  Sketches are merged in a partial
    aggregate, so a busy key costs one sketch per input partition.
    """
    v = F.col(value)
    values = df.select(key, value).where(v.isNotNull() & ~F.isnan(v))
    names = percentile_columns(ps)
    est = values.groupBy(key).agg(F.count(F.lit(1)).alias(count_name),
                                  F.percentile_approx(value, ps, accuracy).alias("_q"))
    return est.select(key, count_name, *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
