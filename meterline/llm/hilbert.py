"""Sharding documents along a Hilbert curve over their metadata.

Several metadata columns are quantised into a few ranges of about equal row
counts.  The cells of the resulting grid are visited in the order of a
Hilbert curve, on which neighbours differ by one step in one dimension, and
runs of the curve are cut into shards of equal row counts.  Every shard then
covers a compact box of the metadata, so that minimum and maximum statistics
of its files exclude it from most filters on any of the columns.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.ranks import ranked, slices_for
from meterline.llm.tables import documents, settled

SHARDS = 40
CELL_BITS = 3
#: Bytes that a row takes in a shard besides its text.
ROW_BYTES = 16


def hilbert_order(dimensions: int, bits: int) -> np.ndarray:
    """Position on the curve of every cell of a grid of ``2 ** bits`` cells a
    side; a cell's index holds its coordinates, the first highest.

    The curve of a cube visits its ``2 ** dimensions`` parts along a Gray
    code; each part holds a smaller copy, turned so that it begins beside
    the end of the part before.
    """
    order = np.empty(1 << (dimensions * bits), dtype=np.int32)
    full = (1 << dimensions) - 1

    def turn(value: int, by: int) -> int:
        return ((value << by) | (value >> (dimensions - by))) & full

    def visit(bit: int, corner: tuple[int, ...], entry: int, axis: int, position: int) -> None:
        if bit < 0:
            order[reduce(lambda cell, c: cell << bits | c, corner, 0)] = position
            return
        for step in range(1 << dimensions):
            part = turn(step ^ (step >> 1), (axis + 1) % dimensions) ^ entry
            # where the copy in this part begins, and along which axis it ends
            even = 2 * ((step - 1) // 2)
            first = even ^ (even >> 1) if step else 0
            odd = step if step % 2 else step - 1
            lean = ((~odd & (odd + 1)).bit_length() - 1) % dimensions if step else 0
            visit(bit - 1, tuple(c | ((part >> (dimensions - 1 - d) & 1) << bit) for d, c in enumerate(corner)),
                  entry ^ turn(first, (axis + 1) % dimensions), (axis + lean + 1) % dimensions,
                  position + (step << (dimensions * bit)))

    visit(bits - 1, (0,) * dimensions, 0, 0, 0)
    return order


def text_limits(df: DataFrame, column: str, steps: list[float]) -> list[str]:
    """The values that stand at the given shares of all non-null rows when
    these are sorted by the whole text.

    Rows that share a value are counted first.  The distinct values are
    sorted over many tasks; one row per task tells where it starts.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    dealt = settled(counts.repartitionByRange("value").select("*", F.spark_partition_id().alias("part")))
    parts = dealt.groupBy("part").agg(F.sum("n").alias("rows"))
    upto = F.sum("rows").over(Window.orderBy("part"))
    starts = parts.select("part", (upto - F.col("rows")).alias("start"), F.sum("rows").over(Window.partitionBy()).alias("total"))
    end = F.col("start") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    placed = dealt.join(F.broadcast(starts), "part").withColumn("end", end)
    reached = F.exists(F.array(*map(F.lit, steps)), lambda s: (s * F.col("total") <= F.col("end")) & (s * F.col("total") > F.col("end") - F.col("n")))
    return sorted((row["value"] for row in placed.where(reached).select("value").collect()), key=str.encode)  # one per step at most


def curve_positions(df: DataFrame, columns: list[str], bits: int = CELL_BITS) -> DataFrame:
    """Adds ``cell``, the row's position on the curve over ``columns``.

    Range limits come from quantiles over all rows, of whole texts too; nulls
    are in the lowest range.
    """
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    texts = {name for name, kind in df.dtypes if name in columns and kind == "string"}
    numbers = [name for name in columns if name not in texts]
    found = df.agg(F.lit(0), *[F.percentile_approx(F.col(name).cast("double"), steps, 1000).alias(name) for name in numbers]).first()
    cell = F.lit(0)
    for name in columns:
        value, limits = (F.col(name), text_limits(df, name, steps)) if name in texts else (F.col(name).cast("double"), found[name] or [])
        cell = cell * (1 << bits) + reduce(Column.__add__, [F.when(value > limit, 1).otherwise(0) for limit in limits], F.lit(0))
    return df.withColumn("cell", F.element_at(F.lit(hilbert_order(len(columns), bits)), (cell + 1).cast("int")))


def hilbert_shards(docs: DataFrame, columns: list[str], id: str = "doc_id", text: str = "text",
                   shards: int = SHARDS, bits: int = CELL_BITS) -> DataFrame:
    """Assigns every document to a shard of the curve.

    Shards hold runs of the curve and their row counts differ by one at
    most.  Returns the id, ``size`` (UTF-8 bytes of the text and a fixed part
    per row), ``text_crc32``, ``law`` (``rows``), ``shard``, ``slot`` (the
    place in the shard, from 0), ``grown_shard`` (null: a further shard moves
    rows between all) and ``cell``.  A null text has no bytes.  Ids should be
    unique; rows that repeat one get slots of their own.
    """
    octets = F.coalesce(F.col(text), F.lit("")).cast("binary")
    metadata = docs.select(F.col(id).alias("id"), (F.octet_length(octets).cast("long") + ROW_BYTES).alias("size"),
                           F.crc32(octets).alias("text_crc32"), *[F.col(c).alias(f"by_{i}") for i, c in enumerate(columns)])
    metadata = settled(metadata)
    rows = settled(curve_positions(metadata, [f"by_{i}" for i in range(len(columns))], bits).select("id", "size", "text_crc32", "cell"))
    before = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)  # a row per cell of the grid
    cells = rows.groupBy("cell").agg(F.count("*").alias("n")).select("cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    total = rows.count()
    place = ranked(rows, "cell", "id", slices_for(total)).join(F.broadcast(cells), "cell").withColumn("place", F.col("start") + F.col("rank"))
    placed = place.withColumn("shard", F.expr(f"cast(place * {shards} div {max(total, 1)} as int)"))
    return placed.select(F.col("id").alias(id), "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         F.expr(f"place - (shard * {total}L + {shards - 1}) div {shards}").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), "cell")


def hilbert_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole documents table in 40 shards by language, source, length and
    id, the columns that its readers filter by."""
    return hilbert_shards(documents(spark, data_dir), ["lang", "source", "n_chars", "doc_id"])
