"""Comparing two tables through digests of their branches.

Rows are dealt into branches, such as the hours of a period.  A branch whose
digest is the same on both sides holds the same rows there, so only the rows
of the other branches have to be shuffled and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.operators.compare import align, table_diff


def _lanes(columns: list[str]) -> list[Column]:
    """A row's 128-bit digest as four signed numbers of 32 bits.  A hash skips
    nulls, so which columns are null is hashed too."""
    content = [*columns, *[F.col(c).isNull() for c in columns]]
    hashes = F.xxhash64(*content), F.xxhash64(F.lit("second"), *content)
    return [lane for h in hashes for lane in (F.shiftright(h, 32), F.shiftright(F.shiftleft(h, 32), 32))]


def differing_branches(left: DataFrame, right: DataFrame, branch: Column) -> DataFrame:
    """The values of ``branch`` whose rows are not the same on both sides,
    repeats counted and order ignored, as one column ``branch``.

    Row digests are added up for the left side and taken away for the right
    one, so that a branch comes to nothing where the sides agree.  Partial
    sums leave one row per task and branch to shuffle.
    """
    signed = left.withColumn("_sign", F.lit(1)).unionByName(align(right, left.columns).withColumn("_sign", F.lit(-1)))
    lanes = [(F.col("_sign") * lane).alias(f"_{i}") for i, lane in enumerate(_lanes(left.columns))]
    sums = signed.select(branch.alias("branch"), "_sign", *lanes).groupBy("branch").agg(
        F.array(*[F.sum(c) for c in ("_sign", "_0", "_1", "_2", "_3")]).alias("rest"))
    return sums.where(F.exists("rest", lambda s: s != 0)).select("branch")


def table_diff_by_digest(expected: DataFrame, actual: DataFrame, branch: Column) -> DataFrame:
    """The same rows as :func:`meterline.operators.compare.table_diff`, found
    by comparing the rows of differing branches only.

    ``branch`` is computed from columns that both tables have.  Both are read
    twice: once for the digests and once for the rows that are left.
    """
    branches = differing_branches(expected, actual, branch)

    def open_rows(rows: DataFrame) -> DataFrame:
        keyed = rows.withColumn("_branch", branch)
        return keyed.join(branches, F.col("_branch").eqNullSafe(F.col("branch")), "left_semi").drop("_branch")

    return table_diff(open_rows(expected), open_rows(align(actual, expected.columns)))
