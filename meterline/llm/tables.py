"""Reading the corpus tables, the training fold, and cutting lineage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.plans.workspace import shared_root
from meterline.sources.readers import load

FOLDS = 4
HELD_OUT_FOLD = 2
#: Name of the column that tells rows apart by id and text.
KEY = "__row_key"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "documents")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Texts and labels of at most ``most`` documents outside the held-out
    fold, chosen by a hash of their ids, so that every run takes the same.

    Only the chosen ids (``most`` at the most) are sent to the tasks that
    read the texts.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("label", "text"))


def keep_chosen(docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``choose`` picks by the column ``KEY``.

    The key is made of a row's id and text, so that rows without an id and
    different texts under one id are told apart.  Of rows that repeat both,
    one stays.
    """
    name = F.lpad(F.coalesce(F.col("doc_id").cast("string"), F.lit("~")), 20, "0")
    keyed = docs.withColumn(KEY, F.concat(name, F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)))
    return keyed.join(choose(keyed).select(KEY), KEY, "left_semi").dropDuplicates([KEY]).select(docs.columns)


def settled(df: DataFrame) -> DataFrame:
    """The same rows, computed once and written to the checkpoint folder that
    all executors share, so that later steps read them instead of repeating
    the work, also after an executor is lost."""
    shared_root(df.sparkSession)
    return df.checkpoint()
