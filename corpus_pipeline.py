"""Prepares the documents table for training a language model.

Poor texts are dropped, then exact and near copies, personal data is taken
out, and what remains is tokenized and packed into sequences.  Each stage is
written as Parquet and read again by the next one, so a stopped run loses one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.llm import block_names, bpe, packing, personal_data, quality, simhash
from meterline.llm.tables import documents
from meterline.plans.workspace import fresh_path
from meterline.sources.readers import load


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return quality.drop_poor(docs, load(spark, sf_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return block_names.drop_exact_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def take_out_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return personal_data.redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Gives every piece of every document its place in a sequence."""
    return packing.pack_documents(docs, bpe.tokenizer_file())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_distinct),
    ("SimHash near-dedup", keep_dissimilar),
    ("personal data", take_out_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table of a folder."""
    docs = documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
