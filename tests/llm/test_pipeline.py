"""The corpus pipeline: every stage on odd rows, and all stages together."""

from __future__ import annotations

import pytest

import corpus_pipeline

PROSE = "The ferry left the harbour at dawn, and nobody on the pier waved. Gulls followed it past the lighthouse until the fog closed in."
OTHER = "Bakers in the old town light their ovens before midnight. By five the streets smell of rye, and the first carts roll out to the market."
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double, label string, kept boolean, fingerprint string, length long"
ODD = [(1, PROSE), (1, PROSE), (2, PROSE + " "), (3, PROSE.replace("dawn", "dusk")), (4, None), (5, ""), (6, OTHER), (7, "x" * 200_000), (8, None)]


def odd_documents(spark, rows):
    """Rows with nulls, copies and columns named like those of the operators."""
    return spark.createDataFrame([(i, t, None, None, None, None, "l", None, "f", 1) for i, t in rows], SCHEMA)


@pytest.fixture()
def folder(spark, scratch):
    # made-up labels of documents that the tables here do not hold
    spark.createDataFrame([(900, 1, 0), (901, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stage_takes_odd_and_empty_tables(spark, folder, stage):
    docs = odd_documents(spark, ODD)
    found = stage(spark, docs, folder)
    if stage is not corpus_pipeline.STAGES[-1][1]:
        assert found.dtypes == docs.dtypes
    found.collect()
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_one_of_equal_texts_and_of_repeated_rows_stays(spark):
    docs = odd_documents(spark, ODD)
    distinct = corpus_pipeline.keep_distinct(spark, docs, "")
    assert sorted(r.doc_id for r in distinct.collect()) == [2, 3, 4, 6, 7]
    assert sorted(r.doc_id for r in corpus_pipeline.keep_dissimilar(spark, docs.where("doc_id in (1, 2, 6)"), "").collect()) == [1, 6]


def test_all_stages(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    ids = packed.select("doc_id").distinct()
    assert 0 < ids.count() < documents.count()
    assert ids.join(labels.where("quality = 0"), "doc_id").count() <= 0.05 * ids.count()
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").isEmpty()
