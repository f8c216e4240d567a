"""Sharding along the Hilbert curve."""

from __future__ import annotations

from pyspark.sql import functions as F

from meterline.llm import hilbert


def test_texts_are_told_apart_by_all_their_bytes(spark):
    # 'a' also keeps all values from sharing a prefix
    sources = ["a", "common_crawl_a", "common_crawl_b", None]
    docs = spark.createDataFrame([(i, "t", sources[i % 4]) for i in range(400)], "doc_id long, text string, source string")
    placed = hilbert.hilbert_shards(docs, ["source", "doc_id"], shards=8).join(docs, "doc_id")
    cells = {r.source: set(r.cells) for r in placed.groupBy("source").agg(F.collect_set("cell").alias("cells")).collect()}
    assert not cells["common_crawl_a"] & cells["common_crawl_b"]


def test_text_limits_equal_a_plain_sort(spark):
    values = ["é", "z" * 30 + "a", "z" * 30 + "b", *"abcabcaaab", ""]
    docs = spark.createDataFrame([(v,) for v in [*values * 5, None]], "name string").repartition(5)
    steps = [i / 8 for i in range(1, 8)]
    ordered = sorted(values * 5, key=str.encode)
    wanted = {ordered[-int(-s * len(ordered) // 1) - 1] for s in steps}
    assert hilbert.text_limits(docs, "name", steps) == sorted(wanted, key=str.encode)
    assert hilbert.text_limits(docs.where("name is null"), "name", steps) == []


def test_shards_differ_by_one_row_and_have_no_gaps(spark):
    docs = spark.createDataFrame([(i % 97, "é" * (i % 5) if i % 9 else None, f"s{i % 3}") for i in range(203)], "doc_id long, text string, source string")
    rows = hilbert.hilbert_shards(docs, ["source", "doc_id"], shards=10).collect()
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(10)]
    assert len(rows) == 203 and {len(s) for s in slots} == {20, 21}
    assert all(s == list(range(len(s))) for s in slots)
    assert hilbert.hilbert_shards(docs.limit(0), ["source", "doc_id"]).count() == 0
