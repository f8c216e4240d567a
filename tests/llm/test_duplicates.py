"""Exact and near duplicates, sharding and components against plain Python."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from meterline.llm import block_names, components, hilbert, simhash

SCHEMA = "doc_id long, text string, lang string, identity string, length string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, "clash", "clash") for i, t in enumerate(texts)], SCHEMA)


def plain_groups(ids, linked):
    root = {i: i for i in ids}
    for a, b in linked:
        low, high = sorted((root[a], root[b]))
        root = {i: low if r == high else r for i, r in root.items()}
    return root


ODD = [None, "", " \t\n", "a b", "ab", "a\x0bb ", "b", "long " * 9000, "long" * 9000, "long" * 9000 + "x", "é é", "éé", "b"]


def test_exact_duplicates_match_plain_grouping(spark):
    found = {r.doc_id: r for r in block_names.exact_duplicates(documents(spark, ODD), block_bytes=16).collect()}
    packed = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in ODD]
    assert sorted(found) == list(range(len(ODD)))
    for i, text in enumerate(packed):
        same = [j for j, other in enumerate(packed) if other == text]
        keep = min(same, key=lambda j: (-len(ODD[j] or ""), j))
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (keep, len(same), keep == i)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    texts = ["", " ", "One", "ÉA b", "a b c d", "w " * 700 + "end of it"]
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_close_fingerprints_are_connected(spark, bits):
    random.seed(bits)
    values = {random.getrandbits(64) for _ in range(8)}
    for value in list(values):
        for _ in range(12):
            value ^= sum(1 << b for b in random.sample(range(64), random.randint(1, 4)))
            values.add(value)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    pairs = simhash.close_pairs(simhash.with_possible_partner(prints, bits), bits)
    found = {r.node: r.root for r in components.components(pairs).collect()}
    near = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= bits]
    assert {v: found.get(v, v) for v in signed} == plain_groups(signed, near)


def test_near_duplicates_of_odd_texts(spark):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(documents(spark, ODD)).collect()}
    assert found[0] == found[1] == found[2] == 0 and found[6] == found[12] == 6 and found[3] == found[5] == 3


def test_long_chain_is_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.root) for r in components.components(links).collect()} == {(i, 0) for i in range(301)}


def test_curve_moves_one_step_at_a_time():
    for dimensions, bits in ((2, 3), (3, 2), (4, 2)):
        order = hilbert.hilbert_order(dimensions, bits)
        path = sorted(range(len(order)), key=order.__getitem__)
        places = [[cell >> bits * d & (1 << bits) - 1 for d in range(dimensions)] for cell in path]
        assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(places, places[1:]))


def test_shards_are_even_and_gapless(spark):
    docs = documents(spark, ODD * 7)
    rows = hilbert.hilbert_shards(docs, ["lang", "identity", "doc_id"], shards=5).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(5)) and len(rows) == len(ODD) * 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert {r.doc_id: r.size for r in rows}[0] == 16


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert block_names.exact_duplicates(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    assert hilbert.hilbert_shards(docs, ["lang", "doc_id"]).count() == 0


@pytest.mark.parametrize("drop", [block_names.drop_exact_duplicates, simhash.drop_near_duplicates])
def test_no_text_is_lost_when_ids_repeat_or_are_missing(spark, drop):
    a, b, c = "first text " * 9, "another one " * 2000, "something else entirely " * 5
    rows = [(1, a), (5, a), (5, b), (None, b), (None, c), (None, c), (5, b), (7, None), (None, "")]
    kept = drop(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert sorted((row.text or "")[:9] for row in kept) == sorted(["", a[:9], b[:9], c[:9]])
    assert (1, a) in map(tuple, kept) and (5, b) in map(tuple, kept)


def test_every_row_gets_a_group(spark):
    rows = [(5, "a"), (5, "b"), (None, "a"), (None, None), (5, "a ")]
    found = block_names.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.keep_id or 0, row.group_size, row.kept) for row in found) == [
        (0, 1, True), (5, 1, True), (5, 3, False), (5, 3, False), (5, 3, True)]
