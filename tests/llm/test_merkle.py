"""The hash tree against plain Python, on rows with nulls and repeats."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from meterline.llm.merkle import verified_manifest
from meterline.llm.ranks import in_order

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, node string, received long"


def plain_leaf(row):
    return sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row).encode()).hexdigest()


def climb(nodes, fanout):
    """The last node, and each leaf's siblings in order."""
    siblings, held = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for i in run:
                for leaf in held[i]:
                    siblings[leaf].append([nodes[j] for j in run if j < i] + [None] + [nodes[j] for j in run if j > i])
        held = [[leaf for i in run for leaf in held[i]] for run in runs]
        nodes = [sha256("".join(nodes[i] for i in run).encode()).hexdigest() for run in runs]
    return nodes[0], siblings


def plain_manifest(rows, fanout):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for group in order:
        leaves = sorted(((r[0] is not None, r[0] or 0, plain_leaf(r[:5]), plain_leaf([*r[:3], r[7], r[4]])) for r in groups[group]))
        trees[group] = leaves, *climb([leaf[2] for leaf in leaves], fanout)
    root, above = climb([trees[g][1] for g in order], fanout)
    for group, up in zip(order, above):
        leaves, subroot, siblings = trees[group]
        for (known, id, own, arrived), steps in zip(leaves, siblings):
            folded = arrived
            for step in steps + up:
                folded = sha256("".join(folded if s is None else s for s in step).encode()).hexdigest()
            proof = sha256("".join(s for step in steps + up for s in step if s).encode()).hexdigest()
            yield id if known else None, own, subroot, root, proof, folded, folded == root


def rows(count, seed=1):
    draw = random.Random(seed)
    for i in range(count):
        length = draw.choice([None, i])
        yield (draw.choice([i, i, i, 7, None]), draw.choice([None, "a:b", ""]), draw.choice([None, "", "en", "en", "en", "é", "zz"]),
               length, draw.choice([None, "", "x" * i, "a long text " * 900]), "clash", "clash",
               length + 1 if length and i % 7 == 0 else length)


@pytest.mark.parametrize("count,fanout", [(0, 2), (1, 2), (150, 2), (90, 3)])
def test_manifest_matches_plain_trees(spark, count, fanout):
    made = list(rows(count))
    found = verified_manifest(spark.createDataFrame(made, SCHEMA).repartition(3), {"n_chars": "received"}, fanout=fanout).collect()
    expected = list(plain_manifest(made, fanout)) if made else []
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert count < 10 or {row.verified for row in found} == {True, False}


def test_repeated_rows_are_leaves_of_their_own(spark):
    made = [(1, "s", "en", 2, "ab", "", "", 2)] * 40
    found = verified_manifest(spark.createDataFrame(made, SCHEMA)).collect()
    assert len(found) == 40 and all(row.verified for row in found)


def test_ranks_in_order_spread_a_large_group(spark):
    group = F.when(F.col("id") % 10 < 8, "big").when(F.col("id") % 10 == 8, "small")
    df = spark.range(5000).select(group.alias("g"), (F.col("id") * 7919 % 5003).alias("v"))
    found = in_order(df, "g", F.desc("v")).collect()
    for group in ("big", "small", None):
        own = sorted((r for r in found if r.g == group), key=lambda r: -r.v)
        assert [r["rank"] for r in own] == list(range(len(own)))
        assert {r.members for r in own} == {len(own)}
