"""Measures of texts against plain Python, and rules on planted limits."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from meterline.llm import quality_rules as q
from meterline.llm.tables import documents, held_out
from meterline.sources.readers import load


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = {}
    for window in windows:
        seen[window] = seen.get(window, 0) + 1
    repeated = {i + j for i, window in enumerate(windows) if seen[window] > 1 for j in range(8)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def texts():
    draw = random.Random(3)
    made = [None, "", " \t\n\x0b\f\r ", "one", "a\x1cb \x85c é ü", "x | y\n\nx | y\n \n \nx | y", "  <> \n#"]
    for size in (7, 8, 9, 16, 17, 40, 300):
        made.append(" ".join(draw.choice("abc") for _ in range(size)))
        made.append(" ".join(f"w{i % 13}" for i in range(size)))
        made.append("\n".join(draw.choice(["to be\tor", "not to be ", "é $5"]) for _ in range(size)))
    return [*made, "no end " * 50_000, " ".join(map(str, range(60_000)))]


def test_measures_match_plain_counts(spark):
    made = texts()
    docs = spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in enumerate(made)],
                                 "doc_id long, text string, w string, n_words string, t string")
    found = {row.doc_id: tuple(row)[1:6] for row in q.judged(docs, []).collect()}
    assert found == {i: plain_measures(t) for i, t in enumerate(made)}


def test_limits_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a " * 19), (1, " ".join(map(str, range(20)))), (1, "a " * 20)], "doc_id long, text string")
    assert sorted((row.base_failed, row.kept, row.n_words) for row in q.judged(docs, []).collect()) == [
        (False, True, 20), (True, False, 19), (True, False, 20)]
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert q.learn(docs, labels) == []
    assert q.judged(docs.limit(0), []).count() == 0


def test_rules_find_planted_conjunctions():
    draw = np.random.default_rng(5)
    rows = draw.random((6000, len(q.SHARES)))
    poor = ((rows[:, 2] > 0.7) & (rows[:, 0] <= 0.5)) | (rows[:, 4] > 0.9)
    rules = q.learn_rules(rows, poor)
    fresh = draw.random((6000, len(q.SHARES)))
    truth = ((fresh[:, 2] > 0.7) & (fresh[:, 0] <= 0.5)) | (fresh[:, 4] > 0.9)
    told = np.any([rule.covers(fresh) for rule in rules], axis=0)
    assert (told == truth).mean() > 0.98
    assert len(rules) <= 6
    assert q.learn_rules(rows, np.zeros(6000, dtype=bool)) == [] == q.learn_rules(rows[:0], poor[:0])


def test_rules_hold_on_held_out_documents(spark, sf_dir):
    docs, labels = documents(spark, sf_dir), load(spark, sf_dir, "labels")
    rules = q.learn(docs, labels)
    told = q.judged(docs, rules).join(labels, "doc_id").where(held_out() & F.col("quality").isNotNull() & ~F.col("base_failed"))
    right, count = told.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int")), F.count("*")).first()
    assert count > 50 and right > 0.95
