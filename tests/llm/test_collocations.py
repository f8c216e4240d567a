"""Phrases against plain counting, with every setting small enough to matter."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from meterline.llm import collocations as c

SCHEMA = "doc_id long, text string, lang string, phrase string, a long"


def plain_collocations(rows, support, top):
    counts, words = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(w)
            counts.update((lang, *w[i:i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    frequent = {p: n for p, n in counts.items() if n >= support}
    found = []
    for (lang, *w), a in frequent.items():
        if len(w) < 2:
            continue
        score, _, left, right = min((2000000 * a // (counts[(lang, *w[:k])] + counts[(lang, *w[k:])]), k, counts[(lang, *w[:k])],
                                     counts[(lang, *w[k:])]) for k in range(1, len(w)))
        if not any(p[0] == lang and len(p) - 1 > len(w) and 100 * n >= 80 * a
                   and any(list(p[i:i + len(w)]) == w for i in range(1, len(p) - len(w) + 1)) for p, n in frequent.items()):
            found.append((lang, -score, -a, " ".join(w).encode(), left, right))
    ranks = Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= top:
            yield lang, ranks[lang], phrase.decode(), -a, left, right, words[lang], -score


def rows():
    draw = random.Random(11)
    vocabulary = ["the", "The", "of", "état", "New", "york", "city", "hall", "a\x1cb", "x" * 300, "no"]
    for i in range(240):
        words = []
        for _ in range(draw.choice([0, 1, 5, 60])):
            words += draw.choice([["new", "York", "city"], ["new", "york", "city", "hall"], [draw.choice(vocabulary)]])
        text = "".join(w + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"]) for w in words)
        yield i % 200, draw.choice([text, text, text, None]), draw.choice(["en", "en", "fr", None, "und", ""]), "clash", 1


@pytest.mark.parametrize("support,top,bits", [(30, 2000, 27), (4, 5, 6)])
def test_collocations_match_plain_counting(spark, monkeypatch, support, top, bits):
    monkeypatch.setattr(c, "BLOCK_BYTES", 500)
    monkeypatch.setattr(c, "HELD_PHRASES", 1000)
    made = list(rows())
    found = c.collocations(spark.createDataFrame(made, SCHEMA).repartition(9), support=support, top=top, bits=bits).collect()
    expected = sorted(plain_collocations(made, support, top))
    assert len(expected) > 10
    assert sorted(map(tuple, found)) == expected


def test_tables_without_phrases(spark):
    made = [(1, None, None, "", 1), (2, " .\n", "en", "", 1), (3, "a", "en", "", 1)]
    assert c.collocations(spark.createDataFrame(made, SCHEMA), support=1).count() == 0
    assert c.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
