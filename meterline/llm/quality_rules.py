"""Readable quality rules, learned as a decision list.

Every text is measured with SQL functions: words, symbols, repeated lines and
passages, capitals.  A few fixed limits reject the plainly useless ones.  The
rest is judged by rules such as ``symbol_share > 0.31 and n_words > 12``, that
are learned from labelled texts by sequential covering: grow one rule that
covers many poor texts and few good ones, prune it on texts set aside, remove
what it covers, and go on with the rest.  The rules become one conditional
expression that Spark evaluates with the measures.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.tables import documents, labelled_sample
from meterline.sources.readers import load

#: Labelled documents to learn from, at most.
SAMPLE = 20_000
WINDOW = 8
FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30
FAILS = f"(n_words < {FEWEST_WORDS} or 100 * n_repeat_words > {MOST_REPEATED_PERCENT} * n_words)"
BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What rules may test, as SQL over the measures of a text.
SHARES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "shout_share": "n_shouts / greatest(n_words, 1)",
    "dup_lines": "n_dup_lines",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct / greatest(n_words, 1)",
}


def _without(text: str, characters: str) -> str:
    """How many of some ASCII characters a text has."""
    return f"octet_length({text}) - octet_length(regexp_replace({text}, '[{characters}]', ''))"


def measured(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns in ``keep`` with the measures of each whole text.

    Words that stand in a passage of ``WINDOW`` words found twice or more
    count as repeated.  Hashes only tell which texts may have such passages;
    those compare them in full.
    """
    kept = [f"k{i}" for i in range(len(keep))]
    rows = docs.select(*[F.col(name).alias(k) for name, k in zip(keep, kept)], F.coalesce(F.col(text), F.lit("")).alias("t"))
    rows = rows.selectExpr(*kept, "t", r"array_remove(split(t, '[ \\t-\\r]+'), '') as w", r"filter(split(t, '\n'), l -> l rlike '[^ \\t-\\r]') as l")
    rows = rows.selectExpr(
        *kept, "w", "size(w) as n_words", "char_length(array_join(w, '')) as word_chars", f"{_without('t', '#*$%&|<>')} as n_symbols",
        "size(l) - size(array_distinct(l)) as n_dup_lines", f"{_without('t', 'A-Z')} as n_capitals", f"{_without('t', '!')} as n_shouts",
        "size(array_distinct(w)) as n_distinct", "transform(w, x -> xxhash64(x)) as h")
    inside = ", ".join(f"get(h, i + {j})" for j in range(WINDOW))
    rest = [*kept, *BASE[:4], "n_capitals", "n_shouts", "n_distinct"]
    rows = rows.selectExpr(*rest, "w", f"slice(transform(h, (x, i) -> xxhash64({inside})), 1, greatest(n_words - {WINDOW - 1}, 0)) as p")
    # from here on only texts with a passage hash that occurs twice have work to do
    rows = rows.selectExpr(*rest, f"""case when size(array_distinct(p)) < size(p) then sort_array(transform(p, (x, i) ->
        named_struct('words', array_join(slice(w, i + 1, {WINDOW}), ' '), 'at', i))) end as s""")
    rows = rows.selectExpr(*rest, """sort_array(transform(filter(s, (x, i) -> x.words <=> get(s, i - 1).words or x.words <=> get(s, i + 1).words),
        x -> x.at)) as found""")
    covered = f"aggregate(transform(found, (x, i) -> least({WINDOW}, coalesce(get(found, i + 1) - x, {WINDOW}))), 0, (a, x) -> a + x)"
    measures = ", ".join(f"cast({name} as bigint) as {name}" for name in rest[len(kept):])
    # a generator, so that filters on the measures do not compute them once more for every use
    rows = rows.selectExpr(*kept, f"inline(array(struct({measures}, cast(coalesce({covered}, 0) as bigint) as n_repeat_words)))")
    return rows.select(*[F.col(k).alias(name) for k, name in zip(kept, keep)], *BASE, *rest[-3:])


@dataclass
class Rule:
    """A conjunction of conditions (feature, above or not, limit)."""
    conditions: list[tuple[int, bool, float]] = field(default_factory=list)

    def covers(self, rows: np.ndarray) -> np.ndarray:
        hit = np.ones(len(rows), dtype=bool)
        for feature, above, limit in self.conditions:
            hit &= (rows[:, feature] > limit) == above
        return hit

    def sql(self) -> str:
        expressions = list(SHARES.values())
        return " and ".join(f"{expressions[f]} {'>' if above else '<='} {limit!r}D" for f, above, limit in self.conditions)

    def __str__(self) -> str:
        return " and ".join(f"{list(SHARES)[f]} {'>' if above else '<='} {limit:.4g}" for f, above, limit in self.conditions)


def _best_condition(rows: np.ndarray, poor: np.ndarray) -> tuple[float, tuple[int, bool, float] | None]:
    """The condition with the highest information gain over the covered rows."""
    before = np.log2(poor.mean())
    best, chosen = 1e-9, None
    for feature in range(rows.shape[1]):
        order = np.argsort(rows[:, feature], kind="stable")
        values, marks = rows[order, feature], poor[order]
        cuts = np.flatnonzero(values[1:] > values[:-1]) + 1  # rows below each possible limit
        below = np.cumsum(marks)[cuts - 1] if len(cuts) else np.empty(0)
        for above, hits, total in ((False, below, cuts), (True, marks.sum() - below, len(rows) - cuts)):
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(hits > 0, hits * (np.log2(hits / total) - before), 0.0)
            if len(gain) and gain.max() > best:
                at = cuts[gain.argmax()]
                best, chosen = gain.max(), (feature, above, float((values[at - 1] + values[at]) / 2))
    return best, chosen


def learn_rules(rows: np.ndarray, poor: np.ndarray, precision: float = 0.9, longest: int = 4) -> list[Rule]:
    """Learns the rules that tell poor texts, in the order they were found.

    A third of the rows prunes.  Learning ends when a pruned rule is wrong too
    often there; without examples of both kinds there are no rules.
    """
    aside = np.arange(len(rows)) % 3 == 2
    rules = []
    while poor[~aside].any() and not poor[~aside].all():
        rule, grown, marks = Rule(), rows[~aside], poor[~aside]
        while not marks.all() and len(rule.conditions) < longest:
            _, condition = _best_condition(grown, marks)
            if condition is None:
                break
            rule.conditions.append(condition)
            covered = Rule([condition]).covers(grown)
            grown, marks = grown[covered], marks[covered]

        def worth(length: int) -> float:
            hit = poor[aside][Rule(rule.conditions[:length]).covers(rows[aside])]
            return (2 * hit.sum() - len(hit)) / max(len(hit), 1)

        lengths = range(1, len(rule.conditions) + 1)
        if not lengths:
            break
        rule = Rule(rule.conditions[:max(lengths, key=lambda n: (worth(n), -n))])
        hit = rule.covers(rows)
        if not poor[hit & aside].any() or poor[hit].mean() < precision:
            break
        rules.append(rule)
        rows, poor, aside = rows[~hit], poor[~hit], aside[~hit]
    return rules


def learn(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> list[Rule]:
    """Learns rules from at most ``most`` labelled documents outside the
    held-out fold that pass the fixed limits."""
    sample = measured(labelled_sample(docs, labels, "quality", most), ["label"]).where(f"not {FAILS}")
    found = sorted(tuple(row) for row in sample.selectExpr("xxhash64(*)", "label = 0", *SHARES.values()).collect())
    values = np.array([row[1:] for row in found], dtype=float).reshape(len(found), len(SHARES) + 1)
    return learn_rules(values[:, 1:], values[:, 0] == 1)


def judged(docs: DataFrame, rules: list[Rule], id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the id, the measures in ``BASE``,
    ``base_failed`` (a fixed limit is broken), ``kept`` and ``rule``, the
    number of the rule that rejected it (from 1).

    A null text counts as empty and has no words, so it fails.  Rows without
    an id and repeated rows are judged like others, each by its text alone.
    """
    cases = " ".join(f"when {rule.sql()} then {number}" for number, rule in enumerate(rules, 1))
    verdict = f"case when {FAILS} then null {cases} end"
    return (measured(docs, [id], text).selectExpr(f"`{id}`", *BASE, f"{FAILS} as base_failed", f"{verdict} as rule")
            .select(id, *BASE, "base_failed", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), F.col("rule").cast("int")))


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judges the whole documents table by rules learned from ``labels``."""
    docs = documents(spark, data_dir)
    return judged(docs, learn(docs, load(spark, data_dir, "labels")))
