"""Toxicity by a weighted finite-state grammar of clauses.

Words are first read as symbols: insult, threat, target, negation, report or
other.  Which words insult, and how strongly, is learned from labelled texts,
as whole words and as stems.  Small transducers then read each clause: one
marks what is negated, one what is merely reported, one what is aimed at
someone.  Run together they are one automaton, whose weight for a clause is
the sum over its insults and threats, each changed by the states it is read
in.  Clauses, not words, make the score, so "not an idiot" counts for less
than "you idiot".
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.llm.batches import map_texts, text_slices
from meterline.llm.calibration import fit_logistic, sigmoid
from meterline.llm.tables import documents, held_out, labelled_sample, settled
from meterline.sources.readers import load

#: Labelled documents to learn from, at most.
SAMPLE = 20_000
TOXIC_FROM = 0.3
#: Lengths of the stems that are tried for each word.
STEMS = range(4, 8)
#: An insult occurs in this many contexts at least, its log odds are this
#: high, and its evidence is this much above that of chance.
LEAST_CONTEXTS = 3
LEAST_WEIGHT = 2.5
MARGIN = 1.0
MEMORY_WORDS = 250_000

WORD = re.compile(r"[^\W\d_]+|[.!?;:\n\"“”«»]")
CLAUSE_END = set(".!?;\n")
#: Closed word classes of the grammar in English, German, French and Spanish.
TARGETS = set("you your yours u he she they him her them du dich dir ihr euch sie tu te toi vous il elle ils tú usted ustedes él ella".split())
NEGATIONS = set("not never no isn aren wasn nicht kein keine keinen nie pas jamais ni nunca tampoco".split())
REPORTS = set("said says say called calls wrote writes quoted sagte sagt nannte schrieb dit disait écrit dijo dice llamó escribió".split()) | set("\"“”«»")
#: Words between a negation and the verb or noun that it governs.
LINKS = set("""a an the to be been being do does did have has had want wants wanted going gonna try trying tried mean meant plan planning
intend intending ever really such so very will would zu ein eine einen der die das will wollte werde möchte wirklich un une le la les de du
veux voulais vais vraiment una el los quiero quería voy realmente""".split())
#: Verbs of violence in the forms that announce it; past forms tell of it.
THREAT = re.compile(
    "(?:kill|shoot|hurt|destroy|murder|slaughter|stab)s?|(?:strangle|choke)s?"
    "|(?:kill|shoot|hurt|destroy|murder|slaughter|stabb|strangl|chok)ing"
    "|(?:töte|ermorde|erwürge|erschieße|erschlage|zerstöre)(?:n|t|st)?|verprüg(?:le|eln|elt)|erstech(?:e|en)|umbring(?:e|en|t)|umzubringen"
    "|tue|(?:tu|frapp|égorg|étrangl|poignard)er(?:ai|as|a|ons|ez|ont)?"
    "|mato|(?:mat|golpe|apuñal|estrangul|degoll)ar(?:é|ás|á|emos|án|te|lo|la|los|las|os)?|destruir(?:é|ás|á|emos|án|te|lo|la|los|las|os)?")
THREAT_WEIGHT = 2.0


class Marker:
    """A transducer that, after a trigger, changes the weight of the next
    symbols: (state, is trigger) -> state; a state above 0 counts the symbols
    that it still reaches, and words in ``links`` leave it as it is."""

    def __init__(self, triggers: set[str], reach: int, factor: float, links: set[str] = frozenset()):
        self.triggers, self.reach, self.factor, self.links = triggers, reach, factor, links

    def step(self, state: int, word: str) -> int:
        return self.reach if word in self.triggers else state if word in self.links else max(0, state - 1)

    def weight(self, state: int) -> float:
        return self.factor if state else 1.0


#: How much more an insult or a threat weighs that is aimed at someone.
AIMED = 1.5
#: The grammar's transducers: negation holds for two words besides links, as in
#: "not going to hurt", a report to about the end of its clause, and a target
#: for the insults near it.  A threat counts only with a target, which may
#: stand anywhere in its clause.
MARKERS = (Marker(NEGATIONS, 3, 0.25, LINKS), Marker(REPORTS, 12, 0.6), Marker(TARGETS, 6, AIMED))


class Grammar:
    """Scores the clauses of texts with a learned lexicon of insults."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon, self.known = lexicon, {}

    def insult(self, word: str) -> float:
        """The weight of a word: its own, or that of its longest known stem."""
        weight = self.known.get(word)
        if weight is None:
            if len(self.known) > MEMORY_WORDS:
                self.known.clear()
            keys = [word, *(word[:n] + "*" for n in reversed(STEMS) if n < len(word))]
            weight = self.known[word] = next((self.lexicon[k] for k in keys if k in self.lexicon), THREAT_WEIGHT if THREAT.fullmatch(word) else 0.0)
        return weight

    def clauses(self, text: str) -> list[float]:
        """The weights above 0 of a text's clauses."""
        words = WORD.findall(text.lower())
        if not any(map(self.insult, set(words))):
            return []
        found, total, threats, aimed, states = [], 0.0, 0.0, False, (0,) * len(MARKERS)
        for word in [*words, "."]:
            if word in CLAUSE_END:
                if aimed:
                    total += threats * AIMED
                if total:
                    found.append(total)
                total, threats, aimed, states = 0.0, 0.0, False, (0,) * len(MARKERS)
                continue
            states = tuple(m.step(s, word) for m, s in zip(MARKERS, states))
            aimed = aimed or word in TARGETS
            weight = self.insult(word)
            if not weight:
                continue
            threat = THREAT.fullmatch(word)
            for marker, state in zip(MARKERS[:2] if threat else MARKERS, states):
                weight *= marker.weight(state)
            if threat:
                threats += weight  # held, as whom it is aimed at may follow
            else:
                total += weight
        return found

    def features(self, text: str) -> list[float]:
        """The heaviest clause and the sum of all, both damped."""
        found = self.clauses(text)
        return [float(np.log1p(max(found, default=0.0))), float(np.log1p(sum(found)))]


def word_keys(text: str) -> set[tuple[str, str]]:
    """The words and stems of a text, each with the word before it."""
    words = [w for w in WORD.findall(text.lower()) if w.isalpha()]
    before = set(zip(words, ["", *words]))
    return before | {(w[:n] + "*", b) for w, b in before for n in STEMS if n < len(w)}


def count_contexts(texts: DataFrame, column: str, only: set[str] | None = None) -> DataFrame:
    """In how many contexts each word and stem occurs.  Copies of a text
    repeat their contexts, so they lend a rare word no weight."""
    def find(batches):
        for batch in batches:
            for _, found in text_slices(batch):
                pairs = set().union(*map(word_keys, found))
                pairs = [p for p in pairs if only is None or p[0] in only]
                yield pa.RecordBatch.from_arrays([pa.array(c, type=pa.string()) for c in zip(*pairs)] if pairs else [pa.array([], type=pa.string())] * 2,
                                                 names=["key", "before"])

    return texts.select("text").mapInArrow(find, "key string, before string").distinct().groupBy("key").agg(F.count("*").alias(column))


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Words and stems that mark toxic texts, with their log odds.

    Among very many rare words some stand in toxic texts alone by chance.  A
    word is kept when its evidence outweighs the number of words tried.
    """
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    share = (sizes.get(1, 0) + 1) / (sum(sizes.values()) + 2)
    toxic = count_contexts(sample.where("label = 1"), "toxic").where(F.col("toxic") >= LEAST_CONTEXTS).toPandas().set_index("key")
    if toxic.empty:
        return {}
    clean = count_contexts(sample.where("label = 0"), "clean", set(toxic.index)).toPandas().set_index("key")
    found = toxic.join(clean).fillna(0)
    rate = (found["toxic"] + 0.1) / (found["toxic"] + found["clean"] + 0.2)
    found["evidence"] = found["toxic"] * np.log(rate / share) + found["clean"] * np.log((1 - rate) / (1 - share))
    found["weight"] = np.log(rate / (1 - rate)) - np.log(share / (1 - share))
    found = found[(found["weight"] >= LEAST_WEIGHT) & (found["evidence"] >= np.log(len(found)) + MARGIN)]
    return found.sort_values("evidence", ascending=False)["weight"].to_dict()


def learn(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> tuple[Grammar, np.ndarray]:
    """The grammar with its lexicon, and the weights that turn its features
    into a probability.

    The lexicon comes from two thirds of the sample and the weights from the
    rest, where the lexicon has not seen which words occur.
    """
    sample = settled(labelled_sample(docs, labels, "toxic", most).withColumn("part", F.pmod(F.xxhash64("text"), F.lit(3))))
    grammar = Grammar(learn_lexicon(sample.where("part > 0").select("label", "text")))
    schema = T.StructType([T.StructField("features", T.ArrayType(T.DoubleType()))])
    rest = map_texts(sample.where("part = 0"), ["label"], "text", schema,
                     lambda: lambda texts: [[grammar.features(t) for t in texts]]).toPandas()
    if rest.empty:
        return grammar, np.array([-3.0, 1.0, 1.0])
    return grammar, fit_logistic(np.stack(rest["features"]), rest["label"].to_numpy(), ridge=0.1)


def toxicity_scores(docs: DataFrame, grammar: Grammar, weights: np.ndarray, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the id, ``score`` (near 1: toxic) and
    ``predicted``.  A null text is scored as an empty one."""
    schema = T.StructType([T.StructField("score", T.DoubleType())])

    def start():
        return lambda texts: [sigmoid(weights[0] + np.array([grammar.features(t) for t in texts]) @ weights[1:])]

    return (map_texts(docs, [id], text, schema, start)
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the whole documents table, learned from ``labels``."""
    docs = documents(spark, data_dir)
    scores = toxicity_scores(docs, *learn(docs, load(spark, data_dir, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")
