"""Personal data in texts by patterns and a skip-chain random field.

Patterns find the plain cases: e-mail addresses, IP addresses, card numbers
and telephone numbers.  The same data often stands in a text again in a form
that no pattern accepts, such as a telephone number without its country
code.  These mentions are the open nodes of a conditional random field.  Each
has a potential for every label from its form, neighbours in the text are
joined in a chain, and mentions that repeat or resemble each other are joined
by skip edges, however far apart they stand.  Messages are passed around the
loops until they settle, so that evidence for one mention labels the others
alike.  Patterns' finds are observed and never change.

The potentials of forms are counted over all texts, so a mention that stands
alone is labelled too when its form is mostly that of personal data.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.llm.batches import map_texts, text_slices
from meterline.llm.tables import documents

KINDS = ("email", "ip", "card", "phone")
OUTSIDE = len(KINDS)
#: Digits, from the end, that make two numbers alike.
ALIKE_DIGITS = 7
#: How much likelier (as a logarithm) joined mentions have equal labels.  Two
#: numbers are alike by chance once in 10 ** ALIKE_DIGITS times.
SKIP_WEIGHT = ALIKE_DIGITS * float(np.log(10))
CHAIN_WEIGHT = 0.1
#: Pseudo-count, beside that of every label, of a mention as no personal data.
OUTSIDE_WEIGHT = 1.0
#: Passes after which messages are damped twice as much, until they settle.
DAMPED_AFTER = 50
SETTLED = 5e-5
#: Potential of every other label of a find, which no number of mentions outweighs.
CERTAIN = -1e9
#: The most digits of a telephone number.
PHONE_DIGITS = 15

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: A number starts where no digit stands before it, so each run is tried once.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MENTION = re.compile(r"(?<![0-9A-Za-z])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,}(?![0-9A-Za-z])"
                     r"|(?<![A-Za-z0-9])[A-Za-z0-9._%+-]{3,64}(?:\x20?[(\[]at[)\]]\x20?|\x20at\x20|\x20@\x20)[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
QUAD = re.compile(r"[0-9]+(?:\x20?\.\x20?[0-9]+){3}")
NOT_DIGIT = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def octets(parts: list[str]) -> bool:
    """Whether all parts are numbers up to 255."""
    return all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in parts)


def emails(text: str) -> list[Span]:
    """Addresses, each found from its @: the name is the run before it."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            free = match.end()
            found.append(Span(0, start, free))
        else:
            free = at + 1
        at = text.find("@", free)
    return found


def base_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and then by place."""
    found = emails(text)
    for match in IP.finditer(text):
        if octets(match[0].split(".")):
            found.append(Span(1, *match.span()))
    for match in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", match[0]) if match.end() - match.start() >= 16 else ""
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(Span(2, *match.span()))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(NOT_DIGIT.sub("", match[0])) <= PHONE_DIGITS:
            found.append(Span(3, *match.span()))
    return found


def form(mention: str) -> str:
    """The form of a mention: its marks, without those only a pattern needs,
    and its last groups of digits.

    Dotted quads of an IP address and numbers with a card's check digit have
    forms of their own, so that dates do not pass for the one, nor other long
    numbers for the other.  The forms are few, however many texts there are.
    """
    if "@" in mention or any(c.isalpha() for c in mention):
        return "name"
    numbers = [g for g in NOT_DIGIT.split(mention) if g]
    if QUAD.fullmatch(mention) and octets(numbers):
        return "quad"
    digits = "".join(numbers)
    if len(digits) > PHONE_DIGITS:
        return "checked" if len(digits) <= 19 and luhn(digits) else "long"
    groups = [str(len(g)) for g in numbers]
    return "".join(sorted(set(NOT_DIGIT.sub(" ", mention)) & {" "})) + "-".join(groups[-2:])


def key(mention: str) -> str:
    """What repeated and similar mentions have in common."""
    if any(c.isalpha() for c in mention):
        return re.split(r"[^A-Za-z0-9._%+-]", mention, maxsplit=1)[0].lower()
    return NOT_DIGIT.sub("", mention)[-ALIKE_DIGITS:]


def open_mentions(text: str, base: list[Span]) -> list[tuple[int, int]]:
    """Mentions that look like personal data and touch no pattern's find."""
    taken, found, i = sorted((s.start, s.end) for s in base), [], 0
    for match in MENTION.finditer(text):
        start, end = match.span()
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if not any(a < end and start < b for a, b in taken[i:i + len(KINDS)]):
            found.append((start, end))
    return found


def label_mentions(text: str, base: list[Span], forms: dict[str, np.ndarray]) -> list[Span]:
    """Spans that the random field adds to the patterns' finds."""
    opened = open_mentions(text, base)
    if not opened:
        return []
    nodes = sorted([(s.start, s.end, s.kind) for s in base] + [(a, b, -1) for a, b in opened])
    unary = np.zeros((len(nodes), OUTSIDE + 1))
    keys, edges, centre = [key(text[a:b]) for a, b, _ in nodes], [], {}
    for i in sorted(range(len(nodes)), key=lambda i: nodes[i][2] < 0):
        centre.setdefault(keys[i], i)  # a pattern's find, if there is one, or the first mention
    for i, (start, end, kind) in enumerate(nodes):
        mention = text[start:end]
        unary[i] = np.where(np.arange(OUTSIDE + 1) == kind, 0, CERTAIN) if kind >= 0 else forms.get(form(mention), forms[""])
        if i:
            edges.append((i - 1, i, CHAIN_WEIGHT))
        # all that are alike join one of them, so that no label has far to go
        if centre[keys[i]] != i:
            edges.append((centre[keys[i]], i, SKIP_WEIGHT))
    best = propagate(unary, edges).argmax(axis=1)
    return [Span(int(label), start, end) for label, (start, end, kind) in zip(best, nodes) if kind < 0 and label < OUTSIDE]


def propagate(unary: np.ndarray, edges: list[tuple[int, int, float]]) -> np.ndarray:
    """Beliefs (logarithms) after loopy message passing.  An edge adds its
    weight where both ends have the same label."""
    if not edges:
        return unary
    source = np.array([e[0] for e in edges] + [e[1] for e in edges])
    target = np.array([e[1] for e in edges] + [e[0] for e in edges])
    gain = np.expm1(np.array([e[2] for e in edges] * 2))[:, None]
    back = np.roll(np.arange(len(source)), len(edges))
    messages = np.zeros((len(source), unary.shape[1]))
    for passes in count():
        step = 0.5 ** (1 + passes // DAMPED_AFTER)
        belief = unary.copy()
        np.add.at(belief, target, messages)
        told = belief[source] - messages[back]
        told = np.exp(told - told.max(axis=1, keepdims=True))
        new = np.log(told.sum(axis=1, keepdims=True) + gain * told)
        new -= new.max(axis=1, keepdims=True)
        change = step * (new - messages)
        messages += change
        if np.abs(change).max() < SETTLED:
            break
    belief = unary.copy()
    np.add.at(belief, target, messages)
    return belief


def learn_forms(docs: DataFrame, text: str = "text") -> dict[str, np.ndarray]:
    """Log potentials of every label for each form of a mention, from the
    patterns' finds and from mentions that none of them accepts."""
    def count(batches):
        for batch in batches:
            for _, texts in text_slices(batch):
                seen = Counter()
                for content in texts:
                    base = base_spans(content)
                    seen.update((form(content[s.start:s.end]), s.kind) for s in base)
                    seen.update((form(content[a:b]), OUTSIDE) for a, b in open_mentions(content, base))
                yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in seen], type=pa.string()), pa.array([k[1] for k in seen], type=pa.int32()),
                                                  pa.array(list(seen.values()), type=pa.int64())], names=["form", "label", "times"])

    counted = (docs.select(text).mapInArrow(count, "form string, label int, times long")
               .groupBy("form", "label").agg(F.sum("times").alias("times")).collect())
    start = np.ones(OUTSIDE + 1)
    start[OUTSIDE] += OUTSIDE_WEIGHT
    forms = {"": start}
    for r in counted:
        forms.setdefault(r["form"], start.copy())[r["label"]] += r["times"]
    return {name: np.log(times / times.sum()) for name, times in forms.items()}


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in sorted(spans))


def find_personal_data(docs: DataFrame, forms: dict[str, np.ndarray], id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the id, how many finds each pattern has
    (``n_email``, ``n_ip``, ``n_card``, ``n_phone``), ``base_sha256`` of these
    finds and ``spans``, all spans as ``kind:start:end`` in code points, those
    of the random field included.  A null text counts as empty."""
    schema = T.StructType([*(T.StructField(f"n_{kind}", T.LongType()) for kind in KINDS),
                           T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())])

    def work(texts):
        rows = []
        for content in texts:
            base = base_spans(content)
            counts = Counter(s.kind for s in base)
            rows.append((*(counts[k] for k in range(len(KINDS))), hashlib.sha256(written(base).encode()).hexdigest(),
                         written(base + label_mentions(content, base, forms))))
        return list(zip(*rows))

    return map_texts(docs, [id], text, schema, lambda: work)


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind, as ``<EMAIL>``."""
    parts, done = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.end <= done:
            continue
        if span.start >= done:
            parts += [text[done:span.start], f"<{KINDS[span.kind].upper()}>"]
        done = span.end
    return "".join([*parts, text[done:]])


def redact_documents(docs: DataFrame) -> DataFrame:
    """The same documents with personal data taken out of their texts, and
    ``n_chars``, where it is a column, counted anew.  Null texts stay null."""
    forms = learn_forms(docs)
    schema = T.StructType([T.StructField("__clean", T.StringType())])

    def work(texts):
        found = []
        for content in texts:
            base = base_spans(content)
            found.append(redact(content, base + label_mentions(content, base, forms)))
        return [found]

    others = [c for c in docs.columns if c != "text"]
    cleaned = map_texts(docs.withColumn("__null", F.col("text").isNull()), [*others, "__null"], "text", schema, lambda: work)
    cleaned = cleaned.withColumn("text", F.when(~F.col("__null"), F.col("__clean")))
    if "n_chars" in others:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def find_personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every text of the documents table."""
    docs = documents(spark, data_dir)
    return find_personal_data(docs, learn_forms(docs))
