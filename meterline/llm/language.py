"""Language identification with Bloom filters that share their cells.

Each language has a Bloom filter of its frequent character n-grams.  The
filters are stored bit-sliced: a cell holds one bit for each language, so one
lookup per hash function answers for all languages at once, and the common
bits name the languages that contain the n-gram.  A text's hits per language,
less those that a filter as full as the language's gives by chance, decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.llm.batches import map_texts, text_slices
from meterline.llm.tables import documents, held_out, settled

GRAM = 4
#: About so many documents of each language are learned from, or all it has.
SAMPLE = 2_000
#: An n-gram that makes up less of a language's n-grams tells nothing.
RARE = 2e-6
#: An n-gram this much rarer than in another language is borrowed from it,
#: as in quotations, and does not count as the language's own.
BORROWED = 0.1
#: Cells for each n-gram of the language that has most, and looked up for one.
ROOM = 16
HASHES = 3
#: Languages that a word of a cell has bits for.
WORD_BITS = 64
UNKNOWN = "und"
SLICE_BYTES = 1_000_000
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)


def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def grams(text: str, letters: np.ndarray) -> np.ndarray:
    """Hashes of all n-grams of a text: lower-case letters, with each run of
    other characters as one gap.  Empty if there is no letter."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letter = letters[points]
    if not letter.any():
        return np.empty(0, dtype=np.uint64)
    after = np.concatenate([[False], letter[:-1]])
    kept = np.where(letter, points, 0)[letter | after].astype(np.uint64)
    kept = np.concatenate([np.zeros(2, dtype=np.uint64), kept, np.zeros(1, dtype=np.uint64)])
    found = np.zeros(len(kept) - GRAM + 1, dtype=np.uint64)
    for i, factor in enumerate(_FACTORS):
        found += kept[i:len(found) + i] * factor
    found ^= found >> np.uint64(29)
    found *= _FACTORS[0]
    return found ^ (found >> np.uint64(32))


def pieces(text: str) -> list[str]:
    """A very long text in parts that overlap, so that no n-gram is lost."""
    return [text[i:i + SLICE_BYTES + GRAM - 1] for i in range(0, max(len(text), 1), SLICE_BYTES)]


class LanguageFilters:
    """Bit-sliced Bloom filters of the n-grams of each language.

    A cell has as many words as the languages need.
    """

    def __init__(self, found: dict[str, np.ndarray]):
        self.languages = sorted(found)
        most = max(map(len, found.values()), default=0)
        size = 1 << max(10, (ROOM * most).bit_length())
        narrow = np.min_scalar_type((1 << min(len(found), WORD_BITS)) - 1)
        self.words = [np.zeros(size, dtype=narrow) for _ in range(0, len(found), WORD_BITS)]
        for i, language in enumerate(self.languages):
            word = self.words[i // WORD_BITS]
            for places in self._places(found[language]):
                word[places] |= word.dtype.type(1 << i % WORD_BITS)
        full = np.array([np.count_nonzero(word & bit) / size for word, bit in self._bits()])
        self.by_chance = full ** HASHES

    def _bits(self):
        """The word and the bit in it of each language."""
        for i in range(len(self.languages)):
            word = self.words[i // WORD_BITS]
            yield word, word.dtype.type(1 << i % WORD_BITS)

    def _places(self, found: np.ndarray) -> list[np.ndarray]:
        """The cells of each n-gram, by two halves of its hash."""
        low, step = found & np.uint64(0xFFFFFFFF), found >> np.uint64(32) | np.uint64(1)
        return [low + np.uint64(i) * step & np.uint64(len(self.words[0]) - 1) for i in range(HASHES)]

    def hits(self, found: np.ndarray) -> np.ndarray:
        """How many of the n-grams each language contains."""
        if not self.words:
            return np.zeros(0)
        places, hits = self._places(found), []
        for first, word in enumerate(self.words):
            masks = word[places[0]]
            for place in places[1:]:
                masks = masks & word[place]
            here = min(WORD_BITS, len(self.languages) - first * WORD_BITS)
            hits += [np.count_nonzero(masks & masks.dtype.type(1 << i)) for i in range(here)]
        return np.array(hits)

    def predict(self, text: str, letters: np.ndarray) -> tuple[str, float]:
        """The language and its share of all corrected hits."""
        total, hits = 0, np.zeros(len(self.languages))
        for piece in pieces(text):
            found = grams(piece, letters)
            total += len(found)
            hits += self.hits(found)
        if not total or not self.languages:
            return UNKNOWN, 0.0
        true = np.maximum(0, (hits / total - self.by_chance) / (1 - self.by_chance))
        best = int(np.argmax(true))
        return self.languages[best], float(true[best] / true.sum()) if true.any() else 0.0


def learn(docs: DataFrame) -> LanguageFilters:
    """Builds the filters from texts with a known ``lang`` outside the
    held-out fold."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    sizes = known.groupBy("lang").agg(F.count("*").alias("size"))  # a row per language
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31)) / (1 << 31)
    sample = known.join(F.broadcast(sizes), "lang").where(part * F.col("size") < SAMPLE).select("lang", "text")

    def count(batches):
        letters = letter_table()
        for batch in batches:
            for part, texts in text_slices(batch, SLICE_BYTES):
                held: dict[str, list[np.ndarray]] = {}
                for language, text in zip(part.column(0).to_pylist(), texts):
                    held.setdefault(language, []).extend(grams(p, letters) for p in pieces(text))
                for language, found in held.items():
                    distinct, times = np.unique(np.concatenate(found), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([language] * len(distinct), type=pa.string()), pa.array(distinct.view(np.int64)),
                                                      pa.array(times)], names=["lang", "gram", "times"])

    counted = sample.mapInArrow(count, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    counted = settled(counted)
    totals = counted.groupBy("lang").agg(F.sum("times").alias("total"))
    kept = (counted.join(F.broadcast(totals), "lang").withColumn("share", F.col("times") / F.col("total"))
            .where(F.col("share") >= RARE).select("lang", "gram", "share").toPandas())  # at most 1 / RARE a language
    share = kept["share"]
    kept = kept[share >= BORROWED * share.groupby(kept["gram"]).transform("max")]
    return LanguageFilters({language: part["gram"].to_numpy().view(np.uint64) for language, part in kept.groupby("lang")})


def languages(docs: DataFrame, filters: LanguageFilters, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the id, ``lang_pred`` and ``score``.  Null texts
    and texts without a letter are ``und``."""
    schema = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def start():
        letters = letter_table()
        return lambda texts: list(zip(*[filters.predict(t, letters) for t in texts]))

    return map_texts(docs, [id], text, schema, start)


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every text of the documents table."""
    docs = documents(spark, data_dir)
    return languages(docs, learn(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
