"""Phrases whose words stand together more often than apart.

Frequent phrases are found by partitioning.  The corpus is dealt into a few
shards.  A phrase that is found ``support`` times in all has its share of
that in at least one of them, so each shard is mined completely for phrases
that reach the lowered support, and only their union is counted over the
whole corpus.  Shards are mined by hashes, which can only add candidates;
counting goes by the words themselves.

Tasks learn the candidates from a bit table of fixed size.  It lets every
candidate pass and a few phrases more, whose counts turn out too low.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.ranks import in_order
from meterline.llm.tables import documents, settled

SUPPORT = 30
LONGEST = 4
TOP = 2000
CONTAINED_PERCENT = 80
SHARDS = 6
#: Size of the table that tells tasks the candidates, in bits: 16 MB.
FILTER_BITS = 27
#: Bytes of text in hand, and phrases counted together, in a task.
BLOCK_BYTES = 2_000_000
HELD_PHRASES = 6_000_000
#: Groups that the phrases of one input partition are spread over.
BUCKETS_PER_PARTITION = 4

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WORD, SPACE, STOP = 0, 1, 2
KIND = np.zeros(256, dtype=np.uint8)
KIND[list(b" \t")] = SPACE
KIND[list(b".,;:!?\n\v\f\r")] = STOP
BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)
INVERSES = np.array([pow(int(b), -1, 1 << 64) for b in BASES], dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of some texts: their bytes, places, pieces and hashes."""

    def __init__(self, texts: list[bytes]):
        self.octets = LOWER[np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)]
        kinds = KIND[self.octets]
        turns = np.flatnonzero(np.diff(kinds == WORD, prepend=False))
        self.starts, self.ends = turns[::2], turns[1::2]
        self.pieces = np.cumsum(kinds == STOP)[self.starts]

    def hashes(self, which: int) -> np.ndarray:
        """A hash of each word: its bytes as digits, from running sums."""
        size = len(self.octets)
        powers = np.cumprod(np.full(size, BASES[which]))
        sums = np.cumsum((self.octets + np.uint64(1)) * powers)
        before = np.where(self.starts > 0, sums[self.starts - 1], np.uint64(0))
        scale = np.cumprod(np.full(size, INVERSES[which]))
        return _mixed((sums[self.ends - 1] - before) * scale[self.starts])

    def phrases(self, longest: int, salt: int, which: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each number of words: a hash of the phrase that begins at each
        word, and whether it ends within the piece."""
        words = self.hashes(which)
        found = np.full(len(words), salt, dtype=np.uint64)
        for size in range(longest):
            count = max(len(words) - size, 0)
            found = _mixed(found[:count] * BASES[1] + words[size:])
            yield found, self.pieces[:count] == self.pieces[size:]

    def text(self, first: int, size: int) -> bytes:
        return b" ".join(self.octets[self.starts[first]:self.ends[first + size - 1]].tobytes().split())


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, Words]]:
    """Texts of one language at a time, with a salt for their hashes."""
    for batch in batches:
        rows = sorted(zip(batch.column(0).to_pylist(), range(batch.num_rows)))
        for language, own in groupby(rows, key=lambda row: row[0]):
            salt = int(_mixed(np.array([int.from_bytes(language.encode(), "big") & ((1 << 64) - 1), len(language)], dtype=np.uint64)).sum())
            texts, held = [], 0
            for _, row in own:
                texts.append(batch.column(1)[row].as_py())
                held += len(texts[-1])
                if held > BLOCK_BYTES:
                    yield language, salt, Words(texts)
                    texts, held = [], 0
            if texts:
                yield language, salt, Words(texts)


def _keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """A phrase's bucket and, below it, 32 bits of its hash."""
    return (hashes >> np.uint64(33)) % np.uint64(buckets) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)


def _places(keys: np.ndarray, bits: int) -> np.ndarray:
    return _mixed(keys) >> np.uint64(64 - bits)


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.empty(0, dtype=np.int64)


def _local_counts(longest: int, shards: int, buckets: int, enough: int):
    """Counts the phrases of a task by their keys; counts stop at ``enough``."""
    def flush(held: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.sort(np.concatenate(held))
        first = _runs(keys)
        counts = np.minimum(np.diff(first, append=len(keys)), enough).astype(np.uint32)
        keys = keys[first]
        owners = keys >> np.uint64(32)
        cuts = [*_runs(owners).tolist(), len(keys)]
        shard = TaskContext.get().partitionId() % shards
        return pa.RecordBatch.from_arrays([
            pa.array([shard] * (len(cuts) - 1), pa.int32()), pa.array(owners[cuts[:-1]].astype(np.int32)),
            pa.array([keys[a:b].astype(np.uint32).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
            pa.array([counts[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], names=["shard", "bucket", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, salt, words in _blocks(batches):
            for hashes, whole in words.phrases(longest, salt):
                held.append(_keys(hashes[whole], buckets))
                size += len(held[-1])
            if size > HELD_PHRASES:
                yield flush(held)
                held, size = [], 0
        if size:
            yield flush(held)

    return run


def _frequent_in_shard(enough: int, bits: int):
    def run(table: pa.Table) -> pa.Table:
        keys, counts = (np.frombuffer(b"".join(table[name].to_pylist()), dtype=np.uint32) for name in ("keys", "counts"))
        order = np.argsort(keys)
        first = _runs(keys[order])
        totals = np.add.reduceat(counts[order].astype(np.int64), first)
        found = keys[order[first]][totals >= enough].astype(np.uint64) | np.uint64(table["bucket"][0].as_py()) << np.uint64(32)
        places = _places(found, bits)
        return pa.table({"word": pa.array((places >> np.uint64(6)).astype(np.int64)),
                         "bit": pa.array((np.uint64(1) << (places & np.uint64(63))).view(np.int64))})

    return run


def candidates(texts: DataFrame, support: int, longest: int, shards: int, buckets: int, bits: int = FILTER_BITS) -> np.ndarray:
    """Mines every shard and returns the union of their frequent phrases as
    a bit table of ``2 ** bits`` bits."""
    enough = -(-support // shards)
    counts = texts.mapInArrow(_local_counts(longest, shards, buckets, enough), "shard int, bucket int, keys binary, counts binary")
    frequent = counts.groupBy("shard", "bucket").applyInArrow(_frequent_in_shard(enough, bits), "word long, bit long")
    union = frequent.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()  # at most one row per 64 bits of the table
    table = np.zeros(max(1, (1 << bits) // 64), dtype=np.int64)
    table[union["word"].to_numpy()] = union["bits"].to_numpy()
    return table.view(np.uint64)


def _candidate_counts(longest: int, table: np.ndarray, buckets: int, bits: int):
    """Counts the candidates in each block of texts, by their words.  The
    number of all words is given for the phrase null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, salt, words in _blocks(batches):
            texts, counts, passed = [None], [len(words.starts)], None
            for size, ((hashes, whole), (others, _)) in enumerate(zip(words.phrases(longest, salt), words.phrases(longest, salt, 1)), 1):
                places = _places(_keys(hashes, buckets), bits)
                known = whole & (table[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).astype(bool)
                if passed is not None:  # both phrases of one word less are candidates too
                    known &= passed[:-1] & passed[1:]
                passed = known
                rows = np.flatnonzero(known)
                rows = rows[np.argsort(hashes[rows])]
                # a second hash keeps apart what the first may confuse
                first = np.union1d(_runs(hashes[rows]), _runs(others[rows])).astype(np.int64)
                texts += [words.text(row, size) for row in rows[first].tolist()]
                counts += np.diff(first, append=len(rows)).tolist()
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(texts)), pa.array(texts, pa.binary()), pa.array(counts, pa.int64())],
                                             names=["lang", "phrase", "n"])

    return run


def phrase_counts(docs: DataFrame, lang: str = "lang", text: str = "text", support: int = SUPPORT, longest: int = LONGEST,
                  shards: int = SHARDS, bits: int = FILTER_BITS) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``support`` times or
    more in a language, exactly counted: ``lang``, ``phrase``, ``a``.  The
    phrase null has the number of all words."""
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    buckets = BUCKETS_PER_PARTITION * max(texts.rdd.getNumPartitions(), 1)
    table = candidates(texts, support, longest, shards, buckets, bits)
    counted = texts.mapInArrow(_candidate_counts(longest, table, buckets, bits), "lang string, phrase binary, n long")
    return (counted.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("a"))
            .where(f"phrase is null or a >= {support}"))


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", support: int = SUPPORT, longest: int = LONGEST,
                 top: int = TOP, contained_percent: int = CONTAINED_PERCENT, shards: int = SHARDS, bits: int = FILTER_BITS) -> DataFrame:
    """Each language's ``top`` phrases of two words or more.

    A phrase that occurs ``a`` times is cut in two where it holds together
    least: the parts occur ``l`` and ``r`` times, and its score is
    ``2,000,000 a / (l + r)``, rounded down.  Phrases that mostly occur
    inside a longer one are left out.  Returns ``lang``, ``rank`` from 1,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``.

    Words are separated by blanks and tabs, and phrases end at punctuation
    and line breaks; A-Z count as lower case.  Documents without a language
    count as ``und``, null texts as empty, repeated rows each time.  Equal
    scores rank by count, then by phrase.
    """
    counts = settled(phrase_counts(docs, lang, text, support, longest, shards, bits))
    frequent = counts.where("phrase is not null")
    split = frequent.withColumn("w", F.split("phrase", " ")).where("size(w) > 1")
    cuts = split.selectExpr("lang", "phrase", "a", "w", "explode(sequence(1, size(w) - 1)) as cut").selectExpr(
        "lang", "phrase", "a", "cut", "array_join(slice(w, 1, cut), ' ') as head", "array_join(slice(w, cut + 1, size(w)), ' ') as tail")
    parts = (cuts.join(frequent.selectExpr("lang", "phrase as head", "a as l"), ["lang", "head"])
             .join(frequent.selectExpr("lang", "phrase as tail", "a as r"), ["lang", "tail"]))
    score = "2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)"
    scored = parts.groupBy("lang", "phrase", "a").agg(F.expr(f"min(struct({score} as score, cut, l, r))").alias("least"))
    inner = (split.where("size(w) > 2").selectExpr("lang", "a", "w", "explode(sequence(2, size(w) - 1)) as size")
             .selectExpr("lang", "a", "w", "size", "explode(sequence(1, size(w) - size + 1)) as at")
             .groupBy("lang", F.expr("array_join(slice(w, at, size), ' ') as phrase")).agg(F.max("a").alias("longer")))
    left = (scored.join(inner, ["lang", "phrase"], "left")
            .where(f"longer is null or 100 * cast(longer as decimal(20, 0)) < {contained_percent} * cast(a as decimal(20, 0))")
            .select("lang", "phrase", "a", "least.l", "least.r", "least.score"))
    ranked = in_order(settled(left), "lang", F.desc("score"), F.desc("a"), F.col("phrase")).where(F.col("rank") < top)
    words = counts.where("phrase is null").select("lang", F.col("a").alias("n"))
    return ranked.join(words, "lang").select("lang", (F.col("rank") + 1).alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of the whole documents table, per language."""
    return collocations(documents(spark, data_dir))
