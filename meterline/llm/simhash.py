"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits: a bit is set when it is set in more than half of
the hashes of the document's word shingles.  Documents whose fingerprints
differ in a few bits at most are linked, and links are followed to groups.

Links are found by meeting in the middle.  Two fingerprints that differ in
``r`` bits have a common variant about ``r / 2`` flips away from either, so
each fingerprint emits its variants within that distance and variants are
brought together by a shuffle.  For an odd ``r`` one side has to reach one
flip further.  Fingerprints an odd number of bits apart have different
parity, so only those with an even number of set bits do.  No two rows of a
variant are compared with each other: all link to the smallest one that is
within the short reach, which is close enough to each of them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.llm.batches import map_texts
from meterline.llm.components import components
from meterline.llm.tables import KEY, documents, keep_chosen, settled

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BITS = 64
#: A byte of a hash as eight counters of one byte each.
SPREAD = np.packbits(
    np.pad(np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")[:, :, None],
           ((0, 0), (0, 0), (0, 7))), axis=2, bitorder="little").reshape(256, 8).copy().view(np.uint64).ravel()


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, 0 if it has no words.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  A text with fewer words than a shingle is one shingle.
    """
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], dtype=np.uint64)
    octets = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(octets), 255):  # a counter of one byte holds 255
        counts += SPREAD[octets[start:start + 255]].sum(axis=0, dtype=np.uint64).view(np.uint8)
    return int(np.packbits(counts * 2 > len(octets), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document with its fingerprint as a signed 64-bit integer."""
    schema = T.StructType([T.StructField("fingerprint", T.LongType())])

    def start():
        return lambda texts: [np.array([fingerprint(t, words) for t in texts], dtype=np.uint64).view(np.int64)]

    return map_texts(docs, [id], text, schema, start)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(bits: int) -> list[int]:
    return [_signed(sum(1 << i for i in places)) for places in combinations(range(BITS), bits)]


def with_possible_partner(prints: DataFrame, max_bits: int) -> DataFrame:
    """Drops fingerprints that cannot have another within ``max_bits`` bits.

    Cut into ``max_bits + 5`` segments, two close fingerprints agree in at
    least five of them.  A fingerprint that shares no five segments with any
    other is alone, as most are, and need not emit its variants.
    """
    count = max_bits + 5
    edges = [BITS * i // count for i in range(count + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in kept) for kept in combinations(range(count), 5)]
    masks_column = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(_signed(m)).alias("bits")) for i, m in enumerate(masks)])
    keys = (prints.select("fingerprint", F.explode(masks_column).alias("mask"))
            .select("fingerprint", F.xxhash64("mask.i", F.col("fingerprint").bitwiseAND(F.col("mask.bits"))).alias("key")))
    shared = (keys.groupBy("key").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
              .where("low != high").select("key"))
    return keys.join(shared, "key", "left_semi").select("fingerprint").distinct()


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits``
    bits of each other, directly or through others that are as close.

    ``prints`` has distinct values in ``fingerprint``.  A variant has at most
    as many rows as there are fingerprints within reach of it, whatever the
    size of the corpus.
    """
    spread = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prints = prints.repartition(spread, "fingerprint")  # few rows become very many
    half = max_bits // 2
    near = [flip for bits in range(half + 1) for flip in _flips(bits)]
    emitted = prints.select("fingerprint", F.lit(True).alias("near"), F.explode(F.lit(near)).alias("flip"))
    if max_bits % 2:
        even = prints.where(F.bit_count("fingerprint") % 2 == 0)
        emitted = emitted.unionByName(
            even.select("fingerprint", F.lit(False).alias("near"), F.explode(F.lit(_flips(half + 1))).alias("flip")))
    met = (emitted.groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"))
           .agg(F.min(F.when(F.col("near"), F.col("fingerprint"))).alias("a"),
                F.collect_list("fingerprint").alias("members"))
           .where((F.size("members") > 1) & F.col("a").isNotNull()))
    return (met.select("a", F.explode("members").alias("b")).where("a != b").distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Groups documents whose fingerprints are linked.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id in its group.  Null and empty texts
    have fingerprint 0 and are linked like others.  Rows without an id keep
    their fingerprint and join a group, but never name it.
    """
    prints = settled(fingerprints(docs, id, text, words))
    distinct = settled(prints.groupBy("fingerprint").agg(F.min(id).alias("first_id")))
    roots = components(close_pairs(settled(with_possible_partner(distinct, max_bits)), max_bits))
    grouped = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
               .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        id, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keeps one document of each group, the one with the smallest id.  Rows
    without an id and different texts under one id count as documents of
    their own; of repeated rows one stays."""
    return keep_chosen(docs, lambda keyed: near_duplicates(keyed, id=KEY).where(F.col(KEY) == F.col("component_id")))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(documents(spark, data_dir))
