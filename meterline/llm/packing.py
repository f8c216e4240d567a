"""Packing tokenized documents into sequences of fixed capacity.

Only the length of a piece decides where it fits, and there are no more
lengths than the capacity.  So packing is planned on the number of pieces of
each length, a table of bounded size, and holds for all documents at once:
a bin with the same contents is made as often as its lengths last.

Bins are filled by best-two-fit: take the longest pieces that fit, then
replace the shortest by two others that fill its place more tightly.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from meterline.llm.batches import text_slices
from meterline.llm.bpe import RARE, byte_alphabet, shared_definition, tokenizer_file
from meterline.llm.ranks import ranked, slices_for
from meterline.llm.tables import documents
from meterline.plans.workspace import fresh_path

CAPACITY = 2048
SEPARATOR = 0
PATTERN = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class FastEncoder:
    """Ids of whole texts by a byte-level BPE tokenizer definition.

    Texts with rare characters, whose classes differ between versions of
    Unicode, go to the ``tokenizers`` library itself.
    """

    def __init__(self, definition: str):
        self.exact = Tokenizer.from_str(definition)
        self.exact.no_truncation()
        self.exact.no_padding()
        model, alphabet = json.loads(definition), byte_alphabet()
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        self.special = list(special)
        self.common = tiktoken.Encoding("byte_level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        if not text.isascii() and RARE.search(text) or any(s in text for s in self.special):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.array(self.common.encode_ordinary(text), dtype="<u4")


def token_pieces(docs: DataFrame, path: str, id: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Every document's ids, closed by a separator, in pieces that fit.

    A document that does not fit whole is cut so that all pieces but the
    first are full.  Returns the id, ``piece``, ``start`` (ids before it),
    ``length`` and the ``ids``.
    """
    definition = shared_definition(docs.sparkSession, path)
    source = docs.select(F.col(id), F.col(text).alias("__text"))
    fields = [T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
              T.StructField("length", T.LongType()), T.StructField("ids", T.ArrayType(T.IntegerType()))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = FastEncoder(definition.value)
        for batch in batches:
            for part, texts in text_slices(batch):
                found, rows, pieces, starts, lengths = [], [], [], [], []
                for row, content in enumerate(texts):
                    found += [encoder.encode(content), np.array([SEPARATOR], dtype="<u4")]
                    size = len(found[-2]) + 1
                    ends = range(size % capacity or capacity, size + 1, capacity)
                    for piece, end in enumerate(ends):
                        start = max(0, end - capacity) if piece else 0
                        for column, value in zip((rows, pieces, starts, lengths), (row, piece, start, end - start)):
                            column.append(value)
                # the pieces follow each other without gaps, so they share one array of ids
                ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), type=pa.int32()), pa.array(np.concatenate(found).astype("<i4")))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, type=pa.int64())), pa.array(pieces, type=pa.int32()),
                     pa.array(starts, type=pa.int64()), pa.array(lengths, type=pa.int64()), ids], names=[id, *[f.name for f in fields]])

    return source.mapInArrow(run, T.StructType([source.schema.fields[0], *fields]))


def _fill(left: np.ndarray, gap: int, held: dict[int, int]) -> int:
    """Puts the longest pieces that fit into the gap; returns what remains."""
    while gap:
        sizes = np.flatnonzero(left[:gap + 1])
        if not len(sizes):
            break
        size = int(sizes[-1])
        count = int(min(left[size], gap // size))
        held[size] = held.get(size, 0) + count
        left[size] -= count
        gap -= count * size
    return gap


def _best_two(left: np.ndarray, room: int) -> tuple[int, int]:
    """The two lengths on hand with the largest sum within ``room``."""
    sizes = np.flatnonzero(left[:room])
    if not len(sizes):
        return 0, 0
    at = np.searchsorted(sizes, np.minimum(sizes, room - sizes), side="right") - 1
    second = np.where(at >= 0, sizes[np.maximum(at, 0)], 0)
    alone = (second == sizes) & (left[sizes] < 2)
    second = np.where(alone, np.where(at >= 1, sizes[np.maximum(at - 1, 0)], 0), second)
    best = int(np.argmax(np.where(second > 0, sizes + second, 0)))
    return (int(sizes[best]), int(second[best])) if second[best] else (0, 0)


def plan_bins(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Packs ``counts`` (pieces by length) into bins by best-two-fit.

    Returns bins as (how often, {length: pieces}).  Equal bins would follow
    each other until a length runs out, so they are made together, and the
    number of entries depends on the capacity only.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for size, count in counts.items():
        left[size] = count
    bins = []
    while left.any():
        rest, held = left.copy(), {}
        gap = _fill(rest, capacity, held)
        if gap:
            small = min(held)
            two = _best_two(rest, gap + small)
            if sum(two) > small:
                held[small] -= 1
                rest[small] += 1
                for size in two:
                    held[size] = held.get(size, 0) + 1
                    rest[size] -= 1
                _fill(rest, gap + small - sum(two), held)
        held = {size: n for size, n in held.items() if n}
        times = min(int(left[size]) // n for size, n in held.items())
        for size, n in held.items():
            left[size] -= n * times
        bins.append((times, held))
    return bins


def pack(pieces: DataFrame, capacity: int = CAPACITY, id: str = "doc_id") -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length``.

    A piece that fills a sequence is one by itself, with a number below 0, and
    is never shuffled.  The others of a length are numbered, and each number
    has its place in the plan.  The plan is broadcast; its size is bounded by
    the capacity.  ``pieces`` is read more than once; pass a stored table.
    """
    full = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    pieces = pieces.where(F.col("length") < capacity)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places, sequence, used = [], 0, dict.fromkeys(counts, 0)
    for times, held in plan_bins(counts, capacity):
        offset = 0
        for size, n in held.items():
            places.append((size, used[size], used[size] + n * times, sequence, times, offset))
            used[size] += n * times
            offset += n * size
        sequence += times
    plan = pieces.sparkSession.createDataFrame(
        places, "size long, first long, past long, sequence long, times long, place long")
    numbered = ranked(pieces.withColumn("__key", F.struct(id, "piece")), "length", "__key", slices_for(max(counts.values(), default=0)))
    copy = F.col("rank") - F.col("first")
    placed = (numbered.join(F.broadcast(plan), (F.col("length") == F.col("size")) & (F.col("rank") >= F.col("first"))
                          & (F.col("rank") < F.col("past")))
            .withColumn("sequence_id", F.col("sequence") + copy % F.col("times"))
            .withColumn("offset", F.col("place") + F.floor(copy / F.col("times")) * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))
    return full.unionByName(placed)


def pack_documents(docs: DataFrame, path: str) -> DataFrame:
    """One row per piece of every document, with its ``ids`` and its place in
    a sequence: the ids of a sequence's pieces, by ``offset``, are what a
    model is trained on.  A null text counts as empty and is a lone separator.

    The pieces are stored by column, so that lengths are counted without
    reading the ids.
    """
    stored = fresh_path(docs.sparkSession, "pieces")
    token_pieces(docs, path).write.option("compression", "zstd").parquet(stored)
    return pack(docs.sparkSession.read.parquet(stored))


def with_checksums(packed: DataFrame) -> DataFrame:
    """Packed pieces with ``ids_crc32``, the checksum of the ids as 32-bit
    little-endian numbers, in place of the ids."""
    at = packed.columns.index("ids")
    fields = list(packed.schema.fields)
    fields[at] = T.StructField("ids_crc32", T.LongType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(at)
            values, ends = lists.flatten().to_numpy().astype("<i4", copy=False), np.cumsum(lists.value_lengths().to_numpy())
            sums = [zlib.crc32(values[a:b]) for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], pa.array(sums, type=pa.int64()), *batch.columns[at + 1:]],
                                             names=[f.name for f in fields])

    return packed.mapInArrow(run, T.StructType(fields))


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs the whole documents table into sequences of 2,048 tokens and
    returns every piece's place and checksum."""
    return with_checksums(pack_documents(documents(spark, data_dir), tokenizer_file()))
