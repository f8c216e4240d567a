"""Encoding, decoding and packing against the tokenizers library."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterline.llm import bpe, packing

PIECES = ["a", "the", " ", "  ", "\n", "\t", "'s", "'ll", "1", "é", "ß", "中", "😀", "<|endoftext|>", "!", "\x85", "\xa0", "\x1c", "\0", "tion",
          " th", "\r\n", "²", "½", "_", "aaaa", "И", "ة", "\U0003fc3f"]


@pytest.fixture(scope="module")
def definition():
    with open(bpe.tokenizer_file(), encoding="utf-8") as file:
        return file.read()


def made_up_texts(count):
    random.seed(4)
    return ["", *("".join(random.choices(PIECES, k=random.randint(0, 40))) for _ in range(count))]


def test_both_encoders_match_the_library(definition):
    exact, trie, fast = Tokenizer.from_str(definition), bpe.Encoder(definition), packing.FastEncoder(definition)
    texts = made_up_texts(3000)
    for text, ids, wanted in zip(texts, trie.encode(texts), exact.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(ids, dtype="<u4").tolist() == wanted.ids == fast.encode(text).tolist()
        assert trie.decode(wanted.ids) == text


def test_plan_places_every_piece_once():
    random.seed(6)
    for _ in range(500):
        capacity = random.choice([1, 2, 5, 16, 64])
        counts = {s: random.randint(1, 9) for s in random.sample(range(1, capacity + 1), random.randint(0, min(capacity, 8)))}
        placed = {}
        for times, held in packing.plan_bins(counts, capacity):
            assert times > 0 and sum(size * n for size, n in held.items()) <= capacity
            for size, n in held.items():
                placed[size] = placed.get(size, 0) + n * times
        assert placed == counts


def test_two_pieces_replace_a_loose_one():
    # the longest first would leave 7 + 2 and 6 + ...; two pieces fill 10 exactly
    bins = packing.plan_bins({6: 1, 3: 1, 2: 2}, 10)
    assert max(sum(s * n for s, n in held.items()) for _, held in bins) == 10


def test_packed_documents_are_gapless_and_whole(spark):
    texts = [None, *made_up_texts(60), "word " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack(packing.token_pieces(docs, bpe.tokenizer_file(), capacity=64), 64).collect()
    exact = Tokenizer.from_file(bpe.tokenizer_file())
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert sum((list(r.ids) for r in own), []) == [*exact.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r.length == 64 for r in own[1:])
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    lengths = {}
    for r in rows:
        lengths[r.length] = lengths.get(r.length, 0) + 1
    assert len(ends) == sum(times for times, _ in packing.plan_bins(lengths, 64))


def test_packed_documents_hold_their_ids(spark):
    texts = [None, "two words", "word " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = packing.pack_documents(docs, bpe.tokenizer_file())
    rows = sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece))
    exact = Tokenizer.from_file(bpe.tokenizer_file())
    for i, text in enumerate(texts):
        assert sum((r.ids for r in rows if r.doc_id == i), []) == [*exact.encode(text or "", add_special_tokens=False).ids, 0]
    sums = {(r.doc_id, r.piece): r.ids_crc32 for r in packing.with_checksums(packed).collect()}
    assert sums == {(r.doc_id, r.piece): zlib.crc32(np.array(r.ids, dtype="<u4").tobytes()) for r in rows}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, bpe.tokenizer_file()).count() == 0
    assert bpe.round_trip_digests(bpe.encode_documents(docs, bpe.tokenizer_file())).count() == 0


def test_round_trip_columns_equal_the_library(spark):
    texts = [None, *made_up_texts(80), "word " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    exact = Tokenizer.from_file(bpe.tokenizer_file())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r.doc_id: tuple(r)[1:] for r in bpe.round_trip_digests(bpe.encode_documents(docs, bpe.tokenizer_file())).collect()}
    for i, text in enumerate(texts):
        ids = exact.encode(text or "", add_special_tokens=False).ids
        assert found[i] == (len(ids), digest(",".join(map(str, ids))), digest(exact.decode(ids, skip_special_tokens=False)))
