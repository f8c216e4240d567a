"""Byte-pair encoding of texts over a trie of their distinct words.

Byte-pair encoding has a property that lets prefixes share work: the
encoding of a prefix of a word is fixed by its last token, since what comes
before is the encoding of a shorter prefix.  The distinct words of many texts
form a trie, and one depth-first walk gives each node its last token.  A
word's tokens are then read back from its end.

A token can be last at a node when it is a suffix of the path and would not
merge differently with the token before it.  Exactly one token qualifies.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from meterline.llm.batches import map_texts
from meterline.llm.tables import documents

#: Chunks and words kept between batches; beyond that the memory starts anew.
MEMORY_ENTRIES = 300_000
#: A rank after that of every merge.
LAST = 1 << 60
#: Marks a chunk with no space before it.
START = "\0"
#: Below this code point the pattern here cuts texts; with others, the
#: tokenizer's own splitter does.
COMMON = 0x530


def _class(kind: str) -> str:
    """The code points below ``COMMON`` of a general category, for a pattern."""
    return "".join(re.escape(chr(c)) for c in range(COMMON) if unicodedata.category(chr(c))[0] == kind)


_LETTER, _NUMBER, _SPACE = _class("L"), _class("N"), "\\t-\\r \\x85\\xa0"
#: The byte-level splitter: contractions, letters, numbers, other signs, white space.
WORD = re.compile(f"'(?:s|t|re|ve|m|ll|d)| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_SPACE}{_LETTER}{_NUMBER}]+"
                  f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: White space beside a space that ``str.split`` would cut differently.
IRREGULAR = re.compile(f" [{_SPACE}]| $")
CHUNK = re.compile(f"(?= [^{_SPACE}])")
RARE = re.compile(f"[{chr(COMMON)}-\U0010ffff]")


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in a vocabulary file:
    printable Latin-1 bytes stand for themselves, others follow from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes and decodes texts with a byte-level BPE tokenizer definition.

    Ids are kept as bytes, four per id, little end first, so that a text's
    ids are the joined ids of its chunks.  A chunk is a word with the space
    before it and the signs behind it, and is encoded once while remembered.
    """

    def __init__(self, definition: str):
        model = json.loads(definition)
        alphabet = byte_alphabet()
        vocabulary = model["model"]["vocab"]
        self.splitter = Tokenizer.from_str(definition).pre_tokenizer
        self.specials = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) + ")") if self.specials else None
        self.tokens = {bytes(alphabet[c] for c in token): i for token, i in vocabulary.items() if token not in self.specials}
        self.octets = {i: token for token, i in self.tokens.items()} | {i: t.encode() for t, i in self.specials.items()}
        self.longest = max(map(len, self.tokens))
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self.merges = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        self.parts = {vocabulary[a + b]: (vocabulary[a], vocabulary[b]) for a, b in reversed(merges)}
        self.ranks = {token: self.merges[pair] for token, pair in self.parts.items()}
        self.spines: tuple[dict, dict] = ({}, {})
        self.tokens = {octets: token for octets, token in self.tokens.items() if self._reachable(token)}
        self.four = {i: i.to_bytes(4, "little") for i in self.octets}
        self.follows: dict[int, bool] = {}
        self.words: dict[bytes, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def _spine(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens at one end of a token while it is built, from the byte
        to the whole, each with the rank of the merge that takes it up."""
        known = self.spines[side].get(token)
        if known is None:
            known, rank = [(token, LAST)], self.ranks.get(token)
            if rank is not None:
                inner = self._spine(self.parts[token][side], side)
                known = [*inner[:-1], (inner[-1][0], rank), *known]
            self.spines[side][token] = known
        return known

    def _can_follow(self, before: int, token: int) -> bool:
        """Whether merging the bytes of both gives ``before`` and ``token``.

        The tokens on either side of the seam grow in the order of the merge
        ranks.  They stay apart unless a pair across the seam comes first; of
        two equal pairs the left one does.
        """
        left, right = self._spine(before, 1), self._spine(token, 0)
        i = j = 0
        while True:
            (a, a_rank), (b, b_rank) = left[i], right[j]
            across = self.merges.get((a, b), LAST)
            if across < a_rank and across <= b_rank and across < LAST:
                return False
            if a_rank == b_rank == LAST:
                return True
            if a_rank <= b_rank:
                i += 1
            else:
                j += 1

    def _reachable(self, token: int) -> bool:
        """Whether merging the token's own bytes gives the token."""
        if token not in self.parts:
            return True
        left, right = self.parts[token]
        whole, self.merges[left, right] = self.merges[left, right], LAST
        alone = self._can_follow(left, right)
        self.merges[left, right] = whole
        return alone and self._reachable(left) and self._reachable(right)

    def encode_words(self, words: list[bytes]) -> None:
        """Encodes distinct words into ``self.words``.

        Sorted words are their trie in depth-first order: what a word shares
        with the word before it is the path down to their common node, whose
        last tokens still stand in ``last``.
        """
        tokens, longest, follows, four = self.tokens, self.longest, self.follows, self.four
        last, size, before = [-1], [0], b""
        for word in sorted(words):
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1:], size[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - 1, max(-1, end - longest - 1), -1):
                    token = tokens.get(word[start:end])
                    if token is None:
                        continue
                    if start:
                        pair = last[start] << 32 | token
                        fits = follows.get(pair)
                        if fits is None:
                            fits = follows[pair] = self._can_follow(last[start], token)
                        if not fits:
                            continue
                    last.append(token)
                    size.append(end - start)
                    break
            end, found = len(word), []
            while end:
                found.append(four[last[end]])
                end -= size[end]
            self.words[word] = b"".join(found[::-1])
            before = word

    def _learn(self, chunks: set[str]) -> None:
        """Encodes chunks that are not remembered; all but those marked by a
        leading NUL have a space before them."""
        parts = {chunk: [w.encode() for w in WORD.findall(chunk[1:] if chunk[:1] == START else " " + chunk)] for chunk in chunks}
        self.encode_words([w for w in set(chain.from_iterable(parts.values())) if w not in self.words])
        words = self.words
        for chunk, found in parts.items():
            self.chunks[chunk] = b"".join([words[w] for w in found])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, special tokens in it included."""
        if max(len(self.chunks), len(self.words)) > MEMORY_ENTRIES:
            self.chunks.clear()
            self.words.clear()
        known, cut, unknown = self.chunks, [], set()
        for text in texts:
            pieces = self.special.split(text) if any(s in text for s in self.specials) else [text]
            cut.append([self._cut(piece) if i % 2 == 0 else piece for i, piece in enumerate(pieces)])
            for part in cut[-1][::2]:
                unknown.update(set(part).difference(known))
        self._learn(unknown)
        ids = known.__getitem__
        return [b"".join([b"".join(map(ids, part)) if i % 2 == 0 else self.four[self.specials[part]]
                          for i, part in enumerate(pieces)]) for pieces in cut]

    def _cut(self, text: str) -> list[str]:
        """Cuts a text before single spaces, where words never join.  The
        space is left off; chunks without one are marked."""
        if not text:
            return []
        if START in text or not text.isascii() and RARE.search(text):
            chunks = [START + text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]
            octets = {c: c[1:].encode() for c in set(chunks)}
            self.encode_words([w for w in octets.values() if w not in self.words])
            self.chunks |= {c: self.words[w] for c, w in octets.items()}
            return chunks
        if IRREGULAR.search(text):
            chunks = CHUNK.split(START + text)
            return [chunks[0], *[chunk[1:] for chunk in chunks[1:]]]
        chunks = text.split(" ")
        chunks[0] = START + chunks[0]
        return chunks

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.octets.__getitem__, ids)).decode("utf-8", "replace")


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer definition, by default in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_definition(spark: SparkSession, path: str):
    """The tokenizer definition (of fixed size) sent once to each executor."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, path: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text (null: empty) as ``ids``, with ``decoded``, the text that
    the ids give back."""
    definition = shared_definition(docs.sparkSession, path)
    schema = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])

    def start():
        encoder = Encoder(definition.value)

        def work(texts):
            ids = [np.frombuffer(i, dtype="<i4") for i in encoder.encode(texts)]
            return [ids, [encoder.decode(i.tolist()) for i in ids]]

        return work

    return map_texts(docs, [id], text, schema, start)


def round_trip_digests(encoded: DataFrame, id: str = "doc_id") -> DataFrame:
    """The number of ids and SHA-256 digests of the ids (decimal, joined by
    commas) and of the decoded text, for comparing tokenizers."""
    return encoded.select(id, F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes the whole documents table."""
    return round_trip_digests(encode_documents(documents(spark, data_dir), tokenizer_file()))
