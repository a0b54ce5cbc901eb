"""Byte-level BPE encoding and decoding with a rank queue.

The adjacent pairs of a pre-token wait in one bucket per merge rank.  A bucket holds positions in
a linked list of parts, and a two-level bitmap of the ranks in use finds the lowest one with two
find-first-set steps.  A merge only touches its neighbours; entries that it outdates stay behind
and are skipped when their turn comes.  A pre-token of n bytes costs O(n log n), so one of many
megabytes is no trap.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from heapq import heappop, heappush

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import with_text_columns
from quarry.session import table_path

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANK_FILE = "byte_bpe_50k.tiktoken"
#: What the ids kept by a worker may take, and about what a piece takes besides its characters and ids.
CACHED_BYTES, PIECE_BYTES = 160 << 20, 180
_BIT = [1 << i for i in range(1 << 13)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and a rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one pre-token: of all adjacent parts, the pair with the lowest rank merges, leftmost first.

    A part is known by its first byte i and spans word[i : after[i]]; pair[i] is the rank at which it
    merges with the next part.
    """
    if word in ranks:
        return [ranks[word]]
    n, find = len(word), ranks.get
    after, before = list(range(1, n + 2)), list(range(-1, n + 1))
    pair = [find(word[i : i + 2]) for i in range(n - 1)]
    pair.append(None)
    buckets: dict[int, int | list[int]] = {}
    blocks: dict[int, int] = {}
    used = 0
    waiting = [i for i, rank in enumerate(pair) if rank is not None]
    while True:
        for i in waiting:
            rank = pair[i]
            bucket = buckets.get(rank)
            if bucket is None:
                buckets[rank] = i
                block = rank >> 8
                blocks[block] = blocks.get(block, 0) | _BIT[rank & 255]
                used |= _BIT[block]
            elif type(bucket) is int:
                buckets[rank] = [bucket, i] if bucket < i else [i, bucket]
            else:
                heappush(bucket, i)
        if not used:
            break
        block = (used & -used).bit_length() - 1
        bits = blocks[block]
        rank = (block << 8) + (bits & -bits).bit_length() - 1
        bucket = buckets[rank]
        i = bucket if type(bucket) is int else heappop(bucket)
        if type(bucket) is int or not bucket:
            del buckets[rank]
            blocks[block] = bits = bits & (bits - 1)
            if not bits:
                used &= used - 1
        waiting = []
        if pair[i] != rank:
            continue
        j = after[i]
        k = after[j]
        after[i], before[k], pair[j] = k, i, None
        pair[i] = new = find(word[i : after[k]]) if k < n else None
        if new is not None:
            waiting.append(i)
        if i:
            h = before[i]
            pair[h] = new = find(word[h:k])
            if new is not None:
                waiting.append(h)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[word[i : after[i]]])
        i = after[i]
    return ids


class Codec(dict):
    """Encodes and decodes texts; as a dict, it keeps the packed ids of pieces that follow a space.

    A single space between other characters always begins a pre-token, so the pieces between such
    spaces can be encoded apart.  `_RUN` finds the texts where a space stands within a longer run
    of white space; those are split as a whole.
    """

    _RUN = regex.compile(r"\s (?!\S)")

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.find = ranks, regex.compile(SPLIT).findall
        self.tokens = dict(zip(ranks.values(), ranks.keys(), strict=True))
        self.size = 0

    def pack_word(self, word: str) -> bytes:
        ids = merge(word.encode("utf-8", "replace"), self.ranks)
        return struct.pack(f"<{len(ids)}I", *ids)

    def pack(self, text: str) -> bytes:
        return b"".join([self.pack_word(word) for word in self.find(text)])

    def __missing__(self, piece: str) -> bytes:
        if self.size >= CACHED_BYTES:
            self.clear()
            self.size = 0
        first, *rest = self.find(" " + piece)
        # A word with a mark after it shares the ids of the word alone.
        ids = self[first[1:]] + b"".join(map(self.pack_word, rest)) if rest and len(first) > 1 else b"".join(
            map(self.pack_word, (first, *rest)))
        if len(piece) < CACHED_BYTES >> 10:
            self[piece] = ids
            self.size += PIECE_BYTES + len(piece) + len(ids)
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        if self._RUN.search(text):
            return self.pack(text)
        first, *rest = text.split(" ")
        return self.pack(first) + b"".join(map(self.__getitem__, rest))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_codecs: dict[str, Codec] = {}


def codec(path: str) -> Codec:
    """The codec of a rank file, read once per worker."""
    if path not in _codecs:
        _codecs[path] = Codec(read_ranks(path))
    return _codecs[path]


def encode_column(docs: DataFrame, ranks: str, column: str = "text") -> DataFrame:
    """docs with n_tokens and token_ids (packed little-endian unsigned 32-bit integers) of each whole text.

    ranks is the path of the rank file on every machine.  Null texts count as empty: no tokens.
    """

    def prepare():
        encode = codec(ranks).encode

        def compute(texts):
            ids = [encode(x.decode("utf-8", "replace")) for x in texts]
            return [len(x) // 4 for x in ids], ids

        return compute

    return with_text_columns(docs, column, "n_tokens bigint, token_ids binary", prepare)


def decode_column(docs: DataFrame, ranks: str, column: str = "token_ids") -> DataFrame:
    """docs with decoded (binary): the bytes that the packed ids in `column` stand for (null: empty)."""
    return with_text_columns(docs, column, "decoded binary",
                             lambda: lambda ids: [[codec(ranks).decode(x) for x in ids]])


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many tokens it has, and digests of the ids and of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")

    def prepare():
        known = codec(ranks)

        def compute(texts):
            ids = [known.encode(x.decode("utf-8", "replace")) for x in texts]
            return ([len(x) // 4 for x in ids], [hashlib.sha256(x).hexdigest() for x in ids],
                    [hashlib.sha256(known.decode(x)).hexdigest() for x in ids])

        return compute

    fields = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return with_text_columns(docs, "text", fields, prepare).select("doc_id", *(F.col(x.split()[0]) for x in fields.split(", ")))
