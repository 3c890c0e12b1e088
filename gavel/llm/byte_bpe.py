"""Byte-level BPE encoding and decoding over whole texts, by a rank file in tiktoken's format.

A text is split by the vocabulary's pattern and each match is encoded by itself. A match that is
a token takes its id; otherwise its bytes are merged pair by pair, smallest rank first and leftmost
among equals. A segment tree over the byte positions holds the smallest pair rank at its root, so
that a merge costs a few updates of logarithmic depth however long the match is.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.chunks import ChunkCache
from gavel.llm.words import slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a vocabulary file: base64 and a number per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_bytes(match: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one match that isn't a token itself."""
    n = len(match)
    depth = max(1, (n - 1).bit_length())
    size = 1 << depth
    end = list(range(1, n + 1))  # of the token that starts here
    before = list(range(-1, n - 1))
    tree = [NONE] * (2 * size)
    get = ranks.get
    for i in range(n - 1):
        rank = get(match[i : i + 2])
        if rank is not None:
            tree[size + i] = rank << depth | i
    for p in range(size - 1, 0, -1):
        a, b = tree[2 * p], tree[2 * p + 1]
        tree[p] = a if a < b else b

    def put(i: int, value: int) -> None:
        p = size + i
        tree[p] = value
        while p > 1:
            other = tree[p ^ 1]
            if other < value:
                value = other
            p >>= 1
            if tree[p] == value:
                return
            tree[p] = value

    while tree[1] < NONE:
        i = tree[1] & (size - 1)
        gone = end[i]
        end[i] = after = end[gone]
        put(gone, NONE)
        if after < n:
            before[after] = i
            rank = get(match[i : end[after]])
            put(i, NONE if rank is None else rank << depth | i)
        else:
            put(i, NONE)
        j = before[i]
        if j >= 0:
            rank = get(match[j:after])
            put(j, NONE if rank is None else rank << depth | j)
    out, i = [], 0
    while i < n:
        out.append(ranks[match[i : end[i]]])
        i = end[i]
    return out


class ByteBpe:
    """Encoder and decoder for one vocabulary; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        find = regex.compile(pattern).findall

        @lru_cache(maxsize=200_000)
        def ids_of(match: str) -> bytes:
            data = match.encode()
            rank = ranks.get(data)
            return array("I", [rank] if rank is not None else merge_bytes(data, ranks)).tobytes()

        self.cache = ChunkCache(lambda texts: [b"".join(map(ids_of, find(text))) for text in texts])

    def encode(self, texts: list[str]) -> list[bytes]:
        return self.cache.encode(texts)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


def encode_documents(documents: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN, keep_ids: bool = True) -> DataFrame:
    """Encodes and decodes every text: documents (doc_id, text) -> doc_id, n_tokens, ids_sha256,
    decoded_sha256[, ids].

    ``ids`` is an array of token ids. The digests are of the ids as little-endian unsigned 32-bit
    integers and of the bytes decoded from them. A null text counts as empty and has no tokens.
    Special tokens' names are ordinary text. Other columns are ignored, repeated rows are kept. The
    vocabulary (a few hundred thousand tokens at most) is broadcast.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * keep_ids

    def run(batches):
        coder = ByteBpe(shared.value, pattern)
        for batch in batches:
            for i, j in slices(batch.column(1)):
                part = batch.slice(i, j - i)
                ids = coder.encode([text or "" for text in part.column(1).to_pylist()])
                columns = [
                    part.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                    pa.array([hashlib.sha256(coder.decode(x)).hexdigest() for x in ids]),
                ]
                if keep_ids:
                    columns.append(pa.array([memoryview(x).cast("I").tolist() for x in ids], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)
