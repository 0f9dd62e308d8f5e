"""Byte-level BPE with a segment tree: encode texts by a rank file, and decode the ids.

The text is split by the vocabulary's pattern and each match merged on its own.
A segment tree over the match's byte positions holds, for every live pair of
neighbours, its rank and position; the root is the leftmost pair of least rank.
A merge changes the pairs at two neighbours and removes one, each a point
update, so a match of n bytes takes O(n log n) steps, however long it is.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.tokens import stretches

#: How the rank files' vocabularies split text.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Words with punctuation, as the pattern splits them; most stretches of text are such.
SIMPLE = re.compile("([A-Za-zÀ-ÖØ-öø-ɏ]*)([!-/:-@\\[-`{-~]*)")
CACHE_STRETCHES = 1_000_000
CACHE_CHARACTERS = 48
NONE = 1 << 62
SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks, which are their ids, from a `.tiktoken` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one match of the split pattern."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    width = 1 << (size - 1).bit_length()
    # A live pair starts at `at` and is stored as rank * width + at, so the least is the leftmost of least rank.
    tree = [NONE] * (2 * width)
    for at in range(size - 1):
        rank = ranks.get(piece[at : at + 2])
        if rank is not None:
            tree[width + at] = rank * width + at
    for node in range(width - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b
    after, before = list(range(1, size + 2)), list(range(-1, size))
    while tree[1] != NONE:
        at = tree[1] & (width - 1)
        gone = after[at]
        end = after[at] = after[gone]
        before[end] = at
        changes = [(gone, NONE)]
        if end < size:
            rank = ranks.get(piece[at : after[end]])
            changes.append((at, NONE if rank is None else rank * width + at))
        else:
            changes.append((at, NONE))
        if at:
            start = before[at]
            rank = ranks.get(piece[start:end])
            changes.append((start, NONE if rank is None else rank * width + start))
        for leaf, value in changes:
            node = width + leaf
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at : after[at]]])
        at = after[at]
    return ids


class BytePairs(dict):
    """Encoder and decoder for one rank file; as a dict it remembers the ids of stretches between spaces."""

    def __init__(self, path: str):
        super().__init__()
        self.ranks = read_ranks(path)
        self.tokens = {rank: token for token, rank in self.ranks.items()}

    def __missing__(self, stretch: str) -> bytes:
        simple = SIMPLE.fullmatch(stretch, 1) if stretch[0] == " " else SIMPLE.fullmatch(stretch)
        if simple and simple[1]:
            pieces = [stretch[: simple.end(1)], simple[2]] if simple[2] else [stretch]
        else:
            pieces = SPLIT.findall(stretch)
        ids = [token for piece in pieces for token in merge(piece.encode(), self.ranks)]
        coded = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < CACHE_STRETCHES and len(stretch) <= CACHE_CHARACTERS:
            self[stretch] = coded
        return coded

    def encode(self, text: str | None) -> bytes:
        """Ids of a text, 4 little-endian bytes each; none for null or empty text."""
        if not text:
            return b""
        head, *rest = stretches(text)
        return self[head] + b"".join([self[" " + stretch] for stretch in rest])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@functools.lru_cache(maxsize=1)
def byte_pairs(path: str) -> BytePairs:
    """The worker's encoder, kept between tasks."""
    return BytePairs(path)


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode each text, decode its ids, and return `doc_id`, `n_tokens` and SHA-256 digests of ids and decoded bytes."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(ranks_path)
        for batch in batches:
            counts, coded, decoded = [], [], []
            for text in batch.column("text"):
                ids = pairs.encode(text.as_py())
                counts.append(len(ids) // 4)
                coded.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(pairs.decode(ids)).hexdigest())
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(coded, pa.string()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(digests, SCHEMA)
