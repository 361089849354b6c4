"""Byte-level BPE encoding and decoding with a public vocabulary of merge ranks.

A text is split into pre-tokens, and each pre-token is merged on its own: the
adjacent pair with the lowest rank first, the leftmost of equals.  The pairs
wait in a queue with one bucket per rank.  A hierarchical bitmap marks the
buckets in use, so finding the lowest rank takes two find-first-set steps
however long the pre-token is.  A pair that a merge has changed stays in its
bucket and is skipped when its turn comes.

Token ids are kept packed, as little-endian unsigned 32-bit integers in one
binary value per text: four bytes a token, ready to be written to a shard.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warta.shipping import ship_package

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

#: Letters and numbers that came after Unicode 16, in hexadecimal.  The ``regex`` module
#: knows them; the tiktoken library, whose ids these are to be, takes them for symbols.
LATER_LETTERS = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

#: Pre-tokens whose ids a worker remembers, and the longest that it remembers.
MEMO_ENTRIES, MEMO_CHARS = 400_000, 64

BITS = [1 << i for i in range(1024)]


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines()) if token}


def characters(ranges: str) -> frozenset[str]:
    """The characters of hexadecimal code points and ranges of them."""
    ends = ([int(end, 16) for end in r.split("-")] for r in ranges.split())
    return frozenset(chr(i) for r in ends for i in range(r[0], r[-1] + 1))


class Encoder(dict):
    """Maps a pre-token to its packed ids, remembering the frequent ones.

    ``buckets`` holds a heap of positions for each rank.  ``leaves`` has one bit
    for each bucket in use, 256 to a leaf, and a root has one bit for each leaf
    in use.  All are empty between pre-tokens, so they are made only once.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        n_ranks = max(ranks.values(), default=0) + 1
        self.buckets: list[list[int]] = [[] for _ in range(n_ranks)]
        self.leaves = [0] * ((n_ranks >> 8) + 1)
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.later_letters = characters(LATER_LETTERS)
        self.as_symbols = str.maketrans(dict.fromkeys(self.later_letters, "!"))

    def __missing__(self, piece: str) -> bytes:
        ids = self.merge(piece.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= MEMO_CHARS:
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[piece] = packed
        return packed

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one pre-token."""
        ranks, buckets, leaves, root = self.ranks, self.buckets, self.leaves, 0
        if piece in ranks:
            return [ranks[piece]]
        rank_of = ranks.get
        n = len(piece)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        pair = [None] * (n + 1)  # rank of the pair that begins at a part
        changed = range(n - 1)  # parts whose pair is new
        while True:
            for i in changed:
                rank = pair[i] = rank_of(piece[i:after[after[i]]])
                if rank is not None:
                    bucket = buckets[rank]
                    if bucket:
                        heappush(bucket, i)
                    else:
                        bucket.append(i)
                        leaves[rank >> 8] |= BITS[rank & 255]
                        root |= BITS[rank >> 8]
            while root:
                top = (root & -root).bit_length() - 1
                leaf = leaves[top]
                rank = top << 8 | (leaf & -leaf).bit_length() - 1
                bucket = buckets[rank]
                i = heappop(bucket)
                if not bucket:
                    leaves[top] = leaf = leaf & leaf - 1
                    if not leaf:
                        root &= root - 1
                if pair[i] == rank:
                    break
            else:
                break
            gone = after[i]
            end = after[i] = after[gone]
            before[end] = i
            pair[gone] = pair[i] = None
            left = before[i]
            changed = ((i,) if left < 0 else (left, i)) if end < n else () if left < 0 else (left,)
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i:after[i]]])
            i = after[i]
        return ids

    def split(self, text: str) -> list[str]:
        """The pre-tokens of a text."""
        if text.isascii() or self.later_letters.isdisjoint(text):
            return self.pattern.findall(text)
        return [text[m.start():m.end()]
                for m in self.pattern.finditer(text.translate(self.as_symbols))]

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text)))


@lru_cache(maxsize=1)
def _encoder(content: bytes) -> Encoder:
    return Encoder(read_ranks(content))


@lru_cache(maxsize=1)
def _vocabulary(content: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(content).items()}


def _with_binary(df: DataFrame, source: str, target: str, make) -> DataFrame:
    """Add the binary column ``target``, computed from ``source`` in Arrow batches."""
    ship_package(df.sparkSession)
    schema = T.StructType([*(f for f in df.schema if f.name != target),
                           T.StructField(target, T.BinaryType())])
    kept = [i for i, f in enumerate(df.schema) if f.name != target]
    at = df.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array(make(batch.column(at).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept), made], names=schema.names)

    return df.mapInArrow(run, schema)


def encode(df: DataFrame, ranks_path: str, text: str = "text",
           ids: str = "token_ids") -> DataFrame:
    """Add ``ids``: the packed token ids of the column ``text``, without special tokens.

    A null or empty text gives an empty value.  Other columns stay; one named
    like ``ids`` is replaced.
    """
    content = _rank_file(df, ranks_path)
    return _with_binary(df, text, ids, lambda texts: [
        _encoder(content.value).encode(t) if t else b"" for t in texts])


def decode(df: DataFrame, ranks_path: str, ids: str = "token_ids",
           decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``: the UTF-8 bytes that the packed ids stand for (null: empty)."""
    content = _rank_file(df, ranks_path)

    def texts(packed: list[bytes | None]) -> list[bytes]:
        token = _vocabulary(content.value).__getitem__
        return [b"".join(map(token, memoryview(p).cast("I"))) if p else b"" for p in packed]

    return _with_binary(df, ids, decoded, texts)


def _rank_file(df: DataFrame, path: str):
    """The rank file's bytes, sent once to each executor; a vocabulary is under 2 MB."""
    with open(path, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def token_count(ids: str = "token_ids"):
    return (F.octet_length(ids) / 4).cast("long")
