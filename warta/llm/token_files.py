"""Token-id files: texts encoded to ids and stored with a Huffman code.

The ids of the whole corpus are counted first.  From the counts comes one code of
limited length, in which frequent ids take few bits.  It is canonical, so its
lengths are all that a reader needs.

``write`` leaves two Parquet tables in a folder:

* ``code``: id and length, for every id that occurs.
* ``texts``: one row for each text, in files that follow the order of the keys:
  ``key``, ``start`` (ids of all texts before it), ``n_ids``, ``bits`` (the packed
  ids) and ``checkpoints``, the bit at which every block of ``BLOCK_IDS`` ids begins.

Blocks can be decoded on their own, so a reader can start in the middle of a text,
and ``read`` decodes all blocks of a batch at the same time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from warta.llm.huffman import Code, code_lengths
from warta.session import work_dir
from warta.shipping import ship_package

BLOCK_IDS = 256
#: Ids that are packed or unpacked at once.
BATCH_IDS = 1 << 20
#: Bytes of text that are encoded at once; a longer text is on its own.
TEXT_BYTES = 8 << 20
#: Different pieces of text that a worker remembers.
MAX_PIECES = 1_000_000
#: Code length limit; larger vocabularies get one bit more than they need.
LEAST_LIMIT = 16

_ASCII_OTHER = r"[!-&(-@\[-`{-~]"
LATIN_LETTERS = [chr(c) for c in range(0x100) if chr(c).isalpha() and c not in (0xAA, 0xBA, 0xB5)]
_LATIN_WORD = re.compile(f"[{''.join(LATIN_LETTERS)}]+")


@lru_cache(maxsize=2)
class PieceEncoder:
    """Encodes texts by their different pieces, each of which is encoded once.

    For byte-level tokenizers that drop white space, take a run of letters as one unit
    and never join ASCII letters with other ASCII characters, except after an
    apostrophe.  Texts are cut at those places.
    """

    def __init__(self, model: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True  # their names in a text are plain text
        normalizer = self.tokenizer.normalizer
        self.lowers = bool(normalizer) and normalizer.normalize_str("AZ") == "az"
        # How the vocabulary writes each letter, as the tokenizer's own steps give it.
        to_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.written = {ord(c): to_bytes.pre_tokenize_str(
            normalizer.normalize_str(c) if normalizer else c)[0][0] for c in LATIN_LETTERS}
        self.end_id = end_id
        self._forget()

    def _forget(self) -> None:
        # Piece 0 is the end of a text.
        self.places: dict[str, int] = {}
        self.ids, self.first = np.array([self.end_id], np.uint32), np.array([0, 1])

    def _learn(self, pieces: list[str]) -> None:
        names = [p for p in pieces if _LATIN_WORD.fullmatch(p)]
        others = [p for p in pieces if not _LATIN_WORD.fullmatch(p)]
        # A word is one unit of the model, which can take it without cutting again.
        model, units = self.tokenizer.model, " ".join(names).translate(self.written).split(" ")
        found = [[t.id for t in model.tokenize(u)] for u in units[:len(names)]]
        found += [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        self.places.update(zip(names + others, range(len(self.first) - 1, len(self.first) + len(found))))
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum([*map(len, found)])])
        self.ids = np.concatenate([self.ids, np.fromiter(chain(*found), np.uint32)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by the end id, and where each text begins."""
        for pattern in (f"([A-Za-z])({_ASCII_OTHER})", f"({_ASCII_OTHER})([A-Za-z])"):
            texts = pc.replace_substring_regex(texts, pattern, r"\1 \2")
        pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts) if self.lowers else texts)
        listed = pieces.flatten().dictionary_encode()
        names = listed.dictionary.to_pylist()
        if len(self.places) > MAX_PIECES:
            self._forget()
        if new := [p for p in names if p not in self.places]:
            self._learn(new)
        places = np.fromiter(map(self.places.__getitem__, names), np.int64, len(names))
        ends = pieces.offsets.to_numpy()[1:] - pieces.offsets[0].as_py()
        places = np.insert(places[listed.indices.to_numpy()], ends, 0)
        sizes = np.diff(self.first)[places]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat((self.first[places] - upto[:-1]).astype(np.int32), sizes)
        at += np.arange(upto[-1], dtype=np.int32)
        return self.ids[at], upto[np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])]


def _binary(data: bytes | np.ndarray, begins: np.ndarray) -> pa.Array:
    """A binary column of the slices of ``data`` between successive ``begins``."""
    return pa.Array.from_buffers(pa.binary(), len(begins) - 1,
                                 [None, pa.py_buffer(begins.astype(np.int32)), pa.py_buffer(data)])


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column and where each value begins, with the end."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _slices(batches: Iterator[pa.RecordBatch], size: str, limit: int | None = None
            ) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices whose ``size`` sums to about ``limit``, or ``BATCH_IDS``."""
    for batch in batches:
        share = np.cumsum(batch.column(size).to_numpy()) // (limit or BATCH_IDS)
        cuts = [0, *(np.flatnonzero(np.diff(share)) + 1), batch.num_rows]
        for first, last in zip(cuts, cuts[1:]):
            if last > first:
                yield batch.slice(first, last - first)


def encode(df: DataFrame, tokenizer_file: str, end_id: int, key: str = "doc_id",
           text: str = "text", id_type: str = "<u4") -> DataFrame:
    """(key, n_ids, ids) for every row: the ids of its whole text and ``end_id``.

    ``ids`` are packed integers of ``id_type``.  A null text is empty.
    """
    ship_package(df.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        model = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model, end_id)
        for batch in _slices(batches, "size", TEXT_BYTES):
            ids, begins = encoder.encode(batch.column("text"))
            ids = ids.astype(id_type)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(np.diff(begins)), _binary(ids, begins * ids.itemsize)],
                ["key", "n_ids", "ids"])

    return df.select(
        F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"),
        F.coalesce(F.octet_length(text), F.lit(0)).alias("size")).mapInArrow(
        run, "key long, n_ids long, ids binary")


def count_ids(encoded: DataFrame, id_type: str = "<u4") -> np.ndarray:
    """How often each id occurs; the driver gets one row for each different id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in _slices(batches, "n_ids"):
            counts = np.bincount(_joined(batch.column("ids"))[0].view(id_type))
            total = np.pad(total, (0, max(0, len(counts) - len(total))))
            total[:len(counts)] += counts
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    rows = (encoded.select("n_ids", "ids").mapInArrow(run, "id long, n long")
            .groupBy("id").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(max((r.id for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r.id] = r.n
    return counts


def _sharded(encoded: DataFrame, n_shards: int) -> DataFrame:
    """Add ``shard``: successive ranges of keys with about equally many texts.

    Null keys come first.  A key that many rows share is dealt by ``row`` over all
    shards that its rows would fill.
    """
    key = F.coalesce("key", F.lit(-2**63))
    borders = encoded.select(F.percentile_approx(
        key, [i / n_shards for i in range(1, n_shards)] or [0.5], 100 * n_shards)).first()[0] or []
    borders = F.array(*map(F.lit, borders[:n_shards - 1])).cast("array<long>")
    below = F.size(F.filter(borders, lambda b: b < key))
    equal = F.size(F.filter(borders, lambda b: b == key))
    return encoded.withColumn(
        "shard", below + F.pmod(F.xxhash64("row"), equal + 1).cast("int"))


def write(df: DataFrame, folder: str, tokenizer_file: str, end_id: int, key: str = "doc_id",
          text: str = "text", n_shards: int | None = None) -> None:
    """Encode the texts of ``df`` and write them to ``folder``, which must be new.

    Rows are written in ascending order of ``key`` (an integer); rows that share a key
    follow each other, and those without one come first.  ``n_shards`` is by default the
    session's number of shuffle partitions.  No rows give empty tables.
    """
    spark = df.sparkSession
    n_shards = n_shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids_path = work_dir(spark, "token-ids")
    highest = max(end_id, Tokenizer.from_file(tokenizer_file).get_vocab_size() - 1)
    id_type = "<u2" if highest < 1 << 16 else "<u4"
    (encode(df, tokenizer_file, end_id, key, text, id_type)
     .withColumn("row", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(ids_path))
    encoded = _sharded(spark.read.parquet(ids_path), n_shards)

    counts = count_ids(encoded, id_type)
    lengths = code_lengths(counts, max(LEAST_LIMIT, int(np.count_nonzero(counts)).bit_length() + 1))
    code = Code(lengths)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)],
                          "id int, length int").coalesce(1).write.parquet(f"{folder}/code")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, "n_ids"):
            data, offsets = _joined(batch.column("ids"))
            first = offsets // np.dtype(id_type).itemsize
            bits, begins, bit = code.pack(data.view(id_type), first)
            blocks = -(-np.diff(first) // BLOCK_IDS)
            upto = np.concatenate([[0], np.cumsum(blocks)])
            block = np.arange(upto[-1]) - np.repeat(upto[:-1], blocks)
            marks = bit[np.repeat(first[:-1], blocks) + block * BLOCK_IDS].astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("shard", "key", "n_ids")), _binary(bits, begins),
                 _binary(marks, upto * 4)], ["shard", "key", "n_ids", "bits", "checkpoints"])

    ids_before = np.zeros(n_shards + 1, np.int64)
    for r in encoded.groupBy("shard").agg(F.sum("n_ids").alias("n")).collect():
        ids_before[r.shard + 1:] += r.n

    def with_start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = None
        for batch in batches:  # each partition is one shard
            n_ids = batch.column("n_ids").to_numpy()
            start = ids_before[batch.column("shard")[0].as_py()] if start is None else start
            ends = start + np.cumsum(n_ids)
            yield batch.select(["key", "n_ids", "bits", "checkpoints"]).append_column(
                "start", pa.array(ends - n_ids))
            start = ends[-1]

    columns = "key long, n_ids long, bits binary, checkpoints binary"
    (encoded.select("shard", "key", "n_ids", "ids").mapInArrow(pack, f"shard int, {columns}")
     .repartitionById(n_shards, "shard").sortWithinPartitions("key")
     .mapInArrow(with_start, f"{columns}, start long").write.parquet(f"{folder}/texts"))


def read(spark: SparkSession, folder: str) -> DataFrame:
    """(key, start, n_ids, ids) of every text in ``folder``, decoded."""
    ship_package(spark)
    rows = spark.read.parquet(f"{folder}/code").collect()
    lengths = np.zeros(max((r.id for r in rows), default=0) + 1, np.int64)
    for r in rows:
        lengths[r.id] = r.length
    code = Code(lengths)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, "n_ids"):
            data, begins = _joined(batch.column("bits"))
            marks, upto = _joined(batch.column("checkpoints"))
            n_ids, blocks = batch.column("n_ids").to_numpy(), np.diff(upto) // 4
            at = marks.view(np.uint32) + np.repeat(begins[:-1] * 8, blocks)
            counts = np.full(len(at), BLOCK_IDS)
            counts[upto[1:] // 4 - 1] = n_ids - (blocks - 1) * BLOCK_IDS
            ids = code.unpack(data, at, counts)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("key", "start", "n_ids")),
                 _binary(ids, np.concatenate([[0], np.cumsum(n_ids)]) * 4)],
                ["key", "start", "n_ids", "ids"])

    return spark.read.parquet(f"{folder}/texts").mapInArrow(
        unpack, "key long, start long, n_ids long, ids binary")
