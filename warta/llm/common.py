"""Helpers shared by the text-preparation operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warta.session import ensure_checkpoint_dir
from warta.sources.tables import table_path

#: Bytes of text that numpy works on at once; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20
#: Keys that a join treats as busy, and the partitions over which it deals the rows of each.
BUSY_KEYS, BUSY_PARTS = 1000, 64


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later stages reread those files, so a lost executor costs only its own
    unfinished tasks.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def join_busy_keys(rows: DataFrame, keys: DataFrame, on: list[str], weight: str) -> DataFrame:
    """Inner join of ``rows`` with ``keys``, where a few keys may hold most rows.

    ``keys`` has one row for each key and, in ``weight``, its number of rows.  The
    ``BUSY_KEYS`` keys with most rows are known to all tasks, which deal the rows
    of each over ``BUSY_PARTS`` partitions.  So no other key has more than one in
    ``BUSY_KEYS`` of all rows.
    """
    busy = F.broadcast(keys.orderBy(F.desc(weight)).limit(BUSY_KEYS)
                       .select(*on, F.lit(BUSY_PARTS).alias("_parts")))
    n_parts = F.coalesce("_parts", F.lit(1))
    dealt = rows.join(busy, on, "left").withColumn(
        "_part", F.pmod(F.xxhash64(*rows.columns), n_parts).cast("int"))
    copied = keys.join(busy, on, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), n_parts - 1)))
    return dealt.drop("_parts").join(copied.drop("_parts"), [*on, "_part"]).drop("_part")


def utf8_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into chunks of whole texts.

    Yields (row of the chunk's first text, the chunk's bytes, offsets of its
    texts in those bytes, with the end as last element).  A null text is empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, raw_offsets, raw_data = texts.buffers()
    offsets = np.frombuffer(raw_offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(raw_data or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class Bitmap:
    """A set of 64-bit hashes as a bitmap of fixed size: 2**25 bits, or 4 MB.

    It may hold more than was put in, never less, so it can spare work before an
    exact join but not replace it.  The driver gets 2**19 rows at most.
    """

    BITS = 25

    def __init__(self, hashes: DataFrame):
        slot = F.shiftrightunsigned(hashes.columns[0], 64 - self.BITS)
        words = (hashes.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word"))
                 .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")))
        bits = np.zeros(1 << (self.BITS - 6), np.int64)
        for word, value in words.toLocalIterator():
            bits[word] = value
        self.words = hashes.sparkSession.sparkContext.broadcast(bits.view(np.uint64))

    def __getstate__(self):
        return self.words

    def __setstate__(self, words):
        self.words = words

    def has(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes.view(np.uint64) >> np.uint64(64 - self.BITS)
        return self.words.value[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) == 1
