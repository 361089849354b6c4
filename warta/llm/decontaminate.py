"""Benchmark decontamination by winnowing.

A window of 13 words has nine 5-word grams; the smallest hash among them is its
fingerprint.  Equal windows have equal fingerprints, so every span of 13 or more
words that a document shares with a benchmark item is met.  Document windows
whose fingerprint occurs in the benchmark are joined with the benchmark's
windows on fingerprint and content, and the hits extend to the spans they cover.

The fingerprints of the benchmark reach the tasks as a bitmap of fixed size.
It only spares windows that cannot match, so a large benchmark stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warta.llm.common import Bitmap, checkpointed, utf8_chunks
from warta.llm.hashing import Powers, RangeHasher, lower_table, sliding_minimum, word_ranges
from warta.shipping import ship_package

WINDOW, GRAM = 13, 5

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

WINDOWS = pa.struct({"start": pa.int32(), "length": pa.int32(), "fingerprint": pa.int64(),
                     "content": pa.int64()})


class Chunk:
    """The words of a chunk of texts, hashed, with fingerprints for all windows."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, powers: list[Powers]):
        starts, ends, self.first = word_ranges(data, offsets, _IN_WORD)
        words = RangeHasher(lower_table()[data], powers[0])(starts, ends)
        self.n_words = np.diff(self.first)
        self.upto = np.repeat(self.first[1:], self.n_words)  # end of a word's text
        self.by_gram, self.by_content = (RangeHasher(words, p) for p in powers)

    def starts(self, length: int) -> np.ndarray:
        """Words at which a window of ``length`` words begins."""
        at = np.arange(len(self.upto))
        return at[at + length <= self.upto]

    def fingerprints(self, starts: np.ndarray, length: int) -> np.ndarray:
        """The smallest gram hash of each window; a short window is its own gram."""
        if length < WINDOW:
            return self.by_gram(starts, starts + length)
        return sliding_minimum(self.by_gram.every(GRAM), WINDOW - GRAM + 1)[starts]

    def windows(self, starts: np.ndarray, length: int, prints: np.ndarray) -> pa.StructArray:
        text = np.searchsorted(self.first, starts, "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array((starts - self.first[text]).astype(np.int32)),
             pa.array(np.full(len(starts), length, np.int32)), pa.array(prints.view(np.int64)),
             pa.array(self.by_content(starts, starts + length).view(np.int64))],
            fields=list(WINDOWS))


def _with_windows(df: DataFrame, lengths: list[int] | None,
                  bitmap: Bitmap | None) -> DataFrame:
    """Add n_words and windows to (id, text), and drop the text.

    Without ``lengths`` these are all windows of an item: one of all its words
    where it is short.  With them, only those that the bitmap lets through.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = [Powers(0), Powers(1)]
        for batch in batches:
            for at, data, offsets in utf8_chunks(batch.column(1)):
                chunk = Chunk(data, offsets, powers)
                found, order = [], []
                for length in lengths or range(1, WINDOW + 1):
                    starts = chunk.starts(length)
                    if lengths is None and length < WINDOW:
                        starts = starts[np.repeat(chunk.n_words, chunk.n_words)[starts] == length]
                    if not len(starts):
                        continue
                    prints = chunk.fingerprints(starts, length)
                    if lengths is not None:
                        met = np.flatnonzero(bitmap.has(prints))
                        starts, prints = starts[met], prints[met]
                    found.append(chunk.windows(starts, length, prints))
                    order.append(starts)
                order = np.concatenate(order) if order else np.empty(0, np.int64)
                by_text = np.argsort(order, kind="stable")
                flat = pa.concat_arrays(found or [pa.array([], WINDOWS)]).take(pa.array(by_text))
                ends = np.searchsorted(order[by_text], chunk.first).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(chunk.n_words)), pa.array(chunk.n_words),
                     pa.ListArray.from_arrays(pa.array(ends), flat)],
                    names=["id", "n_words", "windows"])

    kind = df.schema["id"].dataType.simpleString()
    return df.select("id", "text").mapInArrow(
        run, f"id {kind}, n_words long, windows array<struct<start:int,length:int,"
             "fingerprint:long,content:long>>")


def contamination(df: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id") -> DataFrame:
    """(key, n_words, n_hit, items, contaminated) for every row of ``df``.

    ``n_hit`` counts the words inside any window that occurs in ``benchmark``
    (``item``, text), ``items`` lists the items of those windows in the order of
    their names.  An item of fewer than 13 words is one window.  A row is
    contaminated if a twentieth of its words or more are hit.  Null texts have no
    words; rows that repeat a key are judged one by one.
    """
    known = checkpointed(
        _with_windows(benchmark.select(F.col(item).cast("string").alias("id"), "text"), None, None)
        .select("id", F.inline("windows")))
    lengths = [r["length"] for r in known.select("length").distinct().collect()]
    bitmap = Bitmap(known.select("fingerprint"))
    same = ["length", "fingerprint", "content"]
    known = known.groupBy(same).agg(F.collect_set("id").alias("items"))

    rows = df.select(F.struct(F.monotonically_increasing_id().alias("row"),
                              F.col(key).alias("key")).alias("id"), F.col(text).alias("text"))
    rows = checkpointed(_with_windows(rows, lengths, bitmap))
    hits = (rows.select("id.row", F.inline("windows")).join(known, same)
            .groupBy("row").agg(
                F.array_sort(F.collect_list(F.struct(
                    "start", (F.col("start") + F.col("length")).alias("end")))).alias("spans"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda done, span: F.struct(
            (done["n"] + F.greatest(span["end"] - F.greatest(span["start"], done["upto"]), F.lit(0)))
            .alias("n"), F.greatest(done["upto"], span["end"]).alias("upto")),
        lambda done: done["n"])
    hits = hits.select("row", covered.cast("long").alias("n_hit"), "items")
    return (rows.select("id.row", "id.key", "n_words").join(hits, "row", "left")
            .select(F.col("key").alias(key), "n_words",
                    F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .withColumn("contaminated",
                        (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))
