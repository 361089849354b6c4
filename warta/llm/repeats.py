"""Removal of long strings that occur more than once, with suffix arrays.

Every byte inside a 200-byte string that also starts anywhere else goes.  To
find those strings without sorting the whole corpus, texts are cut into
segments whose borders depend on content alone: a window of 200 bytes belongs
to the 40-byte gram with the smallest hash inside it, its anchor.  Equal windows
have equal anchors, so they always lie in segments with the same anchor.

* An anchor that occurs once cannot hold a repeated string.
* Segments that are equal as a whole are repeated as a whole.
* The other segments of an anchor differ somewhere.  They are dealt into shards
  of bounded size, and each shard gets a suffix array by Larsson-Sadakane
  refinement and common prefixes by Kasai's method, which show the windows that
  repeat.  An anchor with many different segments fills several shards, on any
  number of tasks.  Each of them sorts its windows by hash and deals them out by
  hash range, and binary search in the merged range finds those of other shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warta.llm.common import Bitmap, checkpointed, join_busy_keys, utf8_chunks
from warta.llm.hashing import Powers, RangeHasher, mix, sliding_minimum
from warta.shipping import ship_package

SPAN, GRAM = 200, 40
#: Bytes of segments that fill a shard.  The last anchor of a shard is taken in whole,
#: so a suffix array covers about twice as many at most.
SHARD_BYTES = 1 << 18

SEGMENTS = pa.schema({"row": pa.int64(), "anchor": pa.int64(), "content": pa.int64(),
                      "first": pa.int32(), "last": pa.int32()})
RUNS = pa.schema({"row": pa.int64(), "first": pa.int32(), "last": pa.int32()})
SORTED = pa.schema({"anchor": pa.int64(), "hash_range": pa.int64(), "windows": pa.binary()})
#: One of a shard's sorted windows.  The row is -1 where the shard itself repeats the window.
WINDOW = np.dtype([("hash", "<u8"), ("row", "<i8"), ("start", "<i4")])


def segments(data: np.ndarray, offsets: np.ndarray, powers: list[Powers]):
    """(text, anchor, content, first, last) of a chunk's segments.

    ``first`` and ``last`` are the starts of a segment's windows in its text.
    """
    n = len(data)
    marks = np.zeros(n + 1, np.int32)  # whether a window may start here
    long = np.diff(offsets) >= SPAN
    marks[offsets[:-1][long]] += 1
    marks[offsets[1:][long] - SPAN + 1] -= 1
    starts = np.flatnonzero(np.cumsum(marks))
    if not len(starts):
        return [np.empty(0, np.int64)] * 5
    grams = RangeHasher(data, powers[0]).every(GRAM)
    bits = np.uint64(n.bit_length())
    at = np.arange(len(grams), dtype=np.uint64)
    smallest = sliding_minimum(grams >> bits << bits | at, SPAN - GRAM + 1)[starts]
    anchor = (smallest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero(np.diff(anchor, prepend=-1))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    anchor = anchor[new]
    shape = (anchor - first) * SPAN + last - first
    content = mix(RangeHasher(data, powers[1])(first, last + SPAN) + shape.astype(np.uint64))
    text = np.searchsorted(offsets, first, "right") - 1
    return (text, grams[anchor].view(np.int64), content.view(np.int64),
            first - offsets[text], last - offsets[text])


def _with_segments(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = [Powers(0), Powers(1)]
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for at, data, offsets in utf8_chunks(batch.column(1)):
                text, anchor, content, first, last = segments(data, offsets, powers)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[at + text]), pa.array(anchor), pa.array(content),
                     pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                    schema=SEGMENTS)

    return texts.select("row", "text").mapInArrow(
        run, "row long, anchor long, content long, first int, last int")


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted suffixes of ``symbols``, and each suffix's place in that order.

    Larsson-Sadakane refinement: suffixes sorted by their first h symbols are
    sorted by 2h through the places of what follows; those that are alone in
    their group stay where they are.
    """
    order = np.argsort(symbols, kind="stable")
    place = np.empty(len(symbols) + 1, np.int64)
    place[-1] = -1
    heads = np.flatnonzero(np.diff(symbols[order], prepend=-1))
    sizes = np.diff(np.append(heads, len(order)))
    place[order] = np.repeat(heads, sizes)
    h, slots = 1, np.flatnonzero(np.repeat(sizes, sizes) > 1)
    while len(slots):
        open_ = order[slots]
        group, after = place[open_], place[np.minimum(open_ + h, len(symbols))]
        key = group * (len(symbols) + 1) + after + 1
        by_key = np.argsort(key)
        order[slots] = open_ = open_[by_key]
        key = key[by_key]
        new = np.flatnonzero(np.diff(key, prepend=-1))
        sizes = np.diff(np.append(new, len(key)))
        place[open_] = np.repeat(slots[new], sizes)
        slots = slots[np.repeat(sizes, sizes) > 1]
        h *= 2
    return order, place[:-1]


def common_prefixes(symbols: np.ndarray, order: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Kasai's method: symbols that each sorted suffix shares with the one before it."""
    text, before = symbols.tolist() + [-1], np.append(order[-1:], order[:-1])[place].tolist()
    shared, h = [], 0
    for i, (j, first) in enumerate(zip(before, (place == 0).tolist())):
        if first:
            h = 0
        else:
            while text[i + h] == text[j + h] and text[i + h] >= 0:
                h += 1
        shared.append(h)
        h -= h > 0
    return np.array(shared)[order]


def repeated_windows(pieces: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of the segments' bytes: its segment, its start, and whether it repeats."""
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes + 1)
    symbols = np.empty(ends[-1], np.int64)
    symbols[ends - 1] = 256 + np.arange(len(pieces))  # no common prefix passes a border
    inside = np.ones(len(symbols), bool)
    inside[ends - 1] = False
    symbols[inside] = np.concatenate(pieces)
    order, place = suffix_array(symbols)
    shared = common_prefixes(symbols, order, place) >= SPAN
    twin = np.zeros(len(symbols), bool)
    twin[order] = shared | np.append(shared[1:], False)
    piece = np.repeat(np.arange(len(pieces)), sizes - SPAN + 1)
    windows = np.cumsum(sizes - SPAN + 1)
    start = np.arange(len(piece)) - np.repeat(windows - (sizes - SPAN + 1), sizes - SPAN + 1)
    return piece, start, twin[(ends - sizes - 1)[piece] + start]


def as_runs(rows: np.ndarray, starts: np.ndarray) -> list[pa.Array]:
    """The columns of ``RUNS`` for windows: neighbouring starts make one run."""
    order = np.lexsort((starts, rows))
    rows, starts = rows[order], starts[order]
    new = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(starts, prepend=-9) > 1))
    last = starts[np.append(new[1:], len(starts)) - 1] if len(starts) else starts
    return [pa.array(rows[new]), pa.array(starts[new].astype(np.int32)),
            pa.array(last.astype(np.int32))]


def sorted_windows(hashes: np.ndarray, rows: np.ndarray, starts: np.ndarray, twin: np.ndarray,
                   n_ranges: int) -> Iterator[tuple[int, bytes]]:
    """The different windows of a shard, sorted by hash and cut into ``n_ranges`` hash ranges."""
    hashes, at = np.unique(hashes, return_index=True)
    windows = np.empty(len(at), WINDOW)
    windows["hash"], windows["start"] = hashes, starts[at]
    windows["row"] = np.where(twin[at], -1, rows[at])
    ranges = (hashes >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)
    new = np.flatnonzero(np.diff(ranges.astype(np.int64), prepend=-1))
    for i, j in zip(new, np.append(new[1:], len(at))):
        yield int(ranges[i]), windows[i:j].tobytes()


def windows_of_other_shards(shards: pa.Table) -> pa.Table:
    """Runs of the windows that more than one of the sorted ``shards`` holds."""
    shards = [np.frombuffer(w, WINDOW) for w in shards["windows"].to_pylist()]
    merged = np.sort(np.concatenate([s["hash"] for s in shards]))
    found = []
    for own in shards:
        own = own[own["row"] >= 0]
        copies = np.searchsorted(merged, own["hash"], "right") - np.searchsorted(merged, own["hash"])
        found.append(own[copies > 1])
    found = np.concatenate(found)
    return pa.Table.from_arrays(as_runs(found["row"], found["start"]), schema=RUNS)


def _repeats_in_parts(parts: DataFrame) -> DataFrame:
    """(row, first, last) of repeated windows in the segments of ``_cut_parts``."""
    columns = ["anchor", "shard", "n_shards", "row", "first", "bytes"]
    schema = pa.schema([*RUNS, *SORTED])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, held, size = Powers(0), [], 0

        def close() -> Iterator[pa.RecordBatch]:
            anchors, _, n_shards, rows, firsts = (
                np.array(x, np.int64) for x in list(zip(*held))[:-1])
            pieces = [np.frombuffer(part[-1], np.uint8) for part in held]
            piece, start, twin = repeated_windows(pieces)
            row, first = rows[piece], firsts[piece] + start
            runs = as_runs(row[twin], first[twin])
            yield pa.RecordBatch.from_arrays(
                [*runs, *(pa.nulls(len(runs[0]), f.type) for f in SORTED)], schema=schema)
            busy = dict(zip(anchors[n_shards > 1].tolist(), n_shards[n_shards > 1].tolist()))
            if not busy:
                return
            hasher = RangeHasher(np.concatenate(pieces), powers)
            begin = (np.cumsum([len(p) for p in pieces]) - [len(p) for p in pieces])[piece] + start
            for anchor, n in busy.items():
                own = np.flatnonzero(anchors[piece] == anchor)
                ranges, windows = zip(*sorted_windows(
                    hasher(begin[own], begin[own] + SPAN), row[own], first[own], twin[own], n))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.nulls(len(ranges), f.type) for f in RUNS),
                     pa.array([anchor] * len(ranges), pa.int64()), pa.array(ranges, pa.int64()),
                     pa.array(windows, pa.binary())], schema=schema)

        for batch in batches:
            for part in zip(*(column.to_pylist() for column in batch.columns)):
                if size >= SHARD_BYTES and part[:2] != held[-1][:2]:
                    yield from close()
                    held, size = [], 0
                held.append(part)
                size += len(part[-1])
        if held:
            yield from close()

    found = checkpointed(
        parts.select(columns).repartition("anchor", "shard").sortWithinPartitions("anchor", "shard")
        .mapInArrow(run, "row long, first int, last int, "
                         "anchor long, hash_range long, windows binary"))
    across = (found.where("windows is not null").select(SORTED.names)
              .groupBy("anchor", "hash_range")
              .applyInArrow(windows_of_other_shards, "row long, first int, last int"))
    return found.where("windows is null").select(RUNS.names).union(across)


def _possible(texts: DataFrame, rows: DataFrame, wanted: bool = True) -> DataFrame:
    """The texts whose row may be in ``rows``, or with ``wanted`` false all others.

    This is where a scan is thinned out before its texts are shuffled.
    """
    bitmap = Bitmap(rows.select(F.xxhash64("row").alias("hash")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            met = bitmap.has(batch.column(0).to_numpy())
            yield batch.filter(pa.array(met == wanted)).select(range(1, batch.num_columns))

    return texts.select(F.xxhash64("row").alias("hash"), "*").mapInArrow(run, texts.schema)


def _cut_parts(texts: DataFrame, parts: DataFrame) -> DataFrame:
    """Add the bytes of segments to (anchor, shard, n_shards, row, first, last)."""
    own = parts.groupBy("row").agg(F.collect_list(F.struct(
        "anchor", "shard", "n_shards", "first", "last")).alias("parts"))
    found = _possible(texts.select("row", "text"), parts).join(own, "row")
    body = F.col("text").cast("binary")
    return found.select("row", F.inline(F.transform("parts", lambda p: F.struct(
        *(p[name].alias(name) for name in ("anchor", "shard", "n_shards", "first")), F.substring(
            body, p["first"] + 1, p["last"] - p["first"] + SPAN).alias("bytes")))))


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, spans, kept) for every row of ``df``.

    ``spans`` are the maximal runs of bytes inside a 200-byte string that starts
    more than once in the texts, and ``kept`` is what is left of the text in
    UTF-8 bytes; a cut can fall inside a character.  Strings are judged on the
    input.  A null text is empty; equal rows repeat each other.
    """
    ship_package(df.sparkSession)
    # Row numbers follow the splits of a scan, which can change from job to job, so
    # the texts are kept with their numbers.
    texts = checkpointed(df.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
        F.coalesce(F.col(text), F.lit("")).alias("text")))
    every = _with_segments(texts)
    shared = checkpointed(every.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"))
    found = checkpointed(join_busy_keys(every, shared, ["anchor"], "n").drop("n"))

    # Per anchor: its different segments, each with one place where it occurs.
    kinds = found.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "first", "last")).alias("at"))
    kinds = checkpointed(kinds)
    copied = kinds.where("copies > 1").select("anchor", "content", "copies")
    whole = join_busy_keys(found, copied, ["anchor", "content"], "copies").select(
        "row", "first", "last")
    n_bytes = F.sum(F.col("at.last") - F.col("at.first") + SPAN)
    several = kinds.groupBy("anchor").agg(
        F.count("*").alias("n"), F.ceil(n_bytes / SHARD_BYTES).alias("n_shards")).where("n > 1")
    parts = checkpointed(join_busy_keys(kinds, several, ["anchor"], "n").select(
        "anchor", F.pmod(F.xxhash64("at.row", "at.first"), "n_shards").alias("shard"), "n_shards",
        "at.*"))
    runs = whole.union(_repeats_in_parts(_cut_parts(texts, parts)))
    runs = checkpointed(runs.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        F.col("first").alias("start"), (F.col("last") + SPAN).alias("end")))).alias("runs")))

    body = F.col("text").cast("binary")
    rest = _possible(texts, runs, wanted=False).select(
        F.col("key").alias(key), F.octet_length("text").cast("long").alias("n_bytes"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"), body.alias("kept"))
    touched = _possible(texts, runs).join(runs, "row", "left").select("key", "text", "runs")
    return _cut(touched, rest.schema).union(rest)


def _cut(df: DataFrame, schema) -> DataFrame:
    """Merge the runs of each (key, text, runs) and take them out of the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data, own = text.encode(), []
                for r in runs or ():
                    if own and r["start"] <= own[-1]["end"]:
                        own[-1]["end"] = max(own[-1]["end"], r["end"])
                    else:
                        own.append(r)
                borders = [0, *(b for r in own for b in (r["start"], r["end"])), len(data)]
                sizes.append(len(data))
                spans.append(own)
                kept.append(b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(
                    pa.struct({"start": pa.int32(), "end": pa.int32()}))),
                 pa.array(kept, pa.binary())], names=schema.names)

    return df.mapInArrow(run, schema)
