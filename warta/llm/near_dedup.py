"""Near-duplicate detection with min-max hashing.

Each text is the set of its distinct word shingles.  Under one permutation of
the hashes both the minimum and the maximum are kept, so a signature needs half
as many permutations for its length, with less variance.  Two minima and two
maxima form a band; texts that share a band are candidates, and every link is
confirmed on the full sets.

The work stays linear in groups of copies, however large:

* Texts with equal sets are one node from the start.
* Inside a band's bucket each node is compared with one leader only: the node that
  meets most others over all its buckets.  In a group of near copies that is the text
  which the copies were made from, and it links copies that differ among themselves.
* What is then still apart in one bucket meets once more on its rarest shingles.
  Similar sets must share one of them, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warta.llm.common import checkpointed, utf8_chunks
from warta.llm.components import connected_components
from warta.llm.hashing import Powers, RangeHasher, lower_table, mix, word_ranges
from warta.shipping import ship_package

#: 32 bands of two permutations: a pair of similarity 0.8 shares none once in 20 million times.
BANDS = 32
MULTIPLIERS = mix(np.arange(1, 2 * BANDS + 1, dtype=np.uint64)) | np.uint64(1)

_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For chunks of texts: the sorted distinct shingle hashes, and where each text's begin.

    Words end at white space and A-Z count as a-z.  A text of fewer words than
    ``width``, but not none, has one shingle: all its words.
    """
    powers, lower = Powers(), lower_table()
    for _, data, offsets in utf8_chunks(texts):
        starts, ends, first = word_ranges(data, offsets, _IN_WORD)
        words = RangeHasher(lower[data], powers)(starts, ends)
        sets, sizes = [], []
        for a, b in zip(first[:-1], first[1:]):
            own = words[a:b]
            n = min(width, len(own))
            shingles = np.full(max(len(own) - width, 0) + 1 if n else 0, n, np.uint64)
            for k in range(n):
                shingles = mix(shingles + own[k:len(own) - n + k + 1])
            shingles.sort()
            if len(shingles) > 1:
                shingles = shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
            sets.append(shingles)
            sizes.append(len(shingles))
        yield (np.concatenate(sets) if sets else np.empty(0, np.uint64),
               np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))


def signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``BANDS`` bucket keys for each text; all texts must have a shingle."""
    keys = np.zeros((len(offsets) - 1, BANDS), np.uint64)
    for p, factor in enumerate(MULTIPLIERS):
        hashed = shingles * factor
        band = keys[:, p // 2]
        for extreme in (np.minimum, np.maximum):
            band[:] = mix(band + extreme.reduceat(hashed, offsets[:-1])) + np.uint64(p)
    return keys


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)),
                                    pa.array(values.view(np.int64)))


def with_signatures(df: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """(key, n_shingles, set_hash, bands) of every row; without words there are no bands."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for shingles, offsets in shingle_sets(batch.column(1), width):
                sizes = np.diff(offsets)
                some = np.flatnonzero(sizes)
                own = np.concatenate([offsets[:-1][some], offsets[-1:]])
                keys = np.zeros((0, BANDS), np.uint64)
                hashes = np.zeros((len(sizes), 2), np.uint64)
                if len(some):
                    keys = signatures(shingles, own)
                    hashes[some, 0] = np.add.reduceat(mix(shingles), own[:-1])
                    hashes[some, 1] = np.add.reduceat(mix(~shingles), own[:-1])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(sizes)),
                    pa.array(sizes, pa.int64()),
                    pa.FixedSizeBinaryArray.from_buffers(
                        pa.binary(16), len(sizes), [None, pa.py_buffer(hashes.tobytes())]
                    ).cast(pa.binary()),
                    _lists(keys.ravel(), np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]))],
                    names=["key", "n_shingles", "set_hash", "bands"])
                at += len(sizes)

    return df.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        run, f"key {df.schema[key].dataType.simpleString()}, n_shingles long, set_hash binary, "
             "bands array<long>")


def with_shingles(df: DataFrame, width: int) -> DataFrame:
    """(key, shingles) of (key, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for shingles, offsets in shingle_sets(batch.column(1), width):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(offsets) - 1), _lists(shingles, offsets)],
                    names=["key", "shingles"])
                at += len(offsets) - 1

    return df.select("key", "text").mapInArrow(
        run, f"key {df.schema['key'].dataType.simpleString()}, shingles array<long>")


def confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets have the similarity, judged on the full sets.

    Only texts of a pair are read again, and their sets are made once.
    """
    needed = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    sets = checkpointed(with_shingles(
        texts.join(needed, "key", "left_semi").dropDuplicates(["key"]), width))
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (pairs
            .join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("shingles_a")), "a")
            .join(sets.select(F.col("key").alias("b"), F.col("shingles").alias("shingles_b")), "b")
            .where(100 * both >= percent * (F.size("shingles_a") + F.size("shingles_b") - both))
            .select("a", "b"))


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id): texts linked by similar shingle sets.

    Two texts are linked when their sets share ``percent`` % of their union.
    ``component_id`` is the smallest key that links lead to, the text's own
    included.  Null texts and texts without words have no shingles and no link.
    Every row gives a row; rows that repeat a key count as one text in links,
    and a null key links nothing.
    """
    rows = checkpointed(with_signatures(df, key, text, width))
    some = F.col("key").isNotNull() & (F.col("n_shingles") > 0)
    # One node for each distinct set; its name is the smallest key with that set.
    nodes = rows.where(some).groupBy("set_hash").agg(
        F.min("key").alias("node"), F.first("n_shingles").alias("size"),
        F.first("bands").alias("bands"))
    members = checkpointed(nodes.select("node", "size", F.explode("bands").alias("bucket")))
    buckets = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = checkpointed(members.join(buckets, "bucket"))
    texts = df.select(F.col(key).alias("key"), F.col(text).alias("text"))

    stars = _leader_pairs(shared)
    links = confirmed(checkpointed(stars), texts, width, percent)
    groups = connected_components(links)
    apart = checkpointed(_pairs_between_groups(shared, groups, texts, width, percent))
    if not apart.isEmpty():
        more = confirmed(apart, texts, width, percent)
        groups = connected_components(
            groups.select(F.col("component").alias("a"), F.col("node").alias("b")).union(more))

    named = (rows.where(some).select("key", "n_shingles", "set_hash")
             .join(nodes.select("set_hash", "node"), "set_hash")
             .join(groups, "node", "left")
             .select("key", "n_shingles", F.coalesce("component", "node").alias("component_id")))
    alone = rows.where(~some).select("key", "n_shingles", F.col("key").alias("component_id"))
    return named.union(alone).withColumnRenamed("key", key)


def _leader_pairs(shared: DataFrame) -> DataFrame:
    """Each node of a bucket (node, bucket, n) with the bucket's leader, as pairs a < b."""
    meetings = shared.groupBy("node").agg(F.sum("n").alias("met"))
    leaders = shared.join(meetings, "node").groupBy("bucket").agg(
        F.max(F.struct("met", "node"))["node"].alias("leader"))
    return (shared.join(leaders, "bucket").where("node != leader")
            .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b"))
            .distinct())


def _pairs_between_groups(shared: DataFrame, groups: DataFrame, texts: DataFrame, width: int,
                          percent: int) -> DataFrame:
    """Pairs that may be linked although the leaders of their buckets did not join them.

    Only nodes of buckets with several groups take part.  Their shingles are
    ordered from rare to frequent.  Similar sets must then share one of their
    first shingles, so nodes meet on those alone: copies that differ too much
    have rare shingles of their own there and never meet.  From the first one
    that two sets share, ``rest`` bounds how many they can share at all.
    """
    placed = (shared.where("n > 2").join(groups, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b"))
             .where("a != b").select("bucket"))
    nodes = checkpointed(placed.join(mixed, "bucket").select(
        F.col("node").alias("key"), "component").distinct())
    sets = checkpointed(with_shingles(
        texts.join(nodes, "key", "left_semi").dropDuplicates(["key"]), width))
    items = sets.select("key", F.explode("shingles").alias("item"))
    ordered = (items.join(items.groupBy("item").count(), "item").groupBy("key")
               .agg(F.array_sort(F.collect_list(F.struct("count", "item"))).alias("items"))
               .withColumn("size", F.size("items")))
    # A set must share its first shingles with larger sets, and a few more with smaller ones.
    first = ordered.select("key", "size", F.posexplode(F.expr(
        f"slice(items, 1, size - (size * {percent} + 99) div 100 + 1)")).alias("at", "i"))
    first = checkpointed(first.where("i.count > 1").join(nodes, "key").select(
        "key", "size", "component", "i.item", (F.col("size") - F.col("at")).alias("rest"),
        F.expr(f"at <= size - (2 * size * {percent} + 99 + {percent}) div (100 + {percent})")
        .alias("short")))
    x, y = first.where("short").alias("x"), first.alias("y")
    return (x.join(y, F.expr(f"""
                x.item = y.item and x.component != y.component
                and (x.size < y.size or x.size = y.size and x.key < y.key)
                and {100 + percent} * least(x.rest, y.rest) >= {percent} * (x.size + y.size)"""))
            .select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b"))
            .distinct())
