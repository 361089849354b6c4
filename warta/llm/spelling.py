"""Spelling variants: words that one inserted, deleted or replaced letter turns into another.

All words of the corpus are counted, and each gets the most frequent of its near
words as its ``form`` if that is clearly more frequent.  Following forms to the last
gives the ``root``, so all misspellings of a word share it.

Words of the same length, or one letter longer, can only be near if they share
their first or their last half, so they are grouped by both.  Within a group the
words are an index of bitsets: for each position and letter, the words that have
it there.  A sweep over the positions keeps three sets for every word sought, each
updated for 64 words at once: those without an error so far, those with one replaced
letter and, read from the position before, those that lack one letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warta.llm.common import checkpointed
from warta.shipping import ship_package

LEAST_LETTERS, LEAST_COUNT = 7, 2
#: How many times as frequent as a word its form must be.
LEAST_RATIO = 10
LETTERS = r"[A-Za-zÀ-ÿ]"
#: Groups with more words are cut into parts of this size, each compared with the whole group.
PART_WORDS = 1 << 15
#: Words of small groups that are compared in one sweep, and words sought at once.
SWEEP_WORDS = 1 << 10


def count_words(df: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) of the words of all texts: long runs of letters, with A-Z as a-z."""
    upper, lower = (bytes(range(a, a + 26)).decode() for a in (65, 97))
    runs = F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{LEAST_LETTERS},}}+"), F.lit(0))
    return (df.select(F.explode(runs).alias("word"))
            .groupBy(F.translate("word", upper, lower).alias("word"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT))


def by_halves(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """Each of ``words`` in every group where a near word can be.

    ``size`` is the length of the longer word of a pair, so a word is in groups of its
    own length and of one letter more, by its ``first`` half and by its last.  A word is
    ``indexed`` in one part of a group and sought in all.
    """
    half = F.floor((F.col("size") - 1) / 2).cast("int")
    shared = F.when(F.col("first"), F.left("word", half)).otherwise(
        F.right("word", F.col("size") - half))
    rows = (words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1))
                         .alias("size"))
            .select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("first"))
            .withColumn("group", F.xxhash64("size", "first", shared)))
    large = checkpointed(rows.groupBy("group").agg(F.count("*").alias("n_words"))
                         .where(F.col("n_words") > part_words))
    if large.isEmpty():
        return rows.select("*", F.lit(0).cast("long").alias("part"), F.lit(True).alias("indexed"))
    parts = F.coalesce(F.ceil(F.col("n_words") / part_words), F.lit(1))
    return (rows.join(large, "group", "left")
            .withColumn("own", F.pmod(F.xxhash64("word"), parts))
            .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
            .select("word", "n", "size", "first", F.xxhash64("group", "part").alias("group"), "part",
                    (F.col("part") == F.col("own")).alias("indexed")))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted rows again, never cut inside a group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        groups = batch.column("group").to_numpy()
        last = held[-1].column("group")[-1].as_py() if held else groups[0]
        begins = np.flatnonzero(np.diff(groups, prepend=last))
        if len(begins):
            yield pa.Table.from_batches([*held, batch.slice(0, begins[-1])])
            held = []
        held.append(batch.slice(begins[-1] if len(begins) else 0))
    if held:
        yield pa.Table.from_batches(held)


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Small numbers, from 1 on, for the letters of all words, and where each word begins."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return (np.unique(points, return_inverse=True)[1] + 1,
            np.cumsum([0, *map(len, words)]))


def near_pairs(index: np.ndarray, sought: np.ndarray, first: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``sought`` and ``index`` of words that one error turns into each other.

    Both hold a word's letters in each row.  All sought words fill the width; the
    indexed may be shorter by one, with a 0 at the end.  With ``first``, only pairs that
    share their first half are given, else only the others, so no pair is found twice.
    """
    size = sought.shape[1]
    n_words = -(-len(index) // 64)
    letters = np.arange(int(max(index.max(initial=0), sought.max(initial=0))) + 1)[:, None]

    def bitsets(holds: np.ndarray) -> np.ndarray:
        padded = np.pad(holds, ((0, 0), (0, n_words * 64 - len(index))))
        return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)

    same = np.full((len(sought), n_words), ~np.uint64(0))
    replaced, lacking, before = np.zeros_like(same), same, None
    for position in range(size):
        if position == (size - 1) // 2:
            same_half = same
        here = bitsets(index[:, position] == letters)
        has = here[sought[:, position]]
        replaced = replaced & has | same & ~has
        if before is not None:
            lacking = lacking & before[sought[:, position]] | same
        same = same & has
        before = here
    full = bitsets((index[:, -1] > 0)[None])
    short = bitsets((index[:, -1] == 0)[None])
    found = (replaced & full | lacking & short) & (same_half if first else ~same_half)
    row, word = np.nonzero(found)
    bits = np.unpackbits(found[row, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    hit, bit = np.nonzero(bits)
    return row[hit], word[hit] * 64 + bit


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, near, near_n) for the sorted rows of ``by_halves``."""
    for table in _whole_groups(batches):
        groups = table.column("group").to_numpy()
        edge = np.concatenate([[True], groups[1:] != groups[:-1], [True]])
        table = table.filter(pa.array(~(edge[:-1] & edge[1:])))  # a word alone has no near word
        if not table.num_rows:
            continue
        words, n = table.column("word").to_pylist(), table.column("n").to_numpy()
        groups, sizes, firsts, parts, indexed = (
            table.column(c).to_numpy() for c in ("group", "size", "first", "part", "indexed"))
        begins = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
        sweep = np.stack([begins // SWEEP_WORDS, sizes[begins], firsts[begins], parts[begins]])
        cuts = begins[np.concatenate([[True], (sweep[:, 1:] != sweep[:, :-1]).any(axis=0)])]
        letters, at = _letters(words)
        for low, high in zip(cuts, [*cuts[1:], len(words)]):
            size, lengths = sizes[low], np.diff(at[low:high + 1])
            rows = np.zeros((high - low, size), letters.dtype)
            rows[np.arange(size) < lengths[:, None]] = letters[at[low]:at[high]]
            index, sought = np.flatnonzero(indexed[low:high]), np.flatnonzero(lengths == size)
            for k in range(0, len(sought), SWEEP_WORDS):
                some = sought[k:k + SWEEP_WORDS]
                a, b = near_pairs(rows[index], rows[some], bool(firsts[low]))
                a, b = some[a], index[b]
                short = lengths[b] < size  # shorter words are not sought themselves
                a, b = low + np.concatenate([a, b[short]]), low + np.concatenate([b, a[short]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([words[i] for i in a], pa.string()),
                     pa.array([words[i] for i in b], pa.string()), pa.array(n[b])],
                    ["word", "near", "near_n"])


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): the form of the form and so on, to the last.

    Every round doubles the steps that are taken.  Forms must not run in circles.
    """
    links = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = checkpointed(links.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def group_variants(df: DataFrame, text: str = "text", part_words: int = PART_WORDS) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for the frequent long words of all texts.

    ``n`` counts the word and ``n_near`` its near words.  ``form`` is the near word with
    the largest count, the first by code point among equals, and ``form_n`` its count; both
    are null unless that is ``LEAST_RATIO`` times ``n`` or more.  ``root`` is the last
    form, or the word itself.  A null text has no words.
    """
    ship_package(df.sparkSession)
    words = checkpointed(count_words(df, text))
    near = (by_halves(words, part_words).repartition("group")
            .sortWithinPartitions("size", "first", "part", "group")
            .mapInArrow(_near, "word string, near string, near_n long")
            .groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(
                (-F.col("near_n")).alias("minus_n"), F.col("near"))).alias("best")))
    is_form = -F.col("best.minus_n") >= F.col("n") * LEAST_RATIO
    found = checkpointed(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.minus_n")).alias("form_n")))
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
