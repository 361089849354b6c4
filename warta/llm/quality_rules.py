"""Quality rules for web text: a table of thresholds compiled into one projection.

Every measure and every rule is a DataFrame expression, so the whole filter is
one pass over the texts without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words end at a space, tab, line feed, vertical tab, form feed or carriage return.
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for was on with as be by this are from or "
    "der die das und den von zu mit ist im nicht ein eine auf für als "
    "le la les des et est un une du en que qui dans pour pas sur au "
    "el los las de y se del al con por su no lo para es una").split()


@dataclass(frozen=True)
class Rule:
    """A text fails when ``count`` / ``per`` is below ``low`` or above ``high``."""

    count: str
    per: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("word_chars", "n_words", low=2, high=16),
    Rule("n_symbols", "n_words", high=0.2),
    Rule("n_marks", "n_words", high=0.3),
    Rule("n_stop_words", "n_words", low=0.02),
    Rule("n_dup_lines", "n_lines", high=0.5),
)


def with_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """``df``, each row as the struct ``row``, with the counts that the rules read.

    A null text is an empty one and has zero in every count.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(body, SPACES), "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    df = df.select(F.struct(*df.columns).alias("row"), body.alias("body"),
                   words.alias("words"), lines.alias("lines"))

    def window(word: Column, i: Column) -> Column:
        return F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))

    windows = F.slice(F.transform("words", window), 1, F.greatest(F.size("words") - 2, F.lit(0)))
    df = df.withColumn("windows", windows)
    return df.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words().cast("long").alias("n_repeat_words"),
        F.regexp_count("body", F.lit("[!|]+")).cast("long").alias("n_marks"),
        F.regexp_count("body", F.lit(r"\p{Lu}{2,}")).cast("long").alias("n_upper_runs"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"))


def _repeated_words() -> Column:
    """Words inside a three-word window that the text has twice or more.

    Equal windows meet when the hashes are sorted with their positions; texts
    without equal windows skip the sort.
    """
    by_hash = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def twins(pairs: Column) -> Column:
        def has_twin(x: Column, k: Column) -> Column:
            return ((F.get(pairs, k + 1)["h"] == x["h"])
                    | ((k > 0) & (F.get(pairs, k - 1)["h"] == x["h"])))
        found = F.filter(pairs, lambda x, k: F.coalesce(has_twin(x, k), F.lit(False)))
        return F.size(F.array_distinct(F.flatten(F.transform(
            found, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    # A one-element array binds the sorted pairs to a name, so they are sorted once.
    counted = F.get(F.transform(F.array(by_hash), twins), F.lit(0))
    return F.when(F.size(F.array_distinct("windows")) < F.size("windows"), counted).otherwise(0)


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """The threshold table as one condition over the counts; a ratio to zero passes."""
    verdict = F.lit(True)
    for rule in rules:
        value = F.col(rule.count) / F.nullif(F.col(rule.per), F.lit(0))
        for bound, outside in ((rule.low, value < rule.low), (rule.high, value > rule.high)):
            if bound is not None:
                verdict = verdict & ~F.coalesce(outside, F.lit(False))
    return verdict


def apply_rules(df: DataFrame, text: str = "text",
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the counts, ``base_failed`` and ``kept`` to every row.

    Texts of fewer than 50 words, or with over half of their words in repeated
    windows, fail at once; the others are kept if they pass every rule.  Columns
    of ``df`` with the name of an added column are replaced.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    added = [*counts, "base_failed", "kept"]
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return with_measures(df, text).select(
        *(F.col("row")[c].alias(c) for c in df.columns if c not in added), *counts,
        failed.alias("base_failed"), (~failed & passes(rules)).alias("kept"))
