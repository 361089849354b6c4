"""Lexicon sentiment: substring search for fixed word lists, positive first."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default Indonesian sentiment word lists, in the order they are checked.
POSITIVE_WORDS = ("baik", "bagus", "positif", "hebat", "senang", "puas", "luar biasa")
NEGATIVE_WORDS = ("buruk", "negatif", "jelek", "sedih", "kecewa", "mengecewakan", "payah")

LABELS = ("positive", "negative", "neutral")


def _any_contains(text: Column, words) -> Column:
    words = [w.lower() for w in words]
    if not words:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [text.contains(w) for w in words])


def lexicon_sentiment(c: Column, positive=POSITIVE_WORDS, negative=NEGATIVE_WORDS) -> Column:
    """``positive`` if any positive term occurs, else ``negative`` if any
    negative term does, else ``neutral``.

    The test is a plain substring search on the lower-cased text, with no
    word boundaries or negation (``puasa`` and ``tidak baik`` are positive).
    NULL text is neutral.
    """
    text = F.lower(F.coalesce(c, F.lit("")))
    return (F.when(_any_contains(text, positive), F.lit("positive"))
            .when(_any_contains(text, negative), F.lit("negative"))
            .otherwise(F.lit("neutral")))
