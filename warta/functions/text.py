"""Text cleaning, tokenizing and stop-word removal as native Spark expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything that is not an ASCII letter, digit or whitespace is deleted.  The characters
# are listed one by one: Java looks them up in a table then, which is many times faster
# than testing ranges and \s for every character of a text.
SPECIAL_CHARS_PATTERN = f"[^{string.ascii_letters}{string.digits} \\t\\n\\x0B\\f\\r]"

# The standard English stop-word list of Spark ML's StopWordsRemover
# (181 words, lower case, in the order Spark ships them).
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)


def strip_special_chars(c: Column) -> Column:
    """Delete every character that is not an ASCII letter, digit or whitespace.

    Characters are deleted, not replaced: ``anak-anak`` becomes ``anakanak``
    and ``3.5%`` becomes ``35``.  NULL stays NULL.
    """
    return F.regexp_replace(c, SPECIAL_CHARS_PATTERN, "")


def tokenize(c: Column, drop_empty: bool = False) -> Column:
    """Lower-case, then split at every single whitespace character.

    Matches Spark ML's ``Tokenizer``: leading and inner empty tokens are kept,
    trailing ones are dropped, ``''`` gives ``['']`` and all-whitespace text
    gives ``[]``.  NULL is treated as ``''`` instead of failing the job.  With
    ``drop_empty`` there are no empty tokens at all.
    """
    # With all white space as spaces, trimming and splitting need no regular expression.
    text = F.regexp_replace(F.lower(F.coalesce(c, F.lit(""))), r"[\t\n\x0B\f\r]", " ")
    without_tail = F.rtrim(text)
    tokens = (F.when(text == "", F.array(F.lit("")))
              .when(without_tail == "", F.array().cast("array<string>"))
              .otherwise(F.split(without_tail, " ", -1)))
    return F.filter(tokens, lambda t: t != "") if drop_empty else tokens


def join_tokens(tokens: Column) -> Column:
    """Join tokens with single spaces; empty tokens leave double spaces."""
    return F.concat_ws(" ", tokens)


def blank_to_null(c: Column) -> Column:
    """Trim edge spaces and treat the empty result as missing.

    This is what a headed CSV round trip does to text, so analysis gives the
    same tokens whether its input came from a table or from CSV.
    """
    return F.nullif(F.trim(c), F.lit(""))


def concat_text(title: Column, content: Column) -> Column:
    """Title and content joined with one space, skipping missing parts."""
    return F.concat_ws(" ", blank_to_null(title), blank_to_null(content))


def is_blank(c: Column) -> Column:
    """True for '' or whitespace-only text, NULL for NULL."""
    return c.rlike(r"^\s*$")
