"""Stage two of the analysis: clean, tokenize and filter article text.

Stop words are removed with Spark ML's ``StopWordsRemover`` (a JVM hash-set
lookup per token, case-insensitive), applied to whole DataFrames.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warta.functions import dates, sentiment, text


def remove_stop_words_columns(df: DataFrame, columns: dict[str, str],
                              stop_words=text.ENGLISH_STOP_WORDS) -> DataFrame:
    """Add, for each ``{token_column: output_column}``, the tokens without stop
    words (ignoring case; order, repeats and empty tokens kept)."""
    ins, outs = list(columns), list(columns.values())
    words = list(dict.fromkeys(stop_words))
    if len(ins) == 1:
        remover = StopWordsRemover(inputCol=ins[0], outputCol=outs[0], stopWords=words,
                                   caseSensitive=False, locale="en_US")
    else:
        remover = StopWordsRemover(inputCols=ins, outputCols=outs, stopWords=words,
                                   caseSensitive=False, locale="en_US")
    return remover.transform(df)


def filter_text_columns(df: DataFrame, columns: dict[str, str],
                        stop_words=text.ENGLISH_STOP_WORDS) -> DataFrame:
    """Add, for each ``{source: output}``, the source text cleaned, tokenized,
    without stop words and re-joined with single spaces."""
    tok = {src: f"__tokens_{out}" for src, out in columns.items()}
    flt = {f"__tokens_{out}": f"__filtered_{out}" for out in columns.values()}
    with_tokens = df.select("*", *[text.tokenize(text.strip_special_chars(F.col(src)))
                                   .alias(t) for src, t in tok.items()])
    filtered = remove_stop_words_columns(with_tokens, flt, stop_words)
    return filtered.select(*df.columns, *[text.join_tokens(F.col(f"__filtered_{out}")).alias(out)
                                          for out in columns.values()])


def strip_special_chars(store: DataFrame) -> DataFrame:
    """Title, reporter, editor and content with special characters deleted."""
    return store.select(
        "article_id",
        *[text.strip_special_chars(F.col(c)).alias(c)
          for c in ("title", "reporter", "editor", "content")])


def tokenize_text(store: DataFrame) -> DataFrame:
    """Cleaned, lower-cased title and content split at each whitespace."""
    return store.select(
        "article_id",
        text.tokenize(text.strip_special_chars(F.col("title"))).alias("title_words"),
        text.tokenize(text.strip_special_chars(F.col("content"))).alias("content_words"))


def remove_stop_words(store: DataFrame, stop_words=text.ENGLISH_STOP_WORDS) -> DataFrame:
    """Title and content tokens without stop words."""
    words = tokenize_text(store)
    return remove_stop_words_columns(
        words, {"title_words": "title_filtered", "content_words": "content_filtered"},
        stop_words).select("article_id", "title_filtered", "content_filtered")


def preprocess_articles(store: DataFrame, stop_words=text.ENGLISH_STOP_WORDS) -> DataFrame:
    """The preprocessed table: filtered title and content, cleaned bylines and
    the publication date.  Narrow projections only, no shuffle."""
    base = store.select(
        "article_id", "title", "content",
        text.strip_special_chars(F.col("reporter")).alias("reporter"),
        text.strip_special_chars(F.col("editor")).alias("editor"),
        dates.to_publish_date(F.col("date_time")).alias("pub_date"))
    filtered = filter_text_columns(
        base, {"title": "title_filtered", "content": "content_filtered"}, stop_words)
    return filtered.select("article_id", "title_filtered", "reporter", "editor", "pub_date",
                           "content_filtered")


def concat_title_content(preprocessed: DataFrame, keep=("article_id",)) -> DataFrame:
    """Each article's filtered text: title and content joined with one space."""
    return preprocessed.select(
        *keep,
        text.concat_text(F.col("title_filtered"), F.col("content_filtered")).alias("filtered_words"))


def documents(store: DataFrame, keep=("article_id",), stop_words=text.ENGLISH_STOP_WORDS
              ) -> DataFrame:
    """``keep`` columns plus the filtered text of every stored row."""
    base = store.select(*dict.fromkeys(list(keep) + ["title", "content"]))
    filtered = filter_text_columns(
        base, {"title": "title_filtered", "content": "content_filtered"}, stop_words)
    return concat_title_content(filtered, keep)


def label_sentiment(store: DataFrame, positive=sentiment.POSITIVE_WORDS,
                    negative=sentiment.NEGATIVE_WORDS, stop_words=text.ENGLISH_STOP_WORDS,
                    keep=("article_id",)) -> DataFrame:
    """Stored rows labelled by lexicon sentiment of their filtered text."""
    return documents(store, keep, stop_words).select(
        *keep,
        sentiment.lexicon_sentiment(F.col("filtered_words"), positive, negative)
        .alias("sentiment"))
