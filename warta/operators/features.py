"""Term features: hashed term counts, inverse document frequency, TF-IDF.

The vectors come from Spark ML's ``HashingTF`` and ``IDF`` (MurmurHash3
x86-32, seed 42, modulo the number of buckets; ``idf = ln((N+1)/(df+1))``,
no length normalization).  Tabular views ``(article_id, bucket, value)`` are
taken from the entries that sparse vectors store, keeping only non-zero buckets.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warta.functions import dates, text
from warta.operators import preprocess

NUM_FEATURES = 1000


def article_words(store: DataFrame, keep=("article_id",)) -> DataFrame:
    """Tokens of each article's filtered text (title and content)."""
    return preprocess.documents(store, keep).select(
        *keep, text.tokenize(F.col("filtered_words")).alias("words"))


def hashing_tf(words: DataFrame, num_features: int = NUM_FEATURES,
               output_col: str = "rawFeatures") -> DataFrame:
    """Add hashed term-count vectors of the ``words`` column."""
    return HashingTF(inputCol="words", outputCol=output_col,
                     numFeatures=num_features).transform(words)


def stored_buckets(vector: Column) -> Column:
    """The buckets that a vector stores a value for, in order; a dense vector stores all."""
    v = F.unwrap_udt(vector)
    return F.coalesce(v["indices"], F.sequence(F.lit(0), F.size(v["values"]) - 1))


def explode_rows(df: DataFrame, array: Column, name: str, keep=("article_id",)) -> DataFrame:
    """One row per array element.

    ``explode_outer`` plus a NULL filter instead of ``explode``: for a plain
    explode the optimizer infers a ``size(array) > 0`` filter and pushes it
    below the repartition of the scan, evaluating the whole expression that
    builds the array a second time.
    """
    return (df.select(*keep, F.explode_outer(array).alias(name))
            .where(F.col(name).isNotNull()))


def explode_entries(df: DataFrame, vector_col: str, value_name: str,
                    keep=("article_id",)) -> DataFrame:
    """One row per non-zero entry of a vector, read from the entries that it stores."""
    stored = F.arrays_zip(stored_buckets(F.col(vector_col)).alias("bucket"),
                          F.unwrap_udt(vector_col)["values"].alias(value_name))
    entries = explode_rows(df, stored, "e", keep)
    return entries.select(*keep, "e.bucket", f"e.{value_name}").where(F.col(value_name) != 0)


def hashing_tf_rows(store: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """One row per (article_id, bucket) with a non-zero token count."""
    vectors = hashing_tf(article_words(store), num_features)
    return explode_entries(vectors, "rawFeatures", "count")


def idf_table(tf_rows: DataFrame, n_docs: Column | int, num_features: int = NUM_FEATURES
              ) -> DataFrame:
    """Document frequency and IDF of every bucket, zero-frequency buckets included.

    The per-bucket counts are a partial aggregation; the bucket list is a
    range of ``num_features`` rows, so the final table has a fixed size.
    """
    spark = tf_rows.sparkSession
    doc_freq = tf_rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    buckets = spark.range(num_features).select(F.col("id").cast("int").alias("bucket"))
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    return (buckets.join(F.broadcast(doc_freq), "bucket", "left")
            .select("bucket", F.coalesce("doc_freq", F.lit(0)).cast("long").alias("doc_freq"))
            .withColumn("idf", F.log((n + F.lit(1.0)) / (F.col("doc_freq") + F.lit(1.0)))))


def tfidf_rows(tf_rows: DataFrame, idf: DataFrame) -> DataFrame:
    """Count times IDF per (article_id, bucket); zero weights are kept.

    The IDF table has exactly one row per bucket, so broadcasting it is
    bounded by the number of features, not by the data.
    """
    return (tf_rows.join(F.broadcast(idf.select("bucket", "idf")), "bucket")
            .select("article_id", "bucket", (F.col("count") * F.col("idf")).alias("weight")))


def weighted(counts: DataFrame) -> DataFrame:
    """Add TF-IDF ``features`` to term counts; an empty table gets the column only."""
    if counts.isEmpty():
        return counts.withColumn("features", F.col("rawFeatures"))
    return IDF(inputCol="rawFeatures", outputCol="features").fit(counts).transform(counts)


def idf_weights(counts: DataFrame) -> np.ndarray | None:
    """The inverse document frequency of every bucket; None for an empty table."""
    if counts.isEmpty():
        return None
    return IDF(inputCol="rawFeatures", outputCol="features").fit(counts).idf.toArray()


def scaled_to_one(features: DataFrame) -> DataFrame:
    """``features`` with vectors of Euclidean length 1, so long texts weigh no more than
    short ones; zero vectors stay."""
    scaled = Normalizer(p=2.0, inputCol="features", outputCol="scaled").transform(features)
    return scaled.drop("features").withColumnRenamed("scaled", "features")


def tfidf_features(store: DataFrame, num_features: int = NUM_FEATURES, keep=("article_id",),
                   normalized: bool = False) -> DataFrame:
    """Article rows with ``rawFeatures`` and TF-IDF ``features`` vectors, ``normalized`` to
    length 1 if wanted."""
    vectors = weighted(hashing_tf(article_words(store, keep), num_features))
    return scaled_to_one(vectors) if normalized else vectors


def top_terms(store: DataFrame, k: int = 50) -> DataFrame:
    """The k terms in the most articles (then most occurrences, then by term).

    Each article lists its different words, which count articles, and all its words, which
    count occurrences; one aggregation then adds up both.  It combines map-side, so very
    common terms do not concentrate rows in one task; the final top-k is a bounded
    ``TakeOrderedAndProject``.
    """
    lists = article_words(store).select(F.inline(F.array(
        F.struct(F.lit(1).alias("doc_freq"), F.lit(0).alias("tf"), F.array_distinct("words").alias("words")),
        F.struct(F.lit(0).alias("doc_freq"), F.lit(1).alias("tf"), F.col("words")))))
    terms = (explode_rows(lists, F.col("words"), "term", keep=("doc_freq", "tf")).where(F.col("term") != "")
             .groupBy("term").agg(F.sum("doc_freq").alias("doc_freq"), F.sum("tf").alias("tf")))
    top = terms.orderBy(F.desc("doc_freq"), F.desc("tf"), F.asc("term")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("doc_freq"), F.desc("tf"), F.asc("term")))
        .cast("int").alias("rank"),
        "term", "doc_freq", "tf")


def trending_terms(store: DataFrame, k: int = 20) -> DataFrame:
    """Per week, the k terms whose share of articles rose most over the week before.

    Weeks begin on Monday; rows without a readable publication time take no part.
    Shares of one week have the same denominators, so their rises are ranked exactly, as
    integers.  Only weeks whose preceding week has articles are listed.
    """
    day = F.to_date(dates.parse_published_at(F.col("date_time")))
    week = F.date_sub(F.next_day(day, "Mon"), 7)
    dated = store.withColumn("week", week).where(F.col("week").isNotNull())
    # One row for each calendar week.
    totals = dated.groupBy("week").agg(F.count(F.lit(1)).alias("total"))
    before = totals.select(F.date_add("week", 7).alias("week"), F.col("total").alias("total_before"))
    pairs = totals.join(before, "week")
    counts = (explode_rows(article_words(dated, ("week",)), F.array_distinct("words"), "term", ("week",))
              .where(F.col("term") != "").groupBy("week", "term").agg(F.count(F.lit(1)).alias("n")))
    by_term = Window.partitionBy("term").orderBy("week")
    n_before = F.when(F.lag("week").over(by_term) == F.date_sub("week", 7), F.lag("n").over(by_term))
    compared = (counts.withColumn("n_before", F.coalesce(n_before, F.lit(0)))
                .join(F.broadcast(pairs), "week")
                .withColumn("gain", F.col("n").cast("decimal(19,0)") * F.col("total_before")
                            - F.col("n_before").cast("decimal(19,0)") * F.col("total"))
                .where("gain > 0"))
    rank = F.row_number().over(Window.partitionBy("week").orderBy(F.desc("gain"), "term"))
    return compared.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "week", "rank", "term", "n", (F.col("n") / F.col("total")).alias("share"),
        (F.col("gain").cast("double") / F.col("total") / F.col("total_before")).alias("rise"))


def characteristic_terms(store: DataFrame, labels: DataFrame, k: int = 10) -> DataFrame:
    """The k terms most over-represented in each group of articles.

    A term's score in group g is its document share in g minus its share in
    all articles that have a label; ties go to more documents in g, then to the
    term.  Articles get their label before their terms are listed.  The counts
    per group are a partial aggregation, their sum is the overall count, and
    ``row_number() <= k`` gets a partial window-group limit before its shuffle.
    """
    labelled = article_words(store).join(labels, "article_id")
    terms = (explode_rows(labelled, F.array_distinct("words"), "term", keep=("cluster",))
             .where(F.col("term") != ""))
    group_df = terms.groupBy("cluster", "term").agg(F.count(F.lit(1)).alias("doc_freq"))
    overall = F.sum("doc_freq").over(Window.partitionBy("term"))
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_group"))
    n_all = labels.count()
    scored = (group_df.withColumn("all_doc_freq", overall).join(F.broadcast(sizes), "cluster")
              .withColumn("share", F.col("doc_freq") / F.col("n_group"))
              .withColumn("share_overall", F.col("all_doc_freq") / F.lit(float(n_all)))
              .withColumn("score", F.col("share") - F.col("share_overall")))
    rank = F.row_number().over(Window.partitionBy("cluster").orderBy(
        F.desc("score"), F.desc("doc_freq"), F.asc("term")))
    return (scored.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("cluster", F.col("rank").cast("int").alias("rank"), "term", "doc_freq",
                    "share", "share_overall", "score"))
