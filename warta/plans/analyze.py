"""Stage three: TF-IDF features, lexicon sentiment, k-means, silhouette, PCA.

The feature table is built once (text filtering, hashing, IDF) and persisted;
k-means, the silhouette and PCA all read it, then it is released.  Results
are written as tables under an output folder and returned read back from
there, so later actions never refit a model.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import PCAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warta.functions import sentiment as sentiment_fn
from warta.functions import text
from warta.operators import clustering, features, preprocess, reports

log = logging.getLogger(__name__)

POINT_COLUMNS = ["article_id", "x", "y", "cluster", "sentiment"]


@dataclass
class Analysis:
    points: DataFrame
    silhouette: float | None
    counts: DataFrame
    shares: DataFrame
    kmeans: KMeansModel | None
    pca: PCAModel | None
    out_dir: str


def documents_from_store(store: DataFrame, stop_words=text.ENGLISH_STOP_WORDS) -> DataFrame:
    """(article_id, filtered_words) straight from stored rows."""
    return preprocess.documents(store, ("article_id",), stop_words)


def documents_from_preprocessed(preprocessed: DataFrame) -> DataFrame:
    """(article_id, filtered_words) from the preprocessed table of stage two."""
    return preprocess.concat_title_content(preprocessed)


def term_counts(documents: DataFrame, num_features: int = features.NUM_FEATURES,
                positive=sentiment_fn.POSITIVE_WORDS, negative=sentiment_fn.NEGATIVE_WORDS
                ) -> DataFrame:
    """(article_id, sentiment, rawFeatures) per document."""
    docs = documents.select(
        "article_id",
        sentiment_fn.lexicon_sentiment(F.col("filtered_words"), positive, negative)
        .alias("sentiment"),
        text.tokenize(F.col("filtered_words")).alias("words"))
    return features.hashing_tf(docs, num_features).select("article_id", "sentiment",
                                                          "rawFeatures")


def feature_table(documents: DataFrame, num_features: int = features.NUM_FEATURES,
                  positive=sentiment_fn.POSITIVE_WORDS, negative=sentiment_fn.NEGATIVE_WORDS
                  ) -> DataFrame:
    """(article_id, sentiment, rawFeatures, features) per document, unpersisted."""
    counts = term_counts(documents, num_features, positive, negative)
    return features.weighted(counts)


def persisted_feature_table(documents: DataFrame, num_features: int = features.NUM_FEATURES,
                            positive=sentiment_fn.POSITIVE_WORDS,
                            negative=sentiment_fn.NEGATIVE_WORDS) -> DataFrame:
    """The TF-IDF table, persisted; the text pipeline runs exactly once.

    Term counts are persisted for the IDF fit, the weighted table is
    persisted from them, and the counts are released.
    """
    counts = term_counts(documents, num_features, positive, negative).persist(
        StorageLevel.MEMORY_AND_DISK)
    feats = (features.weighted(counts).select("article_id", "sentiment", "features")
             .persist(StorageLevel.MEMORY_AND_DISK))
    feats.count()
    counts.unpersist()
    return feats


def run_analysis(spark: SparkSession, documents: DataFrame, out_dir: str, k: int = clustering.K,
                 seed: int = clustering.SEED, num_features: int = features.NUM_FEATURES,
                 positive=sentiment_fn.POSITIVE_WORDS, negative=sentiment_fn.NEGATIVE_WORDS,
                 max_iter: int = clustering.MAX_ITER, tol: float = clustering.TOL) -> Analysis:
    """Fit and apply the models; write points, counts, shares, score and models.

    ``documents`` holds ``(article_id, filtered_words)``; see
    :func:`documents_from_store` and :func:`documents_from_preprocessed`.

    Output tables under ``out_dir``: ``points``, ``sentiment_counts``,
    ``sentiment_shares``, ``silhouette``, ``centroids``, ``components``.  Without
    documents there are no models, the score is NULL and all other tables are empty.
    """
    out = out_dir.rstrip("/")
    feats = persisted_feature_table(documents, num_features, positive, negative)
    try:
        km = clustering.fit_kmeans(feats, k, seed, max_iter, tol)
        clustered = clustering.assign(feats, km)
        score = clustering.silhouette(clustered)
        pca = clustering.fit_pca(feats, 2)
        arr = vector_to_array(F.col("pca_features"), "float32")
        points = (clustering.add_coordinates(clustered, pca)
                  .select("article_id", F.get(arr, 0).alias("x"), F.get(arr, 1).alias("y"),
                          F.col("cluster").cast("int").alias("cluster"), "sentiment"))
        points.write.mode("overwrite").parquet(f"{out}/points")
        clustering.centroid_table(spark, km.clusterCenters() if km else []).write.mode(
            "overwrite").parquet(f"{out}/centroids")
        projected = clustering.project(feats, pca)
        clustering.component_table(spark, pca, projected).write.mode("overwrite").parquet(
            f"{out}/components")
    finally:
        feats.unpersist()
    points = spark.read.parquet(f"{out}/points")
    counts = reports.sentiment_counts(points)
    counts.write.mode("overwrite").parquet(f"{out}/sentiment_counts")
    shares = reports.sentiment_share(spark.read.parquet(f"{out}/sentiment_counts"))
    shares.write.mode("overwrite").parquet(f"{out}/sentiment_shares")
    spark.createDataFrame([(score,)], "silhouette double").write.mode("overwrite").parquet(
        f"{out}/silhouette")
    log.info("Silhouette score: %s", score)
    return Analysis(points.select(*POINT_COLUMNS), score,
                    spark.read.parquet(f"{out}/sentiment_counts"),
                    spark.read.parquet(f"{out}/sentiment_shares"), km, pca, out)
