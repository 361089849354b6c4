"""Models that are fitted to the article store once, saved, and label articles afterwards."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import IDF, IDFModel
from pyspark.sql import DataFrame

from warta.operators import clustering
from warta.sources import fs


def fit_models(counts: DataFrame, path: str, k: int = clustering.K, seed: int = clustering.SEED) -> None:
    """Fit document frequencies and k-means to ``counts`` and save both under ``path``.

    ``counts`` is the table of ``analyze.term_counts``; it is read more than once, so it
    should be stored.  If it is empty, nothing is saved.
    """
    if counts.isEmpty():
        return
    frequencies = IDF(inputCol="rawFeatures", outputCol="features").fit(counts)
    feats = frequencies.transform(counts).select("features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clusters = clustering.fit_kmeans(feats, k, seed)
    finally:
        feats.unpersist()
    frequencies.write().save(f"{path}/frequencies")
    clusters.write().save(f"{path}/clusters")


def label(counts: DataFrame, path: str) -> DataFrame:
    """(article_id, cluster, sentiment) of the articles in ``counts`` by the models saved
    under ``path``.

    Nothing is fitted, so a label depends on the article's own text only.  If no models
    were saved, the cluster is NULL.
    """
    clustered = clustering.assign(counts, None)
    if fs.exists(counts.sparkSession, f"{path}/clusters"):
        clustered = KMeansModel.load(f"{path}/clusters").transform(
            IDFModel.load(f"{path}/frequencies").transform(counts))
    return clustered.select("article_id", "cluster", "sentiment")
