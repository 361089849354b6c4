import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from warta.jobs import analysis
from warta.operators import features
from warta.sources.tables import stored_articles


def _features(spark, tables_dir):
    return features.tfidf_features(stored_articles(spark, tables_dir)).select(
        "article_id", "features").persist()


def test_cluster_reports_cover_every_article(spark, sf001):
    n = stored_articles(spark, sf001).count()
    assert sum(r.n for r in analysis.cluster_sizes(spark, sf001).collect()) == n
    shares = {}
    for r in analysis.cluster_sentiment_mix(spark, sf001).collect():
        shares[r.cluster] = shares.get(r.cluster, 0) + r.pct_of_cluster
    assert all(abs(s - 100) <= 0.2 for s in shares.values())


def test_previewed_features_equal_those_of_the_whole_store(spark, sf001):
    rows = analysis.preview_rows(spark, sf001).collect()
    ids = sorted(r.article_id for r in stored_articles(spark, sf001).collect())[:5]
    assert sorted(r.article_id for r in rows) == ids
    weights = {(r.article_id, r.bucket): r.weight for r in
               analysis.tfidf_vectors(spark, sf001).where(F.col("article_id").isin(ids)).collect()}
    for r in rows:
        assert len(r.features) == 1000 and sum(r.raw_features) == len(r.words)
        for bucket, value in enumerate(r.features):
            assert abs(value - weights.get((r.article_id, bucket), 0.0)) < 1e-9
