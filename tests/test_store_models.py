"""Jobs that fit models to the article store, or apply them."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests.builders import PAGE_SCHEMA, STORE_SCHEMA
from tests.oracle import assert_matches
from warta.functions import text
from warta.jobs import analysis
from warta.operators import features
from warta.operators.store_quality import compact_article_store
from warta.plans.analyze import term_counts
from warta.plans.labelling import fit_models, label
from warta.session import work_dir
from warta.sources.tables import stored_articles


def test_new_articles_get_the_labels_of_stored_ones_with_equal_text(spark, sf001):
    rows = analysis.label_new_articles(spark, sf001)
    n = dict(rows.groupBy("source").count().collect())
    assert n == {"stored": stored_articles(spark, sf001).count(), "new": n["new"]} and n["new"] > 0
    words = features.article_words(stored_articles(spark, sf001)).withColumnRenamed("article_id", "id")
    labels = rows.where("source = 'stored'").join(words, "id").groupBy("words").agg(
        F.count_distinct("cluster", "sentiment").alias("n"))
    assert labels.where("n > 1").isEmpty()


def test_models_are_fitted_and_applied_to_stored_term_counts(spark):
    texts = [(1, "harga saham naik"), (2, "harga saham naik"), (3, "ponsel baru bagus")]
    counts = term_counts(spark.createDataFrame(texts, "article_id long, filtered_words string"))
    path = work_dir(spark, "stored-counts")
    counts.write.parquet(f"{path}/counts")
    stored = spark.read.parquet(f"{path}/counts")
    fit_models(stored, path, k=2)
    labels = {r.article_id: (r.cluster, r.sentiment) for r in label(stored, path).collect()}
    assert labels[1] == labels[2] and labels[1][0] != labels[3][0]
    assert (labels[1][1], labels[3][1]) == ("neutral", "positive")


def test_tuning_gives_means_of_their_rows_and_one_best_solution(spark, sf001):
    rows = analysis.tune_clustering(spark, sf001).collect()
    n = stored_articles(spark, sf001).count()
    solutions = {}
    for r in rows:
        solutions.setdefault((r.normalized, r.k), []).append(r)
    assert set(solutions) == {(normalized, k) for normalized in (False, True) for k in range(2, 9)}
    assert all(sum(r.n for r in s) == n for s in solutions.values())
    best = {(r.normalized, r.k) for r in rows if r.best}
    assert best == {min(solutions, key=lambda s: (-solutions[s][0].silhouette, s[1], s[0]))}
    for normalized in (False, True):
        feats = features.tfidf_features(stored_articles(spark, sf001), normalized=normalized)
        x = np.array([r.v for r in feats.select(vector_to_array("features").alias("v")).collect()])
        centers = np.array([r.centroid for r in solutions[normalized, 4]])
        nearest = ((x[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
        for i, r in enumerate(solutions[normalized, 4]):
            assert np.allclose(x[nearest == i].mean(axis=0), centers[i], rtol=1e-4, atol=1e-9)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trending_terms_match_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_matches(analysis.trending_terms(spark, tables_dir), tables_dir, analysis.TRENDING_TERMS_SQL)


@pytest.mark.parametrize("job,n_rows", [
    (analysis.kmeans_fit, 0), (analysis.kmeans_assign, 0), (analysis.silhouette_score, 1),
    (analysis.pca_fit, 0), (analysis.pca_project, 0), (analysis.analyze_articles, 0),
    (analysis.cluster_sizes, 0), (analysis.cluster_silhouette, 1), (analysis.cluster_sentiment_mix, 0),
    (analysis.top_terms_per_cluster, 0), (analysis.preview_rows, 0), (analysis.related_articles, 0),
    (analysis.label_new_articles, 0), (analysis.tune_clustering, 0), (analysis.trending_terms, 0)],
    ids=lambda v: getattr(v, "__name__", None))
def test_jobs_give_defined_results_on_an_empty_store(spark, job, n_rows):
    tables_dir = work_dir(spark, "empty-tables")
    for name, schema in (("stored_articles", STORE_SCHEMA), ("article_pages", PAGE_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(f"{tables_dir}/{name}.parquet")
    rows = job(spark, tables_dir).collect()
    assert len(rows) == n_rows
    assert all(r.silhouette is None for r in rows)


def test_empty_tokens_can_be_dropped(spark):
    df = spark.createDataFrame([("",), (" a  b ",), (None,)], "t string")
    tokens = df.select(text.tokenize(F.col("t"), drop_empty=True)).collect()
    assert [r[0] for r in tokens] == [[], ["a", "b"], []]
