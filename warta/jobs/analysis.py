"""Jobs of the analysis stage: features, clustering, projection and reports."""

from __future__ import annotations

from pyspark.ml.feature import IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from warta.functions import text
from warta.jobs.oracle_sql import (TFIDF_CTES, date_key_sql, filter_text_sql, filtered_words_sql,
                                   parse_time_sql, tokenize_sql)
from warta.operators import clustering, crawl, extract, features, preprocess, reports
from warta.operators.similar import most_similar
from warta.operators.store_quality import compact_article_store
from warta.plans import tuning
from warta.plans.analyze import documents_from_store, persisted_feature_table, run_analysis, term_counts
from warta.plans.labelling import fit_models, label
from warta.session import work_dir
from warta.sources.tables import article_pages, stored_articles


def hashing_tf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of each article in 1,000 hashed buckets."""
    return features.hashing_tf_rows(stored_articles(spark, tables_dir))


HASHING_TF_SQL = f"""
WITH {TFIDF_CTES}
SELECT article_id, bucket, count FROM tf"""


def _tf_and_idf(spark: SparkSession, tables_dir: str):
    store = stored_articles(spark, tables_dir)
    tf = features.hashing_tf_rows(store).checkpoint()
    return tf, features.idf_table(tf, store.count())


def idf_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and inverse document frequency of every bucket."""
    store = stored_articles(spark, tables_dir)
    return features.idf_table(features.hashing_tf_rows(store), store.count())


IDF_FIT_SQL = f"""
WITH {TFIDF_CTES}
SELECT bucket, doc_freq, idf FROM idf"""


def tfidf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unnormalized TF-IDF weight of every (article, bucket) with a count."""
    tf, idf = _tf_and_idf(spark, tables_dir)
    return features.tfidf_rows(tf, idf)


TFIDF_VECTORS_SQL = f"""
WITH {TFIDF_CTES}
SELECT article_id, bucket, weight FROM w"""


def _feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The persisted TF-IDF table of the store; callers unpersist it."""
    return persisted_feature_table(documents_from_store(stored_articles(spark, tables_dir)))


def _written(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def kmeans_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centroids of three-cluster k-means on the TF-IDF vectors, saved as a table."""
    feats = _feature_table(spark, tables_dir)
    try:
        model = clustering.fit_kmeans(feats)
    finally:
        feats.unpersist()
    return _written(spark, clustering.centroid_table(
        spark, model.clusterCenters() if model else []), "centroids")


def kmeans_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest of three given centroids per article (the vectors of the
    articles with the three smallest ids), with the squared distance."""
    from pyspark.ml.functions import vector_to_array
    feats = _feature_table(spark, tables_dir)
    try:
        seeds = (feats.orderBy("article_id").limit(3)
                 .select(vector_to_array("features", "float64").alias("v")).collect())
        return _written(spark, clustering.nearest_centroid(feats, [r["v"] for r in seeds]),
                        "assignment")
    finally:
        feats.unpersist()


KMEANS_ASSIGN_SQL = f"""
WITH {TFIDF_CTES},
cent AS (
  SELECT article_id AS cid, (row_number() OVER (ORDER BY article_id) - 1)::INT AS cluster
  FROM stored_articles ORDER BY article_id LIMIT 3
), pairs AS (
  SELECT a.article_id, c.cluster FROM stored_articles a CROSS JOIN cent c
), xs AS (
  SELECT p.article_id, p.cluster, w.bucket, w.weight FROM pairs p JOIN w USING (article_id)
), cs AS (
  SELECT p.article_id, p.cluster, w.bucket, w.weight
  FROM pairs p JOIN cent c USING (cluster) JOIN w ON w.article_id = c.cid
), diff AS (
  SELECT coalesce(xs.article_id, cs.article_id) AS article_id,
         coalesce(xs.cluster, cs.cluster) AS cluster,
         (coalesce(xs.weight, 0) - coalesce(cs.weight, 0)) ** 2 AS d2
  FROM xs FULL OUTER JOIN cs
    ON xs.article_id = cs.article_id AND xs.cluster = cs.cluster AND xs.bucket = cs.bucket
), dist AS (
  SELECT p.article_id, p.cluster, coalesce(sum(diff.d2), 0.0) AS dist
  FROM pairs p LEFT JOIN diff USING (article_id, cluster) GROUP BY ALL
)
SELECT article_id, arg_min(cluster, (dist, cluster))::INT AS cluster, min(dist) AS dist
FROM dist GROUP BY article_id"""


def silhouette_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean silhouette of the TF-IDF vectors under the labels ``article_id mod 3``."""
    feats = _feature_table(spark, tables_dir)
    try:
        score = clustering.silhouette(
            feats.withColumn("cluster", (F.col("article_id") % 3).cast("int")))
    finally:
        feats.unpersist()
    return spark.createDataFrame([(score,)], "silhouette double")


SILHOUETTE_SCORE_SQL = f"""
WITH {TFIDF_CTES},
lab AS (SELECT article_id, (article_id % 3)::INT AS c FROM stored_articles),
sizes AS (SELECT c, count(*) AS n FROM lab GROUP BY c),
norms AS (
  SELECT l.article_id, l.c, coalesce(sum(w.weight * w.weight), 0.0) AS nn
  FROM lab l LEFT JOIN w USING (article_id) GROUP BY ALL
), cstat AS (SELECT c, avg(nn) AS mean_nn FROM norms GROUP BY c),
mu AS (
  SELECT l.c, w.bucket, sum(w.weight) / any_value(s.n) AS m
  FROM lab l JOIN w USING (article_id) JOIN sizes s USING (c) GROUP BY l.c, w.bucket
), xd AS (
  SELECT w.article_id, mu.c AS other, sum(w.weight * mu.m) AS dot
  FROM w JOIN mu USING (bucket) GROUP BY ALL
), md AS (
  SELECT n.article_id, n.c, s.c AS other, s.n AS n_other,
         n.nn + cs.mean_nn - 2 * coalesce(xd.dot, 0.0) AS msd
  FROM norms n CROSS JOIN sizes s JOIN cstat cs ON cs.c = s.c
  LEFT JOIN xd ON xd.article_id = n.article_id AND xd.other = s.c
), per AS (
  SELECT article_id,
         max(CASE WHEN other = c THEN n_other END) AS n_own,
         max(CASE WHEN other = c THEN msd END) AS own,
         min(CASE WHEN other <> c THEN msd END) AS b
  FROM md GROUP BY article_id
), s AS (
  SELECT CASE WHEN n_own <= 1 THEN 0.0
              WHEN own * n_own / (n_own - 1) < b THEN 1 - (own * n_own / (n_own - 1)) / b
              WHEN own * n_own / (n_own - 1) > b THEN b / (own * n_own / (n_own - 1)) - 1
              ELSE 0.0 END AS s
  FROM per
)
SELECT CASE WHEN (SELECT count(*) FROM sizes) < 2 THEN NULL ELSE avg(s) END AS silhouette
FROM s"""


def pca_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadings and variances of the top two principal components."""
    feats = _feature_table(spark, tables_dir)
    try:
        model = clustering.fit_pca(feats, 2)
        table = clustering.component_table(spark, model, clustering.project(feats, model))
        return _written(spark, table, "components")
    finally:
        feats.unpersist()


def pca_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plot coordinates of each article on the two principal components."""
    feats = _feature_table(spark, tables_dir)
    try:
        model = clustering.fit_pca(feats, 2)
        points = clustering.project(feats, model).select(
            "article_id", F.col("x").cast("float").alias("x"), F.col("y").cast("float").alias("y"))
        return _written(spark, points, "projection")
    finally:
        feats.unpersist()


def analyze_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points per article: 2-D coordinates, cluster and sentiment label."""
    return run_analysis(spark, documents_from_store(stored_articles(spark, tables_dir)),
                        work_dir(spark, "analysis")).points


def _clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(article_id, cluster, sentiment) of every article under a fitted k-means model."""
    feats = _feature_table(spark, tables_dir)
    try:
        return _written(spark, clustering.assign(feats, clustering.fit_kmeans(feats)).select(
            "article_id", "cluster", "sentiment"), "clusters")
    finally:
        feats.unpersist()


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles per fitted cluster."""
    return _clustered(spark, tables_dir).groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))


def cluster_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of the fitted three-cluster model, with the cluster count."""
    feats = _feature_table(spark, tables_dir)
    try:
        model = clustering.fit_kmeans(feats)
        assigned = clustering.assign(feats, model)
        row = (clustering.silhouette(assigned), len(model.clusterCenters()) if model else 0,
               assigned.select("cluster").distinct().count())
    finally:
        feats.unpersist()
    return spark.createDataFrame([row], "silhouette double, k int, non_empty_clusters long")


def cluster_sentiment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted clusters against sentiment labels: counts and share of each cluster."""
    from warta.operators.reports import share_pct
    counts = _clustered(spark, tables_dir).groupBy("cluster", "sentiment").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("cluster"))
    return counts.select("cluster", "sentiment", "n",
                         share_pct(F.col("n"), total).alias("pct_of_cluster"))


def top_terms_per_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most characteristic terms of each fitted cluster."""
    labels = _clustered(spark, tables_dir).select("article_id", "cluster")
    return features.characteristic_terms(stored_articles(spark, tables_dir), labels, 10)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five articles as they look after each stage, from cleaned text to weighted features.

    The weights come from the document frequencies of the whole store.
    """
    store = stored_articles(spark, tables_dir)
    counts = features.hashing_tf(features.article_words(store))
    weights = None if store.isEmpty() else IDF(inputCol="rawFeatures", outputCol="features").fit(counts)
    cleaned = preprocess.preprocess_articles(reports.preview_rows(store, store.columns))
    joined = cleaned.withColumn("filtered_words", text.concat_text(
        F.col("title_filtered"), F.col("content_filtered")))
    words = joined.withColumn("words", text.tokenize(F.col("filtered_words")))
    counts = features.hashing_tf(words)
    weighted = weights.transform(counts) if weights else features.weighted(counts)
    return weighted.select(
        *words.columns, vector_to_array("rawFeatures").alias("raw_features"),
        vector_to_array("features").alias("features"))


def end_to_end_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, preprocess and analyze in one session: points of the grown store."""
    from warta.plans.end_to_end import run_end_to_end
    return run_end_to_end(spark, tables_dir, work_dir(spark, "end-to-end")).points


def related_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five related articles for every article of the store, by similarity of their text.

    The store is compacted first, so copies of an article never suggest each other.
    """
    store = compact_article_store(stored_articles(spark, tables_dir))
    counts = _written(spark, features.hashing_tf(features.article_words(store)).select(
        "article_id", "rawFeatures"), "term-counts")
    return most_similar(counts, features.NUM_FEATURES, vector="rawFeatures",
                        weights=features.idf_weights(counts)).select(
        F.col("id").alias("article_id"), "rank", "related_id", "similarity")


def label_new_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic cluster and sentiment of stored and newly fetched articles.

    The models are fitted to the stored articles and saved; both kinds are then labelled
    with the saved models.
    """
    path = work_dir(spark, "models")
    store = stored_articles(spark, tables_dir)
    stored = _written(spark, term_counts(documents_from_store(store)), "stored-term-counts")
    fit_models(stored, path)
    records = extract.extract_articles(article_pages(spark, tables_dir)).checkpoint()
    unseen = crawl.unseen_articles(records, store).select("page_id")
    new = term_counts(documents_from_store(records.join(unseen, "page_id", "left_semi")
                                           .withColumnRenamed("page_id", "article_id")))
    both = [label(counts, path).select(F.lit(source).alias("source"), F.col("article_id").alias("id"),
                                          F.col("cluster").cast("int").alias("cluster"), "sentiment")
            for source, counts in (("stored", stored), ("new", new))]
    return both[0].unionByName(both[1])


def tune_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two to eight article clusters, on raw and on length-normalized vectors, with their scores."""
    return tuning.tune_clustering(documents_from_store(stored_articles(spark, tables_dir)))


def trending_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 terms of each week whose share of articles rose most over the week before."""
    return features.trending_terms(compact_article_store(stored_articles(spark, tables_dir)))


TRENDING_TERMS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY coalesce(title, ''), {date_key_sql('date_time')}
                               ORDER BY saved_at, article_id) AS rn
  FROM stored_articles
), articles AS (
  SELECT date_trunc('week', {parse_time_sql('date_time')})::DATE AS week, article_id,
         {filtered_words_sql(filter_text_sql('title'), filter_text_sql('content'))} AS words
  FROM ranked WHERE rn = 1 AND {parse_time_sql('date_time')} IS NOT NULL
), totals AS (
  SELECT week, count(*) AS total FROM articles GROUP BY week
), terms AS (
  SELECT DISTINCT week, article_id, unnest({tokenize_sql('words')}) AS term FROM articles
), counts AS (
  SELECT week, term, count(*) AS n FROM terms WHERE term <> '' GROUP BY week, term
), gains AS (
  SELECT c.week, c.term, c.n, t.total, p.total AS total_before,
         c.n::HUGEINT * p.total - coalesce(b.n, 0)::HUGEINT * t.total AS gain
  FROM counts c JOIN totals t USING (week) JOIN totals p ON p.week = c.week - 7
  LEFT JOIN counts b ON b.week = c.week - 7 AND b.term = c.term
)
SELECT week, (row_number() OVER (PARTITION BY week ORDER BY gain DESC, term))::INT AS rank,
       term, n, n / total AS share, gain::DOUBLE / total / total_before AS rise
FROM gains WHERE gain > 0
QUALIFY rank <= 20"""
