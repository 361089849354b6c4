import pytest

from tests.oracle import assert_matches
from warta.jobs import analysis, crawl, text_stages

CASES = [
    ("hashing_tf", analysis.hashing_tf, analysis.HASHING_TF_SQL, 6),
    ("idf_fit", analysis.idf_fit, analysis.IDF_FIT_SQL, 9),
    ("tfidf_vectors", analysis.tfidf_vectors, analysis.TFIDF_VECTORS_SQL, 9),
    ("kmeans_assign", analysis.kmeans_assign, analysis.KMEANS_ASSIGN_SQL, 6),
    ("silhouette_score", analysis.silhouette_score, analysis.SILHOUETTE_SCORE_SQL, 9),
    ("preprocess_articles", text_stages.preprocess_articles, text_stages.PREPROCESS_ARTICLES_SQL,
     6),
    ("export_articles_csv", text_stages.export_articles_csv, text_stages.EXPORT_ARTICLES_CSV_SQL,
     6),
    ("date_frontier", crawl.date_frontier, crawl.DATE_FRONTIER_SQL, 6),
    ("index_urls", crawl.index_urls, crawl.INDEX_URLS_SQL, 6),
    ("latest_page_per_url", crawl.latest_page_per_url, crawl.LATEST_PAGE_PER_URL_SQL, 6),
    ("quarantine_failed_pages", crawl.quarantine_failed_pages, crawl.QUARANTINE_FAILED_PAGES_SQL,
     6),
    ("refetched_urls", crawl.refetched_urls, crawl.REFETCHED_URLS_SQL, 6),
]


@pytest.mark.parametrize("name,job,sql,digits", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, name, job, sql, digits):
    tables_dir = request.getfixturevalue(which)
    assert_matches(job(spark, tables_dir), tables_dir, sql, digits=digits)
