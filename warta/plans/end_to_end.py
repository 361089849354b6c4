"""The three stages in one session: ingest, preprocess, analyze."""

from __future__ import annotations

from pyspark.sql import SparkSession

from warta.plans.analyze import Analysis, documents_from_preprocessed, run_analysis
from warta.plans.ingest import run_ingest
from warta.plans.preprocess import run_preprocess
from warta.sources.store import ArticleStore
from warta.sources.tables import article_pages, index_pages, table_path


def run_end_to_end(spark: SparkSession, tables_dir: str, out_dir: str,
                   max_articles: int | None = 10) -> Analysis:
    """Crawl new articles into a store, preprocess the whole store, analyze it."""
    out = out_dir.rstrip("/")
    store = ArticleStore(spark, f"{out}/store", base=table_path(tables_dir, "stored_articles"))
    run_ingest(spark, index_pages(spark, tables_dir), article_pages(spark, tables_dir), store,
               f"{out}/ingest", max_articles=max_articles)
    preprocessed = run_preprocess(spark, store.read(), f"{out}/preprocess")
    return run_analysis(spark, documents_from_preprocessed(preprocessed), f"{out}/analysis")
