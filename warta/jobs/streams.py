"""Streaming jobs: each drains the page stream and returns its current result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warta.session import work_dir
from warta.sources.store import ArticleStore
from warta.sources.tables import table_path
from warta.streaming import counts
from warta.streaming.ingest import StreamIngest
from warta.streaming.pages import read_page_stream


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unseen articles appended from the page stream, one per article key."""
    root = work_dir(spark, "stream-ingest")
    store = ArticleStore(spark, f"{root}/store", base=table_path(tables_dir, "stored_articles"))
    ingest = StreamIngest(store, f"{root}/quarantine")
    pages = read_page_stream(spark, table_path(tables_dir, "article_pages"))
    ingest.start(pages, f"{root}/checkpoint").awaitTermination()
    return ingest.appended()


def stream_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment counts over distinct pages of the stream."""
    root = work_dir(spark, "stream-sentiment")
    pages = read_page_stream(spark, table_path(tables_dir, "article_pages"))
    counts.run_updates(counts.sentiment_updates(pages), f"{root}/counts",
                       f"{root}/checkpoint").awaitTermination()
    return counts.current_sentiment_counts(spark, f"{root}/counts")


def stream_daily_article_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pages and URLs per site and publication day of the stream."""
    root = work_dir(spark, "stream-daily")
    pages = read_page_stream(spark, table_path(tables_dir, "article_pages"))
    counts.run_updates(counts.daily_updates(pages), f"{root}/counts",
                       f"{root}/checkpoint").awaitTermination()
    return counts.current_daily_counts(spark, f"{root}/counts")
