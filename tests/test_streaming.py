import os
import tempfile

from pyspark.sql import functions as F

from tests.builders import ORIGIN, article_html, index_html, index_url, pages_df
from warta.jobs.crawl import unseen_articles
from warta.operators import extract, preprocess
from warta.functions import sentiment
from warta.plans.ingest import run_ingest
from warta.sources.store import ArticleStore
from warta.sources.tables import article_pages, table_path
from warta.streaming import counts
from warta.streaming.ingest import StreamIngest
from warta.streaming.pages import read_page_stream


def _split_pages(spark, tables_dir, parts):
    """The page table written as several files, in reverse page order so that
    later fetches arrive first."""
    folder = tempfile.mkdtemp(prefix="warta-test-stream-")
    pages = article_pages(spark, tables_dir)
    bucket = F.pmod(F.hash("page_id"), F.lit(parts))
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        pages.where(bucket == i).coalesce(1).write.parquet(path)
        paths.append(path)
    return folder, paths


def _batch_answer(spark, tables_dir):
    unseen = unseen_articles(spark, tables_dir)
    recs = extract.extract_articles(article_pages(spark, tables_dir),
                                    keep=("page_id", "url", "fetched_at"))
    keyed = unseen.select("page_id", "title", "date_key").join(recs.select("page_id", "fetched_at"),
                                                               "page_id")
    best = keyed.groupBy("title", "date_key").agg(F.min(F.struct("fetched_at", "page_id")).alias("m"))
    return sorted(r.m.page_id for r in best.collect())


def _drain_files(spark, ingest_or_updates, files, checkpoint, landing):
    """Feed files one at a time into a landing folder, restarting each time."""
    for f in files:
        for name in os.listdir(f):
            if name.endswith(".parquet"):
                os.link(os.path.join(f, name), os.path.join(landing, f"{os.path.basename(f)}-{name}"))
        stream = read_page_stream(spark, landing, max_files_per_trigger=1)
        ingest_or_updates(stream, checkpoint)


def test_stream_ingest_equals_batch_answer_for_split_and_restarted_streams(spark, sf001):
    expected = _batch_answer(spark, sf001)
    _, files = _split_pages(spark, sf001, 3)
    root = tempfile.mkdtemp(prefix="warta-test-ingest-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    store = ArticleStore(spark, os.path.join(root, "store"), table_path(sf001, "stored_articles"))
    ingest = StreamIngest(store, os.path.join(root, "quarantine"))
    _drain_files(spark, lambda s, cp: ingest.start(s, cp).awaitTermination(),
                 reversed(files), os.path.join(root, "checkpoint"), landing)
    got = sorted(r.page_id for r in ingest.appended().collect())
    assert got == expected
    again = read_page_stream(spark, landing)
    ingest.start(again, os.path.join(root, "checkpoint")).awaitTermination()
    assert sorted(r.page_id for r in ingest.appended().collect()) == expected


def test_stream_sentiment_counts_equal_batch_counts(spark, sf001):
    pages = article_pages(spark, sf001)
    recs = extract.extract_articles(pages)
    docs = preprocess.documents(recs, keep=("page_id",))
    batch = {r.s: r["count"] for r in docs.groupBy(
        sentiment.lexicon_sentiment(F.col("filtered_words")).alias("s")).count().collect()}
    _, files = _split_pages(spark, sf001, 3)
    root = tempfile.mkdtemp(prefix="warta-test-counts-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    out = os.path.join(root, "counts")
    _drain_files(spark, lambda s, cp: counts.run_updates(counts.sentiment_updates(s), out, cp)
                 .awaitTermination(), files, os.path.join(root, "checkpoint"), landing)
    got = {r.sentiment: r.n for r in counts.current_sentiment_counts(spark, out).collect()}
    assert got == batch


def test_stream_daily_counts_count_distinct_pages_and_urls(spark, sf001):
    from warta.functions import web
    recs = extract.extract_articles(article_pages(spark, sf001))
    batch = {(r.site, r.day): (r.p, r.u) for r in recs.groupBy(
        web.site_of(F.col("url")).alias("site"), F.to_date("published_at").alias("day"))
        .agg(F.countDistinct("page_id").alias("p"), F.countDistinct("url").alias("u")).collect()}
    _, files = _split_pages(spark, sf001, 2)
    root = tempfile.mkdtemp(prefix="warta-test-daily-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    out = os.path.join(root, "counts")
    _drain_files(spark, lambda s, cp: counts.run_updates(counts.daily_updates(s), out, cp)
                 .awaitTermination(), files, os.path.join(root, "checkpoint"), landing)
    got = {(r.site, r.day): (r.n_pages, r.n_urls)
           for r in counts.current_daily_counts(spark, out).collect()}
    assert got == batch


def test_a_stream_that_starts_with_failed_pages_goes_on(spark):
    root = tempfile.mkdtemp(prefix="warta-test-stream-")
    ingest = StreamIngest(ArticleStore(spark, os.path.join(root, "store")),
                          os.path.join(root, "quarantine"))
    ingest.process_batch(pages_df(spark, [(1, f"{ORIGIN}/read/1", 404, None)]), 0)
    assert ingest.appended().count() == 0
    ingest.process_batch(pages_df(spark, [(2, f"{ORIGIN}/read/2", 200, article_html("Baru"))]), 1)
    assert [r.page_id for r in ingest.appended().collect()] == [2]


def test_readers_of_the_store_see_the_earliest_fetch_and_a_crawl_adds_no_streamed_article(spark):
    root = tempfile.mkdtemp(prefix="warta-test-stream-")
    store = ArticleStore(spark, os.path.join(root, "store"))
    ingest = StreamIngest(store, os.path.join(root, "quarantine"))
    url = f"{ORIGIN}/read/1"
    late = pages_df(spark, [(2, url, 200, article_html("Baru", body="Kedua."))])
    early = pages_df(spark, [(1, url, 200, article_html("Baru", body="Pertama."))])
    for batch_id, pages in enumerate([late, early, late]):
        ingest.process_batch(pages, batch_id)
    ingest.process_batch(late, 2)  # replayed
    assert [r.content for r in store.read().collect()] == ["Pertama."]
    assert store.stream_log().count() == 2

    other = f"{ORIGIN}/read/3"
    index = pages_df(spark, [(1, index_url("2024-05-17"), 200, index_html([url, other]))])
    crawled = early.union(pages_df(spark, [(3, other, 200, article_html("Lain"))]))
    new = run_ingest(spark, index, crawled, store, os.path.join(root, "run"))
    assert [r.title for r in new.collect()] == ["Lain"]
    assert store.read().select("article_id").distinct().count() == 2
