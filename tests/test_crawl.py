import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tests.builders import (ORIGIN, SITE, article_html, index_html, index_url, pages_df,
                            store_df)
from warta.operators import crawl
from warta.plans.ingest import CrawlRun, run_ingest
from warta.sources.store import ArticleStore

D1, D2, D3, D4 = "2024-05-17", "2024-05-16", "2024-05-15", "2024-05-14"
NEWEST, OLDEST = dt.date(2024, 5, 17), dt.date(2024, 5, 14)


def test_frontier_lists_days_newest_first_and_reversed_range_is_empty(spark):
    idx = pages_df(spark, [(1, index_url(D1), 200, index_html([]))])
    rows = crawl.date_frontier(idx, NEWEST, OLDEST).orderBy("day_rank").collect()
    assert [(r.site, str(r.day), r.day_rank) for r in rows] == [
        (SITE, D1, 1), (SITE, D2, 2), (SITE, D3, 3), (SITE, D4, 4)]
    assert crawl.date_frontier(idx, OLDEST, NEWEST).count() == 0


def test_pagination_stops_at_a_repeated_page(spark):
    idx = pages_df(spark, [
        (1, index_url(D1), 200, index_html(["/read/1"], "/indeks/2024-05-17/tekno?page=2")),
        (2, index_url(D1, 2), 200, index_html(["/read/2"], "/indeks/2024-05-17/tekno")),
    ])
    run = CrawlRun(idx, pages_df(spark, []), store_df(spark, []), NEWEST, NEWEST)
    rows = run.visited_pages.orderBy("page_no").collect()
    assert [(r.page_no, r.page_id) for r in rows] == [(1, 1), (2, 2)]


def test_pagination_resolves_the_latest_successful_fetch(spark):
    idx = pages_df(spark, [
        (1, index_url(D1), 200, index_html(["/read/1"], f"{ORIGIN}/indeks/{D1}/tekno?page=2")),
        (2, index_url(D1, 2), 503, None),
        (3, index_url(D1, 2), 200, index_html(["/read/2", "/read/1"])),
    ])
    run = CrawlRun(idx, pages_df(spark, []), store_df(spark, []), NEWEST, NEWEST)
    assert [(r.page_no, r.page_id) for r in run.visited_pages.orderBy("page_no").collect()] == \
        [(1, 1), (2, 3)]
    links = run.day_links.orderBy("page_no", "link_pos").collect()
    assert [(r.url, r.page_no, r.link_pos) for r in links] == [
        (f"{ORIGIN}/read/1", 1, 1), (f"{ORIGIN}/read/2", 2, 1)]


def test_crawl_stops_at_the_first_day_without_links(spark):
    idx = pages_df(spark, [
        (1, index_url(D1), 200, index_html(["/a1", "/a2", "/a3"])),
        (2, index_url(D2), 200, index_html(["/b1", "/b2"])),
        (3, index_url(D3), 200, index_html([])),
        (4, index_url(D4), 200, index_html(["/d1", "/d2", "/d3", "/d4", "/d5"])),
    ])
    run = CrawlRun(idx, pages_df(spark, []), store_df(spark, []), NEWEST, OLDEST)
    rows = run.kept_days.orderBy(F.desc("day")).collect()
    assert [(str(r.day), r.n_links) for r in rows] == [(D1, 3), (D2, 2)]


def _quota_inputs(spark):
    idx = pages_df(spark, [(1, index_url(D1), 200, index_html(
        ["/read/a", "/read/b", "/read/c", "/read/d", "/read/e"]))])
    arts = pages_df(spark, [
        (10, f"{ORIGIN}/read/a", 200, article_html("A")),
        (11, f"{ORIGIN}/read/b", 200, article_html("B")),
        (12, f"{ORIGIN}/read/c", 404, None),
        (13, f"{ORIGIN}/read/d", 200, article_html("D")),
        (14, f"{ORIGIN}/read/e", 200, article_html("E")),
        (14, f"{ORIGIN}/read/e", 200, article_html("E")),
    ])
    store = store_df(spark, [(1, "B", "2024-05-17 09:05:00")])
    return idx, arts, store


def test_quota_counts_only_new_articles_in_crawl_order(spark):
    idx, arts, store = _quota_inputs(spark)
    run = CrawlRun(idx, arts, store, NEWEST, NEWEST)
    picked = crawl.newest_articles(run.kept, 2).orderBy("rank").collect()
    assert [(r.rank, r.url) for r in picked] == [(1, f"{ORIGIN}/read/a"), (2, f"{ORIGIN}/read/d")]
    statuses = {r.status: r.n for r in crawl.ingest_report(run.statuses()).collect()}
    assert statuses == {"saved": 3, "duplicate": 1, "failed": 1}
    errors = {r.url: r.error for r in run.looked_up.collect()}
    assert errors[f"{ORIGIN}/read/c"] == "http_404"


def test_a_rerun_appends_nothing_and_ids_stay_unique(spark):
    idx, arts, store = _quota_inputs(spark)
    base = tempfile.mkdtemp(prefix="warta-test-store-")
    store.write.parquet(os.path.join(base, "base"))
    st = ArticleStore(spark, os.path.join(base, "store"), base=os.path.join(base, "base"))
    first = run_ingest(spark, idx, arts, st, os.path.join(base, "run1"), max_articles=2,
                       newest=NEWEST, oldest=NEWEST)
    assert sorted(r.url for r in first.collect()) == [f"{ORIGIN}/read/a", f"{ORIGIN}/read/d"]
    second = run_ingest(spark, idx, arts, st, os.path.join(base, "run2"), max_articles=2,
                        newest=NEWEST, oldest=NEWEST)
    assert second.count() == 0 and st.read().count() == 3
    # Another quota makes another run, which finds the article that is left.
    third = run_ingest(spark, idx, arts, st, os.path.join(base, "run3"), max_articles=3,
                       newest=NEWEST, oldest=NEWEST)
    assert sorted(r.url for r in third.collect()) == [f"{ORIGIN}/read/e"]
    rows = st.read().collect()
    assert len(rows) == 4
    assert len({r.article_id for r in rows}) == 4
    report = spark.read.parquet(os.path.join(base, "run1", "report")).collect()
    assert {r.status for r in report} == {"saved", "duplicate", "failed"}
    quarantine = spark.read.parquet(os.path.join(base, "run1", "quarantine")).collect()
    assert [(r.url, r.reason) for r in quarantine] == [(f"{ORIGIN}/read/c", "http_404")]


def test_only_linked_pages_are_parsed(spark):
    idx = pages_df(spark, [(1, index_url(D1), 200, index_html(["/read/a"]))])
    arts = pages_df(spark, [(10, f"{ORIGIN}/read/a", 200, article_html("A")),
                            (11, f"{ORIGIN}/read/unlinked", 200, article_html("B"))])
    run = CrawlRun(idx, arts, store_df(spark, []), NEWEST, NEWEST)
    assert [r.page_id for r in run.linked_pages.collect()] == [10]
    assert [r.title for r in run.records.collect()] == ["A"]


def test_a_full_run_repeated_finds_only_duplicates(spark, sf001):
    from warta.jobs.crawl import crawl_ingest_rerun
    first, second = {}, {}
    for r in crawl_ingest_rerun(spark, sf001).collect():
        (first if r.run == 1 else second)[r.site, r.day, r.url] = r.status
    assert "saved" in first.values()
    assert second == {k: "duplicate" if s == "saved" else s for k, s in first.items()}


def test_backfill_laws_on_the_sample_tables(spark, sf001):
    from warta.jobs.crawl import backfill_ingest
    from warta.operators.store_quality import store_keys
    from warta.sources.tables import stored_articles
    out = backfill_ingest(spark, sf001)
    keyed = crawl.with_record_key(out)
    assert keyed.select("title_key", "date_key").distinct().count() == out.count()
    clash = keyed.join(store_keys(stored_articles(spark, sf001)), ["title_key", "date_key"])
    assert clash.count() == 0
