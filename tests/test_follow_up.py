"""Work that a crawl leaves for later: fetches to repeat, and articles that were edited since."""

import datetime as dt

from tests.builders import ORIGIN, T0, article_html, index_html, index_url, pages_df, store_df
from warta.operators import crawl
from warta.operators.html import SiteProfile, article_fields
from warta.plans.ingest import CrawlRun
from warta.plans.store_maintenance import refresh_store
from warta.session import work_dir
from warta.sources.store import ArticleStore


def url(n: int) -> str:
    return f"{ORIGIN}/read/{n}"


def crawl_run(spark, **options) -> CrawlRun:
    index = pages_df(spark, [
        (1, index_url("2024-05-17"), 200, index_html([url(1), url(2), url(3), url(4)], "?page=2")),
        (2, index_url("2024-05-16"), 503, None), (3, index_url("2024-05-16"), 200, index_html([url(5)],
                                                                                        index_url("2024-05-16", 2))),
        (4, index_url("2024-05-16", 2), 500, None),
        (5, index_url("2024-05-15"), 503, None), (6, index_url("2024-05-15"), 500, None),
        (7, index_url("2024-05-14"), 200, index_html([url(6)]))])
    pages = pages_df(spark, [
        (11, url(1), 200, article_html("One")), (12, url(2), 404, None), (12, url(2), 404, None),
        (13, url(2), 503, None), *((20 + i, url(3), 500, None) for i in range(3))])
    return CrawlRun(index, pages, store_df(spark, []), newest=dt.date(2024, 5, 17),
                    oldest=dt.date(2024, 5, 13), **options)


def test_failed_and_missing_pages_are_planned_until_they_are_given_up(spark):
    planned = {(r.kind, r.url): (r.attempts, r.last_status) for r in crawl_run(spark).next_fetches.collect()}
    assert planned == {
        ("article", url(2)): (2, 503), ("article", url(4)): (0, None), ("article", url(5)): (0, None),
        ("index", "?page=2"): (0, None), ("index", index_url("2024-05-16", 2)): (1, 500),
        ("index", index_url("2024-05-15")): (2, 500)}


def test_days_without_links_can_be_skipped(spark):
    days = {r.day.day for r in crawl_run(spark, skip_empty_days=True).kept_days.collect()}
    assert days == {14, 16, 17}
    assert {r.day.day for r in crawl_run(spark).kept_days.collect()} == {16, 17}


def test_a_refresh_takes_over_edited_pages_and_a_second_changes_nothing(spark):
    rows = store_df(spark, [(1, "Old", "2024-05-17 09:05:00"), (2, "Kept", "x"), (3, "Later", ""), (4, None, None)])
    base = work_dir(spark, "refresh-base")
    rows.write.parquet(base)
    store = ArticleStore(spark, work_dir(spark, "refresh-store"), base=base)
    later, earlier = T0 + dt.timedelta(days=1), T0 - dt.timedelta(days=1)
    pages = pages_df(spark, [
        (1, url(1), 200, article_html("Draft"), later), (2, url(1), 200, article_html("New"), later),
        (2, url(1), 200, article_html("New"), later), (3, url(2), 200, article_html("Too early"), earlier),
        (4, url(3), 503, None, later), (5, url(4), 200, article_html("", "no date", ""), later)])
    refreshed = {r.article_id: r for r in refresh_store(store, pages).collect()}
    assert [i for i, r in refreshed.items() if r.changed] == [1]
    assert refreshed[1].title == "New" and refreshed[1].content == "Isi berita."
    # The page of article 4 lacks a title, a date and a text, so the stored ones stay.
    assert (refreshed[4].title, refreshed[4].date_time, refreshed[4].content) == (None, None, "old")
    first = sorted(map(repr, store.read().collect()))
    assert len(first) == 4
    assert refresh_store(store, pages).where("changed").isEmpty()
    assert sorted(map(repr, store.read().collect())) == first


def test_text_nodes_can_be_kept_apart():
    html = '<h1 class="title margin-bottom-sm">a <b>b</b> c</h1>'
    assert article_fields(html)["title"] == "abc"
    assert article_fields(html, SiteProfile(text_separator=" "))["title"] == "a b c"


def test_repeated_deliveries_count_as_one_attempt(spark):
    pages = pages_df(spark, [(1, "u", 503, None)] * 3 + [(2, "u", 200, "x")])
    assert [tuple(r) for r in crawl.fetch_attempts(pages).collect()] == [("u", 2, 200)]
