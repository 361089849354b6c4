"""The crawl, re-expressed as joins over stored index and article pages.

A crawl walks each site's daily index backwards from the newest day, follows
each day's "next" links, lists article links, resolves them to stored
article pages and keeps the articles the store does not have yet.  The
loop order of a crawler becomes columns (``day``, ``page_no``,
``link_pos``), and every step is a join, an aggregation or a window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from warta.functions import dates, web
from warta.operators.html import DEFAULT_PROFILE, SiteProfile, parse_index_pages
from warta.operators.store_quality import store_keys_among

NEWEST_DAY = dt.date(2024, 5, 17)
OLDEST_DAY = dt.date(2024, 1, 17)


def crawl_order():
    """Crawl order: newest day first, then index page, then position on the page."""
    return [F.desc("day"), F.asc("page_no"), F.asc("link_pos")]


def crawl_sites(index_pages: DataFrame) -> DataFrame:
    """Distinct sites (hosts) that have index pages."""
    return (index_pages.select(web.site_of(F.col("url")).alias("site"))
            .where(F.col("site").isNotNull()).distinct())


def date_frontier(index_pages: DataFrame, newest=NEWEST_DAY, oldest=OLDEST_DAY) -> DataFrame:
    """Every (site, day) from newest back to oldest; a reversed range is empty.

    Days are generated per site with ``sequence`` + ``explode`` (no join).
    """
    newest_c, oldest_c = F.lit(newest).cast("date"), F.lit(oldest).cast("date")
    days = F.when(newest_c >= oldest_c,
                  F.sequence(newest_c, oldest_c, F.expr("INTERVAL -1 DAY")))
    return (crawl_sites(index_pages)
            .select("site", F.explode(days).alias("day"))
            .withColumn("day_rank", (F.datediff(newest_c, F.col("day")) + 1).cast("int")))


def index_urls(frontier: DataFrame, index_pages: DataFrame) -> DataFrame:
    """First index page URL per (site, day) and whether it was fetched."""
    urls = frontier.select("site", "day",
                           web.index_url(web.origin_of_site(F.col("site")), F.col("day"))
                           .alias("index_url"))
    ok = (index_pages.where(F.col("http_status") == 200)
          .select(F.col("url").alias("index_url"), F.lit(True).alias("ok")).distinct())
    return (urls.join(ok, "index_url", "left")
            .select("site", "day", "index_url", F.coalesce("ok", F.lit(False)).alias("fetched")))


def latest_ok_fetch(pages: DataFrame) -> DataFrame:
    """Per URL, the page_id of its latest successful fetch (HTTP 200)."""
    return (pages.where(F.col("http_status") == 200)
            .groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("m"))
            .select("url", F.col("m.page_id").alias("page_id")))


def parsed_index_pages(index_pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
                       ) -> DataFrame:
    """Successful index fetches with their links and next link (one parse each)."""
    ok = index_pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    return parse_index_pages(ok.select("page_id", "url", "html"), profile)


def extract_article_links(parsed_index: DataFrame) -> DataFrame:
    """(page_id, link_pos, href) for every listed article link, in page order."""
    return parsed_index.select("page_id", F.inline("links"))


def extract_next_links(parsed_index: DataFrame) -> DataFrame:
    """(page_id, next_href) per successful index page; NULL when there is none."""
    return parsed_index.select("page_id", "next_href")


def absolutize_links(parsed_index: DataFrame) -> DataFrame:
    """Article and next links made absolute with their index page's origin."""
    origin = web.origin_of_site(web.site_of(F.col("page_url")))
    base = parsed_index.withColumnRenamed("url", "page_url")
    links = base.select(F.lit("link").alias("kind"), "page_id", F.inline("links"), "page_url")
    nexts = base.where(F.col("next_href").isNotNull()).select(
        F.lit("next").alias("kind"), "page_id", F.lit(0).alias("link_pos"),
        F.col("next_href").alias("href"), "page_url")
    return (links.unionByName(nexts)
            .select("kind", "page_id", "link_pos", web.absolutize(F.col("href"), origin)
                    .alias("url")))


def pagination_edges(index_pages: DataFrame, parsed_index: DataFrame) -> DataFrame:
    """(url, page_id, next_url) for every URL that resolves to an index page."""
    resolved = latest_ok_fetch(index_pages)
    nexts = absolutize_links(parsed_index).where(F.col("kind") == "next").select(
        "page_id", F.col("url").alias("next_url"))
    return resolved.join(nexts, "page_id", "left").select("url", "page_id", "next_url")


def follow_pagination(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Walk each (site, day)'s chain of index pages from its first page.

    A breadth-first expansion: each round joins the current last pages with
    the edge table on the next URL.  A chain stops at a page without a next
    link, at a next URL that does not resolve, or at a URL already visited
    that day.  Rounds are bounded by the longest chain; each round's rows
    are checkpointed to keep the plan flat.
    """
    edges = edges.checkpoint()
    start = frontier.select("site", "day", web.index_url(web.origin_of_site(F.col("site")),
                                                         F.col("day")).alias("url"))
    level = (start.join(edges, "url")
             .select("site", "day", F.lit(1).alias("page_no"), "url", "page_id", "next_url",
                     F.array("url").alias("visited"))).checkpoint()
    levels = [level]
    while True:
        step = (level.where(F.col("next_url").isNotNull()
                            & ~F.array_contains("visited", F.col("next_url")))
                .select("site", "day", (F.col("page_no") + 1).alias("page_no"),
                        F.col("next_url").alias("url"), "visited"))
        level = (step.join(edges, "url")
                 .select("site", "day", "page_no", "url", "page_id", "next_url",
                         F.array_append("visited", F.col("url")).alias("visited"))).checkpoint()
        if level.isEmpty():
            break
        levels.append(level)
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select("site", "day", F.col("page_no").cast("int").alias("page_no"), "url",
                      "page_id")


def distinct_day_links(visited_pages: DataFrame, abs_links: DataFrame) -> DataFrame:
    """First occurrence of each article URL per (site, day), by (page_no, link_pos)."""
    links = abs_links.where(F.col("kind") == "link").select("page_id", "link_pos", "url")
    listed = visited_pages.select("site", "day", "page_no", "page_id").join(links, "page_id")
    first = F.min(F.struct("page_no", "link_pos")).alias("first")
    return (listed.groupBy("site", "day", "url").agg(first)
            .select("site", "day", "url", F.col("first.page_no").alias("page_no"),
                    F.col("first.link_pos").alias("link_pos")))


def stop_at_empty_day(frontier: DataFrame, day_links: DataFrame, skip_empty: bool = False
                      ) -> DataFrame:
    """Per site, the days newer than its newest day without links.

    With ``skip_empty``, a day without links is left out but doesn't end the crawl.

    Link counts are left-joined onto the frontier so that days without pages
    count 0; a running minimum over each site's days (newest first) marks
    everything from the first empty day on.
    """
    counts = day_links.groupBy("site", "day").agg(F.count(F.lit(1)).alias("n_links"))
    per_day = (frontier.select("site", "day").join(counts, ["site", "day"], "left")
               .withColumn("n_links", F.coalesce("n_links", F.lit(0)).cast("long")))
    if skip_empty:
        return per_day.where(F.col("n_links") > 0)
    running = F.min("n_links").over(
        Window.partitionBy("site").orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (per_day.withColumn("running_min", running).where(F.col("running_min") > 0)
            .select("site", "day", "n_links"))


def last_crawled_days(frontier: DataFrame, kept_days: DataFrame) -> DataFrame:
    """The days a crawl visits: those of ``stop_at_empty_day`` and the empty one that ends it."""
    days = ["site", "day"]
    ends = (frontier.select(days).join(kept_days.select(days), days, "left_anti")
            .groupBy("site").agg(F.max("day").alias("day")))
    return kept_days.select(days).unionByName(ends)


def fetch_attempts(pages: DataFrame) -> DataFrame:
    """Per URL, its number of fetches and the status of the latest; copies of a row count once."""
    latest = F.max(F.struct("fetched_at", "page_id", "http_status"))
    return (pages.groupBy("url", "page_id").agg(latest.alias("last"))
            .groupBy("url").agg(F.count(F.lit(1)).alias("attempts"), F.max("last").alias("last"))
            .select("url", "attempts", F.col("last.http_status").alias("last_status")))


def plan_next_fetches(missing_links: DataFrame, visited_pages: DataFrame, days: DataFrame,
                      absolute_links: DataFrame, index_pages: DataFrame, article_pages: DataFrame,
                      max_attempts: int = 3) -> DataFrame:
    """The URLs that still have to be fetched, with the attempts made so far.

    These are the articles of ``missing_links`` and, for the crawled ``days``, each first
    index page and each next page that was never fetched successfully.  After
    ``max_attempts`` a URL is given up.
    """
    firsts = days.select(web.index_url(web.origin_of_site(F.col("site")), F.col("day")).alias("url"))
    nexts = (visited_pages.join(days, ["site", "day"], "left_semi").select("page_id")
             .join(absolute_links.where(F.col("kind") == "next"), "page_id").select("url"))
    fetched = index_pages.where(F.col("http_status") == 200).select("url")
    wanted = {
        "index": (firsts.unionByName(nexts).join(fetched, "url", "left_anti"), index_pages),
        "article": (missing_links.select("url"), article_pages)}
    plans = [urls.distinct().join(fetch_attempts(pages), "url", "left").select(
        F.lit(kind).alias("kind"), "url", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        "last_status") for kind, (urls, pages) in wanted.items()]
    return plans[0].unionByName(plans[1]).where(F.col("attempts") < max_attempts)


def latest_page_per_url(article_pages: DataFrame) -> DataFrame:
    """Per URL, its latest successful fetch with the page unchanged.

    ``max(struct(fetched_at, page_id, html))`` keeps one candidate per URL
    inside each task (partial aggregation), so re-fetched URLs never pile up.
    """
    ok = article_pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    best = F.max(F.struct("fetched_at", "page_id", "html")).alias("m")
    return ok.groupBy("url").agg(best).select(
        "url", F.col("m.page_id").alias("page_id"), F.col("m.fetched_at").alias("fetched_at"),
        F.col("m.html").alias("html"))


def url_resolution(article_pages: DataFrame) -> DataFrame:
    """Per URL: the latest successful page_id, and the status of its latest fetch.

    Works on narrow columns only; the HTML is reduced to a flag.
    """
    good = (F.col("http_status") == 200) & F.col("html").isNotNull()
    narrow = article_pages.select("url", "fetched_at", "page_id", "http_status",
                                  good.alias("good"))
    return narrow.groupBy("url").agg(
        F.max(F.when(F.col("good"), F.struct("fetched_at", "page_id"))).alias("ok"),
        F.max(F.struct("fetched_at", "page_id", "http_status")).alias("last"),
    ).select("url", F.col("ok.page_id").alias("page_id"),
             F.col("last.http_status").alias("last_status"))


def lookup_article_pages(links: DataFrame, resolution: DataFrame) -> DataFrame:
    """Each crawled link with its page, or an error when it has none."""
    joined = links.join(resolution, "url", "left")
    error = (F.when(F.col("page_id").isNotNull(), F.lit(None).cast("string"))
             .when(F.col("last_status").isNotNull(),
                   F.concat(F.lit("http_"), F.col("last_status").cast("string")))
             .otherwise(F.lit("not_fetched")))
    return joined.select("site", "day", "url", "page_id", error.alias("error"),
                         "page_no", "link_pos")


def with_record_key(records: DataFrame) -> DataFrame:
    return (records.withColumn("title_key", dates.title_key(F.col("title")))
            .withColumn("date_key", dates.extracted_date_key(F.col("published_at"),
                                                            F.col("date_raw"))))


def unseen_articles(records: DataFrame, store: DataFrame) -> DataFrame:
    """Records whose (title, date) key the stored rows ``store`` do not hold.

    The store is first reduced to the distinct keys the records could clash
    with, so a key repeated in many stored rows is one row per task; AQE splits
    a hot key on the record side.  The records are checkpointed first, so they
    are computed (parsed) once; of the extracted fields only the key is kept.
    """
    keyed = with_record_key(records).drop(
        "title", "reporter", "editor", "date_raw", "published_at", "content").checkpoint()
    held = store_keys_among(store, keyed)
    return keyed.join(held, ["title_key", "date_key"], "left_anti")


def dedup_keep_first(candidates: DataFrame, across_sites: bool = False) -> DataFrame:
    """Per (site, article key), the first record in crawl order.

    With ``across_sites`` a key is kept once in the whole run; between equal
    places in the order the first site by name wins.

    Crawl order is (day descending, page_no, link_pos); the minimum of a
    struct led by the negated day picks it inside a partial aggregation.
    """
    order = F.struct((-F.unix_date(F.col("day"))).alias("neg_day"), "page_no", "link_pos", "site",
                     "url", "day", "page_id")
    keys = ["title_key", "date_key"] if across_sites else ["site", "title_key", "date_key"]
    firsts = candidates.groupBy(*keys).agg(F.min(order).alias("f"))
    return firsts.select("f.site", "f.url", "f.day", "f.page_no", "f.link_pos",
                         F.col("title_key").alias("title"), "date_key", "f.page_id")


def newest_articles(kept: DataFrame, max_articles: int = 10) -> DataFrame:
    """The first ``max_articles`` records per site in crawl order.

    ``row_number() <= n`` is planned with a partial window-group limit before
    the shuffle, so at most n rows per site and task move.
    """
    rank = F.row_number().over(Window.partitionBy("site").orderBy(*crawl_order()))
    return kept.withColumn("rank", rank).where(F.col("rank") <= max_articles)


def ingest_status(looked_up: DataFrame, kept: DataFrame) -> DataFrame:
    """Each link's outcome: saved (it is in ``kept``), duplicate or failed."""
    saved = kept.select("site", "day", "url", F.lit(True).alias("saved"))
    joined = looked_up.join(saved, ["site", "day", "url"], "left")
    status = (F.when(F.col("error").isNotNull(), F.lit("failed"))
              .when(F.col("saved"), F.lit("saved"))
              .otherwise(F.lit("duplicate")))
    return joined.select("site", "day", "url", "page_id", "error", status.alias("status"))


def ingest_report(statuses: DataFrame) -> DataFrame:
    """Links per site and outcome."""
    return statuses.groupBy("site", "status").agg(F.count(F.lit(1)).alias("n"))
