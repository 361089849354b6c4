"""Stage one: a crawl run over stored pages, appending new articles.

The run is a chain of DataFrame operators (:mod:`warta.operators.crawl`):

    date frontier -> index URLs -> pagination -> article links (first per day)
    -> stop at the first empty day -> resolve links to stored pages
    -> extract records -> drop keys the store has -> keep the first per key
    -> quota per site -> append to the store

Cut-offs are applied in that order, so duplicates and failures never use up
a site's quota.  The new records are checkpointed before the append, so the
append and everything returned afterwards see one fixed set of rows, not a
re-evaluation against the enlarged store.

The store remembers each run by its parameters and the fetches it saw.  The
same run repeated appends nothing, so a job can be retried at any time; new
fetches or another quota make a new run.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warta.functions import dates
from warta.operators import crawl, extract
from warta.operators.html import DEFAULT_PROFILE, SiteProfile
from warta.session import work_dir
from warta.sources.store import ArticleStore

OUTPUT_COLUMNS = ["url", "title", "reporter", "editor", "date_raw", "published_at", "content"]


@dataclass
class CrawlRun:
    """All intermediate tables of one crawl run, built lazily and shared."""
    index_pages: DataFrame
    article_pages: DataFrame
    store: DataFrame
    newest: object = crawl.NEWEST_DAY
    oldest: object = crawl.OLDEST_DAY
    profile: SiteProfile = DEFAULT_PROFILE
    skip_empty_days: bool = False

    @cached_property
    def frontier(self) -> DataFrame:
        return crawl.date_frontier(self.index_pages, self.newest, self.oldest)

    @cached_property
    def parsed_index(self) -> DataFrame:
        return crawl.parsed_index_pages(self.index_pages, self.profile).checkpoint()

    @cached_property
    def absolute_links(self) -> DataFrame:
        return crawl.absolutize_links(self.parsed_index)

    @cached_property
    def visited_pages(self) -> DataFrame:
        edges = crawl.pagination_edges(self.index_pages, self.parsed_index)
        return crawl.follow_pagination(self.frontier, edges)

    @cached_property
    def day_links(self) -> DataFrame:
        return crawl.distinct_day_links(self.visited_pages, self.absolute_links)

    @cached_property
    def kept_days(self) -> DataFrame:
        return crawl.stop_at_empty_day(self.frontier, self.day_links, self.skip_empty_days)

    @cached_property
    def looked_up(self) -> DataFrame:
        links = self.day_links.join(self.kept_days.select("site", "day"), ["site", "day"],
                                    "left_semi")
        looked_up = crawl.lookup_article_pages(links, crawl.url_resolution(self.article_pages))
        return looked_up.checkpoint() if self.materialize_records else looked_up

    @cached_property
    def next_fetches(self) -> DataFrame:
        """What a further run would have to fetch to complete this one."""
        return crawl.plan_next_fetches(
            self.looked_up.where(F.col("error").isNotNull()), self.visited_pages,
            crawl.last_crawled_days(self.frontier, self.kept_days), self.absolute_links,
            self.index_pages, self.article_pages)

    # Checkpoint the links and the extracted records when several actions need
    # them (the parse is the costliest step and would otherwise run once per action).
    materialize_records: bool = False

    @cached_property
    def linked_pages(self) -> DataFrame:
        """The article pages that the crawl reached; no others are parsed.

        Their ids are written first, so Spark chooses the join by their real size.
        """
        path = work_dir(self.article_pages.sparkSession, "linked-pages")
        (self.looked_up.where(F.col("page_id").isNotNull()).select("page_id").distinct()
         .write.parquet(path))
        linked = self.article_pages.sparkSession.read.parquet(path)
        return self.article_pages.join(linked, "page_id", "left_semi")

    @cached_property
    def records(self) -> DataFrame:
        records = extract.extract_articles(self.linked_pages, self.profile)
        return records.checkpoint() if self.materialize_records else records

    @cached_property
    def candidates(self) -> DataFrame:
        resolved = self.looked_up.where(F.col("page_id").isNotNull()).drop("error")
        fields = self.records.drop("url")
        return crawl.unseen_articles(resolved.join(fields, "page_id"), self.store)

    @cached_property
    def kept(self) -> DataFrame:
        return crawl.dedup_keep_first(self.candidates)

    @cached_property
    def kept_in_run(self) -> DataFrame:
        """The records to save: each article key once, on whichever site it came first."""
        return crawl.dedup_keep_first(self.candidates, across_sites=True)

    def chosen(self, max_articles: int | None) -> DataFrame:
        return self.kept_in_run if max_articles is None else crawl.newest_articles(
            self.kept_in_run, max_articles)

    def statuses(self, max_articles: int | None = None) -> DataFrame:
        """Each link's outcome; links that only the quota left out have none."""
        statuses = crawl.ingest_status(self.looked_up, self.kept_in_run)
        if max_articles is None:
            return statuses
        links = ["site", "day", "url"]
        left_out = self.kept_in_run.select(links).join(
            self.chosen(max_articles).select(links), links, "left_anti")
        return statuses.join(left_out, links, "left_anti")

    def new_records(self, max_articles: int | None) -> DataFrame:
        chosen = self.chosen(max_articles)
        fields = self.records.drop("url")
        return chosen.select("page_id", "url").join(fields, "page_id").select(*OUTPUT_COLUMNS)


def store_rows(records: DataFrame) -> DataFrame:
    """New records in the store's layout: the parsed time, else the raw date text."""
    date_time = dates.stored_date_time(F.col("published_at"), F.col("date_raw"))
    return records.select("url", "title", "reporter", "editor", date_time.alias("date_time"),
                          "content")


def run_key(index_pages: DataFrame, article_pages: DataFrame, *parameters) -> str:
    """Names a run: equal parameters over equal fetches give the same key."""
    fetch = F.xxhash64("page_id", "url", "fetched_at", "http_status").cast("decimal(38,0)")
    seen = [tuple(pages.agg(F.count(F.lit(1)), F.sum(fetch)).first())
            for pages in (index_pages, article_pages)]
    return hashlib.sha256(repr((seen, parameters)).encode()).hexdigest()


def run_ingest(spark: SparkSession, index_pages: DataFrame, article_pages: DataFrame,
               store: ArticleStore, out_dir: str, max_articles: int | None = 10,
               newest=crawl.NEWEST_DAY, oldest=crawl.OLDEST_DAY,
               profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Run one crawl and append its new articles to ``store``.

    Writes ``<out_dir>/quarantine`` (failed or missing links with a reason),
    ``<out_dir>/links`` (each link's outcome) and ``<out_dir>/report`` (links
    per site and outcome).  Returns the new records (``url`` plus the extracted
    fields), fixed by a checkpoint.
    """
    key = run_key(index_pages, article_pages, max_articles, str(newest), str(oldest), profile)
    if store.holds_run(key):
        max_articles = 0  # this run has taken its share already
    run = CrawlRun(index_pages, article_pages, store.read(), newest, oldest, profile,
                   materialize_records=True)
    new = run.new_records(max_articles).checkpoint()
    out = out_dir.rstrip("/")
    (run.looked_up.where(F.col("error").isNotNull())
     .select("site", "day", "url", F.col("error").alias("reason"))
     .write.mode("overwrite").parquet(f"{out}/quarantine"))
    (run.statuses(max_articles).select("site", "day", "url", "status")
     .write.mode("overwrite").parquet(f"{out}/links"))
    crawl.ingest_report(spark.read.parquet(f"{out}/links")).write.mode("overwrite").parquet(
        f"{out}/report")
    store.append(store_rows(new), run=key)
    return new
