"""Jobs of the crawl stage: index walking, link resolution and extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warta.jobs.oracle_sql import site_sql
from warta.operators import crawl, extract
from warta.plans.ingest import CrawlRun, run_ingest
from warta.session import work_dir
from warta.sources.store import ArticleStore
from warta.sources.tables import article_pages, index_pages, stored_articles, table_path


def _run(spark: SparkSession, tables_dir: str) -> CrawlRun:
    return CrawlRun(index_pages(spark, tables_dir), article_pages(spark, tables_dir),
                    stored_articles(spark, tables_dir))


def date_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawl day per site, newest (rank 1) back to oldest."""
    return crawl.date_frontier(index_pages(spark, tables_dir))


DATE_FRONTIER_SQL = f"""
WITH sites AS (
  SELECT DISTINCT {site_sql('url')} AS site FROM index_pages WHERE {site_sql('url')} IS NOT NULL
)
SELECT site, d::DATE AS day, (DATE '2024-05-17' - d::DATE + 1)::INT AS day_rank
FROM sites, generate_series(DATE '2024-01-17', DATE '2024-05-17', INTERVAL 1 DAY) t(d)"""


def index_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First index page URL per site and day, and whether it was fetched."""
    pages = index_pages(spark, tables_dir)
    return crawl.index_urls(crawl.date_frontier(pages), pages)


INDEX_URLS_SQL = f"""
WITH sites AS (
  SELECT DISTINCT {site_sql('url')} AS site FROM index_pages WHERE {site_sql('url')} IS NOT NULL
), frontier AS (
  SELECT site, d::DATE AS day,
         'https://' || site || '/indeks/' || strftime(d, '%Y-%m-%d') || '/tekno' AS index_url
  FROM sites, generate_series(DATE '2024-01-17', DATE '2024-05-17', INTERVAL 1 DAY) t(d)
)
SELECT site, day, index_url,
       EXISTS (SELECT 1 FROM index_pages p WHERE p.url = index_url AND p.http_status = 200)
         AS fetched
FROM frontier"""


def extract_article_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article links of every successful index page, in page order."""
    return crawl.extract_article_links(crawl.parsed_index_pages(index_pages(spark, tables_dir)))


def extract_next_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next-page link of every successful index page."""
    return crawl.extract_next_links(crawl.parsed_index_pages(index_pages(spark, tables_dir)))


def absolutize_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article and next links as absolute URLs."""
    return crawl.absolutize_links(crawl.parsed_index_pages(index_pages(spark, tables_dir)))


def follow_pagination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chain of index pages visited per site and day."""
    return _run(spark, tables_dir).visited_pages


def distinct_day_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First occurrence of each article link per site and day."""
    return _run(spark, tables_dir).day_links


def stop_at_empty_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days each site's crawl covers before its first day without links."""
    return _run(spark, tables_dir).kept_days


def latest_page_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article pages made unique by URL: the latest successful fetch."""
    return crawl.latest_page_per_url(article_pages(spark, tables_dir))


LATEST_PAGE_PER_URL_SQL = """
SELECT url, arg_max(page_id, (fetched_at, page_id)) AS page_id, max(fetched_at) AS fetched_at,
       arg_max(html, (fetched_at, page_id)) AS html
FROM article_pages WHERE http_status = 200 AND html IS NOT NULL GROUP BY url"""


def lookup_article_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each crawled link resolved to its page, or marked failed."""
    return _run(spark, tables_dir).looked_up.select("site", "day", "url", "page_id", "error")


def unseen_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted articles whose key the store does not hold."""
    records = extract.extract_articles(article_pages(spark, tables_dir))
    unseen = crawl.unseen_articles(records, stored_articles(spark, tables_dir))
    return unseen.select("page_id", "url", F.col("title_key").alias("title"), "date_key")


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first new record per site and article key, in crawl order."""
    return _run(spark, tables_dir).kept.select("site", "url", "day", "page_no", "link_pos",
                                               "title", "date_key")


def newest_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's quota: the first ten new articles per site in crawl order."""
    return (crawl.newest_articles(_run(spark, tables_dir).kept, 10)
            .select("site", F.col("rank").cast("int").alias("rank"), "url", "title"))


def ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links per site that an uncapped run saves, finds duplicate, or fails."""
    return crawl.ingest_report(_run(spark, tables_dir).statuses())


def extract_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline of every fetched article page."""
    return (extract.parsed_articles(article_pages(spark, tables_dir), keep=("page_id",))
            .select("page_id", "title").dropDuplicates(["page_id"]))


def extract_bylines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporter and editor of every fetched article page."""
    return (extract.parsed_articles(article_pages(spark, tables_dir), keep=("page_id",))
            .select("page_id", "reporter", "editor").dropDuplicates(["page_id"]))


def extract_date_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw publication-date text of every fetched article page."""
    return (extract.parsed_articles(article_pages(spark, tables_dir), keep=("page_id",))
            .select("page_id", "date_raw").dropDuplicates(["page_id"]))


def extract_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph of each page's content block, with ancestor classes."""
    return extract.paragraphs(article_pages(spark, tables_dir)).select(
        "page_id", "pos", "text", "raw_text", "ancestor_classes")


def drop_boilerplate_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paragraphs without "read also", advert and editor's-pick ones."""
    return extract.drop_boilerplate(extract.paragraphs(article_pages(spark, tables_dir))).select(
        "page_id", "pos", "text")


def assemble_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's kept paragraphs joined into the article content."""
    parsed = extract.parsed_articles(article_pages(spark, tables_dir), keep=("page_id",))
    return (parsed.select("page_id", extract.assembled_content(F.col("paragraphs"))
                          .alias("content")).dropDuplicates(["page_id"]))


def extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawler's record for every fetched article page; failed fetches
    are written to a quarantine table."""
    from warta.plans.quality import run_extraction
    return run_extraction(spark, article_pages(spark, tables_dir), work_dir(spark, "extract"))


def quarantine_failed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches that cannot yield a page, with a reason, written as a table."""
    from warta.plans.quality import run_page_quarantine
    return run_page_quarantine(spark, article_pages(spark, tables_dir),
                               index_pages(spark, tables_dir), work_dir(spark, "quarantine"))


QUARANTINE_FAILED_PAGES_SQL = r"""
SELECT DISTINCT kind, page_id, url, http_status,
       CASE WHEN http_status <> 200 THEN 'http_' || http_status ELSE 'empty_body' END AS reason
FROM (SELECT 'article' AS kind, * FROM article_pages
      UNION ALL SELECT 'index' AS kind, * FROM index_pages)
WHERE http_status <> 200 OR html IS NULL OR regexp_full_match(html, '[ \t\n\v\f\r]*')"""


def _ingest(spark: SparkSession, tables_dir: str, max_articles: int | None) -> DataFrame:
    root = work_dir(spark, "ingest")
    store = ArticleStore(spark, f"{root}/store", base=table_path(tables_dir, "stored_articles"))
    return run_ingest(spark, index_pages(spark, tables_dir), article_pages(spark, tables_dir),
                      store, f"{root}/run", max_articles=max_articles)


def crawl_ingest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One crawl run: up to ten new articles per site, appended to a store."""
    return _ingest(spark, tables_dir, 10)


def backfill_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncapped crawl: every unseen reachable article, appended once."""
    return _ingest(spark, tables_dir, None)


def crawl_ingest_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each link's outcome in two equal uncapped runs over one store; the second saves nothing."""
    root = work_dir(spark, "rerun")
    store = ArticleStore(spark, f"{root}/store", base=table_path(tables_dir, "stored_articles"))
    links = []
    for n in (1, 2):
        run_ingest(spark, index_pages(spark, tables_dir), article_pages(spark, tables_dir), store,
                   f"{root}/run-{n}", max_articles=None)
        links.append(spark.read.parquet(f"{root}/run-{n}/links").select(F.lit(n).alias("run"), "*"))
    return links[0].union(links[1])


def refetched_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article URLs fetched more than once, with failures and distinct bodies."""
    from warta.operators.reports import refetched_urls as refetched
    return refetched(article_pages(spark, tables_dir))


REFETCHED_URLS_SQL = """
WITH fetches AS (
  SELECT DISTINCT page_id, url, fetched_at, http_status,
         CASE WHEN http_status = 200 AND html IS NOT NULL THEN sha256(html) END AS body
  FROM article_pages
)
SELECT url, count(*)::BIGINT AS n_fetches,
       count(*) FILTER (WHERE http_status <> 200)::BIGINT AS n_failed,
       count(DISTINCT body)::BIGINT AS n_bodies,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM fetches GROUP BY url HAVING count(*) > 1"""


def plan_next_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The articles and index pages that a further run must fetch to complete the crawl."""
    run = _run(spark, tables_dir)
    run.materialize_records = True
    return run.next_fetches
