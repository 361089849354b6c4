"""Aggregate reports over labelled or stored articles.

All of them are grouped aggregations with map-side partial aggregation, so
a hot group (one byline or one site holding a third of the rows) is reduced
inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warta.functions import dates, web


def share_pct(n: Column, total: Column) -> Column:
    """100 * n / total rounded to one decimal, ties to even, computed exactly.

    The rounding works on the exact ratio in integer arithmetic, so 6.25 %
    prints as 6.2 and no binary floating-point error can flip a tie.
    """
    scaled = n * 1000
    q = F.floor(scaled / total).cast("long")
    r2 = (scaled - q * total) * 2
    rounded = (F.when(r2 > total, q + 1)
               .when((r2 == total) & (q % 2 == 1), q + 1)
               .otherwise(q))
    return (rounded / F.lit(10.0)).cast("double")


def sentiment_counts(labelled: DataFrame) -> DataFrame:
    """Articles per label, largest first, then by label; absent labels have no row."""
    return (labelled.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("sentiment")))


def sentiment_share(counts: DataFrame) -> DataFrame:
    """Each label's count and its percentage of all articles (pie-chart data)."""
    total = F.sum("n").over(Window.partitionBy())
    return (counts.select("sentiment", "n", share_pct(F.col("n"), total).alias("pct"))
            .orderBy(F.desc("n"), F.asc("sentiment")))


def sentiment_by_day(labelled: DataFrame) -> DataFrame:
    """Articles per publication day and label; unparsed dates form the NULL day."""
    day = F.to_date(dates.parse_published_at(F.col("date_time")))
    return labelled.groupBy(day.alias("day"), "sentiment").agg(F.count(F.lit(1)).alias("n"))


def sentiment_by_site(labelled: DataFrame) -> DataFrame:
    """Label counts and shares per news site (host of the article URL)."""
    counts = (labelled.groupBy(web.site_of(F.col("url")).alias("site"), "sentiment")
              .agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy("site"))
    return counts.select("site", "sentiment", "n", share_pct(F.col("n"), total).alias("pct"))


def _rows_and_articles(keyed: DataFrame, group_cols: list) -> DataFrame:
    """Rows and distinct article keys per group, as two partial aggregations."""
    per_key = (keyed.groupBy(*group_cols, "title_key", "date_key")
               .agg(F.count(F.lit(1)).alias("n")))
    return per_key.groupBy(*group_cols).agg(
        F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_articles"))


def reporter_article_counts(keyed_store: DataFrame) -> DataFrame:
    """Rows and distinct articles per reporter byline, exactly as stored."""
    return _rows_and_articles(keyed_store, ["reporter"])


def articles_per_site_day(keyed_store: DataFrame) -> DataFrame:
    """Rows and distinct articles per site and publication date."""
    keyed = keyed_store.select(
        web.site_of(F.col("url")).alias("site"),
        F.to_date(dates.parse_published_at(F.col("date_time"))).alias("pub_date"),
        "title_key", "date_key")
    return _rows_and_articles(keyed, ["site", "pub_date"])


def save_lag_by_site(store: DataFrame, late_after_days: int = 7) -> DataFrame:
    """How long after publication each site's records were saved.

    Per site: stored rows, rows with a parsed publication time, the mean and
    largest lag in hours between publication and saving, and the rows saved
    ``late_after_days`` days or more after publication.  One partial
    aggregation; lags are computed per row.
    """
    published = dates.parse_published_at(F.col("date_time"))
    # Wall-clock difference of two zone-less times; no session time zone (and
    # so no daylight-saving shift) takes part.
    lag_hours = F.timestamp_diff("MICROSECOND", published, F.col("saved_at")) / F.lit(3.6e9)
    rows = store.select(web.site_of(F.col("url")).alias("site"), lag_hours.alias("lag"))
    return rows.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("lag").alias("n_dated"),
        F.avg("lag").alias("mean_lag_hours"),
        F.max("lag").alias("max_lag_hours"),
        F.count_if(F.col("lag") >= late_after_days * 24).alias("n_late"))


def refetched_urls(article_pages: DataFrame) -> DataFrame:
    """Article URLs fetched more than once: retries after failures and
    re-fetches of edited pages.

    Bodies are compared by their SHA-256 digest, so only 64-character
    digests are shuffled, never the HTML.
    """
    digest = F.when((F.col("http_status") == 200) & F.col("html").isNotNull(),
                    F.sha2(F.col("html"), 256))
    fetches = (article_pages.select("url", "page_id", "fetched_at", "http_status",
                                    digest.alias("body"))
               .dropDuplicates(["page_id"]))
    per_url = fetches.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_if(F.col("http_status") != 200).alias("n_failed"),
        F.count_distinct("body").alias("n_bodies"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"))
    return per_url.where(F.col("n_fetches") > 1)


def preview_rows(df: DataFrame, columns: list[str], n: int = 5, order_by: str = "article_id"
                 ) -> DataFrame:
    """The first ``n`` rows of a stage by id, for a quick look.

    A bounded top-n (``TakeOrderedAndProject``), repeatable because it is
    ordered.
    """
    return df.orderBy(order_by).select(*columns).limit(n)
