"""Running counts over the page stream (update mode, exactly-once output).

Pages are parsed and labelled first.  Repeated deliveries are then removed
with streaming ``dropDuplicates`` on ``page_id``, so only ids and labels are
shuffled, never HTML; its state lives in the checkpoint, so a restart neither
loses nor double-counts pages.  No watermark is used: pages arrive days
after publication and must never be dropped as late.  Each micro-batch's
updated groups are written to the batch's own partition; the current result
is the newest row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from warta.functions import sentiment, web
from warta.operators import extract, preprocess
from warta.operators.html import DEFAULT_PROFILE, SiteProfile
from warta.streaming.batches import latest_per_group, read_batches, write_batch
from warta.streaming.pages import fetched_ok


def _records(pages: DataFrame, profile: SiteProfile) -> DataFrame:
    parsed = extract.parse_article_pages(fetched_ok(pages).select("page_id", "url", "html"),
                                         profile)
    return extract.article_records(parsed, profile, keep=("page_id", "url"))


def sentiment_updates(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                      positive=sentiment.POSITIVE_WORDS, negative=sentiment.NEGATIVE_WORDS
                      ) -> DataFrame:
    """Streaming count of distinct pages per sentiment label of their article."""
    docs = preprocess.documents(_records(pages, profile), keep=("page_id",))
    labelled = docs.select(
        "page_id", sentiment.lexicon_sentiment(F.col("filtered_words"), positive, negative)
        .alias("sentiment")).dropDuplicates(["page_id"])
    return labelled.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"))


def daily_updates(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Streaming count of distinct pages per (site, publication day, url)."""
    records = _records(pages, profile)
    return (records.select("page_id", web.site_of(F.col("url")).alias("site"),
                           F.to_date("published_at").alias("day"), "url")
            .dropDuplicates(["page_id"])
            .groupBy("site", "day", "url").agg(F.count(F.lit(1)).alias("n_pages")))


def run_updates(updates: DataFrame, out_path: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Start an update-mode query writing each batch's updated groups."""
    writer = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: write_batch(df, out_path, batch_id)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_sentiment_counts(spark: SparkSession, out_path: str) -> DataFrame:
    updates = read_batches(spark, out_path)
    if updates is None:
        return spark.createDataFrame([], "sentiment string, n long")
    return latest_per_group(updates, ["sentiment"]).select("sentiment", "n")


def current_daily_counts(spark: SparkSession, out_path: str) -> DataFrame:
    updates = read_batches(spark, out_path)
    if updates is None:
        return spark.createDataFrame([], "site string, day date, n_pages long, n_urls long")
    per_url = latest_per_group(updates, ["site", "day", "url"])
    return per_url.groupBy("site", "day").agg(
        F.sum("n_pages").cast("long").alias("n_pages"), F.count(F.lit(1)).alias("n_urls"))

