"""Streaming ingest: append each unseen article as its page arrives.

Every micro-batch (``foreachBatch``) extracts records from its pages and
keeps those whose article key is neither among the store's settled rows nor
logged by an earlier batch with an earlier ``(fetched_at, page_id)``.  Kept
records go to the batch's own partition of the store's stream log, written
idempotently.  Readers of the store see the earliest logged record per key,
so the result is the same for any split of the stream into batches, for
restarts, and for replayed batches.

Lookups read only the key columns of the store and of the log, and semi-join
them with the batch's keys, whose number the trigger limit bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from warta.functions import dates
from warta.operators import extract
from warta.operators.crawl import with_record_key
from warta.operators.html import DEFAULT_PROFILE, SiteProfile
from warta.operators.store_quality import KEY_COLUMNS, store_keys_among
from warta.sources.store import ArticleStore
from warta.streaming.batches import write_batch

RECORD_COLUMNS = ["page_id", "url", "title", "reporter", "editor", "date_raw", "published_at",
                  "content"]


class StreamIngest:
    """A page stream feeding ``store``; failed fetches go to ``quarantine_path``."""

    def __init__(self, store: ArticleStore, quarantine_path: str,
                 profile: SiteProfile = DEFAULT_PROFILE):
        self.store = store
        self.quarantine_path = quarantine_path
        self.profile = profile

    def process_batch(self, pages: DataFrame, batch_id: int) -> None:
        failed = extract.quarantine_failed_pages(pages, pages.limit(0)).drop("kind")
        write_batch(failed, self.quarantine_path, batch_id)

        records = extract.extract_articles(pages, self.profile,
                                           keep=("page_id", "url", "fetched_at"))
        keyed = with_record_key(records).checkpoint()
        batch_keys = keyed.select(*KEY_COLUMNS).distinct()
        fresh = keyed.join(store_keys_among(self.store.settled(), batch_keys), KEY_COLUMNS,
                           "left_anti")
        order = F.struct("fetched_at", "page_id")
        best = (fresh.groupBy(*KEY_COLUMNS)
                .agg(F.min(F.struct("fetched_at", "page_id", *RECORD_COLUMNS[1:])).alias("r"))
                .select(*KEY_COLUMNS, "r.*"))
        held = (self.store.stream_log().where(F.col("batch_id") < batch_id)
                .join(batch_keys, KEY_COLUMNS, "left_semi")
                .groupBy(*KEY_COLUMNS).agg(F.min(order).alias("held")))
        best = (best.join(held, KEY_COLUMNS, "left")
                .where(F.col("held").isNull() | (order < F.col("held"))).drop("held"))
        write_batch(best.select(
            (F.lit(self.store.max_article_id() + 1) + F.monotonically_increasing_id())
            .alias("article_id"), "*",
            dates.stored_date_time(F.col("published_at"), F.col("date_raw")).alias("date_time"),
            F.localtimestamp().alias("saved_at")), self.store.stream_path, batch_id)

    def start(self, pages_stream: DataFrame, checkpoint: str, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        writer = (pages_stream.writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(self.process_batch))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def appended(self) -> DataFrame:
        """The records the stream has added to the store, one per article key."""
        return self.store.streamed().select(*RECORD_COLUMNS)
