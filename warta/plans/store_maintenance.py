"""Store maintenance: compaction to one record per article key, and refreshing edited articles."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warta.functions import dates
from warta.operators.extract import extract_articles, fetched_ok
from warta.operators.store_quality import STORE_COLUMNS, compact_article_store
from warta.sources.store import ArticleStore


def compact_store(store: ArticleStore, report_path: str) -> DataFrame:
    """Replace the store's content by one record per article key and return it.

    Readers see the old content until the new one is committed.  Writes a
    one-row report ``(rows_before, rows_after, rows_removed)``.
    """
    before = store.read()
    n_before = before.count()
    store.replace(compact_article_store(before))
    after = store.read()
    n_after = after.count()
    report = before.sparkSession.createDataFrame(
        [(n_before, n_after, n_before - n_after)],
        "rows_before long, rows_after long, rows_removed long")
    report.write.mode("overwrite").parquet(report_path)
    return after


def refresh_store(store: ArticleStore, article_pages: DataFrame) -> DataFrame:
    """Replace stored articles by what their pages say now, and return all rows with ``changed``.

    A page counts if it is the latest successful fetch of exactly the article's URL and was
    fetched after the article was saved.  Parts that the page lacks keep their stored value,
    and ids, URLs and ``saved_at`` stay, so a second refresh changes nothing.  Only pages that
    update an article are parsed.
    """
    rows = store.read()
    latest = (fetched_ok(article_pages).groupBy("url")
              .agg(F.max(F.struct("fetched_at", "page_id")).alias("page")).select("url", "page.*"))
    saved = (rows.where(F.col("url").isNotNull()).groupBy("url").agg(F.min("saved_at").alias("first_saved")))
    newer = (latest.join(saved, "url").where(F.col("fetched_at") > F.col("first_saved"))
             .select("page_id", F.col("url").alias("page_url"), "fetched_at").checkpoint())
    pages = extract_articles(article_pages.join(newer.select("page_id"), "page_id", "left_semi"),
                             keep=("page_id",))
    part = {name: F.nullif(F.col(name), F.lit("")) for name in ("title", "reporter", "editor", "content")}
    part["date_time"] = dates.format_key_time(F.col("published_at"))
    edits = newer.join(pages, "page_id").select(
        "page_url", "fetched_at", *(value.alias(f"new_{name}") for name, value in part.items()))
    joined = rows.join(edits, (F.col("url") == F.col("page_url"))
                       & (F.col("fetched_at") > F.col("saved_at")), "left")
    differs = [F.col(f"new_{name}").isNotNull() & ~F.col(f"new_{name}").eqNullSafe(F.col(name))
               for name in part]
    refreshed = joined.select(
        *(F.coalesce(f"new_{c}", c).alias(c) if c in part else F.col(c) for c in STORE_COLUMNS),
        reduce(or_, differs).alias("changed")).checkpoint()
    store.replace(refreshed.select(*STORE_COLUMNS))
    return refreshed
