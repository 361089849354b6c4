"""Article keys, de-duplication and data-quality checks of the article store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warta.functions import dates, text, web

STORE_COLUMNS = ["article_id", "url", "title", "reporter", "editor", "date_time", "content",
                 "saved_at"]
KEY_COLUMNS = ["title_key", "date_key"]
CHECKED_FIELDS = ["title", "reporter", "editor", "date_time", "content"]


def with_article_key(store: DataFrame) -> DataFrame:
    """Add the article key: exact title (NULL as '') and the normalized date."""
    return (store.withColumn("title_key", dates.title_key(F.col("title")))
            .withColumn("date_key", dates.stored_date_key(F.col("date_time"))))


def store_keys(store: DataFrame) -> DataFrame:
    """Distinct article keys held by the store (the right side of anti joins)."""
    return with_article_key(store.select("title", "date_time")).select(*KEY_COLUMNS).distinct()


def store_keys_among(store: DataFrame, keys: DataFrame) -> DataFrame:
    """Distinct store keys that also occur in ``keys`` (a run's or batch's keys)."""
    wanted = keys.select(*KEY_COLUMNS).distinct()
    held = with_article_key(store.select("title", "date_time")).select(*KEY_COLUMNS)
    return held.join(wanted, KEY_COLUMNS, "left_semi").distinct()


def compact_article_store(store: DataFrame) -> DataFrame:
    """One record per article key: the earliest saved copy, unchanged.

    ``min(struct(saved_at, article_id, ...))`` picks the copy inside a
    partial aggregation, so a key repeated in a third of all rows is reduced
    within each task instead of being sorted in one.
    """
    keyed = with_article_key(store)
    first = F.min(F.struct("saved_at", "article_id", *[c for c in STORE_COLUMNS
                                                     if c not in ("saved_at", "article_id")]))
    return (keyed.groupBy(*KEY_COLUMNS).agg(first.alias("r"))
            .select(*[F.col(f"r.{c}").alias(c) for c in STORE_COLUMNS]))


def duplicate_store_keys(store: DataFrame) -> DataFrame:
    """Keys stored more than once, with their copy count, first id and number
    of distinct contents (NULL counting as one value).

    Contents are compared by their SHA-256 digest, so no text is shuffled."""
    keyed = with_article_key(store.select("article_id", "title", "date_time", "saved_at",
                                          F.sha2("content", 256).alias("content")))
    per_content = (keyed.groupBy(*KEY_COLUMNS, "content")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.min(F.struct("saved_at", "article_id")).alias("first")))
    return (per_content.groupBy(*KEY_COLUMNS)
            .agg(F.sum("n").cast("long").alias("n"),
                 F.min("first").alias("first"),
                 F.count(F.lit(1)).alias("n_contents"))
            .where(F.col("n") >= 2)
            .select(F.col("title_key").alias("title"), "date_key", "n",
                    F.col("first.article_id").alias("first_id"), "n_contents"))


def empty_field_counts(store: DataFrame) -> DataFrame:
    """Per site and field: NULL values, blank values and the site's rows."""
    aggs = []
    for c in CHECKED_FIELDS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        aggs.append(F.count_if(text.is_blank(F.col(c))).alias(f"{c}__blank"))
    per_site = store.groupBy(web.site_of(F.col("url")).alias("site")).agg(
        F.count(F.lit(1)).alias("n_rows"), *aggs)
    stacked = ", ".join(f"'{c}', `{c}__null`, `{c}__blank`" for c in CHECKED_FIELDS)
    return per_site.selectExpr(
        "site", f"stack({len(CHECKED_FIELDS)}, {stacked}) as (field, n_null, n_blank)",
        "n_rows")


VALID_URL_PATTERN = r"^https://[^/]+/read/"


def failed_rules() -> Column:
    """The names of the rules that a stored record fails, as an array."""
    def blank(c):
        return F.col(c).isNull() | text.is_blank(F.col(c))

    rules = [
        ("empty_title", blank("title")),
        ("empty_content", blank("content")),
        ("no_reporter", blank("reporter")),
        ("bad_date", dates.parse_published_at(F.col("date_time")).isNull()),
        ("bad_url", F.col("url").isNull() | ~F.col("url").rlike(VALID_URL_PATTERN)),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
