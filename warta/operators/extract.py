"""Article records from fetched article pages.

Pages are filtered to successful fetches, parsed once each
(:mod:`warta.operators.html`), and reduced with array expressions.  Repeated
deliveries of a page (same ``page_id``) are removed *after* parsing, on the
much smaller extracted rows, so the HTML itself is not shuffled here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warta.functions import dates, text
from warta.operators.html import DEFAULT_PROFILE, SiteProfile, parse_article_pages


def fetched_ok(pages: DataFrame) -> DataFrame:
    """Fetches that can yield an article: HTTP 200 with a body."""
    return pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())


def parsed_articles(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                    keep=("page_id", "url", "fetched_at")) -> DataFrame:
    """Successful article fetches with their parsed fields (one parse per row)."""
    return parse_article_pages(fetched_ok(pages).select(*keep, "html"), profile)


def is_boilerplate(p: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """A paragraph under an excluded block, or containing an excluded phrase."""
    cond = F.lit(False)
    if profile.excluded_classes:
        cond = cond | F.arrays_overlap(
            p["ancestor_classes"], F.array(*[F.lit(c) for c in profile.excluded_classes]))
    for phrase in profile.excluded_phrases:
        cond = cond | p["raw_text"].contains(phrase)
    return cond


def kept_paragraphs(paragraphs: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    return F.filter(paragraphs, lambda p: ~is_boilerplate(p, profile))


def assembled_content(paragraphs: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Kept paragraph texts in order, joined with one space ('' when none)."""
    return F.array_join(F.transform(kept_paragraphs(paragraphs, profile), lambda p: p["text"]),
                        " ")


def article_records(parsed: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                    keep=("page_id", "url")) -> DataFrame:
    """The crawler's record per parsed page: strings are never NULL."""
    return parsed.select(
        *keep, "title", "reporter", "editor", "date_raw",
        dates.parse_published_at(F.col("date_raw")).alias("published_at"),
        assembled_content(F.col("paragraphs"), profile).alias("content"))


def extract_articles(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                     keep=("page_id", "url")) -> DataFrame:
    """One record per distinct successfully fetched page."""
    parsed = parsed_articles(pages, profile, keep=tuple(dict.fromkeys(keep + ("page_id",))))
    return article_records(parsed, profile, keep).dropDuplicates(["page_id"])


def paragraphs(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every paragraph of each page's first content block, in order."""
    parsed = parsed_articles(pages, profile, keep=("page_id",))
    per_page = parsed.select("page_id", "paragraphs").dropDuplicates(["page_id"])
    return per_page.select("page_id", F.inline("paragraphs"))


def drop_boilerplate(paragraph_rows: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
                     ) -> DataFrame:
    """Paragraph rows without "read also", advert and editor's-pick paragraphs."""
    row = F.struct("ancestor_classes", "raw_text")
    return paragraph_rows.where(~is_boilerplate(row, profile))


def quarantine_failed_pages(article_pages: DataFrame, index_pages: DataFrame) -> DataFrame:
    """Fetches that cannot yield a page: non-200 status, or no body.

    ``reason`` is ``http_<status>`` for a failed status, else ``empty_body``.
    Only narrow columns are shuffled for de-duplication; the HTML is reduced
    to a flag first.
    """
    def failed(pages, kind):
        blank = F.col("html").isNull() | text.is_blank(F.col("html"))
        return (pages.where((F.col("http_status") != 200) | blank)
                .select(F.lit(kind).alias("kind"), "page_id", "url", "http_status",
                        F.when(F.col("http_status") != 200,
                               F.concat(F.lit("http_"), F.col("http_status").cast("string")))
                        .otherwise(F.lit("empty_body")).alias("reason")))
    return (failed(article_pages, "article").unionByName(failed(index_pages, "index"))
            .dropDuplicates(["kind", "page_id"]))
