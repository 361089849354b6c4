"""Jobs over the article store: cleaning, sentiment and store reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warta.functions import dates
from warta.jobs.oracle_sql import (FILTERED_CTE, date_key_sql, filter_text_sql,
                                   filtered_words_sql, parse_time_sql, remove_stop_sql,
                                   share_sql, site_sql, strip_sql, tokenize_sql)
from warta.operators import preprocess, reports, store_quality
from warta.sources.tables import stored_articles


def strip_special_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, reporter, editor and content keeping only ASCII letters, digits, whitespace."""
    return preprocess.strip_special_chars(stored_articles(spark, tables_dir))


STRIP_SPECIAL_CHARS_SQL = f"""
SELECT article_id, {strip_sql('title')} AS title, {strip_sql('reporter')} AS reporter,
       {strip_sql('editor')} AS editor, {strip_sql('content')} AS content
FROM stored_articles"""


def tokenize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned title and content, lower-cased and split at every whitespace."""
    return preprocess.tokenize_text(stored_articles(spark, tables_dir))


TOKENIZE_TEXT_SQL = f"""
SELECT article_id, {tokenize_sql(strip_sql('title'))} AS title_words,
       {tokenize_sql(strip_sql('content'))} AS content_words
FROM stored_articles"""


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and content tokens without English stop words."""
    return preprocess.remove_stop_words(stored_articles(spark, tables_dir))


REMOVE_STOP_WORDS_SQL = f"""
SELECT article_id, {remove_stop_sql(tokenize_sql(strip_sql('title')))} AS title_filtered,
       {remove_stop_sql(tokenize_sql(strip_sql('content')))} AS content_filtered
FROM stored_articles"""


def parse_published_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication time parsed from each stored record's date text."""
    return stored_articles(spark, tables_dir).select(
        "article_id", F.col("date_time").alias("date_raw"),
        dates.parse_published_at(F.col("date_time")).alias("published_at"))


PARSE_PUBLISHED_AT_SQL = f"""
SELECT article_id, date_time AS date_raw, {parse_time_sql('date_time')} AS published_at
FROM stored_articles"""


def to_publish_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar date from the first ten characters of the stored date text."""
    return stored_articles(spark, tables_dir).select(
        "article_id", dates.to_publish_date(F.col("date_time")).alias("pub_date"))


TO_PUBLISH_DATE_SQL = r"""
SELECT article_id,
       CASE WHEN regexp_full_match(substr(date_time, 1, 10), '\d{4}-\d{2}-\d{2}')
            THEN try_strptime(substr(date_time, 1, 10), '%Y-%m-%d')::DATE END AS pub_date
FROM stored_articles"""


def concat_title_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each article's filtered text: preprocessed title and content joined."""
    return preprocess.documents(stored_articles(spark, tables_dir))


CONCAT_TITLE_CONTENT_SQL = f"""
SELECT article_id,
       {filtered_words_sql(filter_text_sql('title'), filter_text_sql('content'))} AS filtered_words
FROM stored_articles"""


def lexicon_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive, negative or neutral label of every stored article."""
    return preprocess.label_sentiment(stored_articles(spark, tables_dir))


LEXICON_SENTIMENT_SQL = f"""
WITH {FILTERED_CTE}
SELECT article_id, sentiment FROM labelled"""


def sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored articles per sentiment label, largest first."""
    return reports.sentiment_counts(preprocess.label_sentiment(stored_articles(spark, tables_dir)))


SENTIMENT_COUNTS_SQL = f"""
WITH {FILTERED_CTE}
SELECT sentiment, count(*)::BIGINT AS n FROM labelled GROUP BY sentiment
ORDER BY n DESC, sentiment"""


def sentiment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pie-chart data: count and percentage (one decimal, ties to even) per label."""
    return reports.sentiment_share(sentiment_counts(spark, tables_dir))


SENTIMENT_SHARE_SQL = f"""
WITH {FILTERED_CTE}, counts AS (
  SELECT sentiment, count(*)::BIGINT AS n FROM labelled GROUP BY sentiment
)
SELECT sentiment, n, ({share_sql('n', 'sum(n) OVER ()')})::DOUBLE AS pct FROM counts
ORDER BY n DESC, sentiment"""


def sentiment_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sentiment trend: articles per publication day and label."""
    store = stored_articles(spark, tables_dir)
    return reports.sentiment_by_day(
        preprocess.label_sentiment(store, keep=("article_id", "date_time")))


SENTIMENT_BY_DAY_SQL = f"""
WITH {FILTERED_CTE}
SELECT ({parse_time_sql('date_time')})::DATE AS day, sentiment, count(*)::BIGINT AS n
FROM labelled GROUP BY ALL"""


def sentiment_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment counts and shares per news site."""
    store = stored_articles(spark, tables_dir)
    return reports.sentiment_by_site(preprocess.label_sentiment(store, keep=("article_id", "url")))


SENTIMENT_BY_SITE_SQL = f"""
WITH {FILTERED_CTE}, counts AS (
  SELECT {site_sql('url')} AS site, sentiment, count(*)::BIGINT AS n FROM labelled GROUP BY ALL
)
SELECT site, sentiment, n, ({share_sql('n', 'sum(n) OVER (PARTITION BY site)')})::DOUBLE AS pct
FROM counts"""


_KEYED_CTE = f"""keyed AS (
  SELECT *, coalesce(title, '') AS title_key, {date_key_sql('date_time')} AS date_key
  FROM stored_articles
)"""


def reporter_article_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows and distinct article keys per reporter byline."""
    return reports.reporter_article_counts(
        store_quality.with_article_key(stored_articles(spark, tables_dir)))


REPORTER_ARTICLE_COUNTS_SQL = f"""
WITH {_KEYED_CTE}
SELECT reporter, count(*)::BIGINT AS n_rows,
       count(DISTINCT (title_key, date_key))::BIGINT AS n_articles
FROM keyed GROUP BY reporter"""


def articles_per_site_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishing volume: stored rows and distinct articles per site and day."""
    return reports.articles_per_site_day(
        store_quality.with_article_key(stored_articles(spark, tables_dir)))


ARTICLES_PER_SITE_DAY_SQL = f"""
WITH {_KEYED_CTE}
SELECT {site_sql('url')} AS site, ({parse_time_sql('date_time')})::DATE AS pub_date,
       count(*)::BIGINT AS n_rows, count(DISTINCT (title_key, date_key))::BIGINT AS n_articles
FROM keyed GROUP BY ALL"""


def duplicate_store_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article keys stored more than once: the trace of failed de-duplication."""
    return store_quality.duplicate_store_keys(stored_articles(spark, tables_dir))


DUPLICATE_STORE_KEYS_SQL = f"""
WITH {_KEYED_CTE}
SELECT title_key AS title, date_key, count(*)::BIGINT AS n,
       arg_min(article_id, (saved_at, article_id)) AS first_id,
       (count(DISTINCT content) + max(CASE WHEN content IS NULL THEN 1 ELSE 0 END))::BIGINT
         AS n_contents
FROM keyed GROUP BY title_key, date_key HAVING count(*) >= 2"""


def empty_field_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and field: NULL values, blank values and rows."""
    return store_quality.empty_field_counts(stored_articles(spark, tables_dir))


EMPTY_FIELD_COUNTS_SQL = " UNION ALL ".join(
    rf"""SELECT {site_sql('url')} AS site, '{f}' AS field,
       count(*) FILTER (WHERE {f} IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE regexp_full_match({f}, '[ \t\n\v\f\r]*'))::BIGINT AS n_blank,
       count(*)::BIGINT AS n_rows
FROM stored_articles GROUP BY 1"""
    for f in store_quality.CHECKED_FIELDS)


def validate_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (record, rule) failure of the store's data-quality rules; failing
    records are written to a quarantine table and clean ones passed on."""
    from warta.plans.quality import run_validation
    from warta.session import work_dir
    return run_validation(spark, stored_articles(spark, tables_dir), work_dir(spark, "validation"))


VALIDATE_ARTICLES_SQL = rf"""
WITH checks AS (
  SELECT article_id, 'empty_title' AS rule FROM stored_articles
    WHERE title IS NULL OR regexp_full_match(title, '[ \t\n\v\f\r]*')
  UNION ALL SELECT article_id, 'empty_content' FROM stored_articles
    WHERE content IS NULL OR regexp_full_match(content, '[ \t\n\v\f\r]*')
  UNION ALL SELECT article_id, 'no_reporter' FROM stored_articles
    WHERE reporter IS NULL OR regexp_full_match(reporter, '[ \t\n\v\f\r]*')
  UNION ALL SELECT article_id, 'bad_date' FROM stored_articles
    WHERE {parse_time_sql('date_time')} IS NULL
  UNION ALL SELECT article_id, 'bad_url' FROM stored_articles
    WHERE url IS NULL OR NOT regexp_matches(url, '^https://[^/]+/read/')
)
SELECT article_id, rule FROM checks"""


def compact_article_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store with one record per article key, the earliest saved copy."""
    from warta.plans.store_maintenance import compact_store
    from warta.session import work_dir
    from warta.sources.store import ArticleStore
    from warta.sources.tables import table_path
    root = work_dir(spark, "compaction")
    store = ArticleStore(spark, f"{root}/store", base=table_path(tables_dir, "stored_articles"))
    return compact_store(store, f"{root}/report")


COMPACT_ARTICLE_STORE_SQL = f"""
WITH {_KEYED_CTE}, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY title_key, date_key
                               ORDER BY saved_at, article_id) AS rn
  FROM keyed
)
SELECT article_id, url, title, reporter, editor, date_time, content, saved_at
FROM ranked WHERE rn = 1"""


def refresh_stored_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after taking over pages that were edited once their article was saved."""
    from warta.plans.store_maintenance import refresh_store
    from warta.session import work_dir
    from warta.sources.store import ArticleStore
    from warta.sources.tables import article_pages, table_path
    store = ArticleStore(spark, work_dir(spark, "refresh"), base=table_path(tables_dir, "stored_articles"))
    return refresh_store(store, article_pages(spark, tables_dir))


def load_store_or_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article store with its declared schema; empty if it does not exist."""
    from warta.sources.store import load_store_or_empty as load
    from warta.sources.tables import table_path
    return load(spark, table_path(tables_dir, "stored_articles"))


LOAD_STORE_OR_EMPTY_SQL = "SELECT * FROM stored_articles"


def top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 terms found in the most stored articles after preprocessing."""
    from warta.operators.features import top_terms as top
    return top(stored_articles(spark, tables_dir), 50)


TOP_TERMS_SQL = f"""
WITH {FILTERED_CTE}, toks AS (
  SELECT article_id, unnest({tokenize_sql('filtered_words')}) AS term FROM filtered
), per_doc AS (
  SELECT article_id, term, count(*) AS c FROM toks WHERE term <> '' GROUP BY ALL
), terms AS (
  SELECT term, count(*)::BIGINT AS doc_freq, sum(c)::BIGINT AS tf FROM per_doc GROUP BY term
)
SELECT (row_number() OVER (ORDER BY doc_freq DESC, tf DESC, term))::INT AS rank,
       term, doc_freq, tf
FROM terms ORDER BY rank LIMIT 50"""


def save_lag_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: how long after publication records were saved, and how many a week late."""
    return reports.save_lag_by_site(stored_articles(spark, tables_dir))


SAVE_LAG_BY_SITE_SQL = f"""
WITH lags AS (
  SELECT {site_sql('url')} AS site,
         (epoch_us(saved_at) - epoch_us({parse_time_sql('date_time')})) / 3.6e9 AS lag
  FROM stored_articles
)
SELECT site, count(*)::BIGINT AS n_rows, count(lag)::BIGINT AS n_dated,
       avg(lag) AS mean_lag_hours, max(lag) AS max_lag_hours,
       count(*) FILTER (WHERE lag >= 168)::BIGINT AS n_late
FROM lags GROUP BY site"""
