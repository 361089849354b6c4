import pytest

from tests.oracle import assert_matches
from warta.jobs import articles

CASES = [
    ("strip_special_chars", articles.strip_special_chars, articles.STRIP_SPECIAL_CHARS_SQL),
    ("tokenize_text", articles.tokenize_text, articles.TOKENIZE_TEXT_SQL),
    ("remove_stop_words", articles.remove_stop_words, articles.REMOVE_STOP_WORDS_SQL),
    ("parse_published_at", articles.parse_published_at, articles.PARSE_PUBLISHED_AT_SQL),
    ("to_publish_date", articles.to_publish_date, articles.TO_PUBLISH_DATE_SQL),
    ("concat_title_content", articles.concat_title_content, articles.CONCAT_TITLE_CONTENT_SQL),
    ("lexicon_sentiment", articles.lexicon_sentiment, articles.LEXICON_SENTIMENT_SQL),
    ("sentiment_counts", articles.sentiment_counts, articles.SENTIMENT_COUNTS_SQL),
    ("sentiment_share", articles.sentiment_share, articles.SENTIMENT_SHARE_SQL),
    ("sentiment_by_day", articles.sentiment_by_day, articles.SENTIMENT_BY_DAY_SQL),
    ("sentiment_by_site", articles.sentiment_by_site, articles.SENTIMENT_BY_SITE_SQL),
    ("reporter_article_counts", articles.reporter_article_counts,
     articles.REPORTER_ARTICLE_COUNTS_SQL),
    ("articles_per_site_day", articles.articles_per_site_day, articles.ARTICLES_PER_SITE_DAY_SQL),
    ("duplicate_store_keys", articles.duplicate_store_keys, articles.DUPLICATE_STORE_KEYS_SQL),
    ("empty_field_counts", articles.empty_field_counts, articles.EMPTY_FIELD_COUNTS_SQL),
    ("validate_articles", articles.validate_articles, articles.VALIDATE_ARTICLES_SQL),
    ("compact_article_store", articles.compact_article_store, articles.COMPACT_ARTICLE_STORE_SQL),
    ("load_store_or_empty", articles.load_store_or_empty, articles.LOAD_STORE_OR_EMPTY_SQL),
    ("top_terms", articles.top_terms, articles.TOP_TERMS_SQL),
    ("save_lag_by_site", articles.save_lag_by_site, articles.SAVE_LAG_BY_SITE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, name, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_matches(job(spark, tables_dir), tables_dir, sql)
