"""Declared schemas of the tables the jobs read and write.

Every scan declares its schema instead of inferring it, so a job never pays
for an inference pass and never sees a column change type between runs.
"""

from pyspark.sql import types as T

STORED_ARTICLES = T.StructType([
    T.StructField("article_id", T.LongType(), False),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("reporter", T.StringType()),
    T.StructField("editor", T.StringType()),
    T.StructField("date_time", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("saved_at", T.TimestampNTZType(), False),
])

FETCHED_PAGES = T.StructType([
    T.StructField("page_id", T.LongType(), False),
    T.StructField("url", T.StringType(), False),
    T.StructField("fetched_at", T.TimestampNTZType(), False),
    T.StructField("http_status", T.IntegerType(), False),
    T.StructField("html", T.StringType()),
])

# Articles that page streams added to the store, with the fetch that each came from.
STREAMED_ARTICLES = T.StructType([
    *STORED_ARTICLES,
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("date_raw", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("title_key", T.StringType()),
    T.StructField("date_key", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

# Raw articles as the crawler exports them to CSV, plus the record id and URL.
ARTICLES_CSV = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("reporter", T.StringType()),
    T.StructField("editor", T.StringType()),
    T.StructField("date_time", T.StringType()),
    T.StructField("content", T.StringType()),
])

EXTRACTED_ARTICLE_FIELDS = ["title", "reporter", "editor", "date_raw", "published_at", "content"]


def nullable(schema: T.StructType) -> T.StructType:
    """The same schema with every field nullable, as file sources report it."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
