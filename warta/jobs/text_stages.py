"""Jobs of the preprocessing stage and the CSV exchange format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warta import schemas
from warta.jobs.oracle_sql import filter_text_sql, strip_sql
from warta.plans.preprocess import run_preprocess
from warta.session import work_dir
from warta.sources.csv_io import read_csv, read_csv_with_quarantine, write_csv
from warta.sources.tables import stored_articles


def preprocess_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage two over the store: filtered text, cleaned bylines, publication date."""
    return run_preprocess(spark, stored_articles(spark, tables_dir), work_dir(spark, "preprocess"))


PREPROCESS_ARTICLES_SQL = rf"""
SELECT article_id, {filter_text_sql('title')} AS title_filtered,
       {strip_sql('reporter')} AS reporter, {strip_sql('editor')} AS editor,
       CASE WHEN regexp_full_match(substr(date_time, 1, 10), '\d{{4}}-\d{{2}}-\d{{2}}')
            THEN try_strptime(substr(date_time, 1, 10), '%Y-%m-%d')::DATE END AS pub_date,
       {filter_text_sql('content')} AS content_filtered
FROM stored_articles"""


def export_articles(spark: SparkSession, store: DataFrame, path: str) -> DataFrame:
    """Overwrite a headed CSV directory with the store; return it read back."""
    write_csv(store, path)
    return read_csv(spark, path, schemas.nullable(schemas.STORED_ARTICLES))


def export_articles_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store written as headed CSV and read back intact."""
    return export_articles(spark, stored_articles(spark, tables_dir), work_dir(spark, "csv"))


# A CSV field holds no difference between '' and NULL; both read back as NULL.
EXPORT_ARTICLES_CSV_SQL = """
SELECT article_id, nullif(url, '') AS url, nullif(title, '') AS title,
       nullif(reporter, '') AS reporter, nullif(editor, '') AS editor,
       nullif(date_time, '') AS date_time, nullif(content, '') AS content, saved_at
FROM stored_articles"""


def import_articles(spark: SparkSession, path: str, quarantine_path: str) -> DataFrame:
    """Read a headed raw-article CSV export with the declared schema.

    Rows with the wrong number of fields are written to ``quarantine_path``
    with their raw text instead of failing the job or shifting columns.
    """
    good, rejected = read_csv_with_quarantine(spark, path, schemas.ARTICLES_CSV)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    return good
