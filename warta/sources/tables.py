"""Reading the crawler's tables with declared schemas.

A table folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Scans declare their schema, so Catalyst prunes columns and pushes filters into
the Parquet reader (``ReadSchema`` / ``PushedFilters`` in ``explain``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warta import schemas

TABLE_SCHEMAS = {
    "stored_articles": schemas.STORED_ARTICLES,
    "article_pages": schemas.FETCHED_PAGES,
    "index_pages": schemas.FETCHED_PAGES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               partitions: int | None = None) -> DataFrame:
    """Scan one table of a table folder with its declared schema.

    ``partitions`` deals the rows out anew after the scan.  That helps where one
    large row group would keep a single task busy, and costs a shuffle.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schemas.nullable(schema))
    table = reader.parquet(table_path(tables_dir, name))
    return table.repartition(partitions) if partitions else table


def stored_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_articles")


def article_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "article_pages")


def index_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "index_pages")
