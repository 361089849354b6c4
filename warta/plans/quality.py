"""Quarantine steps: set bad rows aside as tables and pass the rest on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warta.operators import extract
from warta.operators.store_quality import failed_rules


def run_validation(spark: SparkSession, store: DataFrame, out_dir: str) -> DataFrame:
    """Write ``quarantine`` (failing records with their failed ``rules``) and
    ``clean`` (records failing no rule, unchanged); return one row per failure.

    Every rule looks at one record only, so both tables are plain filters.
    """
    out = out_dir.rstrip("/")
    checked = store.withColumn("rules", failed_rules())
    checked.where(F.size("rules") > 0).write.mode("overwrite").parquet(f"{out}/quarantine")
    (checked.where(F.size("rules") == 0).drop("rules")
     .write.mode("overwrite").parquet(f"{out}/clean"))
    return spark.read.parquet(f"{out}/quarantine").select(
        "article_id", F.explode("rules").alias("rule"))


def run_page_quarantine(spark: SparkSession, article_pages: DataFrame, index_pages: DataFrame,
                        out_dir: str) -> DataFrame:
    """Write the failed fetches of both page tables to ``quarantine`` and return them."""
    path = f"{out_dir.rstrip('/')}/quarantine"
    extract.quarantine_failed_pages(article_pages, index_pages).write.mode("overwrite").parquet(
        path)
    return spark.read.parquet(path)


def run_extraction(spark: SparkSession, article_pages: DataFrame, out_dir: str) -> DataFrame:
    """Write extracted records to ``records`` and failed fetches to ``quarantine``."""
    out = out_dir.rstrip("/")
    extract.quarantine_failed_pages(article_pages, article_pages.limit(0)).drop("kind") \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    extract.extract_articles(article_pages).write.mode("overwrite").parquet(f"{out}/records")
    return spark.read.parquet(f"{out}/records")
