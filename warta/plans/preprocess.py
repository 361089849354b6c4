"""Stage two: the preprocessed article table, as Parquet and as headed CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warta.functions import text
from warta.operators.preprocess import preprocess_articles
from warta.sources.csv_io import write_csv


def run_preprocess(spark: SparkSession, store: DataFrame, out_dir: str,
                   stop_words=text.ENGLISH_STOP_WORDS) -> DataFrame:
    """Overwrite ``<out_dir>/preprocessed`` (Parquet) and ``<out_dir>/preprocessed_csv``.

    One projection over the store, no shuffle.  Returns the table read back
    from Parquet.
    """
    out = out_dir.rstrip("/")
    preprocess_articles(store, stop_words).write.mode("overwrite").parquet(f"{out}/preprocessed")
    table = spark.read.parquet(f"{out}/preprocessed")
    write_csv(table, f"{out}/preprocessed_csv")
    return table
