"""The page stream: fetched pages arriving as Parquet files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warta import schemas
from warta.sources import fs


def read_page_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                     ) -> DataFrame:
    """Stream fetched pages from a folder of Parquet files (or one file).

    The schema is declared.  ``max_files_per_trigger`` bounds each
    micro-batch, which also bounds what a batch may broadcast.
    """
    reader = spark.readStream.schema(schemas.nullable(schemas.FETCHED_PAGES))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_file(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def fetched_ok(pages: DataFrame) -> DataFrame:
    return pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())
