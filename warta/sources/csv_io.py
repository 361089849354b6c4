"""Headed CSV import and export in the crawler's dialect.

Comma separated, double-quote quoting with embedded quotes doubled, newlines
allowed inside quoted fields, one header line per file.  Spark's defaults
differ (backslash escapes, single-line records, trimmed edges), so every
option that matters is spelled out here, for both directions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warta.session import ensure_checkpoint_dir

NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": NTZ_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}

CORRUPT_COLUMN = "_corrupt_record"


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a headed CSV directory (one header per part file)."""
    (df.write.mode(mode).options(**CSV_OPTIONS)
     .option("quoteAll", "false").csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed, possibly multi-line CSV directory with a declared schema.

    Types are never inferred.  Multi-line records make a file unsplittable, so
    parallelism comes from the number of files.
    """
    return (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
            .option("mode", "FAILFAST").schema(schema).csv(path))


def read_csv_with_quarantine(spark: SparkSession, path: str, schema: T.StructType
                             ) -> tuple[DataFrame, DataFrame]:
    """Read like :func:`read_csv`, but set malformed rows aside.

    A row whose field count does not match the schema (or whose values do
    not convert) lands in the second table with its raw text instead of
    failing the job.  Returns ``(good rows, rejected rows)``.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    raw = (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
           .schema(with_corrupt).csv(path))
    # The corrupt-record column may only be filtered on after materialization.
    ensure_checkpoint_dir(spark)
    raw = raw.checkpoint()
    good = raw.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)
    rejected = raw.where(F.col(CORRUPT_COLUMN).isNotNull()).select(
        F.col(CORRUPT_COLUMN).alias("raw_record"))
    return good, rejected
