"""Idempotent per-batch output for ``foreachBatch`` sinks.

Each micro-batch writes into its own partition ``batch_id=<n>`` with dynamic
partition overwrite.  A batch that is replayed after a failure rewrites the
same partition with the same rows, so output is exactly once even though the
sink runs at least once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warta.sources import fs


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """All written batches, or None.

    A batch without rows leaves a folder without partitions.
    """
    if not any(name.startswith("batch_id=") for name in fs.list_dirs(spark, path)):
        return None
    return spark.read.parquet(path)


def latest_per_group(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The newest emitted row per group from update-mode batches."""
    latest = F.max(F.struct("batch_id", *[c for c in updates.columns
                                          if c not in keys and c != "batch_id"])).alias("r")
    out = updates.groupBy(*keys).agg(latest)
    return out.select(*keys, *[F.col(f"r.{c}").alias(c) for c in updates.columns
                               if c not in keys and c != "batch_id"])

