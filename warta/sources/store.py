"""The article store: a Parquet dataset that crawl runs append to.

* Reading declares the schema; a store that does not exist yet, or holds
  only empty files, reads as an empty table of that schema.
* Appending assigns fresh, unique ``article_id`` values above the store's
  current maximum and stamps ``saved_at``; Spark's job commit makes each
  append all-or-nothing.
* Streams log their articles batch by batch.  Readers see the earliest fetch
  of each article key in that log, whatever order the fetches arrived in.
* Replacing (compaction) writes a complete new version next to the old
  ones; readers take the newest version that finished committing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from warta import schemas
from warta.operators.store_quality import KEY_COLUMNS, STORE_COLUMNS
from warta.sources import fs


def _is_missing_path(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


def _all_files_empty(spark: SparkSession, path: str) -> bool:
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .load(path).select("length"))
    return listing.where(F.col("length") > 0).limit(1).count() == 0


def load_store_or_empty(spark: SparkSession, path: str, fmt: str = "parquet",
                        schema: StructType = schemas.STORED_ARTICLES) -> DataFrame:
    """Open the store; missing, zero-byte or header-only stores read as empty.

    Any other read error fails the job.
    """
    schema = schemas.nullable(schema)
    try:
        if fmt == "csv":
            from warta.sources.csv_io import read_csv
            df = read_csv(spark, path, schema)
        else:
            df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the path now, so a missing store is caught here
        return df
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise
    except Exception:
        if fmt != "csv" and _all_files_empty(spark, path):
            return spark.createDataFrame([], schema)
        raise


class ArticleStore:
    """A store made of an optional read-only base dataset and a writable root.

    The base is the store as earlier runs left it; the root receives this
    deployment's appends and stream logs.  Readers see their union.

    ``replace`` writes a complete table ``version=<n>``.  Once Spark has
    committed it, it takes the place of the base and of all appends so far, and
    later appends go to ``appended-<n>`` and ``streamed-<n>``.  One writer at a time: an append that
    runs during a replacement would be left behind.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def _versions(self) -> list[int]:
        """Numbers of all versions, those that never finished included."""
        return [int(name.removeprefix("version=")) for name in fs.list_dirs(self.spark, self.root)
                if name.startswith("version=")]

    def version(self) -> int:
        """The newest committed version; 0 before the first replacement."""
        return max((v for v in self._versions()
                    if fs.exists(self.spark, f"{self.root}/version={v}/_SUCCESS")), default=0)

    def read(self) -> DataFrame:
        return self.settled().unionByName(self.streamed().select(*STORE_COLUMNS))

    def settled(self) -> DataFrame:
        """The rows that no stream can replace any more: all but the stream log's."""
        version = self.version()
        base = f"{self.root}/version={version}" if version else self.base
        appended = load_store_or_empty(
            self.spark, f"{self.root}/appended-{version}").select(*STORE_COLUMNS)
        if base is None:
            return appended
        return load_store_or_empty(self.spark, base).select(*STORE_COLUMNS).unionByName(appended)

    @property
    def stream_path(self) -> str:
        """Where streams log their articles, one partition for each batch."""
        return f"{self.root}/streamed-{self.version()}"

    def stream_log(self) -> DataFrame:
        """All logged articles, later fetches of the same article included."""
        return load_store_or_empty(self.spark, self.stream_path, schema=schemas.STREAMED_ARTICLES)

    def streamed(self) -> DataFrame:
        """The earliest fetch of each article key in the stream log."""
        log = self.stream_log()
        order = ["fetched_at", "page_id"]
        first = F.min(F.struct(*order, *(c for c in log.columns if c not in order)))
        return log.groupBy(*KEY_COLUMNS).agg(first.alias("first")).select("first.*")

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the store's whole content, for all readers at once."""
        rows.write.parquet(f"{self.root}/version={max(self._versions(), default=0) + 1}")

    def holds_run(self, run: str) -> bool:
        """Whether the append named ``run`` was committed, before or after a replacement."""
        return any(fs.exists(self.spark, f"{self.root}/appended-{v}/run={run}/_SUCCESS")
                   for v in range(self.version() + 1))

    def max_article_id(self) -> int:
        ids = self.settled().select("article_id").union(self.stream_log().select("article_id"))
        row = ids.agg(F.max("article_id")).first()
        return int(row[0]) if row and row[0] is not None else 0

    def append(self, records: DataFrame, saved_at=None, run: str | None = None) -> None:
        """Append records (store columns except ``article_id``/``saved_at``).

        ``run`` names the append, so that ``holds_run`` finds it later.

        ``records`` must be materialized (checkpointed or read from a written
        table) so that ids stay stable if a task is retried.  Ids start above
        the store's current maximum and are unique within the append.
        """
        first_id = self.max_article_id() + 1
        stamp = F.lit(saved_at).cast("timestamp_ntz") if saved_at is not None \
            else F.localtimestamp()
        rows = records.select(
            (F.lit(first_id) + F.monotonically_increasing_id()).alias("article_id"),
            *[c for c in STORE_COLUMNS if c not in ("article_id", "saved_at")],
            stamp.alias("saved_at"))
        rows.write.mode("append").parquet(
            f"{self.root}/appended-{self.version()}/run={run or uuid.uuid4().hex}")
