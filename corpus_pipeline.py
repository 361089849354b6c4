"""Prepares a document table for training: five stages from raw text to token ids.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; ``docs`` must
be read from Parquet files.  ``run`` writes every stage's result as Parquet under the
shared checkpoint folder and reads it again for the next, so a stopped run loses one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warta.llm import bpe, decontaminate, near_dedup, pii, quality_model
from warta.llm.common import read
from warta.llm.jobs import rank_file
from warta.session import work_dir

#: Documents that score lower are rejected.
LEAST_QUALITY = 0.3


def numbered(docs: DataFrame) -> DataFrame:
    """(doc, doc_id, text): whole rows with a number each, whatever their own ids are.

    The number comes from a row's place in its file, so every scan gives the same.
    """
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    return docs.select(F.struct(*docs.columns).alias("doc"), place.alias("doc_id"), "text")


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``numbered`` documents whose number isn't in ``dropped``."""
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select("doc.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality_model.fit(docs, read(spark, tables_dir, "labels"))
    scored = model.score(docs.select(F.struct(*docs.columns).alias("doc"), "text"))
    return scored.where(F.col("score") >= LEAST_QUALITY).select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame,
                                tables_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    docs = numbered(docs)
    linked = near_dedup.near_duplicates(docs.select("doc_id", "text"))
    return without(docs, linked.where("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that repeat a twentieth or more of their words from the benchmark."""
    docs = numbered(docs)
    found = decontaminate.contamination(docs.select("doc_id", "text"), read(spark, tables_dir, "benchmark"))
    return without(docs, found.where("contaminated"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew."""
    clean = pii.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
                            ).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts: one row of packed token ids for each document."""
    return bpe.encode(docs, rank_file()).select(
        "doc_id", "lang", "source", bpe.token_count().alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the tokenized corpus."""
    folder = work_dir(spark, "corpus")
    docs = read(spark, tables_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
