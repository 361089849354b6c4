"""Jobs that apply the text-preparation operators to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warta.llm import (bpe, decontaminate, near_dedup, pii, quality_model, quality_rules, repeats,
                       sharding, token_files, toxicity, vector_codes, warc)
from warta.llm.common import checkpointed, read
from warta.session import work_dir

RANK_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
#: Closes every text in token files.
END_ID = 2


def rank_file(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no classifier may learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read those back and list their records."""
    folder = work_dir(spark, "warc")
    pages = read(spark, tables_dir, "pages").select(
        F.col("page_id").alias("key"), "url", F.col("html").alias("payload"))
    warc.write(pages, folder)
    return warc.read(spark, folder, payloads=False).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        "refers_to")


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to token ids, decode them again, and digest both."""
    texts = read(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(texts, rank_file()).drop("text")
    return bpe.decode(encoded, rank_file()).select(
        "doc_id", bpe.token_count().alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffle all documents into 40 shards whose row counts differ by one at most."""
    body = F.coalesce(F.col("text"), F.lit(""))
    rows = read(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(body) + F.lit(16)).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"))
    return sharding.shuffle_into_shards(rows, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality with rules learnt outside the held-out fold."""
    documents, labels = (read(spark, tables_dir, t) for t in ("documents", "labels"))
    unseen = held_out(5, 0)
    model = quality_model.fit(documents, labels.where(~unseen))
    return _scored(model.score(documents.select("doc_id", "text")), unseen)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity with a model learnt outside the held-out fold."""
    documents, labels = (read(spark, tables_dir, t) for t in ("documents", "labels"))
    unseen = held_out(4, 2)
    model = toxicity.fit(documents, labels.where(~unseen))
    return _scored(model.score(documents.select("doc_id", "text")), unseen)


def _scored(df: DataFrame, unseen: Column) -> DataFrame:
    return df.select("doc_id", unseen.alias("held_out"), "score",
                     (F.col("score") >= 0.3).cast("int").alias("predicted"))


def check_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and decide by threshold rules whether it stays."""
    texts = read(spark, tables_dir, "documents").select("doc_id", "text")
    return quality_rules.apply_rules(texts).drop("text")


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose sets of two-word shingles overlap by 80 % or more."""
    linked = near_dedup.near_duplicates(read(spark, tables_dir, "documents"), width=2)
    return linked.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how much of every document occurs in the benchmark, and in which items."""
    found = decontaminate.contamination(
        read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers, and secrets in every document."""
    spans = pii.find_spans(read(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    return spans.select("doc_id", *(count(k).alias(f"n_{k}") for k in pii.BASE_KINDS),
                        F.sha2(listed(base), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def remove_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take every string of 200 bytes or more that occurs twice out of all documents."""
    cut = repeats.remove_repeats(read(spark, tables_dir, "documents"))
    kept = F.octet_length("kept")
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - kept).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace every embedding by eight small codes and measure what that loses."""
    coded, entries = vector_codes.compress(read(spark, tables_dir, "embeddings"))
    coded = checkpointed(coded.select("vec_id", "label", "code", "error"))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.sha2(F.lit(vector_codes.listed(entries)), 256).alias("codebooks_sha256"))


def store_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to compressed files, read those back and digest them."""
    folder = work_dir(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    token_files.write(read(spark, tables_dir, "documents"), folder, tokenizer, END_ID)
    return token_files.read(spark, folder).select(
        F.col("key").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
