"""What each stage of the corpus pipeline keeps, on made-up documents."""

import random

import pytest

import corpus_pipeline
from tests.llm.test_operators import prose
from warta.llm import quality_model
from warta.session import work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, _score int"


@pytest.fixture(scope="module")
def tables_dir(spark):
    folder = work_dir(spark, "pipeline-test")
    spark.createDataFrame([(1, prose(90, 40))], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def stage(spark, tables_dir, function, rows):
    """The rows that ``function`` returns for (doc_id, text) rows read from files."""
    folder = work_dir(spark, "stage-test")
    spark.createDataFrame([(i, t, "en", "web", len(t or ""), 0.5, 3) for i, t in rows], SCHEMA).write.parquet(folder)
    docs = spark.read.parquet(folder)
    kept = function(spark, docs, tables_dir)
    assert kept.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr)


def test_one_document_of_each_group_stays_whatever_the_ids(spark, tables_dir):
    copies = [(None, prose(1, 60)), (None, prose(1, 60)), (4, prose(1, 60)), (4, prose(1, 60) + " end"), (5, prose(1, 60))]
    others = [(None, prose(2, 60)), (4, prose(3, 60)), (6, None), (7, "")]
    kept = stage(spark, tables_dir, corpus_pipeline.keep_one_of_near_duplicates, copies + others)
    assert len(kept) == len(others) + 1 and all(row in kept for row in others)


def test_contaminated_documents_go_even_without_an_id(spark, tables_dir):
    clean = [(1, prose(5, 80)), (None, prose(6, 80)), (2, None)]
    bad = [(None, prose(90, 40)), (1, "so " + prose(90, 40))]
    kept = stage(spark, tables_dir, corpus_pipeline.drop_contaminated, clean + bad)
    assert kept == sorted(clean, key=repr)


def test_rejected_documents_go_and_columns_stay(spark, tables_dir):
    rng = random.Random(4)
    rows = [(i, " ".join(w + "***" * (i % 3 == 0) for w in prose(i, 60 + rng.randrange(9)).split())) for i in range(200)]
    spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in rows], "doc_id long, quality int").write.parquet(
        f"{tables_dir}/labels.parquet")
    kept = stage(spark, tables_dir, corpus_pipeline.keep_good_quality, rows)
    assert kept == sorted((r for r in rows if r[0] % 3), key=repr)


def test_a_fit_reads_as_many_partitions_for_any_number_of_files(spark):
    df = spark.createDataFrame([(i, "a b c", i % 2) for i in range(300)], "doc_id long, text string, quality int")
    parts = []
    for n_files in (2, 40):
        rows = quality_model.training_rows(df.repartition(n_files), df, "quality", "text", 250)
        parts.append([[r.doc_id for r in p] for p in rows.rdd.glom().collect()])
    assert parts[0] == parts[1] and sum(map(len, parts[0])) == 250
