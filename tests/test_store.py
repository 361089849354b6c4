import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from warta import schemas
from warta.jobs.text_stages import export_articles, import_articles
from warta.operators.store_quality import compact_article_store, duplicate_store_keys
from warta.sources.csv_io import read_csv
from warta.plans.store_maintenance import compact_store
from warta.sources.store import ArticleStore, load_store_or_empty
from warta.sources.tables import stored_articles

STORE = ("article_id long, url string, title string, reporter string, editor string, "
         "date_time string, content string, saved_at timestamp_ntz")


def odd_rows(spark):
    # Made-up records with the characters that break naive CSV handling.
    ts = dt.datetime(2024, 5, 18, 1, 2, 3, 456789)
    return spark.createDataFrame([
        (1, "https://s.example/read/1", '  Judul "kutip", koma  ', "A", "", "2024-05-17 09:05:00",
         "baris satu\nbaris dua\r\nbaris tiga", ts),
        (2, None, None, None, None, None, None, ts),
        (3, "https://s.example/read/3", "#bukan komentar", "B", "C", "Jumat, 17 Mei 2024 09:05 WIB",
         'isi, dengan "kutip" dan \\ garis miring', ts),
    ], STORE)


def test_csv_round_trip_keeps_every_value(spark):
    folder = tempfile.mkdtemp(prefix="warta-test-csv-")
    src = odd_rows(spark)
    back = export_articles(spark, src, os.path.join(folder, "out"))
    got = sorted(tuple(r) for r in back.collect())
    want = sorted(tuple(None if v == "" else v for v in r) for r in src.collect())
    assert got == want


def test_import_quarantines_rows_with_a_wrong_field_count(spark):
    folder = tempfile.mkdtemp(prefix="warta-test-import-")
    header = "article_id,url,title,reporter,editor,date_time,content\n"
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write(header)
        f.write('1,https://s.example/read/1,"Judul, satu",A,B,2024-05-17 09:05:00,"isi\nbaris"\n')
        f.write("2,https://s.example/read/2,Judul,A,B,2024-05-17,isi,terlalu,banyak\n")
        f.write('3,https://s.example/read/3,"say ""hi""",A,,,\n')
    open(os.path.join(folder, "b.csv"), "w").close()
    with open(os.path.join(folder, "c.csv"), "w") as f:
        f.write(header)
    good = import_articles(spark, folder, os.path.join(folder + "-q"))
    rows = sorted(tuple(r) for r in good.collect())
    assert rows == [
        (1, "https://s.example/read/1", "Judul, satu", "A", "B", "2024-05-17 09:05:00",
         "isi\nbaris"),
        (3, "https://s.example/read/3", 'say "hi"', "A", None, None, None)]
    rejected = spark.read.parquet(folder + "-q").collect()
    assert len(rejected) == 1 and rejected[0].raw_record.startswith("2,")


def test_missing_or_empty_stores_read_as_empty_tables(spark):
    folder = tempfile.mkdtemp(prefix="warta-test-empty-")
    missing = load_store_or_empty(spark, os.path.join(folder, "nothing"))
    assert missing.count() == 0 and missing.columns == [f.name for f in
                                                        schemas.STORED_ARTICLES.fields]
    csv_dir = os.path.join(folder, "csv")
    os.makedirs(csv_dir)
    open(os.path.join(csv_dir, "empty.csv"), "w").close()
    with open(os.path.join(csv_dir, "header.csv"), "w") as f:
        f.write(",".join(f.name for f in schemas.STORED_ARTICLES.fields) + "\n")
    assert load_store_or_empty(spark, csv_dir, fmt="csv").count() == 0
    pq_dir = os.path.join(folder, "pq")
    os.makedirs(pq_dir)
    open(os.path.join(pq_dir, "part-0.parquet"), "w").close()
    assert load_store_or_empty(spark, pq_dir).count() == 0
    assert read_csv(spark, csv_dir, schemas.nullable(schemas.STORED_ARTICLES)).count() == 0


def test_compaction_takes_effect_for_readers_and_later_appends(spark):
    folder = tempfile.mkdtemp(prefix="warta-test-compact-")
    base = odd_rows(spark)
    base.union(base.withColumn("article_id", F.col("article_id") + 10)).write.parquet(
        os.path.join(folder, "base"))
    store = ArticleStore(spark, os.path.join(folder, "store"), base=os.path.join(folder, "base"))
    records = base.drop("article_id", "saved_at")
    store.append(records, run="first")
    assert store.read().count() == 9
    compacted = compact_store(store, os.path.join(folder, "report"))
    assert sorted(r.article_id for r in compacted.collect()) == [1, 2, 3]
    assert spark.read.parquet(os.path.join(folder, "report")).first().rows_removed == 6
    assert store.holds_run("first") and not store.holds_run("second")
    store.append(records.limit(1), run="second")
    assert store.read().count() == store.read().select("article_id").distinct().count() == 4


def test_compaction_is_a_subset_and_idempotent(spark, odd):
    store = stored_articles(spark, odd)
    once = compact_article_store(store)
    twice = compact_article_store(once)
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in twice.collect())
    assert once.exceptAll(store).count() == 0
    dups = duplicate_store_keys(store).agg(F.sum(F.col("n") - 1)).first()[0] or 0
    assert store.count() - once.count() == dups
