import datetime as dt
import time

import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from warta.functions import dates, sentiment, text, web
from warta.operators.features import explode_entries, hashing_tf, hashing_tf_rows, top_terms
from warta.operators.preprocess import remove_stop_words_columns
from warta.operators.reports import share_pct


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_special_chars_deletes_without_spacing(spark):
    got = one_column(spark, ["anak-anak", "café", "3.5%", "a\tb\x0bc", None, "emoji 🚀 x"],
                     text.strip_special_chars)
    assert got == ["anakanak", "caf", "35", "a\tb\x0bc", None, "emoji  x"]


def test_strip_special_chars_is_idempotent(spark):
    values = ["Harga “naik” 3.5%!", "ÅÄÖ åäö", "a--b  c\n", ""]
    once = one_column(spark, values, text.strip_special_chars)
    twice = one_column(spark, once, text.strip_special_chars)
    assert once == twice


def test_strip_special_chars_keeps_exactly_letters_digits_and_whitespace(spark):
    everything = "".join(map(chr, range(1, 0xD800)))
    assert one_column(spark, [everything], text.strip_special_chars) == [
        "".join(c for c in everything if c.isascii() and (c.isalnum() or c in " \t\n\x0b\f\r"))]


def test_strip_special_chars_is_much_faster_than_testing_ranges(spark):
    long_text = F.repeat(F.concat(F.lit("harga naik, "), F.col("id").cast("string")), 200)
    texts = spark.range(0, 8000, numPartitions=4).select(long_text.alias("v")).persist()
    texts.count()

    def seconds(cleaned):
        runs = []
        for _ in range(3):
            began = time.perf_counter()
            texts.select(F.sum(F.length(cleaned))).collect()
            runs.append(time.perf_counter() - began)
        return min(runs)

    ranges = seconds(F.regexp_replace("v", r"[^a-zA-Z0-9\s]", ""))
    assert seconds(text.strip_special_chars(F.col("v"))) < ranges / 2
    texts.unpersist()


def test_tokenize_keeps_leading_and_inner_empty_tokens(spark):
    got = one_column(spark, ["A  b ", " a", "", "  ", None, "X\ty\n"], text.tokenize)
    assert got == [["a", "", "b"], ["", "a"], [""], [], [""], ["x", "y"]]


def test_stop_words_ignore_case_and_keep_order(spark):
    df = spark.createDataFrame([(["the", "yang", "dont", "", "THE", "yang"],)], "t array<string>")
    out = remove_stop_words_columns(df, {"t": "f"}).select("f").first()[0]
    assert out == ["yang", "dont", "", "yang"]


def test_concat_text_skips_missing_parts(spark):
    df = spark.createDataFrame([(None, "x"), (None, None), (" a ", ""), ("a  b", "c")],
                               "t string, c string")
    got = [r[0] for r in df.select(text.concat_text(F.col("t"), F.col("c"))).collect()]
    assert got == ["x", "", "a", "a  b c"]


@pytest.mark.parametrize("value,label", [
    ("BAGUS tapi buruk", "positive"), ("tidak baik", "positive"), ("puasa", "positive"),
    ("luar biasa", "positive"), ("terbaik", "positive"), ("sangat mengecewakan", "negative"),
    ("luar  biasa", "neutral"), ("", "neutral"), (None, "neutral"),
])
def test_lexicon_sentiment(spark, value, label):
    assert one_column(spark, [value], sentiment.lexicon_sentiment) == [label]


def test_parse_published_at(spark):
    values = ["Friday, 17 May 2024 09:05 WIB", "Jumat, 17 Mei 2024 09:05 WIB",
              "Friday, 31 February 2024 09:05 WIB", "2024-05-17 09:05:00",
              "Diperbarui 3 jam lalu", "", None, "kamis, 4 april 2024 17:22 WIB",
              "Funday, 17 May 2024 09:05 WIB", "Friday, 17 May 2024 9:05 WIB",
              "2024-02-30 10:00:00", "Selasa, 7 Desember 2024 23:59 WIB"]
    got = one_column(spark, values, dates.parse_published_at)
    assert got == [dt.datetime(2024, 5, 17, 9, 5), dt.datetime(2024, 5, 17, 9, 5), None,
                   dt.datetime(2024, 5, 17, 9, 5), None, None, None,
                   dt.datetime(2024, 4, 4, 17, 22), None, None, None,
                   dt.datetime(2024, 12, 7, 23, 59)]


def test_to_publish_date(spark):
    got = one_column(spark, ["2024-05-17 09:05:00", "kemarin", "2024-02-30", "", None,
                             "Friday, 17 May 2024 09:05 WIB", "2024-5-17"],
                     dates.to_publish_date)
    assert got == [dt.date(2024, 5, 17), None, None, None, None, None, None]


def test_share_pct_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 16), (15, 16), (1, 3), (2, 3), (1, 8)], "n long, t long")
    got = [r[0] for r in df.select(share_pct(F.col("n"), F.col("t"))).collect()]
    assert got == [6.2, 93.8, 33.3, 66.7, 12.5]


def test_hashing_buckets_match_spark_ml(spark):
    terms = ["", "a", "data", "spark", "berita", "teknologi"]
    words = spark.createDataFrame([(i, [t]) for i, t in enumerate(terms)],
                                  "article_id long, words array<string>")
    rows = {r["article_id"]: r["bucket"]
            for r in explode_entries(hashing_tf(words), "rawFeatures", "count").collect()}
    assert [rows[i] for i in range(len(terms))] == [372, 467, 695, 286, 515, 704]


def test_entries_are_read_from_what_vectors_store(spark):
    schema = StructType([StructField("article_id", LongType()), StructField("v", VectorUDT())])
    vectors = [(1, Vectors.sparse(1000, [3, 8, 999], [2.0, 0.0, 1.0])), (1, Vectors.dense([0.0, 5.0])),
               (None, Vectors.sparse(1000, [0], [4.0])), (2, Vectors.sparse(1000, [], [])), (3, None)]
    entries = explode_entries(spark.createDataFrame(vectors, schema), "v", "count")
    assert sorted(map(tuple, entries.collect()), key=repr) == [
        (1, 1, 5.0), (1, 3, 2.0), (1, 999, 1.0), (None, 0, 4.0)]
    assert entries.dtypes == [("article_id", "bigint"), ("bucket", "int"), ("count", "double")]
    # No function turns the vector into an array of all buckets.
    assert "UDF(" not in entries._jdf.queryExecution().optimizedPlan().toString()


def test_hashed_counts_of_stored_rows_skip_stop_words(spark):
    store = spark.createDataFrame([(1, "a spark", "spark"), (2, None, None)],
                                  "article_id long, title string, content string")
    rows = sorted(tuple(r) for r in hashing_tf_rows(store).collect())
    assert rows == [(1, 286, 2.0), (2, 372, 1.0)]


def test_top_terms_count_articles_and_occurrences_without_sorting_words(spark):
    # Article 1 is stored twice; white space in the last text leaves empty tokens.
    store = spark.createDataFrame(
        [(1, "naik turun naik", None), (1, "naik turun naik", None), (2, None, "turun"), (None, "", "  "),
         (3, None, None), (4, "baru  baru", "naik")], "article_id long, title string, content string")
    top = top_terms(store, 3)
    assert [tuple(r) for r in top.collect()] == [(1, "naik", 3, 5), (2, "turun", 3, 3), (3, "baru", 1, 2)]
    plan = top._jdf.queryExecution().optimizedPlan().toString()
    assert "array_sort" not in plan and "lambda" not in plan
    assert top_terms(store.limit(0)).collect() == []


def test_site_and_absolute_urls(spark):
    df = spark.createDataFrame(
        [("https://WWW.Example.com/read/1", "/read/2"), (None, "//cdn.example.com/x"),
         ("http://x.example/a", "https://y.example/b")], "url string, href string")
    rows = df.select(web.site_of(F.col("url")).alias("s"),
                     web.absolutize(F.col("href"), F.lit("https://o.example")).alias("a")).collect()
    assert [tuple(r) for r in rows] == [
        ("www.example.com", "https://o.example/read/2"),
        (None, "https://cdn.example.com/x"),
        (None, "https://y.example/b")]


def test_tokenize_splits_at_each_kind_of_white_space(spark):
    given = "A\tb\nc\x0bd\x0ce\rf  g\u00a0h \r\n"
    row = spark.createDataFrame([(given,)], "t string").select(text.tokenize(F.col("t"))).first()
    assert row[0] == ["a", "b", "c", "d", "e", "f", "", "g\u00a0h"]
