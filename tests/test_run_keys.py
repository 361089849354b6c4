import datetime as dt

from warta.operators.crawl import dedup_keep_first

DAY = dt.date(2024, 5, 17)


def test_an_article_on_two_sites_is_kept_once_in_a_run_and_once_per_site_otherwise(spark):
    rows = [("b.example", DAY, 1, 1, "https://b.example/1", 1, "Sama", "2024-05-17 09:05:00"),
            ("a.example", DAY, 1, 1, "https://a.example/1", 2, "Sama", "2024-05-17 09:05:00"),
            ("a.example", DAY, 1, 2, "https://a.example/2", 3, "Lain", "2024-05-17 09:05:00")]
    links = spark.createDataFrame(
        rows, "site string, day date, page_no int, link_pos int, url string, page_id long, "
              "title_key string, date_key string")
    assert sorted(r.page_id for r in dedup_keep_first(links).collect()) == [1, 2, 3]
    in_run = dedup_keep_first(links, across_sites=True)
    assert sorted(r.page_id for r in in_run.collect()) == [2, 3]
