from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import types as T

from warta.operators import extract, html
from warta.operators.crawl import absolutize_links, parsed_index_pages
from warta.operators.html import SiteProfile, Selector, article_fields, index_fields

INDEX_PAGE = """
<h2 class="title"><a href="/read/1">One</a></h2>
<h2 class="title wide"><a href="https://news.example.com/read/2">Two</a></h2>
<h2 class="title"><a href="/read/1">One again</a></h2>
<h2 class="promo"><a href="/ad">Ignored</a></h2>
<a class="next" href="/indeks/2024-05-17/tekno?page=2">Next</a>
"""

ARTICLE_PAGE = """
<h1 class="title margin-bottom-sm"> Ponsel Baru, Luar Biasa! </h1>
<div class="block-avatar"><p class="title bold">A. Satu</p><p class="title bold">B. Dua</p></div>
<p class="date margin-bottom-sm">Friday, 17 May 2024 09:05 WIB</p>
<div class="detail-konten">
  <p>Layar terang.</p>
  <div class="bacajuga"><p>Related story</p></div>
  <div class="iklan"><div><p>Advert</p></div></div>
  <p>Baterai &amp; kamera awet.</p>
  <p>Pilihan <b>Editor</b>: another story</p>
</div>
"""


def test_index_links_in_page_order():
    out = index_fields(INDEX_PAGE)
    assert out["links"] == [{"link_pos": 1, "href": "/read/1"},
                            {"link_pos": 2, "href": "https://news.example.com/read/2"},
                            {"link_pos": 3, "href": "/read/1"}]
    assert out["next_href"] == "/indeks/2024-05-17/tekno?page=2"


def test_missing_anchor_or_href_is_skipped_but_keeps_its_position():
    html = ('<h2 class="title">no anchor</h2><h2 class="title"><a>no href</a></h2>'
            '<h2 class="title"><a href="/x?a=1&amp;b=2">ok</a></h2>')
    out = index_fields(html)
    assert out["links"] == [{"link_pos": 3, "href": "/x?a=1&b=2"}]
    assert out["next_href"] is None


def test_article_fields_of_the_news_site_layout():
    out = article_fields(ARTICLE_PAGE)
    assert out["title"] == "Ponsel Baru, Luar Biasa!"
    assert (out["reporter"], out["editor"]) == ("A. Satu", "B. Dua")
    assert out["date_raw"] == "Friday, 17 May 2024 09:05 WIB"
    assert [p["text"] for p in out["paragraphs"]] == [
        "Layar terang.", "Related story", "Advert", "Baterai & kamera awet.",
        "PilihanEditor: another story"]


def test_multi_word_class_must_match_the_whole_list_in_order():
    assert article_fields('<h1 class="margin-bottom-sm title">x</h1>')["title"] == ""
    assert article_fields('<h1 class="title  margin-bottom-sm">x</h1>')["title"] == "x"


def test_single_byline_leaves_editor_empty():
    out = article_fields('<div class="block-avatar"><p class="title bold">Only</p></div>')
    assert (out["reporter"], out["editor"]) == ("Only", "")


def test_text_is_trimmed_and_glued_and_unclosed_paragraphs_do_not_nest():
    html = ('<div class="detail-konten"><p>a <b>b</b> c</p><p>a<p>b</p>'
            '<script>var s = "</p>";</script><!-- note --><p>&copy; x</p></div>')
    out = article_fields(html)
    assert [(p["pos"], p["text"]) for p in out["paragraphs"]] == [
        (1, "abc"), (2, "a"), (3, "b"), (4, "© x")]
    assert out["paragraphs"][0]["raw_text"] == "a b c"


def test_boilerplate_rules_look_at_ancestors_and_exact_phrase(spark):
    html = ('<div class="detail-konten"><p class="iklan">own class</p><p>pilihan editor</p>'
            '<div class="x bacajuga"><p>read also</p></div><p>Pilihan Editor: y</p></div>')
    # A made-up page for the test.
    pages = spark.createDataFrame([(1, "https://s.example/read/1", None, 200, html)],
                                  "page_id long, url string, fetched_at timestamp_ntz, "
                                  "http_status int, html string")
    kept = extract.drop_boilerplate(extract.paragraphs(pages)).select("pos", "text").collect()
    assert [tuple(r) for r in kept] == [(1, "own class"), (2, "pilihan editor")]
    content = extract.extract_articles(pages).select("content").first()[0]
    assert content == "own class pilihan editor"


def test_pages_without_content_block_give_empty_strings(spark):
    pages = spark.createDataFrame(
        [(1, "https://s.example/read/1", None, 200, "<html><body>nothing</body>"),
         (1, "https://s.example/read/1", None, 200, "<html><body>nothing</body>"),
         (2, "https://s.example/read/2", None, 404, None)],
        "page_id long, url string, fetched_at timestamp_ntz, http_status int, html string")
    rows = extract.extract_articles(pages).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.title, r.reporter, r.editor, r.date_raw, r.published_at, r.content) == \
        ("", "", "", "", None, "")


def test_absolutize_links_per_index_page(spark):
    pages = spark.createDataFrame(
        [(7, "https://news.example.com/indeks/2024-05-17/tekno", None, 200,
          INDEX_PAGE + '<h2 class="title"><a href="//cdn.example.com/read/9">x</a></h2>')],
        "page_id long, url string, fetched_at timestamp_ntz, http_status int, html string")
    rows = absolutize_links(parsed_index_pages(pages)).orderBy("kind", "link_pos").collect()
    assert [(r.kind, r.link_pos, r.url) for r in rows] == [
        ("link", 1, "https://news.example.com/read/1"),
        ("link", 2, "https://news.example.com/read/2"),
        ("link", 3, "https://news.example.com/read/1"),
        ("link", 4, "https://cdn.example.com/read/9"),
        ("next", 0, "https://news.example.com/indeks/2024-05-17/tekno?page=2")]


def test_profile_selectors_are_parameters():
    profile = SiteProfile(title=Selector("h1"), content_block=Selector("article"),
                          excluded_classes=("ad",), excluded_phrases=("License",))
    html = "<h1>T</h1><article><p>a</p><div class='ad'><p>b</p></div><p>License x</p></article>"
    out = article_fields(html, profile)
    assert out["title"] == "T"
    assert [p["text"] for p in out["paragraphs"]] == ["a", "b", "License x"]


@pytest.mark.parametrize("block", ["bacajuga", "iklan"])
def test_a_block_ends_an_open_paragraph_and_keeps_the_rest_of_the_body(block):
    html = (f'<div class="detail-konten"><p>first <div class="{block}"><p>see also</p></div>'
            "<p>second</p><p>a < b</p></div><p>outside</p>")
    found = [(p["text"], block in p["ancestor_classes"]) for p in article_fields(html)["paragraphs"]]
    assert found == [("first", False), ("see also", True), ("second", False), ("a < b", False)]


def test_few_parsed_pages_are_held_at_once(monkeypatch):
    """A task's memory must not depend on how many pages arrive in one batch."""
    monkeypatch.setattr(html, "ship_package", lambda spark: None)
    schema = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("html", T.StringType())])
    pages = SimpleNamespace(schema=schema, sparkSession=None, mapInArrow=lambda run, _: run)
    batch = pa.RecordBatch.from_pydict({
        "page_id": range(1000), "html": [f'<h2 class="title"><a href="/{i}">x</a></h2>' for i in range(1000)]})
    parsed = list(html.parse_index_pages(pages)(iter([batch])))
    assert max(part.num_rows for part in parsed) <= 200
    rows = [row for part in parsed for row in part.to_pylist()]
    assert [(r["page_id"], r["links"][0]["href"]) for r in rows] == [(i, f"/{i}") for i in range(1000)]
