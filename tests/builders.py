"""Small page tables built by the tests.  All pages, titles and sites are made up."""

from __future__ import annotations

import datetime as dt

PAGE_SCHEMA = ("page_id long, url string, fetched_at timestamp_ntz, http_status int, "
               "html string")
STORE_SCHEMA = ("article_id long, url string, title string, reporter string, editor string, "
                "date_time string, content string, saved_at timestamp_ntz")
SITE = "news.example.com"
ORIGIN = f"https://{SITE}"
T0 = dt.datetime(2024, 5, 18, 1, 0)


def index_html(links, next_href=None) -> str:
    body = "".join(f'<h2 class="title"><a href="{h}">t</a></h2>' for h in links)
    if next_href:
        body += f'<a class="next" href="{next_href}">Next</a>'
    return f"<html><body>{body}</body></html>"


def article_html(title, when="Friday, 17 May 2024 09:05 WIB", body="Isi berita.") -> str:
    return (f'<h1 class="title margin-bottom-sm">{title}</h1>'
            f'<div class="block-avatar"><p class="title bold">Rep</p></div>'
            f'<p class="date margin-bottom-sm">{when}</p>'
            f'<div class="detail-konten"><p>{body}</p></div>')


def index_url(day: str, page: int = 1) -> str:
    url = f"{ORIGIN}/indeks/{day}/tekno"
    return url if page == 1 else f"{url}?page={page}"


def pages_df(spark, rows):
    """rows: (page_id, url, http_status, html[, fetched_at])."""
    full = [(r[0], r[1], r[4] if len(r) > 4 else T0 + dt.timedelta(minutes=r[0]), r[2], r[3])
            for r in rows]
    return spark.createDataFrame(full, PAGE_SCHEMA)


def store_df(spark, rows):
    """rows: (article_id, title, date_time)."""
    return spark.createDataFrame(
        [(i, f"{ORIGIN}/read/{i}", t, "Rep", "", d, "old", T0) for i, t, d in rows], STORE_SCHEMA)
