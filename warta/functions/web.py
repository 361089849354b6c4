"""URL helpers: site of a URL, its origin, absolute links, index page URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOST_PATTERN = r"^https://([^/]*)"
INDEX_URL_TEMPLATE = "{origin}/indeks/{day}/tekno"


def site_of(url: Column) -> Column:
    """Host between ``https://`` and the next ``/``, lower-cased.

    NULL for a NULL URL or one that does not start with ``https://``.
    """
    return F.lower(F.nullif(F.regexp_extract(url, HOST_PATTERN, 1), F.lit("")))


def origin_of_site(site: Column) -> Column:
    return F.concat(F.lit("https://"), site)


def absolutize(href: Column, origin: Column) -> Column:
    """Absolute URL of a link found on a page of ``origin``.

    ``//host/path`` gets only the scheme, ``/path`` gets the origin, anything
    else passes through unchanged.
    """
    return (F.when(href.startswith("//"), F.concat(F.lit("https:"), href))
            .when(href.startswith("/"), F.concat(origin, href))
            .otherwise(href))


def index_url(origin: Column, day: Column, template: str = INDEX_URL_TEMPLATE) -> Column:
    """First index page URL of a site's day, e.g. ``https://HOST/indeks/2024-05-17/tekno``."""
    before, rest = template.split("{origin}", 1)
    middle, after = rest.split("{day}", 1)
    return F.concat(F.lit(before), origin, F.lit(middle), F.date_format(day, "yyyy-MM-dd"),
                    F.lit(after))
