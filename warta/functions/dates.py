"""Publication times and dates from the crawler's stored date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full month names, January first: English, then Indonesian.
ENGLISH_MONTHS = ("january", "february", "march", "april", "may", "june", "july",
                  "august", "september", "october", "november", "december")
INDONESIAN_MONTHS = ("januari", "februari", "maret", "april", "mei", "juni", "juli",
                     "agustus", "september", "oktober", "november", "desember")

# Day names, Monday first: English, then Indonesian.
ENGLISH_DAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")
INDONESIAN_DAYS = ("senin", "selasa", "rabu", "kamis", "jumat", "sabtu", "minggu")

# Stored ISO form, e.g. 2024-05-17 09:05:00.
ISO_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"
# Page form, e.g. "Friday, 17 May 2024 09:05 WIB" or "Jumat, 17 Mei 2024 09:05 WIB".
PAGE_TIME_PATTERN = r"^([A-Za-z]+), (\d{1,2}) ([A-Za-z]+) (\d{4}) (\d{2}):(\d{2}) WIB\z"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def _month_number(name: Column) -> Column:
    pairs = []
    for names in (ENGLISH_MONTHS, INDONESIAN_MONTHS):
        for number, month in enumerate(names, start=1):
            pairs.append((month, number))
    lookup = F.create_map(*[F.lit(x) for pair in dict(pairs).items() for x in pair])
    return F.try_element_at(lookup, F.lower(name))


def _is_day_name(name: Column) -> Column:
    days = F.array(*[F.lit(d) for d in ENGLISH_DAYS + INDONESIAN_DAYS])
    return F.array_contains(days, F.lower(name))


def parse_published_at(c: Column) -> Column:
    """Wall-clock publication time (TIMESTAMP_NTZ) from stored date text.

    Accepts an exact ``yyyy-MM-dd HH:mm:ss`` time, or the page form
    ``WEEKDAY, D MONTH YYYY HH:MM WIB`` with English or Indonesian day and
    month names (any case).  The weekday is not checked against the date;
    ``WIB`` is a literal with no zone conversion.  Impossible dates, other
    text, ``''`` and NULL give NULL.
    """
    def iso(i):
        return F.regexp_extract(c, ISO_TIME_PATTERN, i).cast("int")

    def page(i):
        return F.regexp_extract(c, PAGE_TIME_PATTERN, i)

    from_iso = F.try_make_timestamp_ntz(iso(1), iso(2), iso(3), iso(4), iso(5),
                                        iso(6).cast("decimal(8,6)"))
    from_page = F.try_make_timestamp_ntz(
        page(4).cast("int"), _month_number(page(3)), page(2).cast("int"),
        page(5).cast("int"), page(6).cast("int"), F.lit(0).cast("decimal(8,6)"))
    return (F.when(c.rlike(ISO_TIME_PATTERN), from_iso)
            .when(c.rlike(PAGE_TIME_PATTERN) & _is_day_name(page(1)), from_page))


def to_publish_date(c: Column) -> Column:
    """Calendar date from the first ten characters, read as ``yyyy-MM-dd``.

    Anything else, including page-form text, ``''``, NULL and impossible
    dates, gives NULL and never an error.
    """
    head = F.substring(c.cast("string"), 1, 10)
    return F.when(head.rlike(ISO_DATE_PATTERN), F.try_to_date(head, "yyyy-MM-dd"))


def format_key_time(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a zone-less time, whatever the session's time zone."""
    return F.substring(ts.cast("string"), 1, 19)


def stored_date_time(published_at: Column, date_raw: Column) -> Column:
    """What the store keeps as ``date_time``: the parsed time, else the raw date text."""
    return F.coalesce(format_key_time(published_at), date_raw)


def stored_date_key(date_time: Column) -> Column:
    """Date part of a stored record's article key.

    The parsed time as ``yyyy-MM-dd HH:mm:ss`` when the text parses, else
    the raw text, with NULL as ``''``.
    """
    return F.coalesce(format_key_time(parse_published_at(date_time)), date_time, F.lit(""))


def extracted_date_key(published_at: Column, date_raw: Column) -> Column:
    """Date part of a freshly extracted record's article key."""
    return F.coalesce(stored_date_time(published_at, date_raw), F.lit(""))


def title_key(title: Column) -> Column:
    """Title part of the article key: exact text, NULL as ''."""
    return F.coalesce(title, F.lit(""))
