"""Redaction of personal data.  All data and identifiers here are made up for the tests."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from warta.llm import pii

KEYS = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(5)]


def test_rows_without_an_id_or_with_a_repeated_one_lose_every_span(spark):
    texts = [f"token {k} and a@b.example" for k in KEYS]
    rows = [(None, t, "x", 1, [2]) for t in texts] + [(7, t, None, 1, None) for t in texts] + [(8, None, "y", 1, [])]
    df = spark.createDataFrame(rows, "doc_id long, text string, _key string, row int, spans array<int>")
    clean = pii.redact(df)
    assert clean.columns == df.columns
    expected = [(r[0], r[1] and "token [SECRET] and [EMAIL]", *r[2:]) for r in rows]
    assert sorted(map(repr, map(tuple, clean.collect()))) == sorted(map(repr, expected))


@pytest.mark.parametrize("space", ["  ", " " * 80, "\n" * 500, " \t" * 40])
def test_white_space_of_any_length_may_stand_before_an_identifier(spark, space):
    texts = [f"my secret {k}" for k in KEYS] + [f"my secret{space}new-key-77 ends"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert f"my secret{space}[SECRET] ends" in {r.text for r in pii.redact(df).collect()}


def test_overlapping_spans_go_as_one(spark):
    text = "é +4111 1111 1111 1111 or 1.2.3.4@x.example, end"
    df = spark.createDataFrame([(1, text)], "doc_id int, text string")
    spans = pii.find_spans(df).first().spans
    gone = {i for s in spans for i in range(s.start, s.end)}
    kept = [c for i, c in enumerate(text) if i not in gone]
    clean = pii.redact(df).first().text
    assert re.sub(r"\[[A-Z]+\]", "", clean) == "".join(kept) and clean.endswith(", end")


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple]:
    """The four fixed kinds, with one search for each and no retries."""
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda hit, digits: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda hit, _: all(int(p) < 256 for p in hit.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda _, digits: 12 <= len(digits) <= 19 and luhn(digits)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15)}
    found = [(m.start(), n, kind, m.end()) for n, (kind, (pattern, ok)) in enumerate(rules.items())
             for m in re.finditer(pattern, text) if ok(m[0], re.sub("[^0-9]", "", m[0]))]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_fixed_kinds_match_a_plain_version(spark):
    texts = ["", "a.b@c.d.e@f.example", "x@y", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.004", "ü 4111-1111-1111-1111 0",
             "4111 1111 1111 1112", "+1 (504) 555-2652, +12, +49 30 1234567 ext", "+(1)", "1" * 300, "1.1.1.1@mail.example"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in pii.find_spans(df).collect():
        assert [(s.kind, s.start, s.end) for s in r.spans if s.kind != "secret"] == plain_spans(texts[r.doc_id])
