"""Spelling variants against a plain version that compares all pairs, on made-up words."""

import collections
import itertools
import random
import re

import pytest

from warta.llm import spelling


def is_near(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else a[at + 1:] == b[at:])


def texts() -> list[str | None]:
    rng = random.Random(2)
    stems = ["information", "aaaaaaaa", "naïveté-être", "ÀÈÌÒÙàè", "abababab", "z" * 300]
    words = []
    for stem, _ in itertools.product(stems, range(60)):
        word = list(stem)
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            at = rng.randrange(len(word))
            word[at:at + rng.randrange(2)] = rng.choice(["", "a", "b", "é"])
        words += ["".join(word)] * rng.choice([1, 2, 3, 40])
    rng.shuffle(words)
    return [None, "", "short ones", "Information INFORMATION"] + [
        "; ".join(words[i:i + 50]) for i in range(0, len(words), 50)]


def plain(rows: list[str | None]) -> dict[str, tuple]:
    n = collections.Counter(
        re.sub("[A-Z]", lambda c: c[0].lower(), w) for t in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= 7 and c >= 2}
    near = {w: [v for v in n if is_near(v, w)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 10 * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("part_words", [1 << 15, 5])
def test_variants_match_a_plain_version(spark, small_batches, part_words):
    rows = texts()
    df = spark.createDataFrame([(t, "x") for t in rows], "text string, word string")
    found = spelling.group_variants(df, part_words=part_words).collect()
    expected = plain(rows)
    assert {r.word: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)
    assert sum(f[0] is not None for f in expected.values()) > 20


def test_forms_are_followed_to_the_last(spark):
    forms = spark.createDataFrame([(str(i), str(i + 1)) for i in range(9)], "word string, form string")
    assert {r.word: r.root for r in spelling.last_forms(forms).collect()} == {str(i): "9" for i in range(9)}


def test_no_texts_have_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([(None,)], "text string")).count() == 0
