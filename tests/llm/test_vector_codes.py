"""Vector codes against a plain version, on small made-up vectors."""

import math
import random

import pytest

from warta.llm import vector_codes
from warta.llm.vector_codes import ENTRIES, PARTS, ROUNDS, SCALE

SCHEMA = "vec_id long, embedding array<float>, row string, code int"


def vectors(n: int, dims: int) -> list[tuple]:
    """Ties, repeated vectors and every kind of vector that can't be coded."""
    rng = random.Random(n)
    rows = [(i, [round(rng.uniform(-1, 1), 1) for _ in range(dims)], "a", 7) for i in range(n)]
    rows += [(n + i, rows[0][1], "copy", None) for i in range(20)]
    bad = [None, [None] * dims, [math.nan] * dims, [math.inf] * dims, [1.0]]
    return rows[::-1] + [(1000 + i, v, "bad", 7) for i, v in enumerate(bad)]


def plain(rows: list[tuple]) -> tuple[dict, list]:
    """Codes and errors by id, and the codebooks, with the same method written as loops."""
    whole = {i: [math.floor(SCALE * x) for x in v] for i, v, note, _ in sorted(rows, key=lambda r: r[0])
             if note != "bad"}
    width = len(next(iter(whole.values()))) // PARTS
    parts = {i: [v[p * width:(p + 1) * width] for p in range(PARTS)] for i, v in whole.items()}
    books = [[v[p] for v in list(parts.values())[:ENTRIES]] for p in range(PARTS)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(books[p]))

    for _ in range(ROUNDS):
        for p in range(PARTS):
            members = {}
            for v in parts.values():
                members.setdefault(nearest(p, v[p])[1], []).append(v[p])
            for k, m in members.items():
                books[p][k] = [sum(column) // len(m) for column in zip(*m)]
    found = {i: [nearest(p, v[p]) for p in range(PARTS)] for i, v in parts.items()}
    return {i: (bytes(k for _, k in f), sum(e for e, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("n,dims", [(150, 16), (5, 8)])
def test_codes_match_a_plain_version(spark, small_batches, n, dims):
    rows = vectors(n, dims)
    coded, entries = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(3))
    expected, books = plain(rows)
    assert coded.columns == ["vec_id", "row", "code", "error"]
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == expected
    assert vector_codes.listed(entries) == ",".join(str(x) for b in books for e in b for x in e)


def test_no_vectors_give_no_codes(spark):
    coded, entries = vector_codes.compress(spark.createDataFrame([(1, None, "a", 7)], SCHEMA))
    assert coded.count() == 0 and vector_codes.listed(entries) == ""
