"""Codes and codebooks against the same steps in plain integers, each part compared with every entry."""

import random
from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from shelfwise.llm.vector_codes import choose_pivots, compress_vectors, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, vec string, error double"


def _expected(rows, parts, entries, rounds, scale):
    """The rule in plain Python, for vectors whose length is a multiple of ``parts``."""
    rows = [r for r in rows if r[1] and all(x is not None and isfinite(x) for x in r[1])]
    rows.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = len(rows[0][1]) // parts
    cut = [[[floor(scale * x) for x in r[1][p * width : (p + 1) * width]] for p in range(parts)] for r in rows]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for c in cut:
                members.setdefault(nearest(c[p], book)[1], []).append(c[p])
            books[p] = [[sum(x) // len(x) for x in zip(*members[k])] if k in members else e for k, e in enumerate(book)]
    found = [[nearest(c[p], books[p]) for p in range(parts)] for c in cut]
    return [(r[0], r[2], bytes(k for _, k in f), sum(d for d, _ in f)) for r, f in zip(rows, found)], books


def _random_rows(count, dimensions):
    random.seed(dimensions)
    values = [-1.0, -0.75, -0.004, 0.0, 0.003, 0.5, 0.75]
    rows = [[random.choice(values) if k % 3 else random.gauss(0, 1) for _ in range(dimensions)] for k in range(count)]
    rows = [np.float32(x).tolist() for x in rows]
    return [(k * 3 % count, x, random.choice([1, 2, None])) for k, x in enumerate(rows)]


@pytest.mark.parametrize(("count", "dimensions", "parts", "entries"), [(400, 16, 4, 16), (700, 64, 16, 64), (5, 8, 4, 16)])
def test_against_plain_integers(spark, count, dimensions, parts, entries):
    rows = _random_rows(count, dimensions)
    rows += [rows[0], (None, rows[1][1], 1)]
    odd = [(900, None, 1), (901, [nan] * dimensions, 1), (902, [inf] * dimensions, 1), (903, [None] * dimensions, 1), (904, [1.0], 1), (905, [], 1)]
    df = spark.createDataFrame([(*r, "x", 0.5) for r in rows + odd], SCHEMA).repartition(7)
    coded, books = compress_vectors(df, parts=parts, entries=entries)
    want, want_books = _expected(rows, parts, entries, 2, 256)
    assert books.tolist() == want_books
    got = [(r.id, r.label and int(r.label), bytes(r.codes), r.error) for r in coded.collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_bounds_never_lose_the_nearest_entry():
    rng = np.random.default_rng(3)
    for spread in (3, 200, 1 << 25):
        points = rng.integers(-spread, spread, (3000, 4))
        entries = rng.integers(-spread, spread, (64, 4))
        pivots = choose_pivots(entries)
        to_pivots = np.sqrt(((points[:, None] - pivots[None]) ** 2).sum(axis=2)).astype(np.float32)
        nearest, squared = nearest_entries(points, to_pivots, pivots, entries)
        every = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
        assert (nearest == every.argmin(axis=1)).all() and (squared == every.min(axis=1)).all()


def test_length_that_does_not_divide(spark):
    rows = [(k, [float(k)] * 5, 1, "x", 0.5) for k in range(20)]
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2, entries=32, rounds=1)
    assert books.shape == (2, 20, 3)
    assert {r.error for r in coded.collect()} == {0}


def test_empty_table(spark):
    coded, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert coded.collect() == [] and books.size == 0
