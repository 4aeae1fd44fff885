"""Near-duplicate vectors against a full comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm.vector_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def _expected(rows, cosine=0.93):
    ids = [r[0] for r in rows]
    labels = np.array([-1 if r[2] is None else r[2] for r in rows])
    unit = np.array([r[1] for r in rows], dtype=np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= cosine) & (labels[:, None] == labels) & (labels >= 0)
    np.fill_diagonal(linked, False)
    component = np.array(ids)
    for _ in ids:
        component = np.minimum(component, np.where(linked, component, 1 << 60).min(axis=1))
    return {k: (n, c) for k, n, c in zip(ids, linked.sum(axis=1).tolist(), component.tolist())}


def _clusters(seed, count=60, dims=24):
    random = np.random.default_rng(seed)
    rows = []
    for k in range(count):
        centre = random.normal(size=dims)
        for _ in range(random.integers(1, 30 if k else 300)):  # the first group is large
            rows.append((len(rows), (centre + random.normal(size=dims) * 0.12).tolist(), int(k % 4), "clash"))
    return rows


@pytest.mark.parametrize("block_size", [40, 1500])
def test_links_found_and_none_invented(spark, block_size):
    rows = _clusters(block_size)
    got = {r.id: (r.n_links, r.component) for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), block_size=block_size).collect()}
    want = _expected(rows)
    assert set(got) == set(want) and all(got[k][0] <= want[k][0] for k in want)
    assert sum(n for n, _ in got.values()) >= 0.95 * sum(n for n, _ in want.values())
    assert sum(got[k][1] == want[k][1] for k in want) >= 0.95 * len(want)


@pytest.mark.parametrize("lists", [500, 2500])
def test_links_found_with_many_lists(spark, lists):
    """Evenly spread pairs, those close to the threshold apart from the nearer ones."""
    random, count, dims = np.random.default_rng(8), 20_000, 64
    first, other = random.normal(size=(2, count, dims))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= (first * other).sum(axis=1, keepdims=True) * first
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    cosine = np.where(np.arange(count) % 2, 0.932, 0.97)[:, None]
    second = cosine * first + np.sqrt(1 - cosine**2) * other
    rows = [(2 * k + j, v[k].tolist(), 1, "") for k in range(count) for j, v in enumerate((first, second))]
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), lists=lists).where("n_links > 0 and id % 2 = 0")
    linked = np.array([r.id // 2 for r in found.collect()])
    near, close = (linked % 2 == 0).sum() / (count / 2), (linked % 2 == 1).sum() / (count / 2)
    assert near >= 0.99 and close >= 0.98, f"found {near:.4f} at cosine 0.97 and {close:.4f} at 0.932"


def test_equal_vectors_are_searched_once(spark):
    """A hundred thousand copies of one vector, one of them under another label, and three near it."""
    count, base = 100_000, [1.0] * 16
    rows = spark.range(count).select(F.col("id").alias("vec_id"), F.lit(base).cast("array<float>").alias("embedding"), F.lit(1).alias("label"))
    others = [(count, base, 2), (count + 1, [1.1] + base[1:], 1), (count + 2, [1.1] + base[1:], 1), (count + 3, [-1.0] + base[1:], 1)]
    rows = rows.unionByName(spark.createDataFrame(others, "vec_id long, embedding array<float>, label int"))
    got = near_duplicate_vectors(rows).groupBy("n_links", "component").agg(F.count("*").alias("n"), F.max("id").alias("last")).collect()
    assert sorted(map(tuple, got)) == [(0, count, 1, count), (0, count + 3, 1, count + 3), (count + 1, 0, count + 2, count + 2)]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 2), (4, [1.0, 0.0], None), (5, [1.0, 0.0], None), (6, None, 1),
        (7, [0.0, 0.0], 1), (8, [nan, 1.0], 1), (9, [inf, 1.0], 1), (10, [None, 1.0], 1), (11, [1.0], 1), (12, [], 1),
        (2, [2.0, 0.0], 1), (13, [1e-30, 0.0], 1), (14, [-1.0, 0.0], 1),
    ]
    df = spark.createDataFrame([(*r, "") for r in rows], SCHEMA)
    got = {r.id: (r.n_links, r.component) for r in near_duplicate_vectors(df).collect()}
    linked = {1: (2, 1), 2: (2, 1), 13: (2, 1)}
    assert got == {k: linked.get(k, (0, k)) for k in range(1, 15)}
    assert near_duplicate_vectors(df.limit(0)).collect() == []
