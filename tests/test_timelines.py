"""Joins and totals in the order of time, against plain loops, with one product that holds most rows."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.timelines import as_of_join, overlapping_discount_periods, running_totals

START = datetime(2025, 3, 28)


def _rows(count, seed):
    random.seed(seed)
    names = ["hot"] * 8 + ["a", "b", None]
    times = [START + timedelta(hours=random.randrange(24 * 9)) for _ in range(40)] + [None]
    return [(random.choice(names), random.choice(times), random.choice([1, 2, 3, None])) for _ in range(count)]


@pytest.mark.parametrize("unit", ["hour", "day", "month"])
def test_as_of_join_against_a_loop(spark, unit):
    left, right = _rows(200, 1), _rows(60, 2)
    got = as_of_join(
        spark.createDataFrame(left, "name string, at timestamp, value int"),
        spark.createDataFrame(right, "name string, seen timestamp, price int"), ["name"], "at", "seen", unit,
    )
    want = []
    for name, at, value in left:
        before = [(seen, price is not None, price or 0, price) for n, seen, price in right if n == name and seen and at and seen < at]
        last = max(before, default=None)
        want.append((name, at, value, last and (name, last[0], last[3])))
    assert sorted(repr((r.name, r.at, r.value, r.last and tuple(r.last))) for r in got.collect()) == sorted(map(repr, want))


@pytest.mark.parametrize("unit", ["hour", "month"])
def test_running_totals_against_a_loop(spark, unit):
    rows = [(n, at, k, (v or 0) * k) for k, (n, at, v) in enumerate(_rows(150, 3)) if at]
    got = running_totals(spark.createDataFrame(rows, "name string, at timestamp, k int, v long"), ["name"], ["at", "k"], ["v"], unit)
    want = [(n, at, k, sum(x for m, t, j, x in rows if m == n and (t, j) <= (at, k))) for n, at, k, _ in rows]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))


def test_frequent_product_is_dealt_to_several_tasks(spark):
    """One product over 60 days must not end up in one partition."""
    rows = spark.range(6000).select(F.lit("hot").alias("name"), (F.lit(START) + F.make_dt_interval(hours=F.col("id") % 1440)).alias("at"))
    joined = as_of_join(rows, rows.distinct(), ["name"], "at", "at")
    assert joined.count() == 6000
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(name" in plan and "_slice" in plan.split("hashpartitioning(name")[1].split("\n")[0]


def test_periods_that_touch_overlap(spark):
    rows = [
        ("toys", "a", 1, 1), ("toys", "a", 2, 1), ("toys", "a", 2, 0), ("toys", "a", 3, 0), ("toys", "a", 5, 1),
        ("toys", "b", 2, 1), ("toys", "b", 3, 0), ("toys", "c", 5, 1), ("toys", "c", 5, 1), ("toys", "d", 4, 1), ("toys", "e", 1, 0),
        ("books", "a", 2, 1), (None, "a", 2, 1), ("toys", None, 2, 1), ("toys", "a", None, 1),
    ]
    rows = [(c, n, d and START + timedelta(days=d), flag) for c, n, d, flag in rows]
    got = overlapping_discount_periods(spark.createDataFrame(rows, "category string, product_name string, collected_at timestamp, discount_flag int"))
    assert {tuple(r) for r in got.collect()} == {
        ("toys", "a", 2, 2, 2), ("toys", "b", 1, 1, 1), ("toys", "c", 1, 1, 1), ("toys", "d", 1, 0, 0), ("books", "a", 1, 0, 0),
    }
