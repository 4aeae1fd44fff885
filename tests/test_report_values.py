"""Reports on small tables whose results are worked out by hand."""

import datetime as dt

import pytest

from shelfwise.operators import reports
from shelfwise.operators.joins import salted_join
from shelfwise.plans.jobs import run_cleaning

SCHEMA = "product_name string, category string, current_discounted_price double, collected_at timestamp"


def _day(n):
    return dt.datetime(2025, 1, n)


def test_equal_prices_are_no_change(spark):
    rows = [("a", "c", 0.1, _day(1))] * 3 + [("a", "c", 0.1, _day(2))] + [("a", "c", x, _day(3)) for x in (0.1, 0.1, 0.1 + 1e-17)]
    rows += [("a", "c", 0.2, _day(4)), ("a", "c", 0.0, _day(5)), ("a", "c", 1.0, _day(6)), ("b", "c", 5.0, _day(1)), ("b", "c", None, _day(2))]
    got = reports.price_change_events(spark.createDataFrame(rows, SCHEMA)).orderBy("collected_at").collect()
    assert [r.collected_at for r in got] == [_day(4), _day(5), _day(6)]
    assert [(r.previous_price, r.price) for r in got] == [(pytest.approx(0.1), 0.2), (0.2, 0.0), (0.0, 1.0)]
    assert [r.change_pct for r in got] == [pytest.approx(100.0), pytest.approx(-100.0), None]


def test_nothing_without_prices_is_left_out(spark):
    rows = [("a", "none", None, None), ("b", "one", 3.0, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    quartiles = {r.category: (r.priced_rows, r.p25, r.p50, r.p75) for r in reports.approx_category_price_quantiles(df).collect()}
    assert quartiles == {"none": (0, None, None, None), "one": (1, 3.0, 3.0, 3.0)}
    (volatility,) = reports.price_volatility_by_product(df).collect()
    assert (volatility.product_name, volatility.observations, volatility.stddev_price) == ("b", 1, None)


def test_price_outliers(spark):
    rows = [(f"p{k}", "c", float(k), None) for k in range(1, 10)] + [("high", "c", 100.0, None), ("low", "c", -90.0, None)]
    rows += [("alone", None, 7.0, None), ("free", "d", None, None)]
    got = reports.price_outliers_by_category(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.product_name, r.side, r.q1, r.q3) for r in got) == [("high", "high", 2.5, 7.5), ("low", "low", 2.5, 7.5)]


def test_category_history(spark):
    rows = [
        ("a", "Toys", 1.0, _day(1)), ("a", "toys", 1.0, _day(2)), ("a", "Garden", 1.0, _day(3)), ("a", "Art", 1.0, _day(3)),
        ("a", "TOYS", 1.0, _day(4)), ("a", None, 1.0, _day(5)), ("b", "Z", 1.0, None), ("b", "Y", 1.0, None), ("c", None, 1.0, _day(1)),
        (None, "x", 1.0, _day(1)),
    ]
    got = reports.product_category_history(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, [
        ("a", "toys", _day(1), _day(3), False), ("a", "art", _day(3), _day(4), False), ("a", "toys", _day(4), None, True),
        ("b", "y", None, None, True), ("c", None, None, None, True),
    ]))


def test_salted_join_is_a_plain_join(spark):
    left = spark.createDataFrame([(k, "hot" if k % 2 else None) for k in range(1000)], "v int, k string")
    right = spark.createDataFrame([("hot", 1), (None, 2), ("cold", 3)], "key string, w int")
    got = salted_join(left, right, "k", "key")
    assert got.columns == ["v", "k", "key", "w"]
    assert sorted((r.v, r.w) for r in got.collect()) == [(k, 1 if k % 2 else 2) for k in range(1000)]


def test_delivery_without_scrape_times_is_written_whole(spark, tmp_path):
    columns = ["product_name", "category", "current_discounted_price", "listed_price", "rating", "number_of_reviews", "about_product", "product_url", "image_url"]
    rows = [(" a ", "c", "$2.00", "$3.00", "4.6", "1", "", "u", "i"), ("a", "c", "$2.00", "$3.00", "4.6", "1", None, "u2", "i"), ("a", "c", "$2.00", "$3.00", "4.6", "1", "", "u", "i")]
    for part in (rows, rows[:1]):
        df = spark.createDataFrame(part, ", ".join(f"{c} string" for c in columns))
        layer = run_cleaning(spark, df, str(tmp_path / "layer"))
        assert "crawl_year" not in layer.columns and "collected_at" not in layer.columns
        assert [r.discount_amount for r in layer.collect()] == [1.0] * (2 if len(part) == 3 else 1)
