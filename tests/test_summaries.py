"""Answers from stored month summaries against the rows themselves."""

from math import ceil

import pytest

from shelfwise.operators.layers import layer_changes
from shelfwise.operators.summaries import summarize_months, summarize_spans
from shelfwise.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_every_span_within_its_bounds(spark, data_root, folder):
    cleaned = read_table(spark, f"{data_root}/{folder}", "transformed_listings")
    rows = [((r[0], r[1]), r[2], r[3]) for r in cleaned.where("crawl_year is not null and crawl_month is not null").select(
        "crawl_year", "crawl_month", "product_name", "current_discounted_price").collect()]
    months = sorted({m for m, _, _ in rows})
    spans = {((r[0], r[1]), (r[2], r[3])): r for r in summarize_spans(summarize_months(cleaned)).collect()}
    assert set(spans) == {(a, b) for a in months for b in months if a <= b}
    for (first, last), r in spans.items():
        prices = sorted(p for m, _, p in rows if first <= m <= last and p is not None)
        names = {n for m, n, _ in rows if first <= m <= last and n is not None}
        assert r.priced_rows == len(prices)
        assert abs(r.distinct_products - len(names)) <= 0.05 * len(names)
        for q, price in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            rank, slack = ceil(q * len(prices)), ceil(0.01 * len(prices))
            near = prices[max(0, rank - slack - 1) : rank + slack]
            assert price in near


def test_month_without_prices(spark):
    rows = [(2025, 1, "a", None), (2025, 1, None, None), (2025, 2, "a", 3.0), (None, None, "b", 1.0)]
    months = summarize_months(spark.createDataFrame(rows, "crawl_year int, crawl_month int, product_name string, current_discounted_price double"))
    got = sorted(tuple(r) for r in summarize_spans(months).collect())
    assert got[0] == (2025, 1, 2025, 1, 0, 1, None, None, None)
    assert got[1] == (2025, 1, 2025, 2, 1, 1, 3.0, 3.0, 3.0)


def test_layer_compared_with_itself(spark, sf001):
    cleaned = read_table(spark, sf001, "transformed_listings")
    assert layer_changes(cleaned, cleaned).count() == 0
    once = layer_changes(cleaned, cleaned.unionByName(cleaned.limit(1)))
    assert [(r.change, r.copies) for r in once.collect()] == [("added", 1)]
