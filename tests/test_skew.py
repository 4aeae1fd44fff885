"""Skew-aware operators against plain pandas computations on a built, skewed table.

One product holds a third of the rows over many days; a name sits under two categories;
rows repeat exactly; names, prices and times can be NULL.
"""

import datetime as dt
import math
import random

import pandas as pd
import pytest

from shelfwise.operators import reports as R
from shelfwise.operators.star import dim_product
from shelfwise.schema import CLEANED_SCHEMA


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    base = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    names = ["HOT Best Seller Cable"] + [f"item {i}" for i in range(40)] + ["Sponsored lamp", "SPONSORED best seller mug"]
    rows = []
    for i in range(3000):
        name = names[0] if i % 3 == 0 else rnd.choice(names[1:] + [None])
        cat = "Electronics" if name == names[0] else rnd.choice(["Home", "Toys", None])
        if name == "item 3":
            cat = rnd.choice(["Home", "Garden"])
        t = base + dt.timedelta(hours=rnd.randrange(0, 24 * 90)) if rnd.random() > 0.05 else None
        price = round(rnd.choice([9.99, 10.49, 11.0, 12.5, 0.0]) + rnd.randrange(0, 3), 2) if rnd.random() > 0.1 else None
        rating = rnd.choice([None, 3.0, 4.2, 4.8])
        reviews = float(rnd.randrange(0, 500)) if rnd.random() > 0.1 else None
        y, m = (t.year, t.month) if t else (None, None)
        row = (name, cat, price, 20.0, rating, reviews, t, None, None, 0, "Poor", None, y, m)
        rows.append(row)
        if i % 50 == 0:
            rows.append(row)
    df = spark.createDataFrame(rows, CLEANED_SCHEMA).cache()
    pdf = pd.DataFrame(rows, columns=[f.name for f in CLEANED_SCHEMA.fields])
    return df, pdf


def _same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, float):
        return b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _rows_equal(got, want):
    assert len(got) == len(want)
    for k in want:
        assert k in got, k
        assert all(_same(x, y) for x, y in zip(got[k], want[k])), (k, got[k], want[k])


def test_price_change_events(skewed):
    df, pdf = skewed
    p = pdf.dropna(subset=["product_name", "collected_at", "current_discounted_price"])
    points = p.groupby(["product_name", "collected_at"])["current_discounted_price"].mean().reset_index()
    want = {}
    for name, g in points.sort_values("collected_at").groupby("product_name"):
        prev = None
        for t, price in zip(g["collected_at"], g["current_discounted_price"]):
            if prev is not None and price != prev:
                want[(name, pd.Timestamp(t).to_pydatetime().replace(tzinfo=None))] = (
                    prev, price, (price - prev) / prev * 100 if prev != 0 else None)
            prev = price
    got = {
        (r.product_name, r.collected_at): (r.previous_price, r.price, r.change_pct)
        for r in R.price_change_events(df).collect()
    }
    _rows_equal(got, want)


def test_dimension_joins_fan_out_per_category(skewed):
    df, pdf = skewed
    dims = pdf[["product_name", "category"]].drop_duplicates().dropna(subset=["product_name"])
    joined = pdf.dropna(subset=["product_name"]).merge(dims, on="product_name", suffixes=("", "_dim"))
    best = joined[joined["product_name"].str.lower().str.contains("best seller")]
    want = best.groupby("category_dim", dropna=False).size().to_dict()
    got = {r.category: r.bestseller_count for r in R.best_seller_trends(df, dim_product(df)).collect()}
    assert {(None if isinstance(k, float) else k): v for k, v in want.items()} == got
    label = joined["product_name"].str.lower().str.contains("sponsored").map({True: "Sponsored", False: "Organic"})
    agg = joined.assign(label=label).groupby("label")[["rating", "number_of_reviews"]].mean()
    got = {r.listing_type: (r.avg_rating, r.avg_reviews) for r in R.sponsored_vs_organic(df, dim_product(df)).collect()}
    for key, (rating, reviews) in got.items():
        assert math.isclose(rating, agg.loc[key, "rating"]) and math.isclose(reviews, agg.loc[key, "number_of_reviews"])


def test_latest_and_cheapest_per_product(skewed):
    df, pdf = skewed
    named = pdf.dropna(subset=["product_name", "collected_at"])
    last = named.groupby("product_name")["collected_at"].max()
    at_last = named[named["collected_at"] == named["product_name"].map(last)]
    want = at_last.groupby("product_name")[["current_discounted_price", "rating", "number_of_reviews"]].max()
    got = {r.product_name: (r.latest_price, r.latest_rating, r.latest_reviews) for r in R.latest_listing_per_product(df).collect()}
    assert set(got) == set(want.index)
    for name, vals in got.items():
        assert all(_same(a, None if pd.isna(b) else float(b)) for a, b in zip(vals, want.loc[name]))
    priced = pdf.dropna(subset=["product_name", "current_discounted_price"])
    low = priced.groupby("product_name")["current_discounted_price"].min()
    at_min = priced[priced["current_discounted_price"] == priced["product_name"].map(low)]
    counts = at_min.groupby("product_name").size()
    got = {r.product_name: (r.min_price, r.times_at_min) for r in R.cheapest_observation_per_product(df).collect()}
    assert got == {n: (low[n], counts[n]) for n in low.index}
