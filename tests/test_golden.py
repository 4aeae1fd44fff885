"""A seven-row delivery written as CSV, through cleaning, the star and the ten standing reports."""

import math

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import reports as R
from shelfwise.operators.cleaning import clean_listings
from shelfwise.operators.layers import replace_months
from shelfwise.operators.star import audit_star_keys, split_star
from shelfwise.plans.reports import standing_answers
from shelfwise.sources.files import read_cleaned, read_raw_csv, write_partitioned

# Made-up listings for the test; the second copy differs only by padding, the third only by URL.
GOLDEN_CSV = """\
 Product Name ,Category,Current/Discounted Price,Listed Price,Rating,Number of Reviews,Collected At,About Product,Product URL,Image URL
Lamp Best Seller,Home,$80.00,$100.00,4.5,"1,200",2025-08-01 10:00:00,Bright,u1,i1
  Lamp Best Seller ,Home,$80.00,$100.00,4.5,"1,200",2025-08-01 10:00:00,Bright,u1,i1
Lamp Best Seller,Home,$80.00,$100.00,4.5,"1,200",2025-08-01 10:00:00,Bright,u2,i1
SPONSORED Cable,Tech,$10.00,No Discount,3.5,30,2025-08-15 00:00:00,,u3,i3
SPONSORED Cable,Office,$12.00,$10.00,2.5,,2025-09-01 00:00:00,Long,u4,i4
Desk,Office,,$0.00,,5,not a date," ",u5,i5
,Tech,"$1,000.00","$2,000.00",4.6 out of 5 stars,7,2025-09-30 23:59:59,é,u6,i6
"""

SECOND_CSV = """\
Product Name,Category,Current/Discounted Price,Listed Price,Rating,Number of Reviews,Collected At,About Product,Product URL,Image URL
Chair,Office,$40.00,$50.00,4.0,10,2025-09-10 00:00:00,Tall,u7,i7
Mug,Home,$5.00,$6.00,3.0,3,2025-10-02 00:00:00,Blue,u8,i8
"""


@pytest.fixture(scope="module")
def cleaned(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("golden")
    (d / "delivery.csv").write_text(GOLDEN_CSV, encoding="utf-8")
    return clean_listings(read_raw_csv(spark, str(d / "delivery.csv"))).cache()


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-4))


def test_fact_rows(cleaned):
    rows = sorted(
        (tuple(r) for r in split_star(cleaned)["fact_sales"].collect()),
        key=lambda r: (r[0] is None, r[0] or "", r[8] or 0, r[1] or 0),
    )
    assert [r[0] for r in rows] == ["Desk", "Lamp Best Seller", "Lamp Best Seller", "SPONSORED Cable", "SPONSORED Cable", None]
    desk = rows[0]
    assert desk[1:] == (None, 0.0, None, 5.0, None, 0, "Poor", None, None)
    nameless = rows[-1]
    assert nameless[1:] == (1000.0, 2000.0, 4.65, 7.0, 1000.0, 1, "Excellent", 2025, 9)
    lengths = {r.product_name: r.about_product_length for r in cleaned.collect()}
    assert lengths["Desk"] is None and lengths[None] == 1 and lengths["Lamp Best Seller"] == 6


def test_dimensions_and_audit(cleaned):
    star = split_star(cleaned)
    assert star["dim_product"].count() == 5
    assert star["dim_date"].count() == 3
    audit = dict(audit_star_keys(star).collect())
    assert audit == {
        "dim_product_duplicate_keys": 1, "dim_product_null_keys": 1, "dim_date_duplicate_keys": 0,
        "dim_date_null_keys": 1, "fact_orphan_products": 0, "fact_orphan_dates": 0,
    }


def test_audit_of_a_star_with_gaps(spark):
    star = {
        "dim_product": spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x"), (None, "x"), (None, None)], "product_name string, category string"),
        "dim_date": spark.createDataFrame([(2025, 1), (2025, None), (None, None)], "crawl_year int, crawl_month int"),
    }
    sold = [("a", 2025, 1, 2), ("c", 2025, 1, 3), ("c", 2025, 2, 1), (None, None, 1, 5), ("b", 2024, 1, 4)]
    fact = spark.createDataFrame(sold, "product_name string, crawl_year int, crawl_month int, n long")
    want = {
        "dim_product_duplicate_keys": 1, "dim_product_null_keys": 2, "dim_date_duplicate_keys": 0,
        "dim_date_null_keys": 2, "fact_orphan_products": 4, "fact_orphan_dates": 5,
    }
    assert dict(audit_star_keys(star | {"fact_sales": fact}, F.col("n")).collect()) == want
    rows = fact.select("*", F.explode(F.sequence(F.lit(1), "n")))
    assert dict(audit_star_keys(star | {"fact_sales": rows}).collect()) == want


def test_standing_answers_equal_the_single_reports(cleaned):
    star = split_star(cleaned)
    fact, dim = star["fact_sales"], star["dim_product"]
    joined = {"best_seller_trends", "sponsored_vs_organic"}
    names = [
        "product_popularity", "rating_distribution", "price_by_rating", "discount_effectiveness", "price_extremes",
        "duplicate_listings", "average_discount_pct", "monthly_snapshot", *joined,
    ]
    answers = standing_answers(cleaned).collect()
    assert {r.question for r in answers} == set(names)

    def rounded(row):
        return repr([round(x, 6) if isinstance(x, float) else x for x in row])

    for name in names:
        report = getattr(R, name)(fact, dim) if name in joined else getattr(R, name)(fact)
        own = [r for r in answers if r.question == name]
        assert sorted(rounded(r[c] for c in report.columns) for r in own) == sorted(map(rounded, report.collect())), name
        others = set(answers[0].asDict()) - {"question", *report.columns}
        assert all(r[c] is None for r in own for c in others), name


def test_reports(cleaned):
    star = split_star(cleaned)
    fact, dim = star["fact_sales"], star["dim_product"]
    assert [r.number_of_reviews for r in R.product_popularity(fact).collect()] == [1200, 1200, 30, 7, 5, None]
    assert R.product_popularity(fact, nulls="largest").collect()[0].number_of_reviews is None
    assert [tuple(r) for r in R.best_seller_trends(fact, dim).collect()] == [("Home", 2)]
    shares = {r.rating_bucket: (r.product_count, r.pct_share) for r in R.rating_distribution(fact).collect()}
    assert shares == {"Excellent": (3, 50.0), "Good": (1, 16.67), "Average": (1, 16.67), "Poor": (1, 16.67)}
    by_rating = {r[0]: (r[1], r[2]) for r in R.price_by_rating(fact).collect()}
    assert close(by_rating["Excellent"][0], 386.6667) and close(by_rating["Excellent"][1], 733.3333)
    assert by_rating["Good"][1] is None and by_rating["Poor"] == (None, 0.0)
    eff = {r[0]: tuple(r[1:]) for r in R.discount_effectiveness(fact).collect()}
    assert close(eff[1][0], 386.6667) and eff[1][2] == 3 and eff[0] == (11.0, 5.0, 3)
    spon = {r[0]: (r[1], r[2]) for r in R.sponsored_vs_organic(fact, dim).collect()}
    assert spon["Sponsored"] == (3.0, 30.0) and spon["Organic"][0] == 4.5 and close(spon["Organic"][1], 801.6667)
    assert R.price_extremes(fact).count() == 12
    assert [tuple(r) for r in R.duplicate_listings(fact).collect()] == [("Lamp Best Seller", 100.0, 2)]
    assert R.average_discount_pct(fact).collect()[0][0] == 17.5
    snap = [tuple(r) for r in R.monthly_snapshot(fact).collect()]
    assert [s[:3] for s in snap] == [(2025, 8, 3), (2025, 9, 2), (None, None, 1)]
    assert close(snap[0][3], 4.1667) and close(snap[1][4], 506.0) and snap[2][3:] == (None, None)


def test_average_discount_pct_one_row_when_empty(spark, cleaned):
    empty = cleaned.where(F.lit(False))
    assert [tuple(r) for r in R.average_discount_pct(empty).collect()] == [(None,)]


def test_second_delivery_replaces_only_its_months(spark, cleaned, tmp_path):
    layer = str(tmp_path / "transformed")
    write_partitioned(cleaned, layer)
    (tmp_path / "second.csv").write_text(SECOND_CSV, encoding="utf-8")
    batch = clean_listings(read_raw_csv(spark, str(tmp_path / "second.csv")))
    write_partitioned(batch, layer)
    stored = read_cleaned(spark, layer)
    per_month = {(r[0], r[1]): r[2] for r in stored.groupBy("crawl_year", "crawl_month").count().collect()}
    assert per_month == {(2025, 8): 3, (2025, 9): 1, (2025, 10): 1, (None, None): 1}
    merged = replace_months(cleaned, batch)
    assert sorted(map(str, merged.collect())) == sorted(map(str, stored.collect()))
    write_partitioned(batch, layer)
    assert read_cleaned(spark, layer).count() == 6


def test_header_collision_is_an_error(spark):
    from shelfwise.operators.cleaning import normalize_headers

    df = spark.createDataFrame([("a", "b")], ["Product Name", "product_name"])
    with pytest.raises(ValueError):
        normalize_headers(df)


def test_star_needs_its_columns(cleaned):
    with pytest.raises(ValueError, match="category"):
        split_star(cleaned.drop("category"))


def test_month_filter_prunes_partitions(spark, cleaned, tmp_path):
    layer = str(tmp_path / "transformed")
    write_partitioned(cleaned, layer)
    df = read_cleaned(spark, layer).where((F.col("crawl_year") == 2025) & (F.col("crawl_month") == 8))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(crawl_year" in plan and "(crawl_month#" in plan
    assert df.count() == 3


def test_quoted_multiline_values_and_rename(spark, tmp_path):
    # Made-up delivery: a description with an embedded line break and quotes, and a title
    # column under another header name.
    text = (
        'Title,Category,Current/Discounted Price,Listed Price,Rating,Number of Reviews,Collected At,About Product,'
        'Product URL,Image URL\n'
        'Kettle,Home,$20.00,$25.00,4.0,12,2025-07-01 08:00:00,"Fast ""boil""\nSteel",u9,i9\n'
    )
    (tmp_path / "d.csv").write_text(text, encoding="utf-8")
    raw = read_raw_csv(spark, str(tmp_path / "d.csv"), multiLine=True, escape='"')
    row = clean_listings(raw, rename={"title": "product_name"}).collect()[0]
    assert row.product_name == "Kettle"
    assert row.about_product == 'Fast "boil"\nSteel' and row.about_product_length == 17
    assert (row.crawl_year, row.crawl_month, row.discount_amount, row.discount_flag) == (2025, 7, 5.0, 1)


def test_infer_schema_is_opt_in(spark, tmp_path):
    (tmp_path / "n.csv").write_text("Listed Price\n10000000\n", encoding="utf-8")
    assert dict(read_raw_csv(spark, str(tmp_path / "n.csv")).dtypes)["Listed Price"] == "string"
    assert dict(read_raw_csv(spark, str(tmp_path / "n.csv"), infer_schema=True).dtypes)["Listed Price"] == "int"
