"""Counts that must agree across layers and reports."""

from pyspark.sql import functions as F

from shelfwise.operators import reports as R
from shelfwise.operators.cleaning import clean_raw_rows
from shelfwise.operators.star import split_star
from shelfwise.sources.tables import read_table


def test_counts_agree(spark, sf001):
    raw = read_table(spark, sf001, "listing_rows")
    cleaned = clean_raw_rows(raw).cache()
    star = split_star(cleaned)
    n = cleaned.count()
    assert star["fact_sales"].count() == n <= raw.count()
    fact = star["fact_sales"]
    assert R.rating_distribution(fact).agg(F.sum("product_count")).collect()[0][0] == n
    assert R.discount_effectiveness(fact).agg(F.sum("product_count")).collect()[0][0] == n
    assert R.monthly_snapshot(fact).agg(F.sum("total_products")).collect()[0][0] == n
    levels = {r.level: r.total for r in R.price_rollup_category_month(cleaned).groupBy("level").agg(F.sum("rows").alias("total")).collect()}
    assert set(levels.values()) == {n}
    firsts = R.new_products_per_month(cleaned).agg(F.sum("new_products")).collect()[0][0]
    named = cleaned.where(F.col("product_name").isNotNull() & F.col("crawl_month").isNotNull())
    assert firsts == named.select("product_name").distinct().count()
    cleaned.unpersist()
