"""Small summaries of each crawl month, stored once and merged to answer questions about any span of months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Sizes of the sketches. Distinct names are estimated with a standard error of 0.6 %, and the rank of a
#: quantile is off by 0.2 % or so; up to these sizes, both are exact.
LG_NAMES, PRICES = 15, 1600


def summarize_months(cleaned: DataFrame) -> DataFrame:
    """One row per dated crawl month: ``priced_rows``, a sketch of its product ``names`` and one of its ``prices``.

    A month's summary takes some hundred kilobytes at most, however many rows it has.
    """
    dated = cleaned.where("crawl_year is not null and crawl_month is not null")
    return dated.groupBy("crawl_year", "crawl_month").agg(
        F.count("current_discounted_price").alias("priced_rows"),
        F.theta_sketch_agg("product_name", LG_NAMES).alias("names"),
        F.kll_sketch_agg_double("current_discounted_price", PRICES).alias("prices"),
    )


def summarize_spans(months: DataFrame) -> DataFrame:
    """Answer every span of months from stored summaries, single months included.

    Returns ``from_year, from_month, to_year, to_month``, the exact ``priced_rows``, an estimate of ``distinct_products``, and
    the price quartiles ``p25, p50, p75``, NULL without priced rows.
    """
    month = F.struct("crawl_year", "crawl_month")
    until = Window.orderBy("crawl_year", "crawl_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    since = Window.orderBy("crawl_year", "crawl_month").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # The calendar is short: one row per month. Each month belongs to the spans that start by it and end after it.
    calendar = months.select("crawl_year", "crawl_month", F.collect_list(month).over(until).alias("starts"), F.collect_list(month).over(since).alias("ends"))
    spans = calendar.select("crawl_year", "crawl_month", F.explode("starts").alias("first"), "ends").select("*", F.explode("ends").alias("last")).drop("ends")
    merged = months.join(spans, ["crawl_year", "crawl_month"]).groupBy("first", "last").agg(
        F.sum("priced_rows").alias("priced_rows"),
        F.theta_union_agg("names", LG_NAMES).alias("names"),
        F.kll_merge_agg_double(F.when(F.col("priced_rows") > 0, F.col("prices")), PRICES).alias("prices"),
    )
    quartiles = [
        F.when(F.col("priced_rows") > 0, F.kll_sketch_get_quantile_double("prices", F.lit(q / 100))).alias(f"p{q}") for q in (25, 50, 75)
    ]
    return merged.select(
        F.col("first.crawl_year").alias("from_year"), F.col("first.crawl_month").alias("from_month"),
        F.col("last.crawl_year").alias("to_year"), F.col("last.crawl_month").alias("to_month"),
        "priced_rows", F.theta_sketch_estimate("names").alias("distinct_products"), *quartiles,
    )
