"""Forecasting each product's price in the latest crawl month from the months before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Forecasts to choose from: the median over this many of a product's latest monthly prices. One is its last price.
SPANS = (1, 2, 3, 6, 12, 1200)


def monthly_prices(cleaned: DataFrame) -> DataFrame:
    """The median discounted price of each product and crawl month: ``product_name, month, price``.

    ``month`` is a struct of year and month. Rows without a name, month or price are left out.
    """
    priced = cleaned.where("product_name is not null and crawl_year is not null and crawl_month is not null and current_discounted_price is not null")
    month = F.struct("crawl_year", "crawl_month").alias("month")
    return priced.groupBy("product_name", month).agg(F.median("current_discounted_price").alias("price"))


def _median_of_last(prices: Column, months: Column) -> Column:
    """The median of the last ``months`` of an array of prices, oldest first."""
    recent = F.slice(prices, F.greatest(F.lit(1), F.size(prices) - months + 1), months)

    def middle(x: Column) -> Column:
        return (F.get(x, F.floor((F.size(x) - 1) / 2).cast("int")) + F.get(x, F.floor(F.size(x) / 2).cast("int"))) / 2

    return F.transform(F.array(F.array_sort(recent)), middle)[0]


def backtest(histories: DataFrame) -> DataFrame:
    """How each span in ``SPANS`` would have done: ``months`` and ``error``, the median absolute error.

    Every month of every product but its first is forecast from the months before it.
    """
    spans = F.explode(F.array(*map(F.lit, SPANS))).alias("months")
    trials = histories.select("prices", F.explode(F.sequence(F.lit(2), F.size("prices"))).alias("n"))
    trials = trials.select(F.slice("prices", 1, F.col("n") - 1).alias("known"), F.get("prices", F.col("n") - 1).alias("actual"), spans)
    missed = F.abs(_median_of_last(F.col("known"), F.col("months")) - F.col("actual"))
    return trials.groupBy("months").agg(F.median(missed).alias("error"))


def forecast_prices(cleaned: DataFrame) -> tuple[DataFrame, int]:
    """``product_name, predicted_price`` for every product seen before the latest month, and the span chosen.

    Products differ in how steady their prices are, and single months hold misread ones, so a median over
    several months can beat the last price. Which span does is learnt by forecasting the earlier months; at
    equal errors the shortest wins. The latest month has no part in any of it.
    """
    months = monthly_prices(cleaned)
    past = months.where(F.col("month") < months.agg(F.max("month")).scalar())
    histories = past.groupBy("product_name").agg(F.array_sort(F.collect_list(F.struct("month", "price"))).alias("h"))
    histories = histories.select("product_name", F.col("h.price").alias("prices"))
    best = backtest(histories.where(F.size("prices") > 1)).orderBy("error", "months").first()
    span = best.months if best else SPANS[0]
    return histories.select("product_name", _median_of_last(F.col("prices"), F.lit(span)).alias("predicted_price")), span


def forecast_errors(cleaned: DataFrame, forecast: DataFrame) -> DataFrame:
    """One row: ``products`` seen in the latest month and before it, and the median absolute errors of the
    ``forecast`` and of taking each product's ``last_price``."""
    months = monthly_prices(cleaned)
    latest = months.agg(F.max("month")).scalar()
    before = months.where(F.col("month") < latest).groupBy("product_name").agg(F.max_by("price", "month").alias("last_price"))
    actual = months.where(F.col("month") == latest).join(before, "product_name").join(forecast, "product_name")
    return actual.agg(
        F.count("*").alias("products"),
        F.median(F.abs(F.col("predicted_price") - F.col("price"))).alias("forecast"),
        F.median(F.abs(F.col("last_price") - F.col("price"))).alias("last_price"),
    )
