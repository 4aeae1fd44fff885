"""The price forecast: no worse than the last price, and blind to the month it forecasts."""

from statistics import median

from pyspark.sql import functions as F

from shelfwise.operators.forecast import backtest, forecast_errors, forecast_prices, monthly_prices
from shelfwise.sources.tables import read_table


def test_no_worse_than_the_last_price(spark, data_root):
    cleaned = read_table(spark, f"{data_root}/sf0.1", "transformed_listings")
    prices, _ = forecast_prices(cleaned)
    errors = forecast_errors(cleaned, prices).first()
    assert errors.products >= 100 and errors.forecast <= errors.last_price
    assert prices.where("predicted_price is null").count() == 0


def test_latest_month_has_no_influence(spark, sf001):
    cleaned = read_table(spark, sf001, "transformed_listings")
    latest = monthly_prices(cleaned).agg(F.max("month")).first()[0]
    now = (F.col("crawl_year") == latest[0]) & (F.col("crawl_month") == latest[1])
    price = F.when(now, F.rand(1) * 1000).otherwise(F.col("current_discounted_price"))
    changed = cleaned.withColumn("current_discounted_price", F.when(F.col("current_discounted_price").isNotNull(), price))
    before, after = (sorted(map(tuple, forecast_prices(x)[0].collect())) for x in (cleaned, changed))
    assert before == after


def test_backtest_against_a_loop(spark):
    histories = [[1.0, 9.0, 1.0, 1.5], [4.0, 5.0], [3.0, 3.0, 30.0, 3.0, 3.0, 4.0, 2.0]]
    got = {r.months: r.error for r in backtest(spark.createDataFrame([(h,) for h in histories], "prices array<double>")).collect()}
    for months, error in got.items():
        assert error == median(abs(median(h[:n][-months:]) - h[n]) for h in histories for n in range(1, len(h)))


def test_tables_without_enough_months(spark, sf001):
    cleaned = read_table(spark, sf001, "transformed_listings")
    for few in (cleaned.limit(0), cleaned.where("crawl_year = 2024 and crawl_month = 2")):
        prices, span = forecast_prices(few)
        assert prices.collect() == [] and span == 1
