"""Questions about how prices and discounts move over time, with their SQL."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import forecast, timelines
from shelfwise.operators.cleaning import clean_raw_rows
from shelfwise.plans.duck_sql import cleaned_sql
from shelfwise.sources.tables import read_table

log = logging.getLogger(__name__)


def price_against_last_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each newly delivered observation with the product's last stored price, to spot jumps before merging."""
    new = clean_raw_rows(read_table(spark, data_dir, "listing_rows"))
    return timelines.price_against_last_stored(new, read_table(spark, data_dir, "transformed_listings"))


PRICE_AGAINST_LAST_STORED_SQL = f"""
WITH stored AS (
  SELECT product_name, collected_at, MIN(current_discounted_price) AS price FROM transformed_listings
  WHERE collected_at IS NOT NULL AND current_discounted_price IS NOT NULL GROUP BY 1, 2)
SELECT n.product_name, n.collected_at, n.current_discounted_price AS price,
       s.collected_at AS last_stored_at, s.price AS last_stored_price
FROM ({cleaned_sql()}) AS n
ASOF LEFT JOIN stored AS s ON s.product_name = n.product_name AND s.collected_at < n.collected_at
WHERE n.product_name IS NOT NULL AND n.collected_at IS NOT NULL
"""


def overlapping_discount_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each listing's discount periods coincide with those of others in its category."""
    return timelines.overlapping_discount_periods(read_table(spark, data_dir, "transformed_listings"))


OVERLAPPING_DISCOUNT_PERIODS_SQL = """
WITH t AS (
  SELECT category, product_name, collected_at, MAX(discount_flag) AS d FROM transformed_listings
  WHERE category IS NOT NULL AND product_name IS NOT NULL AND collected_at IS NOT NULL GROUP BY ALL),
r AS (SELECT *, SUM(1 - d) OVER (PARTITION BY category, product_name ORDER BY collected_at) AS run FROM t),
p AS (SELECT category, product_name, run, MIN(collected_at) AS s, MAX(collected_at) AS e FROM r WHERE d = 1 GROUP BY ALL),
o AS (SELECT p.category, p.product_name, p.run, COUNT(q.s) AS others
      FROM p LEFT JOIN p AS q ON q.category = p.category AND q.product_name <> p.product_name AND q.s <= p.e AND q.e >= p.s
      GROUP BY ALL)
SELECT category, product_name, COUNT(*) AS periods, COUNT(*) FILTER (others > 0) AS overlapping_periods,
       CAST(SUM(others) AS BIGINT) AS overlaps
FROM o GROUP BY ALL
"""


def verify_discount_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each advertised discount against the lowest price the product had in the 30 days before."""
    return timelines.verify_discount_claims(read_table(spark, data_dir, "transformed_listings"))


VERIFY_DISCOUNT_CLAIMS_SQL = """
WITH t AS (
  SELECT product_name, collected_at, MIN(current_discounted_price) AS price, MAX(discount_flag) AS d FROM transformed_listings
  WHERE product_name IS NOT NULL AND collected_at IS NOT NULL AND current_discounted_price IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, MIN(price) OVER (PARTITION BY product_name ORDER BY collected_at
             RANGE BETWEEN INTERVAL 720 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS low FROM t)
SELECT product_name, collected_at, price, low AS lowest_prior_price,
       CASE WHEN low IS NULL THEN 'unknown' WHEN price < low THEN 'genuine' ELSE 'not genuine' END AS verdict
FROM l WHERE d = 1
"""


def review_growth_by_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each product's reviews grow after discounted and after other observations."""
    return timelines.review_growth_by_discount(read_table(spark, data_dir, "transformed_listings"))


REVIEW_GROWTH_BY_DISCOUNT_SQL = """
WITH t AS (
  SELECT product_name, collected_at, MAX(number_of_reviews) AS n, MAX(discount_flag) = 1 AS d FROM transformed_listings
  WHERE product_name IS NOT NULL AND collected_at IS NOT NULL AND number_of_reviews IS NOT NULL GROUP BY 1, 2),
s AS (SELECT product_name, d, (LEAD(n) OVER w - n) / (epoch_us(LEAD(collected_at) OVER w) - epoch_us(collected_at)) * 86400000000 AS g
      FROM t WINDOW w AS (PARTITION BY product_name ORDER BY collected_at))
SELECT product_name, COUNT(*) FILTER (d) AS discounted_steps, COUNT(*) FILTER (NOT d) AS other_steps,
       MEDIAN(g) FILTER (d) AS discounted_growth, MEDIAN(g) FILTER (NOT d) AS other_growth
FROM s WHERE g IS NOT NULL GROUP BY 1
"""


def forecast_product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's forecast price in the latest month; logs its error and that of the last price."""
    cleaned = read_table(spark, data_dir, "transformed_listings")
    prices, months = forecast.forecast_prices(cleaned)
    errors = forecast.forecast_errors(cleaned, prices).first()
    log.info("forecast from the last %d months, median errors: %s", months, errors)
    print(f"price forecast over {errors.products} products: median error {errors.forecast}, of the last price {errors.last_price}")
    return prices
