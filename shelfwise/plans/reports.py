"""Reports over the cleaned layer (``transformed_listings``).

The fact table is the cleaned layer's ten fact columns, one row per cleaned row, so the
standing reports read the cleaned layer directly and build ``dim_product`` from it where a
question joins the dimension.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators import reports as ops
from shelfwise.operators.star import dim_product, fact_sales
from shelfwise.sources.tables import read_table

CLEANED_TABLE = "transformed_listings"


def cleaned_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CLEANED_TABLE)


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_sales(cleaned_layer(spark, data_dir))


# --- the ten standing questions --------------------------------------------------------

ANSWER_COLUMNS = {
    "question": "string", "product_name": "string", "number_of_reviews": "double", "category": "string",
    "bestseller_count": "bigint", "rating_bucket": "string", "product_count": "bigint", "pct_share": "double",
    "avg_discounted_price": "double", "avg_listed_price": "double", "discount_flag": "int", "listing_type": "string",
    "avg_rating": "double", "avg_reviews": "double", "current_discounted_price": "double", "listed_price": "double",
    "variants": "bigint", "avg_discount_pct": "double", "crawl_year": "int", "crawl_month": "int",
    "total_products": "bigint", "avg_price": "double",
}


#: The standing questions about groups of rows: what they group by, and which figures they give.
GROUP_QUESTIONS = {
    "rating_distribution": (["rating_bucket"], ["product_count", "pct_share"]),
    "price_by_rating": (["rating_bucket"], ["avg_discounted_price", "avg_listed_price"]),
    "discount_effectiveness": (["discount_flag"], ["avg_discounted_price", "avg_listed_price", "product_count"]),
    "monthly_snapshot": (["crawl_year", "crawl_month"], ["total_products", "avg_rating", "avg_price"]),
}


def _group_answers(fact: DataFrame) -> DataFrame:
    """The answers to all of ``GROUP_QUESTIONS`` from one pass over the fact rows."""
    sets = [list(x) for x in dict.fromkeys(tuple(keys) for keys, _ in GROUP_QUESTIONS.values())]
    keys = list(dict.fromkeys(c for x in sets for c in x))
    total, price = F.count(F.lit(1)), F.avg("current_discounted_price")
    groups = fact.groupingSets(sets, *keys).agg(
        F.grouping_id().alias("grouping"), total.alias("product_count"), total.alias("total_products"),
        price.alias("avg_discounted_price"), price.alias("avg_price"), F.avg("listed_price").alias("avg_listed_price"),
        F.avg("rating").alias("avg_rating"),
    )
    of_all = F.sum("product_count").over(Window.partitionBy("grouping"))
    groups = groups.withColumn("pct_share", F.round(F.lit(100.0) * F.col("product_count") / of_all, 2))

    def answer(name: str, by: list[str], figures: list[str]) -> Column:
        # A key's bit in the grouping number is set where the key is not grouped by.
        number = int("".join("0" if c in by else "1" for c in keys), 2)
        columns = [(F.col(c) if c in by or c in figures else F.lit(None)).cast(ANSWER_COLUMNS[c]).alias(c) for c in groups.columns if c != "grouping"]
        return F.when(F.col("grouping") == number, F.struct(F.lit(name).alias("question"), *columns))

    answers = F.array(*(answer(name, by, figures) for name, (by, figures) in GROUP_QUESTIONS.items()))
    return groups.select(F.inline(F.array_compact(answers)))


def standing_answers(cleaned: DataFrame) -> DataFrame:
    """The answers to all ten questions over one cleaned layer, each row marked with its question.

    Columns that an answer does not have are NULL.
    """
    fact, products = fact_sales(cleaned), dim_product(cleaned)
    answers = {
        "product_popularity": ops.product_popularity(fact),
        "best_seller_trends": ops.best_seller_trends(fact, products),
        "sponsored_vs_organic": ops.sponsored_vs_organic(fact, products),
        "price_extremes": ops.price_extremes(fact),
        "duplicate_listings": ops.duplicate_listings(fact),
        "average_discount_pct": ops.average_discount_pct(fact),
    }
    marked = [_group_answers(fact), *(df.withColumn("question", F.lit(name)) for name, df in answers.items())]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), marked)
    return together.select(*(F.col(c).cast(kind).alias(c) for c, kind in ANSWER_COLUMNS.items()))


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most reviewed fact rows."""
    return ops.product_popularity(_fact(spark, data_dir))


PRODUCT_POPULARITY_SQL = """
SELECT product_name, number_of_reviews FROM transformed_listings
ORDER BY number_of_reviews DESC NULLS LAST, product_name ASC NULLS LAST LIMIT 10
"""


def best_seller_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-seller fact rows per category, joined through dim_product."""
    cleaned = cleaned_layer(spark, data_dir)
    return ops.best_seller_trends(fact_sales(cleaned), dim_product(cleaned))


BEST_SELLER_TRENDS_SQL = """
WITH dp AS (SELECT DISTINCT product_name, category FROM transformed_listings)
SELECT dp.category, COUNT(*) AS bestseller_count
FROM transformed_listings f JOIN dp ON f.product_name = dp.product_name
WHERE contains(lower(dp.product_name), 'best seller')
GROUP BY dp.category ORDER BY bestseller_count DESC, dp.category ASC NULLS LAST
"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and percentage share per rating bucket."""
    return ops.rating_distribution(_fact(spark, data_dir))


RATING_DISTRIBUTION_SQL = """
SELECT rating_bucket, COUNT(*) AS product_count,
       ROUND(100.0::DOUBLE * COUNT(*) / SUM(COUNT(*)) OVER (), 2) AS pct_share
FROM transformed_listings GROUP BY rating_bucket
"""


def price_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean discounted and listed price per rating bucket."""
    return ops.price_by_rating(_fact(spark, data_dir))


PRICE_BY_RATING_SQL = """
SELECT rating_bucket, AVG(current_discounted_price) AS avg_discounted_price, AVG(listed_price) AS avg_listed_price
FROM transformed_listings GROUP BY rating_bucket
"""


def discount_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean prices and rows for discounted against undiscounted rows."""
    return ops.discount_effectiveness(_fact(spark, data_dir))


DISCOUNT_EFFECTIVENESS_SQL = """
SELECT discount_flag, AVG(current_discounted_price) AS avg_discounted_price, AVG(listed_price) AS avg_listed_price,
       COUNT(*) AS product_count
FROM transformed_listings GROUP BY discount_flag
"""


def sponsored_vs_organic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and reviews of sponsored against organic joined rows."""
    cleaned = cleaned_layer(spark, data_dir)
    return ops.sponsored_vs_organic(fact_sales(cleaned), dim_product(cleaned))


SPONSORED_VS_ORGANIC_SQL = """
WITH dp AS (SELECT DISTINCT product_name, category FROM transformed_listings)
SELECT CASE WHEN contains(lower(dp.product_name), 'sponsored') THEN 'Sponsored' ELSE 'Organic' END AS listing_type,
       AVG(f.rating) AS avg_rating, AVG(f.number_of_reviews) AS avg_reviews
FROM transformed_listings f JOIN dp ON f.product_name = dp.product_name
GROUP BY 1
"""


def price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten dearest and ten cheapest fact rows."""
    return ops.price_extremes(_fact(spark, data_dir))


PRICE_EXTREMES_SQL = """
(SELECT product_name, current_discounted_price FROM transformed_listings
 ORDER BY current_discounted_price DESC NULLS LAST, product_name ASC NULLS LAST LIMIT 10)
UNION ALL
(SELECT product_name, current_discounted_price FROM transformed_listings
 ORDER BY current_discounted_price ASC NULLS LAST, product_name ASC NULLS LAST LIMIT 10)
"""


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(name, listed price) pairs seen more than once."""
    return ops.duplicate_listings(_fact(spark, data_dir))


DUPLICATE_LISTINGS_SQL = """
SELECT product_name, listed_price, COUNT(*) AS variants FROM transformed_listings
GROUP BY product_name, listed_price HAVING COUNT(*) > 1
"""


def average_discount_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean percentage discount where the listed price is positive."""
    return ops.average_discount_pct(_fact(spark, data_dir))


AVERAGE_DISCOUNT_PCT_SQL = """
SELECT AVG((listed_price - current_discounted_price) / listed_price * 100) AS avg_discount_pct
FROM transformed_listings WHERE listed_price > 0
"""


def monthly_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean rating and mean price per crawl month, oldest first."""
    return ops.monthly_snapshot(_fact(spark, data_dir))


MONTHLY_SNAPSHOT_SQL = """
SELECT crawl_year, crawl_month, COUNT(*) AS total_products, AVG(rating) AS avg_rating,
       AVG(current_discounted_price) AS avg_price
FROM transformed_listings GROUP BY crawl_year, crawl_month
ORDER BY crawl_year ASC NULLS LAST, crawl_month ASC NULLS LAST
"""


# --- category and month reports ---------------------------------------------------------


def monthly_category_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean rating and mean price per category and crawl month."""
    return ops.monthly_category_snapshot(cleaned_layer(spark, data_dir))


MONTHLY_CATEGORY_SNAPSHOT_SQL = """
SELECT category, crawl_year, crawl_month, COUNT(*) AS total_products, AVG(rating) AS avg_rating,
       AVG(current_discounted_price) AS avg_price
FROM transformed_listings GROUP BY category, crawl_year, crawl_month
"""


def category_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price range and means per category."""
    return ops.category_price_summary(cleaned_layer(spark, data_dir))


CATEGORY_PRICE_SUMMARY_SQL = """
SELECT category, COUNT(*) AS "rows", COUNT(current_discounted_price) AS priced_rows,
       MIN(current_discounted_price) AS min_price, MAX(current_discounted_price) AS max_price,
       AVG(current_discounted_price) AS avg_price, AVG(listed_price) AS avg_listed_price
FROM transformed_listings GROUP BY category
"""

_BEST = "coalesce(contains(lower(product_name), 'best seller'), false)"
_SPONSORED = "coalesce(contains(lower(product_name), 'sponsored'), false)"


def best_seller_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of best-seller rows."""
    return ops.best_seller_share_by_month(cleaned_layer(spark, data_dir))


BEST_SELLER_SHARE_BY_MONTH_SQL = f"""
SELECT crawl_year, crawl_month, COUNT(*) AS "rows", COUNT(*) FILTER (WHERE {_BEST}) AS best_seller_rows,
       (COUNT(*) FILTER (WHERE {_BEST}))::DOUBLE / COUNT(*) AS share
FROM transformed_listings GROUP BY crawl_year, crawl_month
"""


def sponsored_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sponsored rows per category, with sponsored and organic mean ratings."""
    return ops.sponsored_share_by_category(cleaned_layer(spark, data_dir))


SPONSORED_SHARE_BY_CATEGORY_SQL = f"""
SELECT category, COUNT(*) AS "rows", COUNT(*) FILTER (WHERE {_SPONSORED}) AS sponsored_rows,
       (COUNT(*) FILTER (WHERE {_SPONSORED}))::DOUBLE / COUNT(*) AS share,
       AVG(rating) FILTER (WHERE {_SPONSORED}) AS sponsored_avg_rating,
       AVG(rating) FILTER (WHERE NOT {_SPONSORED}) AS organic_avg_rating
FROM transformed_listings GROUP BY category
"""


def best_seller_rating_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-seller rows against the others on rating, reviews and price."""
    return ops.best_seller_rating_comparison(cleaned_layer(spark, data_dir))


BEST_SELLER_RATING_COMPARISON_SQL = f"""
SELECT CASE WHEN {_BEST} THEN 'Best Seller' ELSE 'Other' END AS label, COUNT(*) AS "rows",
       AVG(rating) AS avg_rating, AVG(number_of_reviews) AS avg_reviews, AVG(current_discounted_price) AS avg_price
FROM transformed_listings GROUP BY 1
"""

_PCT = "(listed_price - current_discounted_price) / listed_price * 100"
_USABLE = "listed_price > 0 AND current_discounted_price IS NOT NULL"


def category_discount_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how deeply each category is discounted."""
    return ops.category_discount_rate(cleaned_layer(spark, data_dir))


CATEGORY_DISCOUNT_RATE_SQL = f"""
SELECT category, COUNT(*) AS "rows", COUNT(*) FILTER (WHERE discount_flag = 1) AS discounted_rows,
       (COUNT(*) FILTER (WHERE discount_flag = 1))::DOUBLE / COUNT(*) AS discount_rate,
       AVG({_PCT}) FILTER (WHERE {_USABLE}) AS avg_discount_pct
FROM transformed_listings GROUP BY category
"""


def discount_vs_rating_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows by rating bucket and discount flag."""
    return ops.discount_vs_rating_crosstab(cleaned_layer(spark, data_dir))


DISCOUNT_VS_RATING_CROSSTAB_SQL = """
SELECT rating_bucket, discount_flag, COUNT(*) AS "rows", AVG(discount_amount) AS avg_discount_amount,
       COUNT(*)::DOUBLE / SUM(COUNT(*)) OVER (PARTITION BY rating_bucket) AS bucket_share
FROM transformed_listings GROUP BY rating_bucket, discount_flag
"""


def monthly_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating bucket shares per crawl month."""
    return ops.monthly_rating_distribution(cleaned_layer(spark, data_dir))


MONTHLY_RATING_DISTRIBUTION_SQL = """
SELECT crawl_year, crawl_month, rating_bucket, COUNT(*) AS "rows",
       ROUND(100.0::DOUBLE * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY crawl_year, crawl_month), 2) AS pct_share
FROM transformed_listings GROUP BY crawl_year, crawl_month, rating_bucket
"""


def description_length_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description length statistics per rating bucket."""
    return ops.description_length_by_rating(cleaned_layer(spark, data_dir))


DESCRIPTION_LENGTH_BY_RATING_SQL = """
SELECT rating_bucket, COUNT(*) AS "rows", COUNT(about_product_length) AS described_rows,
       AVG(about_product_length) AS avg_length, MIN(about_product_length) AS min_length,
       MAX(about_product_length) AS max_length
FROM transformed_listings GROUP BY rating_bucket
"""


def discount_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of percentage discount in ten-point bands."""
    return ops.discount_band_distribution(cleaned_layer(spark, data_dir))


DISCOUNT_BAND_DISTRIBUTION_SQL = f"""
SELECT CAST(floor({_PCT} / 10) * 10 AS BIGINT) AS band_start, COUNT(*) AS "rows",
       COUNT(*)::DOUBLE / SUM(COUNT(*)) OVER () AS share
FROM transformed_listings WHERE {_USABLE} GROUP BY 1
"""


def deepest_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten deepest percentage discounts."""
    return ops.deepest_discounts(cleaned_layer(spark, data_dir))


DEEPEST_DISCOUNTS_SQL = f"""
SELECT product_name, listed_price, current_discounted_price, {_PCT} AS discount_pct
FROM transformed_listings WHERE {_USABLE}
ORDER BY discount_pct DESC, product_name ASC NULLS LAST, current_discounted_price ASC LIMIT 10
"""


def rating_reviews_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of rating and review count per category."""
    return ops.rating_reviews_correlation(cleaned_layer(spark, data_dir))


RATING_REVIEWS_CORRELATION_SQL = """
SELECT category, COUNT(*) AS pairs,
       CASE WHEN COUNT(*) >= 2 AND var_pop(rating) > 0 AND var_pop(number_of_reviews) > 0
            THEN corr(rating, number_of_reviews) END AS correlation
FROM transformed_listings WHERE rating IS NOT NULL AND number_of_reviews IS NOT NULL
GROUP BY category
"""


def price_rollup_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean price with subtotals by category, year and month."""
    return ops.price_rollup_category_month(cleaned_layer(spark, data_dir))


PRICE_ROLLUP_CATEGORY_MONTH_SQL = """
SELECT CAST(CASE GROUPING(category, crawl_year, crawl_month) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END
            AS INTEGER) AS level,
       category, crawl_year, crawl_month, COUNT(*) AS "rows", AVG(current_discounted_price) AS avg_price
FROM transformed_listings GROUP BY ROLLUP (category, crawl_year, crawl_month)
"""


def category_month_of_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated rows per category and calendar month."""
    return ops.category_month_of_year_pivot(cleaned_layer(spark, data_dir))


CATEGORY_MONTH_OF_YEAR_PIVOT_SQL = (
    "SELECT category, "
    + ", ".join(f"COUNT(*) FILTER (WHERE crawl_month = {m}) AS m{m:02d}" for m in range(1, 13))
    + ', COUNT(*) AS total FROM transformed_listings WHERE crawl_month IS NOT NULL GROUP BY category'
)


def monthly_category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category mean price per month relative to its first month."""
    return ops.monthly_category_price_index(cleaned_layer(spark, data_dir))


MONTHLY_CATEGORY_PRICE_INDEX_SQL = """
WITH a AS (
  SELECT category, crawl_year, crawl_month, AVG(current_discounted_price) AS avg_price
  FROM transformed_listings
  WHERE crawl_year IS NOT NULL AND crawl_month IS NOT NULL AND current_discounted_price IS NOT NULL
  GROUP BY category, crawl_year, crawl_month),
b AS (SELECT *, FIRST_VALUE(avg_price) OVER (PARTITION BY category ORDER BY crawl_year, crawl_month) AS base_price FROM a)
SELECT category, crawl_year, crawl_month, avg_price, base_price,
       CASE WHEN base_price <> 0 THEN avg_price / base_price * 100 END AS "index"
FROM b
"""


def category_median_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact medians of discounted and listed price per category."""
    return ops.category_median_prices(cleaned_layer(spark, data_dir))


CATEGORY_MEDIAN_PRICES_SQL = """
SELECT category, COUNT(current_discounted_price) AS priced_rows,
       quantile_cont(current_discounted_price, 0.5) AS median_price,
       quantile_cont(listed_price, 0.5) AS median_listed_price
FROM transformed_listings GROUP BY category
"""


def approx_category_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles per category."""
    return ops.approx_category_price_quantiles(cleaned_layer(spark, data_dir))


def approx_distinct_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct product names per crawl month."""
    return ops.approx_distinct_products_per_month(cleaned_layer(spark, data_dir))


def price_outliers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows priced beyond three interquartile ranges of their category's quartiles."""
    return ops.price_outliers_by_category(cleaned_layer(spark, data_dir))


PRICE_OUTLIERS_BY_CATEGORY_SQL = """
WITH q AS (
  SELECT category, quantile_cont(current_discounted_price, 0.25) AS q1, quantile_cont(current_discounted_price, 0.75) AS q3
  FROM transformed_listings WHERE current_discounted_price IS NOT NULL GROUP BY category)
SELECT t.product_name, t.category, t.current_discounted_price, q.q1, q.q3,
       CASE WHEN t.current_discounted_price < q.q1 - 3 * (q.q3 - q.q1) THEN 'low' ELSE 'high' END AS side
FROM transformed_listings t JOIN q ON t.category IS NOT DISTINCT FROM q.category
WHERE t.current_discounted_price < q.q1 - 3 * (q.q3 - q.q1) OR t.current_discounted_price > q.q3 + 3 * (q.q3 - q.q1)
"""


# --- product reports --------------------------------------------------------------------


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most reviewed names per category."""
    return ops.top_products_per_category(cleaned_layer(spark, data_dir))


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH s AS (
  SELECT category, product_name, MAX(number_of_reviews) AS max_reviews FROM transformed_listings
  WHERE product_name IS NOT NULL AND number_of_reviews IS NOT NULL GROUP BY category, product_name),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY category ORDER BY max_reviews DESC, product_name ASC) AS rnk FROM s)
SELECT category, CAST(rnk AS INTEGER) AS rank, product_name, max_reviews FROM r WHERE rnk <= 10
"""


def names_in_several_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names listed under two or more categories."""
    return ops.names_in_several_categories(cleaned_layer(spark, data_dir))


NAMES_IN_SEVERAL_CATEGORIES_SQL = """
SELECT product_name, COUNT(DISTINCT category) AS categories, list_sort(list_distinct(list(category))) AS category_list,
       COUNT(*) AS "rows"
FROM transformed_listings WHERE product_name IS NOT NULL AND category IS NOT NULL
GROUP BY product_name HAVING COUNT(DISTINCT category) >= 2
"""


def overlong_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names longer than the warehouse's 255-character column."""
    return ops.overlong_product_names(cleaned_layer(spark, data_dir))


OVERLONG_PRODUCT_NAMES_SQL = """
SELECT product_name, CAST(length(product_name) AS INTEGER) AS name_length, COUNT(*) AS "rows"
FROM transformed_listings WHERE length(product_name) > 255 GROUP BY product_name
"""


def rating_out_of_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings outside 0 to 5 left by number parsing."""
    return ops.rating_out_of_range_report(cleaned_layer(spark, data_dir))


RATING_OUT_OF_RANGE_REPORT_SQL = """
SELECT rating, COUNT(*) AS "rows", MIN(product_name) AS example_name
FROM transformed_listings WHERE rating > 5 OR rating < 0 GROUP BY rating
"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price range per product name."""
    return ops.product_price_history(cleaned_layer(spark, data_dir))


PRODUCT_PRICE_HISTORY_SQL = """
SELECT product_name, crawl_year, crawl_month, COUNT(*) AS observations, MIN(current_discounted_price) AS min_price,
       MAX(current_discounted_price) AS max_price, AVG(current_discounted_price) AS avg_price
FROM transformed_listings
WHERE product_name IS NOT NULL AND crawl_year IS NOT NULL AND crawl_month IS NOT NULL
GROUP BY product_name, crawl_year, crawl_month
"""


def cheapest_observation_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest price per name, its count and first time."""
    return ops.cheapest_observation_per_product(cleaned_layer(spark, data_dir))


CHEAPEST_OBSERVATION_PER_PRODUCT_SQL = """
WITH r AS (SELECT * FROM transformed_listings WHERE product_name IS NOT NULL AND current_discounted_price IS NOT NULL),
m AS (SELECT product_name, MIN(current_discounted_price) AS min_price FROM r GROUP BY product_name)
SELECT m.product_name, m.min_price, COUNT(*) AS times_at_min, MIN(r.collected_at) AS first_at_min
FROM m JOIN r ON r.product_name = m.product_name AND r.current_discounted_price = m.min_price
GROUP BY m.product_name, m.min_price
"""


def latest_listing_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest observation per name."""
    return ops.latest_listing_per_product(cleaned_layer(spark, data_dir))


LATEST_LISTING_PER_PRODUCT_SQL = """
WITH r AS (SELECT * FROM transformed_listings WHERE product_name IS NOT NULL AND collected_at IS NOT NULL),
m AS (SELECT product_name, MAX(collected_at) AS last_seen FROM r GROUP BY product_name)
SELECT m.product_name, m.last_seen, MAX(r.current_discounted_price) AS latest_price, MAX(r.rating) AS latest_rating,
       MAX(r.number_of_reviews) AS latest_reviews
FROM m JOIN r ON r.product_name = m.product_name AND r.collected_at = m.last_seen
GROUP BY m.product_name, m.last_seen
"""


def product_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last observation and months seen per name."""
    return ops.product_first_last_seen(cleaned_layer(spark, data_dir))


PRODUCT_FIRST_LAST_SEEN_SQL = """
SELECT product_name, COUNT(*) AS "rows", MIN(collected_at) AS first_seen, MAX(collected_at) AS last_seen,
       COUNT(DISTINCT crawl_year * 100 + crawl_month) AS months_seen
FROM transformed_listings WHERE product_name IS NOT NULL GROUP BY product_name
"""


def new_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct and first-time names per crawl month."""
    return ops.new_products_per_month(cleaned_layer(spark, data_dir))


NEW_PRODUCTS_PER_MONTH_SQL = """
WITH r AS (SELECT DISTINCT product_name, crawl_year, crawl_month FROM transformed_listings
           WHERE product_name IS NOT NULL AND crawl_year IS NOT NULL AND crawl_month IS NOT NULL),
f AS (SELECT product_name, MIN(crawl_year * 100 + crawl_month) AS fm FROM r GROUP BY product_name)
SELECT r.crawl_year, r.crawl_month, COUNT(*) AS products,
       COUNT(*) FILTER (WHERE f.fm = r.crawl_year * 100 + r.crawl_month) AS new_products
FROM r JOIN f USING (product_name) GROUP BY r.crawl_year, r.crawl_month
"""


def products_gone_in_latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names seen in the prior month and not in the latest."""
    return ops.products_gone_in_latest_month(cleaned_layer(spark, data_dir))


PRODUCTS_GONE_IN_LATEST_MONTH_SQL = """
WITH r AS (SELECT product_name, crawl_year * 100 + crawl_month AS mk, collected_at FROM transformed_listings
           WHERE product_name IS NOT NULL AND crawl_year IS NOT NULL AND crawl_month IS NOT NULL),
b AS (SELECT MAX(mk) AS latest FROM r),
p AS (SELECT MAX(mk) AS prior FROM r, b WHERE r.mk < b.latest)
SELECT product_name, MAX(collected_at) AS last_seen FROM r GROUP BY product_name
HAVING bool_or(mk = (SELECT prior FROM p)) AND NOT bool_or(mk = (SELECT latest FROM b))
"""


def review_growth_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month review growth per name."""
    return ops.review_growth_by_product(cleaned_layer(spark, data_dir))


REVIEW_GROWTH_BY_PRODUCT_SQL = """
WITH m AS (
  SELECT product_name, crawl_year, crawl_month, MAX(number_of_reviews) AS reviews FROM transformed_listings
  WHERE product_name IS NOT NULL AND crawl_year IS NOT NULL AND crawl_month IS NOT NULL AND number_of_reviews IS NOT NULL
  GROUP BY product_name, crawl_year, crawl_month)
SELECT product_name, crawl_year, crawl_month, reviews,
       LAG(reviews) OVER w AS previous_reviews, reviews - LAG(reviews) OVER w AS growth
FROM m WINDOW w AS (PARTITION BY product_name ORDER BY crawl_year, crawl_month)
"""


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times at which a product's price changes."""
    return ops.price_change_events(cleaned_layer(spark, data_dir))


PRICE_CHANGE_EVENTS_SQL = """
WITH p AS (
  SELECT product_name, collected_at,
         CASE WHEN MIN(current_discounted_price) = MAX(current_discounted_price) THEN MIN(current_discounted_price)
              ELSE AVG(current_discounted_price) END AS price FROM transformed_listings
  WHERE product_name IS NOT NULL AND collected_at IS NOT NULL AND current_discounted_price IS NOT NULL
  GROUP BY product_name, collected_at),
l AS (SELECT *, LAG(price) OVER (PARTITION BY product_name ORDER BY collected_at) AS previous_price FROM p)
SELECT product_name, collected_at, previous_price, price,
       CASE WHEN previous_price <> 0 THEN (price - previous_price) / previous_price * 100 END AS change_pct
FROM l WHERE abs(price - previous_price) > 1e-9 * greatest(abs(price), abs(previous_price))
"""


# --- pricing trends ---------------------------------------------------------------------


def price_volatility_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price spread per product name over its priced observations."""
    return ops.price_volatility_by_product(cleaned_layer(spark, data_dir))


PRICE_VOLATILITY_BY_PRODUCT_SQL = """
SELECT product_name, COUNT(*) AS observations, MIN(current_discounted_price) AS min_price,
       MAX(current_discounted_price) AS max_price, AVG(current_discounted_price) AS avg_price,
       stddev_samp(current_discounted_price) AS stddev_price,
       CASE WHEN AVG(current_discounted_price) <> 0
            THEN stddev_samp(current_discounted_price) / AVG(current_discounted_price) END AS coefficient_of_variation
FROM transformed_listings WHERE product_name IS NOT NULL AND current_discounted_price IS NOT NULL
GROUP BY product_name
"""


def category_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category mix of each crawl month."""
    return ops.category_monthly_share(cleaned_layer(spark, data_dir))


CATEGORY_MONTHLY_SHARE_SQL = """
SELECT crawl_year, crawl_month, category, COUNT(*) AS "rows",
       ROUND(100.0::DOUBLE * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY crawl_year, crawl_month), 2) AS pct_share
FROM transformed_listings GROUP BY crawl_year, crawl_month, category
"""


def monthly_discount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how deeply listings are discounted, month by month."""
    return ops.monthly_discount_trend(cleaned_layer(spark, data_dir))


MONTHLY_DISCOUNT_TREND_SQL = f"""
SELECT crawl_year, crawl_month, COUNT(*) AS "rows", COUNT(*) FILTER (WHERE discount_flag = 1) AS discounted_rows,
       (COUNT(*) FILTER (WHERE discount_flag = 1))::DOUBLE / COUNT(*) AS discount_rate,
       AVG({_PCT}) FILTER (WHERE {_USABLE}) AS avg_discount_pct
FROM transformed_listings GROUP BY crawl_year, crawl_month
"""


def listing_completeness_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows missing each key field, per category."""
    return ops.listing_completeness_by_category(cleaned_layer(spark, data_dir))


LISTING_COMPLETENESS_BY_CATEGORY_SQL = """
SELECT category, COUNT(*) AS "rows",
       AVG(CAST(current_discounted_price IS NULL AS DOUBLE)) AS missing_price,
       AVG(CAST(listed_price IS NULL AS DOUBLE)) AS missing_listed_price,
       AVG(CAST(rating IS NULL AS DOUBLE)) AS missing_rating,
       AVG(CAST(number_of_reviews IS NULL AS DOUBLE)) AS missing_reviews,
       AVG(CAST(collected_at IS NULL AS DOUBLE)) AS missing_collected_at,
       AVG(CAST(about_product IS NULL AS DOUBLE)) AS missing_description
FROM transformed_listings GROUP BY category
"""
