"""Reports over the cleaned layer and its fact table.

The first ten functions answer the warehouse's standing questions; the rest widen the same
reporting to categories, months and products. Every function takes DataFrames and returns a
lazy DataFrame.

Design notes for large inputs:

* One product may hold a large share of all rows. Joins with ``dim_product`` therefore run on
  per-name partial aggregates (one row per name), never on raw fact rows, and per-product
  windows run on per-(name, time) aggregates.
* Top-k uses ``orderBy(...).limit(k)`` (a take-ordered plan, no global sort); ranks within a
  category use ``row_number`` with a filter, which Spark limits per partition before the shuffle.
* Grand totals for shares and the latest months are scalar subqueries: one small job whose
  single value is inlined into the plan, with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.features import contains_marker, discount_pct
from shelfwise.operators.joins import salted_join
from shelfwise.schema import BEST_SELLER_MARKER, SPONSORED_MARKER


def _nulls(col: str, nulls: str, ascending: bool) -> Column:
    """Sort key for ``col``; ``nulls`` is "last", "first" or "largest" (NULL above every value)."""
    c = F.col(col)
    if nulls == "largest":
        nulls = "last" if ascending else "first"
    if ascending:
        return c.asc_nulls_last() if nulls == "last" else c.asc_nulls_first()
    return c.desc_nulls_last() if nulls == "last" else c.desc_nulls_first()


def _with_total(df: DataFrame, count_col: str, total_name: str = "_total") -> DataFrame:
    """Attach the sum of ``count_col`` over all rows as a column (a scalar subquery, no join)."""
    return df.withColumn(total_name, df.agg(F.sum(count_col)).scalar())


def _avg(col: str) -> Column:
    return F.avg(F.col(col)).cast("double")


# ---------------------------------------------------------------------------
# The ten standing questions
# ---------------------------------------------------------------------------


def product_popularity(fact: DataFrame, k: int = 10, nulls: str = "last") -> DataFrame:
    """The ``k`` most reviewed fact rows; a product can repeat. Ties break on name ascending."""
    return (
        fact.select("product_name", "number_of_reviews")
        .orderBy(_nulls("number_of_reviews", nulls, False), F.col("product_name").asc_nulls_last())
        .limit(k)
    )


def _name_counts(fact: DataFrame) -> DataFrame:
    """Fact rows per non-NULL name, with sums and counts of rating and reviews."""
    return (
        fact.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("rating").alias("rating_sum"),
            F.count("rating").alias("rating_n"),
            F.sum("number_of_reviews").alias("reviews_sum"),
            F.count("number_of_reviews").alias("reviews_n"),
        )
    )


def best_seller_trends(fact: DataFrame, products: DataFrame, marker: str = BEST_SELLER_MARKER) -> DataFrame:
    """Joined fact rows per category whose name contains ``marker`` in any case; largest first.

    A name listed under two categories counts its fact rows once per category, as the join
    with a dimension that is distinct on (name, category) does.
    """
    counts = _name_counts(fact.where(contains_marker("product_name", marker))).select("product_name", "n")
    dims = products.where(contains_marker("product_name", marker)).select("product_name", "category")
    return (
        counts.join(dims, "product_name")
        .groupBy("category")
        .agg(F.sum("n").cast("bigint").alias("bestseller_count"))
        .orderBy(F.col("bestseller_count").desc(), F.col("category").asc_nulls_last())
    )


def rating_distribution(fact: DataFrame) -> DataFrame:
    """Rows per rating bucket and their share of all rows in percent, to 2 places."""
    counts = fact.groupBy("rating_bucket").agg(F.count(F.lit(1)).alias("product_count"))
    return _with_total(counts, "product_count").select(
        "rating_bucket",
        "product_count",
        F.round(F.lit(100.0) * F.col("product_count") / F.col("_total"), 2).alias("pct_share"),
    )


def price_by_rating(fact: DataFrame) -> DataFrame:
    """Mean discounted and listed price per rating bucket (NULLs skipped)."""
    return fact.groupBy("rating_bucket").agg(
        _avg("current_discounted_price").alias("avg_discounted_price"),
        _avg("listed_price").alias("avg_listed_price"),
    )


def discount_effectiveness(fact: DataFrame) -> DataFrame:
    """Mean prices and row count for discounted (flag 1) and other (flag 0) rows."""
    return fact.groupBy("discount_flag").agg(
        _avg("current_discounted_price").alias("avg_discounted_price"),
        _avg("listed_price").alias("avg_listed_price"),
        F.count(F.lit(1)).alias("product_count"),
    )


def sponsored_vs_organic(fact: DataFrame, products: DataFrame, marker: str = SPONSORED_MARKER) -> DataFrame:
    """Mean rating and review count of joined rows labelled Sponsored (name holds ``marker``) or Organic."""
    per_name = _name_counts(fact)
    fanned = per_name.join(products.where(F.col("product_name").isNotNull()).select("product_name"), "product_name")
    label = F.when(contains_marker("product_name", marker), F.lit("Sponsored")).otherwise(F.lit("Organic"))
    return (
        fanned.groupBy(label.alias("listing_type"))
        .agg(
            F.try_divide(F.sum("rating_sum"), F.sum("rating_n")).alias("avg_rating"),
            F.try_divide(F.sum("reviews_sum"), F.sum("reviews_n")).alias("avg_reviews"),
        )
    )


def price_extremes(fact: DataFrame, k: int = 10, nulls: str = "last") -> DataFrame:
    """The ``k`` dearest and the ``k`` cheapest rows by discounted price, without a side label."""
    cols = fact.select("product_name", "current_discounted_price")
    name = F.col("product_name").asc_nulls_last()
    dear = cols.orderBy(_nulls("current_discounted_price", nulls, False), name).limit(k)
    cheap = cols.orderBy(_nulls("current_discounted_price", nulls, True), name).limit(k)
    return dear.unionByName(cheap)


def duplicate_listings(fact: DataFrame) -> DataFrame:
    """(name, listed price) groups with more than one row, across all months; NULLs group together."""
    return (
        fact.groupBy("product_name", "listed_price")
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") > 1)
    )


def average_discount_pct(fact: DataFrame) -> DataFrame:
    """Mean per-row percentage discount where the listed price is above 0; always one row."""
    return fact.where(F.col("listed_price") > 0).agg(F.avg(discount_pct()).alias("avg_discount_pct"))


def monthly_snapshot(fact: DataFrame) -> DataFrame:
    """Rows, mean rating and mean discounted price per crawl month, oldest first, undated last."""
    return (
        fact.groupBy("crawl_year", "crawl_month")
        .agg(
            F.count(F.lit(1)).alias("total_products"),
            _avg("rating").alias("avg_rating"),
            _avg("current_discounted_price").alias("avg_price"),
        )
        .orderBy(F.col("crawl_year").asc_nulls_last(), F.col("crawl_month").asc_nulls_last())
    )


# ---------------------------------------------------------------------------
# Category and month reports
# ---------------------------------------------------------------------------


def monthly_category_snapshot(cleaned: DataFrame) -> DataFrame:
    """Rows, mean rating and mean discounted price per (category, crawl month)."""
    return cleaned.groupBy("category", "crawl_year", "crawl_month").agg(
        F.count(F.lit(1)).alias("total_products"),
        _avg("rating").alias("avg_rating"),
        _avg("current_discounted_price").alias("avg_price"),
    )


def category_price_summary(cleaned: DataFrame) -> DataFrame:
    """Price range and averages per category."""
    p = "current_discounted_price"
    return cleaned.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(p).alias("priced_rows"),
        F.min(p).alias("min_price"),
        F.max(p).alias("max_price"),
        _avg(p).alias("avg_price"),
        _avg("listed_price").alias("avg_listed_price"),
    )


def best_seller_share_by_month(cleaned: DataFrame, marker: str = BEST_SELLER_MARKER) -> DataFrame:
    """Share of rows per crawl month whose name holds the best-seller marker."""
    flag = contains_marker("product_name", marker)
    return (
        cleaned.groupBy("crawl_year", "crawl_month")
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(flag, 1)).alias("best_seller_rows"))
        .withColumn("share", (F.col("best_seller_rows") / F.col("rows")).cast("double"))
    )


def sponsored_share_by_category(cleaned: DataFrame, marker: str = SPONSORED_MARKER) -> DataFrame:
    """Share of sponsored rows per category and mean rating of sponsored and other rows."""
    flag = contains_marker("product_name", marker)
    return (
        cleaned.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(flag, 1)).alias("sponsored_rows"),
            F.avg(F.when(flag, F.col("rating"))).alias("sponsored_avg_rating"),
            F.avg(F.when(~flag, F.col("rating"))).alias("organic_avg_rating"),
        )
        .select(
            "category",
            "rows",
            "sponsored_rows",
            (F.col("sponsored_rows") / F.col("rows")).cast("double").alias("share"),
            "sponsored_avg_rating",
            "organic_avg_rating",
        )
    )


def best_seller_rating_comparison(cleaned: DataFrame, marker: str = BEST_SELLER_MARKER) -> DataFrame:
    """Rows and mean rating, reviews and price for best-seller rows against all others."""
    label = F.when(contains_marker("product_name", marker), F.lit("Best Seller")).otherwise(F.lit("Other"))
    return cleaned.groupBy(label.alias("label")).agg(
        F.count(F.lit(1)).alias("rows"),
        _avg("rating").alias("avg_rating"),
        _avg("number_of_reviews").alias("avg_reviews"),
        _avg("current_discounted_price").alias("avg_price"),
    )


def category_discount_rate(cleaned: DataFrame) -> DataFrame:
    """How often each category's rows are discounted, and the mean percentage discount."""
    usable = (F.col("listed_price") > 0) & F.col("current_discounted_price").isNotNull()
    return (
        cleaned.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("discount_flag") == 1, 1)).alias("discounted_rows"),
            F.avg(F.when(usable, discount_pct())).alias("avg_discount_pct"),
        )
        .select(
            "category",
            "rows",
            "discounted_rows",
            (F.col("discounted_rows") / F.col("rows")).cast("double").alias("discount_rate"),
            "avg_discount_pct",
        )
    )


def discount_vs_rating_crosstab(cleaned: DataFrame) -> DataFrame:
    """Rows per (rating bucket, discount flag), mean discount amount and share of the bucket."""
    cells = cleaned.groupBy("rating_bucket", "discount_flag").agg(
        F.count(F.lit(1)).alias("rows"), _avg("discount_amount").alias("avg_discount_amount")
    )
    # At most (buckets x 2) rows, so a window over the bucket is tiny.
    per_bucket = Window.partitionBy("rating_bucket")
    return cells.withColumn("bucket_share", (F.col("rows") / F.sum("rows").over(per_bucket)).cast("double"))


def monthly_rating_distribution(cleaned: DataFrame) -> DataFrame:
    """Rating bucket shares per crawl month, in percent to 2 places."""
    cells = cleaned.groupBy("crawl_year", "crawl_month", "rating_bucket").agg(F.count(F.lit(1)).alias("rows"))
    month_total = cells.groupBy("crawl_year", "crawl_month").agg(F.sum("rows").alias("_month_rows"))
    month_total = month_total.withColumnRenamed("crawl_year", "_y").withColumnRenamed("crawl_month", "_m")
    joined = cells.join(
        month_total,
        [cells.crawl_year.eqNullSafe(month_total._y), cells.crawl_month.eqNullSafe(month_total._m)],
    ).drop("_y", "_m")
    return joined.select(
        "crawl_year",
        "crawl_month",
        "rating_bucket",
        "rows",
        F.round(F.lit(100.0) * F.col("rows") / F.col("_month_rows"), 2).alias("pct_share"),
    )


def description_length_by_rating(cleaned: DataFrame) -> DataFrame:
    """Description length statistics per rating bucket."""
    n = "about_product_length"
    return cleaned.groupBy("rating_bucket").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(n).alias("described_rows"),
        _avg(n).alias("avg_length"),
        F.min(n).alias("min_length"),
        F.max(n).alias("max_length"),
    )


def discount_band_distribution(cleaned: DataFrame, width: int = 10) -> DataFrame:
    """Histogram of per-row percentage discount in bands ``width`` points wide."""
    usable = cleaned.where((F.col("listed_price") > 0) & F.col("current_discounted_price").isNotNull())
    band = (F.floor(discount_pct() / F.lit(width)) * F.lit(width)).cast("bigint")
    bands = usable.groupBy(band.alias("band_start")).agg(F.count(F.lit(1)).alias("rows"))
    return _with_total(bands, "rows").select(
        "band_start", "rows", (F.col("rows") / F.col("_total")).cast("double").alias("share")
    )


def deepest_discounts(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest percentage discount."""
    usable = cleaned.where((F.col("listed_price") > 0) & F.col("current_discounted_price").isNotNull())
    return (
        usable.select(
            "product_name", "listed_price", "current_discounted_price", discount_pct().alias("discount_pct")
        )
        .orderBy(
            F.col("discount_pct").desc(),
            F.col("product_name").asc_nulls_last(),
            F.col("current_discounted_price").asc(),
        )
        .limit(k)
    )


def rating_reviews_correlation(cleaned: DataFrame) -> DataFrame:
    """Pearson correlation of rating and review count per category; NULL below 2 pairs or without variance."""
    both = cleaned.where(F.col("rating").isNotNull() & F.col("number_of_reviews").isNotNull())
    agg = both.groupBy("category").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.corr("rating", "number_of_reviews").alias("_r"),
        F.var_pop("rating").alias("_vx"),
        F.var_pop("number_of_reviews").alias("_vy"),
    )
    ok = (F.col("pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0) & ~F.isnan("_r")
    return agg.select("category", "pairs", F.when(ok, F.col("_r")).alias("correlation"))


def price_rollup_category_month(cleaned: DataFrame) -> DataFrame:
    """Rows and mean discounted price at four levels: month, year, category and grand total.

    Level 0 groups (category, year, month), 1 (category, year), 2 category and 3 nothing.
    NULLs in grouped columns are ordinary values; ungrouped columns are NULL.
    """
    gid_to_level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return (
        cleaned.rollup("category", "crawl_year", "crawl_month")
        .agg(
            F.grouping_id().alias("_gid"),
            F.count(F.lit(1)).alias("rows"),
            _avg("current_discounted_price").alias("avg_price"),
        )
        .select(
            gid_to_level.cast("int").alias("level"),
            "category",
            "crawl_year",
            "crawl_month",
            "rows",
            "avg_price",
        )
    )


def category_month_of_year_pivot(cleaned: DataFrame) -> DataFrame:
    """Dated rows per category, one count column per calendar month (m01..m12) and their total."""
    dated = cleaned.where(F.col("crawl_month").isNotNull())
    months = [F.count(F.when(F.col("crawl_month") == m, 1)).alias(f"m{m:02d}") for m in range(1, 13)]
    return dated.groupBy("category").agg(*months, F.count(F.lit(1)).alias("total"))


def monthly_category_price_index(cleaned: DataFrame) -> DataFrame:
    """Mean price per (category, month) relative to the category's earliest month, times 100."""
    priced = cleaned.where(F.col("crawl_year").isNotNull() & F.col("crawl_month").isNotNull())
    priced = priced.where(F.col("current_discounted_price").isNotNull())
    monthly = priced.groupBy("category", "crawl_year", "crawl_month").agg(
        _avg("current_discounted_price").alias("avg_price")
    )
    base = monthly.groupBy(F.col("category").alias("_cat")).agg(
        F.min(F.struct("crawl_year", "crawl_month", "avg_price")).getField("avg_price").alias("base_price")
    )
    joined = monthly.join(base, monthly.category.eqNullSafe(base._cat)).drop("_cat")
    return joined.withColumn(
        "index", F.when(F.col("base_price") != 0, F.col("avg_price") / F.col("base_price") * F.lit(100.0))
    )


def category_median_prices(cleaned: DataFrame) -> DataFrame:
    """Exact median of discounted and listed price per category (mean of the middle two when even).

    ``percentile`` keeps one count per distinct value and group, so memory follows distinct
    prices, not rows.
    """
    return cleaned.groupBy("category").agg(
        F.count("current_discounted_price").alias("priced_rows"),
        F.percentile("current_discounted_price", 0.5).alias("median_price"),
        F.percentile("listed_price", 0.5).alias("median_listed_price"),
    )


def approx_category_price_quantiles(cleaned: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of discounted price per category (rank error about n / ``accuracy``).

    A category without prices has NULL quartiles.
    """
    q = F.percentile_approx("current_discounted_price", [0.25, 0.5, 0.75], accuracy)
    return (
        cleaned.groupBy("category")
        .agg(F.count("current_discounted_price").alias("priced_rows"), q.alias("_q"))
        .select("category", "priced_rows", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))
    )


def approx_distinct_products_per_month(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows (exact) and an estimate of distinct product names per crawl month (HyperLogLog++)."""
    return cleaned.groupBy("crawl_year", "crawl_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("product_name", rsd).cast("bigint").alias("distinct_products"),
    )


def price_outliers_by_category(cleaned: DataFrame, fence: float = 3.0) -> DataFrame:
    """Rows whose discounted price lies beyond ``fence`` interquartile ranges from its category's quartiles.

    Quartiles interpolate linearly at position p * (n - 1). They are joined back to the rows with
    salted keys, so a category with very many rows is spread over many tasks.
    """
    p = "current_discounted_price"
    quart = cleaned.groupBy(F.col("category").alias("_cat")).agg(
        F.percentile(p, 0.25).alias("q1"), F.percentile(p, 0.75).alias("q3")
    ).where(F.col("q1").isNotNull())
    rows = cleaned.where(F.col(p).isNotNull()).select("product_name", "category", p)
    joined = salted_join(rows, quart, "category", "_cat").select("product_name", "category", p, "q1", "q3")
    iqr = F.col("q3") - F.col("q1")
    side = F.when(F.col(p) < F.col("q1") - F.lit(fence) * iqr, F.lit("low")).when(
        F.col(p) > F.col("q3") + F.lit(fence) * iqr, F.lit("high")
    )
    return joined.withColumn("side", side).where(F.col("side").isNotNull())


# ---------------------------------------------------------------------------
# Product reports
# ---------------------------------------------------------------------------


def top_products_per_category(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most reviewed names per category, scored by their largest review count."""
    scored = (
        cleaned.where(F.col("product_name").isNotNull() & F.col("number_of_reviews").isNotNull())
        .groupBy("category", "product_name")
        .agg(F.max("number_of_reviews").alias("max_reviews"))
    )
    w = Window.partitionBy("category").orderBy(F.col("max_reviews").desc(), F.col("product_name").asc())
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category", F.col("rank").cast("int"), "product_name", "max_reviews")
    )


def names_in_several_categories(cleaned: DataFrame) -> DataFrame:
    """Names found under two or more distinct categories, with the sorted category list."""
    pairs = (
        cleaned.where(F.col("product_name").isNotNull() & F.col("category").isNotNull())
        .groupBy("product_name", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        pairs.groupBy("product_name")
        .agg(
            F.count(F.lit(1)).alias("categories"),
            F.sort_array(F.collect_list("category")).alias("category_list"),
            F.sum("n").cast("bigint").alias("rows"),
        )
        .where(F.col("categories") >= 2)
    )


def overlong_product_names(cleaned: DataFrame, limit: int = 255) -> DataFrame:
    """Distinct names longer than ``limit`` characters, with their length and row count."""
    n = F.length("product_name")
    return (
        cleaned.where(n > limit)
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("product_name", F.length("product_name").cast("int").alias("name_length"), "rows")
    )


def rating_out_of_range_report(cleaned: DataFrame, low: float = 0.0, high: float = 5.0) -> DataFrame:
    """Distinct ratings outside [low, high], their row counts and the smallest name carrying each."""
    r = F.col("rating")
    return (
        cleaned.where((r > high) | (r < low))
        .groupBy("rating")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("product_name").alias("example_name"))
    )


def product_price_history(cleaned: DataFrame) -> DataFrame:
    """Discounted-price range and mean per (name, crawl month), for named and dated rows."""
    p = "current_discounted_price"
    return (
        cleaned.where(
            F.col("product_name").isNotNull() & F.col("crawl_year").isNotNull() & F.col("crawl_month").isNotNull()
        )
        .groupBy("product_name", "crawl_year", "crawl_month")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.min(p).alias("min_price"),
            F.max(p).alias("max_price"),
            _avg(p).alias("avg_price"),
        )
    )


def cheapest_observation_per_product(cleaned: DataFrame) -> DataFrame:
    """Lowest discounted price per name, how many rows carry it and its earliest scrape time."""
    p = "current_discounted_price"
    per_price = (
        cleaned.where(F.col("product_name").isNotNull() & F.col(p).isNotNull())
        .groupBy("product_name", p)
        .agg(F.count(F.lit(1)).alias("times_at_min"), F.min("collected_at").alias("first_at_min"))
    )
    best = per_price.groupBy("product_name").agg(F.min(F.struct(p, "times_at_min", "first_at_min")).alias("_m"))
    return best.select(
        "product_name",
        F.col("_m").getField(p).alias("min_price"),
        F.col("_m.times_at_min").alias("times_at_min"),
        F.col("_m.first_at_min").alias("first_at_min"),
    )


def latest_listing_per_product(cleaned: DataFrame) -> DataFrame:
    """Latest scrape time per name and the largest price, rating and reviews seen at that time."""
    at_time = (
        cleaned.where(F.col("product_name").isNotNull() & F.col("collected_at").isNotNull())
        .groupBy("product_name", "collected_at")
        .agg(
            F.max("current_discounted_price").alias("latest_price"),
            F.max("rating").alias("latest_rating"),
            F.max("number_of_reviews").alias("latest_reviews"),
        )
    )
    last = at_time.groupBy("product_name").agg(
        F.max_by(F.struct("latest_price", "latest_rating", "latest_reviews"), "collected_at").alias("_v"),
        F.max("collected_at").alias("last_seen"),
    )
    return last.select("product_name", "last_seen", "_v.latest_price", "_v.latest_rating", "_v.latest_reviews")


def product_first_last_seen(cleaned: DataFrame) -> DataFrame:
    """Rows, first and last scrape time and distinct crawl months per name."""
    per_month = (
        cleaned.where(F.col("product_name").isNotNull())
        .groupBy("product_name", "crawl_year", "crawl_month")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("collected_at").alias("first_seen"),
            F.max("collected_at").alias("last_seen"),
        )
    )
    dated = F.col("crawl_year").isNotNull() & F.col("crawl_month").isNotNull()
    return per_month.groupBy("product_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count(F.when(dated, 1)).alias("months_seen"),
    )


def _named_months(cleaned: DataFrame) -> DataFrame:
    return cleaned.where(
        F.col("product_name").isNotNull() & F.col("crawl_year").isNotNull() & F.col("crawl_month").isNotNull()
    )


def new_products_per_month(cleaned: DataFrame) -> DataFrame:
    """Distinct names per crawl month and how many of them appear for the first time."""
    nm = _named_months(cleaned).groupBy("product_name", "crawl_year", "crawl_month").agg(F.max("collected_at").alias("_t"))
    products = nm.groupBy("crawl_year", "crawl_month").agg(F.count(F.lit(1)).alias("products"))
    first = nm.groupBy("product_name").agg(F.min(F.struct("crawl_year", "crawl_month")).alias("_f"))
    new = first.groupBy(F.col("_f.crawl_year").alias("crawl_year"), F.col("_f.crawl_month").alias("crawl_month")).agg(
        F.count(F.lit(1)).alias("new_products")
    )
    return products.join(new, ["crawl_year", "crawl_month"], "left").select(
        "crawl_year", "crawl_month", "products", F.coalesce("new_products", F.lit(0)).cast("bigint").alias("new_products")
    )


def products_gone_in_latest_month(cleaned: DataFrame) -> DataFrame:
    """Names seen in the month before the latest crawl month but not in the latest one."""
    rows = _named_months(cleaned).withColumn("_mk", F.col("crawl_year") * 100 + F.col("crawl_month"))
    per_name_month = rows.groupBy("product_name", "_mk").agg(F.max("collected_at").alias("_t"))
    months = per_name_month.select("_mk").distinct()
    latest = months.agg(F.max("_mk")).scalar()
    prior = months.where(F.col("_mk") < latest).agg(F.max("_mk")).scalar()
    tagged = per_name_month.where(F.col("_mk").isin(prior, latest)).withColumns({"_prior": prior, "_latest": latest})
    per_name = tagged.groupBy("product_name").agg(
        F.max(F.when(F.col("_mk") == F.col("_prior"), 1)).alias("_in_prior"),
        F.max(F.when(F.col("_mk") == F.col("_latest"), 1)).alias("_in_latest"),
    )
    gone = per_name.where((F.col("_in_prior") == 1) & F.col("_in_latest").isNull()).select("product_name")
    last_seen = per_name_month.groupBy("product_name").agg(F.max("_t").alias("last_seen"))
    return gone.join(last_seen, "product_name").select("product_name", "last_seen")


def review_growth_by_product(cleaned: DataFrame) -> DataFrame:
    """Largest review count per (name, month), the product's previous month with data and the growth.

    The window runs over per-month aggregates, so each product contributes at most one row
    per month however many rows it has.
    """
    monthly = (
        _named_months(cleaned)
        .where(F.col("number_of_reviews").isNotNull())
        .groupBy("product_name", "crawl_year", "crawl_month")
        .agg(F.max("number_of_reviews").alias("reviews"))
    )
    w = Window.partitionBy("product_name").orderBy("crawl_year", "crawl_month")
    return (
        monthly.withColumn("previous_reviews", F.lag("reviews").over(w))
        .withColumn("growth", F.col("reviews") - F.col("previous_reviews"))
    )


def _with_previous(points: DataFrame, value: str) -> DataFrame:
    """Add ``previous``: the product's ``value`` at its time before (NULL at its first time).

    ``points`` has one row per ``product_name`` and ``collected_at``, and ``value`` is never NULL. To
    keep one very frequent product from landing in a single task, the timeline is cut into UTC
    days: the previous time is found inside each (product, day) slice, and for the first time of a
    slice it is the last time of the product's previous non-empty day, taken from a small per-day
    summary.
    """
    points = points.withColumn("_day", F.floor(F.unix_micros("collected_at") / F.lit(86_400_000_000)))
    in_day = Window.partitionBy("product_name", "_day").orderBy("collected_at")
    points = points.withColumn("_prev", F.lag(value).over(in_day))
    days = points.groupBy("product_name", "_day").agg(F.max_by(value, "collected_at").alias("_last"))
    by_day = Window.partitionBy("product_name").orderBy("_day")
    days = days.withColumn("_carry", F.lag("_last").over(by_day)).select("product_name", "_day", "_carry")
    joined = points.join(days, ["product_name", "_day"])
    return joined.withColumn("previous", F.coalesce("_prev", "_carry")).drop("_day", "_prev", "_carry")


def product_category_history(cleaned: DataFrame) -> DataFrame:
    """Periods during which each product name was listed under one category, one of them current.

    A name's category at a time is the smallest, in lower case, of its rows at exactly that time. A
    period starts where the category differs from the one before, and ends where the next starts. A
    name without any row that has both category and time gets one undated, current period.
    """
    named = cleaned.where(F.col("product_name").isNotNull()).withColumn("category", F.lower("category"))
    dated = F.col("category").isNotNull() & F.col("collected_at").isNotNull()
    points = named.where(dated).groupBy("product_name", "collected_at").agg(F.min("category").alias("category"))
    starts = _with_previous(points, "category").where(~F.col("category").eqNullSafe(F.col("previous")))
    following = F.lead("collected_at").over(Window.partitionBy("product_name").orderBy("collected_at"))
    periods = starts.select("product_name", "category", F.col("collected_at").alias("valid_from"), following.alias("valid_to"))
    undated = (
        named.groupBy("product_name")
        .agg(F.min("category").alias("category"), F.count(F.when(dated, 1)).alias("_dated"))
        .where(F.col("_dated") == 0)
        .select("product_name", "category", *(F.lit(None).cast("timestamp").alias(c) for c in ("valid_from", "valid_to")))
    )
    return periods.unionByName(undated).withColumn("is_current", F.col("valid_to").isNull())


def price_change_events(cleaned: DataFrame) -> DataFrame:
    """Times at which a product's discounted price differs from its price at the previous time.

    A product's price at a time is the mean over its rows at exactly that time. A mean of doubles
    carries a rounding error, so prices within a relative 1e-9 of each other count as equal.
    """
    p = "current_discounted_price"
    price = F.when(F.min(p) == F.max(p), F.min(p)).otherwise(F.avg(p))
    points = (
        cleaned.where(F.col("product_name").isNotNull() & F.col("collected_at").isNotNull() & F.col(p).isNotNull())
        .groupBy("product_name", "collected_at")
        .agg(price.alias("price"))
    )
    rounding = F.lit(1e-9) * F.greatest(F.abs("price"), F.abs("previous_price"))
    return (
        _with_previous(points, "price")
        .select("product_name", "collected_at", F.col("previous").alias("previous_price"), "price")
        .where(F.abs(F.col("price") - F.col("previous_price")) > rounding)
        .withColumn(
            "change_pct",
            F.when(
                F.col("previous_price") != 0,
                (F.col("price") - F.col("previous_price")) / F.col("previous_price") * F.lit(100.0),
            ),
        )
    )


# ---------------------------------------------------------------------------
# Pricing trends
# ---------------------------------------------------------------------------


def price_volatility_by_product(cleaned: DataFrame) -> DataFrame:
    """Spread of each product's discounted price over all its priced observations.

    One row per name with a priced row: observations, min, max, mean and sample standard deviation
    of the price (NULL for a single observation), and the coefficient of variation (standard
    deviation over mean; NULL when the mean is 0).
    """
    p = "current_discounted_price"
    stats = (
        cleaned.where(F.col("product_name").isNotNull() & F.col(p).isNotNull())
        .groupBy("product_name")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.min(p).alias("min_price"),
            F.max(p).alias("max_price"),
            _avg(p).alias("avg_price"),
            F.stddev_samp(p).alias("stddev_price"),
        )
    )
    return stats.withColumn(
        "coefficient_of_variation", F.when(F.col("avg_price") != 0, F.col("stddev_price") / F.col("avg_price"))
    )


def category_monthly_share(cleaned: DataFrame) -> DataFrame:
    """Each category's share of a crawl month's rows, in percent to 2 places (undated rows form one month)."""
    cells = cleaned.groupBy("crawl_year", "crawl_month", "category").agg(F.count(F.lit(1)).alias("rows"))
    totals = cells.groupBy("crawl_year", "crawl_month").agg(F.sum("rows").alias("_month_rows"))
    totals = totals.withColumnRenamed("crawl_year", "_y").withColumnRenamed("crawl_month", "_m")
    joined = cells.join(
        totals, [cells.crawl_year.eqNullSafe(totals._y), cells.crawl_month.eqNullSafe(totals._m)]
    ).drop("_y", "_m")
    return joined.select(
        "crawl_year",
        "crawl_month",
        "category",
        "rows",
        F.round(F.lit(100.0) * F.col("rows") / F.col("_month_rows"), 2).alias("pct_share"),
    )


def monthly_discount_trend(cleaned: DataFrame) -> DataFrame:
    """Per crawl month: rows, discounted rows, their share, and the mean percentage discount."""
    usable = (F.col("listed_price") > 0) & F.col("current_discounted_price").isNotNull()
    return (
        cleaned.groupBy("crawl_year", "crawl_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("discount_flag") == 1, 1)).alias("discounted_rows"),
            F.avg(F.when(usable, discount_pct())).alias("avg_discount_pct"),
        )
        .select(
            "crawl_year",
            "crawl_month",
            "rows",
            "discounted_rows",
            (F.col("discounted_rows") / F.col("rows")).cast("double").alias("discount_rate"),
            "avg_discount_pct",
        )
    )


def listing_completeness_by_category(cleaned: DataFrame) -> DataFrame:
    """Per category: rows and the share of rows missing each of price, listed price, rating,
    review count, scrape time and description (NULL after cleaning)."""
    fields = {
        "missing_price": "current_discounted_price",
        "missing_listed_price": "listed_price",
        "missing_rating": "rating",
        "missing_reviews": "number_of_reviews",
        "missing_collected_at": "collected_at",
        "missing_description": "about_product",
    }
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.avg(F.col(col).isNull().cast("double")).alias(name) for name, col in fields.items()
    ]
    return cleaned.groupBy("category").agg(*aggs)
