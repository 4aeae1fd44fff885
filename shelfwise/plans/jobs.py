"""The batch jobs: cleaning, the star split, warehouse loads, month replacement and the full run.

Jobs that write take their output location from the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they read back, so a caller sees the stored result.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import layers, reports, summaries, upkeep
from shelfwise.operators.checks import broken_rules, rule_checks
from shelfwise.operators.cleaning import clean_raw_rows, clean_rows_by_month
from shelfwise.operators.star import audit_star_keys as audit_keys
from shelfwise.operators.star import dim_date, dim_product, fact_sales, newest_loaded, row_counts, split_star
from shelfwise.plans.duck_sql import cleaned_sql, timestamp_sql
from shelfwise.plans.reports import standing_answers
from shelfwise.schema import CLEANED_COLUMNS, DIM_DATE_COLUMNS, DIM_PRODUCT_COLUMNS, FACT_COLUMNS
from shelfwise.session import shared_root, work_dir
from shelfwise.sources.files import read_cleaned, read_star, write_partitioned, write_star, write_unpartitioned
from shelfwise.sources.tables import read_table
from shelfwise.sources.warehouse import (
    create_database,
    create_star_tables,
    register_curated,
    reload_star,
)

log = logging.getLogger(__name__)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_rows")


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transformed_listings").select(*CLEANED_COLUMNS)


# --- cleaning and layers ------------------------------------------------------------------


def run_cleaning(spark: SparkSession, raw: DataFrame, layer_path: str) -> DataFrame:
    """Clean raw rows and write them into the month-partitioned layer at ``layer_path``.

    Only the months present in this run are replaced. A delivery without scrape times has no months:
    it replaces the whole folder, unpartitioned. Returns the whole layer as stored.
    """
    if "collected_at" not in raw.columns:
        write_unpartitioned(clean_raw_rows(raw), layer_path)
        return spark.read.parquet(layer_path)
    write_partitioned(clean_rows_by_month(raw), layer_path, rebalance=False)
    return read_cleaned(spark, layer_path)


def clean_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw delivery into a new month-partitioned cleaned layer and return it."""
    root = work_dir(spark, "clean_raw_listings")
    return run_cleaning(spark, _raw(spark, data_dir), f"{root}/transformed")


CLEAN_RAW_LISTINGS_SQL = cleaned_sql()


def replace_cleaned_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored layer, then overwrite only the months the newly cleaned batch holds."""
    root = work_dir(spark, "replace_cleaned_months")
    layer = f"{root}/transformed"
    write_partitioned(_stored(spark, data_dir), layer)
    return run_cleaning(spark, _raw(spark, data_dir), layer)


REPLACE_CLEANED_MONTHS_SQL = f"""
WITH b AS ({cleaned_sql()}),
m AS (SELECT DISTINCT crawl_year, crawl_month FROM b)
SELECT {", ".join(CLEANED_COLUMNS)} FROM transformed_listings t
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.crawl_year IS NOT DISTINCT FROM t.crawl_year
                  AND m.crawl_month IS NOT DISTINCT FROM t.crawl_month)
UNION ALL SELECT {", ".join(CLEANED_COLUMNS)} FROM b
"""


def layer_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that merging the new delivery adds to the stored layer and removes from it, with their copies."""
    return layers.layer_changes(_stored(spark, data_dir), clean_raw_rows(_raw(spark, data_dir)))


LAYER_CHANGE_FEED_SQL = f"""
WITH a AS ({REPLACE_CLEANED_MONTHS_SQL}),
b AS (SELECT {", ".join(CLEANED_COLUMNS)} FROM transformed_listings)
SELECT 'added' AS change, COUNT(*) AS copies, * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b) AS x GROUP BY ALL
UNION ALL
SELECT 'removed', COUNT(*), * FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a) AS y GROUP BY ALL
"""


def withdraw_delivery_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw delivery into the stored layer, then take its newest file back out; return the layer."""
    raw, stored, path = _raw(spark, data_dir), _stored(spark, data_dir), f"{work_dir(spark, 'withdraw_delivery_file')}/transformed"
    write_partitioned(stored, path, rebalance=False)
    run_cleaning(spark, raw, path)
    newest = raw.agg(F.max(F.struct("file_modified_at", "source_file")).alias("newest")).first().newest
    if newest:
        upkeep.withdraw_file(spark, path, raw, stored, newest.source_file)
    return read_cleaned(spark, path)


WITHDRAW_DELIVERY_FILE_SQL = f"""
WITH newest AS (SELECT source_file FROM listing_rows ORDER BY file_modified_at DESC, source_file DESC LIMIT 1),
rest AS (SELECT * FROM listing_rows WHERE source_file <> (SELECT source_file FROM newest))
{REPLACE_CLEANED_MONTHS_SQL.replace("listing_rows", "rest").replace("WITH b AS", ", b AS", 1).strip()}
"""


def month_span_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products and price quartiles of every span of crawl months, from one stored summary per month."""
    path = f"{work_dir(spark, 'month_span_summaries')}/months"
    write_unpartitioned(summaries.summarize_months(_stored(spark, data_dir)), path)
    return summaries.summarize_spans(spark.read.parquet(path))


def answer_standing_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and merge the raw delivery, then answer the ten standing questions on the refreshed layer."""
    return standing_answers(replace_cleaned_months(spark, data_dir))


def month_replacement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl month: stored rows, rows after merging the new batch, and raw files."""
    raw = _raw(spark, data_dir)
    return layers.month_replacement_report(_stored(spark, data_dir), clean_raw_rows(raw), raw)


MONTH_REPLACEMENT_REPORT_SQL = f"""
WITH b AS ({cleaned_sql()}),
bm AS (SELECT crawl_year, crawl_month, COUNT(*) AS n FROM b GROUP BY 1, 2),
sm AS (SELECT crawl_year, crawl_month, COUNT(*) AS n FROM transformed_listings GROUP BY 1, 2),
fm AS (SELECT year(ts) AS crawl_year, month(ts) AS crawl_month, COUNT(DISTINCT source_file) AS files
       FROM (SELECT source_file, {timestamp_sql("collected_at")} AS ts
             FROM listing_rows) AS _p GROUP BY 1, 2),
k AS (SELECT crawl_year, crawl_month FROM bm UNION SELECT crawl_year, crawl_month FROM sm)
SELECT k.crawl_year, k.crawl_month, coalesce(sm.n, 0) AS rows_before,
       CASE WHEN bm.n IS NOT NULL THEN bm.n ELSE coalesce(sm.n, 0) END AS rows_after,
       bm.n IS NOT NULL AS replaced, coalesce(fm.files, 0) AS files
FROM k
LEFT JOIN sm ON sm.crawl_year IS NOT DISTINCT FROM k.crawl_year AND sm.crawl_month IS NOT DISTINCT FROM k.crawl_month
LEFT JOIN bm ON bm.crawl_year IS NOT DISTINCT FROM k.crawl_year AND bm.crawl_month IS NOT DISTINCT FROM k.crawl_month
LEFT JOIN fm ON fm.crawl_year IS NOT DISTINCT FROM k.crawl_year AND fm.crawl_month IS NOT DISTINCT FROM k.crawl_month
"""


def upsert_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored (name, category) pairs plus new pairs from the cleaned raw delivery, marked by origin."""
    existing = dim_product(_stored(spark, data_dir))
    incoming = dim_product(clean_raw_rows(_raw(spark, data_dir)))
    return layers.upsert_product_dimension(existing, incoming)


UPSERT_PRODUCT_DIMENSION_SQL = f"""
WITH e AS (SELECT DISTINCT product_name, category FROM transformed_listings),
i AS (SELECT DISTINCT product_name, category FROM ({cleaned_sql()}) AS _c)
SELECT product_name, category, 'existing' AS origin FROM e
UNION ALL
SELECT product_name, category, 'new' AS origin FROM i
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.product_name IS NOT DISTINCT FROM i.product_name
                  AND e.category IS NOT DISTINCT FROM i.category)
"""


def count_layer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts from raw lines through the cleaned layer to the star tables."""
    raw = _raw(spark, data_dir)
    cleaned = clean_raw_rows(raw)
    star = split_star(cleaned)
    return row_counts({"raw": raw, "cleaned": cleaned, **star})


COUNT_LAYER_ROWS_SQL = f"""
WITH c AS ({cleaned_sql()})
SELECT 'raw' AS table_name, COUNT(*) AS row_count FROM listing_rows
UNION ALL SELECT 'cleaned', COUNT(*) FROM c
UNION ALL SELECT 'dim_product', COUNT(*) FROM (SELECT DISTINCT product_name, category FROM c) AS _p
UNION ALL SELECT 'dim_date', COUNT(*) FROM (SELECT DISTINCT crawl_year, crawl_month FROM c) AS _d
UNION ALL SELECT 'fact_sales', COUNT(*) FROM c
"""


def check_cleaned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the cleaned layer whose derived columns disagree with their base columns, one per rule."""
    return broken_rules(_stored(spark, data_dir))


CHECK_CLEANED_FEATURES_SQL = """
SELECT product_name, collected_at, rule FROM (
  SELECT product_name, collected_at, 'discount_amount' AS rule,
         CASE WHEN discount_amount IS NULL OR (listed_price - current_discounted_price) IS NULL
              THEN NOT (discount_amount IS NULL AND (listed_price - current_discounted_price) IS NULL)
              ELSE abs(discount_amount - (listed_price - current_discounted_price))
                   > 1e-9 * greatest(abs(discount_amount), abs(listed_price - current_discounted_price)) END AS bad
  FROM transformed_listings
  UNION ALL
  SELECT product_name, collected_at, 'discount_flag',
         coalesce(discount_flag <> CASE WHEN discount_amount > 0 THEN 1 ELSE 0 END, true) FROM transformed_listings
  UNION ALL
  SELECT product_name, collected_at, 'rating_bucket',
         rating_bucket IS DISTINCT FROM CASE WHEN rating >= 4.5 THEN 'Excellent' WHEN rating >= 3.5 THEN 'Good'
                                             WHEN rating >= 2.5 THEN 'Average' ELSE 'Poor' END FROM transformed_listings
  UNION ALL
  SELECT product_name, collected_at, 'about_product_length',
         about_product_length IS DISTINCT FROM length(about_product) FROM transformed_listings
  UNION ALL
  SELECT product_name, collected_at, 'crawl_period',
         crawl_year IS DISTINCT FROM year(collected_at) OR crawl_month IS DISTINCT FROM month(collected_at)
  FROM transformed_listings
) AS checks WHERE bad
"""


# --- star schema and warehouse --------------------------------------------------------------


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (name, category) pairs of the cleaned layer."""
    return dim_product(_stored(spark, data_dir))


BUILD_DIM_PRODUCT_SQL = "SELECT DISTINCT product_name, category FROM transformed_listings"


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct observed (year, month) pairs of the cleaned layer."""
    return dim_date(_stored(spark, data_dir))


BUILD_DIM_DATE_SQL = "SELECT DISTINCT crawl_year, crawl_month FROM transformed_listings"


def audit_star_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key violations of the star built from the cleaned layer, which is read once and summed up by its keys."""
    shared_root(spark)
    keys = _stored(spark, data_dir).groupBy(*DIM_PRODUCT_COLUMNS, *DIM_DATE_COLUMNS).agg(F.count("*").alias("fact_rows")).checkpoint()
    return audit_keys({"dim_product": dim_product(keys), "dim_date": dim_date(keys), "fact_sales": keys}, F.col("fact_rows"))


AUDIT_STAR_KEYS_SQL = """
WITH dp AS (SELECT DISTINCT product_name, category FROM transformed_listings),
dd AS (SELECT DISTINCT crawl_year, crawl_month FROM transformed_listings)
SELECT 'dim_product_duplicate_keys' AS check_name,
       (SELECT COUNT(*) FROM (SELECT product_name FROM dp WHERE product_name IS NOT NULL
                              GROUP BY product_name HAVING COUNT(*) > 1) AS _x) AS violations
UNION ALL SELECT 'dim_product_null_keys', (SELECT COUNT(*) FROM dp WHERE product_name IS NULL)
UNION ALL SELECT 'dim_date_duplicate_keys',
       (SELECT COUNT(*) FROM (SELECT crawl_year, crawl_month FROM dd WHERE crawl_year IS NOT NULL AND crawl_month IS NOT NULL
                              GROUP BY 1, 2 HAVING COUNT(*) > 1) AS _y)
UNION ALL SELECT 'dim_date_null_keys', (SELECT COUNT(*) FROM dd WHERE crawl_year IS NULL OR crawl_month IS NULL)
UNION ALL SELECT 'fact_orphan_products',
       (SELECT COUNT(*) FROM transformed_listings f WHERE f.product_name IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM dp WHERE dp.product_name = f.product_name))
UNION ALL SELECT 'fact_orphan_dates',
       (SELECT COUNT(*) FROM transformed_listings f WHERE f.crawl_year IS NOT NULL AND f.crawl_month IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM dd WHERE dd.crawl_year = f.crawl_year AND dd.crawl_month = f.crawl_month))
"""


def build_star(spark: SparkSession, layer: DataFrame, curated_root: str) -> dict[str, DataFrame]:
    """Split a cleaned layer, overwrite the curated folders and return the curated tables as stored.

    Reports how many cleaned rows were read, and warns of rows whose derived columns disagree with
    their base columns; both are counted while the fact table is written.
    """
    seen = Observation()
    broken = [F.count_if(~kept).alias(rule) for rule, kept in rule_checks().items()]
    star = split_star(layer)
    star["fact_sales"] = fact_sales(layer.observe(seen, F.count(F.lit(1)).alias("rows"), *broken))
    write_star(star, curated_root)
    counts = dict(seen.get)
    print(f"cleaned rows read for the star: {counts.pop('rows')}")
    if any(counts.values()):
        log.warning("the cleaned layer breaks feature rules (rows by rule): %s", {k: n for k, n in counts.items() if n})
    return read_star(spark, curated_root)


def split_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dim_product, dim_date and fact_sales from the whole cleaned layer; return fact_sales."""
    root = work_dir(spark, "split_star_schema")
    return build_star(spark, _stored(spark, data_dir), f"{root}/curated")["fact_sales"]


SPLIT_STAR_SCHEMA_SQL = f"SELECT {', '.join(FACT_COLUMNS)} FROM transformed_listings"


def load_warehouse(spark: SparkSession, curated_root: str, database: str, location: str | None = None) -> DataFrame:
    """Register the curated folders, create the star tables if absent and reload them.

    ``location`` places a new database's managed tables; by default the session's warehouse
    folder is used. Returns the outcome per table, see :func:`shelfwise.sources.warehouse.reload_star`.
    """
    create_database(spark, database, location)
    register_curated(spark, curated_root, database)
    create_star_tables(spark, database)
    return reload_star(spark, curated_root, database)


def product_category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dated product dimension, which has one current row per name, and return it as stored."""
    path = f"{work_dir(spark, 'product_category_history')}/dim_product_history"
    write_unpartitioned(reports.product_category_history(_stored(spark, data_dir)), path)
    return spark.read.parquet(path)


PRODUCT_CATEGORY_HISTORY_SQL = """
WITH n AS (SELECT product_name, lower(category) AS category, collected_at FROM transformed_listings WHERE product_name IS NOT NULL),
p AS (SELECT product_name, collected_at, MIN(category) AS category FROM n
      WHERE category IS NOT NULL AND collected_at IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, LAG(category) OVER (PARTITION BY product_name ORDER BY collected_at) AS before FROM p),
s AS (SELECT product_name, category, collected_at AS valid_from,
             LEAD(collected_at) OVER (PARTITION BY product_name ORDER BY collected_at) AS valid_to
      FROM l WHERE category IS DISTINCT FROM before)
SELECT *, valid_to IS NULL AS is_current FROM s
UNION ALL
SELECT product_name, MIN(category), NULL, NULL, true FROM n GROUP BY product_name
HAVING COUNT(CASE WHEN category IS NOT NULL AND collected_at IS NOT NULL THEN 1 END) = 0
"""


def _database(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def load_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated star from the cleaned layer and fully reload the warehouse tables."""
    root = work_dir(spark, "load_warehouse_tables")
    build_star(spark, _stored(spark, data_dir), f"{root}/curated")
    return load_warehouse(spark, f"{root}/curated", _database("warehouse"), f"{root}/warehouse")


LOAD_WAREHOUSE_TABLES_SQL = """
WITH t AS (
  SELECT 'dim_product' AS table_name, COUNT(*) AS curated_rows, MAX(greatest(length(product_name), length(category))) AS longest
  FROM (SELECT DISTINCT product_name, category FROM transformed_listings) AS _p
  UNION ALL SELECT 'dim_date', COUNT(*), 0 FROM (SELECT DISTINCT crawl_year, crawl_month FROM transformed_listings) AS _d
  UNION ALL SELECT 'fact_sales', COUNT(*), MAX(length(product_name)) FROM transformed_listings)
SELECT table_name, curated_rows, CASE WHEN longest > 255 THEN 0 ELSE curated_rows END AS row_count,
       CASE WHEN longest > 255 THEN 'error' ELSE 'success' END AS status
FROM t
"""


def refresh_all(spark: SparkSession, data_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Clean the raw delivery into the stored layer, rebuild the star from all of it and reload the warehouse.

    Everything is written under ``root``: ``transformed``, ``curated`` and a new ``warehouse`` database.
    Returns the merged layer and the outcome of the load per table. A failed write fails the run.
    """
    layer_path = f"{root}/transformed"
    write_partitioned(_stored(spark, data_dir), layer_path)
    layer = run_cleaning(spark, _raw(spark, data_dir), layer_path)
    build_star(spark, layer, f"{root}/curated")
    return layer, load_warehouse(spark, f"{root}/curated", _database("warehouse"), f"{root}/warehouse")


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled run: clean the delivery into the stored layer, rebuild the star, reload the warehouse.

    Returns the curated fact_sales. A warehouse table whose load is refused, for a name longer than its
    column, is reported as an error in the log; the layer and the curated tables are complete all the same.
    """
    root = work_dir(spark, "full_refresh_run")
    refresh_all(spark, data_dir, root)
    return read_star(spark, f"{root}/curated")["fact_sales"]


FULL_REFRESH_RUN_SQL = f"SELECT {', '.join(FACT_COLUMNS)} FROM ({REPLACE_CLEANED_MONTHS_SQL}) AS merged"


def warehouse_freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How new the data in each warehouse table is after the scheduled run.

    Per table: the newest crawl month among the rows it was built from, and when the newest delivered file
    landed. All three values are NULL for a table whose load was refused.
    """
    layer, loads = refresh_all(spark, data_dir, work_dir(spark, "warehouse_freshness_report"))
    return newest_loaded(loads, layer, _raw(spark, data_dir))


WAREHOUSE_FRESHNESS_REPORT_SQL = f"""
WITH merged AS ({REPLACE_CLEANED_MONTHS_SQL}),
m AS (SELECT max((crawl_year, crawl_month)) AS newest FROM merged WHERE crawl_year IS NOT NULL AND crawl_month IS NOT NULL),
f AS (SELECT MAX(file_modified_at) AS landed FROM listing_rows),
t AS (SELECT 'dim_product' AS table_name, coalesce(MAX(greatest(length(product_name), length(category))), 0) <= 255 AS loaded FROM merged
      UNION ALL SELECT 'dim_date', true
      UNION ALL SELECT 'fact_sales', coalesce(MAX(length(product_name)), 0) <= 255 FROM merged)
SELECT table_name, CASE WHEN loaded THEN newest[1] END AS newest_crawl_year,
       CASE WHEN loaded THEN newest[2] END AS newest_crawl_month, CASE WHEN loaded THEN landed END AS newest_file_modified_at
FROM t, m, f
"""
