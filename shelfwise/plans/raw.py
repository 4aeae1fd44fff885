"""Reports on the raw delivery (``listing_rows``): duplicates, parsing, files and arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import raw_reports as ops
from shelfwise.operators.cleaning import clean_raw_rows
from shelfwise.operators.reports import monthly_snapshot
from shelfwise.plans.duck_sql import cleaned_sql, number_sql, timestamp_sql, trimmed_lines_sql
from shelfwise.schema import NUMERIC_COLUMNS, PARSED_FIELDS, RAW_COLUMNS
from shelfwise.session import work_dir
from shelfwise.sources.files import write_table
from shelfwise.sources.tables import read_table

RAW_TABLE = "listing_rows"


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_TABLE)


def dedupe_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct trimmed raw line."""
    return ops.dedupe_raw_rows(raw_rows(spark, data_dir))


DEDUPE_RAW_ROWS_SQL = trimmed_lines_sql().replace("SELECT ", "SELECT DISTINCT ", 1)


def parse_listing_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each distinct price, rating and review text reads as a number."""
    return ops.parse_listing_numbers(raw_rows(spark, data_dir))


PARSE_LISTING_NUMBERS_SQL = " UNION ALL ".join(
    f"SELECT field, raw_text, {number_sql('raw_text')} AS value FROM "
    f"(SELECT DISTINCT '{c}' AS field, {c} AS raw_text FROM listing_rows WHERE {c} IS NOT NULL) AS _{c}"
    for c in NUMERIC_COLUMNS
)


def parse_collection_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each distinct scrape-time text reads as a timestamp and crawl month."""
    return ops.parse_collection_time(raw_rows(spark, data_dir))


PARSE_COLLECTION_TIME_SQL = f"""
SELECT collected_at_text, ts AS collected_at, CAST(year(ts) AS INTEGER) AS crawl_year,
       CAST(month(ts) AS INTEGER) AS crawl_month
FROM (SELECT collected_at_text, {timestamp_sql('collected_at_text')} AS ts
      FROM (SELECT DISTINCT collected_at AS collected_at_text FROM listing_rows WHERE collected_at IS NOT NULL) AS _d) AS _p
"""


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blanks and unparseable values per raw column."""
    return ops.column_quality_profile(raw_rows(spark, data_dir))


def _bad_sql(c: str) -> str:
    parsed = timestamp_sql(c) if c == "collected_at" else number_sql(c)
    return f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') <> '' AND {parsed} IS NULL)"


COLUMN_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS \"rows\", COUNT(*) FILTER (WHERE {c} IS NULL) AS null_values, "
    f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') = '') AS blank_values, "
    f"{_bad_sql(c) if c in PARSED_FIELDS else 'CAST(NULL AS BIGINT)'} AS unparseable_values FROM listing_rows"
    for c in RAW_COLUMNS
)


def quarantine_unparseable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unparseable values grouped by file, field and text, written to their own table and read back.

    The rows themselves stay in the cleaned layer with NULLs, as the cleaning job leaves them.
    """
    path = f"{work_dir(spark, 'quarantine')}/quarantined_values"
    write_table(ops.quarantine_unparseable_rows(raw_rows(spark, data_dir)), path)
    return spark.read.parquet(path)


QUARANTINE_UNPARSEABLE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT source_file, '{c}' AS field, {c} AS raw_text, COUNT(*) AS \"rows\" FROM listing_rows "
    f"WHERE {c} IS NOT NULL AND trim({c}, ' ') <> '' AND "
    f"{timestamp_sql(c) if c == 'collected_at' else number_sql(c)} IS NULL GROUP BY source_file, {c}"
    for c in PARSED_FIELDS
)


def rows_per_delivery_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct lines, crawl range, months and lag per delivered file."""
    return ops.rows_per_delivery_file(raw_rows(spark, data_dir))


ROWS_PER_DELIVERY_FILE_SQL = f"""
WITH l AS ({trimmed_lines_sql(keep=("source_file", "file_modified_at"))}),
d AS (SELECT source_file, COUNT(*) AS n FROM (SELECT DISTINCT * EXCLUDE (file_modified_at) FROM l) AS _x GROUP BY source_file),
p AS (SELECT source_file, file_modified_at, {timestamp_sql('collected_at')} AS ts FROM listing_rows),
f AS (SELECT source_file, MAX(file_modified_at) AS file_modified_at, COUNT(*) AS raw_rows, MIN(ts) AS first_collected,
             MAX(ts) AS last_collected, COUNT(DISTINCT year(ts) * 100 + month(ts)) AS months
      FROM p GROUP BY source_file)
SELECT f.source_file, f.file_modified_at, f.raw_rows, d.n AS distinct_lines, f.first_collected, f.last_collected, f.months,
       (epoch_us(f.file_modified_at) - epoch_us(f.last_collected)) / 3600000000.0 AS lag_hours
FROM f JOIN d USING (source_file)
"""


def late_rows_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per crawl month that landed in a later month."""
    return ops.late_rows_by_month(raw_rows(spark, data_dir))


LATE_ROWS_BY_MONTH_SQL = f"""
WITH p AS (SELECT source_file, file_modified_at, {timestamp_sql('collected_at')} AS ts FROM listing_rows)
SELECT CAST(year(ts) AS INTEGER) AS crawl_year, CAST(month(ts) AS INTEGER) AS crawl_month, COUNT(*) AS "rows",
       COUNT(DISTINCT source_file) AS files,
       COUNT(*) FILTER (WHERE year(file_modified_at) * 12 + month(file_modified_at) > year(ts) * 12 + month(ts)) AS late_rows,
       MAX(file_modified_at) AS last_file_modified_at
FROM p WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def cross_file_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines delivered in more than one file."""
    return ops.cross_file_duplicate_rows(raw_rows(spark, data_dir))


CROSS_FILE_DUPLICATE_ROWS_SQL = f"""
WITH l AS ({trimmed_lines_sql(keep=("source_file",))})
SELECT product_name, product_url, collected_at, COUNT(DISTINCT source_file) AS files, COUNT(*) AS "rows"
FROM l GROUP BY {", ".join(RAW_COLUMNS)} HAVING COUNT(DISTINCT source_file) >= 2
"""


def daily_collection_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, files and products per UTC scrape day."""
    return ops.daily_collection_volume(raw_rows(spark, data_dir))


DAILY_COLLECTION_VOLUME_SQL = f"""
WITH p AS (SELECT source_file, nullif(trim(product_name, ' '), '') AS name, {timestamp_sql('collected_at')} AS ts
           FROM listing_rows)
SELECT CAST(ts AS DATE) AS collect_date, COUNT(*) AS "rows", COUNT(DISTINCT source_file) AS files,
       COUNT(DISTINCT name) AS products
FROM p WHERE ts IS NOT NULL GROUP BY 1
"""


def approx_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles holding more than one percent of titled raw rows."""
    return ops.approx_top_titles(raw_rows(spark, data_dir))


APPROX_TOP_TITLES_SQL = """
WITH t AS (SELECT trim(product_name, ' ') AS title FROM listing_rows WHERE trim(product_name, ' ') <> ''),
n AS (SELECT COUNT(*) AS n FROM t)
SELECT title, COUNT(*) AS "rows", COUNT(*) / MAX(n.n) AS share FROM t, n GROUP BY title
HAVING COUNT(*) > 0.01 * MAX(n.n)
"""


def raw_to_monthly_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw delivery, then report rows, mean rating and mean price per crawl month."""
    return monthly_snapshot(clean_raw_rows(raw_rows(spark, data_dir)))


RAW_TO_MONTHLY_SNAPSHOT_SQL = f"""
SELECT crawl_year, crawl_month, COUNT(*) AS total_products, AVG(rating) AS avg_rating,
       AVG(current_discounted_price) AS avg_price
FROM ({cleaned_sql()}) AS cleaned GROUP BY crawl_year, crawl_month
ORDER BY crawl_year ASC NULLS LAST, crawl_month ASC NULLS LAST
"""


def redelivered_lines_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file, the lines that an earlier file had already delivered."""
    return ops.redelivered_lines_per_file(raw_rows(spark, data_dir))


REDELIVERED_LINES_PER_FILE_SQL = f"""
WITH l AS ({trimmed_lines_sql(keep=("source_file", "file_modified_at"))}),
g AS (SELECT source_file, {", ".join(RAW_COLUMNS)}, COUNT(*) AS n, MAX(file_modified_at) AS landed
      FROM l GROUP BY source_file, {", ".join(RAW_COLUMNS)}),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY {", ".join(RAW_COLUMNS)} ORDER BY landed, source_file) AS rn FROM g)
SELECT source_file, SUM(n) AS "rows", COUNT(*) AS distinct_lines, COUNT(*) FILTER (WHERE rn > 1) AS redelivered_lines,
       (COUNT(*) FILTER (WHERE rn > 1))::DOUBLE / COUNT(*) AS redelivered_share
FROM r GROUP BY source_file
"""
