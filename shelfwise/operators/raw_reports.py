"""Reports on the raw delivery: duplicates, parse outcomes, per-file and per-month arrival.

All of them read the raw table (one row per delivered CSV line plus its ``source_file`` and
``file_modified_at``) and parse values exactly as the cleaning job does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parsing import is_blank, parse_number, parse_timestamp, trim_spaces, utc_date, utc_month, utc_year
from shelfwise.schema import NUMERIC_COLUMNS, PARSED_FIELDS, RAW_COLUMNS


def trimmed_lines(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ten CSV values trimmed of U+0020 spaces (empty stays empty, NULL stays NULL)."""
    return raw.select(*[F.col(c) for c in keep], *[trim_spaces(c).alias(c) for c in RAW_COLUMNS])


def dedupe_raw_rows(raw: DataFrame) -> DataFrame:
    """One row per distinct trimmed line; padding-only copies collapse, URL variants stay."""
    return trimmed_lines(raw).distinct()


def _unpivot(raw: DataFrame, fields, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (row, field): ``field`` and ``raw_text`` as stored."""
    pairs = ", ".join(f"'{f}', `{f}`" for f in fields)
    keep_cols = [F.col(c) for c in keep]
    return raw.select(*keep_cols, F.expr(f"stack({len(fields)}, {pairs}) as (field, raw_text)"))


def _parsed(field_col, text_col):
    """Parse ``text_col`` as a number, or as a time for the ``collected_at`` field."""
    return F.when(field_col == "collected_at", parse_timestamp(text_col).cast("string")).otherwise(
        parse_number(text_col).cast("string")
    )


def parse_listing_numbers(raw: DataFrame) -> DataFrame:
    """How each distinct non-NULL price, rating and review text reads as a number."""
    texts = _unpivot(raw, NUMERIC_COLUMNS).where(F.col("raw_text").isNotNull()).distinct()
    return texts.select("field", "raw_text", parse_number("raw_text").alias("value"))


def parse_collection_time(raw: DataFrame) -> DataFrame:
    """How each distinct non-NULL scrape-time text reads as a timestamp and crawl month."""
    texts = raw.select(F.col("collected_at").alias("collected_at_text")).where(F.col("collected_at_text").isNotNull()).distinct()
    parsed = texts.select("collected_at_text", parse_timestamp("collected_at_text").alias("collected_at"))
    return parsed.select(
        "collected_at_text",
        "collected_at",
        utc_year("collected_at").alias("crawl_year"),
        utc_month("collected_at").alias("crawl_month"),
    )


def column_quality_profile(raw: DataFrame) -> DataFrame:
    """Per CSV column: rows, NULLs, blanks and (for parsed fields) unparseable values.

    One pass over the table: a single global aggregate of conditional counts, then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in RAW_COLUMNS:
        col = F.col(c)
        aggs.append(F.count(F.when(col.isNull(), 1)).alias(f"{c}__null"))
        aggs.append(F.count(F.when(col.isNotNull() & (trim_spaces(col) == ""), 1)).alias(f"{c}__blank"))
        if c in PARSED_FIELDS:
            parsed = parse_timestamp(col) if c == "collected_at" else parse_number(col)
            aggs.append(F.count(F.when(~is_blank(col) & parsed.isNull(), 1)).alias(f"{c}__bad"))
    wide = raw.agg(*aggs)
    rows = []
    for c in RAW_COLUMNS:
        bad = F.col(f"{c}__bad") if c in PARSED_FIELDS else F.lit(None).cast("bigint")
        rows.append(F.struct(F.lit(c).alias("column_name"), F.col("rows"), F.col(f"{c}__null").alias("null_values"),
                             F.col(f"{c}__blank").alias("blank_values"), bad.alias("unparseable_values")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def unparseable_values(raw: DataFrame) -> DataFrame:
    """Raw values that are not blank yet do not parse, as (source_file, field, raw_text) rows."""
    cells = _unpivot(raw, PARSED_FIELDS, keep=("source_file",))
    parsed_null = F.when(
        F.col("field") == "collected_at", parse_timestamp("raw_text").isNull()
    ).otherwise(parse_number("raw_text").isNull())
    return cells.where(~is_blank("raw_text") & parsed_null)


def quarantine_unparseable_rows(raw: DataFrame) -> DataFrame:
    """Unparseable raw values grouped by file, field and text, with their row counts."""
    return unparseable_values(raw).groupBy("source_file", "field", "raw_text").agg(F.count(F.lit(1)).alias("rows"))


def rows_per_delivery_file(raw: DataFrame) -> DataFrame:
    """Per delivered file: landing time, rows, distinct lines, crawl time range, months and lag.

    Lines are first reduced to distinct (file, line) groups, so the per-file step sees one row
    per distinct line and a repeated line costs nothing extra.
    """
    lines = (
        trimmed_lines(raw, keep=("source_file", "file_modified_at"))
        .groupBy("source_file", *RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"), F.max("file_modified_at").alias("file_modified_at"))
        .withColumn("_ts", parse_timestamp("collected_at"))
    )
    per_file = lines.groupBy("source_file").agg(
        F.max("file_modified_at").alias("file_modified_at"),
        F.sum("n").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.min("_ts").alias("first_collected"),
        F.max("_ts").alias("last_collected"),
        F.countDistinct(utc_year("_ts"), utc_month("_ts")).alias("months"),
    )
    lag = (F.unix_micros("file_modified_at") - F.unix_micros("last_collected")) / F.lit(3_600_000_000.0)
    return per_file.withColumn("lag_hours", lag.cast("double"))


def late_rows_by_month(raw: DataFrame) -> DataFrame:
    """Per crawl month: rows, files, rows landing in a later UTC month and the last landing time."""
    ts = parse_timestamp("collected_at")
    dated = raw.select("source_file", "file_modified_at", ts.alias("_ts")).where(F.col("_ts").isNotNull())
    dated = dated.select(
        "source_file",
        "file_modified_at",
        utc_year("_ts").alias("crawl_year"),
        utc_month("_ts").alias("crawl_month"),
    )
    landed = utc_year("file_modified_at") * 12 + utc_month("file_modified_at")
    crawled = F.col("crawl_year") * 12 + F.col("crawl_month")
    return dated.groupBy("crawl_year", "crawl_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("source_file").alias("files"),
        F.count(F.when(landed > crawled, 1)).alias("late_rows"),
        F.max("file_modified_at").alias("last_file_modified_at"),
    )


def cross_file_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Trimmed lines delivered in two or more distinct files, with file and row counts."""
    per_file = (
        trimmed_lines(raw, keep=("source_file",))
        .groupBy(*RAW_COLUMNS, "source_file")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_file.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("files"), F.sum("n").cast("bigint").alias("rows"))
        .where(F.col("files") >= 2)
        .select("product_name", "product_url", "collected_at", "files", "rows")
    )


def daily_collection_volume(raw: DataFrame) -> DataFrame:
    """Rows, files and distinct trimmed product names per UTC scrape day."""
    ts = parse_timestamp("collected_at")
    name = F.nullif(trim_spaces("product_name"), F.lit(""))
    dated = raw.select(utc_date(ts).alias("collect_date"), "source_file", name.alias("_name")).where(
        F.col("collect_date").isNotNull()
    )
    return dated.groupBy("collect_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("source_file").alias("files"),
        F.countDistinct("_name").alias("products"),
    )


def approx_top_titles(raw: DataFrame, support: float = 0.01) -> DataFrame:
    """Titles carrying more than ``support`` of all non-blank titled rows, with row counts and share.

    Counts are exact: a grouped count combines partial counts on the map side, so even a
    title holding a third of the rows costs one small record per task before the shuffle.
    """
    titled = raw.select(trim_spaces("product_name").alias("title")).where(
        F.col("title").isNotNull() & (F.col("title") != "")
    )
    counts = titled.groupBy("title").agg(F.count(F.lit(1)).alias("rows"))
    total = titled.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("rows") > F.lit(support) * total).select(
        "title", "rows", (F.col("rows") / total).cast("double").alias("share")
    )


def first_line_sources(raw: DataFrame) -> DataFrame:
    """Each distinct trimmed line with the first file that delivered it (by landing time, then key)."""
    lines = trimmed_lines(raw, keep=("source_file", "file_modified_at"))
    first = lines.groupBy(*RAW_COLUMNS).agg(
        F.min(F.struct("file_modified_at", "source_file")).getField("source_file").alias("first_source_file")
    )
    return first




def redelivered_lines_per_file(raw: DataFrame) -> DataFrame:
    """Per delivered file: its rows and distinct trimmed lines, and how many of those lines had
    already arrived in an earlier file (earlier by landing time, then key).

    Each distinct line's first file is found with one grouped minimum; the per-file counts
    then come from per-(file, line) groups, so repeated lines cost one record per group.
    """
    lines = trimmed_lines(raw, keep=("source_file", "file_modified_at"))
    per_file_line = lines.groupBy("source_file", *RAW_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"), F.max("file_modified_at").alias("_landed")
    )
    first = per_file_line.groupBy(*RAW_COLUMNS).agg(
        F.min(F.struct("_landed", "source_file")).getField("source_file").alias("_first")
    )
    cond = [per_file_line[c].eqNullSafe(first[c]) for c in RAW_COLUMNS]
    tagged = per_file_line.join(first, cond).select(
        per_file_line["source_file"], per_file_line["n"], (per_file_line["source_file"] != first["_first"]).alias("_seen")
    )
    return tagged.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count(F.when(F.col("_seen"), 1)).alias("redelivered_lines"),
    ).withColumn("redelivered_share", (F.col("redelivered_lines") / F.col("distinct_lines")).cast("double"))
