"""The cleaning job: raw listing lines to the typed, deduplicated, feature-enriched layer.

Steps run in a fixed order. Deduplication comes after trimming but before blanks become NULL
and before the link columns are dropped, so copies that differ only by URL both survive (and
later look identical), while copies that differ only by padding collapse. No step filters out
rows for bad values: unreadable numbers and times become NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.features import discount_amount, discount_flag, rating_bucket, text_length
from shelfwise.functions.parsing import parse_number, parse_timestamp, trim_spaces, utc_month, utc_year
from shelfwise.schema import (
    CLEANED_COLUMNS,
    LINK_COLUMNS,
    NUMERIC_COLUMNS,
    PARTITION_COLUMNS,
    RAW_COLUMNS,
    RATING_BANDS,
    RATING_DEFAULT,
)


#: Tasks that can share the rows of one crawl month, and so the most files that it gets.
MONTH_PARTS = 32


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def normalize_headers(df: DataFrame, rename: Mapping[str, str] | None = None) -> DataFrame:
    """Strip and lower-case column names; each space and '/' becomes '_'.

    ``rename`` maps normalized names to final names for files whose headers differ. Two
    columns that normalize to the same name raise a ValueError.
    """
    rename = dict(rename or {})
    names = []
    for c in df.columns:
        n = c.strip().lower().replace(" ", "_").replace("/", "_")
        names.append(rename.get(n, n))
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"columns collide after header normalization: {dupes}")
    return df.toDF(*names)


def trim_columns(df: DataFrame) -> DataFrame:
    """Trim U+0020 spaces from every column, making each a string column."""
    return df.select(*[trim_spaces(F.col(_q(c)).cast("string")).alias(c) for c in df.columns])


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one of each group of identical rows over all columns (NULL equals NULL)."""
    return df.distinct()


def drop_duplicates_by_month(df: DataFrame) -> DataFrame:
    """Like :func:`drop_duplicate_rows`, with the rows dealt by crawl month, ready to be written to month folders.

    Copies share their scrape time, so they meet within its month; one shuffle serves both ends. The scrape time is
    read only if the rows do not come with their crawl month.
    """
    if set(PARTITION_COLUMNS) <= set(df.columns):
        dealt, year, month = df.withColumn("_ts", F.lit(None)), *map(F.col, PARTITION_COLUMNS)
    else:
        dealt, year, month = df.withColumn("_ts", parse_timestamp("collected_at")), utc_year("_ts"), utc_month("_ts")
    part = F.pmod(F.xxhash64(*df.columns), F.lit(MONTH_PARTS)).cast("int")
    keys = {"_year": year, "_month": month, "_part": part}
    return dealt.withColumns(keys).drop("_ts").repartition(*keys).distinct().drop(*keys)


def blank_to_null(df: DataFrame) -> DataFrame:
    """Turn empty text into NULL in every string column."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.simpleString() == "string":
            cols.append(F.nullif(F.col(_q(f.name)), F.lit("")).alias(f.name))
        else:
            cols.append(F.col(_q(f.name)))
    return df.select(*cols)


def drop_link_columns(df: DataFrame, cols: Iterable[str] = LINK_COLUMNS) -> DataFrame:
    """Drop the link columns that are present."""
    present = [c for c in cols if c in df.columns]
    return df.drop(*present) if present else df


def parse_numeric_columns(df: DataFrame, cols: Iterable[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Read price, rating and review text as doubles (see :func:`parse_number`)."""
    present = {c: parse_number(F.col(_q(c))) for c in cols if c in df.columns}
    return df.withColumns(present) if present else df


def parse_collected_at(df: DataFrame, col: str = "collected_at") -> DataFrame:
    """Parse the scrape time into a timestamp; unreadable text gives NULL."""
    if col not in df.columns:
        return df
    return df.withColumn(col, parse_timestamp(F.col(_q(col))))


def add_crawl_period(df: DataFrame, col: str = "collected_at") -> DataFrame:
    """Add ``crawl_year`` and ``crawl_month``, the UTC year and month of the scrape time."""
    if col not in df.columns:
        return df
    ts = F.col(_q(col))
    return df.withColumns({"crawl_year": utc_year(ts), "crawl_month": utc_month(ts)})


def add_discount_amount(df: DataFrame) -> DataFrame:
    """Add ``discount_amount`` = listed minus discounted price, unrounded."""
    if "listed_price" not in df.columns or "current_discounted_price" not in df.columns:
        return df
    return df.withColumn("discount_amount", discount_amount())


def add_discount_flag(df: DataFrame) -> DataFrame:
    """Add ``discount_flag``: 1 if the amount is above 0, else 0 (never NULL)."""
    if "discount_amount" not in df.columns:
        return df
    return df.withColumn("discount_flag", discount_flag())


def add_rating_bucket(df: DataFrame, bands=RATING_BANDS, default: str = RATING_DEFAULT) -> DataFrame:
    """Add ``rating_bucket``: Excellent >= 4.5, Good >= 3.5, Average >= 2.5, else Poor."""
    if "rating" not in df.columns:
        return df
    return df.withColumn("rating_bucket", rating_bucket("rating", bands, default))


def add_text_length(df: DataFrame, col: str = "about_product") -> DataFrame:
    """Add ``about_product_length`` in characters; NULL text gives NULL."""
    if col not in df.columns:
        return df
    return df.withColumn(f"{col}_length", text_length(F.col(_q(col))))


def raw_lines(raw: DataFrame) -> DataFrame:
    """The ten CSV columns of raw rows, without delivery columns such as ``source_file``."""
    return raw.select(*[c for c in RAW_COLUMNS if c in raw.columns])


def clean_listings(
    raw: DataFrame, rename: Mapping[str, str] | None = None, deduplicate: Callable[[DataFrame], DataFrame] = drop_duplicate_rows
) -> DataFrame:
    """The whole cleaning job on raw lines, from header normalization to the derived features.

    Columns of the result follow the cleaned-layer order, with ``crawl_year`` and
    ``crawl_month`` last as they read back from partition folders; columns this job does
    not know pass through before them.
    """
    df = normalize_headers(raw, rename)
    df = trim_columns(df)
    df = deduplicate(df)
    df = blank_to_null(df)
    df = drop_link_columns(df)
    df = parse_numeric_columns(df)
    df = parse_collected_at(df)
    df = add_crawl_period(df)
    df = add_discount_amount(df)
    df = add_discount_flag(df)
    df = add_rating_bucket(df)
    df = add_text_length(df)
    known = [c for c in CLEANED_COLUMNS if c in df.columns and c not in ("crawl_year", "crawl_month")]
    extra = [c for c in df.columns if c not in CLEANED_COLUMNS]
    tail = [c for c in ("crawl_year", "crawl_month") if c in df.columns]
    return df.select(*[F.col(_q(c)) for c in known + extra + tail])


def clean_raw_rows(raw: DataFrame) -> DataFrame:
    """Clean rows of the raw table: drop the delivery columns, then run :func:`clean_listings`."""
    return clean_listings(raw_lines(raw))


def clean_rows_by_month(raw: DataFrame) -> DataFrame:
    """:func:`clean_raw_rows`, dealt by crawl month for ``write_partitioned(..., rebalance=False)``.

    Rows that were stored by crawl month can bring ``crawl_year`` and ``crawl_month`` along.
    """
    known = [c for c in PARTITION_COLUMNS if c in raw.columns]
    return clean_listings(raw.select(*raw_lines(raw).columns, *known), deduplicate=drop_duplicates_by_month)


