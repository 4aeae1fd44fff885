"""Column expressions built only from Spark's built-in functions (no Python UDFs)."""

from shelfwise.functions.features import (
    contains_marker,
    discount_amount,
    discount_flag,
    discount_pct,
    rating_bucket,
    text_length,
)
from shelfwise.functions.parsing import (
    is_blank,
    parse_number,
    parse_timestamp,
    trim_spaces,
    utc_date,
    utc_month,
    utc_year,
)

__all__ = [
    "contains_marker",
    "discount_amount",
    "discount_flag",
    "discount_pct",
    "is_blank",
    "parse_number",
    "parse_timestamp",
    "rating_bucket",
    "text_length",
    "trim_spaces",
    "utc_date",
    "utc_month",
    "utc_year",
]
