"""SQL fragments for DuckDB oracles that mirror the library's parsing rules.

They restate, in plain SQL, how raw text becomes numbers and times, so that the oracles of
queries over the raw delivery can be written as ordinary SELECT statements.
"""

from __future__ import annotations

from shelfwise.functions.parsing import TIMESTAMP_PATTERN
from shelfwise.schema import RAW_COLUMNS

_WS = "' \\t\\n\\r\\f\\v'"


def number_sql(col: str) -> str:
    """Delete all but ASCII digits and '.', then read a double (NULL when unreadable)."""
    return f"TRY_CAST(NULLIF(regexp_replace({col}, '[^0-9.]', '', 'g'), '') AS DOUBLE)"


def timestamp_sql(col: str) -> str:
    """Parse scrape-time text into a TIMESTAMPTZ by the accepted forms (see ``parse_timestamp``)."""
    g = f"regexp_extract(trim({col}, {chr(39)} {chr(39)} || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '{TIMESTAMP_PATTERN}', ['y','mo','d','h','mi','s','f','z'])"
    naive = (
        "try(make_timestamp(CAST(g.y AS INTEGER), CAST(coalesce(nullif(g.mo, ''), '1') AS INTEGER), "
        "CAST(coalesce(nullif(g.d, ''), '1') AS INTEGER), CAST(coalesce(nullif(g.h, ''), '0') AS INTEGER), "
        "CAST(coalesce(nullif(g.mi, ''), '0') AS INTEGER), "
        "CAST(coalesce(nullif(g.s, ''), '0') AS INTEGER) + CAST('0.' || rpad(left(g.f, 6), 6, '0') AS DOUBLE)))"
    )
    offset = (
        "(CASE WHEN left(g.z, 1) = '-' THEN -1 ELSE 1 END) * "
        "(CAST(substr(g.z, 2, 2) AS INTEGER) * 60 + CAST(substr(g.z, 5, 2) AS INTEGER))"
    )
    body = (
        "CASE WHEN g.y = '' OR CAST(coalesce(nullif(g.s, ''), '0') AS INTEGER) >= 60 THEN NULL "
        f"WHEN g.z IN ('', 'Z', 'UTC') THEN CAST({naive} AS TIMESTAMPTZ) "
        f"WHEN g.z SIMILAR TO '[+-][0-9]{{2}}:[0-9]{{2}}' THEN CAST({naive} - to_minutes({offset}) AS TIMESTAMPTZ) "
        f"ELSE try(timezone(g.z, {naive})) END"
    )
    return f"(list_transform([{g}], lambda g: {body})[1])"


def trimmed_lines_sql(table: str = "listing_rows", keep: tuple[str, ...] = ()) -> str:
    cols = [*keep] + [f"trim({c}, ' ') AS {c}" for c in RAW_COLUMNS]
    return f"SELECT {', '.join(cols)} FROM {table}"


def cleaned_sql(table: str = "listing_rows") -> str:
    """The cleaning job as one SELECT over a raw table."""
    distinct = trimmed_lines_sql(table).replace("SELECT ", "SELECT DISTINCT ", 1)
    blanks = ", ".join(f"nullif({c}, '') AS {c}" for c in RAW_COLUMNS)
    return f"""
SELECT product_name, category, current_discounted_price, listed_price, rating, number_of_reviews, collected_at,
       about_product, listed_price - current_discounted_price AS discount_amount,
       CAST(CASE WHEN listed_price - current_discounted_price > 0 THEN 1 ELSE 0 END AS INTEGER) AS discount_flag,
       CASE WHEN rating >= 4.5 THEN 'Excellent' WHEN rating >= 3.5 THEN 'Good' WHEN rating >= 2.5 THEN 'Average'
            ELSE 'Poor' END AS rating_bucket,
       CAST(length(about_product) AS INTEGER) AS about_product_length,
       CAST(year(collected_at) AS INTEGER) AS crawl_year, CAST(month(collected_at) AS INTEGER) AS crawl_month
FROM (
  SELECT product_name, category, {number_sql('current_discounted_price')} AS current_discounted_price,
         {number_sql('listed_price')} AS listed_price, {number_sql('rating')} AS rating,
         {number_sql('number_of_reviews')} AS number_of_reviews, {timestamp_sql('collected_at')} AS collected_at,
         about_product
  FROM (SELECT {blanks} FROM ({distinct}) AS _d) AS _b
) AS _c
"""
