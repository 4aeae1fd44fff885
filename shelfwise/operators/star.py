"""Dimensional model: split the cleaned layer into dim_product, dim_date and fact_sales.

Keys are natural. ``dim_product`` is distinct on (name, category), so a name listed under two
categories has two rows even though the warehouse declares the name as its key; the audit
below reports such keys instead of hiding them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.schema import DIM_DATE_COLUMNS, DIM_PRODUCT_COLUMNS, FACT_COLUMNS


def dim_product(cleaned: DataFrame) -> DataFrame:
    """Distinct (product_name, category) pairs, NULLs included."""
    return cleaned.select(*DIM_PRODUCT_COLUMNS).distinct()


def dim_date(cleaned: DataFrame) -> DataFrame:
    """Distinct observed (crawl_year, crawl_month) pairs, the undated pair included; no gap filling."""
    return cleaned.select(*DIM_DATE_COLUMNS).distinct()


def fact_sales(cleaned: DataFrame) -> DataFrame:
    """The ten fact columns of every cleaned row, repeats kept."""
    return cleaned.select(*FACT_COLUMNS)


def split_star(cleaned: DataFrame) -> dict[str, DataFrame]:
    """All three star tables, dimensions first. A missing input column is a ValueError."""
    needed = dict.fromkeys(DIM_PRODUCT_COLUMNS + FACT_COLUMNS)
    missing = [c for c in needed if c not in cleaned.columns]
    if missing:
        raise ValueError(f"cleaned layer lacks columns needed by the star: {missing}")
    return {"dim_product": dim_product(cleaned), "dim_date": dim_date(cleaned), "fact_sales": fact_sales(cleaned)}


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table: ``table_name``, ``row_count``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def newest_loaded(loads: DataFrame, cleaned: DataFrame, raw: DataFrame) -> DataFrame:
    """How new the data behind each loaded star table is; one row per row of ``loads``.

    ``loads`` holds ``table_name`` and ``status``; ``cleaned`` is the layer that the star was built from and
    ``raw`` what was delivered. Undated rows and tables that did not load have no newest month.
    """
    dated = F.when(F.col("crawl_year").isNotNull() & F.col("crawl_month").isNotNull(), F.struct("crawl_year", "crawl_month"))
    month = cleaned.agg(F.max(dated)).scalar()
    loaded = F.col("status") == "success"
    return loads.select(
        "table_name",
        F.when(loaded, month["crawl_year"]).alias("newest_crawl_year"),
        F.when(loaded, month["crawl_month"]).alias("newest_crawl_month"),
        F.when(loaded, raw.agg(F.max("file_modified_at")).scalar()).alias("newest_file_modified_at"),
    )


def audit_star_keys(star: Mapping[str, DataFrame], fact_rows: Column | None = None) -> DataFrame:
    """Six key checks on a star: duplicated and NULL keys per dimension, orphan fact rows per key.

    Orphan checks exempt NULL keys. Rows of both tables are counted per key and compared without a join, so a
    hot product does not land in one task. If the fact table comes summed up by its keys, ``fact_rows`` says
    how many fact rows each of its rows stands for.
    """
    sold = F.lit(1) if fact_rows is None else fact_rows

    def checks(dimension: str, key: Sequence[str], orphans: str) -> DataFrame:
        listed = star[dimension].select(*key, F.lit(1).alias("listed"), F.lit(0).cast("bigint").alias("sold"))
        facts = star["fact_sales"].select(*key, F.lit(0).alias("listed"), sold.cast("bigint").alias("sold"))
        keys = listed.unionByName(facts).groupBy(*key).agg(F.sum("listed").alias("listed"), F.sum("sold").alias("sold"))
        complete = reduce(Column.__and__, (F.col(c).isNotNull() for c in key))
        found = {
            f"{dimension}_duplicate_keys": F.count_if(complete & (F.col("listed") > 1)),
            f"{dimension}_null_keys": F.sum(F.when(~complete, F.col("listed"))),
            orphans: F.sum(F.when(complete & (F.col("listed") == 0), F.col("sold"))),
        }
        rows = [F.struct(F.lit(name).alias("check_name"), F.coalesce(n, F.lit(0)).cast("bigint").alias("violations")) for name, n in found.items()]
        return keys.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))

    products = checks("dim_product", ["product_name"], "fact_orphan_products")
    return products.unionByName(checks("dim_date", DIM_DATE_COLUMNS, "fact_orphan_dates"))
