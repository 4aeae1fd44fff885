"""The monthly snapshot as it was after each delivered file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.parsing import trim_spaces
from shelfwise.operators.cleaning import blank_to_null, parse_numeric_columns
from shelfwise.schema import RAW_COLUMNS

#: The order in which files count as delivered.
FILE_ORDER = ("batch", "file_modified_at", "source_file")
MONTH = ("crawl_year", "crawl_month")


def monthly_snapshots_by_file(delivered: DataFrame) -> DataFrame:
    """Rows, mean rating and mean discounted price of each crawl month after each file that brought new rows for it.

    ``delivered`` holds raw rows with their crawl month and the columns of ``FILE_ORDER``. Cleaning keeps one copy of a
    line, so a line counts from the first file that holds it, and the snapshots are running sums over files.
    """
    # One row per file: few enough to be numbered in one task.
    files = delivered.select(*FILE_ORDER).distinct().withColumn("file", F.row_number().over(Window.orderBy(*FILE_ORDER)))
    numbered = delivered.join(F.broadcast(files), list(FILE_ORDER))
    lines = numbered.select(*MONTH, "file", *[trim_spaces(c).alias(c) for c in RAW_COLUMNS])
    first = lines.groupBy(*MONTH, *RAW_COLUMNS).agg(F.min("file").alias("file"))
    measures = ("rating", "current_discounted_price")
    values = parse_numeric_columns(blank_to_null(first.select(*MONTH, "file", *measures)), measures)
    sums = [x for c in measures for x in (F.sum(c).alias(f"{c}_sum"), F.count(c).alias(f"{c}_count"))]
    brought = values.groupBy(*MONTH, "file").agg(F.count(F.lit(1)).alias("rows"), *sums)
    so_far = Window.partitionBy(*MONTH).orderBy("file")

    def mean(c: str) -> Column:
        return F.try_divide(F.sum(f"{c}_sum").over(so_far), F.sum(f"{c}_count").over(so_far))

    return brought.join(F.broadcast(files), "file").select(
        *MONTH,
        F.sum("rows").over(so_far).alias("total_products"),
        mean("rating").alias("avg_rating"),
        mean("current_discounted_price").alias("avg_price"),
        *FILE_ORDER,
    )
