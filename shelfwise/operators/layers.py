"""Merging a new cleaned batch into the stored layer, and dimension upserts.

A delivered batch is a snapshot of the crawl months it holds: its months replace the stored
ones, all other months stay. The undated rows form one group that is replaced as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.parsing import parse_timestamp, utc_month, utc_year
from shelfwise.schema import CLEANED_COLUMNS, DIM_PRODUCT_COLUMNS
from shelfwise.session import shared_root


def batch_months(batch: DataFrame) -> DataFrame:
    """Distinct (crawl_year, crawl_month) groups of a batch; the undated group is (NULL, NULL)."""
    return batch.select("crawl_year", "crawl_month").distinct()


def replace_months(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Every batch row plus every stored row whose month the batch does not hold."""
    months = batch_months(batch).toDF("_y", "_m")
    cond = [existing.crawl_year.eqNullSafe(months._y), existing.crawl_month.eqNullSafe(months._m)]
    kept = existing.join(months, cond, "left_anti")
    cols = list(CLEANED_COLUMNS)
    return kept.select(*cols).unionByName(batch.select(*cols))


def layer_changes(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """What merging ``batch`` changes in the stored layer: ``change``, ``copies`` and the row, per distinct row.

    Rows are compared whole, with their number of copies: ``added`` if the merged layer holds more of them, ``removed``
    if it holds fewer, and left out if as many. Only months of the batch can differ, so only those are compared.
    """
    months = batch_months(batch).toDF("_y", "_m")
    touched = [existing.crawl_year.eqNullSafe(months._y), existing.crawl_month.eqNullSafe(months._m)]
    before = existing.join(months, touched, "left_semi").select(*CLEANED_COLUMNS, F.lit(-1).alias("copies"))
    both = before.unionByName(batch.select(*CLEANED_COLUMNS, F.lit(1).alias("copies")))
    changed = both.groupBy(*CLEANED_COLUMNS).agg(F.sum("copies").alias("copies")).where("copies <> 0")
    change = F.when(F.col("copies") > 0, "added").otherwise("removed").alias("change")
    return changed.select(change, F.abs("copies").alias("copies"), *CLEANED_COLUMNS)


def month_replacement_report(existing: DataFrame, batch: DataFrame, raw: DataFrame) -> DataFrame:
    """Per crawl month in either the stored layer or the batch: rows before and after, and raw files."""
    before = existing.groupBy("crawl_year", "crawl_month").agg(F.count(F.lit(1)).alias("rows_before"))
    in_batch = batch.groupBy("crawl_year", "crawl_month").agg(F.count(F.lit(1)).alias("batch_rows"))
    files = (
        raw.select("source_file", parse_timestamp("collected_at").alias("_ts"))
        .select("source_file", utc_year("_ts").alias("crawl_year"), utc_month("_ts").alias("crawl_month"))
        .groupBy("crawl_year", "crawl_month")
        .agg(F.countDistinct("source_file").alias("files"))
    )
    keys = before.select("crawl_year", "crawl_month").unionByName(in_batch.select("crawl_year", "crawl_month")).distinct()

    def attach(left: DataFrame, right: DataFrame, col: str) -> DataFrame:
        r = right.withColumnRenamed("crawl_year", "_y").withColumnRenamed("crawl_month", "_m")
        cond = [left.crawl_year.eqNullSafe(r._y), left.crawl_month.eqNullSafe(r._m)]
        return left.join(r, cond, "left").drop("_y", "_m")

    out = attach(attach(attach(keys, before, "rows_before"), in_batch, "batch_rows"), files, "files")
    replaced = F.col("batch_rows").isNotNull()
    return out.select(
        "crawl_year",
        "crawl_month",
        F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
        F.when(replaced, F.col("batch_rows")).otherwise(F.coalesce("rows_before", F.lit(0))).cast("bigint").alias("rows_after"),
        replaced.alias("replaced"),
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
    )


def upsert_product_dimension(existing_pairs: DataFrame, incoming_pairs: DataFrame) -> DataFrame:
    """Union of stored and incoming (name, category) pairs, each marked 'existing' or 'new'.

    Pairs compare with NULL equal to NULL. Stored pairs are never removed or duplicated.
    """
    old = existing_pairs.select(*DIM_PRODUCT_COLUMNS).distinct()
    inc = incoming_pairs.select(*DIM_PRODUCT_COLUMNS).distinct()
    seen = old.toDF("_n", "_c")
    cond = [inc.product_name.eqNullSafe(seen._n), inc.category.eqNullSafe(seen._c)]
    new = inc.join(seen, cond, "left_anti")
    return old.withColumn("origin", F.lit("existing")).unionByName(new.withColumn("origin", F.lit("new")))


def append_new_pairs(spark: SparkSession, dimension_path: str, incoming_pairs: DataFrame) -> DataFrame:
    """Append to the stored dimension only the (name, category) pairs it does not hold yet.

    Stored pairs are never rewritten or removed, so running the same delivery twice appends
    nothing the second time. Returns the pairs that were appended.
    """
    shared_root(spark)
    stored = spark.read.parquet(dimension_path).select(*DIM_PRODUCT_COLUMNS)
    merged = upsert_product_dimension(stored, incoming_pairs)
    new = merged.where(F.col("origin") == "new").select(*DIM_PRODUCT_COLUMNS)
    # Materialize before appending: the anti-join reads the folder being appended to.
    new = new.checkpoint(eager=True)
    new.write.mode("append").parquet(dimension_path)
    return new
