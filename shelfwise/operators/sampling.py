"""Exact-size stratified sampling without replacement.

Each category with n rows gets exactly ceil(fraction * n) rows, chosen uniformly: every row
draws a uniform key from ``rand(seed)`` at the scan (so repeated copies are separate
candidates), and the sample is the rows with the smallest keys per category.

No category is ever sorted whole. Only rows below a per-category key threshold p, set a few
standard deviations above the target, are kept as candidates; their keys are counted in 1024
buckets below p, and only the one bucket that holds the cut is ranked. A category whose
candidates fall short (very unlikely) is redrawn with p = 1, so the size is always exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.joins import salted_join

BUCKETS = 1024


def _cat_join(left: DataFrame, right: DataFrame, col: str) -> DataFrame:
    r = right.withColumnRenamed(col, "_cat")
    return left.join(r, left[col].eqNullSafe(r["_cat"])).drop("_cat")


def _row_join(rows: DataFrame, per_category: DataFrame, col: str) -> DataFrame:
    return salted_join(rows, per_category.withColumnRenamed(col, "_cat"), col, "_cat").drop("_cat")


def stratified_sample(df: DataFrame, by: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Exactly ceil(fraction * n) rows per value of ``by`` (NULL is one group), uniformly at random."""
    cols = df.columns
    keyed = df.withColumn("_u", F.rand(seed))
    stats = df.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    stats = stats.withColumn("_k", F.ceil(F.col("_n") * F.lit(fraction)).cast("bigint"))
    slack = F.col("_k") + F.lit(4.0) * F.sqrt(F.col("_k")) + F.lit(16.0)
    stats = stats.withColumn("_p", F.least(F.lit(1.0), slack / F.col("_n")))

    first = _row_join(keyed, stats, by).where(F.col("_u") < F.col("_p"))
    found = first.groupBy(by).agg(F.count(F.lit(1)).alias("_c"))
    short = _cat_join(stats, found, by).where(F.col("_c") < F.col("_k")).select(by).withColumn("_redo", F.lit(True))
    stats = (
        stats.join(short.withColumnRenamed(by, "_cat"), stats[by].eqNullSafe(F.col("_cat")), "left")
        .drop("_cat")
        .withColumn("_p", F.when(F.col("_redo"), F.lit(1.0)).otherwise(F.col("_p")))
        .drop("_redo")
    )
    cand = _row_join(keyed, stats, by).where(F.col("_u") < F.col("_p"))
    cand = cand.withColumn("_b", F.least(F.floor(F.col("_u") / F.col("_p") * BUCKETS), F.lit(BUCKETS - 1)))

    counts = cand.groupBy(by, "_b").agg(F.count(F.lit(1)).alias("_bc"))
    w = Window.partitionBy(by).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumn("_cum", F.sum("_bc").over(w))
    counts = _cat_join(counts, stats.select(by, "_k"), by)
    # The boundary bucket is the first whose running count reaches k; earlier buckets are taken whole.
    cut = (
        counts.where(F.col("_cum") >= F.col("_k"))
        .groupBy(by)
        .agg(F.min(F.struct("_b", "_cum", "_bc", "_k")).alias("_m"))
        .select(
            by,
            F.col("_m._b").alias("_cut"),
            (F.col("_m._k") - (F.col("_m._cum") - F.col("_m._bc"))).alias("_need"),
        )
    )
    cand = _cat_join(cand, cut, by)
    below = cand.where(F.col("_b") < F.col("_cut"))
    edge = cand.where(F.col("_b") == F.col("_cut"))
    edge = edge.withColumn("_r", F.row_number().over(Window.partitionBy(by).orderBy("_u"))).where(
        F.col("_r") <= F.col("_need")
    )
    return below.select(*cols).unionByName(edge.select(*cols))
