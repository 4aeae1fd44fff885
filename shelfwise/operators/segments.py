"""Price and rating segments for reporting.

Rows are placed in a price quartile band (quartile edges from an approximate quantile over all
priced rows, computed once as a scalar subquery) crossed with their rating bucket. Unpriced rows form band 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def price_rating_segments(cleaned: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """One row per (price band, rating bucket): rows, price range and means of price and rating."""
    p = "current_discounted_price"
    edges = cleaned.agg(F.percentile_approx(p, [0.25, 0.5, 0.75], accuracy)).scalar()
    tagged = cleaned.withColumn("_q", edges)
    band = (
        F.when(F.col(p).isNull(), 0)
        .when(F.col(p) <= F.col("_q")[0], 1)
        .when(F.col(p) <= F.col("_q")[1], 2)
        .when(F.col(p) <= F.col("_q")[2], 3)
        .otherwise(4)
    )
    grouped = tagged.groupBy(band.alias("price_band"), "rating_bucket").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(p).alias("min_price"),
        F.max(p).alias("max_price"),
        F.avg(p).alias("avg_price"),
        F.avg("rating").alias("avg_rating"),
    )
    label = F.concat(F.lit("price_q"), F.col("price_band").cast("string"), F.lit("_"), F.lower("rating_bucket"))
    return grouped.select(label.alias("segment"), F.col("price_band").cast("int"), "rating_bucket", "rows",
                          "min_price", "max_price", "avg_price", "avg_rating")
