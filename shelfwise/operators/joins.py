"""Joins that spread frequent keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_join(rows: DataFrame, per_key: DataFrame, row_key: str, key: str, salts: int = 32) -> DataFrame:
    """Inner join of many rows with a table of one row per key; NULL keys match each other.

    Each row draws one of ``salts`` salts from a hash of its values, and the table is repeated once
    per salt, so the rows of one frequent key are shuffled to up to ``salts`` tasks.
    """
    salted = rows.withColumn("_row_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(salts)).cast("int"))
    repeated = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    matches = (F.col("_row_salt") == F.col("_salt")) & F.col(row_key).eqNullSafe(F.col(key))
    return salted.join(repeated, matches).drop("_row_salt", "_salt")
