"""File sources and sinks: delivered CSV files and the Parquet layers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schema import CLEANED_SCHEMA, PARTITION_COLUMNS


def read_raw_csv(spark: SparkSession, path: str | list[str], infer_schema: bool = False, **options) -> DataFrame:
    """Read delivered listing CSV files with a header, tolerating bad rows.

    Every column is read as text unless ``infer_schema`` is set: inferring and then trimming
    back to text can corrupt values (a large number prints as ``1.0E7``). Extra reader options
    such as ``escape`` or ``multiLine`` pass through.
    """
    reader = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("inferSchema", bool(infer_schema))
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def write_csv_delivery(df: DataFrame, path: str) -> None:
    """Write rows as a CSV delivery with a header, keeping padding spaces as they are and doubling quotes."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_cleaned(spark: SparkSession, path: str, schema=CLEANED_SCHEMA) -> DataFrame:
    """Read the whole month-partitioned cleaned layer.

    Year and month come from the folder names; the schema pins them to INT so that a layer of
    only undated rows still reads with the right types. Columns come back in schema order.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name) for f in schema.fields])


def month_dir(root: str, year: int | None, month: int | None) -> str:
    """The folder of one crawl month in a month-partitioned layer."""
    names = ("__HIVE_DEFAULT_PARTITION__" if x is None else x for x in (year, month))
    return "{}/crawl_year={}/crawl_month={}".format(root, *names)


def write_partitioned(df: DataFrame, path: str, by: Iterable[str] = PARTITION_COLUMNS, rebalance: bool = True) -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions present in ``df``.

    All other partitions stay. Rows with NULL partition values go to the default (null)
    partition. The rebalance hint lets adaptive execution split a large month over several
    writer tasks and merge small ones, instead of sending each month to a single task. It shuffles all
    rows; without ``rebalance`` each task writes what it holds, for rows that already lie together.
    Errors propagate, so a failed write fails the job.
    """
    by = list(by)
    (
        (df.hint("rebalance", *by) if rebalance else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def write_unpartitioned(df: DataFrame, path: str) -> None:
    """Replace the whole folder at ``path`` with ``df`` (used when no partition column exists)."""
    df.write.mode("overwrite").parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Replace a table folder; alias of :func:`write_unpartitioned` for report outputs."""
    write_unpartitioned(df, path)


def write_star(star, root: str) -> None:
    """Overwrite one Parquet folder per star table under ``root`` (dimensions first)."""
    for name, df in star.items():
        write_unpartitioned(df, f"{root.rstrip('/')}/{name}")


def read_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read the three curated star tables written by :func:`write_star`."""
    return {name: spark.read.parquet(f"{root.rstrip('/')}/{name}") for name in ("dim_product", "dim_date", "fact_sales")}
