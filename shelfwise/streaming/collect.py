"""Streams that collect delivered rows, and the values among them that can't be read, as files arrive.

Each batch replaces its own folder, so a batch that is repeated after a failure writes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.parsing import trim_spaces
from shelfwise.operators.raw_reports import quarantine_unparseable_rows
from shelfwise.schema import PARSED_FIELDS, RAW_COLUMNS
from shelfwise.streaming.run import run_stream
from shelfwise.streaming.sources import new_files, read_new_csv


def stream_csv_rows(
    spark: SparkSession, raw_dir: str, out_dir: str, checkpoint: str, trigger: dict | None = None, max_files_per_trigger: int = 20, **csv_options
):
    """Collect the rows of delivered CSV files in ``out_dir``, every row of every file once.

    Columns are known by each file's own header, in any order. Values are text: spaces at the ends go, empty ones
    become NULL, and all else arrives as delivered, line breaks in quotes included. ``source_file`` is the file's path.
    A file that lacks a column stops the stream with an error that names it, before any row of its batch is written.
    """

    def process(files: DataFrame, batch_id: int) -> None:
        values = [F.nullif(trim_spaces(c), F.lit("")).alias(c) for c in RAW_COLUMNS]
        read_new_csv(files, **csv_options).select("source_file", *values).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    files = new_files(spark, raw_dir, max_files_per_trigger)
    return run_stream(files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process), trigger)


def read_csv_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows collected by :func:`stream_csv_rows`."""
    return spark.read.parquet(out_dir).select("source_file", *RAW_COLUMNS)


def stream_quarantine(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Set aside the values of raw rows that are neither blank nor readable, counted by file, field and text."""

    def process(rows: DataFrame, batch_id: int) -> None:
        quarantine_unparseable_rows(rows).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    # Chosen before the batches are cut, so that no other column is read from the files.
    values = stream.select("source_file", *PARSED_FIELDS)
    return run_stream(values.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process), trigger)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The values set aside by :func:`stream_quarantine`; a file that arrived in several batches is added up."""
    return spark.read.parquet(out_dir).groupBy("source_file", "field", "raw_text").agg(F.sum("rows").alias("rows"))
