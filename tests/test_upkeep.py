"""Upkeep of the cleaned layer: what it keeps, and what it leaves alone."""

import pytest
from shelfwise.operators.cleaning import clean_raw_rows, clean_rows_by_month
from shelfwise.schema import CLEANED_COLUMNS
from shelfwise.sources.files import read_cleaned, write_partitioned
from shelfwise.sources.tables import read_table


def _rows(df):
    return sorted(map(repr, df.select(*CLEANED_COLUMNS).collect()))


def _files(spark, path):
    return {r[0] for r in spark.read.parquet(path).select("_metadata.file_path").distinct().collect()}


def test_cleaning_for_month_folders_shuffles_once(spark, sf001, tmp_path):
    """Copies are removed where the months are written, over the same rows as the plain cleaning."""
    raw = read_table(spark, sf001, "listing_rows")
    rows = clean_rows_by_month(raw)
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    write_partitioned(rows, str(tmp_path / "layer"), rebalance=False)
    assert _rows(read_cleaned(spark, str(tmp_path / "layer"))) == _rows(clean_raw_rows(raw))
