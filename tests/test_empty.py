"""Every single-table operator runs on an empty input and returns an empty (or one-row) result."""

import inspect

import pytest

from shelfwise.operators import file_events, raw_reports, reports
from shelfwise.operators.cleaning import clean_raw_rows
from shelfwise.operators.classify import fill_missing_categories
from shelfwise.operators.graph import product_identity_resolution
from shelfwise.operators.sampling import stratified_sample
from shelfwise.operators.segments import price_rating_segments
from shelfwise.operators.similarity import near_duplicate_titles
from shelfwise.schema import CLEANED_SCHEMA, RAW_DELIVERY_SCHEMA

ONE_ROW = {"average_discount_pct", "column_quality_profile"}


def _single_input(mod):
    out = []
    for name, fn in vars(mod).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
            continue
        params = [p for p in inspect.signature(fn).parameters.values() if p.default is inspect.Parameter.empty]
        if len(params) == 1:
            out.append((mod.__name__.rsplit(".", 1)[1], name))
    return out


CASES = _single_input(reports) + _single_input(raw_reports) + _single_input(file_events)


@pytest.fixture(scope="module")
def empties(spark, data_root):
    events_schema = spark.read.parquet(f"{data_root}/sf0.001/raw_file_events.parquet").schema
    return {
        "reports": spark.createDataFrame([], CLEANED_SCHEMA),
        "raw_reports": spark.createDataFrame([], RAW_DELIVERY_SCHEMA),
        "file_events": spark.createDataFrame([], events_schema),
    }


@pytest.mark.parametrize("module,name", CASES)
def test_operator_on_empty_input(empties, module, name):
    mod = {"reports": reports, "raw_reports": raw_reports, "file_events": file_events}[module]
    n = getattr(mod, name)(empties[module]).count()
    if name == "column_quality_profile":
        assert n == 10
    else:
        assert n == (1 if name in ONE_ROW else 0)


def test_models_on_empty_input(spark, empties):
    cleaned, raw = empties["reports"], empties["raw_reports"]
    assert clean_raw_rows(raw).count() == 0
    assert stratified_sample(cleaned, "category").count() == 0
    assert near_duplicate_titles(cleaned).count() == 0
    assert price_rating_segments(cleaned).count() == 0
    assert product_identity_resolution(raw).count() == 0
    predictions, metrics = fill_missing_categories(cleaned)
    assert predictions.count() == 0 and metrics.collect()[0].heldout_rows == 0
