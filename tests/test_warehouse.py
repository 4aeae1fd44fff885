"""Warehouse loads: typed tables, full replacement, refusal of overlong text, and plan shapes."""

import uuid

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import clean_raw_rows
from shelfwise.plans import reports
from shelfwise.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(reports.average_discount_pct(spark, sf001))
    assert "PushedFilters: [IsNotNull(listed_price), GreaterThan(listed_price,0.0)]" in plan
    assert "ReadSchema: struct<current_discounted_price:double,listed_price:double>" in plan


def test_no_python_evaluation_in_plans(spark, sf001):
    from shelfwise.plans import raw

    for fn in (reports.best_seller_trends, reports.price_change_events, raw.raw_to_monthly_snapshot, raw.column_quality_profile):
        plan = _plan(fn(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_uses_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(reports.product_popularity(spark, sf001))


def test_dimension_append_is_idempotent(spark, sf001, tmp_path):
    from shelfwise.operators.cleaning import clean_raw_rows
    from shelfwise.operators.layers import append_new_pairs
    from shelfwise.operators.star import dim_product

    path = str(tmp_path / "dim_product")
    stored = dim_product(read_table(spark, sf001, "transformed_listings"))
    stored.write.parquet(path)
    before = stored.count()
    incoming = dim_product(clean_raw_rows(read_table(spark, sf001, "listing_rows")))
    added = append_new_pairs(spark, path, incoming).count()
    after = spark.read.parquet(path)
    assert after.count() == before + added
    assert after.distinct().count() == after.count()
    assert append_new_pairs(spark, path, incoming).count() == 0
    assert spark.read.parquet(path).count() == before + added


def _query_functions():
    import inspect

    from shelfwise.plans import events, raw

    out = []
    for mod in (reports, raw, events):
        for name, fn in vars(mod).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == mod.__name__:
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                    out.append((mod.__name__.rsplit(".", 1)[1], name))
    return sorted(out)


@pytest.mark.parametrize("module,name", _query_functions())
def test_plans_have_no_cross_joins_or_python(spark, data_root, module, name):
    import importlib

    fn = getattr(importlib.import_module(f"shelfwise.plans.{module}"), name)
    plan = _plan(fn(spark, f"{data_root}/sf0.001"))
    for bad in ("NestedLoop", "Cartesian", "EvalPython", "PythonUDF"):
        assert bad not in plan, bad


def test_full_refresh_twice_gives_the_merged_layer(spark, data_root):
    """Names too long for the warehouse stay in the returned rows, run after run."""
    from shelfwise.plans import jobs
    from shelfwise.schema import FACT_COLUMNS

    data_dir = f"{data_root}/sf0.001"
    merged = jobs.replace_cleaned_months(spark, data_dir).select(*FACT_COLUMNS)
    assert merged.where(F.length("product_name") > 255).count() > 0
    want = sorted(map(repr, merged.collect()))
    for _ in range(2):
        assert sorted(map(repr, jobs.full_refresh_run(spark, data_dir).collect())) == want


def test_loaded_warehouse_holds_the_merged_layer(spark, data_root, tmp_path):
    """Without overlong names all tables load, and the report dates them."""
    from shelfwise.plans import jobs

    for table in ("listing_rows", "transformed_listings"):
        rows = read_table(spark, f"{data_root}/sf0.001", table)
        short = "(product_name is null or length(trim(product_name)) <= 255) and coalesce(length(category), 0) <= 255"
        rows.where(short).write.parquet(f"{tmp_path}/{table}.parquet")
    layer, loads = jobs.refresh_all(spark, str(tmp_path), f"{tmp_path}/run")
    assert {(r.status, r.row_count == r.curated_rows > 0) for r in loads.collect()} == {("success", True)}
    assert loads.where("table_name = 'fact_sales'").first().row_count == layer.count()
    report = jobs.warehouse_freshness_report(spark, str(tmp_path)).collect()
    newest = read_table(spark, str(tmp_path), "listing_rows").agg(F.max("file_modified_at")).first()[0]
    month = max(tuple(r) for r in layer.where("crawl_year is not null").select("crawl_year", "crawl_month").distinct().collect())
    assert sorted(r.table_name for r in report) == ["dim_date", "dim_product", "fact_sales"]
    assert {tuple(r)[1:] for r in report} == {(*month, newest)}


def test_star_of_an_empty_layer(spark, sf001, tmp_path):
    from shelfwise.plans import jobs

    empty = spark.createDataFrame([], read_table(spark, sf001, "transformed_listings").schema)
    jobs.build_star(spark, empty, str(tmp_path / "curated"))
    loads = jobs.load_warehouse(spark, str(tmp_path / "curated"), f"wh_{uuid.uuid4().hex[:8]}", str(tmp_path / "wh"))
    assert {tuple(r)[1:] for r in loads.collect()} == {(0, 0, "success")}
