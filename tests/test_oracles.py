"""Each query with a SQL statement of its result is compared with DuckDB on the same tables."""

import pytest

from shelfwise.plans import activity, events, jobs, prices, raw, reports
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

MODULES = (reports, raw, events, jobs, prices, activity)
CASES = sorted(
    (m.__name__.rsplit(".", 1)[1], name[:-4].lower())
    for m in MODULES
    for name in dir(m)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(m, name[:-4].lower())
)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("module,name", CASES)
def test_query_matches_sql(spark, sf001, con, module, name):
    mod = next(m for m in MODULES if m.__name__.endswith(module))
    got = spark_rows(getattr(mod, name)(spark, sf001))
    want = duck_rows(con, getattr(mod, name.upper() + "_SQL"))
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", ["monthly_snapshot", "raw_to_monthly_snapshot"])
def test_snapshot_order_oldest_first_undated_last(spark, sf001, name):
    mod = raw if name.startswith("raw") else reports
    rows = getattr(mod, name)(spark, sf001).collect()
    keys = [(r.crawl_year, r.crawl_month) for r in rows]
    dated = [k for k in keys if k[0] is not None]
    assert dated == sorted(dated)
    assert all(k[0] is None for k in keys[len(dated):])


def test_odd_tables(spark, data_root):
    """The odd copy (nulls, repeats, repeated keys) runs through cleaning and reports."""
    odd = f"{data_root}/odd"
    con = duck(odd)
    for mod, name in [(raw, "raw_to_monthly_snapshot"), (jobs, "count_layer_rows"), (reports, "best_seller_trends"),
                      (events, "select_new_raw_files"), (raw, "column_quality_profile")]:
        assert_same_rows(spark_rows(getattr(mod, name)(spark, odd)), duck_rows(con, getattr(mod, name.upper() + "_SQL")))
