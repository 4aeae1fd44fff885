"""Results do not depend on session settings: the time zone (instants, days and months are
taken in UTC), ANSI mode or adaptive execution."""

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import jobs, raw, reports
from tests.compare import assert_same_rows, duck, duck_rows, rows_of

CASES = [
    (raw, "late_rows_by_month"),
    (raw, "daily_collection_volume"),
    (raw, "parse_collection_time"),
    (raw, "rows_per_delivery_file"),
    (jobs, "check_cleaned_features"),
    (jobs, "clean_raw_listings"),
    (reports, "latest_listing_per_product"),
]


@pytest.mark.parametrize("module,name", [(m.__name__.rsplit(".", 1)[1], n) for m, n in CASES])
def test_same_instants_in_another_session_zone(spark, data_root, module, name):
    mod = {"raw": raw, "jobs": jobs, "reports": reports}[module]
    data_dir = f"{data_root}/sf0.001"
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = getattr(mod, name)(spark, data_dir)
        ts_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "timestamp"]
        df = df.select(*[F.unix_micros(c).alias(c) if c in ts_cols else F.col(c) for c in df.columns])
        got = rows_of(df.toPandas())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    cols = ", ".join(f"epoch_us({c}) AS {c}" if c in ts_cols else f'"{c}"' for c in df.columns)
    sql = getattr(mod, name.upper() + "_SQL")
    assert_same_rows(got, duck_rows(duck(data_dir), f"SELECT {cols} FROM ({sql}) AS q"))


SETTINGS = [
    {"spark.sql.ansi.enabled": "false"},
    {"spark.sql.adaptive.enabled": "false"},
]
OTHER_CASES = [
    (raw, "raw_to_monthly_snapshot"),
    (raw, "column_quality_profile"),
    (reports, "best_seller_trends"),
    (reports, "price_change_events"),
    (jobs, "replace_cleaned_months"),
]


@pytest.mark.parametrize("settings", SETTINGS, ids=lambda s: ",".join(f"{k}={v}" for k, v in s.items()))
def test_same_results_under_other_session_settings(spark, data_root, settings):
    data_dir = f"{data_root}/sf0.001"
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        results = {name: rows_of(getattr(mod, name)(spark, data_dir).toPandas()) for mod, name in OTHER_CASES}
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    con = duck(data_dir)
    for mod, name in OTHER_CASES:
        assert_same_rows(results[name], duck_rows(con, getattr(mod, name.upper() + "_SQL")))
