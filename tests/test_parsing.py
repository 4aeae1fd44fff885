"""Number and scrape-time parsing, one case per rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import parse_number, parse_timestamp, trim_spaces, utc_month, utc_year

NUMBERS = [
    ("$1,299.99", 1299.99), ("1.299,00", 1.299), ("4.6 out of 5 stars", 4.65), ("4 out of 5", 45.0),
    ("-5", 5.0), ("1.2K", 1.2), ("1.0E7", 1.07), ("Rs. 499", 0.499), ("5.", 5.0), (".5", 0.5),
    ("10.99 - 12.99", None), ("$10.99 - $12.99", None), ("No Discount", None), (".", None), ("", None),
    ("$1.2.3", None), ("₹1,299", 1299.0), ("USD 1299.99", 1299.99), ("88%", 88.0), ("1,234 ratings", 1234.0),
    (None, None),
]


def test_parse_number(spark):
    df = spark.createDataFrame([(t,) for t, _ in NUMBERS], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [v for _, v in NUMBERS]


UTC = dt.timezone.utc
TIMES = [
    ("2025-08-01 10:00:00", dt.datetime(2025, 8, 1, 10, 0, tzinfo=UTC)),
    ("  2025-08-01 10:00:00\t", dt.datetime(2025, 8, 1, 10, 0, tzinfo=UTC)),
    ("2025-08-01T10:00:00Z", dt.datetime(2025, 8, 1, 10, 0, tzinfo=UTC)),
    ("2025-08-01 10:00:00+05:30", dt.datetime(2025, 8, 1, 4, 30, tzinfo=UTC)),
    ("2025-08-01 00:30:00 +05:30", dt.datetime(2025, 7, 31, 19, 0, tzinfo=UTC)),
    ("2025-08-01 10:00:00-03:00", dt.datetime(2025, 8, 1, 13, 0, tzinfo=UTC)),
    ("2025-08-01 10:00:00 UTC", dt.datetime(2025, 8, 1, 10, 0, tzinfo=UTC)),
    ("2025-08-01 10:00:00 Europe/Paris", dt.datetime(2025, 8, 1, 8, 0, tzinfo=UTC)),
    ("2025-08-01 10:00:00 GMT", dt.datetime(2025, 8, 1, 10, 0, tzinfo=UTC)),
    ("2025-08-01 10:00:00 Japan", dt.datetime(2025, 8, 1, 1, 0, tzinfo=UTC)),
    ("2025-08-01 10:00:00 PM", None), ("2025-08-01 10:00:00 Factory", None),
    ("2025-08-01 10:00:00.123456", dt.datetime(2025, 8, 1, 10, 0, 0, 123456, tzinfo=UTC)),
    ("2025-8-1 9:5", dt.datetime(2025, 8, 1, 9, 5, tzinfo=UTC)),
    ("2025-08-01", dt.datetime(2025, 8, 1, tzinfo=UTC)),
    ("2025-08", dt.datetime(2025, 8, 1, tzinfo=UTC)),
    ("2025", dt.datetime(2025, 1, 1, tzinfo=UTC)),
    ("2025-02-30", None), ("10:00:00", None), ("08/01/2025 10:00", None), ("2025/08/01", None),
    ("not a date", None), ("", None), ("2025-08-01 10:00:60", None), ("2025-08-01 24:00:00", None), (None, None),
]


@pytest.mark.parametrize("tz", ["UTC", "America/New_York"])
def test_parse_timestamp_ignores_session_zone(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame([(t,) for t, _ in TIMES], "t string")
        ts = parse_timestamp("t")
        rows = df.select(F.unix_micros(ts).alias("us"), utc_year(ts).alias("y"), utc_month(ts).alias("m")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for (text, want), row in zip(TIMES, rows):
        if want is None:
            assert row.us is None, text
        else:
            assert row.us == int(want.timestamp() * 1_000_000), text
            assert (row.y, row.m) == (want.year, want.month), text


def test_trim_only_spaces(spark):
    df = spark.createDataFrame([("  a b  ",), ("\ta\t",), (" a ",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(trim_spaces("t")).collect()]
    assert got == ["a b", "\ta\t", " a ", "", None]
