"""Randomized checks of the parsers against plain-Python statements of the same rules."""

import datetime as dt
import random
import re
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from shelfwise.functions import parse_number, parse_timestamp


def python_number(text):
    if text is None:
        return None
    kept = re.sub(r"[^0-9.]", "", text)
    try:
        return float(kept) if kept not in ("", ".") else None
    except ValueError:
        return None


def test_parse_number_matches_rule(spark):
    rnd = random.Random(11)
    alphabet = "0123456789..,$ KkRs%-+eE₹٣"
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [python_number(t) for t in texts]


PATTERN = re.compile(
    r"^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.(\d+))?)?)?"
    r" ?(Z|UTC|[+-]\d{2}:\d{2}|[A-Za-z][A-Za-z0-9_+-]*(?:/[A-Za-z0-9_+-]+)+)?$"
)


def python_timestamp(text):
    """The accepted forms, read with the standard library."""
    m = PATTERN.match(text.strip())
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        micros = int((frac or "")[:6].ljust(6, "0"))
        if int(s or 0) >= 60:
            return None
        local = dt.datetime(int(y), int(mo or 1), int(d or 1), int(h or 0), int(mi or 0), int(s or 0), micros)
        if zone in (None, "Z", "UTC"):
            return local.replace(tzinfo=dt.timezone.utc)
        if zone[0] in "+-":
            hours, minutes = int(zone[1:3]), int(zone[4:6])
            if hours >= 24 or minutes >= 60:
                return None
            sign = -1 if zone[0] == "-" else 1
            return local.replace(tzinfo=dt.timezone(sign * dt.timedelta(hours=hours, minutes=minutes)))
        return local.replace(tzinfo=ZoneInfo(zone))
    except (ValueError, KeyError):
        return None


def random_time_text(rnd):
    y = f"{rnd.randint(1990, 2030)}"
    parts = [y]
    if rnd.random() < 0.9:
        parts.append("-" + str(rnd.randint(0, 13)).zfill(rnd.choice([1, 2])))
        if rnd.random() < 0.9:
            parts.append("-" + str(rnd.randint(0, 32)).zfill(rnd.choice([1, 2])))
    text = "".join(parts)
    if rnd.random() < 0.7:
        text += rnd.choice([" ", "T"]) + f"{rnd.randint(0, 24)}:{rnd.randint(0, 60):02d}"
        if rnd.random() < 0.7:
            text += f":{rnd.randint(0, 60):02d}"
            if rnd.random() < 0.3:
                text += "." + "".join(rnd.choice("0123456789") for _ in range(rnd.randint(1, 9)))
    if rnd.random() < 0.5:
        zone = rnd.choice(["Z", "UTC", "+05:30", "-03:00", "+00:00", "-11:45", "Europe/Paris", "America/New_York",
                           "Asia/Kolkata", "Mars/Olympus"])
        text += rnd.choice(["", " "]) + zone
    if rnd.random() < 0.1:
        text = rnd.choice([" ", "\t"]) + text + rnd.choice([" ", "\n"])
    if rnd.random() < 0.05:
        text = rnd.choice(["08/01/2025 10:00", "not a date", "", "10:00:00", "2025/08/01", "20250801"])
    return text


def test_parse_timestamp_matches_rule(spark):
    rnd = random.Random(5)
    texts = [random_time_text(rnd) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.unix_micros(parse_timestamp("t"))).collect()]
    for text, us in zip(texts, got):
        want = python_timestamp(text)
        if want is None:
            assert us is None, text
        else:
            assert us == round(want.timestamp() * 1_000_000), text
