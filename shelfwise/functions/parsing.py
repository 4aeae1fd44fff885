"""Parsing of scraped text: trimming, numbers and scrape times.

Every expression here is null-safe and never raises on bad text, whatever the session's ANSI
setting: bad input gives NULL.
"""

from __future__ import annotations

import re
from functools import lru_cache
from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnLike) -> Column:
    """Remove U+0020 spaces from both ends; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def is_blank(c: ColumnLike) -> Column:
    """True for NULL or for text that is empty after trimming spaces."""
    col = _col(c)
    return col.isNull() | (trim_spaces(col) == F.lit(""))


def parse_number(c: ColumnLike) -> Column:
    """Read displayed text as a double by deleting every character but ASCII digits and '.'.

    This deletes characters rather than extracting a number, on purpose, so that results
    match the cleaned history: ``$1,299.99`` gives 1299.99, ``4.6 out of 5 stars`` 4.65,
    ``4 out of 5`` 45, ``1.2K`` 1.2, ``Rs. 499`` 0.499 and ``1.299,00`` 1.299. Empty text,
    ``.`` and text left with two dots (``$10.99 - $12.99``) give NULL.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9.]", "")
    return digits.try_cast("double")


# Accepted scrape-time text: a year, optional month and day, an optional time after ' ' or
# 'T', then an optional zone (Z, UTC, +hh:mm / -hh:mm or a region id such as Europe/Paris),
# with or without a space before it.
TIMESTAMP_PATTERN = (
    r"^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?"
    r"(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.(\d+))?)?)?"
    r" ?(Z|UTC|[+-]\d{2}:\d{2}|[A-Za-z][A-Za-z0-9_+-]*(?:/[A-Za-z0-9_+-]+)*)?$"
)


#: Names that some zone databases list and Java's zone lookup rejects.
NOT_IN_JAVA = frozenset({"Factory", "ROC", "localtime", "posixrules"})

_SEP = "\u0001"
# The eight captured fields, written out between separators by one regex replacement.
_CANONICAL = "".join(f"{_SEP}${i}" for i in range(1, 9))


@lru_cache(maxsize=1)
def _known_regions() -> str:
    """A pattern of the region names of the IANA time-zone database that Java knows too (``Europe/Paris``, ``Japan``, ``GMT``).

    It is one text, as a literal for each of the hundreds of names makes the expression slow to build.
    """
    return "^(?:" + "|".join(map(re.escape, sorted(available_timezones() - NOT_IN_JAVA))) + r")\z"


def _timestamp_from_parts(parts: Column, has_sep: Column) -> Column:
    """Build the instant from the eight captured fields (see :func:`parse_timestamp`)."""
    matched = (F.size(parts) == 9) & ~has_sep

    def part(i: int) -> Column:
        return F.nullif(F.try_element_at(parts, F.lit(i + 1)), F.lit(""))

    year = part(1).try_cast("int")
    month = F.coalesce(part(2), F.lit("1")).try_cast("int")
    day = F.coalesce(part(3), F.lit("1")).try_cast("int")
    hour = F.coalesce(part(4), F.lit("0")).try_cast("int")
    minute = F.coalesce(part(5), F.lit("0")).try_cast("int")
    second = F.coalesce(part(6), F.lit("0")).try_cast("int")
    micros = F.rpad(F.substring(F.coalesce(part(7), F.lit("")), 1, 6), 6, "0")
    seconds = F.concat(second.cast("string"), F.lit("."), micros).try_cast("decimal(16,6)")
    zone = F.coalesce(part(8), F.lit("UTC"))
    as_utc = F.try_make_timestamp(year, month, day, hour, minute, seconds, F.lit("UTC"))
    off_h = F.substring(zone, 2, 2).try_cast("bigint")
    off_m = F.substring(zone, 5, 2).try_cast("bigint")
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1)).cast("bigint")
    shifted = F.timestamp_micros(F.unix_micros(as_utc) - sign * (off_h * 60 + off_m) * F.lit(60_000_000).cast("bigint"))
    is_offset = zone.startswith("+") | zone.startswith("-")
    # Unknown region names would make the zone lookup raise, so only known ones reach it.
    ts = (
        F.when((zone == "UTC") | (zone == "Z"), as_utc)
        .when(is_offset, F.when((off_h < 24) & (off_m < 60), shifted))
        .when(zone.rlike(_known_regions()), F.try_make_timestamp(year, month, day, hour, minute, seconds, zone))
    )
    # make_timestamp rolls second 60 into the next minute; treat it as impossible instead.
    return F.when(matched & (second < 60), ts)


def parse_timestamp(c: ColumnLike) -> Column:
    """Parse scrape-time text into a TIMESTAMP (an instant).

    Surrounding white space is ignored. A missing month or day means the first, a missing
    time midnight, and a missing zone UTC. Impossible dates, a time without a date and any
    other text give NULL. The result does not depend on the session time zone.

    The text is matched once: a single replacement writes the captured fields between
    separators, and a one-element ``transform`` binds that result so the fields are read
    from it without matching again. The wall-clock time is built as UTC, a fixed offset is
    applied by arithmetic, and only region names (``Europe/Paris``) pay for a zone lookup.
    Derive year and month from a column holding this result, not from the expression again.
    """
    text = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    parts = F.split(F.regexp_replace(text, TIMESTAMP_PATTERN, _CANONICAL), _SEP)
    bound = F.array(F.struct(parts.alias("p"), (F.instr(text, _SEP) > 0).alias("s")))
    return F.element_at(F.transform(bound, lambda r: _timestamp_from_parts(r["p"], r["s"])), 1)


def utc_date(ts: ColumnLike) -> Column:
    """Calendar day of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_year(ts: ColumnLike) -> Column:
    """Year of an instant in UTC."""
    return F.year(utc_date(ts))


def utc_month(ts: ColumnLike) -> Column:
    """Month (1-12) of an instant in UTC."""
    return F.month(utc_date(ts))


def clock_micros(column: str) -> Column:
    """Microseconds from 1970 to a time as its clock reads; for a time without zone, no session setting matters."""
    seconds = F.unix_date(F.to_date(column)).cast("bigint") * 86_400 + F.hour(column) * 3600 + F.minute(column) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), column) * 1_000_000).cast("bigint")
