"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST = "dd/MM/yyyy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, fmt: str = DAY_FIRST) -> Column:
    """Text to date with an explicit format; text that is not a real date in
    that form gives null rather than an error (the parser is strict, so
    31/02/2011 is rejected, not rolled over)."""
    return F.try_to_date(_col(c), fmt)


def week_number(d: str | Column) -> Column:
    """Sunday-first week of the year, 0..53: days before the year's first
    Sunday are week 0 (the ``%U`` convention, not ISO weeks)."""
    d = _col(d)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def month_of(d: str | Column) -> Column:
    return F.month(_col(d)).cast("int")


def day_of(d: str | Column) -> Column:
    return F.dayofmonth(_col(d)).cast("int")


_TIME_PATTERN = r"^([0-9]{1,2}):([0-9]{2})$"


def time_parts(c: str | Column) -> tuple[Column, Column]:
    """Hour and minute from ``H:MM`` or ``HH:MM`` text; anything else gives
    null in both."""
    c = _col(c)
    ok = c.rlike(_TIME_PATTERN)
    hour = F.when(ok, F.regexp_extract(c, _TIME_PATTERN, 1).cast("int"))
    minute = F.when(ok, F.regexp_extract(c, _TIME_PATTERN, 2).cast("int"))
    return hour, minute


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def split_key(c: str | Column, year_chars: int = 4) -> tuple[Column, Column]:
    """Split a key into its leading year characters and the rest, both text."""
    c = _col(c)
    return F.substring(c, 1, year_chars), F.substr(c, F.lit(year_chars + 1))
