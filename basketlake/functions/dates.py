"""Date and time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def run_date_stamp(ts: Column) -> Column:
    """Snapshot partition value of a run: its UTC date as ISO text 'YYYY-MM-DD'."""
    return F.date_format(utc_date(ts), "yyyy-MM-dd")


def utc_parts(ts: Column) -> tuple[Column, Column, Column]:
    """Year, month and day of an instant in UTC."""
    d = utc_date(ts)
    return F.year(d), F.month(d), F.dayofmonth(d)


def parse_iso_utc(text: Column) -> Column:
    """Parse ISO-8601 UTC text such as 2026-03-01T03:52:36.468Z; anything else gives null."""
    patterns = [
        "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX", "yyyy-MM-dd'T'HH:mm:ss.SSSX", "yyyy-MM-dd'T'HH:mm:ssX",
        "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "yyyy-MM-dd'T'HH:mm:ssXXX",
    ]
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(p)) for p in patterns])
