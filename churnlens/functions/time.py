"""Calendar buckets in UTC, whatever the session time zone.

Spark renders a timestamp in the session time zone.  Shifting the instant by
that zone first (``to_utc_timestamp(ts, current_timezone())``) makes the
rendered wall clock the UTC one, so months and days are UTC everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: Column) -> Column:
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_month(ts: Column) -> Column:
    """``yyyy-MM`` of the timestamp in UTC."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM")


def utc_day(ts: Column) -> Column:
    """Calendar date of the timestamp in UTC."""
    return F.to_date(utc_wall_clock(ts))
