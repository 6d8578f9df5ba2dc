"""Calendar expressions.

Three weekday numberings are in use: Monday = 0 (features and item forecasts), Sunday = 0
(sales and dashboards), and Spark's own ``dayofweek`` with Sunday = 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday_monday0(d: Column) -> Column:
    """0 for Monday .. 6 for Sunday."""
    return F.weekday(d)


def weekday_sunday0(d: Column) -> Column:
    """0 for Sunday .. 6 for Saturday."""
    return F.dayofweek(d) - 1


def day_name(d: Column) -> Column:
    """Full English day name, e.g. 'Monday'."""
    return F.date_format(d, "EEEE")


def short_day_name(d: Column) -> Column:
    """Three-letter English day name, e.g. 'Mon'."""
    return F.date_format(d, "EEE")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
