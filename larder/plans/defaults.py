"""Data-derived parameter defaults for jobs.

A job that needs "now" and is not given one answers as of the end of the data it reads, so
reruns over the same tables give the same result.  Each default is one small aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_value(df: DataFrame, column: str):
    """The largest value of a column (one aggregate row to the driver)."""
    return df.agg(F.max(column).alias("m")).first()["m"]


def last_date_of(df: DataFrame, column: str):
    """Calendar date of the largest timestamp of a column, in UTC."""
    from larder.functions.calendar import utc_date

    return df.agg(utc_date(F.max(column)).alias("m")).first()["m"]
