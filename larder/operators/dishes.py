"""Demand per dish, forecast from past sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.calendar import utc_date, weekday_monday0

MODEL_NAME = "dish_average"
HORIZON = 7
WEEKS = 26           # how far back sales count
LEAST_DAYS = 28      # fewer days tell too little of a new dish's demand
USUAL_DAYS = 4       # days of usual demand added to each weekday, so that few sales make no pattern
DEVIATIONS = 3.0     # by Chebyshev's inequality at most a ninth of all days lies beyond
COVERAGE = 0.9       # share of days that the bounds are meant to hold


def dish_forecasts(menu: DataFrame, sales: DataFrame, as_of, horizon: int = HORIZON, weeks: int = WEEKS) -> DataFrame:
    """Units of each active dish per day for the ``horizon`` days after ``as_of``, with bounds.

    The forecast is the dish's mean per day over the last ``weeks``, days without a sale included, times how
    busy the weekday is for its tenant.  For a younger dish the mean starts when it was created or first sold.
    The bounds lie three standard deviations away; a dish not sold in that time has a forecast of 0.
    """
    today = F.lit(as_of).cast("date")
    age = F.date_diff(today, F.col("transaction_date"))
    recent = sales.filter((age >= 0) & (age < 7 * weeks) & (F.col("quantity") > 0))
    per_day = recent.groupBy("user_id", "menu_item_id", "transaction_date").agg(F.sum("quantity").cast("double").alias("_units"))
    dishes = per_day.groupBy("user_id", F.col("menu_item_id").alias("id")).agg(
        F.sum("_units").alias("_sum"), F.sum(F.col("_units") * F.col("_units")).alias("_squares"), F.min("transaction_date").alias("_first")
    )
    weekday = weekday_monday0(F.col("transaction_date"))
    tenants = per_day.groupBy("user_id").agg(
        F.sum("_units").alias("_all"), F.array(*(F.sum(F.when(weekday == day, F.col("_units")).otherwise(0.0)) for day in range(7))).alias("_sold")
    )

    dates = F.explode(F.sequence(F.date_add(today, 1), F.date_add(today, horizon)))
    days = menu.filter("is_active").select("user_id", "id", "created_at", dates.alias("forecast_date"))
    days = days.join(dishes, ["user_id", "id"], "left").join(tenants, "user_id", "left")
    # greatest() and least() skip a creation time that is missing.
    known = F.date_diff(today, F.least(utc_date(F.col("created_at")), F.col("_first"))) + 1
    span = F.least(F.greatest(known, F.lit(LEAST_DAYS)), F.lit(7 * weeks))
    usual = F.col("_all") / (7 * weeks)
    sold = F.get("_sold", weekday_monday0(F.col("forecast_date")))
    busy = (sold + USUAL_DAYS * usual) / ((weeks + USUAL_DAYS) * usual)
    mean = F.coalesce(F.col("_sum") / span, F.lit(0.0))
    variance = F.coalesce(F.col("_squares") / span, F.lit(0.0)) - mean * mean
    return days.withColumns({
        "predicted_demand": mean * F.coalesce(busy, F.lit(1.0)),
        "_spread": DEVIATIONS * F.sqrt(F.greatest(variance, F.lit(0.0))),
    }).select(
        "user_id", F.col("id").alias("menu_item_id"), "forecast_date", "predicted_demand",
        F.greatest(F.col("predicted_demand") - F.col("_spread"), F.lit(0.0)).alias("confidence_lower"),
        (F.col("predicted_demand") + F.col("_spread")).alias("confidence_upper"),
    )
