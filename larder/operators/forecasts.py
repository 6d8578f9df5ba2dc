"""Stored forecasts: outlook, daily window, recent models, accuracy against actuals and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.calendar import short_day_name, weekday_sunday0

DEFAULT_DAILY_DEMAND = 100.0
KNOWN_MODELS = ("linear", "arima", "lstm", "xgboost", "gru")


def _date(value):
    return F.lit(value).cast("date")


def demand_outlook(users: DataFrame, forecasts: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per tenant: mean forecast demand dated ``as_of .. as_of + days`` (100 if none or 0), daily and weekly."""
    in_range = forecasts.filter(F.col("forecast_date").between(_date(as_of), F.date_add(_date(as_of), days)))
    means = in_range.groupBy("user_id").agg(F.avg("predicted_demand").alias("_mean"))
    tenants = users.select(F.col("id").alias("user_id"))
    mean = F.coalesce(F.when(F.col("_mean") != 0, F.col("_mean")), F.lit(DEFAULT_DAILY_DEMAND))
    out = tenants.join(means, "user_id", "left").select("user_id", mean.alias("mean_demand"))
    return out.select(
        "user_id", "mean_demand",
        F.bround("mean_demand", 0).cast("long").alias("daily"),
        F.bround(F.col("mean_demand") * F.lit(7.0), 0).cast("long").alias("weekly"),
    )


def newest_per_date(forecasts: DataFrame) -> DataFrame:
    """(user_id, forecast_date, predicted): the newest row's demand per tenant and date."""
    return forecasts.groupBy("user_id", "forecast_date").agg(
        F.max_by("predicted_demand", F.struct("created_at", "id")).alias("predicted")
    )


def forecast_window(forecasts: DataFrame, as_of, days: int = 7) -> DataFrame:
    """One value per date for the coming ``days``; tenants with none there show their latest dates."""
    daily = newest_per_date(forecasts)
    start = _date(as_of)
    in_range = F.col("forecast_date").between(start, F.date_add(start, days))
    tenant = Window.partitionBy("user_id")
    marked = daily.withColumns({"_in": in_range, "_any": F.max(in_range.cast("int")).over(tenant) == 1})
    picked = marked.filter(F.col("_in") | ~F.col("_any"))
    order = Window.partitionBy("user_id").orderBy(
        F.when(F.col("_any"), F.col("forecast_date")).asc_nulls_last(),
        F.when(~F.col("_any"), F.col("forecast_date")).desc_nulls_last(),
    )
    top = picked.withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") <= days)
    d = F.col("forecast_date")
    return top.select(
        "user_id", "forecast_date", "predicted",
        weekday_sunday0(d).cast("int").alias("day_num"),
        short_day_name(d).alias("day"),
        F.col("_any").alias("in_window"),
    )


def age_label(age_seconds):
    days = F.floor(age_seconds / F.lit(86400))
    minutes = F.floor(age_seconds / F.lit(60))
    hours = F.floor(age_seconds / F.lit(3600))
    return (
        F.when((days == 0) & (minutes < 60), F.concat(minutes.cast("string"), F.lit(" minutes ago")))
        .when(days == 0, F.concat(hours.cast("string"), F.lit(" hours ago")))
        .when(days == 1, F.lit("yesterday"))
        .when((days >= 2) & (days <= 6), F.concat(days.cast("string"), F.lit(" days ago")))
        .otherwise(F.lit("last week"))
    )


def recent_models(forecasts: DataFrame, as_of: dt.datetime, keep: int = 4) -> DataFrame:
    """Each tenant's ``keep`` most recently used models, unknown names dropped after the cut."""
    last = forecasts.groupBy("user_id", "model_name").agg(F.max("created_at").alias("last_used"))
    w = Window.partitionBy("user_id").orderBy(F.col("last_used").desc(), F.col("model_name").asc())
    top = last.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= keep)
    known = top.filter(F.col("model_name").isin(*KNOWN_MODELS))
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.col("last_used"))) / F.lit(1_000_000)
    return known.select("user_id", "model_name", "last_used", age_label(age).alias("label"))


def forecast_accuracy(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Every forecast paired with each actual of its tenant and date (left join), with errors."""
    a = actuals.select(
        F.col("id").alias("actual_id"), F.col("user_id").alias("_a_user"),
        F.col("actual_date"), F.col("actual_demand"),
    )
    joined = forecasts.join(
        a, (forecasts["user_id"] == a["_a_user"]) & (forecasts["forecast_date"] == a["actual_date"]), "left"
    )
    err = F.abs(F.col("predicted_demand") - F.col("actual_demand"))
    return joined.select(
        F.col("id").alias("forecast_id"), "actual_id", "user_id", "model_name", "forecast_date",
        "predicted_demand", "actual_demand",
        err.alias("absolute_error"),
        (F.try_divide(err, F.when(F.col("actual_demand") != 0, F.col("actual_demand"))) * F.lit(100.0)).alias("percentage_error"),
    )


def model_error_metrics(accuracy: DataFrame) -> DataFrame:
    """Per tenant and model: matched rows, MAPE, RMSE and R-squared against actuals."""
    has = F.col("actual_demand").isNotNull()
    sq = F.when(has, F.pow(F.col("predicted_demand") - F.col("actual_demand"), 2))
    agg = accuracy.groupBy("user_id", "model_name").agg(
        F.count("actual_demand").alias("n"),
        F.avg("percentage_error").alias("mape"),
        F.avg(sq).alias("_mse"),
        F.sum(sq).alias("_sse"),
        F.var_pop("actual_demand").alias("_var"),
    )
    sst = F.col("_var") * F.col("n")
    return agg.select(
        "user_id", "model_name", F.col("n").cast("long"), "mape",
        F.sqrt("_mse").alias("rmse"),
        F.when(sst != 0, F.lit(1.0) - F.col("_sse") / sst).alias("r2"),
    )


def report_detail(forecasts: DataFrame, actuals: DataFrame, start=None, end=None, integer_mode: bool = False) -> DataFrame:
    """Per tenant and forecast date: newest prediction, summed actuals, short day name, difference."""
    fc = forecasts
    ac = actuals
    if start is not None:
        fc = fc.filter(F.col("forecast_date") >= _date(start))
        ac = ac.filter(F.col("actual_date") >= _date(start))
    if end is not None:
        fc = fc.filter(F.col("forecast_date") <= _date(end))
        ac = ac.filter(F.col("actual_date") <= _date(end))
    pred = newest_per_date(fc)
    act = ac.groupBy("user_id", F.col("actual_date").alias("forecast_date")).agg(F.sum("actual_demand").alias("_act"))
    rows = pred.join(act, ["user_id", "forecast_date"], "left")
    actual = F.coalesce(F.col("_act"), F.lit(0.0))
    predicted = F.coalesce(F.col("predicted"), F.lit(0.0))
    if integer_mode:
        actual = actual.cast("long").cast("double")
        predicted = predicted.cast("long").cast("double")
        diff = F.when((actual == 0) | (predicted == 0), F.lit(0.0)).otherwise(F.abs(actual - predicted))
    else:
        diff = F.abs(actual - predicted)
    d = F.col("forecast_date")
    return rows.select(
        "user_id", d.alias("date"), short_day_name(d).alias("day"),
        actual.alias("actual"), predicted.alias("predicted"), diff.alias("difference"),
    )


def report_summary(detail: DataFrame) -> DataFrame:
    """Per tenant: total actual, total and mean forecast, peak forecast value and its earliest date."""
    agg = detail.groupBy("user_id").agg(
        F.sum("actual").alias("total_actual"),
        F.sum("predicted").alias("total_forecast"),
        F.avg("predicted").alias("mean_forecast"),
        F.max("predicted").alias("peak_value"),
        F.min_by("date", F.struct(-F.col("predicted"), F.col("date"))).alias("peak_date"),
    )
    return agg.select("user_id", "total_actual", "total_forecast", "mean_forecast", "peak_date", "peak_value")


FORECAST_DEFAULTS = {"confidence_interval": 0.95, "target_type": "overall", "status": "active"}


def new_forecast_rows(stored: DataFrame, batch: DataFrame, now: dt.datetime) -> DataFrame:
    """Batch rows with fresh ids above every stored id, defaults filled and ``created_at = now``.

    Ids are ``max(stored id) + 1 + monotonically_increasing_id()``: unique without a global sort.
    """
    top = stored.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top")).first()["_top"]
    with_top = batch
    cols = {
        "id": F.lit(top + 1) + F.monotonically_increasing_id(),
        "created_at": F.lit(now).cast("timestamp"),
    }
    for name, value in FORECAST_DEFAULTS.items():
        if name not in batch.columns:
            cols[name] = F.lit(value)
        else:
            cols[name] = F.coalesce(F.col(name), F.lit(value))
    return with_top.withColumns(cols)


def retire_forecasts(forecasts: DataFrame, as_of) -> DataFrame:
    """Forecasts with the status of active rows brought up to date.

    Of the active rows that forecast the same thing with the same model, the newest stays; it expires
    once its date is before ``as_of``.  The others are superseded.
    """
    active = F.col("status") == "active"
    same = ("user_id", "model_name", "forecast_date", "target_type", "target_item_id")
    newest = forecasts.filter(active).groupBy(*same).agg(F.max_by("id", F.struct("created_at", "id")).alias("id"))
    marked = forecasts.join(newest.select("id", F.lit(True).alias("_newest")), "id", "left")
    status = (
        F.when(~F.coalesce(active, F.lit(False)), F.col("status"))
        .when(F.col("_newest").isNull(), "superseded")
        .when(F.col("forecast_date") < _date(as_of), "expired")
        .otherwise("active")
    )
    return marked.withColumn("status", status).select(*forecasts.columns)
