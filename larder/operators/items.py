"""Meal catalog, per-meal history and the rule-based item forecast.

The item forecast projects daily demand for every meal from a starting level derived from its
history: each day multiplies the level by weekend, weekday, season and a deterministic variation
factor, truncates and clamps the result, and smooths the level towards it.  Because truncation
and clamping feed back into the level there is no closed form; the recursion runs as a native
``aggregate`` fold over ``sequence(1, h)`` per meal, so it stays inside the JVM and scales with
the number of meals, not with the history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.calendar import day_name, weekday_monday0
from larder.schemas import HISTORY_COLUMNS

# Starting level: mean history rows per distinct week, times 5, clamped to [50, 300].
LEVEL_ROWS_FACTOR = 5.0
LEVEL_MIN, LEVEL_MAX = 50.0, 300.0
LEVEL_NO_HISTORY = 50.0
LEVEL_ONLY_NULL_WEEKS = 250.0

# Daily factors of the forecast rule, as stated by the product.
WEEKEND_FACTOR = 1.3  # Saturday and Sunday, else 1.0
# Weekday factors, Monday first.
DAY_FACTORS = (0.85, 0.90, 0.95, 0.95, 1.0, 1.15, 1.20)
# Season factors by month, January first.
SEASON_FACTORS = (1.0, 1.0, 1.1, 1.2, 1.1, 1.0, 1.0, 1.0, 1.0, 1.1, 1.2, 1.3)
VARIATION_BASE, VARIATION_MODULUS = 0.92, 17
DEMAND_MIN, DEMAND_MAX = 20, 500
SMOOTHING_KEEP, SMOOTHING_NEW = 0.7, 0.3
BAND_FRACTION = 0.15
ITEM_CONFIDENCE = 0.90
MAX_HORIZON = 30


def _date_literal(as_of) -> str:
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return f"DATE'{as_of.isoformat() if isinstance(as_of, dt.date) else as_of}'"


def _double_array(values: Sequence[float]) -> str:
    return "array(" + ", ".join(f"CAST({v!r} AS DOUBLE)" for v in values) + ")"


def item_levels(history: DataFrame, keys: Sequence[str] = ("meal_id",)) -> DataFrame:
    """Starting level per key group: ``clamp(rows / distinct weeks * 5, 50, 300)``.

    Rows with a NULL week are dropped from the ratio; a group whose weeks are all NULL gets 250.
    Returns ``keys + [history_rows, level]`` with ``history_rows`` counting every row.  The
    distinct-week count is planned by Spark as a two-level aggregate with map-side combine, so a
    meal holding a large share of the history does not overload one task.
    """
    keys = list(keys)
    agg = history.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("history_rows"),
        F.count("week").alias("_r"),
        F.countDistinct("week").alias("_k"),
    )
    return agg.select(*keys, "history_rows", _level_expr(F.col("_r"), F.col("_k"), F.col("history_rows")).alias("level"))


def _level_expr(r, k, rows):
    ratio = F.try_divide(F.lit(LEVEL_ROWS_FACTOR) * r.cast("double"), k.cast("double"))
    clamped = F.greatest(F.lit(LEVEL_MIN), F.least(F.lit(LEVEL_MAX), ratio))
    return (
        F.when(F.coalesce(rows, F.lit(0)) == 0, F.lit(LEVEL_NO_HISTORY))
        .when(r == 0, F.lit(LEVEL_ONLY_NULL_WEEKS))
        .otherwise(clamped)
    )


def item_base_demand(history: DataFrame, meals: DataFrame) -> DataFrame:
    """Level per meal of the catalog or of the history (NULL ids excluded).

    Meals without history get ``history_rows`` 0 and level 50.
    """
    levels = item_levels(history.filter(F.col("meal_id").isNotNull()), ["meal_id"])
    catalog_ids = meals.select("meal_id").filter(F.col("meal_id").isNotNull()).distinct()
    return (
        catalog_ids.join(levels, "meal_id", "full_outer")
        .select(
            "meal_id",
            F.coalesce("history_rows", F.lit(0)).cast("long").alias("history_rows"),
            F.coalesce("level", F.lit(LEVEL_NO_HISTORY)).alias("level"),
        )
    )


def _fold_expr(as_of_sql: str, horizon: int) -> str:
    day = f"date_add({as_of_sql}, i)"
    weekend = f"CASE WHEN weekday({day}) >= 5 THEN CAST({WEEKEND_FACTOR!r} AS DOUBLE) ELSE CAST(1.0 AS DOUBLE) END"
    day_factor = f"element_at({_double_array(DAY_FACTORS)}, weekday({day}) + 1)"
    season = f"element_at({_double_array(SEASON_FACTORS)}, month({day}))"
    variation = (
        f"(CAST({VARIATION_BASE!r} AS DOUBLE) + "
        f"CAST(pmod(meal_id * (i + 1), {VARIATION_MODULUS}) AS DOUBLE) / CAST(100 AS DOUBLE))"
    )
    raw = f"acc.level * {weekend} * {day_factor} * {season} * {variation}"
    p = f"least({DEMAND_MAX}L, greatest({DEMAND_MIN}L, CAST({raw} AS BIGINT)))"
    return (
        f"aggregate(sequence(1, {int(horizon)}), "
        f"named_struct('level', CAST(level AS DOUBLE), 'ps', CAST(array() AS ARRAY<BIGINT>)), "
        f"(acc, i) -> named_struct("
        f"'level', acc.level * CAST({SMOOTHING_KEEP!r} AS DOUBLE) + CAST({p} AS DOUBLE) * CAST({SMOOTHING_NEW!r} AS DOUBLE), "
        f"'ps', concat(acc.ps, array({p}))), "
        f"acc -> acc.ps)"
    )


def forecast_from_levels(levels: DataFrame, as_of, horizon: int = 7, keys: Sequence[str] = ("meal_id",)) -> DataFrame:
    """Daily forecast rows for every row of ``levels`` (``keys`` + ``level``; ``meal_id`` among the keys).

    Row per key group and day ``as_of + 1 .. as_of + horizon``: date, day name, Monday-0 weekday,
    weekend flag, predicted demand, a fixed 15 % band, confidence 0.90, ISO week and month.
    """
    if not 1 <= int(horizon) <= MAX_HORIZON:
        raise ValueError(f"horizon must be between 1 and {MAX_HORIZON}, got {horizon}")
    keys = list(keys)
    as_of_sql = _date_literal(as_of)
    folded = levels.select(*keys, F.expr(_fold_expr(as_of_sql, horizon)).alias("_ps"))
    days = folded.select(*keys, F.posexplode("_ps").alias("_pos", "predicted_demand"))
    date = F.date_add(F.expr(as_of_sql), F.col("_pos") + 1)
    p = F.col("predicted_demand")
    margin = (p.cast("double") * F.lit(BAND_FRACTION)).cast("long")
    return days.select(
        *keys,
        date.alias("date"),
        day_name(date).alias("day"),
        weekday_monday0(date).cast("int").alias("day_of_week"),
        (weekday_monday0(date) >= 5).alias("is_weekend"),
        p.cast("long").alias("predicted_demand"),
        F.greatest(F.lit(0).cast("long"), p - margin).alias("confidence_lower"),
        (p + margin).alias("confidence_upper"),
        F.lit(ITEM_CONFIDENCE).cast("double").alias("confidence_interval"),
        F.weekofyear(date).cast("int").alias("week"),
        F.month(date).cast("int").alias("month"),
    )


def item_forecast(history: DataFrame, meals: DataFrame, as_of, horizon: int = 7) -> DataFrame:
    """Forecast every meal of the catalog or history over ``horizon`` days after ``as_of``."""
    levels = item_base_demand(history, meals).select("meal_id", "level")
    return forecast_from_levels(levels, as_of, horizon)


def forecast_summary(days: DataFrame, horizon: int, keys: Sequence[str] = ("meal_id",)) -> DataFrame:
    """Per key group: total, truncated mean, extremes, earliest peak day, weekend and weekday means."""
    keys = list(keys)
    p = F.col("predicted_demand")
    weekend = F.col("is_weekend")
    agg = days.groupBy(*keys).agg(
        F.sum(p).alias("total_demand"),
        F.max(p).alias("max_demand"),
        F.min(p).alias("min_demand"),
        F.min_by(F.struct(F.col("date"), F.col("day")), F.struct(-p, F.col("date"))).alias("_peak"),
        F.avg(F.when(weekend, p)).alias("_we"),
        F.avg(F.when(~weekend, p)).alias("_wd"),
    )
    return agg.select(
        *keys,
        F.col("total_demand").cast("long").alias("total_demand"),
        (F.col("total_demand").cast("double") / F.lit(float(horizon))).cast("long").alias("avg_daily_demand"),
        F.col("max_demand").cast("long").alias("max_demand"),
        F.col("min_demand").cast("long").alias("min_demand"),
        F.col("_peak.date").alias("peak_date"),
        F.col("_peak.day").alias("peak_day"),
        F.coalesce(F.col("_we").cast("long"), F.lit(0).cast("long")).alias("weekend_avg"),
        F.coalesce(F.col("_wd").cast("long"), F.lit(0).cast("long")).alias("weekday_avg"),
    )


def item_forecast_summary(history: DataFrame, meals: DataFrame, as_of, horizon: int = 7) -> DataFrame:
    return forecast_summary(item_forecast(history, meals, as_of, horizon), horizon)


def item_catalog(meals: DataFrame) -> DataFrame:
    """One row per distinct meal id: display name ``Item <id>``, category and cuisine.

    A meal listed more than once takes the smallest (category, cuisine) pair, which is
    deterministic whatever the file order.
    """
    one = meals.filter(F.col("meal_id").isNotNull()).groupBy("meal_id").agg(
        F.min(F.struct("category", "cuisine")).alias("_c")
    )
    return one.select(
        F.col("meal_id").alias("id"),
        F.concat(F.lit("Item "), F.col("meal_id").cast("string")).alias("name"),
        F.col("_c.category").alias("category"),
        F.col("_c.cuisine").alias("cuisine"),
    )


def item_details(requested: DataFrame, meals: DataFrame) -> DataFrame:
    """Category and cuisine of each distinct requested meal id, with a ``found`` flag."""
    ids = requested.select("meal_id").filter(F.col("meal_id").isNotNull()).distinct()
    catalog = item_catalog(meals).select(F.col("id").alias("meal_id"), "category", "cuisine", F.lit(True).alias("_hit"))
    return ids.join(catalog, "meal_id", "left").select(
        "meal_id",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("found"),
        "category",
        "cuisine",
    )


def item_history(history: DataFrame, requested: DataFrame) -> DataFrame:
    """History rows whose meal is requested; repeats in the request change nothing (semi-join)."""
    ids = requested.select("meal_id").filter(F.col("meal_id").isNotNull())
    return history.join(ids, "meal_id", "left_semi").select(*HISTORY_COLUMNS)


def latest_file(files: DataFrame) -> DataFrame:
    """Per tenant, the newest processed CSV or spreadsheet upload (ties to the larger id)."""
    eligible = files.filter((F.col("status") == "processed") & F.col("file_type").isin("csv", "xlsx", "xls"))
    best = eligible.groupBy("user_id").agg(
        F.max_by(F.struct("id", "file_path", "uploaded_at"), F.struct("uploaded_at", "id")).alias("_f")
    )
    return best.select(
        "user_id",
        F.col("_f.id").alias("file_id"),
        F.col("_f.file_path").alias("file_path"),
        F.col("_f.uploaded_at").alias("uploaded_at"),
    )


def tenant_item_forecasts(files: DataFrame, history: DataFrame, as_of, horizon: int = 7) -> tuple[DataFrame, DataFrame]:
    """Forecast each meal of every tenant's latest processed file; returns (days, summaries).

    The history is semi-joined to one file per tenant before any aggregation, so only those
    files' rows are shuffled.
    """
    chosen = latest_file(files).select("user_id", "file_id")
    # All rows of the chosen file belong to its owner, whatever tenant a row itself records.
    rows = history.filter(F.col("meal_id").isNotNull()).drop("user_id").join(chosen, "file_id", "inner")
    keys = ["user_id", "file_id", "meal_id"]
    levels = item_levels(rows, keys).select(*keys, "level")
    days = forecast_from_levels(levels, as_of, horizon, keys)
    return days, forecast_summary(days, horizon, keys)


def forecast_by_file(history: DataFrame, horizons: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Forecast each meal of every tenant's files over the horizon that the tenant asked for.

    ``horizons`` has ``user_id`` and ``days_ahead``; without a value the horizon is seven days.  Returns
    the days and the refused tenants, whose horizon is below 1 or above ``MAX_HORIZON``.  Later days do
    not change earlier ones, so all run over the longest horizon and are cut to their own.
    """
    keys = ["user_id", "file_id", "meal_id"]
    levels = item_levels(history.filter(F.col("meal_id").isNotNull()), keys).select(*keys, "level")
    ahead = horizons.select("user_id", F.coalesce("days_ahead", F.lit(7)).alias("days_ahead"))
    allowed = F.col("days_ahead").between(1, MAX_HORIZON)
    asked = levels.join(ahead, "user_id", "left").fillna(7, ["days_ahead"]).filter(allowed)
    days = forecast_from_levels(asked, as_of, MAX_HORIZON, [*keys, "days_ahead"])
    last_day = F.date_add(F.expr(_date_literal(as_of)), F.col("days_ahead").cast("int"))
    return days.filter(F.col("date") <= last_day).drop("days_ahead"), ahead.filter(~allowed)
