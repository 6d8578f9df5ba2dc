"""Model features of demand history rows.

A *series* is one (file, center, meal); a NULL key is a value of its own.  Within a series rows
run by week (NULL weeks last), then by the remaining columns, so the order is total up to
identical rows.  Lags and moving averages are one window pass over that order; the fill for a
missing value is the series mean of demand, or 150 when the series has no demand.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.calendar import weekday_monday0
from larder.schemas import HISTORY_COLUMNS
from larder.session import checkpoint_root

SERIES_KEYS = ("file_id", "center_id", "meal_id")
LAGS = (1, 2, 3, 7)
MOVING_AVERAGES = (3, 7)
DEMAND_FILL = 150.0

FEATURE_NAMES = (
    "week_of_year", "month", "quarter",
    "week_sin", "week_cos", "month_sin", "month_cos",
    "day_of_week", "is_weekend",
    "price", "price_diff", "discount_percent",
    "demand_lag_1", "demand_lag_2", "demand_lag_3", "demand_lag_7",
    "demand_ma_3", "demand_ma_7",
    "center_encoded",
)


def series_order(columns: Sequence[str] = HISTORY_COLUMNS, keys: Sequence[str] = SERIES_KEYS) -> list[Column]:
    """Week ascending with NULLs last, then every other column ascending with NULLs first."""
    rest = [c for c in columns if c != "week"]
    return [F.col("week").asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in rest]


def series_window(keys: Sequence[str] = SERIES_KEYS, columns: Sequence[str] = HISTORY_COLUMNS):
    return Window.partitionBy(*keys).orderBy(*series_order(columns, keys))


def calendar_features(history: DataFrame, as_of) -> DataFrame:
    """ISO week, month, quarter, Monday-0 weekday and weekend flag of each row's date (``as_of`` when NULL)."""
    d = F.coalesce(F.col("date"), F.lit(as_of).cast("date"))
    return history.withColumns({
        "week_of_year": F.weekofyear(d).cast("int"),
        "month": F.month(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "day_of_week": weekday_monday0(d).cast("int"),
        "is_weekend": (weekday_monday0(d) >= 5).cast("int"),
    })


def _cyclical(week_of_year: Column, month: Column) -> dict[str, Column]:
    two_pi = F.lit(2 * math.pi)
    return {
        "week_sin": F.sin(two_pi * week_of_year / F.lit(52.0)),
        "week_cos": F.cos(two_pi * week_of_year / F.lit(52.0)),
        "month_sin": F.sin(two_pi * month / F.lit(12.0)),
        "month_cos": F.cos(two_pi * month / F.lit(12.0)),
    }


def cyclical_features(history: DataFrame, as_of) -> DataFrame:
    """Sine and cosine of week of year (period 52) and month (period 12); week 53 lands on week 1."""
    cal = calendar_features(history, as_of)
    out = cal.withColumns(_cyclical(F.col("week_of_year"), F.col("month")))
    return out.select(*history.columns, "week_sin", "week_cos", "month_sin", "month_cos")


def price_features(history: DataFrame) -> DataFrame:
    """price, price_diff and discount_percent (negative for a discount; NULL for a zero base price)."""
    diff = F.col("checkout_price") - F.col("base_price")
    return history.withColumns({
        "price": F.col("checkout_price"),
        "price_diff": diff,
        "discount_percent": F.try_divide(diff, F.col("base_price")) * F.lit(100.0),
    })


def demand_windows(
    history: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    lags: Sequence[int] = LAGS,
    moving_averages: Sequence[int] = MOVING_AVERAGES,
) -> DataFrame:
    """Add ``demand_lag_<n>`` and ``demand_ma_<n>`` within each series in one window pass.

    A lag is the demand ``n`` rows back, or the fill when there is no such row or it is NULL.  A
    moving average is the mean of the current row and the ``n - 1`` before it when all ``n``
    exist and are non-NULL, else the fill.  Rows with a NULL week take the fill throughout.
    """
    w = series_window(keys, history.columns)
    whole = Window.partitionBy(*keys)
    fill = F.coalesce(F.avg("demand").over(whole), F.lit(DEMAND_FILL))
    no_week = F.col("week").isNull()
    cols = {"_fill": fill}
    out = history.withColumns(cols)
    new = {}
    for n in lags:
        new[f"demand_lag_{n}"] = F.when(no_week, F.col("_fill")).otherwise(
            F.coalesce(F.lag("demand", n).over(w), F.col("_fill"))
        )
    for n in moving_averages:
        frame = w.rowsBetween(1 - n, 0)
        full = F.count("demand").over(frame) == n
        new[f"demand_ma_{n}"] = F.when(no_week | ~full, F.col("_fill")).otherwise(F.avg("demand").over(frame))
    return out.withColumns(new).drop("_fill")


def demand_lags(history: DataFrame) -> DataFrame:
    out = demand_windows(history, moving_averages=())
    return out.select(*history.columns, *[f"demand_lag_{n}" for n in LAGS])


def demand_moving_averages(history: DataFrame) -> DataFrame:
    out = demand_windows(history, lags=())
    return out.select(*history.columns, *[f"demand_ma_{n}" for n in MOVING_AVERAGES])


def center_dictionary(history: DataFrame) -> DataFrame:
    """(center_id, center_encoded): zero-based rank of each distinct non-NULL center id.

    Ranks come from a range-partitioned sort: each partition numbers its rows and adds the row
    count of all earlier partitions (one small row per partition), so no single task sees every
    center and nothing is collected.
    """
    checkpoint_root(history.sparkSession)
    centers = history.select("center_id").filter(F.col("center_id").isNotNull()).distinct()
    ranged = centers.repartitionByRange("center_id").sortWithinPartitions("center_id")
    numbered = ranged.select(
        "center_id",
        F.spark_partition_id().alias("_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias("_pos"),
    ).checkpoint()
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    return numbered.join(F.broadcast(offsets), "_pid").select(
        "center_id", (F.col("_off") + F.col("_pos")).cast("int").alias("center_encoded")
    )


def encode_centers(history: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Attach ``center_encoded`` from a dictionary; NULL or unknown centers get -1."""
    coded = history.join(dictionary, "center_id", "left")
    return coded.select(*history.columns, F.coalesce(F.col("center_encoded"), F.lit(-1)).cast("int").alias("center_encoded"))


def center_encoding(history: DataFrame) -> DataFrame:
    return encode_centers(history, center_dictionary(history))


def feature_columns(history: DataFrame, as_of, dictionary: DataFrame | None = None, windows: DataFrame | None = None) -> DataFrame:
    """History with all 19 named feature columns added."""
    base = windows if windows is not None else demand_windows(history)
    cal = calendar_features(base, as_of)
    cyc = cal.withColumns(_cyclical(F.col("week_of_year"), F.col("month")))
    priced = price_features(cyc)
    return encode_centers(priced, dictionary if dictionary is not None else center_dictionary(history))


def assemble(features: DataFrame, names: Sequence[str] = FEATURE_NAMES) -> Column:
    return F.array(*[F.col(n).cast("double") for n in names])


def feature_matrix(history: DataFrame, as_of) -> DataFrame:
    """file_id, center_id, meal_id, week and the 19-element feature array (NULLs kept as elements)."""
    full = feature_columns(history, as_of)
    return full.select("file_id", "center_id", "meal_id", "week", assemble(full).alias("features"))


def demand_anomalies(history: DataFrame, factor: float = 8.0) -> DataFrame:
    """History rows with their series' median demand and whether theirs is over ``factor`` times that."""
    level = F.median("demand").over(Window.partitionBy(*SERIES_KEYS))
    above = (F.col("series_level") > 0) & (F.col("demand") > factor * F.col("series_level"))
    return history.withColumn("series_level", level).withColumn("is_anomaly", F.coalesce(above, F.lit(False)))
