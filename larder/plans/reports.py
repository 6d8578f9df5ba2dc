"""Report exports: per-meal forecast reports and per-tenant forecast-versus-actual reports.

Each report is a detail table and a two-column Metric/Value table, written as CSV partitioned by
its key (one folder per meal or tenant), in one write job per table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import forecasts as fc_ops
from larder.operators import items
from larder.plans.defaults import last_value
from larder.session import few_listing_tasks, folder_ranges, scratch_path, stored
from larder.sources.tables import read_table

MEAL_METRICS = (
    "total_demand", "avg_daily_demand", "max_demand", "min_demand",
    "peak_day", "peak_date", "weekend_avg", "weekday_avg",
)
TENANT_METRICS = ("total_actual", "total_forecast", "mean_forecast", "peak_date", "peak_value")


def metric_value(summary: DataFrame, key: str, metrics) -> DataFrame:
    """Unpivot a one-row-per-key summary into (key, metric, value) text rows."""
    as_text = summary.select(key, *[F.col(m).cast("string").alias(m) for m in metrics])
    return as_text.unpivot([key], list(metrics), "metric", "value")


def _write_csv(df: DataFrame, key: str, path: str) -> None:
    """One CSV file per key value: rows are clustered by key before the partitioned write."""
    df.repartition(folder_ranges(df.sparkSession), key).write.mode("overwrite").option("header", "true").partitionBy(key).csv(path)


def export_reports(history: DataFrame, meals: DataFrame, forecasts: DataFrame, actuals: DataFrame,
                   as_of, out_dir: str, horizon: int = 7, start=None, end=None, integer_mode: bool = False) -> DataFrame:
    """Write all report tables below ``out_dir`` and return the meal Metric/Value rows as stored."""
    # Both details are computed once; the summaries read what is stored.
    days = stored(items.item_forecast(history, meals, as_of, horizon), "meal-days")
    summary = items.forecast_summary(days, horizon)
    _write_csv(days, "meal_id", os.path.join(out_dir, "meal_detail"))
    _write_csv(metric_value(summary, "meal_id", MEAL_METRICS), "meal_id", os.path.join(out_dir, "meal_metrics"))
    detail = stored(fc_ops.report_detail(forecasts, actuals, start, end, integer_mode), "tenant-days")
    _write_csv(detail, "user_id", os.path.join(out_dir, "tenant_detail"))
    _write_csv(metric_value(fc_ops.report_summary(detail), "user_id", TENANT_METRICS), "user_id",
               os.path.join(out_dir, "tenant_metrics"))
    spark = history.sparkSession
    with few_listing_tasks(spark):
        written = spark.read.option("header", "true").schema("metric string, value string, meal_id long").csv(
            os.path.join(out_dir, "meal_metrics"))
    return written.select("meal_id", "metric", "value")


def export_reports_job(spark: SparkSession, tables_dir: str, as_of=None, horizon: int = 7,
                       out_dir: str | None = None) -> DataFrame:
    """Write per-meal and per-tenant report files; returns the meal Metric/Value rows."""
    history = read_table(spark, tables_dir, "demand_history")
    as_of = as_of if as_of is not None else last_value(history, "date")
    return export_reports(
        history, read_table(spark, tables_dir, "meals"), read_table(spark, tables_dir, "forecasts"),
        read_table(spark, tables_dir, "actuals"), as_of, out_dir or scratch_path(spark, "reports"), horizon,
    )
