"""Dashboard, report and file-catalog jobs over the stored tables.

Jobs needing "now" answer as of the end of the data they read: the date of the last forecast
run for forecast views, the last sale date for sales counters.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import dishes as dish_ops
from larder.operators import files as file_ops
from larder.operators import forecasts as fc_ops
from larder.operators import sales as sales_ops
from larder.plans.defaults import last_date_of, last_value
from larder.session import folder_ranges, path_exists, read_folders, scratch_path, stored
from larder.sources.tables import read_table


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def _forecast_date(forecasts: DataFrame, as_of):
    return as_of if as_of is not None else last_date_of(forecasts, "created_at")


# Forecast views ---------------------------------------------------------------------------

def demand_outlook_job(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7) -> DataFrame:
    fc = _t(spark, tables_dir, "forecasts")
    return fc_ops.demand_outlook(_t(spark, tables_dir, "users"), fc, _forecast_date(fc, as_of), days)


def forecast_window_job(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7) -> DataFrame:
    fc = _t(spark, tables_dir, "forecasts")
    return fc_ops.forecast_window(fc, _forecast_date(fc, as_of), days)


def recent_models_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    fc = _t(spark, tables_dir, "forecasts")
    as_of = as_of if as_of is not None else last_value(fc, "created_at")
    return fc_ops.recent_models(fc, as_of)


def forecast_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc_ops.forecast_accuracy(_t(spark, tables_dir, "forecasts"), _t(spark, tables_dir, "actuals"))


def model_error_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc_ops.model_error_metrics(forecast_accuracy_job(spark, tables_dir))


def report_detail_job(spark: SparkSession, tables_dir: str, start=None, end=None, integer_mode: bool = False) -> DataFrame:
    return fc_ops.report_detail(_t(spark, tables_dir, "forecasts"), _t(spark, tables_dir, "actuals"), start, end, integer_mode)


def report_summary_job(spark: SparkSession, tables_dir: str, start=None, end=None, integer_mode: bool = False) -> DataFrame:
    return fc_ops.report_summary(report_detail_job(spark, tables_dir, start, end, integer_mode))


def append_forecasts(stored_path: str, batch: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Append a batch of forecast rows to the table at ``stored_path`` (partitioned by tenant).

    Existing files are never rewritten; the appended rows get new ids, defaults and ``created_at``.
    """
    spark = batch.sparkSession
    table = read_folders(spark, stored_path)
    now = now or dt.datetime.now(dt.timezone.utc)
    rows = fc_ops.new_forecast_rows(table, batch, now).select(*table.columns)
    # Ranges of tenants keep the number of files near that of the tasks and split large tenants.
    rows.repartitionByRange(folder_ranges(spark), "user_id", "id").write.mode("append").partitionBy("user_id").parquet(stored_path)
    return read_folders(spark, stored_path)


def retire_forecasts_job(spark: SparkSession, tables_dir: str, as_of=None, output_dir: str | None = None) -> DataFrame:
    """Mark superseded and expired forecasts, write the new snapshot and return each row's status."""
    forecasts = _t(spark, tables_dir, "forecasts")
    out = output_dir or scratch_path(spark, "forecast-snapshot")
    fc_ops.retire_forecasts(forecasts, _forecast_date(forecasts, as_of)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("id", "user_id", "status")


# Sales, menu and alerts ---------------------------------------------------------------------

def daily_sales_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_ops.daily_sales_summary(_t(spark, tables_dir, "sales_transactions"))


def sales_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sunday-first weekday number and weekend flag of each sale."""
    return sales_ops.sales_calendar(_t(spark, tables_dir, "sales_transactions"))


def approx_daily_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_ops.approx_daily_customers(_t(spark, tables_dir, "sales_transactions"))


def age_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_ops.age_distribution(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "sales_transactions"))


def dashboard_kpis_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    sales = _t(spark, tables_dir, "sales_transactions")
    as_of = as_of if as_of is not None else last_value(sales, "transaction_date")
    return sales_ops.dashboard_kpis(
        _t(spark, tables_dir, "users"), sales, _t(spark, tables_dir, "uploaded_files"),
        _t(spark, tables_dir, "menu_items"), _t(spark, tables_dir, "stock_changes"), as_of,
    )


def top_menu_items_job(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    return sales_ops.top_menu_items(_t(spark, tables_dir, "menu_items"), k)


def menu_performance_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each dish's sales, profit and popularity; the menu table is written with the fresh figures."""
    menu = _t(spark, tables_dir, "menu_items")
    figures = stored(sales_ops.menu_performance(menu, _t(spark, tables_dir, "sales_transactions")), "menu-performance")
    figures.select(*menu.columns).write.mode("overwrite").parquet(output_dir or scratch_path(spark, "menu-snapshot"))
    return figures.select(
        "id", "user_id", "units_sold", "revenue", "gross_profit", "profit_margin", "avg_daily_sales", "popularity_score"
    )


def weather_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_ops.weather_impact(_t(spark, tables_dir, "sales_transactions"))


def forecast_dishes_job(spark: SparkSession, tables_dir: str, as_of=None, store_dir: str | None = None) -> DataFrame:
    """Forecast every active dish's sales of the next seven days and append them to ``store_dir/forecasts``.

    ``as_of`` defaults to the date of the last sale.
    """
    sales, stored_forecasts = _t(spark, tables_dir, "sales_transactions"), _t(spark, tables_dir, "forecasts")
    as_of = as_of if as_of is not None else last_value(sales, "transaction_date")
    days = dish_ops.dish_forecasts(_t(spark, tables_dir, "menu_items"), sales, as_of)
    path = os.path.join(store_dir or scratch_path(spark, "dish-forecasts"), "forecasts")
    known = stored_forecasts.select("id")
    if path_exists(spark, path):
        known = known.union(spark.read.parquet(path).select("id"))
    batch = days.withColumnRenamed("menu_item_id", "target_item_id").withColumns({
        "target_type": F.lit("item"), "model_name": F.lit(dish_ops.MODEL_NAME), "confidence_interval": F.lit(dish_ops.COVERAGE),
    })
    rows = fc_ops.new_forecast_rows(known, batch, dt.datetime.now(dt.timezone.utc))
    absent = {c: F.lit(None).cast(t) for c, t in stored_forecasts.dtypes if c not in rows.columns}
    rows = stored(rows.withColumns(absent).select(*stored_forecasts.columns), "dish-forecast-rows")
    rows.write.mode("append").parquet(path)
    return rows.select(
        "user_id", F.col("target_item_id").alias("menu_item_id"), "forecast_date", "predicted_demand", "confidence_lower",
        "confidence_upper",
    )


def open_alerts_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return sales_ops.open_alerts(_t(spark, tables_dir, "alerts"), k)


# File catalog ---------------------------------------------------------------------------------

def classify_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folder of each upload from keywords in its original name."""
    return file_ops.classify_files(_t(spark, tables_dir, "uploaded_files"))


def search_files_job(spark: SparkSession, tables_dir: str, tenant=None, folder=None, status=None, term=None) -> DataFrame:
    return file_ops.search_files(_t(spark, tables_dir, "uploaded_files"), tenant, folder, status, term)


def page_files_job(spark: SparkSession, tables_dir: str, folder=None, status=None, term=None, page: int = 1, size: int = 10) -> DataFrame:
    return file_ops.page_files(_t(spark, tables_dir, "uploaded_files"), folder, status, term, page, size)


def processable_files_job(spark: SparkSession, tables_dir: str, requested: DataFrame | None = None) -> DataFrame:
    if requested is None:
        requested = spark.createDataFrame([], "id long")
    return file_ops.processable_files(_t(spark, tables_dir, "uploaded_files"), requested)


def folder_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_ops.folder_stats(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "uploaded_files"))


def record_actuals_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the demand observed in sales as a table, linked to the forecasts it answers."""
    out = output_dir or scratch_path(spark, "observed-demand")
    observed = sales_ops.observed_demand(_t(spark, tables_dir, "sales_transactions"), _t(spark, tables_dir, "forecasts"))
    observed.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
