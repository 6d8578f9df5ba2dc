"""Jobs for the rule-based item forecast and the meal catalog.

Each job reads the stored tables below ``tables_dir`` and returns a DataFrame.  ``as_of``
defaults to the last history date, so the forecast covers the days after the loaded history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import items
from larder.plans.defaults import last_value
from larder.session import scratch_path
from larder.sources.tables import read_table


def _history_as_of(history: DataFrame, as_of):
    return as_of if as_of is not None else last_value(history, "date")


def item_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.item_catalog(read_table(spark, tables_dir, "meals"))


def item_details_job(spark: SparkSession, tables_dir: str, requested: DataFrame | None = None) -> DataFrame:
    """Details of the requested meals; by default every meal named in the history."""
    if requested is None:
        requested = read_table(spark, tables_dir, "demand_history").select("meal_id")
    return items.item_details(requested, read_table(spark, tables_dir, "meals"))


def item_history_job(spark: SparkSession, tables_dir: str, requested: DataFrame | None = None) -> DataFrame:
    """History rows of the requested meals; by default every meal of the catalog."""
    if requested is None:
        requested = read_table(spark, tables_dir, "meals").select("meal_id")
    return items.item_history(read_table(spark, tables_dir, "demand_history"), requested)


def item_base_demand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.item_base_demand(
        read_table(spark, tables_dir, "demand_history"), read_table(spark, tables_dir, "meals")
    )


def item_forecast_job(spark: SparkSession, tables_dir: str, as_of=None, horizon: int = 7) -> DataFrame:
    history = read_table(spark, tables_dir, "demand_history")
    return items.item_forecast(history, read_table(spark, tables_dir, "meals"), _history_as_of(history, as_of), horizon)


def item_forecast_summary_job(spark: SparkSession, tables_dir: str, as_of=None, horizon: int = 7) -> DataFrame:
    """Total, mean, extremes, peak day and weekend/weekday means of each meal's forecast."""
    history = read_table(spark, tables_dir, "demand_history")
    return items.item_forecast_summary(
        history, read_table(spark, tables_dir, "meals"), _history_as_of(history, as_of), horizon
    )


def latest_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.latest_file(read_table(spark, tables_dir, "uploaded_files"))


def tenant_item_forecasts_job(
    spark: SparkSession, tables_dir: str, as_of=None, horizon: int = 7, output_dir: str | None = None
) -> DataFrame:
    """Forecast every tenant's latest processed file and store days and summaries.

    Writes ``daily`` and ``summary`` tables (partitioned by tenant) with category and cuisine
    attached, and returns the daily rows read back from storage.  The summary is computed from
    the stored daily rows, so the forecast itself runs once.
    """
    history = read_table(spark, tables_dir, "demand_history")
    meals = read_table(spark, tables_dir, "meals")
    as_of = _history_as_of(history, as_of)
    days, _ = items.tenant_item_forecasts(read_table(spark, tables_dir, "uploaded_files"), history, as_of, horizon)
    catalog = items.item_catalog(meals).select(F.col("id").alias("meal_id"), "category", "cuisine")
    out = output_dir or scratch_path(spark, "tenant-item-forecasts")
    # Clustering by tenant before the partitioned write gives one file per tenant folder.
    days.join(catalog, "meal_id", "left").repartition("user_id").write.mode("overwrite").partitionBy(
        "user_id").parquet(f"{out}/daily")
    stored = spark.read.parquet(f"{out}/daily").withColumn("user_id", F.col("user_id").cast("long"))
    keys = ["user_id", "file_id", "meal_id"]
    summary = items.forecast_summary(stored, horizon, keys).join(catalog, "meal_id", "left")
    summary.repartition("user_id").write.mode("overwrite").partitionBy("user_id").parquet(f"{out}/summary")
    return stored.select(
        "user_id", "file_id", "meal_id", "date", "predicted_demand", "confidence_lower", "confidence_upper",
    )


def item_forecast_by_tenant_file_job(spark: SparkSession, tables_dir: str, as_of=None, output_dir: str | None = None) -> DataFrame:
    """Forecast every meal of every tenant's files, each tenant over the horizon it asked for.

    Tenants refused for their horizon are written to ``refused`` below ``output_dir``.
    """
    history = read_table(spark, tables_dir, "demand_history")
    days, refused = items.forecast_by_file(history, read_table(spark, tables_dir, "forecast_horizons"), _history_as_of(history, as_of))
    out = output_dir or scratch_path(spark, "item-forecast-by-file")
    refused.write.mode("overwrite").parquet(f"{out}/refused")
    return days.select("user_id", "file_id", "meal_id", "date", "predicted_demand", "confidence_lower", "confidence_upper")
