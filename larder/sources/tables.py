"""Stored tables: one Parquet dataset per table name below a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "users", "meals", "demand_history", "uploaded_files", "inventory", "stock_changes",
    "menu_items", "sales_transactions", "forecasts", "actuals", "alerts", "audit_logs", "forecast_horizons",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table.  Timestamps are UTC instants (``TimestampType``)."""
    return spark.read.parquet(table_path(tables_dir, name))
