"""Appending to the activity log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import path_exists
from larder.sources.tables import read_table


def log_events(spark: SparkSession, tables_dir: str, store_dir: str, events: DataFrame) -> None:
    """Append events to ``store_dir/audit_logs`` in the columns of the activity log, under new ids.

    ``events`` has ``user_id``, ``action``, ``entity_type``, ``entity_id`` and ``details`` (JSON).
    """
    path = os.path.join(store_dir, "audit_logs")
    last_id = read_table(spark, tables_dir, "audit_logs").agg(F.max("id")).first()[0] or 0
    if path_exists(spark, path):
        last_id = max(last_id, spark.read.parquet(path).agg(F.max("id")).first()[0] or 0)
    events.select(
        (F.lit(last_id + 1) + F.monotonically_increasing_id()).alias("id"), "user_id", "action", "entity_type", "entity_id",
        "details", F.lit(None).cast("string").alias("ip_address"),
        F.lit(None).cast("string").alias("user_agent"), F.current_timestamp().alias("created_at"),
    ).write.mode("append").parquet(path)
