"""Inventory jobs over the stored ``inventory``, ``stock_changes``, ``users`` and ``forecasts`` tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import clean_text
from larder.operators import forecasts as forecast_ops
from larder.operators import inventory as inv
from larder.plans.activity import log_events
from larder.plans.defaults import last_date_of
from larder.session import scratch_path, stored
from larder.sources.tables import read_table


def inventory_status_job(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    return inv.inventory_status(read_table(spark, tables_dir, "inventory"), k)


def low_stock_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.low_stock_items(read_table(spark, tables_dir, "inventory"))


def inventory_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.inventory_summary(read_table(spark, tables_dir, "users"), read_table(spark, tables_dir, "inventory"))


def reorder_suggestions_job(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """Suggested orders from each tenant's forecast outlook; ``as_of`` defaults to the last forecast run's date."""
    fc = read_table(spark, tables_dir, "forecasts")
    as_of = as_of if as_of is not None else last_date_of(fc, "created_at")
    outlook = forecast_ops.demand_outlook(read_table(spark, tables_dir, "users"), fc, as_of, days)
    return inv.reorder_suggestions(read_table(spark, tables_dir, "inventory"), outlook)


def inventory_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.inventory_alerts(read_table(spark, tables_dir, "inventory"))


def validate_inventory_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split inventory into clean and rejected tables; returns (id, user_id, valid, reason)."""
    checked = inv.validate_inventory(read_table(spark, tables_dir, "inventory"))
    out = output_dir or scratch_path(spark, "validated-inventory")
    checked.write.mode("overwrite").parquet(out)
    written = spark.read.parquet(out)
    written.filter("valid").drop("valid", "reason").write.mode("overwrite").parquet(f"{out}-clean")
    written.filter("NOT valid").drop("valid").write.mode("overwrite").parquet(f"{out}-rejected")
    return written.select("id", "user_id", "valid", "reason")


def low_stock_crossings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.low_stock_crossings(read_table(spark, tables_dir, "stock_changes"))


def merge_inventory_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the inventory snapshot after the change feed to a new path and return it."""
    merged = inv.merge_inventory(read_table(spark, tables_dir, "inventory"), read_table(spark, tables_dir, "stock_changes"))
    out = output_dir or scratch_path(spark, "inventory-snapshot")
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(
        "id", "user_id", "product_name", "current_stock", "reorder_point", "minimum_stock", "last_updated"
    )


def clean_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product name, supplier and notes with tags, script prefixes and outer white space removed."""
    inv_df = read_table(spark, tables_dir, "inventory")
    return inv_df.select("id", *[clean_text(F.col(c)).alias(c) for c in ("product_name", "supplier", "notes")])


def waste_costs_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each tenant's food waste per day; the single events are written to ``output_dir``."""
    out = output_dir or scratch_path(spark, "waste-records")
    records = inv.waste_records(read_table(spark, tables_dir, "stock_changes"), read_table(spark, tables_dir, "inventory"))
    records.write.mode("overwrite").parquet(out)
    return inv.waste_costs(spark.read.parquet(out))


def stock_outlook_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Days each product's stock lasts at its real usage, and the part that expires unused; ``as_of``
    defaults to the date of the last stock change."""
    changes = read_table(spark, tables_dir, "stock_changes")
    as_of = as_of if as_of is not None else last_date_of(changes, "changed_at")
    return inv.stock_outlook(read_table(spark, tables_dir, "inventory"), changes, as_of)


def add_products(listed: DataFrame, inventory_path: str, tables_dir: str, store_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Append a product list to the inventory stored at ``inventory_path``; returns the added rows.

    Invalid products are written to ``store_dir/refused_products`` with the reason; each added one is
    logged below ``store_dir``.  Stored products and their files stay as they are.
    """
    spark = listed.sparkSession
    inventory = spark.read.parquet(inventory_path)
    last_id = inventory.agg(F.max("id")).first()[0] or 0
    checked = inv.validate_inventory(listed)
    checked.filter("NOT valid").drop("valid").write.mode("append").parquet(os.path.join(store_dir, "refused_products"))
    now = now or dt.datetime.now(dt.timezone.utc)
    added = stored(inv.new_products(checked.filter("valid"), last_id, now), "listed-products")
    absent = {c: F.lit(None).cast(t) for c, t in inventory.dtypes if c not in added.columns}
    added = added.withColumns(absent).select(*inventory.columns)
    added.write.mode("append").parquet(inventory_path)
    log_events(spark, tables_dir, store_dir, added.select(
        "user_id", F.lit("add").alias("action"), F.lit("inventory").alias("entity_type"), F.col("id").alias("entity_id"),
        F.to_json(F.struct(F.col("id").alias("product_id"))).alias("details"),
    ))
    return added
