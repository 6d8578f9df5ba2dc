"""Jobs that keep the stored tables current and consistent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import alerts as alert_ops
from larder.operators import references
from larder.session import scratch_path, stored
from larder.sources.tables import read_table


def update_alerts_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the alerts table with those that stock changes fire added and those that users resolved closed.

    A second run on the written table changes nothing.
    """
    alerts, audit = read_table(spark, tables_dir, "alerts"), read_table(spark, tables_dir, "audit_logs")
    logged = audit.filter(F.col("entity_type") == "alert").select("entity_id")
    last_id = alerts.select("id").union(logged).agg(F.max("id")).first()[0] or 0
    new = alert_ops.unstored_crossings(alerts, read_table(spark, tables_dir, "stock_changes"), last_id)
    out = output_dir or scratch_path(spark, "alerts")
    alert_ops.with_resolutions(alerts, audit).unionByName(new).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(
        "id", "user_id", "alert_type", "title", "message", "details", "related_item_id", "priority", "resolved", "resolved_at",
        "created_at",
    )


def check_references_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Count rows that point to missing rows or to another tenant's, per column; the rows go to ``output_dir``."""
    names = dict.fromkeys(name for r in references.REFERENCES for name in (r.table, r.target))
    tables = {name: read_table(spark, tables_dir, name) for name in names}
    checked = stored(references.checked_values(tables), "checked-references")
    references.rows_at_fault(tables, checked).write.mode("overwrite").partitionBy("table_name").parquet(
        output_dir or scratch_path(spark, "rows-at-fault"))
    return references.reference_summary(checked)
