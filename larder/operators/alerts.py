"""Upkeep of the stored alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.inventory import crossing_alert_columns, crossing_changes

LOW_INVENTORY = "low_inventory"


def with_resolutions(alerts: DataFrame, audit: DataFrame) -> DataFrame:
    """Alerts with those closed that users resolved.

    An alert without a time of resolution takes that of its earliest ``resolve`` event.  Closed alerts stay
    closed, and events of unknown alerts do nothing.
    """
    events = audit.filter((F.col("action") == "resolve") & (F.col("entity_type") == "alert"))
    resolved = events.groupBy(F.col("entity_id").alias("id")).agg(
        F.min("created_at").alias("_resolved_at"), F.lit(True).alias("_resolved")
    )
    return alerts.join(resolved, "id", "left").withColumns({
        "resolved": F.coalesce("_resolved", "resolved"),
        "resolved_at": F.coalesce("resolved_at", "_resolved_at"),
    }).select(*alerts.columns)


def unstored_crossings(alerts: DataFrame, changes: DataFrame, last_id: int) -> DataFrame:
    """An alert for every low-stock crossing of the change feed that has none yet, under ids above ``last_id``."""
    fired = crossing_alert_columns(crossing_changes(changes), "changed_at")
    fired = fired.withColumnsRenamed({"product_id": "related_item_id", "changed_at": "created_at"})
    known = alerts.filter(F.col("alert_type") == LOW_INVENTORY).select("related_item_id", "created_at")
    new = fired.join(known, ["related_item_id", "created_at"], "left_anti").withColumns({
        "id": F.lit(last_id + 1) + F.monotonically_increasing_id(),
        "resolved": F.lit(False),
    })
    absent = {c: F.lit(None).cast(t) for c, t in alerts.dtypes if c not in new.columns}
    return new.withColumns(absent).select(*alerts.columns)
