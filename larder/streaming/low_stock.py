"""Low-stock crossing alerts from the stock change feed, as a stateful stream.

State per product is one small record: the sequence, stock and reorder point of the last
applied change.  It never times out, so a crossing after a quiet spell is still seen; a delete
keeps only its sequence (a tombstone), so stale or repeated changes arriving afterwards stay
ignored.  Changes are applied in arrival order; one whose sequence is not above the last
applied one is stale or a repeat and is skipped.  Without late arrivals this equals the batch
crossing rule.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from larder.operators.inventory import crossing_alert_columns
from larder.session import ship_library

FIRED_SCHEMA = (
    "product_id long, user_id long, change_id long, seq long, current_stock double, "
    "reorder_point double, product_name string"
)
STATE_SCHEMA = "seq long, stock double, reorder double, deleted boolean"


FIRED_COLUMNS = ["product_id", "user_id", "change_id", "seq", "current_stock", "reorder_point", "product_name"]


def _apply_changes(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    changes = [json.loads(text) for batch in batches for text in batch["change"]]
    changes.sort(key=lambda change: change["change_id"])
    seq, stock, reorder, deleted = state.get if state.exists else (-math.inf, None, None, False)
    above = not deleted and None not in (stock, reorder) and stock > reorder
    applied, fired = False, []
    for change in changes:
        if change["seq"] > seq:
            applied, seq, deleted = True, change["seq"], change["op"] == "delete"
            # Comparisons with a missing level (NaN) are false.
            stock, reorder = (float(change.get(name, "nan")) for name in ("current_stock", "reorder_point"))
            if above and change["op"] == "update" and stock <= reorder:
                fired.append({**change, "current_stock": stock, "reorder_point": reorder})
            above = not deleted and stock > reorder
    if applied:
        levels = [None if deleted or math.isnan(level) else level for level in (stock, reorder)]
        state.update((seq, *levels, deleted))
    if fired:
        yield pd.DataFrame(fired, columns=FIRED_COLUMNS, dtype="object")


def crossing_alerts_stream(changes: DataFrame) -> DataFrame:
    """Alerts from a streaming DataFrame of stock changes (the ``stock_changes`` columns)."""
    ship_library(changes.sparkSession)
    # Every column of every product's rows is converted to pandas by itself.  That takes most of the time when
    # products have few changes each, so a change travels as one text.
    change = F.to_json(F.struct(*FIRED_COLUMNS, "op")).alias("change")
    fired = changes.select("product_id", change).groupBy("product_id").applyInPandasWithState(
        _apply_changes, FIRED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    return crossing_alert_columns(fired)


def start_low_stock_stream(spark, source_dir: str, schema, out_dir: str, checkpoint: str,
                           files_per_batch: int = 1, available_now: bool = True):
    """Run the alert stream over Parquet change files landing in ``source_dir``; alerts append to ``out_dir``."""
    changes = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    alerts = crossing_alerts_stream(changes)
    writer = (
        alerts.writeStream.format("parquet").outputMode("append")
        .option("path", out_dir).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()

