"""Upkeep of stored tables: alerts, references between tables, and the upload catalog."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from larder.operators import alerts as alert_ops
from larder.operators import references
from larder.plans import upkeep
from larder.sources.tables import read_table, table_path
from tests.oracle import duck, rows_of

T = [dt.datetime(2025, 3, day, tzinfo=dt.timezone.utc) for day in range(1, 29)]
ALERTS = ("id long, user_id long, alert_type string, title string, message string, details string, related_item_id long, "
          "related_forecast_id long, priority string, resolved boolean, resolved_at timestamp, resolution_notes string, created_at timestamp")


def _alert(alert_id, kind="system", item=None, resolved=False, resolved_at=None, created=T[0]):
    return (alert_id, 1, kind, "made up", None, None, item, None, "low", resolved, resolved_at, None, created)


def test_resolve_events_close_alerts_once(spark):
    alerts = spark.createDataFrame([
        _alert(1), _alert(2), _alert(3, resolved=True, resolved_at=T[5]), _alert(4, resolved=True), _alert(5, resolved=None),
    ], ALERTS)
    events = spark.createDataFrame([
        (1, "resolve", "alert", T[8]), (1, "resolve", "alert", T[7]), (3, "resolve", "alert", T[2]), (4, "resolve", "alert", T[9]),
        (2, "resolve", "file", T[1]), (2, "update", "alert", T[1]), (None, "resolve", "alert", T[1]), (99, "resolve", "alert", T[1]),
    ], "entity_id long, action string, entity_type string, created_at timestamp")
    found = alert_ops.with_resolutions(alerts, events).select("id", "resolved", F.unix_seconds("resolved_at")).collect()
    seconds = lambda t: int(t.timestamp())
    assert sorted(map(tuple, found)) == [
        (1, True, seconds(T[7])), (2, False, None), (3, True, seconds(T[5])), (4, True, seconds(T[9])), (5, None, None),
    ]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_alerts_gain_every_unstored_crossing_and_a_second_run_changes_nothing(spark, request, tmp_path, which):
    tables = request.getfixturevalue(which)
    first = str(tmp_path / "alerts.parquet")
    upkeep.update_alerts_job(spark, tables, first)
    written, before = spark.read.parquet(first), read_table(spark, tables, "alerts")
    assert written.columns == before.columns
    assert written.select("id").distinct().count() == written.count()
    added = written.join(before, "id", "left_anti")
    expected = duck(tables).execute("""
        WITH feed AS (
            SELECT *, lag(current_stock > reorder_point) OVER (PARTITION BY product_id ORDER BY seq) AS above
            FROM (SELECT DISTINCT * FROM stock_changes)
        )
        SELECT product_id, user_id, changed_at FROM feed
        WHERE op = 'update' AND above AND current_stock <= reorder_point AND NOT EXISTS (
            SELECT 1 FROM alerts WHERE alert_type = 'low_inventory' AND related_item_id = product_id AND created_at = changed_at)
    """).df()
    assert len(expected) > 0
    assert rows_of(added.select("related_item_id", "user_id", "created_at").toPandas(), 9) == rows_of(
        expected.assign(changed_at=expected["changed_at"].dt.tz_localize(None)), 9)

    for name in ("stock_changes", "audit_logs"):
        os.symlink(table_path(tables, name), tmp_path / f"{name}.parquet")
    second = str(tmp_path / "again")
    upkeep.update_alerts_job(spark, str(tmp_path), second)
    again = spark.read.parquet(second)
    assert again.count() == written.count() and again.exceptAll(written).isEmpty()


def test_rows_at_fault_are_named_with_their_column(spark):
    refs = (
        references.Reference("sales", "user_id", "users"), references.Reference("sales", "item", "items"),
        references.Reference("empty", "item", "items"),
    )
    tables = {
        "users": spark.createDataFrame([(1,), (2,), (2,)], "id long"),
        "items": spark.createDataFrame([(10, 1), (20, 2)], "id long, user_id long"),
        "empty": spark.createDataFrame([], "user_id long, item long"),
        "sales": spark.createDataFrame(
            [(1, 10), (1, 20), (1, 20), (2, 99), (3, None), (None, 10)], "user_id long, item long"),
    }
    checked = references.checked_values(tables, refs)
    assert sorted(map(tuple, references.reference_summary(checked, refs).collect())) == [
        ("empty", "item", 0, 0, 0), ("sales", "item", 5, 1, 3), ("sales", "user_id", 5, 1, 0),
    ]
    rows = references.rows_at_fault(tables, checked, refs).collect()
    assert sorted((r.column_name, r.fault, json.loads(r.row).get("user_id") or 0) for r in rows) == [
        ("item", "missing", 2), ("item", "other_tenant", 0), ("item", "other_tenant", 1), ("item", "other_tenant", 1),
        ("user_id", "missing", 3),
    ]
    # The same rows come out if there are too many faults to send to every task.
    assert sorted(references.rows_at_fault(tables, checked, refs, most_sent=0).collect()) == sorted(rows)


def test_only_rows_at_fault_are_shuffled(spark):
    refs = (references.Reference("sales", "item", "items"),)
    tables = {
        "items": spark.range(10).selectExpr("id", "1L AS user_id"),
        "sales": spark.range(20_000).selectExpr("1L AS user_id", "if(id = 7, 99L, id % 10) AS item"),
    }
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = references.rows_at_fault(tables, references.checked_values(tables, refs), refs)
        assert [json.loads(r.row) for r in rows.collect()] == [{"user_id": 1, "item": 99}]
        assert "BroadcastHashJoin" in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
