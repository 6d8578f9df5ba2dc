"""Stock alerts and the change feed on made-up rows with the expected rows written out."""

import datetime as dt

from pyspark.sql import functions as F

from larder.operators import inventory, ledger

T0 = dt.datetime(2025, 1, 1)
INVENTORY = ("id long, user_id long, product_name string, unit string, current_stock double, reorder_point double, "
             "minimum_stock double, reorder_quantity double, maximum_stock double, last_updated timestamp, created_at timestamp")
CHANGES = ("change_id long, product_id long, user_id long, seq long, op string, product_name string, "
           "current_stock double, reorder_point double, minimum_stock double, changed_at timestamp")


def test_a_product_without_a_minimum_raises_no_alert(spark):
    rows = [
        (1, 7, "Rice", "kg", 5.0, 50.0, None), (2, 7, "Oil", None, 5.0, 50.0, 4.0), (3, 7, "Salt", "kg", 12345678.0, 2e7, 1.0),
        (4, 7, "Tea", "kg", 0.00001, 1.0, 20.0), (5, 7, "Milk", "l", None, 1.0, 20.0), (6, 7, "Flour", "kg", 9.0, None, 4.0),
    ]
    stock = spark.createDataFrame([(*r, None, None, T0, T0) for r in rows], INVENTORY)
    got = [(r.id, r["rank"], r.message) for r in inventory.inventory_alerts(stock).orderBy("rank").collect()]
    assert got == [
        (4, 1, "Only 1e-05 kg left! Minimum is 20.0 kg. Order IMMEDIATELY!"),
        (2, 2, "5.0 None remaining. Reorder at 50.0 None."),
        (3, 3, "12345678.0 kg remaining. Reorder at 20000000.0 kg."),
    ]


def test_a_deleted_product_may_return_under_another_tenant(spark):
    stock = spark.createDataFrame([(1, 7, "Rice", "bag", 5.0, 50.0, 4.0, 9.0, 90.0, T0, T0), (2, 7, "Oil", "l", 1.0, 2.0, 3.0, 9.0, 90.0, T0, T0)], INVENTORY)
    feed = [
        (10, 1, 8, 1, "delete", "x"), (11, 1, 7, 2, "delete", "x"), (12, 1, 8, 3, "insert", "Brown rice"), (13, 1, 7, 4, "update", "x"),
        (14, 1, 8, 5, "update", "Red rice"), (15, 1, 7, 6, "insert", "x"), (16, 2, 8, 1, "update", "x"), (17, 3, 9, 1, "update", "x"),
        (18, 3, 9, 2, "insert", "Tea"), (19, 4, 9, 1, "insert", "Gone"), (20, 4, 9, 2, "delete", "Gone"),
    ]
    changes = spark.createDataFrame([(*c, None, 1.0, None, T0 + dt.timedelta(days=c[0])) for c in feed], CHANGES)
    for chunk in (1, 2, 65_536):
        got = {r.id: r for r in inventory.merge_inventory(stock, changes, chunk).collect()}
        assert {k: (r.user_id, r.product_name, r.current_stock, r.minimum_stock) for k, r in got.items()} == {
            1: (8, "Red rice", None, None), 2: (7, "Oil", 1.0, 3.0), 3: (9, "Tea", 0.0, 20.0)}
        assert (got[1].unit, got[1].reorder_quantity, got[2].unit) == ("kg", 100.0, "l")


def test_a_run_belongs_to_its_first_start(spark):
    events = [
        (1, None, "forecast", '{"file_id": 4}', 0), (2, 5, "forecast", '{"model": "arima", "file_id": 9}', 1),
        (3, 5, "run_completed", '{"forecast_count": 7}', 2),
    ]
    audit = spark.createDataFrame(
        [(i, u, a, "model_run", 1, d, T0 + dt.timedelta(seconds=s)) for i, u, a, d, s in events],
        "id long, user_id long, action string, entity_type string, entity_id long, details string, created_at timestamp")
    run = ledger.model_run_ledger(audit).first()
    assert (run.user_id, run.model_name, run.input_file_id, run.forecast_count, run.duration_seconds) == (None, None, 4, 7, 2.0)


def test_waste_belongs_to_its_day_in_utc(spark):
    stock = spark.createDataFrame([(1, 7, "Rice", "kg", 5.0, 50.0, 4.0, 9.0, 90.0, T0, T0)], INVENTORY).withColumn("unit_price", F.lit(2.0))
    late = dt.datetime(2025, 1, 2, 1, tzinfo=dt.timezone.utc)
    feed = [(1, 1, 7, 1, "update", "Rice", 9.0, 1.0, 1.0, late, "count"), (2, 1, 7, 2, "update", "Rice", 6.0, 1.0, 1.0, late, "waste")]
    changes = spark.createDataFrame(feed, f"{CHANGES}, reason string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = inventory.waste_costs(inventory.waste_records(changes, stock)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in found] == [(7, dt.date(2025, 1, 2), 1, 3.0, 6.0)]
