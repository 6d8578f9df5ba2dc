"""New products, new accounts, retired forecasts and dish figures, on rows made up for these tests."""

import datetime as dt
import json

from larder.operators import forecasts, sales
from larder.operators.accounts import active_sessions
from larder.plans.accounts import register_accounts
from larder.plans.dashboard import append_forecasts
from larder.plans.inventory import add_products
from larder.plans.reports import _write_csv

NOW = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)
AUDIT = ("id long, user_id long, action string, entity_type string, entity_id long, details string, ip_address string, "
         "user_agent string, created_at timestamp")


def _tables(spark, folder):
    spark.createDataFrame([(50, 1, "login", "user", 1, None, None, None, NOW)], AUDIT).write.parquet(f"{folder}/audit_logs.parquet")
    return str(folder)


def test_product_list_is_checked_completed_and_appended(spark, tmp_path):
    given = ("user_id long, product_name string, category string, unit string, unit_price double, current_stock double, "
             "reorder_point double, minimum_stock double, storage_location string")
    rest = "id long, reorder_quantity double, maximum_stock double, created_at timestamp"
    stored = spark.createDataFrame([(1, "Rice", "dry", "kg", 1.0, 5.0, 2.0, 1.0, "bar", 7, 100.0, 500.0, NOW)], f"{given}, {rest}")
    path = str(tmp_path / "inventory")
    stored.write.parquet(path)
    listed = [
        (1, " Beans ", "dry", None, 2.5, None, None, None, None), (1, " Beans ", "dry", None, 2.5, None, None, None, None),
        (2, "  ", None, None, 1.0, 1.0, 1.0, 1.0, "bar"), (2, "Oil", None, "l", -1.0, 1.0, 1.0, 1.0, "bar"),
    ]
    store = str(tmp_path / "store")
    added = add_products(spark.createDataFrame(listed, given), path, _tables(spark, tmp_path), store, NOW).collect()
    assert len(added) == 2 and len({r.id for r in added} | {7}) == 3
    for row in added:
        assert (row.product_name, row.category, row.unit, row.storage_location) == ("Beans", "dry", "kg", "shelf")
        assert (row.current_stock, row.reorder_point, row.minimum_stock) == (0.0, 50.0, 20.0)
        assert (row.reorder_quantity, row.maximum_stock, row.unit_price) == (100.0, 500.0, 2.5)
    assert spark.read.parquet(path).count() == 3
    log = spark.read.parquet(f"{store}/audit_logs").collect()
    assert {r.entity_id for r in log} == {r.id for r in added} and min(r.id for r in log) > 50
    refused = {r.product_name: r.reason for r in spark.read.parquet(f"{store}/refused_products").collect()}
    assert refused == {"  ": "Product name is required", "Oil": "Price cannot be negative"}


def test_sign_ups_become_accounts_with_a_session(spark, tmp_path):
    fields = "first_name string, last_name string, email string, phone string, restaurant_name string, restaurant_type string, " \
             "location string, plan string"
    rest = "role string, theme_preference string, email_verified boolean, is_active boolean, created_at timestamp"
    old = ("Ada", "Stone", "ADA@example.com", None, "Ada's", "cafe", "Rome", "basic")
    users = str(tmp_path / "users")
    spark.createDataFrame([(9, *old, "admin", "dark", True, True, NOW)], f"id long, {fields}, {rest}").write.parquet(users)
    day = dt.timedelta(days=1)

    def form(number, at, email, plan=None):
        return (at, number, " Bo ", "Lee", email, None, "Bo's", "bar", " Oslo ", plan)

    forms = [
        form(1, NOW + day, "bo@example.com"), form(2, NOW, " Bo@Example.com ", "basic"),
        form(3, NOW, "ada@example.com"), form(4, NOW, "cy@example.com"), form(5, NOW, "not an email"),
    ]
    store = str(tmp_path / "store")
    forms = spark.createDataFrame(forms, f"submitted_at timestamp, form_id long, {fields}")
    added = {r.email: r for r in register_accounts(forms, users, _tables(spark, tmp_path), store, NOW).collect()}
    # The earlier of two forms with one email counts.
    assert {email: r.plan for email, r in added.items()} == {"bo@example.com": "basic", "cy@example.com": "professional"}
    row = added["cy@example.com"]
    assert (row.first_name, row.location, row.role, row.theme_preference, row.email_verified, row.is_active) == ("Bo", "Oslo", "user", "light", False, True)
    assert len({r.id for r in added.values()} | {9}) == 3 and spark.read.parquet(users).count() == 3
    log = spark.read.parquet(f"{store}/audit_logs")
    assert sorted(r.action for r in log.collect()) == ["login", "login", "signup", "signup"]
    expires = {json.loads(r.details)["expires_at"] for r in log.filter("action = 'login'").collect()}
    assert expires == {int((NOW + 7 * day).timestamp())}
    live = active_sessions(spark.read.parquet(users), log, log.agg({"created_at": "max"}).first()[0])
    assert live.count() == (2 if dt.datetime.now(dt.timezone.utc) < NOW + 7 * day else 0)
    refused = {r.form_id: r.errors for r in spark.read.parquet(f"{store}/refused_forms").collect()}
    assert refused == {1: ["This email is already registered"], 3: ["This email is already registered"],
                       5: ["Please enter a valid email address"]}


def test_only_the_newest_forecast_stays_active(spark):
    d, t = dt.date(2025, 3, 5), dt.datetime(2025, 3, 1)
    rows = [
        (1, 1, "arima", d, None, "active", t), (2, 1, "arima", d, None, "active", t), (3, 1, "arima", d, 4, "active", t),
        (4, 1, "arima", dt.date(2025, 3, 1), None, "active", t), (5, 1, "Arima", d, None, "active", t),
        (6, 1, "arima", d, None, "Active", t + dt.timedelta(days=1)), (7, 1, "arima", d, None, "archived", t),
    ]
    schema = "id long, user_id long, model_name string, forecast_date date, target_item_id long, status string, created_at timestamp"
    table = spark.createDataFrame(rows, schema).selectExpr("*", "'overall' target_type")
    once = forecasts.retire_forecasts(table, dt.date(2025, 3, 2))
    want = {1: "superseded", 2: "active", 3: "active", 4: "expired", 5: "active", 6: "Active", 7: "archived"}
    assert {r.id: r.status for r in once.collect()} == want
    assert {r.id: r.status for r in forecasts.retire_forecasts(once, dt.date(2025, 3, 2)).collect()} == want


def test_dish_figures_come_from_sales(spark):
    menu = spark.createDataFrame([(1, 5, 2.1, 9.0, 0.9), (2, 5, None, 9.0, 0.9), (3, 6, 1.0, 9.0, 0.9)],
                                 "id long, user_id long, cost_to_make double, avg_daily_sales double, popularity_score double")
    day = dt.date(2025, 1, 1)
    rows = [(5, 1, day, 2, 10.1), (5, 1, day, None, 0.2), (5, 2, dt.date(2025, 1, 2), 4, None), (6, 1, day, 50, 99.0), (5, None, day, 7, 1.0)]
    sold = spark.createDataFrame(rows, "user_id long, menu_item_id long, transaction_date date, quantity long, total_amount double")
    got = {r.id: r for r in sales.menu_performance(menu, sold).collect()}
    assert (got[1].units_sold, got[1].revenue, got[1].gross_profit, got[1].profit_margin) == (2, 10.3, 6.1, 6.1 / 10.3)
    assert (got[1].avg_daily_sales, got[1].popularity_score) == (1.0, 0.5)
    assert (got[2].units_sold, got[2].revenue, got[2].gross_profit, got[2].profit_margin, got[2].popularity_score) == (4, 0.0, None, None, 1.0)
    assert (got[3].units_sold, got[3].gross_profit, got[3].avg_daily_sales, got[3].popularity_score) == (0, 0.0, 0.0, 0.0)


def test_several_tasks_create_the_folders_of_an_append(spark, tmp_path):
    path = tmp_path / "forecasts"
    rows = spark.range(60).selectExpr(
        "id", "id AS user_id", "1.0D AS predicted_demand", "0.9D AS confidence_interval", "'overall' AS target_type",
        "'active' AS status", "timestamp'2025-01-01' AS created_at")
    rows.where("id < 1").write.partitionBy("user_id").parquet(str(path))
    assert append_forecasts(str(path), rows.where("id >= 1").select("user_id", "predicted_demand"), NOW).count() == 60
    writers = {file.name.split("-")[1] for file in path.glob("user_id=*/*.parquet") if file.parent.name != "user_id=0"}
    assert len(writers) > 1


def test_several_tasks_create_the_folders_of_a_report(spark, tmp_path):
    path = tmp_path / "report"
    _write_csv(spark.range(120).selectExpr("id % 60 AS user_id", "id AS value"), "user_id", str(path))
    files = list(path.glob("user_id=*/*.csv"))
    assert len(files) == 60 and len({file.name.split("-")[1] for file in files}) > 1
