"""Dish forecasts: better than repeating last week, with bounds that hold, and blind to the future."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.operators.dishes import dish_forecasts
from larder.plans import dashboard
from larder.plans.defaults import last_value
from larder.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf_small", "sf_mid", "odd_dir"])
@pytest.mark.parametrize("days_back", [7, 100, 400])
def test_beats_last_week_and_bounds_hold(spark, request, which, days_back):
    tables = request.getfixturevalue(which)
    menu, sales = read_table(spark, tables, "menu_items"), read_table(spark, tables, "sales_transactions")
    as_of = last_value(sales, "transaction_date") - dt.timedelta(days=days_back)
    demand = sales.groupBy("user_id", "menu_item_id", F.col("transaction_date").alias("forecast_date")).agg(F.sum("quantity").alias("real"))
    keys = ["user_id", "menu_item_id", "forecast_date"]
    week_ago = demand.withColumns({"forecast_date": F.date_add("forecast_date", 7)}).withColumnRenamed("real", "before")
    rows = dish_forecasts(menu, sales, as_of).join(demand, keys, "left").join(week_ago, keys, "left").fillna(0, ["real", "before"])
    miss = lambda guess: F.sqrt(F.avg((F.col(guess) - F.col("real")) ** 2))
    n, error, naive, held, orderly = rows.agg(
        F.count("*"), miss("predicted_demand"), miss("before"),
        F.avg(F.col("real").between(F.col("confidence_lower"), F.col("confidence_upper")).cast("int")),
        F.every((F.col("confidence_lower") >= 0) & F.col("predicted_demand").between(F.col("confidence_lower"), F.col("confidence_upper"))),
    ).first()
    assert n == 7 * menu.filter("is_active").count()
    assert error < naive
    assert held >= 0.9
    assert orderly


def test_weekday_pattern_and_future_sales(spark):
    today = dt.date(2025, 6, 1)  # a Sunday
    menu = spark.createDataFrame(
        [(1, 5, True, None), (2, 5, True, None), (3, 5, False, None)], "id long, user_id long, is_active boolean, created_at timestamp")
    past = [(5, 1, today - dt.timedelta(days=d), 8) for d in range(182) if (today - dt.timedelta(days=d)).weekday() != 0]
    schema = "user_id long, menu_item_id long, transaction_date date, quantity long"
    sales = spark.createDataFrame(past + [(5, 1, today, None), (6, 2, today, 50)], schema)
    later = spark.createDataFrame([(5, 2, today + dt.timedelta(days=1), 500)], schema)
    found = {(r.menu_item_id, r.forecast_date.weekday()): r.predicted_demand for r in dish_forecasts(menu, sales, today).collect()}
    assert len(found) == 14
    assert found[1, 0] < 2 and all(6.5 < found[1, day] < 9 for day in range(1, 7))
    assert all(found[2, day] == 0 for day in range(7))
    with_later = dish_forecasts(menu, sales.union(later), today)
    assert {(r.menu_item_id, r.forecast_date.weekday()): r.predicted_demand for r in with_later.collect()} == found


def test_second_run_appends_under_new_ids(spark, sf_small, tmp_path):
    rows = dashboard.forecast_dishes_job(spark, sf_small, store_dir=str(tmp_path)).count()
    dashboard.forecast_dishes_job(spark, sf_small, store_dir=str(tmp_path))
    table = spark.read.parquet(str(tmp_path / "forecasts"))
    assert table.columns == read_table(spark, sf_small, "forecasts").columns
    assert table.count() == table.select("id").distinct().count() == 2 * rows
    assert {(r.target_type, r.status) for r in table.select("target_type", "status").distinct().collect()} == {("item", "active")}
