import datetime as dt

import pytest

from larder.operators import items
from larder.plans import forecasting as jobs
from larder.plans import sql
from tests.oracle import assert_same, duck

JOBS = {
    "item_base_demand": jobs.item_base_demand_job,
    "item_forecast": jobs.item_forecast_job,
    "item_forecast_summary": jobs.item_forecast_summary_job,
    "item_catalog": jobs.item_catalog_job,
    "item_details": jobs.item_details_job,
    "item_history": jobs.item_history_job,
    "latest_file": jobs.latest_file_job,
    "tenant_item_forecasts": jobs.tenant_item_forecasts_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    tables = request.getfixturevalue(which)
    assert_same(JOBS[name](spark, tables), duck(tables), sql.load(name))


def test_worked_examples(spark):
    levels = spark.createDataFrame([(1885, 60.0), (1438, 50.0)], "meal_id long, level double")
    days = items.forecast_from_levels(levels, dt.date(2024, 1, 7), 7)
    got = {}
    for r in days.orderBy("date").collect():
        got.setdefault(r.meal_id, []).append(r.predicted_demand)
    assert got[1885] == [53, 53, 54, 52, 52, 76, 87]
    assert got[1438] == [40, 44, 42, 46, 45, 63, 81]
    s = items.forecast_summary(days, 7).filter("meal_id = 1885").first()
    assert (s.total_demand, s.avg_daily_demand, s.min_demand, s.max_demand) == (427, 61, 52, 87)
    assert (s.peak_date, s.peak_day, s.weekend_avg, s.weekday_avg) == (dt.date(2024, 1, 14), "Sunday", 81, 52)


def test_cap_tie_takes_earliest_peak(spark):
    levels = spark.createDataFrame([(1885, 300.0)], "meal_id long, level double")
    days = items.forecast_from_levels(levels, dt.date(2024, 12, 1), 7)
    assert [r.predicted_demand for r in days.orderBy("date").collect()] == [348, 378, 415, 437, 481, 500, 500]
    assert items.forecast_summary(days, 7).first().peak_date == dt.date(2024, 12, 7)


def test_levels_edge_cases(spark):
    # 12 rows in one week -> 60; only NULL weeks -> 250; no rows -> 50; many rows clamp at 300.
    rows = [(1, 5)] * 12 + [(2, None)] * 3 + [(4, 1)] * 70
    hist = spark.createDataFrame(rows, "meal_id long, week long")
    meals = spark.createDataFrame([(1,), (2,), (3,), (4,)], "meal_id long")
    got = {r.meal_id: (r.history_rows, r.level) for r in items.item_base_demand(hist, meals).collect()}
    assert got == {1: (12, 60.0), 2: (3, 250.0), 3: (0, 50.0), 4: (70, 300.0)}


def test_horizon_bounds(spark):
    levels = spark.createDataFrame([(1, 60.0)], "meal_id long, level double")
    with pytest.raises(ValueError):
        items.forecast_from_levels(levels, dt.date(2024, 1, 7), 31)
    assert items.forecast_from_levels(levels, dt.date(2024, 1, 7), 30).count() == 30
