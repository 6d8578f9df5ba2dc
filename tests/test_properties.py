"""Properties over whole jobs: partitioning does not matter, tenants do not affect each other,
and the DataFrame jobs stay on the JVM (no Python evaluation in their plans)."""

import pytest
from pyspark.sql import functions as F

from larder.operators import features, inventory, sales
from larder.plans import dashboard, features as feature_jobs, forecasting, inventory as inventory_jobs
from larder.sources.tables import read_table
from tests.oracle import spark_rows


def test_features_do_not_depend_on_input_partitioning(spark, sf_mid):
    history = read_table(spark, sf_mid, "demand_history")
    base = spark_rows(features.demand_windows(history))
    shuffled = spark_rows(features.demand_windows(history.repartition(13, F.rand(seed=5))))
    assert base == shuffled


def test_tenants_do_not_affect_each_other(spark, sf_mid):
    sales_df = read_table(spark, sf_mid, "sales_transactions")
    one = sales_df.select("user_id").distinct().orderBy("user_id").first().user_id
    alone = spark_rows(sales.daily_sales_summary(sales_df.filter(F.col("user_id") == one)))
    together = spark_rows(sales.daily_sales_summary(sales_df).filter(F.col("user_id") == one))
    assert alone == together
    inv = read_table(spark, sf_mid, "inventory")
    alone = spark_rows(inventory.inventory_status(inv.filter(F.col("user_id") == one)))
    together = spark_rows(inventory.inventory_status(inv).filter(F.col("user_id") == one))
    assert alone == together


PURE_JOBS = [
    forecasting.item_forecast_job, forecasting.tenant_item_forecasts_job, feature_jobs.feature_matrix_job,
    inventory_jobs.low_stock_crossings_job, inventory_jobs.inventory_alerts_job, dashboard.dashboard_kpis_job,
    dashboard.model_error_metrics_job, dashboard.forecast_window_job, dashboard.page_files_job,
]


@pytest.mark.parametrize("job", PURE_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_dataframe_jobs(spark, sf_small, job):
    plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan
