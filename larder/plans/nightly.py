"""The nightly job: file statuses, forecasts for waiting files, retired forecasts and alerts, for all tenants.

The job works in steps.  Each step writes a table into a folder of its own and then adds one row to the list
``store_dir/steps``, which is a single write.  A job that was stopped is started again with the same arguments:
it takes the finished steps from the list and repeats only the one that was interrupted, in a new folder.  No
table is changed in place.  Readers use ``refreshed_table``, which gives nothing until the last step is done, so
they never see a half-finished night.  Run one job at a time per ``store_dir``, and take a new one each night.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import forecasts as forecast_ops
from larder.operators import ledger
from larder.plans import models, upkeep
from larder.plans.defaults import last_date_of, last_value
from larder.session import path_exists, scratch_path
from larder.sources.tables import read_table

REFRESHED = ("uploaded_files", "forecasts", "alerts", "audit_logs")
SUMMARY = "summary"
STEP_LIST = "step string, folder string"


def _finished_steps(spark: SparkSession, store_dir: str) -> dict[str, str]:
    """Folder of each finished step: at most one row per step of the job."""
    path = os.path.join(store_dir, "steps")
    if not path_exists(spark, path):
        return {}
    return {row.step: os.path.join(store_dir, row.folder) for row in spark.read.schema(STEP_LIST).parquet(path).collect()}


def _step(spark: SparkSession, store_dir: str, name: str, work: Callable[[str], None]) -> str:
    """Let ``work`` fill a new folder, unless the step was finished before; returns the step's folder."""
    finished = _finished_steps(spark, store_dir)
    if name not in finished:
        folder = f"{name}-{uuid.uuid4().hex}"
        work(os.path.join(store_dir, folder))
        spark.createDataFrame([(name, folder)], STEP_LIST).coalesce(1).write.mode("append").parquet(os.path.join(store_dir, "steps"))
        finished[name] = os.path.join(store_dir, folder)
    return finished[name]


def refreshed_table(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """One of the tables ``REFRESHED`` as a finished nightly job left it."""
    finished = _finished_steps(spark, store_dir)
    if SUMMARY not in finished:
        raise ValueError(f"the nightly job in {store_dir} is not finished")
    return spark.read.parquet(finished[name])


def _as_forecast_rows(made: DataFrame, stored: DataFrame) -> DataFrame:
    """Forecasts of runs in the columns of the forecast table.

    The target names the series, so that a later forecast of the same center and meal replaces this one and
    forecasts of other series stay active.
    """
    series = F.format_string("center %s meal %s", F.col("center_id").cast("string"), F.col("meal_id").cast("string"))
    rows = forecast_ops.new_forecast_rows(stored, made.withColumns({
        "target_type": series, "parameters_used": F.to_json(F.struct("run_id", "center_id", "meal_id")),
    }), dt.datetime.now(dt.timezone.utc))
    kinds = dict(stored.dtypes)
    return rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(kinds[c]).alias(c) for c in stored.columns])


def _counts_per_tenant(before: dict[str, DataFrame], after: dict[str, DataFrame], runs: DataFrame) -> DataFrame:
    """What the night changed, per tenant, from map-side combined counts.

    No row becomes active but those of the runs, and no alert is ever dropped; the differences of the counts
    are therefore the forecasts that were retired and the alerts that were added.
    """
    done, active = F.col("forecast_count").isNotNull(), F.col("status") == "active"
    parts = (
        runs.select("user_id", done.cast("long").alias("runs_completed"), (~done).cast("long").alias("runs_failed"),
                    F.col("forecast_count").alias("forecasts_stored"), F.col("forecast_count").alias("retired_forecasts")),
        before["forecasts"].where(active).select("user_id", F.lit(1).cast("long").alias("retired_forecasts")),
        after["forecasts"].where(active).select("user_id", F.lit(-1).cast("long").alias("retired_forecasts")),
        before["alerts"].select("user_id", F.lit(-1).cast("long").alias("new_alerts")),
        after["alerts"].select("user_id", F.lit(1).cast("long").alias("new_alerts"),
                               F.when(~F.col("resolved"), 1).cast("long").alias("open_alerts")),
    )
    names = ("runs_completed", "runs_failed", "forecasts_stored", "retired_forecasts", "new_alerts", "open_alerts")
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return combined.groupBy("user_id").agg(*[F.sum(name).alias(name) for name in names])


def nightly_refresh_job(spark: SparkSession, tables_dir: str, as_of=None, store_dir: str | None = None) -> DataFrame:
    """Bring all tenants up to date and return what changed for each of them.

    File statuses come from the activity log, stored forecasts are retired, all pending files are forecast, and
    alerts are added and closed.  ``as_of`` dates the forecasts; without it, forecasts follow the last history
    date and retire by the date of the newest stored forecast.  The new tables are below ``store_dir``; read them
    with ``refreshed_table``.  Started again with the same ``store_dir``, a stopped job goes on where it was.
    """
    store = store_dir or scratch_path(spark, "nightly")
    before = {name: read_table(spark, tables_dir, name) for name in REFRESHED}
    audit, forecasts = before["audit_logs"], before["forecasts"]

    def forecast(path: str) -> None:
        pending = ledger.file_status(before["uploaded_files"], audit).where("status = 'pending'").select("id")
        day = as_of if as_of is not None else last_value(read_table(spark, tables_dir, "demand_history"), "date")
        runs, error = models.forecast_files(spark, tables_dir, "arima", pending, day, path)
        if error:
            raise error
        runs.write.parquet(os.path.join(path, "runs"))

    made = _step(spark, store, "forecast_runs", forecast)
    runs = spark.read.parquet(os.path.join(made, "runs"))
    events = spark.read.parquet(os.path.join(made, "audit_logs"))
    retire_day = as_of if as_of is not None else last_date_of(forecasts, "created_at")

    def write_forecasts(path: str) -> None:
        new = _as_forecast_rows(models.finished_forecasts(spark, made), forecasts)
        forecast_ops.retire_forecasts(forecasts, retire_day).unionByName(new).write.parquet(path)

    steps = {
        "audit_logs": lambda path: audit.unionByName(events).write.parquet(path),
        "forecasts": write_forecasts,
        "alerts": lambda path: upkeep.update_alerts_job(spark, tables_dir, path),
    }
    after = {name: spark.read.parquet(_step(spark, store, name, work)) for name, work in steps.items()}
    _step(spark, store, "uploaded_files",
          lambda path: ledger.file_status(before["uploaded_files"], after["audit_logs"]).write.parquet(path))

    def summarise(path: str) -> None:
        changed = read_table(spark, tables_dir, "users").select(F.col("id").alias("user_id")).join(
            _counts_per_tenant(before, after, runs), "user_id", "left")
        changed.fillna(0).write.parquet(path)

    return spark.read.parquet(_step(spark, store, SUMMARY, summarise))
