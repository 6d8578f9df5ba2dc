"""Account, session and activity-log jobs.

``as_of`` for sessions defaults to the time of the last logged activity.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder.operators import accounts as acct
from larder.operators import deletion, ledger
from larder.plans.activity import log_events
from larder.plans.defaults import last_value
from larder.session import scratch_path, stored
from larder.sources.tables import read_table


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def validate_accounts_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write accepted and rejected sign-ups; return (id, email_clean, initials, valid, errors)."""
    checked = acct.validate_accounts(_t(spark, tables_dir, "users"))
    out = output_dir or scratch_path(spark, "validated-accounts")
    checked.write.mode("overwrite").parquet(out)
    written = spark.read.parquet(out)
    written.filter("valid").drop("errors").write.mode("overwrite").parquet(f"{out}-accepted")
    written.filter("NOT valid").write.mode("overwrite").parquet(f"{out}-rejected")
    return written.select("id", "email_clean", "initials", "valid", "errors")


SESSION_DAYS = 7


def register_accounts(forms: DataFrame, users_path: str, tables_dir: str, store_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Turn valid sign-up forms into accounts, appended to those at ``users_path``; returns the new accounts.

    ``forms`` has the form fields and ``submitted_at``; forms of the same moment keep the order of
    ``form_id``.  Each account gets a signup and a login event below ``store_dir``; the login opens a
    session of seven days.  Refused forms go to ``store_dir/refused_forms`` with their errors.
    """
    spark, now = forms.sparkSession, now or dt.datetime.now(dt.timezone.utc)
    users = spark.read.parquet(users_path)
    last_id = users.agg(F.max("id")).first()[0] or 0
    order = ["submitted_at", "form_id"]
    numbered = forms.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = stored(numbered.withColumn("id", F.lit(last_id + 1) + F.monotonically_increasing_id()), "sign-up-forms")
    checked = stored(acct.new_accounts(users, numbered, now), "new-accounts")
    refused = checked.filter("NOT valid").select("id", "errors")
    numbered.join(refused, "id").drop("id").write.mode("append").parquet(os.path.join(store_dir, "refused_forms"))
    absent = {c: F.lit(None).cast(t) for c, t in users.dtypes if c not in checked.columns}
    added = checked.filter("valid").withColumns(absent).select(*users.columns)
    added.write.mode("append").parquet(users_path)
    expires = int((now + dt.timedelta(days=SESSION_DAYS)).timestamp())
    session = F.struct(F.replace(F.expr("uuid()"), F.lit("-"), F.lit("")).alias("session"), F.lit(expires).alias("expires_at"))
    events = F.array(
        F.struct(F.lit("signup").alias("action"), F.lit(None).cast("string").alias("details")),
        F.struct(F.lit("login").alias("action"), F.to_json(session).alias("details")),
    )
    log_events(spark, tables_dir, store_dir, added.select("id", F.explode(events).alias("event")).select(
        F.col("id").alias("user_id"), "event.action", F.lit("user").alias("entity_type"), F.col("id").alias("entity_id"), "event.details"
    ))
    return added


def patch_accounts_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    patched = acct.patch_accounts(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "audit_logs"))
    out = output_dir or scratch_path(spark, "accounts-snapshot")
    patched.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(
        "id", "phone", "theme_preference", "restaurant_name", "location", "daily_customers", "plan", "last_login", "updated_at"
    )


def _log_time(audit, as_of):
    return as_of if as_of is not None else last_value(audit, "created_at")


def active_sessions_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    audit = _t(spark, tables_dir, "audit_logs")
    return acct.active_sessions(_t(spark, tables_dir, "users"), audit, _log_time(audit, as_of))


def expire_sessions_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    audit = _t(spark, tables_dir, "audit_logs")
    return acct.expire_sessions(audit, _log_time(audit, as_of))


def file_status_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    files = ledger.file_status(_t(spark, tables_dir, "uploaded_files"), _t(spark, tables_dir, "audit_logs"))
    out = output_dir or scratch_path(spark, "file-catalog-snapshot")
    files.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("id", "status", "status_message", "processed_at")


def model_run_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.model_run_ledger(_t(spark, tables_dir, "audit_logs"))


def _write_remaining(spark: SparkSession, before: dict[str, DataFrame], requested: dict[str, DataFrame], out: str) -> DataFrame:
    """Write the tables without the requested rows below ``out``; returns the row counts of each.

    Rows are counted while they are written.
    """
    counts = []
    for name, rows in deletion.delete_with_effects(before, requested).items():
        seen = Observation(f"remaining {name}")
        counted = rows.observe(seen, F.count("*").alias("rows"), F.count_if(deletion.CLEARED).alias("cleared"))
        counted.drop(deletion.CLEARED).write.mode("overwrite").parquet(f"{out}/{name}")
        counts.append((name, before[name].count(), seen.get["rows"], seen.get["cleared"]))
    return spark.createDataFrame(counts, "table_name string, rows_before long, rows_after long, rows_set_null long")


def cascade_delete_job(spark: SparkSession, tables_dir: str, requests: DataFrame | None = None,
                       output_dir: str | None = None) -> DataFrame:
    """Delete the files and products that tenants asked to delete (by default in the activity log).

    A request for another tenant's file or product changes nothing.  Writes new snapshots of the five
    affected tables and returns their row counts.
    """
    if requests is None:
        requests = deletion.requests_from_log(_t(spark, tables_dir, "audit_logs"))
    before = {name: _t(spark, tables_dir, name) for name in ("uploaded_files", "demand_history", "forecasts", "inventory", "alerts")}
    requested = {
        "uploaded_files": deletion.owned_by_requester(requests, "file", before["uploaded_files"]),
        "inventory": deletion.owned_by_requester(requests, "product", before["inventory"]),
    }
    return _write_remaining(spark, before, requested, output_dir or scratch_path(spark, "cascade"))


def purge_accounts_job(spark: SparkSession, tables_dir: str, requested: dict[str, DataFrame] | None = None,
                       output_dir: str | None = None) -> DataFrame:
    """Delete closed accounts, retired dishes and archived forecasts with all that depends on them.

    ``requested`` may name other rows instead: the ``id`` column of those to delete, for each of
    ``users``, ``menu_items`` and ``forecasts``.  Writes new snapshots of all tables that hold tenant
    data and returns their row counts.
    """
    before = {name: _t(spark, tables_dir, name) for name in deletion.EFFECTS}
    if requested is None:
        requested = {
            "users": before["users"].filter(~F.col("is_active")),
            "menu_items": before["menu_items"].filter(~F.col("is_active")),
            "forecasts": before["forecasts"].filter(F.col("status") == "archived"),
        }
    return _write_remaining(spark, before, requested, output_dir or scratch_path(spark, "purge"))
