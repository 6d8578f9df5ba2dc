"""Table state rebuilt from the activity log: file status and the forecast-run ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def file_status(files: DataFrame, audit: DataFrame) -> DataFrame:
    """The file catalog with status, message and processed time brought up to date.

    The latest status event (created_at, then id) sets status and message; ``processed_at`` is the
    time of the latest 'processed' event and survives later statuses.  An event whose details
    carry no status (free notes) changes nothing.
    """
    detail = F.from_json("details", "struct<status:string, message:string>")
    ev = audit.filter((F.col("entity_type") == "file") & (F.col("action") == "status")).select(
        F.col("entity_id").alias("_fid"), "created_at", "id", detail.alias("_d")
    ).filter(F.col("_d.status").isNotNull())
    per_file = ev.groupBy("_fid").agg(
        F.max_by(F.struct(F.col("_d.status").alias("status"), F.col("_d.message").alias("message")),
                 F.struct("created_at", "id")).alias("_last"),
        F.max(F.when(F.col("_d.status") == "processed", F.col("created_at"))).alias("_processed"),
    )
    joined = files.join(per_file, files["id"] == per_file["_fid"], "left")
    has = F.col("_last").isNotNull()
    cols = []
    for c in files.columns:
        if c == "status":
            cols.append(F.when(has, F.col("_last.status")).otherwise(F.col("status")).alias(c))
        elif c == "status_message":
            cols.append(F.when(has, F.col("_last.message")).otherwise(F.col("status_message")).alias(c))
        elif c == "processed_at":
            cols.append(F.coalesce(F.col("_processed"), F.col("processed_at")).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


RUN_STARTED, RUN_COMPLETED, RUN_FAILED = "forecast", "run_completed", "run_failed"


def model_run_ledger(audit: DataFrame) -> DataFrame:
    """One row per forecast run from its start, completion and failure events.

    Owner, model and input file are those of the earliest start event, NULL where it lacks them;
    the ending is the latest completion or failure, whose fields are taken as logged.
    """
    ev = audit.filter((F.col("entity_type") == "model_run") & F.col("entity_id").isNotNull())
    d = F.from_json(
        "details", "struct<model:string, file_id:bigint, forecast_count:bigint, accuracy:double, error:string>"
    )
    staged = ev.select(F.col("entity_id").alias("run_id"), "user_id", "action", "created_at", "id", d.alias("_d"))
    order = F.struct("created_at", "id")
    is_start = F.col("action") == RUN_STARTED
    is_end = F.col("action").isin(RUN_COMPLETED, RUN_FAILED)
    start = F.struct(
        "user_id", F.col("_d.model").alias("model"), F.col("_d.file_id").alias("file_id"), F.col("created_at").alias("at")
    )
    runs = staged.groupBy("run_id").agg(
        F.min_by(F.when(is_start, start), F.when(is_start, order)).alias("_start"),
        F.max_by(F.when(is_end, F.struct(
            F.col("action").alias("action"), F.col("created_at").alias("at"),
            F.col("_d.forecast_count").alias("count"), F.col("_d.accuracy").alias("accuracy"),
            F.col("_d.error").alias("error"),
        )), F.when(is_end, order)).alias("_end"),
    )
    end_action = F.col("_end.action")
    completed = end_action == RUN_COMPLETED
    started, finished = F.col("_start.at"), F.col("_end.at")
    return runs.select(
        "run_id",
        F.col("_start.user_id").alias("user_id"),
        F.col("_start.model").alias("model_name"),
        F.col("_start.file_id").alias("input_file_id"),
        F.when(completed, F.lit("completed")).when(end_action == RUN_FAILED, F.lit("failed"))
        .otherwise(F.lit("running")).alias("status"),
        started.alias("started_at"),
        finished.alias("completed_at"),
        F.when(completed, F.col("_end.count")).alias("forecast_count"),
        F.when(completed, F.col("_end.accuracy")).alias("accuracy"),
        F.when(end_action == RUN_FAILED, F.col("_end.error")).alias("error_message"),
        ((F.unix_micros(finished) - F.unix_micros(started)) / F.lit(1_000_000.0)).alias("duration_seconds"),
    )
