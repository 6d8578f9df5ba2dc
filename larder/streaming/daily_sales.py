"""The daily sales summary kept current from a stream of sales that may be recorded late.

The stream aggregates mergeable partial sums per tenant and day in Spark's state store, with a
watermark on the sale date: a sale recorded up to ``late_days`` after its day still updates that
day, and older days' state is dropped once no sale can reach them.  A sale dated after it was
recorded counts for its day but moves the watermark only to the time of recording.  Each
micro-batch upserts the sums it changed into a table keyed by batch; the current summary takes the
newest of each, so a restarted query resumes from its checkpoint without losing or double counting
sales.

Updates lie in one folder per ``BATCHES_PER_FOLDER`` batches.  When a folder is full, the newest sums of
all batches so far are written as a base table, and one more row in the list ``bases`` makes readers
switch to it.  They then read the base and the updates since, however long the stream has run.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.sales import daily_sales_parts, finish_daily_sales
from larder.session import path_exists

LATE_DAYS = 30
BATCHES_PER_FOLDER = 100
KEYS = ("user_id", "transaction_date", "_day")
SUMS = ("transaction_count", "items_sold", "revenue", "amount_count")
# Stated, as batches without sales leave folders without files.
UPDATES = (
    "user_id long, transaction_date date, _day timestamp, transaction_count long, items_sold long, revenue decimal(38,10), "
    "amount_count long, batch long"
)
BASES = "first_folder long, base string"


def _updates_folder(out_dir: str, number: int) -> str:
    return os.path.join(out_dir, f"updates-{number}")


def newest_sums(spark, out_dir: str, before: int | None = None) -> DataFrame:
    """The newest sums per tenant and day, from the latest base and the update folders after it.

    With ``before``, updates from that folder on are left out.
    """
    path, number, base = os.path.join(out_dir, "bases"), 0, None
    if path_exists(spark, path):
        latest = spark.read.schema(BASES).parquet(path).agg(F.max(F.struct("first_folder", "base")).alias("latest")).first().latest
        if latest is not None:
            number, base = latest
    rows = spark.createDataFrame([], UPDATES) if base is None else spark.read.schema(UPDATES).parquet(os.path.join(out_dir, base))
    while number != before and path_exists(spark, _updates_folder(out_dir, number)):
        rows = rows.unionByName(spark.read.schema(UPDATES).parquet(_updates_folder(out_dir, number)))
        number += 1
    newest = rows.groupBy(*KEYS).agg(F.max_by(F.struct(*SUMS), "batch").alias("_sums"), F.max("batch").alias("batch"))
    return newest.select(*KEYS, "_sums.*", "batch")


def write_base(spark, out_dir: str, folder: int) -> None:
    """Write the sums of all update folders before ``folder`` as a table of their own and let readers start from it."""
    base = f"base-{uuid.uuid4().hex}"
    newest_sums(spark, out_dir, before=folder).write.parquet(os.path.join(out_dir, base))
    spark.createDataFrame([(folder, base)], BASES).coalesce(1).write.mode("append").parquet(os.path.join(out_dir, "bases"))


def start_daily_sales_stream(spark, source_dir: str, schema, out_dir: str, checkpoint: str,
                             late_days: int = LATE_DAYS, files_per_batch: int = 1, available_now: bool = True,
                             batches_per_folder: int = BATCHES_PER_FOLDER):
    """Start the stream.  ``batches_per_folder`` must stay the same for one ``out_dir``."""
    sales = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    day = F.least(F.col("transaction_date").cast("timestamp"), F.date_trunc("day", "created_at"))
    staged = sales.withColumn("_day", day).withWatermark("_day", f"{late_days + 1} days")
    parts = staged.groupBy("user_id", "transaction_date", "_day").agg(*daily_sales_parts())

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("batch", F.lit(batch_id))
        spark_ = batch.sparkSession
        folder, place = divmod(batch_id, batches_per_folder)
        if folder and not place:
            write_base(spark_, out_dir, folder)
        previous = spark_.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark_.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            changed.write.mode("overwrite").partitionBy("batch").parquet(_updates_folder(out_dir, folder))
        finally:
            spark_.conf.set("spark.sql.sources.partitionOverwriteMode", previous)

    writer = parts.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_summary(spark, out_dir: str) -> DataFrame:
    """The summary as of the last completed batch."""
    parts = newest_sums(spark, out_dir).groupBy("user_id", "transaction_date")
    return finish_daily_sales(parts.agg(*(F.sum(name).alias(name) for name in SUMS)))
