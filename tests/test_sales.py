"""The daily customer count drops repeated transactions."""

from pyspark.sql import functions as F

from larder.operators import sales


def test_repeated_transactions_count_once(spark):
    ids = spark.range(0, 50000).select(
        "id", F.lit(1).cast("long").alias("user_id"), F.to_date(F.lit("2024-01-01")).alias("transaction_date"))
    repeated = ids.unionByName(ids.filter(F.col("id") < 1000))
    assert sales.approx_daily_customers(repeated).first().customers == 50000
