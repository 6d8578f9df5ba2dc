"""Consecutive numbers for all rows of a table in sorted order, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.session import stored


def numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """``df`` with its rows' places 0, 1, 2... by the columns ``order`` (nulls first) in column ``name``.

    Rows are sorted by range; each partition counts its own and adds what earlier partitions hold.
    The columns ``part`` and ``place`` are used inside, so ``df`` must not have them.
    """
    part = F.spark_partition_id()
    place = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = stored(ranged.select("*", part.alias("part"), place.alias("place")), "sorted-rows")
    # One row per partition.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy("part").agg(F.count("*").alias("rows"))
    offsets = counts.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("earlier"))
    return ranged.join(F.broadcast(offsets), "part").withColumn(name, F.col("earlier") + F.col("place")).drop("part", "place", "earlier")
