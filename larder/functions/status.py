"""Stock status shared by the inventory page, summaries, suggestions and alerts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CRITICAL, LOW, NORMAL = "critical", "low", "normal"


def stock_status(stock: Column, reorder_point: Column, minimum_stock: Column) -> Column:
    """'critical' at or below the minimum, else 'low' at or below the reorder point, else 'normal'.

    A comparison with a NULL counts as false, so a product with unknown stock is 'normal'.
    """
    return (
        F.when(F.coalesce(stock <= minimum_stock, F.lit(False)), F.lit(CRITICAL))
        .when(F.coalesce(stock <= reorder_point, F.lit(False)), F.lit(LOW))
        .otherwise(F.lit(NORMAL))
    )


def status_rank(status: Column) -> Column:
    return F.when(status == CRITICAL, 1).when(status == LOW, 2).otherwise(3)
