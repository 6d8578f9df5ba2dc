"""References between stored tables: rows that point to missing rows or to another tenant's."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Reference(NamedTuple):
    table: str
    column: str
    target: str
    target_column: str = "id"


OWNED_TABLES = (
    "uploaded_files", "demand_history", "inventory", "menu_items", "sales_transactions", "forecasts", "actuals", "alerts",
    "audit_logs", "forecast_horizons",
)
REFERENCES = (
    *(Reference(table, "user_id", "users") for table in OWNED_TABLES),
    Reference("demand_history", "meal_id", "meals", "meal_id"),
    Reference("demand_history", "file_id", "uploaded_files"),
    Reference("forecasts", "input_file_id", "uploaded_files"),
    Reference("sales_transactions", "menu_item_id", "menu_items"),
    Reference("forecasts", "target_item_id", "menu_items"),
    Reference("actuals", "target_item_id", "menu_items"),
    Reference("actuals", "forecast_id", "forecasts"),
    Reference("alerts", "related_forecast_id", "forecasts"),
    Reference("alerts", "related_item_id", "inventory"),
)
#: Tables whose rows belong to no other tenant: any row may point to them.
SHARED_TABLES = ("users", "meals")
#: A hash takes some 50 bytes in each executor.
MOST_FAULTS_SENT = 5_000_000


def _set_references(table: str, references: tuple[Reference, ...]) -> Column:
    """The references of a row that are not NULL, as an array."""
    own = [r for r in references if r.table == table]
    entries = F.array(*(
        F.struct(F.lit(r.column).alias("column_name"), F.lit(r.target).alias("target"), F.col(r.column).cast("long").alias("value"))
        for r in own
    ))
    return F.filter(entries, lambda entry: entry["value"].isNotNull())


def _tables(references: tuple[Reference, ...]) -> list[str]:
    return list(dict.fromkeys(r.table for r in references))


def checked_values(tables: Mapping[str, DataFrame], references: tuple[Reference, ...] = REFERENCES) -> DataFrame:
    """Each value that a column refers to, per tenant: in how many ``rows``, and its ``fault``.

    The fault is ``missing``, ``other_tenant`` or NULL.  Each table is read once, and rows are counted
    before the shuffle, so that a value in a large share of all rows overloads no task.
    """
    used = reduce(DataFrame.unionByName, (
        tables[name].select("user_id", F.explode(_set_references(name, references)).alias("r"))
        .groupBy("user_id", "r").agg(F.count("*").alias("rows"))
        .select(F.lit(name).alias("table_name"), "r.column_name", "r.target", "r.value", "user_id", "rows")
        for name in _tables(references)
    ))
    targets = reduce(DataFrame.unionByName, (
        tables[name].select(
            F.lit(name).alias("target"), F.col(column).cast("long").alias("value"),
            (F.lit(None).cast("long") if name in SHARED_TABLES else F.col("user_id")).alias("owner"),
        )
        for name, column in dict.fromkeys((r.target, r.target_column) for r in references)
    ))
    owners = targets.groupBy("target", "value").agg(F.collect_set("owner").alias("owners"))
    theirs = (F.size("owners") > 0) & ~F.coalesce(F.array_contains("owners", F.col("user_id")), F.lit(False))
    fault = F.when(F.col("owners").isNull(), "missing").when(theirs, "other_tenant")
    return used.join(owners, ["target", "value"], "left").select(
        "table_name", "column_name", "value", "user_id", "rows", fault.alias("fault")
    )


def reference_summary(checked: DataFrame, references: tuple[Reference, ...] = REFERENCES) -> DataFrame:
    """Per referring column: rows that have a value, and how many of them are at fault.

    A column without any value has a row of zeros.
    """
    count = lambda fault: F.sum(F.when(F.col("fault") == fault, F.col("rows")))
    found = checked.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("rows_set"), count("missing").alias("missing"), count("other_tenant").alias("other_tenant")
    )
    every = checked.sparkSession.createDataFrame([(r.table, r.column) for r in references], "table_name string, column_name string")
    return every.join(found, ["table_name", "column_name"], "left").fillna(0)


def rows_at_fault(tables: Mapping[str, DataFrame], checked: DataFrame, references: tuple[Reference, ...] = REFERENCES,
                  most_sent: int = MOST_FAULTS_SENT) -> DataFrame:
    """The rows behind the faults, once per column at fault, as JSON beside the names of table and column.

    Up to ``most_sent`` faults, their hashes go to every task, so that only rows at fault are shuffled.
    """
    faults = checked.where("fault IS NOT NULL").alias("f")
    hashes = faults.select(F.xxhash64("column_name", "value", "user_id").alias("hash")).distinct()
    send = faults.count() <= most_sent
    user_type = checked.schema["user_id"].dataType

    def of_table(name: str) -> DataFrame:
        rows = tables[name].select(F.struct("*").alias("row"), F.explode(_set_references(name, references)).alias("r"))
        if send:
            # Rows with an equal hash but no fault drop out in the join below.
            found = F.xxhash64("r.column_name", "r.value", F.col("row.user_id").cast(user_type))
            rows = rows.join(F.broadcast(hashes), found == F.col("hash"), "left_semi")
        same = [
            F.col("f.table_name") == name, F.col("r.column_name") == F.col("f.column_name"),
            F.col("r.value") == F.col("f.value"), F.col("row.user_id").eqNullSafe(F.col("f.user_id")),
        ]
        return rows.join(faults, same).select("f.table_name", "f.column_name", "fault", F.to_json("row").alias("row"))

    return reduce(DataFrame.unionByName, map(of_table, _tables(references)))
