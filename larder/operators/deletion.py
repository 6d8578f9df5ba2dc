"""Deleting rows together with what depends on them, across all tables.

``EFFECTS`` says for every table which deleted rows of others take its rows along, and which only
leave a reference empty.  Tables stand in an order in which each one comes after those it depends
on, so a single pass settles all effects.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.session import stored


class Effects(NamedTuple):
    """Columns that refer to other tables: those whose rows go too, and those that become NULL."""

    removed_with: dict[str, str] = {}
    cleared_with: dict[str, str] = {}


OWNED = {"user_id": "users"}
EFFECTS = {
    "users": Effects(),
    "uploaded_files": Effects(OWNED),
    "inventory": Effects(OWNED),
    "menu_items": Effects(OWNED),
    "forecasts": Effects(OWNED | {"target_item_id": "menu_items"}, {"input_file_id": "uploaded_files"}),
    "demand_history": Effects(OWNED | {"file_id": "uploaded_files"}),
    "stock_changes": Effects(OWNED),
    "sales_transactions": Effects(OWNED, {"menu_item_id": "menu_items"}),
    "actuals": Effects(OWNED | {"target_item_id": "menu_items"}, {"forecast_id": "forecasts"}),
    "alerts": Effects(OWNED, {"related_item_id": "inventory", "related_forecast_id": "forecasts"}),
    "forecast_horizons": Effects(OWNED),
    "audit_logs": Effects({}, OWNED),
}
#: Marks the remaining rows that lost a reference.
CLEARED = "_reference_cleared"


def requests_from_log(audit: DataFrame) -> DataFrame:
    """Delete actions of the activity log as requests: (kind, id, user_id)."""
    kinds = F.when(F.col("entity_type") == "file", F.lit("file")).when(F.col("entity_type") == "inventory", F.lit("product"))
    return audit.filter((F.col("action") == "delete") & F.col("entity_id").isNotNull()).select(
        kinds.alias("kind"), F.col("entity_id").alias("id"), "user_id"
    ).filter(F.col("kind").isNotNull())


def owned_by_requester(requests: DataFrame, kind: str, target: DataFrame) -> DataFrame:
    """Ids of ``target`` rows that a request of this kind names and whose tenant made the request."""
    return target.select("id", "user_id").join(requests.filter(F.col("kind") == kind), ["id", "user_id"], "left_semi").select("id")


def _any(conditions: list[Column]) -> Column:
    return reduce(Column.__or__, conditions, F.lit(False))


def delete_with_effects(tables: dict[str, DataFrame], requested: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``tables`` without the requested rows and all that goes with them.

    ``requested`` holds the ``id`` column of the rows to delete, per table; ids without a row change
    nothing.  References count whichever tenant holds them, and those that pointed nowhere before
    stay.  Only tables given take part.  Every result has its table's columns and ``CLEARED``, true
    where a reference became NULL.
    """
    after, gone = {}, {}
    parents = {parent for effects in EFFECTS.values() for columns in effects for parent in columns.values()}
    for name, effects in EFFECTS.items():
        if name not in tables:
            continue
        marked, flags = tables[name], {}
        links = {c: gone[p] for columns in effects for c, p in columns.items() if p in gone and c in marked.columns}
        lists = [("id", requested[name])] if name in requested else []
        for i, (column, ids) in enumerate([*lists, *links.items()]):
            flags[column] = f"_gone_{i}"
            ids = ids.select(F.col("id").alias(column)).distinct().withColumn(flags[column], F.lit(True))
            marked = marked.join(ids, column, "left")
        hit = {column: F.col(flag).isNotNull() for column, flag in flags.items()}
        going = [hit[c] for c in ("id", *effects.removed_with) if c in hit]
        removed = _any(going)
        cleared = {c: hit[c] for c in effects.cleared_with if c in hit}
        if name in parents and going:
            gone[name] = stored(marked.filter(removed).select("id").distinct(), f"deleted-{name}")
        columns = [F.when(~cleared[c], F.col(c)).alias(c) if c in cleared else F.col(c) for c in tables[name].columns]
        after[name] = marked.filter(~removed).select(*columns, _any(list(cleared.values())).alias(CLEARED))
    return after
