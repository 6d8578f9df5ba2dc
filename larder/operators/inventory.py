"""Inventory: stock status, summaries, reorder suggestions, alerts, validation and the change feed.

Per-tenant top-k lists use ``row_number() <= k`` over a tenant window, which Spark plans with a
group limit on both sides of the shuffle, so even the busiest tenant ships only k rows per map
task.  The change feed (``stock_changes``) is scanned per product in sequence order, in chunks of
sequence numbers, so a product with a very long feed is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.calendar import utc_date
from larder.functions.labels import float_text
from larder.functions.status import CRITICAL, LOW, status_rank, stock_status
from larder.functions.text import strip_whitespace

# Defaults of a product row inserted without values.
INSERT_DEFAULTS = {"current_stock": 0.0, "reorder_point": 50.0, "minimum_stock": 20.0}
# Table defaults of columns an insert from the feed does not carry.
NEW_PRODUCT_DEFAULTS = {"reorder_quantity": 100.0, "maximum_stock": 500.0, "unit": "kg"}
REORDER_DAYS = 7  # suggested orders always cover a week, whatever the forecast horizon
SEQ_CHUNK = 65_536  # changes of one product per unit of parallel work


def with_status(inventory: DataFrame) -> DataFrame:
    return inventory.withColumn(
        "status", stock_status(F.col("current_stock"), F.col("reorder_point"), F.col("minimum_stock"))
    )


def inventory_status(inventory: DataFrame, k: int = 50) -> DataFrame:
    """Each tenant's first ``k`` products by status (critical, low, normal), then name, then id."""
    st = with_status(inventory)
    w = Window.partitionBy("user_id").orderBy(status_rank(F.col("status")), F.col("product_name"), F.col("id"))
    ranked = st.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "user_id", F.col("rank").cast("int"), "id", "product_name",
        "current_stock", "reorder_point", "minimum_stock", "status",
    )


def low_stock_items(inventory: DataFrame) -> DataFrame:
    """Products at or below their reorder point, with the shortage."""
    low = inventory.filter(F.col("current_stock") <= F.col("reorder_point"))
    return low.select(
        "id", "user_id", "product_name", "category", "current_stock", "reorder_point",
        (F.col("reorder_point") - F.col("current_stock")).alias("shortage_amount"),
    )


def inventory_summary(users: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per tenant: product count, critical and low counts, and stock value over positive prices."""
    stock, price = F.col("current_stock"), F.col("unit_price")
    critical = F.coalesce(stock <= F.col("minimum_stock"), F.lit(False))
    low = F.coalesce((stock <= F.col("reorder_point")) & (stock > F.col("minimum_stock")), F.lit(False))
    valued = F.when((price > 0) & stock.isNotNull(), (stock * price).cast("decimal(30,10)"))
    agg = inventory.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.count_if(critical).alias("critical_count"),
        F.count_if(low).alias("low_count"),
        F.sum(valued).alias("_value"),
    )
    tenants = users.select(F.col("id").alias("user_id"))
    return tenants.join(agg, "user_id", "left").select(
        "user_id",
        F.coalesce("product_count", F.lit(0)).cast("long").alias("product_count"),
        F.coalesce("critical_count", F.lit(0)).cast("long").alias("critical_count"),
        F.coalesce("low_count", F.lit(0)).cast("long").alias("low_count"),
        F.coalesce(F.bround("_value", 2).cast("double"), F.lit(0.0)).alias("total_value"),
    )


def reorder_suggestions(inventory: DataFrame, outlook: DataFrame) -> DataFrame:
    """Order quantity per product: ``max(0, daily * 7 - stock)`` to one decimal, critical first.

    ``outlook`` holds one ``(user_id, mean_demand)`` row per tenant; a tenant without one uses 100.
    """
    st = with_status(inventory)
    joined = st.join(outlook.select("user_id", F.col("mean_demand").alias("daily_demand")), "user_id", "left")
    daily = F.coalesce(F.col("daily_demand"), F.lit(100.0))
    stock = F.col("current_stock")
    order = F.when(stock.isNotNull(), F.bround(F.greatest(F.lit(0.0), daily * F.lit(float(REORDER_DAYS)) - stock), 1))
    return joined.select("user_id", "id", "product_name", "current_stock", "status", daily.alias("daily_demand"), order.alias("suggested_order"))


def inventory_alerts(inventory: DataFrame, per_kind: int = 5) -> DataFrame:
    """Each tenant's lowest-stock critical products, then its lowest-stock low products, as alerts."""
    stock, minimum = F.col("current_stock"), F.col("minimum_stock")
    # Low needs both comparisons to hold: a product without a minimum is not known to be above it.
    kind = F.when(stock <= minimum, CRITICAL).when((stock > minimum) & (stock <= F.col("reorder_point")), LOW)
    st = inventory.withColumn("status", kind).filter(F.col("status").isNotNull())
    w = Window.partitionBy("user_id", "status").orderBy(F.col("current_stock"), F.col("id"))
    top = st.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= per_kind)
    n_critical = F.max(F.when(F.col("status") == CRITICAL, F.col("_rn"))).over(Window.partitionBy("user_id"))
    rank = F.when(F.col("status") == CRITICAL, F.col("_rn")).otherwise(F.coalesce(n_critical, F.lit(0)) + F.col("_rn"))
    unit = F.coalesce(F.col("unit"), F.lit("None"))
    stock, minimum, reorder = (float_text(F.col(c)) for c in ("current_stock", "minimum_stock", "reorder_point"))
    critical = F.col("status") == CRITICAL
    return top.select(
        "user_id", "id", rank.cast("int").alias("rank"),
        F.when(critical, F.lit("critical_inventory")).otherwise(F.lit("low_inventory")).alias("alert_type"),
        F.when(critical, F.lit("critical")).otherwise(F.lit("high")).alias("priority"),
        F.when(critical, F.concat(F.lit("CRITICAL: "), F.col("product_name")))
        .otherwise(F.concat(F.lit("Low Stock: "), F.col("product_name"))).alias("title"),
        F.when(critical, F.concat(F.lit("Only "), stock, F.lit(" "), unit, F.lit(" left! Minimum is "), minimum,
                                  F.lit(" "), unit, F.lit(". Order IMMEDIATELY!")))
        .otherwise(F.concat(stock, F.lit(" "), unit, F.lit(" remaining. Reorder at "), reorder, F.lit(" "), unit, F.lit(".")))
        .alias("message"),
    )


def _first_failure(rules: list[tuple[Column, str]]) -> Column:
    expr = None
    for bad, message in rules:
        expr = F.when(bad, F.lit(message)) if expr is None else expr.when(bad, F.lit(message))
    return expr


def validate_inventory(inventory: DataFrame) -> DataFrame:
    """Inventory rows with ``valid`` and the first failing rule as ``reason`` (NULL numbers pass)."""
    name_empty = F.coalesce(strip_whitespace(F.col("product_name")), F.lit("")) == ""
    reason = _first_failure([
        (name_empty, "Product name is required"),
        (F.coalesce(F.col("current_stock") < 0, F.lit(False)), "Stock cannot be negative"),
        (F.coalesce(F.col("unit_price") < 0, F.lit(False)), "Price cannot be negative"),
        (F.coalesce(F.col("reorder_point") < 0, F.lit(False)), "Reorder point cannot be negative"),
        (F.coalesce(F.col("minimum_stock") < 0, F.lit(False)), "Minimum stock cannot be negative"),
    ])
    return inventory.withColumns({"reason": reason, "valid": reason.isNull()})


def new_products(listed: DataFrame, last_id: int, now) -> DataFrame:
    """Listed products with ids above ``last_id`` and defaults for what they lack."""
    defaults = INSERT_DEFAULTS | NEW_PRODUCT_DEFAULTS | {"storage_location": "shelf"}
    given = {c: F.coalesce(F.col(c), F.lit(v)) if c in listed.columns else F.lit(v) for c, v in defaults.items()}
    return listed.withColumns(given | {
        "id": F.lit(last_id + 1) + F.monotonically_increasing_id(),
        "product_name": strip_whitespace(F.col("product_name")),
        "created_at": F.lit(now).cast("timestamp"),
        "last_updated": F.lit(now).cast("timestamp"),
    })


def distinct_changes(changes: DataFrame) -> DataFrame:
    """The change feed with re-delivered copies removed (copies share their change id)."""
    return changes.dropDuplicates(["change_id"])


def chunked(feed: DataFrame, chunk: int = SEQ_CHUNK) -> DataFrame:
    """Tag each change with its sequence chunk, the unit of parallel work within one product."""
    return feed.withColumn("_chunk", F.floor(F.col("seq") / F.lit(chunk)))


def previous_in_product(feed: DataFrame, value, name: str, ignore_nulls: bool = False) -> DataFrame:
    """Add ``name``: ``value`` of the change before each one in its product (by seq, change id).

    A segmented scan: each (product, chunk) is windowed on its own, and the first change of a
    chunk takes the last value of the nearest earlier chunk from a per-chunk summary.  A product
    holding a large share of the feed is thereby spread over many tasks.  With ``ignore_nulls``
    the nearest earlier non-NULL value is taken instead.
    """
    order = F.struct("seq", "change_id")
    within = Window.partitionBy("product_id", "_chunk").orderBy("seq", "change_id")
    if ignore_nulls:
        inside = F.last(value, ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, -1))
        tail = F.max_by(F.when(value.isNotNull(), value), F.when(value.isNotNull(), order))
    else:
        inside = F.lag(value).over(within)
        tail = F.max_by(value, order)
    tails = feed.groupBy("product_id", "_chunk").agg(tail.alias("_tail"))
    across = Window.partitionBy("product_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select("product_id", "_chunk", F.last("_tail", ignorenulls=ignore_nulls).over(across).alias("_carry"))
    first_in_chunk = F.row_number().over(within) == 1
    staged = feed.withColumn("_inside", inside).withColumn("_first", first_in_chunk)
    joined = staged.join(carry, ["product_id", "_chunk"], "left")
    if ignore_nulls:
        result = F.coalesce(F.col("_inside"), F.col("_carry"))
    else:
        result = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_inside"))
    return joined.withColumn(name, result).drop("_inside", "_first", "_carry")


def low_stock_crossings(changes: DataFrame, chunk: int = SEQ_CHUNK) -> DataFrame:
    """Updates that move stock from above the previous reorder point to at or below the new one."""
    return crossing_alert_columns(crossing_changes(changes, chunk))


def crossing_changes(changes: DataFrame, chunk: int = SEQ_CHUNK) -> DataFrame:
    """The rows of the change feed that fire a low-stock alert."""
    feed = chunked(distinct_changes(changes), chunk)
    above = F.col("current_stock") > F.col("reorder_point")
    return previous_in_product(feed, above, "_prev_above").filter(
        (F.col("op") == "update")
        & F.coalesce(F.col("_prev_above"), F.lit(False))
        & F.coalesce(F.col("current_stock") <= F.col("reorder_point"), F.lit(False))
    )


def crossing_alert_columns(fired: DataFrame, *kept: str) -> DataFrame:
    """The alert of each firing change, with the columns of the change named in ``kept``."""
    current, reorder = float_text(F.col("current_stock")), float_text(F.col("reorder_point"))
    details = F.to_json(F.struct(
        F.col("product_name").alias("item"),
        F.col("current_stock").alias("current"),
        F.col("reorder_point").alias("reorder"),
    ))
    return fired.select(
        "product_id", "user_id", "change_id", "seq",
        F.lit("low_inventory").alias("alert_type"),
        F.lit("high").alias("priority"),
        F.concat(F.lit("Low Inventory Alert: "), F.col("product_name")).alias("title"),
        F.concat(F.lit("Current stock ("), current, F.lit(") is below reorder point ("), reorder, F.lit(")")).alias("message"),
        details.alias("details"), *kept,
    )


# Change ids of a product's inserts and deletes that take effect, replayed in order from the
# snapshot's owner: an insert where the product is absent, a delete by its owner.
_EFFECTIVE_SWITCHES = """
    aggregate(
        _switches,
        named_struct('owner', _snap_user, 'ids', cast(array() as array<bigint>)),
        (state, s) -> CASE
            WHEN s.op = 'insert' AND state.owner IS NULL
                THEN named_struct('owner', s.user_id, 'ids', concat(state.ids, array(s.change_id)))
            WHEN s.op = 'delete' AND state.owner = s.user_id
                THEN named_struct('owner', cast(null as bigint), 'ids', concat(state.ids, array(s.change_id)))
            ELSE state END,
        state -> state.ids)
"""


def merge_inventory(inventory: DataFrame, changes: DataFrame, chunk: int = SEQ_CHUNK) -> DataFrame:
    """Apply the change feed to the snapshot: inserts, updates and deletes in sequence order.

    A product that is present belongs to one tenant: the snapshot's, or that of the insert that
    added it.  Updates and deletes of other tenants match nothing, and a deleted product may be
    inserted again by anyone.  Inserts and deletes are few per product and are replayed to find
    those that take effect; the latest of these before a change decides who owns the product then.
    So the updates need no per-product loop.  Columns outside the feed are carried over unchanged;
    products that are new, or new to their tenant, get the table defaults for reorder quantity,
    maximum stock and unit, their first insert time as ``created_at`` and NULL elsewhere.
    """
    feed = distinct_changes(changes)
    snap = inventory.select(F.col("id").alias("product_id"), F.col("user_id").alias("_snap_user"))
    is_insert, is_update = F.col("op") == "insert", F.col("op") == "update"
    switches = feed.filter(F.col("op").isin("insert", "delete")).groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "change_id", "op", "user_id"))).alias("_switches")
    )
    replayed = switches.join(snap, "product_id", "left").select(F.explode(F.expr(_EFFECTIVE_SWITCHES)).alias("change_id"))
    owned = feed.join(replayed.withColumn("_takes_effect", F.lit(True)), "change_id", "left").join(snap, "product_id", "left")
    # The tenant that owns the product after an effective insert or delete, as a one-field struct.
    switch = F.when(F.col("_takes_effect"), F.struct(F.when(is_insert, F.col("user_id")).alias("owner")))
    ev = previous_in_product(chunked(owned, chunk), switch, "_switch_before", ignore_nulls=True)
    owner_before = F.when(F.col("_switch_before").isNull(), F.col("_snap_user")).otherwise(F.col("_switch_before.owner"))
    applied = (is_insert & F.col("_takes_effect")) | (is_update & (owner_before == F.col("user_id")))
    d = INSERT_DEFAULTS
    values = F.struct(
        F.col("product_name").alias("product_name"),
        F.when(is_insert, F.coalesce("current_stock", F.lit(d["current_stock"]))).otherwise(F.col("current_stock")).alias("current_stock"),
        F.when(is_insert, F.coalesce("reorder_point", F.lit(d["reorder_point"]))).otherwise(F.col("reorder_point")).alias("reorder_point"),
        F.when(is_insert, F.coalesce("minimum_stock", F.lit(d["minimum_stock"]))).otherwise(F.col("minimum_stock")).alias("minimum_stock"),
        F.col("changed_at").alias("last_updated"),
    )
    order = F.struct("seq", "change_id")
    per_product = ev.groupBy("product_id").agg(
        F.max_by(F.when(applied, values), F.when(applied, order)).alias("_v"),
        F.max_by(switch, F.when(switch.isNotNull(), order)).alias("_last_switch"),
        F.first("_snap_user").alias("_snap_user"),
        F.min(F.when(is_insert & applied, F.col("changed_at"))).alias("_created_at"),
    )
    per_product = per_product.withColumn(
        "_owner", F.when(F.col("_last_switch").isNull(), F.col("_snap_user")).otherwise(F.col("_last_switch.owner"))
    ).drop("_snap_user").withColumn("_changed", F.lit(True))
    base = inventory.withColumnRenamed("id", "product_id").withColumn("_snap_row", F.lit(True))
    merged = base.join(per_product, "product_id", "full_outer")
    out = merged.filter(F.col("_changed").isNull() | F.col("_owner").isNotNull())
    new_vals = F.col("_v")
    created = F.col("_snap_row").isNull() | (F.col("_owner") != F.col("user_id"))
    created = F.coalesce(created, F.lit(False))
    cols = []
    for c in inventory.columns:
        if c == "id":
            cols.append(F.col("product_id").alias("id"))
        elif c == "user_id":
            cols.append(F.coalesce(F.col("_owner"), F.col("user_id")).alias("user_id"))
        elif c in ("product_name", "current_stock", "reorder_point", "minimum_stock", "last_updated"):
            cols.append(F.when(new_vals.isNotNull(), new_vals[c]).otherwise(F.col(c)).alias(c))
        elif c in NEW_PRODUCT_DEFAULTS:
            default = F.lit(NEW_PRODUCT_DEFAULTS[c]).cast(dict(inventory.dtypes)[c])
            cols.append(F.when(created, default).otherwise(F.col(c)).alias(c))
        elif c == "created_at":
            cols.append(F.when(created, F.col("_created_at")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.when(~created, F.col(c)).alias(c))
    return out.select(*cols)


def stock_drops(changes: DataFrame, reason: str, chunk: int = SEQ_CHUNK) -> DataFrame:
    """The changes made for ``reason``, with the drop from the product's previous stock as ``quantity``.

    The quantity is NULL where either stock is unknown or the stock did not fall.
    """
    feed = previous_in_product(chunked(distinct_changes(changes), chunk), F.col("current_stock"), "_before")
    dropped = F.when(F.col("_before") > F.col("current_stock"), F.col("_before") - F.col("current_stock"))
    return feed.filter(F.col("reason") == reason).withColumn("quantity", dropped)


def waste_records(changes: DataFrame, inventory: DataFrame, chunk: int = SEQ_CHUNK) -> DataFrame:
    """One record per waste event of the change feed: date, product, quantity, unit and cost.

    The cost leaves out missing and negative prices.  Products without a unit count in kg.
    """
    prices = inventory.select(F.col("id").alias("product_id"), "unit", F.when(F.col("unit_price") >= 0, F.col("unit_price")).alias("_price"))
    events = stock_drops(changes, "waste", chunk).select("user_id", "product_id", "changed_at", "quantity")
    return events.join(prices, "product_id", "left").select(
        "user_id", utc_date(F.col("changed_at")).alias("waste_date"), "product_id", "quantity",
        F.coalesce("unit", F.lit("kg")).alias("unit"), (F.col("quantity") * F.col("_price")).alias("cost"),
    )


def waste_costs(records: DataFrame) -> DataFrame:
    """Waste per tenant and day: events, kilograms and money."""
    in_kg = F.lower(strip_whitespace(F.col("unit"))) == "kg"
    return records.groupBy("user_id", "waste_date").agg(
        F.count("*").alias("waste_events"), F.sum(F.when(in_kg, F.col("quantity"))).alias("waste_kg"), F.sum("cost").alias("cost_impact")
    )


def stock_outlook(inventory: DataFrame, changes: DataFrame, as_of, chunk: int = SEQ_CHUNK) -> DataFrame:
    """How many days each product's stock lasts at its real usage, and how much expires before it is used.

    Usage is the mean per day from the product's first change to ``as_of``; later changes do not count.
    A figure is NULL where anything that it needs is unknown.
    """
    today = F.lit(as_of).cast("date")
    past = changes.filter(utc_date(F.col("changed_at")) <= today)
    first = past.groupBy(F.col("product_id").alias("id")).agg(F.min(utc_date(F.col("changed_at"))).alias("_first"))
    used = stock_drops(past, "usage", chunk).groupBy(F.col("product_id").alias("id")).agg(F.sum("quantity").alias("_used"))
    products = inventory.join(used, "id", "left").join(first, "id", "left")
    daily = F.col("_used") / (F.date_diff(today, F.col("_first")) + 1)
    not_below_zero = lambda value: F.when(value < 0, F.lit(0).cast("double")).otherwise(value)
    stock, days = not_below_zero(F.col("current_stock")), F.date_diff(F.col("expiry_date"), today)
    figures = products.withColumns({"daily_usage": daily, "_stock": stock, "days_until_expiry": days})
    waste = F.col("_stock") - F.col("daily_usage") * not_below_zero(F.col("days_until_expiry").cast("double"))
    price = F.when(F.col("unit_price") >= 0, F.col("unit_price"))
    return figures.withColumn("expected_waste", not_below_zero(waste)).select(
        "id", "user_id", "daily_usage", F.try_divide("_stock", "daily_usage").alias("days_left"), "days_until_expiry",
        "expected_waste", (F.col("expected_waste") * price).alias("waste_cost"),
    )
