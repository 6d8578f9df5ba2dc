"""Sales, menu and alert analytics for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.calendar import utc_date, weekday_sunday0
from larder.functions.text import strip_whitespace

AGE_GROUPS = ("18-25", "26-35", "36-50", "51-65", "65+")
MONEY = "decimal(38,10)"


def sales_calendar(sales: DataFrame) -> DataFrame:
    d = F.col("transaction_date")
    dow = weekday_sunday0(d)
    return sales.select("id", "transaction_date", dow.cast("int").alias("day_of_week"), dow.isin(0, 6).alias("is_weekend"))


def daily_sales_summary(sales: DataFrame) -> DataFrame:
    """Per tenant and day: transactions, items sold, revenue (summed as decimal) and mean value."""
    agg = sales.groupBy("user_id", "transaction_date").agg(*daily_sales_parts())
    return finish_daily_sales(agg)


def daily_sales_parts():
    """Mergeable partial sums of the daily summary (also used by the streaming job)."""
    return [
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("quantity").alias("items_sold"),
        F.sum(F.col("total_amount").cast(MONEY)).alias("revenue"),
        F.count("total_amount").alias("amount_count"),
    ]


def finish_daily_sales(parts: DataFrame) -> DataFrame:
    return parts.select(
        "user_id", "transaction_date",
        F.col("transaction_count").cast("long"),
        F.col("items_sold").cast("long"),
        F.col("revenue").cast("double").alias("total_revenue"),
        F.try_divide(F.col("revenue").cast("double"), F.col("amount_count").cast("double")).alias("avg_transaction_value"),
    )


def approx_daily_customers(sales: DataFrame) -> DataFrame:
    """Distinct transaction ids per tenant and day.

    Spark drops repeated ids before and after the shuffle and then counts, so a busy day spreads
    over many tasks and the count is exact.
    """
    return sales.groupBy("user_id", "transaction_date").agg(F.countDistinct("id").cast("double").alias("customers"))


def age_distribution(users: DataFrame, sales: DataFrame) -> DataFrame:
    """Sales per exact age band for every tenant (zeros kept) and whole-number shares."""
    counted = sales.filter(F.col("customer_age_group").isin(*AGE_GROUPS)).groupBy(
        "user_id", F.col("customer_age_group").alias("age_group")
    ).agg(F.count(F.lit(1)).alias("_n"))
    grid = users.select(F.col("id").alias("user_id"), F.explode(F.array(*[F.lit(g) for g in AGE_GROUPS])).alias("age_group"))
    rows = grid.join(counted, ["user_id", "age_group"], "left").withColumn("count", F.coalesce("_n", F.lit(0)).cast("long"))
    total = F.sum("count").over(Window.partitionBy("user_id"))
    pct = F.when(total == 0, F.lit(0)).otherwise(F.bround(F.lit(100.0) * F.col("count") / total, 0))
    return rows.select("user_id", "age_group", "count", pct.cast("long").alias("percent"))


def dashboard_kpis(users: DataFrame, sales: DataFrame, files: DataFrame, menu: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """Per tenant: today's distinct transactions, sales files, active dishes, waste events, stored bytes."""
    today = sales.filter(F.col("transaction_date") == F.lit(as_of).cast("date")).groupBy("user_id").agg(
        F.countDistinct("id").alias("customers_today")
    )
    file_agg = files.groupBy("user_id").agg(
        F.count_if(F.col("folder") == "sales").alias("sales_files"),
        F.sum("file_size").alias("stored_bytes"),
    )
    dishes = menu.filter(F.col("is_active")).groupBy("user_id").agg(F.count(F.lit(1)).alias("active_menu_items"))
    waste = changes.filter(F.col("reason") == "waste").groupBy("user_id").agg(F.countDistinct("change_id").alias("waste_events"))
    out = users.select(F.col("id").alias("user_id"))
    for part in (today, file_agg, dishes, waste):
        out = out.join(part, "user_id", "left")
    cols = ["customers_today", "sales_files", "active_menu_items", "waste_events", "stored_bytes"]
    return out.select("user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def top_menu_items(menu: DataFrame, k: int = 4) -> DataFrame:
    """Each tenant's ``k`` most popular active dishes (popularity descending, NULL last, then id)."""
    w = Window.partitionBy("user_id").orderBy(F.col("popularity_score").desc_nulls_last(), F.col("id").asc())
    ranked = menu.filter(F.col("is_active")).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("user_id", F.col("rank").cast("int"), "id", "item_name", "price", "avg_daily_sales")


def priority_rank(priority):
    return F.when(priority == "critical", 1).when(priority == "high", 2).when(priority == "medium", 3).otherwise(4)


def open_alerts(alerts: DataFrame, k: int = 5) -> DataFrame:
    """Each tenant's ``k`` most urgent unresolved alerts with their status text."""
    p = F.col("priority")
    w = Window.partitionBy("user_id").orderBy(priority_rank(p), F.col("created_at").desc(), F.col("id").desc())
    ranked = alerts.filter(F.col("resolved") == F.lit(False)).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    status_text = F.when(p == "high", F.lit("Action Required")).when(p == "medium", F.lit("Noted")).otherwise(F.lit("Planned"))
    return ranked.select(
        "user_id", F.col("rank").cast("int"), "id", "alert_type", "title", "priority",
        status_text.alias("status_text"), utc_date(F.col("created_at")).alias("created_date"),
    )


def observed_demand(sales: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Quantity sold per tenant and day, overall and per dish, with the active forecast it answers.

    Of several forecasts the latest counts.  Groups whose quantities are all unknown have no row.
    """
    sold = sales.groupBy("user_id", F.col("transaction_date").alias("actual_date"), F.col("menu_item_id").alias("target_item_id"))
    sold = sold.agg(F.sum("quantity").alias("actual_demand"))
    overall = sold.groupBy("user_id", "actual_date").agg(F.sum("actual_demand").alias("actual_demand"))
    overall = overall.withColumns({"target_type": F.lit("overall"), "target_item_id": F.lit(None).cast("long")})
    dishes = sold.filter(F.col("target_item_id").isNotNull()).withColumn("target_type", F.lit("item"))
    observed = overall.unionByName(dishes).filter(F.col("actual_demand").isNotNull()).alias("o")
    answered = forecasts.filter(F.col("status") == "active").groupBy("user_id", "forecast_date", "target_type", "target_item_id")
    answered = answered.agg(F.max_by("id", F.struct("created_at", "id")).alias("forecast_id")).alias("f")
    same = (
        "o.user_id = f.user_id AND o.actual_date = f.forecast_date AND o.target_type = f.target_type "
        "AND o.target_item_id <=> f.target_item_id"
    )
    return observed.join(answered, F.expr(same), "left").select(
        "o.user_id", "actual_date", "o.target_type", "o.target_item_id", F.col("actual_demand").cast("double"), "forecast_id"
    )


def menu_performance(menu: DataFrame, sales: DataFrame) -> DataFrame:
    """Menu rows with units sold, revenue, profit and margin from the tenant's sales of the dish.

    ``avg_daily_sales`` (per day on which the tenant sold anything) and ``popularity_score`` (against
    the tenant's best-selling dish) replace the stored figures.
    """
    sold = sales.groupBy("user_id", F.col("menu_item_id").alias("id")).agg(
        F.sum("quantity").alias("_units"), F.sum(F.col("total_amount").cast(MONEY)).alias("_revenue")
    )
    days = sales.groupBy("user_id").agg(F.countDistinct("transaction_date").alias("_days"))
    dishes = menu.join(sold, ["user_id", "id"], "left").withColumns(
        {"units_sold": F.coalesce("_units", F.lit(0)).cast("long"), "_revenue": F.coalesce("_revenue", F.lit(0).cast(MONEY))}
    )
    best = dishes.groupBy("user_id").agg(F.max("units_sold").alias("_best"))
    cost = F.col("units_sold").cast("decimal(15,0)") * F.col("cost_to_make").cast("decimal(20,8)")
    share = F.try_divide(F.col("units_sold"), F.when(F.col("_best") > 0, F.col("_best")))
    profit = (F.col("_revenue") - cost).cast("double")
    figures = dishes.join(best, "user_id", "left").join(days, "user_id", "left").withColumns({
        "revenue": F.col("_revenue").cast("double"),
        "gross_profit": profit,
        "profit_margin": F.try_divide(profit, F.col("_revenue").cast("double")),
        "avg_daily_sales": F.coalesce(F.try_divide(F.col("units_sold"), F.col("_days")), F.lit(0.0)),
        "popularity_score": F.coalesce(share, F.lit(0.0)),
    })
    return figures.select(*menu.columns, "units_sold", "revenue", "gross_profit", "profit_margin")


def weather_impact(sales: DataFrame) -> DataFrame:
    """How far a tenant's customers per day differ from its usual number in each kind of weather.

    A day has the weather that most of its sales record, the first by name among equals; days without
    any are left out.
    """
    name = F.lower(strip_whitespace(F.col("weather_condition")))
    noted = sales.groupBy("user_id", "transaction_date", F.when(name != "", name).alias("weather")).agg(F.count("*").alias("_n"))
    most_first = F.when(F.col("weather").isNotNull(), F.struct(-F.col("_n"), F.col("weather")))
    days = noted.groupBy("user_id", "transaction_date").agg(
        F.sum("_n").alias("customers"), F.min_by("weather", most_first).alias("weather")
    ).filter(F.col("weather").isNotNull())
    kinds = days.groupBy("user_id", "weather").agg(F.count("*").alias("days"), F.sum("customers").alias("_customers"))
    tenant = Window.partitionBy("user_id")
    usual = F.sum("_customers").over(tenant) / F.sum("days").over(tenant)
    average = F.col("_customers") / F.col("days")
    return kinds.select(
        "user_id", "weather", "days", average.alias("avg_customers"), ((average / usual - 1) * 100).alias("impact_percent")
    )
