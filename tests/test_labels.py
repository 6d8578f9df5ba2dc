"""Edge cases of labels, alert texts, searches and ledgers on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from larder.functions.labels import float_text, size_label
from larder.operators import files, forecasts, inventory, sales


def test_size_labels(spark):
    sizes = [None, 0, 1, 1023, 1024, 1536, 2621440, 1073741824, 3 * 1024 ** 4, 2304]
    df = spark.createDataFrame([(s,) for s in sizes], "b long")
    got = [r.l for r in df.select(size_label(F.col("b")).alias("l")).collect()]
    assert got == [None, "0 Bytes", "1.0 Bytes", "1023.0 Bytes", "1.0 KB", "1.5 KB", "2.5 MB", "1.0 GB", "3072.0 GB", "2.2 KB"]


def test_float_text_matches_python_repr(spark):
    values = [0.0, -0.0, 12.0, 7.5, -3.25, 0.1, 0.0005, 0.00012345, 1e-05, -2.5e-07, 1e7, 1.2345678e7,
              123456789012345.6, 9.99e15, 1e16, 1.5e16, 1.2345e20, 1e-300, 1.7976931348623157e308]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(float_text(F.col("x")).alias("t")).collect()]
    assert got == [repr(v) for v in values]


INV = ("id long, user_id long, product_name string, category string, unit string, unit_price double, supplier string, "
       "current_stock double, reorder_point double, reorder_quantity double, minimum_stock double, maximum_stock double, "
       "expiry_date date, storage_location string, notes string, last_updated timestamp, created_at timestamp")


def _item(i, stock, reorder=50.0, minimum=20.0, unit="kg", price=2.0, name=None):
    return (i, 1, name or f"item{i}", "c", unit, price, "s", stock, reorder, 100.0, minimum, 500.0, None, None, None, None, None)


def test_inventory_alert_texts_and_ranks(spark):
    rows = [_item(1, 20.0), _item(2, 5.0, unit=None), _item(3, 50.0), _item(4, 49.5), _item(5, None), _item(6, 80.0)]
    out = inventory.inventory_alerts(spark.createDataFrame(rows, INV)).orderBy("rank").collect()
    assert [(r.id, r.rank, r.alert_type) for r in out] == [
        (2, 1, "critical_inventory"), (1, 2, "critical_inventory"), (4, 3, "low_inventory"), (3, 4, "low_inventory")]
    assert out[0].message == "Only 5.0 None left! Minimum is 20.0 None. Order IMMEDIATELY!"
    assert out[2].message == "49.5 kg remaining. Reorder at 50.0 kg."
    status = {r.id: r.status for r in inventory.with_status(spark.createDataFrame(rows, INV)).collect()}
    assert status == {1: "critical", 2: "critical", 3: "low", 4: "low", 5: "normal", 6: "normal"}


def test_validation_reasons_in_rule_order(spark):
    rows = [_item(1, -1.0, name="  "), _item(2, -1.0, price=-1.0), _item(3, 5.0, price=-1.0),
            _item(4, 5.0, reorder=-1.0), _item(5, None, minimum=-2.0), _item(6, None, price=None, name="　ok　")]
    got = {r.id: r.reason for r in inventory.validate_inventory(spark.createDataFrame(rows, INV)).collect()}
    assert got == {1: "Product name is required", 2: "Stock cannot be negative", 3: "Price cannot be negative",
                   4: "Reorder point cannot be negative", 5: "Minimum stock cannot be negative", 6: None}


FILES = "id long, user_id long, original_filename string, description string, folder string, status string, file_size long, uploaded_at timestamp"


def test_search_and_classify(spark):
    t = dt.datetime(2024, 5, 1)
    rows = [(1, 1, "0123456789abcdef0123456789ABCDEF_Sales_Q1.csv", None, "sales", "processed", 10, t),
            (2, 1, "wastage.csv", "Daily Report", "reports", "Processed", 0, t),
            (3, 1, "Ünïcode_SALE.xlsx", "x", "uploads", "pending", None, t),
            (4, 1, "a_b.csv", "100%_done", "uploads", "failed", 2048, t)]
    df = spark.createDataFrame(rows, FILES)
    classes = {r.id: r.folder_class for r in files.classify_files(df).collect()}
    assert classes == {1: "sales", 2: "customers", 3: "sales", 4: "uploads"}
    hits = {r.id for r in files.search_files(df, term="SALE").collect()}
    assert hits == {1, 3}
    assert {r.id for r in files.search_files(df, term="a_b").collect()} == {4}
    assert {r.id for r in files.search_files(df, term="100%").collect()} == {4}
    row = {r.id: r for r in files.search_files(df).collect()}
    assert row[1].display_name == "Sales_Q1.csv" and row[2].status_text == "Processed" and row[2].size_label == "0 Bytes"
    assert row[3].status_text == "Pending" and row[3].size_label is None and row[4].size_label == "2.0 KB"


def test_recent_model_age_labels(spark):
    now = dt.datetime(2024, 6, 10, 12, 0, 0)
    ages = [dt.timedelta(minutes=59, seconds=59), dt.timedelta(hours=23, minutes=59), dt.timedelta(days=1, hours=23),
            dt.timedelta(days=6, hours=23), dt.timedelta(days=7)]
    names = ["linear", "arima", "xgboost", "gru", "lstm"]
    rows = [(i, 1, n, now - a) for i, (n, a) in enumerate(zip(names, ages))] + [(9, 1, "prophet", now)]
    df = spark.createDataFrame(rows, "id long, user_id long, model_name string, created_at timestamp")
    got = {r.model_name: r.label for r in forecasts.recent_models(df, now).collect()}
    assert got == {"linear": "59 minutes ago", "arima": "23 hours ago", "xgboost": "yesterday"}


def test_age_shares_round_half_to_even(spark):
    users = spark.createDataFrame([(1,), (2,)], "id long")
    groups = ["18-25"] * 1 + ["26-35"] * 7 + [" 26-35", "65 +", None]
    rows = [(i, 1, g) for i, g in enumerate(groups)]
    sales_df = spark.createDataFrame(rows, "id long, user_id long, customer_age_group string")
    got = {(r.user_id, r.age_group): (r["count"], r.percent) for r in sales.age_distribution(users, sales_df).collect()}
    assert got[(1, "18-25")] == (1, 12) and got[(1, "26-35")] == (7, 88)
    assert got[(2, "65+")] == (0, 0) and len(got) == 10


def _size_rule(size):
    """The size label rule written out directly: divide by 1024 while >= 1024, up to GB."""
    if size is None:
        return None
    if size == 0:
        return "0 Bytes"
    value, unit = float(size), 0
    while value >= 1024 and unit < 3:
        value /= 1024.0
        unit += 1
    return f"{value:.1f} {['Bytes', 'KB', 'MB', 'GB'][unit]}"


def test_size_label_matches_rule_on_many_sizes(spark):
    import random

    rng = random.Random(11)
    sizes = [rng.randrange(0, 10 ** rng.randrange(1, 14)) for _ in range(3000)]
    # Exact ties at one decimal in each unit (x.x5 of a unit) and unit boundaries.
    sizes += [int(1024 ** u * (k + 0.05)) for u in range(1, 4) for k in range(1, 60)]
    sizes += [1023, 1024, 1024 ** 2 - 1, 1024 ** 2, 1024 ** 3 - 1, 1024 ** 3, 1024 ** 4 * 5]
    df = spark.createDataFrame([(s,) for s in sizes], "b long")
    got = [r.l for r in df.select(size_label(F.col("b")).alias("l")).collect()]
    bad = [(s, g, _size_rule(s)) for s, g in zip(sizes, got) if g != _size_rule(s)]
    assert not bad, bad[:5]


def test_report_detail_integer_mode(spark):
    fc = spark.createDataFrame(
        [(1, 1, dt.date(2024, 3, 4), 10.7, dt.datetime(2024, 3, 1)), (2, 1, dt.date(2024, 3, 4), 12.9, dt.datetime(2024, 3, 2)),
         (3, 1, dt.date(2024, 3, 5), 8.2, dt.datetime(2024, 3, 1))],
        "id long, user_id long, forecast_date date, predicted_demand double, created_at timestamp")
    ac = spark.createDataFrame([(1, 1, dt.date(2024, 3, 4), 5.5), (2, 1, dt.date(2024, 3, 4), 4.9)],
                               "id long, user_id long, actual_date date, actual_demand double")
    plain = {r.date: r for r in forecasts.report_detail(fc, ac).collect()}
    assert plain[dt.date(2024, 3, 4)].predicted == 12.9 and plain[dt.date(2024, 3, 4)].day == "Mon"
    assert abs(plain[dt.date(2024, 3, 4)].actual - 10.4) < 1e-9 and plain[dt.date(2024, 3, 5)].actual == 0.0
    whole = {r.date: r for r in forecasts.report_detail(fc, ac, integer_mode=True).collect()}
    assert (whole[dt.date(2024, 3, 4)].actual, whole[dt.date(2024, 3, 4)].predicted) == (10.0, 12.0)
    assert whole[dt.date(2024, 3, 4)].difference == 2.0 and whole[dt.date(2024, 3, 5)].difference == 0.0
    summary = forecasts.report_summary(forecasts.report_detail(fc, ac)).first()
    assert summary.peak_date == dt.date(2024, 3, 4) and summary.peak_value == 12.9


def test_paging_and_processable_lists(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(i, 1, f"f{i}.csv", None, "uploads", "pending" if i % 2 else "processed", 10, t0 + dt.timedelta(hours=i))
            for i in range(1, 106)]
    rows += [(500, 2, "g.csv", None, "sales", "failed", 5, t0)]
    df = spark.createDataFrame(rows, FILES)
    page2 = files.page_files(df, page=2, size=10).orderBy("position").collect()
    assert [r.id for r in page2] == list(range(95, 85, -1))
    assert {(r.total_rows, r.total_pages) for r in page2} == {(105, 11)}
    assert files.page_files(df, page=12, size=10).count() == 0
    assert {r.user_id for r in files.page_files(df, page=1, size=10).collect()} == {1, 2}
    requested = spark.createDataFrame([(3,), (104,), (999,)], "id long")
    listed = {r.id: r for r in files.processable_files(df, requested).collect()}
    assert len(listed) == 100 + 1 + 1
    assert listed[3].requested and listed[3].can_process and listed[3].status == "pending"
    assert listed[104].requested and not listed[104].can_process
    assert not listed[105].requested and listed[105].can_process
    assert 999 not in listed and listed[500].can_process is False


FC = "id long, user_id long, model_name string, forecast_date date, predicted_demand double, created_at timestamp"


def test_outlook_window_and_suggestions(spark):
    as_of = dt.date(2024, 6, 1)
    c = dt.datetime(2024, 5, 30)
    rows = [
        (1, 1, "linear", as_of, 100.0, c), (2, 1, "linear", as_of + dt.timedelta(days=7), 101.0, c),
        (3, 1, "linear", as_of + dt.timedelta(days=8), 999.0, c),
        (4, 2, "arima", as_of, 0.0, c),
        (5, 3, "arima", dt.date(2024, 1, 1), 5.0, c), (6, 3, "arima", dt.date(2024, 1, 2), 6.0, c),
        (7, 3, "arima", dt.date(2024, 1, 2), 7.0, c + dt.timedelta(days=1)),
    ]
    fc = spark.createDataFrame(rows, FC)
    users = spark.createDataFrame([(1,), (2,), (3,), (4,)], "id long")
    out = {r.user_id: r for r in forecasts.demand_outlook(users, fc, as_of, 7).collect()}
    assert (out[1].mean_demand, out[1].daily, out[1].weekly) == (100.5, 100, 704)
    assert out[2].mean_demand == 100.0 and out[3].mean_demand == 100.0 and out[4].daily == 100
    window = forecasts.forecast_window(fc, as_of, 7).orderBy("user_id", "forecast_date").collect()
    by_user = {}
    for r in window:
        by_user.setdefault(r.user_id, []).append((r.forecast_date, r.predicted, r.in_window))
    assert by_user[1] == [(as_of, 100.0, True), (as_of + dt.timedelta(days=7), 101.0, True)]
    assert by_user[3] == [(dt.date(2024, 1, 1), 5.0, False), (dt.date(2024, 1, 2), 7.0, False)]
    inv = spark.createDataFrame([_item(1, 200.0), _item(2, None), _item(3, 900.0)], INV)
    sugg = {r.id: r for r in inventory.reorder_suggestions(inv, forecasts.demand_outlook(users, fc, as_of, 7)).collect()}
    assert (sugg[1].suggested_order, sugg[2].suggested_order, sugg[3].suggested_order) == (503.5, None, 0.0)
