"""Streaming jobs on change and sales rows built here, with a stop and restart from checkpoint."""

import datetime as dt
import os

from larder.operators import inventory, sales
from larder.streaming.daily_sales import current_summary, start_daily_sales_stream, write_base
from larder.streaming.low_stock import crossing_alerts_stream, start_low_stock_stream

CHANGE_SCHEMA = ("change_id long, product_id long, user_id long, seq long, op string, reason string, "
                 "current_stock double, reorder_point double, minimum_stock double, product_name string, changed_at timestamp")
T0 = dt.datetime(2024, 1, 1)


def _change(cid, pid, seq, op, stock, reorder=50.0):
    return (cid, pid, 7, seq, op, "usage", stock, reorder, 20.0, f"p{pid}", T0 + dt.timedelta(minutes=cid))


def _land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def test_low_stock_stream_with_restart_late_and_repeated_changes(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    first = [
        _change(1, 1, 1, "insert", 80.0), _change(2, 1, 2, "update", 60.0),
        _change(3, 2, 1, "insert", 90.0),
    ]
    second = [
        _change(4, 1, 4, "update", 40.0),      # crosses: 60 > 50, then 40 <= 50
        _change(5, 1, 3, "update", 70.0),      # late: seq 3 after seq 4, ignored
        _change(4, 1, 4, "update", 40.0),      # re-delivered copy, ignored
        _change(6, 1, 5, "update", 30.0),      # stays low, no new alert
        _change(7, 2, 2, "update", 50.0),      # crosses at equality
        _change(8, 2, 3, "delete", None, None),
        _change(9, 2, 4, "update", 10.0),      # after a delete: no previous stock, no alert
    ]
    _land(spark, first, CHANGE_SCHEMA, landing)
    start_low_stock_stream(spark, landing, spark.createDataFrame([], CHANGE_SCHEMA).schema, out, ckpt).awaitTermination()
    _land(spark, second, CHANGE_SCHEMA, landing)
    start_low_stock_stream(spark, landing, spark.createDataFrame([], CHANGE_SCHEMA).schema, out, ckpt).awaitTermination()
    alerts = {(r.product_id, r.seq): r for r in spark.read.parquet(out).collect()}
    assert set(alerts) == {(1, 4), (2, 2)}
    assert alerts[(1, 4)].message == "Current stock (40.0) is below reorder point (50.0)"
    assert alerts[(1, 4)].details == '{"item":"p1","current":40.0,"reorder":50.0}'


def test_stream_equals_batch_rule_without_late_rows(spark, tmp_path):
    rows = [_change(i, 1 + i % 3, i // 3 + 1, "update" if i > 2 else "insert", float(100 - 7 * (i % 11))) for i in range(30)]
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    _land(spark, rows[:15], CHANGE_SCHEMA, landing)
    schema = spark.createDataFrame([], CHANGE_SCHEMA).schema
    start_low_stock_stream(spark, landing, schema, out, ckpt).awaitTermination()
    _land(spark, rows[15:], CHANGE_SCHEMA, landing)
    start_low_stock_stream(spark, landing, schema, out, ckpt).awaitTermination()
    streamed = sorted((r.product_id, r.seq) for r in spark.read.parquet(out).collect())
    batch = sorted((r.product_id, r.seq) for r in inventory.low_stock_crossings(spark.createDataFrame(rows, CHANGE_SCHEMA)).collect())
    assert streamed == batch and streamed


def test_one_product_with_very_many_changes(spark, tmp_path):
    stock = "cast(100 - pmod(id * 7, 90) as double) as current_stock"
    changes = spark.range(100_000).selectExpr(
        "id as change_id", "1L as product_id", "7L as user_id", "id + 1 as seq", "if(id = 0, 'insert', 'update') as op",
        "'count' as reason", stock, "50.0D as reorder_point", "20.0D as minimum_stock", "'Rice' as product_name", "timestamp_seconds(id) as changed_at")
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    changes.repartition(4).write.parquet(landing)
    start_low_stock_stream(spark, landing, changes.schema, out, ckpt, files_per_batch=10).awaitTermination()
    streamed, batch = (df.select("seq", "message") for df in (spark.read.parquet(out), inventory.low_stock_crossings(changes)))
    assert streamed.count() == batch.count() > 5000
    assert streamed.exceptAll(batch).isEmpty()


def test_many_products_with_few_changes_are_cheap_and_keep_their_values(spark, tmp_path):
    large = (1 << 53) + 1
    rows = [
        _change(1, large, 1, "insert", float("inf"), 0.1), _change(2, large, large, "update", 0.1, 0.1),
        _change(3, 2, 1, "insert", 80.0), (*_change(4, 2, 2, "update", 1e-05)[:-2], 'a "b", \u00e9\n', T0),
        _change(5, 3, 1, "insert", 80.0), _change(6, 3, 2, "update", float("nan")), _change(7, 3, 3, "update", 10.0),
    ]
    rows[3] = (*rows[3][:2], None, *rows[3][3:])
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    _land(spark, rows, CHANGE_SCHEMA, landing)
    schema = spark.createDataFrame([], CHANGE_SCHEMA).schema
    start_low_stock_stream(spark, landing, schema, out, ckpt).awaitTermination()
    got = {r.product_id: (r.user_id, r.change_id, r.seq, r.details) for r in spark.read.parquet(out).collect()}
    assert got == {
        large: (7, 2, large, '{"item":"p%d","current":0.1,"reorder":0.1}' % large),
        2: (None, 4, 2, '{"item":"a \\"b\\", \u00e9\\n","current":1.0E-5,"reorder":50.0}'),
    }
    # Python converts each column of each product by itself, so a change has to travel in one.
    step = crossing_alerts_stream(spark.readStream.schema(schema).parquet(landing))._jdf.queryExecution().analyzed()
    while step.nodeName() != "FlatMapGroupsInPandasWithState":
        step = step.children().head()
    assert step.children().head().output().size() <= 3


SALES_SCHEMA = ("id long, user_id long, transaction_date date, menu_item_id long, quantity long, unit_price double, "
                "total_amount double, customer_age_group string, customer_gender string, weather_condition string, "
                "temperature double, created_at timestamp")


def _sale(i, day, created_day, amount, qty=1):
    d = dt.date(2024, 3, 1) + dt.timedelta(days=day)
    c = dt.datetime(2024, 3, 1) + dt.timedelta(days=created_day, minutes=i)
    return (i, 3, d, 1, qty, amount, amount, "26-35", "f", "sun", 20.0, c)


def test_daily_sales_stream_counts_late_rows_once_across_restart(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    early = [_sale(1, 0, 0, 10.0), _sale(2, 0, 0, 5.5), _sale(3, 1, 1, 2.25)]
    late = [_sale(4, 40, 40, 1.0), _sale(5, 11, 40, 7.0, qty=None), _sale(6, 0, 29, None)]
    schema = spark.createDataFrame([], SALES_SCHEMA).schema
    _land(spark, early, SALES_SCHEMA, landing)
    start_daily_sales_stream(spark, landing, schema, out, ckpt).awaitTermination()
    _land(spark, late, SALES_SCHEMA, landing)
    start_daily_sales_stream(spark, landing, schema, out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in current_summary(spark, out).collect())
    want = sorted(tuple(r) for r in sales.daily_sales_summary(spark.createDataFrame(early + late, SALES_SCHEMA)).collect())
    assert got == want
    day0 = [r for r in got if r[1] == dt.date(2024, 3, 1)][0]
    assert day0[2:] == (3, 3, 15.5, 7.75)


def test_reading_starts_from_the_latest_base(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    schema = spark.createDataFrame([], SALES_SCHEMA).schema
    rows = [_sale(i, i % 4, 4 + i, float(i)) for i in range(9)]
    for row in rows:
        _land(spark, [row], SALES_SCHEMA, landing)
        start_daily_sales_stream(spark, landing, schema, out, ckpt, batches_per_folder=3).awaitTermination()
    want = sorted(tuple(r) for r in sales.daily_sales_summary(spark.createDataFrame(rows, SALES_SCHEMA)).collect())
    assert sorted(tuple(r) for r in current_summary(spark, out).collect()) == want
    last = max(int(name.split("-")[1]) for name in os.listdir(out) if name.startswith("updates"))
    read = {file.split(f"{out}/")[1].split("/")[0] for file in current_summary(spark, out).inputFiles()}
    assert last >= 3 and {name for name in read if not name.startswith("base-")} <= {f"updates-{last}"}
    assert len([name for name in read if name.startswith("base-")]) == 1
    # A batch that runs again after a stop writes its base again.
    write_base(spark, out, last)
    assert sorted(tuple(r) for r in current_summary(spark, out).collect()) == want


def test_a_future_date_does_not_shut_out_later_sales(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    schema = spark.createDataFrame([], SALES_SCHEMA).schema
    rows = [[_sale(1, 900, 0, 10.0)], [_sale(2, 1, 1, 5.0)], [_sale(3, 2, 2, 6.0), _sale(4, 900, 2, 1.0)]]
    for part in rows:
        _land(spark, part, SALES_SCHEMA, landing)
        start_daily_sales_stream(spark, landing, schema, out, ckpt).awaitTermination()
    got = {r.transaction_date: r.total_revenue for r in current_summary(spark, out).collect()}
    assert got == {dt.date(2024, 3, 2): 5.0, dt.date(2024, 3, 3): 6.0, dt.date(2024, 3, 1) + dt.timedelta(days=900): 11.0}
