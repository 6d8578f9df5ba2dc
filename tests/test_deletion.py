"""Deletes and their effects on dependent tables, on rows made up for these tests."""

from larder.operators import deletion


def _ids(df, column="id"):
    return sorted(r[column] for r in df.collect())


def test_requests_act_only_for_the_owner_but_reach_every_tenants_rows(spark):
    tables = {
        "uploaded_files": spark.createDataFrame([(1, 5), (2, 5), (3, 6)], "id long, user_id long"),
        "demand_history": spark.createDataFrame([(1, 5, 1.0), (1, 7, 2.0), (2, 5, 3.0), (3, 6, 4.0)],
                                                "file_id long, user_id long, demand double"),
        "forecasts": spark.createDataFrame([(10, 5, 1), (11, 6, 1), (12, 5, 2), (13, 5, None)],
                                           "id long, user_id long, input_file_id long"),
        "inventory": spark.createDataFrame([(20, 5), (21, 6)], "id long, user_id long"),
        "alerts": spark.createDataFrame([(30, 5, 20), (31, 6, 21)], "id long, user_id long, related_item_id long"),
    }
    requests = spark.createDataFrame([("file", 1, 5), ("file", 1, 5), ("file", 3, 5), ("product", 20, 5), ("product", 21, 5)],
                                     "kind string, id long, user_id long")
    out = deletion.delete_with_effects(tables, {
        "uploaded_files": deletion.owned_by_requester(requests, "file", tables["uploaded_files"]),
        "inventory": deletion.owned_by_requester(requests, "product", tables["inventory"]),
    })
    assert _ids(out["uploaded_files"]) == [2, 3]
    assert _ids(out["demand_history"], "demand") == [3.0, 4.0]
    assert {r.id: (r.input_file_id, r[deletion.CLEARED]) for r in out["forecasts"].collect()} == {
        10: (None, True), 11: (None, True), 12: (2, False), 13: (None, False)}
    assert _ids(out["inventory"]) == [21]
    assert {r.id: r.related_item_id for r in out["alerts"].collect()} == {30: None, 31: 21}


def test_effects_spread_from_an_account_to_everything_below_it(spark):
    tables = {
        "users": spark.createDataFrame([(1,), (2,)], "id long"),
        "menu_items": spark.createDataFrame([(10, 1), (11, 2)], "id long, user_id long"),
        # The second tenant forecast the first one's dish; the third row points nowhere.
        "forecasts": spark.createDataFrame([(20, 2, 10), (21, 2, 11), (22, 2, 99)], "id long, user_id long, target_item_id long"),
        "actuals": spark.createDataFrame([(30, 2, 11, 20), (31, 2, None, 21), (32, 1, None, None)],
                                         "id long, user_id long, target_item_id long, forecast_id long"),
        "audit_logs": spark.createDataFrame([(40, 1), (41, None)], "id long, user_id long"),
    }
    out = deletion.delete_with_effects(tables, {"users": spark.createDataFrame([(1,), (7,)], "id long")})
    assert _ids(out["users"]) == [2] and _ids(out["menu_items"]) == [11] and _ids(out["forecasts"]) == [21, 22]
    assert {r.id: (r.forecast_id, r[deletion.CLEARED]) for r in out["actuals"].collect()} == {30: (None, True), 31: (21, False)}
    assert {r.id: (r.user_id, r[deletion.CLEARED]) for r in out["audit_logs"].collect()} == {40: (None, True), 41: (None, False)}


def test_nothing_requested_changes_nothing(spark):
    tables = {"users": spark.createDataFrame([(1,), (1,), (None,)], "id long")}
    out = deletion.delete_with_effects(tables, {"users": spark.createDataFrame([(None,)], "id long")})
    assert out["users"].count() == 3
