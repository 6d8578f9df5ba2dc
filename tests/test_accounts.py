"""Text cleaning, sign-up validation and session boundaries on rows made up for these tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from larder.functions.text import clean_text
from larder.operators import accounts

USERS = ("id long, first_name string, last_name string, email string, phone string, restaurant_name string, "
         "restaurant_type string, location string, created_at timestamp")
T0 = dt.datetime(2024, 1, 1)


def test_clean_text_single_pass(spark):
    # Made-up markup and script text for the test.
    texts = [None, "  <b>Tomato</b> paste\t", "JavaScript:alert(1)", "<<b>b>", "java<i>script:</i>x", "\u3000 café \u00a0",
             "javajavascript:script:"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.c for r in df.select(clean_text(F.col("t")).alias("c")).collect()]
    assert got[0] == "" and got[1] == "Tomato paste" and got[2] == "alert(1)"
    # Tags go before the script prefix; text rebuilt by a removal stays.
    assert got[3] == "b>" and got[4] == "x" and got[5] == "café" and got[6] == "javascript:"


def test_account_validation(spark):
    # Made-up sign-ups for the test.
    rows = [
        (1, " ada ", "Lovelace", " Ada@Example.com ", "+1 (555) 123-4567", "Ada's", "cafe", "Paris", T0),
        (2, "Bob", "", "ada@example.com", "12-34", "  ", "", "x", T0 + dt.timedelta(days=1)),
        (3, None, "Stone", "not-an-email", "", "R", "bar", " ", T0),
        (4, "zoë", "ünal", "ZOE@mail.org", "1234567890123456", "Z", "diner", "Rome", T0),
    ]
    got = {r.id: r for r in accounts.validate_accounts(spark.createDataFrame(rows, USERS)).collect()}
    assert got[1].valid and got[1].email_clean == "ada@example.com" and got[1].initials == "AL"
    assert got[2].errors == ["Last name is required", "This email is already registered",
                             "Please enter a valid phone number", "Restaurant name is required",
                             "Please select restaurant type"]
    assert got[3].errors == ["First name is required", "Please enter a valid email address", "Location is required"]
    assert got[4].errors == ["Please enter a valid phone number"] and got[4].initials == "ZÜ"


AUDIT = "id long, user_id long, action string, entity_type string, entity_id long, details string, created_at timestamp"


def _login(i, user, session, at, expires):
    return (i, user, "login", "user", user, json.dumps({"session": session, "expires_at": int(expires.replace(tzinfo=dt.timezone.utc).timestamp())}), at)


def test_session_boundaries(spark):
    now = dt.datetime(2024, 5, 1, 12, 0, 0)
    rows = [
        _login(1, 10, "s-equal", now - dt.timedelta(hours=1), now),
        _login(2, 10, "s-live", now - dt.timedelta(hours=2), now + dt.timedelta(days=1)),
        _login(3, 10, "s-live", now - dt.timedelta(hours=1), now + dt.timedelta(days=9)),
        _login(4, 11, "s-inactive-user", now - dt.timedelta(hours=1), now + dt.timedelta(days=1)),
        _login(5, 10, "s-revoked", now - dt.timedelta(hours=3), now + dt.timedelta(days=1)),
        (6, 10, "logout", "user", 10, json.dumps({"session": "s-revoked"}), now - dt.timedelta(minutes=5)),
        _login(7, 10, "s-future", now + dt.timedelta(minutes=1), now + dt.timedelta(days=1)),
    ]
    audit = spark.createDataFrame(rows, AUDIT)
    users = spark.createDataFrame([(10, True), (11, False)], "id long, is_active boolean")
    live = {r.session: r for r in accounts.active_sessions(users, audit, now).collect()}
    assert set(live) == {"s-live"} and live["s-live"].started_at == now - dt.timedelta(hours=2)
    state = {r.session: r.is_active for r in accounts.expire_sessions(audit, now).collect()}
    assert state == {"s-equal": True, "s-live": True, "s-inactive-user": True, "s-revoked": False}


PROFILE = ("id long, phone string, theme_preference string, restaurant_name string, location string, "
           "daily_customers long, plan string, last_login timestamp, updated_at timestamp")


def test_profile_patches(spark):
    users = spark.createDataFrame(
        [(1, "111", "light", "A", "X", 10, "basic", T0 + dt.timedelta(days=5), T0), (2, None, None, "B", "Y", None, None, None, T0)],
        PROFILE)
    ev = [
        (1, 1, "update_profile", "user", 1, json.dumps({"phone": "222"}), T0 + dt.timedelta(days=1)),
        (2, 1, "update_profile", "user", 1, json.dumps({"phone": "333"}), T0 + dt.timedelta(days=1)),
        (3, 1, "update_profile", "user", 1, json.dumps({"password": "made-up"}), T0 + dt.timedelta(days=9)),
        (4, 1, "update_profile", "user", 1, json.dumps({"daily_customers": 120}), T0 + dt.timedelta(days=2)),
        (5, 1, "login", "user", 1, json.dumps({"session": "s", "expires_at": 0}), T0 + dt.timedelta(days=3)),
        (6, 2, "login", "user", 2, json.dumps({"session": "t", "expires_at": 0}), T0 + dt.timedelta(days=3)),
        (7, 9, "update_profile", "user", 9, json.dumps({"plan": "pro"}), T0),
    ]
    got = {r.id: r for r in accounts.patch_accounts(users, spark.createDataFrame(ev, AUDIT)).collect()}
    assert got[1].phone == "333" and got[1].daily_customers == 120 and got[1].plan == "basic"
    assert got[1].last_login == T0 + dt.timedelta(days=5) and got[1].updated_at == T0 + dt.timedelta(days=2)
    assert got[2].last_login == T0 + dt.timedelta(days=3) and got[2].updated_at == T0 and len(got) == 2


def test_file_status_and_run_ledger(spark):
    from larder.operators import ledger

    files = spark.createDataFrame([(1, "pending", None, None), (2, "failed", "x", T0)],
                                  "id long, status string, status_message string, processed_at timestamp")
    ev = [
        (1, 5, "status", "file", 1, json.dumps({"status": "processed", "message": "ok"}), T0 + dt.timedelta(days=1)),
        (2, 5, "status", "file", 1, json.dumps({"status": "failed", "message": "bad"}), T0 + dt.timedelta(days=2)),
        (3, 5, "status", "file", 1, json.dumps({"note": "made-up free text"}), T0 + dt.timedelta(days=3)),
        (10, 5, "forecast", "model_run", 77, json.dumps({"model": "linear", "file_id": 1}), T0),
        (11, 5, "run_completed", "model_run", 77, json.dumps({"forecast_count": 7, "accuracy": 0.9}), T0 + dt.timedelta(seconds=90)),
        (12, 5, "forecast", "model_run", 78, json.dumps({"model": "arima", "file_id": 2}), T0),
    ]
    audit = spark.createDataFrame(ev, AUDIT)
    status = {r.id: r for r in ledger.file_status(files, audit).collect()}
    assert (status[1].status, status[1].status_message, status[1].processed_at) == ("failed", "bad", T0 + dt.timedelta(days=1))
    assert (status[2].status, status[2].processed_at) == ("failed", T0)
    runs = {r.run_id: r for r in ledger.model_run_ledger(audit).collect()}
    assert (runs[77].status, runs[77].forecast_count, runs[77].duration_seconds, runs[77].input_file_id) == ("completed", 7, 90.0, 1)
    assert (runs[78].status, runs[78].completed_at, runs[78].duration_seconds) == ("running", None, None)
