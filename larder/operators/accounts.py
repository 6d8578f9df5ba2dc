"""Accounts and login sessions, rebuilt from the account table and the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.text import WHITESPACE_CLASS, strip_whitespace

EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"
PHONE_PATTERN = r"^[0-9]{8,15}$"
# Profile fields an update may change; any other field in an update is ignored.
PATCHABLE_FIELDS = (
    "first_name", "last_name", "phone", "restaurant_name", "restaurant_type", "cuisine_type",
    "location", "daily_customers", "seating_capacity", "plan", "theme_preference", "email_verified",
)
REVOKING_ACTIONS = ("logout", "session_timeout")


def _text(c: str):
    return F.coalesce(F.col(c), F.lit(""))


def validate_accounts(users: DataFrame) -> DataFrame:
    """Per account: cleaned email, initials, ``valid`` and the ordered list of ``errors``.

    The earliest account (created_at, then id) keeps an email; later ones sharing it are told it
    is already registered instead of any format message.
    """
    first, last = strip_whitespace(_text("first_name")), strip_whitespace(_text("last_name"))
    email = F.lower(strip_whitespace(_text("email")))
    phone = strip_whitespace(_text("phone"))
    phone_digits = F.regexp_replace(phone, f"{WHITESPACE_CLASS}|[-()+]", "")
    # The first holder of each email, by (created_at, id): a map-side combined aggregate joined
    # back, so even an email shared by a large share of accounts never needs one sorted group.
    with_email = users.withColumn("_email", email)
    first_holder = with_email.filter(F.col("_email") != "").groupBy("_email").agg(
        F.min_by("id", F.struct(F.col("created_at"), F.col("id"))).alias("_first_id")
    )
    staged = with_email.join(first_holder, "_email", "left").withColumn(
        "_dup", F.coalesce(F.col("_first_id") != F.col("id"), F.lit(False))
    ).drop("_first_id")
    errors = F.array_compact(F.array(
        F.when(first == "", F.lit("First name is required")),
        F.when(last == "", F.lit("Last name is required")),
        F.when(F.col("_dup"), F.lit("This email is already registered"))
        .when(~F.col("_email").rlike(EMAIL_PATTERN), F.lit("Please enter a valid email address")),
        F.when((phone != "") & ~phone_digits.rlike(PHONE_PATTERN), F.lit("Please enter a valid phone number")),
        F.when(strip_whitespace(_text("restaurant_name")) == "", F.lit("Restaurant name is required")),
        F.when(_text("restaurant_type") == "", F.lit("Please select restaurant type")),
        F.when(strip_whitespace(_text("location")) == "", F.lit("Location is required")),
    ))
    initials = F.concat(F.upper(F.substring(first, 1, 1)), F.upper(F.substring(last, 1, 1)))
    return staged.withColumns({
        "email_clean": F.col("_email"),
        "initials": initials,
        "errors": errors,
        "valid": F.size(errors) == 0,
    }).drop("_email", "_dup")


SIGN_UP_DEFAULTS = {"role": "user", "theme_preference": "light", "email_verified": False, "is_active": True}
DEFAULT_PLAN = "professional"
TRIMMED_FIELDS = ("first_name", "last_name", "restaurant_name", "location")


def new_accounts(users: DataFrame, forms: DataFrame, now) -> DataFrame:
    """Sign-up forms as accounts with defaults, each with ``valid`` and its ``errors``.

    ``forms`` has an ``id`` above all account ids, in the order in which the forms came.  An email
    that is registered, or stands on an earlier form, refuses the form.
    """
    columns = [c for c in forms.columns if c in users.columns]
    # Accounts are older than every form, and forms follow each other by their ids.
    held = users.select(*columns, F.lit(0).alias("created_at"))
    checked = validate_accounts(held.unionByName(forms.select(*columns, F.lit(1).alias("created_at"))))
    defaults = {c: F.lit(v) for c, v in SIGN_UP_DEFAULTS.items()}
    return checked.filter(F.col("created_at") == 1).withColumns(defaults | {
        **{c: strip_whitespace(F.col(c)) for c in TRIMMED_FIELDS},
        "email": F.col("email_clean"),
        "plan": F.coalesce("plan", F.lit(DEFAULT_PLAN)),
        "created_at": F.lit(now).cast("timestamp"),
    })


def patch_accounts(users: DataFrame, audit: DataFrame) -> DataFrame:
    """The account table after profile updates and logins from the activity log.

    Per account and field the latest update (created_at, then id) wins; ``last_login`` moves
    forward only; ``updated_at`` is the latest applied update.  Events for unknown accounts and
    fields outside the patchable list do nothing.  One aggregate per account, no pivot job.
    """
    ev = audit.filter((F.col("entity_type") == "user") & F.col("entity_id").isNotNull())
    order = F.struct("created_at", "id")
    updates = ev.filter(F.col("action") == "update_profile").select(
        F.col("entity_id").alias("_acct"), "created_at", "id",
        F.explode(F.from_json("details", "map<string,string>")).alias("_field", "_value"),
    ).filter(F.col("_field").isin(*PATCHABLE_FIELDS))
    picks = [
        F.max_by(F.when(F.col("_field") == f, F.struct(F.col("_value").alias("v"))),
                 F.when(F.col("_field") == f, order)).alias(f"_p_{f}")
        for f in PATCHABLE_FIELDS
    ]
    latest = updates.groupBy("_acct").agg(F.max("created_at").alias("_updated"), *picks)
    logins = ev.filter(F.col("action") == "login").groupBy(F.col("entity_id").alias("_acct")).agg(
        F.max("created_at").alias("_login")
    )
    joined = (
        users.join(latest, users["id"] == latest["_acct"], "left").drop("_acct")
        .join(logins, users["id"] == logins["_acct"], "left").drop("_acct")
    )
    types = dict(users.dtypes)
    cols = []
    for c in users.columns:
        if c in PATCHABLE_FIELDS:
            p = F.col(f"_p_{c}")
            cols.append(F.when(p.isNotNull(), p["v"].try_cast(types[c])).otherwise(F.col(c)).alias(c))
        elif c == "last_login":
            later = F.col("_login").isNotNull() & (F.col("last_login").isNull() | (F.col("_login") > F.col("last_login")))
            cols.append(F.when(later, F.col("_login")).otherwise(F.col("last_login")).alias(c))
        elif c == "updated_at":
            cols.append(F.coalesce(F.col("_updated"), F.col("updated_at")).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def sessions(audit: DataFrame, as_of) -> DataFrame:
    """Sessions started by ``as_of``: (session, user_id, started_at, expires_at, revoked)."""
    ts = F.lit(as_of).cast("timestamp")
    detail = F.from_json("details", "struct<session:string, expires_at:bigint>")
    logins = audit.filter((F.col("action") == "login") & (F.col("created_at") <= ts)).select(
        detail["session"].alias("session"), F.col("entity_id").alias("user_id"), "created_at", "id",
        F.timestamp_seconds(detail["expires_at"]).alias("expires_at"),
    ).filter(F.col("session").isNotNull())
    first = logins.groupBy("session").agg(
        F.min_by(F.struct("user_id", "created_at", "expires_at"), F.struct("created_at", "id")).alias("_s")
    )
    revoked = audit.filter(F.col("action").isin(*REVOKING_ACTIONS) & (F.col("created_at") <= ts)).select(
        F.from_json("details", "struct<session:string>")["session"].alias("session")
    ).filter(F.col("session").isNotNull()).distinct().withColumn("revoked", F.lit(True))
    out = first.join(revoked, "session", "left")
    return out.select(
        "session", F.col("_s.user_id").alias("user_id"), F.col("_s.created_at").alias("started_at"),
        F.col("_s.expires_at").alias("expires_at"), F.coalesce("revoked", F.lit(False)).alias("revoked"),
    )


def active_sessions(users: DataFrame, audit: DataFrame, as_of) -> DataFrame:
    """Live sessions at ``as_of``: not revoked, expiring after it, with an active account."""
    ts = F.lit(as_of).cast("timestamp")
    live = sessions(audit, as_of).filter(~F.col("revoked") & (F.col("expires_at") > ts))
    active_users = users.filter(F.col("is_active")).select(F.col("id").alias("user_id"))
    return live.join(active_users, "user_id", "left_semi").select("session", "user_id", "started_at", "expires_at")


def expire_sessions(audit: DataFrame, as_of) -> DataFrame:
    """Every session with ``is_active`` false once revoked or past expiry at ``as_of``."""
    ts = F.lit(as_of).cast("timestamp")
    s = sessions(audit, as_of)
    expired = F.col("revoked") | F.coalesce(F.col("expires_at") < ts, F.lit(False))
    return s.select("session", "user_id", "expires_at", (~expired).alias("is_active"))
