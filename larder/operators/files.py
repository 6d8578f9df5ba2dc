"""The uploaded-file catalog: folder keywords, search, paging, processing lists and folder sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.calendar import utc_date
from larder.functions.labels import size_label

# Folder keywords, tested group by group in this order; a substring anywhere in the
# lower-cased original name matches.
FOLDER_KEYWORDS = (
    ("sales", ("sale", "transaction", "revenue")),
    ("inventory", ("inventory", "stock", "supply")),
    ("customers", ("customer", "demo", "age")),
    ("reports", ("report", "waste", "analysis")),
)
DEFAULT_FOLDER = "uploads"
NAMED_FOLDERS = ("sales", "inventory", "customers", "reports")
STATUS_TEXT = {"pending": "Pending", "processing": "Processing", "processed": "Processed", "failed": "Failed"}
PROCESSABLE = ("pending", "processing")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def folder_class(name):
    lowered = F.lower(name)
    expr = None
    for folder, words in FOLDER_KEYWORDS:
        hit = None
        for w in words:
            c = lowered.contains(w)
            hit = c if hit is None else (hit | c)
        expr = F.when(hit, F.lit(folder)) if expr is None else expr.when(hit, F.lit(folder))
    return expr.otherwise(F.lit(DEFAULT_FOLDER))


def classify_files(files: DataFrame) -> DataFrame:
    return files.select("id", "user_id", "original_filename", folder_class(F.col("original_filename")).alias("folder_class"))


def _ascii_lower(c):
    return F.translate(c, _UPPER, _LOWER)


def _like_pattern(term: str) -> str:
    lowered = term.translate(str.maketrans(_UPPER, _LOWER))
    return "%" + lowered.replace("\\", "\\\\") + "%"


def filter_files(files: DataFrame, tenant=None, folder=None, status=None, term=None) -> DataFrame:
    """Exact folder and status filters and a LIKE ``%term%`` on name or description (ASCII case-insensitive)."""
    out = files
    if tenant is not None:
        out = out.filter(F.col("user_id") == F.lit(tenant))
    if folder is not None:
        out = out.filter(F.col("folder") == F.lit(folder))
    if status is not None:
        out = out.filter(F.col("status") == F.lit(status))
    if term is not None:
        pattern = _like_pattern(term)
        hit = _ascii_lower(F.col("original_filename")).like(pattern) | _ascii_lower(F.col("description")).like(pattern)
        out = out.filter(F.coalesce(hit, F.lit(False)))
    return out


def status_text(status):
    expr = None
    for key, text in STATUS_TEXT.items():
        expr = F.when(status == key, F.lit(text)) if expr is None else expr.when(status == key, F.lit(text))
    return expr.otherwise(status)


def search_files(files: DataFrame, tenant=None, folder=None, status=None, term=None) -> DataFrame:
    """Filtered files with display name, status text, size label and UTC upload date."""
    rows = filter_files(files, tenant, folder, status, term)
    return rows.select(
        "id", "original_filename", "folder", "status",
        F.regexp_replace(F.col("original_filename"), "^[0-9a-fA-F]{32}_", "").alias("display_name"),
        status_text(F.col("status")).alias("status_text"),
        size_label(F.col("file_size")).alias("size_label"),
        utc_date(F.col("uploaded_at")).alias("upload_date"),
    )


def page_files(files: DataFrame, folder=None, status=None, term=None, page: int = 1, size: int = 10) -> DataFrame:
    """Page ``page`` of every tenant's matching files, newest first, with totals.

    Totals come from a grouped count and positions from a row number limited to the page's end,
    which Spark evaluates as a per-tenant group limit before the shuffle.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    rows = filter_files(files, None, folder, status, term)
    totals = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_rows"))
    w = Window.partitionBy("user_id").orderBy(F.col("uploaded_at").desc(), F.col("id").desc())
    first, last = (page - 1) * size + 1, page * size
    ranked = rows.select("user_id", "id", F.row_number().over(w).alias("position")).filter(F.col("position") <= last)
    in_page = ranked.filter(F.col("position") >= first)
    return in_page.join(totals, "user_id").select(
        "user_id", "id", F.col("position").cast("long"), F.col("total_rows").cast("long"),
        F.ceil(F.col("total_rows") / F.lit(size)).cast("long").alias("total_pages"),
    )


def processable_files(files: DataFrame, requested: DataFrame, newest: int = 100) -> DataFrame:
    """Each tenant's newest files flagged processable, plus requested files outside that list."""
    req = requested.select(F.col("id").alias("_rid")).distinct().withColumn("_req", F.lit(True))
    w = Window.partitionBy("user_id").orderBy(F.col("uploaded_at").desc(), F.col("id").desc())
    head = files.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= newest)
    head = head.join(req, head["id"] == req["_rid"], "left")
    listed = head.select(
        "user_id", "id", "status",
        F.coalesce(F.col("_req"), F.lit(False)).alias("requested"),
        F.col("status").isin(*PROCESSABLE).alias("can_process"),
    )
    extra = (
        files.join(req, files["id"] == req["_rid"], "inner")
        .join(head.select(F.col("id").alias("_hid")), F.col("id") == F.col("_hid"), "left_anti")
        .select("user_id", "id", "status", F.lit(True).alias("requested"), F.lit(True).alias("can_process"))
    )
    return listed.unionByName(extra)


def folder_stats(users: DataFrame, files: DataFrame) -> DataFrame:
    """Files and bytes per tenant in each named folder; empty folders kept ('0 MB')."""
    agg = files.filter(F.col("folder").isin(*NAMED_FOLDERS)).groupBy("user_id", "folder").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("file_size").alias("_b")
    )
    grid = users.select(F.col("id").alias("user_id"), F.explode(F.array(*[F.lit(f) for f in NAMED_FOLDERS])).alias("folder"))
    rows = grid.join(agg, ["user_id", "folder"], "left")
    total = F.coalesce(F.col("_b"), F.lit(0)).cast("long")
    return rows.select(
        "user_id", "folder",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("file_count"),
        total.alias("total_bytes"),
        F.when(total == 0, F.lit("0 MB")).otherwise(size_label(total)).alias("size_label"),
    )


def new_uploads(listed: DataFrame, catalog: DataFrame, last_id: int, now) -> DataFrame:
    """Catalog rows, under ids above ``last_id``, of listed files whose path ``catalog`` does not hold.

    The original name is the stored one without the 32 characters and ``_`` that storage puts before it.
    """
    original = F.regexp_replace("filename", "^[^_]{32}_", "")
    new = listed.join(catalog.select("file_path"), "file_path", "left_anti").withColumns({
        "id": F.lit(last_id + 1) + F.monotonically_increasing_id(),
        "original_filename": original,
        "folder": folder_class(original),
        "description": F.lit(""),
        "uploaded_at": F.lit(now).cast("timestamp"),
    })
    absent = {c: F.lit(None).cast(t) for c, t in catalog.dtypes if c not in new.columns}
    return new.withColumns(absent).select(*catalog.columns)
