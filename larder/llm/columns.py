"""Column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores appended until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model learns from (crc32 of the id, modulo 4, is 2)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def row_digest(*values: Column) -> Column:
    """SHA-256 (hexadecimal) of values, each as its UTF-8 length, a colon and itself; ``-`` for null."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)).cast("binary"), 256)


def sample_per_label(labels: DataFrame, docs: DataFrame, id_col: str, text_col: str, per_label: int) -> DataFrame:
    """Texts of at most ``per_label`` documents of each label: ``label`` and ``text``.

    ``labels`` has the columns ``id`` and ``label``.  Hashes of the ids choose the documents, so the
    sample does not change between runs.  Only the chosen ids travel to the texts.  Ids are ranked
    within a label only if their hash is low enough to be among the first, so no task gets many more
    than ``per_label`` of them, however common a label is.
    """
    # One row per label.
    shares = labels.groupBy("label").agg(((per_label + 12 * per_label**0.5 + 12) / F.count("*")).alias("share"))
    place = F.xxhash64("id").cast("double") / 2.0**64 + 0.5  # evenly from 0 to 1
    few = labels.join(F.broadcast(shares), "label").where(place <= F.col("share"))
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    chosen = few.select("id", "label", F.row_number().over(order).alias("n")).where(F.col("n") <= per_label)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text") > 0)
    return texts.join(F.broadcast(chosen), "id").select("label", "text")
