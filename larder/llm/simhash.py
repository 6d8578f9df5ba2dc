"""Near-duplicate documents by SimHash fingerprints and pigeonring candidate filtering.

A fingerprint has 64 bits.  Laid out as a ring of five segments, two fingerprints at most two bits
apart always have a segment from which the running count of differing bits stays within its share
of the budget: 0, 0, 1, 1, 2 over one to five segments.  So two neighbouring segments are equal,
and one of the next two is equal as well.  Those 38 to 39 equal bits are the lookup keys: a
fingerprint that shares none of its ten keys with another one has no partner and is set aside.

The full distance check of the rest needs no pairs either.  Two fingerprints are at most two bits
apart exactly if one value lies within one bit of both.  Every fingerprint is sent to the 65 values
within one bit of it, so no value gathers more than 65 fingerprints, however many documents are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from larder.llm.columns import free_name
from larder.llm.components import connected_components
from larder.session import ship_library, stored

SEED = 42
SEGMENT_STARTS = (0, 13, 26, 39, 52, 64)
HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint of one text as an unsigned number; 0 without words.

    Words end at ASCII white space and A-Z count as lower case.  A bit is set if more than half of
    the shingles' hashes have it; a text of fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    if len(words) < shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    total = len(words) - shingle + 1
    hashes = (xxhash.xxh64_intdigest(gram, SEED) for gram in grams)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, HASHES_AT_ONCE):
        part = np.fromiter(hashes, dtype="<u8", count=min(HASHES_AT_ONCE, total - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def simhash_column(text: Column, shingle: int = 3) -> Column:
    """Fingerprints of a text column as signed 64-bit numbers with the same bits."""

    @pandas_udf("long")
    def fingerprint(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            values = np.fromiter((simhash(text, shingle) for text in part), dtype=np.uint64, count=len(part))
            yield pd.Series(values.view(np.int64))

    return fingerprint(text)


def _ring_keys(fingerprint: Column) -> Column:
    """The ten lookup keys of a fingerprint: three of five segments each, marked by their choice."""
    masks = [((1 << end) - (1 << start)) for start, end in zip(SEGMENT_STARTS, SEGMENT_STARTS[1:], strict=False)]
    keys = []
    for start in range(5):
        for third in (2, 3):
            mask = masks[start] | masks[(start + 1) % 5] | masks[(start + third) % 5]
            signed = mask - (1 << 64) if mask >> 63 else mask
            keys.append(F.struct(F.lit(len(keys)).cast("byte").alias("choice"), fingerprint.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def _within_one_bit(fingerprint: Column) -> Column:
    flips = [0] + [1 << bit if bit < 63 else -(1 << 63) for bit in range(64)]
    return F.transform(F.array(*(F.lit(flip).cast("long") for flip in flips)), lambda flip: fingerprint.bitwiseXOR(flip))


def linked_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links that connect all fingerprints at most two bits apart, directly or through others.

    ``fingerprints`` has one column, ``fingerprint``, without repeats.  The links span the same
    components as all close pairs do, but their number grows only with the number of fingerprints.
    """
    keyed = fingerprints.select("fingerprint", F.explode(_ring_keys(F.col("fingerprint"))).alias("key"))
    shared = keyed.groupBy("key").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
    shared = shared.where("low < high").select("key")
    candidates = keyed.join(shared, "key", "left_semi").select("fingerprint").distinct()
    near = candidates.select("fingerprint", F.explode(_within_one_bit(F.col("fingerprint"))).alias("centre"))
    around = near.groupBy("centre").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    return (
        around.select(F.array_min("members").alias("low"), F.explode("members").alias("fingerprint"))
        .where("fingerprint > low")
        .distinct()
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """Fingerprint and component of every document.

    Documents link if their fingerprints differ in at most two bits; a component holds all that can
    be reached over links.  Returns one row per input row: the id, ``row_key`` (a hash of id and
    text), ``fingerprint`` (signed), ``root`` (the component's smallest fingerprint) and
    ``component_id``, its smallest document id.

    Null and empty texts have fingerprint 0 and link like any other.  Repeated rows each get a row.
    A row without an id belongs to its component; ``component_id`` is null if no member has an id.
    An empty table gives an empty result; other columns of ``docs`` are not read.
    """
    ship_library(docs.sparkSession)
    marked = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(id_col, text_col).alias("row_key"),
            simhash_column(F.col(text_col), shingle).alias("fingerprint"),
        ),
        "fingerprints",
    )
    groups = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "fingerprint-groups")
    roots = connected_components(linked_fingerprints(groups.select("fingerprint")))
    rooted = groups.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.join(firsts, "root").select("fingerprint", "root", "component_id")
    return marked.join(members, "fingerprint").select(
        F.col("id").alias(id_col), "row_key", "fingerprint", "root", "component_id"
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with one document of every near-duplicate component, the one with the smallest id.

    Ties (repeated ids) go to the smallest hash of id and text, rows without an id come last, and of
    fully repeated rows one stays.  Columns are those of ``docs``.
    """
    found = near_duplicates(docs, id_col, text_col, shingle)
    order = F.struct(F.col(id_col).isNull(), F.col(id_col), F.col("row_key"))
    kept = found.groupBy("root").agg(F.min_by("row_key", order).alias("row_key"))
    key = free_name(docs, "row_key")
    kept = stored(kept.select(F.col("row_key").alias(key)), "kept-documents")
    return docs.withColumn(key, F.xxhash64(id_col, text_col)).join(kept, key, "left_semi").dropDuplicates([key]).drop(key)
