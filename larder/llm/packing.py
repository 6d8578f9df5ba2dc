"""Best-fit packing of documents into training sequences, keeping documents that conflict apart.

Documents that share a source or belong to one group of duplicates never share a sequence.  Every
shard packs its documents from the longest to the shortest; open sequences stand in order of free
room and carry bitmaps of their sources and duplicate groups.  A document goes to the first one
with enough room whose bitmaps it does not meet, which is the tightest that fits.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import ship_library, stored

#: Pieces that one task packs together.  More pieces pack hardly tighter.
SHARD_PIECES = 8192


def pack(lengths: list[int], sources: list, groups: list, capacity: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset of each piece; None as source or group conflicts with nothing."""
    marks = []
    for values in (sources, groups):
        # Only what occurs twice can conflict, so only that gets a bit.
        repeated = {v for v, n in Counter(v for v in values if v is not None).items() if n > 1}
        bits = {v: 1 << i for i, v in enumerate(sorted(repeated))}
        marks.append([bits.get(v, 0) for v in values])
    sequences, offsets = [0] * len(lengths), [0] * len(lengths)
    open_rooms: list[tuple[int, int]] = []  # free room and number, in order
    held: list[list[int]] = []  # bitmaps of sources and groups
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        source, group = marks[0][i], marks[1][i]
        at = bisect_left(open_rooms, (lengths[i], -1))
        while at < len(open_rooms) and (held[open_rooms[at][1]][0] & source or held[open_rooms[at][1]][1] & group):
            at += 1
        if at < len(open_rooms):
            room, number = open_rooms.pop(at)
        else:
            room, number = capacity, len(held)
            held.append([0, 0])
        held[number][0] |= source
        held[number][1] |= group
        sequences[i], offsets[i] = number, capacity - room
        insort(open_rooms, (room - lengths[i], number))
    return sequences, offsets


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    id_col: str = "doc_id",
    length_col: str = "length",
    source_col: str = "source",
    group_col: str = "duplicates",
) -> DataFrame:
    """Place of every document in the training sequences.

    Columns: the id, ``piece`` (from 0), ``length``, ``sequence`` (a number unique in the result) and
    ``offset`` in it.  A document longer than ``capacity`` is cut into full sequences and a rest; only
    the rest is packed with others.  Every row of ``docs`` is placed, repeated rows each by
    themselves.  A null or negative length counts as 0 and takes no room; a null source or group
    conflicts with nothing.  An empty table gives no rows.
    """
    ship_library(docs.sparkSession)
    length = F.greatest(F.coalesce(F.col(length_col), F.lit(0)), F.lit(0)).cast("long")
    rows = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            length.alias("length"),
            F.col(source_col).cast("string").alias("source"),
            F.col(group_col).cast("string").alias("duplicates"),
        ),
        "lengths",
    )
    shards = max(1, -(-rows.count() // SHARD_PIECES))
    full = F.floor(F.col("length") / capacity)
    # Sequence numbers: those of whole sequences are negative, those of a shard begin with its number.
    whole = rows.where(full > 0).select("row", "id", F.explode(F.sequence(F.lit(0).cast("long"), full - 1)).alias("piece"))
    whole = whole.select(
        "id", "piece", F.lit(capacity).cast("long").alias("length"),
        (-1 - F.monotonically_increasing_id()).alias("sequence"), F.lit(0).cast("long").alias("offset"),
    )
    rest = rows.select(
        "id", full.alias("piece"), (F.col("length") % capacity).alias("length"), "source", "duplicates",
        F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard"), "row",
    ).where((F.col("length") > 0) | (F.col("piece") == 0))

    def pack_shard(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("row")
        marks = [pieces[c].astype(object).where(pieces[c].notna(), None).tolist() for c in ("source", "duplicates")]
        sequences, offsets = pack(pieces["length"].tolist(), *marks, capacity)
        # The shard stands in the upper half of the number.
        numbers = [int(shard) << 32 | n for shard, n in zip(pieces["shard"], sequences, strict=True)]
        return pieces[["row"]].assign(sequence=numbers, offset=offsets)

    # The id does not pass through pandas, which would round large ids beside nulls.
    placed = rest.groupBy("shard").applyInPandas(pack_shard, "row long, sequence long, offset long")
    rest = rest.join(placed, "row").select("id", "piece", "length", "sequence", "offset")
    return rest.union(whole).withColumnRenamed("id", id_col)
