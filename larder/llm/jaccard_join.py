"""Groups of documents that share most of their word shingles, by a prefix-tree join.

Every document is the set of its shingles' hashes.  Two sets can only be similar if they share one of
their rarest members, so sets without such a partner are set aside early; only a part of each set is
stored for that.  The others form candidate groups, and their whole sets are made again from the texts.
Tasks store the sets that share a rare member in a prefix tree and search it for each (see ``set_trie``).

A candidate group of any size is handled in bounded pieces.  Some of its sets, the seeds, go to
every piece of the group.  Copies of one text then hang together at once, and only the sets outside
the group's largest component must become seeds in later rounds; when all have been, no pair is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from larder.llm.columns import row_digest
from larder.llm.components import connected_components
from larder.llm.set_trie import Groups, SetTrie
from larder.session import ship_library, stored

SEED = 42
#: Set members that one task holds in its prefix tree, about.
PIECE_MEMBERS = 1 << 21
#: Only the quarter of all hashes below this one is counted to find rare members.
COUNTED_BELOW = -(1 << 62)


def shingle_set(text: str | None, shingle: int = 3) -> np.ndarray:
    """Ascending signed hashes of a text's distinct shingles; words end at ASCII white space, A-Z count as lower case."""
    words = text.encode().lower().split() if text else []
    if len(words) > shingle:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    else:
        grams = [b" ".join(words)] if words else []
    return np.unique(np.fromiter((xxhash.xxh64_intdigest(gram, SEED) for gram in grams), dtype=np.uint64).view(np.int64))


def _marks(text: Column, percent: int, shingle: int) -> Column:
    """Size of a text's shingle set, a digest of it, and the part of it that may hold rare members."""

    @pandas_udf("size int, digest binary, looked_at int, part array<long>")
    def marks(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            sets = [shingle_set(text, shingle) for text in texts]
            ends = [max(int(np.searchsorted(s, COUNTED_BELOW)), _spare(len(s), percent) + 1) for s in sets]
            yield pd.DataFrame({
                "size": [len(s) for s in sets],
                "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "looked_at": [min(len(s), end) for s, end in zip(sets, ends, strict=True)],
                "part": [s[:end] for s, end in zip(sets, ends, strict=True)],
            })

    return marks(text)


def _members(text: Column, shingle: int) -> Column:
    """The shingle set of a text."""

    @pandas_udf("array<long>")
    def members(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([shingle_set(text, shingle) for text in texts], dtype=object)

    return members(text)


def _spare(size: int, percent: int) -> int:
    """How many members of a set can be missing in a similar one, at most."""
    return size * (100 - percent) // 100


def _candidate_groups(sets: DataFrame, lengths: DataFrame, percent: int) -> DataFrame:
    """Sets that share a rare member, directly or through others: ``row``, its ``rare`` members, the most
    frequent first, and the group's ``root``.

    In any order common to all sets, the first members of a set, one more than can be missing in a
    similar one, hold a shared one.  The order here: counted hashes from the rarest, then the rest by value.
    """
    parts = sets.select("row", F.explode("part").alias("member"))
    repeated = parts.groupBy("member").agg(F.count("*").alias("sets")).where("sets > 1")
    shared = parts.join(repeated, "member").groupBy("row").agg(F.sort_array(F.collect_list(F.struct("sets", "member"))).alias("shared"))
    # Members of one set only come first and share nothing, so they are just counted.
    spare = F.floor(F.col("size") * (100 - percent) / 100)
    kept = (spare + 1 - (F.col("looked_at") - F.size("shared"))).cast("int")
    shared = shared.join(lengths, "row")
    rare = F.reverse(F.slice("shared", 1, kept)).getField("member").alias("rare")
    found = stored(shared.where(kept > 0).select("row", rare), "rare-members")
    keys = found.select("row", F.explode("rare").alias("member"))
    lowest = keys.groupBy("member").agg(F.min("row").alias("low"))
    others = connected_components(keys.join(lowest, "member").where("row > low").select("row", "low").distinct())
    return others.select(F.explode(F.array("node", "root")).alias("row"), "root").distinct().join(found, "row")


def _link_pieces(pieces: DataFrame, percent: int) -> DataFrame:
    """Links within each ``piece``: every set to the smallest row that it hangs together with.

    Rows have ``piece``, ``root``, ``row``, ``rare``, ``members`` and ``seed``; only seeds of the same root are searched."""

    def arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
        lists = column.combine_chunks()
        ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
        return np.split(lists.flatten().to_numpy(zero_copy_only=False), ends[:-1])

    def link(table: pa.Table) -> pa.Table:
        members, rare = arrays(table["members"]), arrays(table["rare"])
        rows, roots, seeds = (table[c].to_numpy() for c in ("row", "root", "seed"))
        # By group, seeds first.
        order = np.lexsort((rows, ~seeds, roots))
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for group in np.split(order, np.flatnonzero(np.diff(roots[order])) + 1):
            # The group's members as numbers from 0 up, in the same order.
            universe = np.unique(np.concatenate([members[i] for i in group]))
            groups, tries = Groups(len(universe)), {}
            for i in group:
                number, keys, numbers = groups.new(), rare[i].tolist(), np.searchsorted(universe, members[i])
                compared: set[int] = set()
                for key in keys:
                    if key in tries:
                        tries[key].link(numbers, number, compared)
                    elif seeds[i]:
                        tries[key] = SetTrie(percent, groups)
                if seeds[i]:
                    for key in keys:
                        tries[key].add(numbers, number)
            leaders = np.array([groups.leader(n) for n in range(len(group))])
            found.append((rows[group], rows[group][leaders]))
        one, two = (np.concatenate(part) for part in zip(*found, strict=True))
        linked = one != two
        return pa.table({"row": pa.array(one[linked], pa.int64()), "other": pa.array(two[linked], pa.int64())})

    return pieces.groupBy("piece").applyInArrow(link, "row long, other long")


def _link_large_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar sets of groups too large for one task."""
    links, state, turn = None, sets.select("row", "root", "size", F.col("row").alias("part"), F.lit(False).alias("done")), 0
    while True:
        counts = state.groupBy("root", "part").agg(F.count("*").alias("rows"))
        main = counts.groupBy("root").agg(F.max_by("part", F.struct("rows", "part")).alias("main"))
        waiting = state.where("NOT done").join(main, "root").where("part != main").drop("main")
        totals = waiting.groupBy("root").agg(F.sum("size").alias("waiting"))
        totals = stored(totals, "waiting-sets")
        if totals.isEmpty():
            return links
        # Hashes choose about as many seeds as a task holds, or all that wait.
        share = F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(1 << 30)) / float(1 << 30)
        seeds = waiting.join(totals, "root").where(share < PIECE_MEMBERS / F.col("waiting")).select("row", F.lit(True).alias("seed"))
        seeds = stored(seeds, "seeds")
        pieces = state.groupBy("root").agg(F.ceil(F.sum("size") / PIECE_MEMBERS).alias("pieces"))
        dealt = sets.join(seeds, "row", "left").join(pieces, "root").select(
            "root", "row", "rare", "members", F.coalesce("seed", F.lit(False)).alias("seed"),
            F.explode(
                F.when(F.col("seed"), F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1))
                .otherwise(F.array(F.pmod(F.xxhash64("row"), "pieces")))
            ).alias("number"),
        )
        found = _link_pieces(dealt.withColumn("piece", F.struct("root", "number")), percent)
        links = stored(found if links is None else found.union(links), "links").distinct()
        parts = connected_components(links).select(F.col("node").alias("row"), F.col("root").alias("part"))
        state = state.drop("part").join(parts, "row", "left").join(seeds, "row", "left").select(
            "row", "root", "size", F.coalesce("part", "row").alias("part"), (F.col("done") | F.col("seed").isNotNull()).alias("done")
        )
        state, turn = stored(state, "group-state"), turn + 1


def similar_documents(
    docs: DataFrame, percent: int = 80, shingle: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Number of shingles and component of every document.

    Documents link if ``100 * common >= percent * union`` holds for their sets of ``shingle`` words; a
    component is all that can be reached over links.  Returns one row per input row: the id,
    ``n_shingles`` and ``component_id``, the component's smallest id.

    A text with fewer words than a shingle is one shingle.  Null texts and texts without words have
    no shingles and are alone.  Repeated rows and ids each get a row.  A row without an id belongs to
    its component; ``component_id`` is null if no member has an id.  An empty table gives no rows;
    other columns are not read.  Equal 64-bit hashes count as equal shingles.
    """
    ship_library(docs.sparkSession)
    key = row_digest(F.col(id_col), F.col(text_col)).alias("key")
    found = docs.select(F.col(id_col).alias("id"), key, _marks(F.col(text_col), percent, shingle).alias("set"))
    sets = stored(found.select(F.monotonically_increasing_id().alias("row"), "id", "key", "set.*"), "shingle-sets")
    # Equal sets are searched once.
    equal = sets.where("size > 0").groupBy("digest").agg(F.min("row").alias("row"), F.min("id").alias("first_id"))
    equal = stored(equal, "distinct-sets")
    distinct = sets.select("row", "part").join(equal.select("row"), "row", "left_semi")
    groups = _candidate_groups(distinct, sets.select("row", "size", "looked_at"), percent)
    groups = stored(groups, "candidate-groups")
    wanted = stored(sets.select("row", "key", "size").join(groups, "row"), "wanted-sets")
    texts = docs.select(key, F.col(text_col).alias("text")).join(wanted, "key")
    texts = texts.groupBy("row", "root", "size").agg(F.first("text").alias("text"), F.first("rare").alias("rare"))
    candidates = stored(texts.select("row", "root", "size", "rare", _members(F.col("text"), shingle).alias("members")), "candidates")
    sizes = stored(candidates.groupBy("root").agg(F.sum("size").alias("held")), "group-sizes")
    small = sizes.where(F.col("held") <= PIECE_MEMBERS)
    pieces = 1 + (small.agg(F.sum("held")).first()[0] or 0) // PIECE_MEMBERS
    dealt = candidates.join(small, "root").select(
        "root", "row", "rare", "members", F.lit(True).alias("seed"), F.pmod(F.xxhash64("root"), F.lit(pieces)).alias("piece")
    )
    links = _link_pieces(dealt, percent)
    large = sizes.where(F.col("held") > PIECE_MEMBERS)
    if not large.isEmpty():
        links = links.union(_link_large_groups(stored(candidates.join(large, "root").drop("held"), "large-groups"), percent))
    parts = connected_components(links).withColumnRenamed("node", "row")
    rooted = equal.join(parts, "row", "left").select("digest", "first_id", F.coalesce("root", "row").alias("root"))
    rooted = stored(rooted, "rooted-sets")
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.join(firsts, "root").select("digest", "component_id")
    own = F.when(F.col("size") == 0, F.col("id")).otherwise(F.col("component_id"))
    return sets.select("id", "size", "digest").join(members, "digest", "left").select(
        F.col("id").alias(id_col), F.col("size").cast("long").alias("n_shingles"), own.alias("component_id")
    )
