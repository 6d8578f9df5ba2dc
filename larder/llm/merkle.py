"""Merkle manifest of a dataset: one tree per group of rows, and one over the groups' roots.

A tree can hold far more leaves than a task.  It is cut into blocks of eight levels, and digests pass
between blocks like messages through an external priority queue: sorted by the label of the node
that they go to, by Spark between blocks and by a heap inside a block.  Labels grow from leaf to
root, so every parent finds all its children's digests when its turn comes.  A reversed sweep then
hands each node the siblings on its way to the root, from the top block down to the leaves.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.sorted_numbers import numbered
from larder.session import ship_library, stored

ARITY = 3
#: Levels of a block, which has ARITY**BLOCK_LEVELS leaves.
BLOCK_LEVELS = 8
#: Nodes that one task handles together, about.
TASK_NODES = 1 << 14

PROOF = "proof array<struct<left string, right string>>"


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its siblings; it equals the real root if the leaf is intact."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run.left, node, run.right).cast("binary"), 256))


def _levels(leaves: int, most: int) -> int:
    levels = 0
    while ARITY**levels < leaves and levels < most:
        levels += 1
    return levels


def climb(nodes: list[tuple[int, int, int, str]], most: int) -> tuple[list[tuple[int, int, str]], dict[tuple, list[str]]]:
    """Digests at the top of each block, and the runs of digests below every node, in order of labels.

    ``nodes`` holds tree, place in the tree, number of the tree's nodes on this level, and digest.
    A block has ``most`` levels, or fewer if its tree ends there."""
    levels = {tree: _levels(size, most) for tree, _, size, _ in nodes}
    queue = [(0, tree, place, digest) for tree, place, _, digest in nodes]
    heapify(queue)
    tops, runs = [], {}
    while queue:
        level, tree, place, digest = heappop(queue)
        if level == levels[tree]:
            tops.append((tree, place, digest))
            continue
        parent, run = place // ARITY, [digest]
        while queue and queue[0][:2] == (level, tree) and queue[0][2] // ARITY == parent:
            run.append(heappop(queue)[3])
        runs[level + 1, tree, parent] = run
        heappush(queue, (level + 1, tree, parent, sha256("".join(run).encode()).hexdigest()))
    return tops, runs


def descend(tops: list[tuple[int, int, str]], runs: dict[tuple, list[str]], levels: dict[int, int]) -> dict[tuple, tuple]:
    """Way from every node on the lowest level to its block's top: nested pairs of a run and the way above."""
    ways = {(levels[tree], tree, place): () for tree, place, _ in tops}
    for (level, tree, parent), run in reversed(runs.items()):
        above = ways.pop((level, tree, parent))
        for i in range(len(run)):
            ways[level - 1, tree, parent * ARITY + i] = ("".join(run[:i]), "".join(run[i + 1 :]), above)
    return ways


def _rows(table: pa.Table) -> list[tuple[int, int, int, str]]:
    return list(zip(*(table[c].to_pylist() for c in ("tree", "pos", "size", "digest")), strict=True))


def _rise(table: pa.Table, most: int) -> pa.Table:
    tops, _ = climb(_rows(table), most)
    sizes = dict(zip(table["tree"].to_pylist(), table["size"].to_pylist(), strict=True))
    trees, places, digests = zip(*tops, strict=True)
    return pa.table({
        "tree": pa.array(trees, pa.int64()), "pos": pa.array(places, pa.int64()),
        "size": pa.array([-(-sizes[tree] // ARITY**most) for tree in trees], pa.int64()), "digest": pa.array(digests, pa.string()),
    })


def _deliver(table: pa.Table, above: pa.Table, most: int) -> pa.Table:
    """The rows of ``table`` with their whole proofs and what else comes from their block's top."""
    nodes = _rows(table)
    tops, runs = climb(nodes, most)
    ways = descend(tops, runs, {tree: _levels(size, most) for tree, _, size, _ in nodes})
    blocks = {(tree, pos): i for i, (tree, pos) in enumerate(zip(above["tree"].to_pylist(), above["pos"].to_pylist(), strict=True))}
    proofs = [[(run["left"], run["right"]) for run in proof] for proof in above["proof"].to_pylist()]
    ends, lefts, rights, origins = [0], [], [], []
    for tree, pos, _, _ in nodes:
        way = ways[0, tree, pos]
        while way:
            lefts.append(way[0])
            rights.append(way[1])
            way = way[2]
        origins.append(blocks[tree, pos // ARITY**most])
        for left, right in proofs[origins[-1]]:
            lefts.append(left)
            rights.append(right)
        ends.append(len(lefts))
    runs_ = pa.StructArray.from_arrays([pa.array(lefts, pa.string()), pa.array(rights, pa.string())], names=["left", "right"])
    table = table.append_column("subroot", above["subroot"].take(pa.array(origins, pa.int64())))
    return table.append_column("proof", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs_))


def _bucket(block: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64("tree", block), F.lit(buckets)).alias("bucket")


def _passes(nodes: DataFrame, most: int) -> tuple[list[tuple[DataFrame, int]], DataFrame]:
    """Nodes of each pass with their number of buckets, and the root of every tree (``tree``, ``digest``)."""
    passes, roots = [], None
    while True:
        buckets = 1 + nodes.count() // TASK_NODES
        passes.append((nodes, buckets))
        dealt = nodes.select("tree", "pos", "size", "digest", _bucket(F.floor(F.col("pos") / ARITY**most), buckets))
        tops = stored(dealt.groupBy("bucket").applyInArrow(lambda table: _rise(table, most), "tree long, pos long, size long, digest string"), "block-tops")
        done = tops.where("size <= 1").select("tree", "digest")
        roots = done if roots is None else roots.union(done)
        nodes = tops.where("size > 1")
        if nodes.isEmpty():
            return passes, roots


def _proofs(passes: list[tuple[DataFrame, int]], above: DataFrame, most: int) -> DataFrame:
    """The nodes of the first pass with their proofs.

    ``above`` has ``proof`` and ``subroot`` for every ``tree``, which continue the proofs beyond its root."""
    higher = None
    for nodes, buckets in reversed(passes):
        # A tree of several blocks gets them from the pass above, a tree of one block from outside.
        single = nodes.where(F.col("size") <= ARITY**most).select("tree").distinct()
        tops = above.join(single, "tree", "left_semi").select("tree", F.lit(0).cast("long").alias("pos"), "proof", "subroot")
        if higher is not None:
            tops = tops.union(higher.select("tree", "pos", "proof", "subroot"))
        tops = tops.select("*", _bucket(F.col("pos"), buckets))
        dealt = nodes.select("*", _bucket(F.floor(F.col("pos") / ARITY**most), buckets))
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema) + f", subroot string, {PROOF}"
        higher = dealt.groupBy("bucket").cogroup(tops.groupBy("bucket")).applyInArrow(lambda rows, above: _deliver(rows, above, most), schema)
    return higher


def merkle_manifest(
    leaves: DataFrame, digest_col: str, group_col: str, order_col: str, block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """``leaves`` with ``subroot`` (their group's), ``root`` (the dataset's) and ``proof``.

    Each group's leaves stand in order of ``order_col``, then of their digests; groups stand in order
    of ``group_col``, null first.  While several nodes remain, every three in a row, the last one or
    two too, become the SHA-256 of their joined digests; the only leaf of a group is its root.
    ``proof`` holds, for each level up to ``root``, the joined siblings to the left and to the right;
    ``fold_proof`` checks it.

    Nulls in the group make a group of their own, repeated rows are leaves of their own, and an empty
    table gives no rows.  Columns of ``leaves`` named ``subroot``, ``root`` or ``proof`` are replaced.
    """
    spark = leaves.sparkSession
    ship_library(spark)
    columns = [c for c in leaves.columns if c.lower() not in {"subroot", "root", "proof"}]
    packed = leaves.select(
        F.struct(*columns).alias("leaf"), F.col(digest_col).alias("digest"), F.col(group_col).alias("group"),
        F.col(order_col).alias("rank"), F.monotonically_increasing_id().alias("row"),
    )
    rows = numbered(stored(packed, "leaves"), ["group", "rank", "digest", "row"], "number")
    groups = rows.groupBy("group").agg(F.min("number").alias("start"), F.count("*").alias("size"))
    groups = stored(numbered(groups, ["start"], "tree").select(F.col("group").alias("its_group"), "tree", "start", "size"), "groups")
    nodes = rows.join(groups, F.col("group").eqNullSafe(F.col("its_group"))).select(
        "leaf", "digest", "tree", (F.col("number") - F.col("start")).alias("pos"), "size"
    )
    nodes = stored(nodes, "nodes")
    passes, subroots = _passes(nodes, block_levels)
    count = groups.count()
    tree_zero = F.lit(0).cast("long").alias("tree")
    top_nodes = subroots.select(tree_zero, F.col("tree").alias("pos"), F.lit(count).cast("long").alias("size"), "digest")
    top_passes, top = _passes(top_nodes, block_levels)
    root = top.select("digest").first()
    nothing = F.from_json(F.lit("[]"), "array<struct<left string, right string>>").alias("proof")
    start = spark.range(1 if count else 0).select(F.col("id").alias("tree"), nothing, F.lit(None).cast("string").alias("subroot"))
    above = _proofs(top_passes, start, block_levels).select(F.col("pos").alias("tree"), "proof", F.col("digest").alias("subroot"))
    found = _proofs(passes, stored(above, "group-proofs"), block_levels)
    return found.select("leaf.*", "subroot", F.lit(root[0] if root else None).cast("string").alias("root"), "proof")
