"""Nearest neighbours of vectors with a vantage-point tree per shard.

A tree splits its vectors by their distance from a vantage point, half of them inside a radius.  The
triangle inequality tells how near the other half can come to a query at best; if that, times the
tunable ``relax``, exceeds the query's worst neighbour so far, the half is skipped.  With 1 no
neighbour is lost; larger values skip more and may lose some.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import ship_library, stored

LEAF = 128
#: Numbers held by a shard's vectors, by a block of queries, and by the queries searched at once.
#: A tree travels once per block; larger blocks move less data, in longer tasks.
SHARD_NUMBERS = 1 << 20
BLOCK_NUMBERS = 1 << 18
SEARCH_NUMBERS = 1 << 16


def distances(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows in double precision; equal vectors give equal values."""
    return np.sqrt(np.square(one[:, None, :] - two[None, :, :]).sum(axis=2))


class VantageTree:
    """A tree over distinct vectors, each with the ascending ids of all rows that hold it."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.vectors, first, same = np.unique(vectors[order], axis=0, return_index=True, return_inverse=True)
        self.first_ids = ids[order][first]
        by_vector = np.argsort(same.ravel(), kind="stable")
        self.ids, self.starts = ids[order][by_vector], np.searchsorted(same.ravel()[by_vector], np.arange(len(first) + 1))
        self.root = self._build(np.arange(len(self.vectors)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        middle = self.vectors[rows].mean(axis=0, dtype=np.float64)
        # A point at the rim splits better than one in the middle.
        point = rows[np.argmax(np.square(self.vectors[rows] - middle).sum(axis=1))]
        away = distances(self.vectors[point][None].astype(np.float64), self.vectors[rows].astype(np.float64))[0]
        order = np.argsort(away, kind="stable")
        half = len(rows) // 2
        inner, outer = rows[order[:half]], rows[order[half:]]
        return point, away[order[half - 1]], away[order[half]], self._build(inner), self._build(outer)

    def search(self, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Distances and rows of the ``k`` nearest distinct vectors, ties to the smaller first id."""
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), -1)
        self._visit(self.root, np.arange(len(queries)), queries.astype(np.float64), k, relax, best, found)
        return best, found

    def _visit(self, node, asking, queries, k, relax, best, found) -> None:
        if not len(asking):
            return
        if isinstance(node, np.ndarray):
            away = np.concatenate([best[asking], distances(queries[asking], self.vectors[node].astype(np.float64))], axis=1)
            rows = np.concatenate([found[asking], np.broadcast_to(node, (len(asking), len(node)))], axis=1)
            order = np.lexsort((self.first_ids[rows], away), axis=1)[:, :k]
            best[asking], found[asking] = np.take_along_axis(away, order, 1), np.take_along_axis(rows, order, 1)
            return
        point, inner_rim, outer_rim, inner, outer = node
        away = distances(queries[asking], self.vectors[point][None].astype(np.float64))[:, 0]
        near_inner = away <= (inner_rim + outer_rim) / 2
        self._visit(inner, asking[near_inner], queries, k, relax, best, found)
        self._visit(outer, asking[~near_inner], queries, k, relax, best, found)
        # The least possible distance to the other half, less what rounding may add.
        gap = np.where(near_inner, outer_rim - away, away - inner_rim) - 1e-9 * (1 + away)
        open_ = gap * relax <= best[asking, -1]
        self._visit(outer, asking[near_inner & open_], queries, k, relax, best, found)
        self._visit(inner, asking[~near_inner & open_], queries, k, relax, best, found)


def _usable(vector: Column) -> Column:
    """Vectors with a direction: no null, no number that is not finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, relax: float = 1.0, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each row of ``queries``: ``query_id``, ``rank`` from 1,
    the neighbour's id and ``score``, their Euclidean distance in double precision.

    Ties go to the smaller id.  A query never finds rows with its own id.  All vectors of one length
    are compared; fewer than ``k`` candidates are all returned.  Rows without an id and vectors that
    are null, zero or hold a null or non-finite number take no part.  If an id repeats, its nearest
    row counts.
    """
    ship_library(vectors.sparkSession)

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & _usable(F.col("vector"))).withColumn("size", F.size("vector"))

    rows, asked = usable(vectors), usable(queries)
    shard_count = F.ceil(F.col("rows") * F.col("size") / SHARD_NUMBERS)
    sizes = stored(rows.groupBy("size").agg(F.count("*").alias("rows")).select("size", shard_count.alias("shards")), "shard-counts")

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        tree = VantageTree(shard["id"].to_numpy(), np.stack(shard["vector"].to_numpy()))
        return pd.DataFrame({"size": shard["size"].iloc[:1], "shard": shard["shard"].iloc[:1], "tree": [pickle.dumps(tree)]})

    shard = F.pmod(F.xxhash64("id", "vector"), F.col("shards")).alias("shard")
    trees = rows.join(sizes, "size").select("id", "vector", "size", shard)
    trees = stored(trees.groupBy("size", "shard").applyInPandas(build, "size int, shard long, tree binary"), "trees")

    block_count = F.ceil(F.count("*") * F.col("size") / BLOCK_NUMBERS).alias("blocks")
    blocks = asked.join(asked.groupBy("size").agg(block_count), "size").groupBy(
        "size", F.pmod(F.xxhash64("id", "vector"), F.col("blocks")).alias("block")
    )
    blocks = blocks.agg(F.collect_list(F.struct("id", "vector")).alias("asked")).select(
        "size", F.col("asked.id").alias("ids"), F.flatten("asked.vector").alias("numbers")
    )
    # Every block of queries goes to every shard, each pair as a row of its own.
    pairs = blocks.join(sizes, "size").select(
        "size", "ids", "numbers", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard")
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                tree: VantageTree = pickle.loads(row.tree)
                queries = np.asarray(row.numbers).reshape(len(row.ids), -1)
                at_once = max(1, SEARCH_NUMBERS // queries.shape[1])
                for start in range(0, len(queries), at_once):
                    part = slice(start, start + at_once)
                    best, found = tree.search(queries[part], k + 1, relax)
                    for query, away, places in zip(row.ids[part], best, found, strict=True):
                        # One more than asked for, as the query's own row may be among them.
                        ids = [tree.ids[tree.starts[p] : tree.starts[p + 1]] for p in places if p >= 0]
                        ids = [np.unique(x[x != query])[:k] for x in ids]
                        scores = np.repeat(away[: len(ids)], [len(x) for x in ids])
                        yield pd.DataFrame({"query_id": query, "id": np.concatenate(ids), "score": scores})

    found = pairs.join(trees, ["size", "shard"]).select("ids", "numbers", "tree")
    found = found.mapInPandas(search, "query_id long, id long, score double")
    found = found.groupBy("query_id", "id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.select("query_id", rank.alias("rank"), F.col("id").alias(id_col), "score").where(F.col("rank") <= k)
