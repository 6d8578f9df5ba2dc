"""Connected components of a large graph by alternating star contractions.

Each pass links every node's neighbours to the smallest node it knows, first the larger neighbours,
then the smaller ones, until the graph is a set of stars.  The number of passes grows with the
logarithm of the component size, not with the longest path.  A node with a great many neighbours
is the skewed side of an ordinary join, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import stored


def _smallest_neighbour(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.min("b").alias("low"))


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _smallest_neighbour(both).select("a", F.least("a", "low").alias("low"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _link_smaller(edges: DataFrame) -> DataFrame:
    low = _smallest_neighbour(edges)
    moved = edges.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b")))


def _state(edges: DataFrame):
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """Root of every linked node: columns ``node`` and ``root`` (the component's smallest node).

    ``edges`` holds two columns of node numbers in any order; repeated pairs, loops and nulls are
    allowed and change nothing.  Nodes without a link to another node have no row.
    """
    one, two = edges.columns
    edges = (
        edges.select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b"))
        .where(F.col(one).isNotNull() & F.col(two).isNotNull() & (F.col("a") > F.col("b")))
        .distinct()
    )
    edges = stored(edges, "edges")
    state = _state(edges)
    while state[0]:
        edges = stored(_link_smaller(_link_larger(edges).distinct()).distinct(), "edges")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
