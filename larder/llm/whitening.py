"""Whitening of vectors by bit-sliced scatter matrices.

Vectors become whole numbers, ``floor(scale * entry)``.  Each block of rows is shifted so that its
smallest entry per dimension is 0 and cut into bit planes: one word holds one bit of 64 rows.  The
set bits that two planes share, weighted by the planes' places, add up to the exact product of two
dimensions.  Blocks are added and centred as whole numbers, so nothing is lost before the
eigenvectors are computed.  Only sums whose number depends on the vectors' length reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from larder.session import ship_library, stored

#: Sums travel in four parts of this many bits, as they can exceed a long.
PART_BITS = 40


class Whitening(NamedTuple):
    """What whitening needs to know about the distinct vectors it was fitted on."""

    scale: int
    rows: int  # distinct vectors
    sums: list[int]  # of each dimension
    variances: np.ndarray  # along the components, falling
    components: np.ndarray  # one unit vector per column
    explained: np.ndarray  # share of the whole variance
    identity_error: float = 0.0  # how far the covariance of the whitened vectors is from the identity, at most


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * entry)`` of every entry; null if the vector is null, empty or holds a null or
    non-finite entry.  Entries beyond a long are held at its bounds."""
    numbers = vector.cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when((F.size(numbers) > 0) & finite, F.transform(numbers, lambda x: F.floor(x * float(scale))))


def scatter(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of each column and of the products of any two columns (as Python numbers)."""
    rows, size = block.shape
    low = block.min(axis=0)
    shifted = (block - low).view(np.uint64)  # wraps to the right distance even across a long's range
    bits = int(shifted.max()).bit_length()
    padded = np.zeros((-rows % 64 + rows, size), dtype=np.uint8)
    planes = np.empty((bits, size, len(padded) // 64), dtype=np.uint64)
    for bit in range(bits):
        padded[:rows] = (shifted >> np.uint64(bit)) & np.uint64(1)
        planes[bit] = np.ascontiguousarray(np.packbits(padded, axis=0).T).view(np.uint64)
    weights = np.array([1 << bit for bit in range(bits)], dtype=object)
    sums = (np.bitwise_count(planes).sum(axis=2, dtype=np.int64).astype(object) * weights[:, None]).sum(axis=0)
    sums = sums if bits else np.zeros(size, dtype=object)
    products = np.zeros((size, size), dtype=object)
    for one in range(size):
        for bit in range(bits):
            shared = np.bitwise_count(planes[:, one:] & planes[bit, one]).sum(axis=2, dtype=np.int64)
            products[one, one:] += (shared.astype(object) * weights[:, None]).sum(axis=0) << bit
        products[one:, one] = products[one, one:]
    # Undo the shift.
    low = low.astype(object)
    cross = np.outer(low, sums)
    return sums + rows * low, products + cross + cross.T + rows * np.outer(low, low)


def _summed(numbers: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, sums and products over all rows of the one column ``numbers``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums, products = 0, 0, 0
        for batch in batches:
            if batch.num_rows:
                block = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                more = scatter(block)
                rows, sums, products = rows + batch.num_rows, sums + more[0], products + more[1]
        if rows:
            # Row 0 and column 0 hold the number of rows and the sums.
            table = np.block([[np.array([[rows]], dtype=object), sums[None, :]], [sums[:, None], products]])
            one, two = np.triu_indices(len(table))
            values, mask = table[one, two], (1 << PART_BITS) - 1
            parts = [[int(v) >> (PART_BITS * i) & mask for v in values] for i in range(3)]
            parts.append([int(v) >> (PART_BITS * 3) for v in values])
            yield pa.RecordBatch.from_arrays(
                [pa.array(one, pa.int32()), pa.array(two, pa.int32()), *(pa.array(p, pa.int64()) for p in parts)],
                names=["one", "two", "p0", "p1", "p2", "p3"],
            )

    sums = numbers.mapInArrow(blocks, "one int, two int, p0 long, p1 long, p2 long, p3 long").groupBy("one", "two")
    found = sums.agg(*(F.sum(f"p{i}").alias(f"p{i}") for i in range(4))).collect()
    size = 1 + max((r.two for r in found), default=0)
    table = np.zeros((size, size), dtype=object)
    for r in found:
        table[r.one, r.two] = table[r.two, r.one] = sum(r[f"p{i}"] << (PART_BITS * i) for i in range(4))
    return table[0, 0], table[0, 1:], table[1:, 1:]


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 4, scale: int = 256) -> Whitening | None:
    """Learn the first ``components`` directions of variance, each distinct vector counting once.

    Null and empty vectors and those with a null or non-finite entry take no part.  Vectors of
    different lengths have no common covariance: the most frequent length counts, the longer one of
    equals.  Directions without variance are left out.  None if no vector is left.
    """
    ship_library(vectors.sparkSession)
    numbers = vectors.select(whole_numbers(F.col(vector_col), scale).alias("numbers")).where("numbers IS NOT NULL")
    distinct = stored(numbers.distinct(), "whole-vectors")
    lengths = distinct.groupBy(F.size("numbers").alias("length")).count()
    usual = lengths.agg(F.max_by("length", F.struct("count", "length"))).first()[0]
    if usual is None:
        return None
    rows, sums, products = _summed(distinct.where(F.size("numbers") == usual))
    centred = rows * products - np.outer(sums, sums)
    # Whole numbers divide with a single rounding.
    covariance = np.array([[value / rows**2 for value in line] for line in centred], dtype=np.float64)
    values, directions = np.linalg.eigh(covariance)
    kept = [i for i in range(usual - 1, -1, -1) if values[i] > usual * np.finfo(float).eps * values[-1]][:components]
    whole = int(np.trace(centred)) / rows**2
    model = Whitening(scale, rows, [int(s) for s in sums], values[kept], directions[:, kept], values[kept] / (whole or 1.0))
    return model._replace(identity_error=_identity_error(distinct, model))


def _projected(numbers: Column, model: Whitening) -> Column:
    means = [divmod(total, model.rows) for total in model.sums]
    length, rows = len(means), model.rows
    directions = model.components / np.sqrt(model.variances)

    @pandas_udf("whitened array<double>, deviation decimal(38,0)")
    def project(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if part.empty:
                yield pd.DataFrame({"whitened": [], "deviation": []})
                continue
            numbers = np.stack([row if row is not None else np.zeros(length, dtype=np.int64) for row in part])
            widest = max(abs(int(numbers.max())), abs(int(numbers.min()))) + max(abs(whole) for whole, _ in means) + 1
            if widest * max(widest, rows) * length >= 1 << 62:
                numbers = numbers.astype(object)
            whole, rest = (np.array(values, dtype=numbers.dtype) for values in zip(*means, strict=True))
            away = numbers - whole  # the number less its mean is away - rest / rows
            squares, mixed = (away * away).sum(axis=1), (away * rest).sum(axis=1)
            constant = sum(r * r for _, r in means)
            deviation = [rows * rows * int(s) - 2 * rows * int(m) + constant for s, m in zip(squares, mixed, strict=True)]
            scores = (away.astype(np.float64) - np.array([r / rows for _, r in means])) @ directions
            yield pd.DataFrame({"whitened": list(scores), "deviation": [Decimal(d) if d < 10**38 else None for d in deviation]})

    usable = numbers.isNotNull() & (F.size(numbers) == length)
    return F.when(usable, project(F.when(usable, numbers)))


def _identity_error(distinct: DataFrame, model: Whitening) -> float:
    scores = distinct.select(_projected(F.col("numbers"), model).getField("whitened").alias("s"))
    pairs = [(i, j) for i in range(len(model.variances)) for j in range(i + 1)]
    if not pairs:
        return 0.0
    found = scores.agg(*(F.covar_pop(F.col("s")[i], F.col("s")[j]) for i, j in pairs)).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs, strict=True))


def whitened(vector: Column, model: Whitening) -> Column:
    """Struct of ``whitened``, the vector's value on each component in standard deviations, and
    ``deviation``, the exact sum over dimensions of ``(rows * number - sum)^2``.

    Null for vectors that take no part.  A deviation of more than 38 digits is null."""
    return _projected(whole_numbers(vector, model.scale), model)
