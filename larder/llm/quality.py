"""Text quality by compression: which text compresses better beside good or bad examples?

Two zstandard dictionaries are built from texts labelled good and bad.  Every whole text is compressed
with each, piece by piece, so that the dictionary counts throughout a long text.  The difference of
the two sizes, divided by the text's own size, becomes the probability of the good label.  A short
text says little, so its difference is drawn towards that of a typical text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from larder.llm.columns import sample_per_label
from larder.session import ship_library

LEVEL = 3
PIECE = 2048
DICTIONARY_BYTES = 112_640
#: A typical text counts as much as this many bytes of the text itself.
TYPICAL_BYTES = 200


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries, what the good one saves per byte of a typical text, and slope and intercept of the
    calibration.  Without dictionaries every text is good."""

    good: bytes = b""
    bad: bytes = b""
    typical: float = 0.0
    slope: float = 0.0
    intercept: float = 30.0

    def savings(self, texts: list[str | None]) -> np.ndarray:
        """Bytes that the good examples save over the bad ones; 0 for empty texts."""
        if not self.good or not self.bad:
            return np.zeros(len(texts))
        compressors = []
        for data in (self.bad, self.good):
            dictionary = zstandard.ZstdCompressionDict(data)
            dictionary.precompute_compress(level=LEVEL)
            compressors.append(
                zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False)
            )
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            data = text.encode() if text else b""
            if data:
                pieces = [data[at : at + PIECE] for at in range(0, len(data), PIECE)]
                bad, good = (sum(len(c.compress(piece)) for piece in pieces) for c in compressors)
                out[i] = bad - good
        return out

    def scores(self, texts: list[str | None]) -> np.ndarray:
        sizes = np.array([len(text.encode()) if text else 0 for text in texts])
        difference = _per_byte(self.savings(texts), sizes, self.typical)
        return 1 / (1 + np.exp(-np.clip(self.slope * difference + self.intercept, -30, 30)))


def _per_byte(savings: np.ndarray, sizes: np.ndarray, typical: float) -> np.ndarray:
    return (savings + TYPICAL_BYTES * typical) / (sizes + TYPICAL_BYTES)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a one-dimensional logistic regression, slightly drawn to zero."""
    scale = x.std() or 1.0
    design = np.stack([x / scale, np.ones_like(x)], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (p - y) + 0.1 * weights
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), gradient)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0] / scale), float(weights[1])


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    documents_per_label: int = 8000,
    pieces_per_label: int = 4000,
) -> QualityModel:
    """Learn from ``labels``, which say of documents whether they are good (1) or bad (0).

    At most ``documents_per_label`` documents of each label are used, chosen by a hash of the id.
    Half of them give the dictionaries, up to ``pieces_per_label`` pieces of 2,048 characters per label;
    the other half gives the calibration, in which labels weigh as often as they occur.  Other labels,
    and rows without an id or a text, are left out.  Without texts of both labels, or with too few for
    a dictionary, the model has nothing against any text and scores all of them 1.
    """
    ship_library(docs.sparkSession)
    labelled = labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
    labelled = labelled.where(F.col("label").isin(0, 1) & F.col("id").isNotNull())
    counts = dict(labelled.groupBy("label").count().collect())
    chosen = sample_per_label(labelled, docs, id_col, text_col, documents_per_label)
    # By the text, so that copies of one document do not stand on both sides.
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(PIECE))
    order = Window.partitionBy("label").orderBy(F.xxhash64("text"), "text")
    pieces = (
        chosen.where(half == 0)
        .select("label", F.explode(F.transform(starts, lambda at: F.substring(F.col("text"), at, PIECE))).alias("text"))
        .select("label", "text", F.row_number().over(order).alias("place"))
        .where(F.col("place") <= pieces_per_label)
        .collect()
    )
    samples = {k: [row.text.encode() for row in pieces if row.label == k] for k in (0, 1)}
    try:
        bad, good = (zstandard.train_dictionary(DICTIONARY_BYTES, samples[k], level=LEVEL).as_bytes() for k in (0, 1))
    except (zstandard.ZstdError, ValueError):
        return QualityModel()
    saved = _column(F.col("text"), QualityModel(good, bad).savings).alias("saved")
    rows = chosen.where(half == 1).select("label", F.octet_length("text").alias("size"), saved).toPandas()
    if rows["label"].nunique() < 2:
        return QualityModel()
    size, saved, y = rows["size"].to_numpy(), rows["saved"].to_numpy(), rows["label"].to_numpy()
    # The samples may be cut to other shares than the labels have among all rows.
    weight = np.where(y == 1, counts[1] / (y == 1).sum(), counts[0] / (y == 0).sum())
    typical = float(np.average(saved / size, weights=weight))
    slope, intercept = _logistic(_per_byte(saved, size, typical), y)
    shift = np.log(counts[1] / counts[0]) - np.log((y == 1).sum() / (y == 0).sum())
    return QualityModel(good, bad, typical, slope, intercept + float(shift))


def _column(text: Column, function) -> Column:
    @pandas_udf("double")
    def apply(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(function(part.tolist()))

    return apply(text)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability, from 0 to 1, that a whole text is good.  Null and empty texts get the score of a
    typical text."""
    return _column(text, model.scores)
