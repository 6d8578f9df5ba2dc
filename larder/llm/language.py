"""Language identification with error-correcting output codes.

Every language has a codeword of bits that differs from every other in about half of them.  Each bit
has its own classifier of character trigrams, which tells the languages with the bit set from the
rest.  A text gets the language whose codeword loses least against all classifiers, weighted by how
far each can be trusted, so that some wrong bits do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from larder.llm.columns import sample_per_label
from larder.session import ship_library

SLOT_BITS = 16
UNDETERMINED = "und"
BYTES_AT_ONCE = 1 << 20


def trigram_slots(text: str) -> Iterator[np.ndarray]:
    """Hash slots of the byte trigrams of a whole text in lower case, in parts of bounded size."""
    data = np.frombuffer(f" {text.lower()} ".encode(), dtype=np.uint8)
    for start in range(0, len(data) - 2, BYTES_AT_ONCE):
        part = data[start : start + BYTES_AT_ONCE + 2].astype(np.uint32)
        code = (part[:-2] << 16) | (part[1:-1] << 8) | part[2:]
        yield (code * np.uint32(2654435761)) >> np.uint32(32 - SLOT_BITS)


def codewords(count: int) -> np.ndarray:
    """One row of +1 and -1 per language: rows of a Hadamard matrix without its constant columns."""
    size = 4
    while size < 2 * count:
        size *= 2
    numbers = np.arange(size)
    rows = 1 - 2 * (np.bitwise_count(numbers[1 : count + 1, None] & numbers[None, :]).astype(np.int64) % 2)
    return rows[:, np.abs(rows.sum(axis=0)) < count] if count > 1 else rows[:, :1]


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords, each bit's trigram weights and the trust in each bit."""

    languages: list[str] = field(default_factory=list)
    codes: np.ndarray = field(default_factory=lambda: np.empty((0, 0)))
    weights: np.ndarray = field(default_factory=lambda: np.empty((0, 0)))
    trust: np.ndarray = field(default_factory=lambda: np.empty(0))

    def margins(self, text: str) -> np.ndarray:
        """Mean weight of the text's trigrams for each bit: above 0, the bit is likely set."""
        total, count = np.zeros(self.weights.shape[1]), 0
        for slots in trigram_slots(text):
            total += self.weights[slots].sum(axis=0, dtype=np.float64)
            count += len(slots)
        return total / max(count, 1)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence (0 to 1) and whether a second language is nearly as close."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        agreement = self.codes * (self.margins(text) * self.trust)
        losses = np.logaddexp(0, -agreement).sum(axis=1)
        chances = np.exp(losses.min() - losses)
        chances /= chances.sum()
        best = int(np.argmin(losses))
        rest = np.delete(chances, best)
        return self.languages[best], float(chances[best]), bool(len(rest) and rest.max() > 0.5 * chances[best])


def _count_trigrams(docs: pd.DataFrame) -> pd.DataFrame:
    counts = np.zeros(1 << SLOT_BITS, dtype=np.int64)
    for text in docs["text"]:
        for slots in trigram_slots(text):
            counts += np.bincount(slots, minlength=len(counts))
    return pd.DataFrame({"lang": [docs["lang"].iloc[0]], "counts": [counts.tobytes()]})


def train_language(
    docs: DataFrame, lang: str = "lang", id_col: str = "doc_id", text_col: str = "text", documents_per_language: int = 2000
) -> LanguageModel:
    """Learn from the rows of ``docs`` that have an id, a language and a text.

    At most ``documents_per_language`` whole texts of each language are used, chosen by a hash of the
    id; every language counts the same.  Without such rows the model knows no language.
    """
    ship_library(docs.sparkSession)
    labelled = docs.select(F.col(id_col).alias("id"), F.col(lang).cast("string").alias("label"))
    labelled = labelled.where(F.col("id").isNotNull() & F.col("label").isNotNull())
    chosen = sample_per_label(labelled, docs, id_col, text_col, documents_per_language)
    found = chosen.select(F.col("label").alias("lang"), "text").groupBy("lang")
    found = sorted(found.applyInPandas(_count_trigrams, "lang string, counts binary").collect())
    if not found:
        return LanguageModel()
    counts = np.stack([np.frombuffer(row.counts, dtype=np.int64) for row in found]).astype(np.float64)
    rates = (counts + 0.1) / (counts + 0.1).sum(axis=1, keepdims=True)
    codes = codewords(len(found))
    weights = np.empty((1 << SLOT_BITS, codes.shape[1]), dtype=np.float32)
    for bit in range(codes.shape[1]):
        inside = codes[:, bit] > 0
        one, two = (rates[side].mean(axis=0) if side.any() else rates.mean(axis=0) for side in (inside, ~inside))
        weights[:, bit] = np.log(one) - np.log(two)
    # What each language's own text yields on average tells how far a bit's margin can be trusted.
    typical = np.abs((rates @ weights) * codes).min(axis=0)
    trust = 4 / np.maximum(typical, 0.05)
    return LanguageModel([row.lang for row in found], codes, weights, trust)


def detect_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang``, ``score`` and ``ambiguous`` for each whole text.

    A text that is null or has no letter is ``und`` with score 0."""

    @pandas_udf("lang string, score double, ambiguous boolean")
    def apply(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame([model.predict(text) for text in part], columns=["lang", "score", "ambiguous"])

    return apply(text)
