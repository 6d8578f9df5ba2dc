"""Made-up documents for the tests of the text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key long, words string"


def prose(seed: int, words: int, alphabet: str = "abcdefgh") -> str:
    """Random words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(words))


def odd_documents(spark):
    """Nulls in every column, empty and long texts, repeated rows and ids, and names that operators use inside."""
    long_text = prose(1, 30_000)
    rows = [
        (1, "Plain words here.", "en", "a", 17, 5, "x"),
        (1, "Plain words here.", "en", "a", 17, 5, "x"),
        (1, "Another text of the same id.", None, "a", None, None, None),
        (None, "No id at all.", "en", None, 13, 1, "y"),
        (None, None, None, None, None, None, None),
        (2, "", "en", "b", 0, 2, "z"),
        (3, None, "fr", "b", 0, 2, "z"),
        (4, " \n\t ", "fr", "b", 4, 2, "z"),
        (5, "12 34 ;;; \U0001f600", "fr", "b", 12, 2, "z"),
        (6, long_text, "de", "c", len(long_text), 2, "z"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
