"""Benchmark passages in training text, found through a positional inverted index.

A test item matches where ten consecutive words of it (all words of a shorter item) stand in a
document.  Each such window is looked up by its rarest word only: the index holds the places of
these words in the documents, each with the words around it.  From there the other words of the
window are compared at their offsets, which gives exact phrases and, with some slack, near ones.

Everything runs as DataFrame expressions.  The driver only sees a bitmap of fixed size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.columns import ascii_lower, free_name
from larder.session import stored

#: Everything in ASCII but letters and digits separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The bitmap that passes over unrelated words has this many 64-bit cells.
BITMAP_CELLS = 4096


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the words of a text in order, A-Z in lower case; empty for null."""
    words = F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _slots(word: Column) -> list[Column]:
    """Two bit numbers of a word hash."""
    return [F.shiftrightunsigned(word, shift).bitwiseAND(F.lit(BITMAP_CELLS * 64 - 1)) for shift in (0, 32)]


def may_be_among(words: DataFrame):
    """A test for word hashes that always holds for those in column ``word`` and rarely for others."""
    slots = words.select(F.explode(F.array(*_slots(F.col("word")))).alias("slot")).distinct()
    cells = slots.groupBy(F.shiftright("slot", 6).alias("cell")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("slot").bitwiseAND(F.lit(63)).cast("int"))).alias("bits")
    )
    bitmap = [0] * BITMAP_CELLS
    for cell, bits in cells.collect():
        bitmap[cell] = bits
    # The smallest number has no literal of its own.
    bits = F.expr("array(" + ", ".join(f"{x}L" if x > -(1 << 63) else f"(-{(1 << 63) - 1}L - 1L)" for x in bitmap) + ")")

    def is_set(slot: Column) -> Column:
        cell = F.get(bits, F.shiftright(slot, 6).cast("int"))
        bit = slot.bitwiseAND(F.lit(63)).cast("int")
        return F.call_function("shiftright", cell, bit).bitwiseAND(F.lit(1)) == 1

    return lambda word: reduce(Column.__and__, map(is_set, _slots(word)))


def _around(words: Column, place: Column, reach: int) -> tuple[Column, Column]:
    """The ``reach`` words before a place, nearest first, and those after it (places count from 0)."""
    first = F.greatest(place - reach, F.lit(0))
    return F.reverse(F.slice(words, first + 1, place - first)), F.slice(words, place + 2, reach)


def _item_anchors(items: DataFrame, frequency: DataFrame, window: int) -> DataFrame:
    """The rarest word of every window of every item, with the item's words around it."""
    every = items.select("item_row", F.posexplode("words").alias("place", "word"), F.size("words").alias("n"))
    ahead = Window.partitionBy("item_row").orderBy("place").rowsBetween(0, window - 1)
    rarest = F.min(F.struct(F.coalesce("documents", F.lit(0)).alias("documents"), "place")).over(ahead)
    anchors = (
        every.join(frequency, "word", "left")
        .select("item_row", "place", "n", rarest["place"].alias("anchor"))
        .where((F.col("place") == 0) | (F.col("place") <= F.col("n") - window))
        .select("item_row", "anchor")
        .distinct()
    )
    before, after = _around(F.col("words"), F.col("anchor"), window - 1)
    return anchors.join(items, "item_row").select(
        "item_id",
        F.get("words", F.col("anchor")).alias("word"),
        before.alias("item_before"),
        after.alias("item_after"),
        F.least(F.size("words"), F.lit(window)).alias("needed"),
    )


def _run(text: Column, item: Column, slop: int) -> Column:
    """How many of the item's words, from the first on, stand in the text at most ``slop`` places off."""
    off = F.transform(
        item,
        lambda word, i: ~F.coalesce(
            F.array_contains(F.slice(text, F.greatest(i + 1 - slop, F.lit(1)), F.least(i + 1 + slop, F.lit(2 * slop + 1))), word)
            if slop
            else F.get(text, i) == word,
            F.lit(False),
        ),
    )
    first_off = F.array_position(off, True)
    return F.when(first_off == 0, F.size(item)).otherwise(first_off - 1).cast("int")


def index_and_match(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Documents with their word counts, and every match of an item's window in them.

    The first table has a row per input row: ``row`` (a number of its own), the id and ``n_words``.
    The second has ``row``, ``item_id``, ``first`` and ``last`` (the matching words' places, from 0)
    and ``exact``: true for a phrase, false where words are up to ``slop`` places off.

    Null and empty texts have no words and match nothing, nor do items without words.  Repeated
    rows and ids each count by themselves.  Other columns are not read.
    """
    items = stored(
        items.select(
            F.monotonically_increasing_id().alias("item_row"),
            F.col(item_id_col).alias("item_id"),
            word_hashes(F.col(item_text_col)).alias("words"),
        ).where(F.size("words") > 0),
        "test-items",
    )
    test_words = items.select(F.explode("words").alias("word")).distinct()
    tokenized = docs.select(F.col(id_col).alias("id"), word_hashes(F.col(text_col)).alias("words"))
    tested = may_be_among(test_words)
    frequency = (
        tokenized.select(F.explode(F.filter(F.array_distinct("words"), tested)).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("documents"))
    )
    anchors = stored(_item_anchors(items, test_words.join(frequency, "word"), window), "rarest-words")

    anchored = may_be_among(anchors.select("word"))
    reach = window - 1
    places = F.filter(
        F.transform("words", lambda word, i: F.when(anchored(word), i)), lambda place: place.isNotNull()
    )

    def posting(place: Column) -> Column:
        before, after = _around(F.col("words"), place, reach + slop)
        return F.struct(
            place.alias("place"), F.get("words", place).alias("word"), before.alias("before"), after.alias("after")
        )

    index = stored(
        tokenized.select("id", "words", places.alias("places")).select(
            F.monotonically_increasing_id().alias("row"),
            "id",
            F.size("words").alias("n_words"),
            F.transform("places", posting).alias("postings"),
        ),
        "word-index",
    )
    found = index.select("row", F.explode("postings").alias("posting")).select("row", "posting.*").join(anchors, "word")
    runs = []
    for exact, off in ((True, 0), (False, slop)):
        left, right = _run(F.col("before"), F.col("item_before"), off), _run(F.col("after"), F.col("item_after"), off)
        runs.append(F.struct(F.lit(exact).alias("exact"), left.alias("left"), right.alias("right")))
    matches = (
        found.select("row", "item_id", "place", "needed", F.explode(F.array(*runs[: 2 if slop else 1])).alias("run"))
        .where("run.left + run.right + 1 >= needed")
        .select(
            "row",
            "item_id",
            (F.col("place") - F.col("run.left")).alias("first"),
            (F.col("place") + F.col("run.right")).alias("last"),
            "run.exact",
        )
    )
    return index.select("row", F.col("id").alias(id_col), "n_words"), matches


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 2, **columns: str) -> DataFrame:
    """How much of each document is test material: one row per input row.

    Columns: the id, ``n_words``, ``n_hit`` (words inside an exact match), ``item_ids`` (items with
    exact matches, sorted as strings) and ``near_item_ids`` (items that match only nearly).
    Items without an id mark words as hit but cannot be listed.  See ``index_and_match``.
    """
    documents, matches = index_and_match(docs, items, window, slop, **columns)
    matches = stored(matches.distinct(), "matches")
    so_far = Window.partitionBy("row").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.coalesce(F.max("last").over(so_far) + 1, F.lit(0)), "first")
    hit = (
        matches.where("exact")
        .select("row", "first", "last")
        .distinct()
        .select("row", F.greatest(F.col("last") - covered + 1, F.lit(0)).alias("words"))
        .groupBy("row")
        .agg(F.sum("words").alias("n_hit"))
    )
    name = F.col("item_id").cast("string")
    listed = matches.groupBy("row").agg(
        F.array_sort(F.collect_set(F.when(F.col("exact"), name))).alias("item_ids"),
        F.array_sort(F.collect_set(name)).alias("any_ids"),
    )
    none = F.array().cast("array<string>")
    return documents.join(listed.join(hit, "row", "left"), "row", "left").select(
        *(c for c in documents.columns if c != "row"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", none).alias("item_ids"),
        F.coalesce(F.array_except("any_ids", "item_ids"), none).alias("near_item_ids"),
    )


def keep_uncontaminated(
    docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` without any exact match, repeated ones and those without an id included."""
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64(id_col, text_col))
    documents, matches = index_and_match(keyed, items, window, 0, id_col=key, text_col=text_col)
    hit = stored(documents.join(matches, "row", "left_semi").select(key).distinct(), "contaminated")
    return keyed.join(hit, key, "left_anti").drop(key)
