"""Token ids of documents in compressed files, in ascending id order, and back.

A file row is a block of consecutive documents: their ids and token counts, and their token ids as
Re-Pair symbols with the block's own rules and expansion lengths (see ``grammar``).  Blocks hold a
bounded number of tokens, unless one document alone has more, and each can be read by itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm import grammar
from larder.session import ship_library

END = 0
BLOCK_TOKENS = 1 << 20
TEXTS_AT_ONCE = 64


def _block(number: int, ids: list, counts: list[int], tokens: np.ndarray, first_free: int, schema: pa.Schema) -> pa.RecordBatch:
    symbols, rules = grammar.compress(tokens, first_free, END)
    sizes = grammar.lengths(rules, first_free)
    values = [number, ids, counts, len(tokens), first_free, symbols.tobytes(), rules.tobytes(), sizes.tobytes()]
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema, strict=True)], schema=schema)


def write_tokens(
    docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", plain_text: bool = False
) -> None:
    """Encode every whole text, end it with id 0 and write all blocks to ``path``.

    ``tokenizer_file`` must be readable on the driver.  A null text counts as empty and so has only
    the end id.  Rows without an id come first; repeated rows are all written.  An empty table writes
    no block.  Strings that name a special token become that token, or ordinary text with ``plain_text``.
    """
    spark = docs.sparkSession
    ship_library(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    id_type = docs.schema[id_col].dataType
    blocks = T.StructType(
        [
            T.StructField("block", T.LongType()),
            T.StructField("ids", T.ArrayType(id_type)),
            T.StructField("counts", T.ArrayType(T.LongType())),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("first_rule", T.LongType()),
            T.StructField("symbols", T.BinaryType()),
            T.StructField("rules", T.BinaryType()),
            T.StructField("sizes", T.BinaryType()),
        ]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from pyspark.sql.pandas.types import to_arrow_schema
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition.value)
        tokenizer.encode_special_tokens = plain_text
        first_free, schema = tokenizer.get_vocab_size(), to_arrow_schema(blocks)
        number = TaskContext.get().partitionId() << 32
        ids, counts, parts, total = [], [], [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(start, TEXTS_AT_ONCE)
                texts = [text or "" for text in rows.column(1).to_pylist()]
                for doc_id, found in zip(rows.column(0).to_pylist(), tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
                    tokens = np.array([*found.ids, END], dtype=np.uint32)
                    if total and total + len(tokens) > BLOCK_TOKENS:
                        yield _block(number, ids, counts, np.concatenate(parts), first_free, schema)
                        number, ids, counts, parts, total = number + 1, [], [], [], 0
                    ids.append(doc_id)
                    counts.append(len(tokens))
                    parts.append(tokens)
                    total += len(tokens)
        if total:
            yield _block(number, ids, counts, np.concatenate(parts), first_free, schema)

    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    ordered.mapInArrow(encode, blocks).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Every document of the files: its id, ``start`` (ids of all documents before it), ``n_tokens``
    (with the end id) and ``tokens``, the ids as little-endian unsigned 32-bit integers."""
    ship_library(spark)
    blocks = spark.read.parquet(path)
    part = F.shiftright("block", 32)
    parts = blocks.groupBy(part.alias("part")).agg(F.sum("n_tokens").alias("part_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start"))
    before = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        blocks.select("block", part.alias("part"), "n_tokens")
        .withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
        .join(parts, "part")
        .select("block", (F.col("part_start") + F.col("before")).alias("block_start"))
    )
    documents = T.StructType(
        [
            T.StructField(id_col, blocks.schema["ids"].dataType.elementType),
            T.StructField("start", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("tokens", T.BinaryType()),
        ]
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(documents)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                rules = np.frombuffer(row["rules"], dtype=np.uint32).reshape(-1, 2)
                tokens = grammar.expand(np.frombuffer(row["symbols"], dtype=np.uint32), rules, row["first_rule"])
                ends = np.cumsum(row["counts"])
                starts = ends - row["counts"]
                data = memoryview(tokens.astype("<u4", copy=False)).cast("B")
                columns = [
                    row["ids"],
                    starts + row["block_start"],
                    row["counts"],
                    [bytes(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)],
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return blocks.join(starts, "block").mapInArrow(decode, documents)
