"""From raw documents to packed training sequences, in five steps.

Each step takes the documents that the one before it kept and reads all of them.  ``run`` applies
them in order, with the documents stored between two steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.contamination import keep_uncontaminated
from larder.llm.line_frequency import drop_boilerplate
from larder.llm.packing import pack_documents
from larder.llm.quality import quality_score
from larder.llm.queries import GOOD_FROM, SEQUENCE_WORDS, labelled_quality_model, with_packing_columns
from larder.llm.simhash import keep_one_of_each
from larder.session import stored
from larder.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return docs.where(quality_score(F.col("text"), labelled_quality_model(spark, tables_dir)) >= GOOD_FROM)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that stand on many pages of a source, and count characters anew."""
    cut = drop_boilerplate(docs).select(docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return keep_uncontaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document in a training sequence."""
    return pack_documents(with_packing_columns(docs), SEQUENCE_WORDS)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_boilerplate),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All steps over the stored documents: where each kept document stands in the sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = stored(step(spark, docs, tables_dir), name.replace(" ", "-").lower())
    return STAGES[-1][1](spark, docs, tables_dir)
