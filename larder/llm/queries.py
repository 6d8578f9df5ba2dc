"""Text and vector operators applied to stored tables: ``job(spark, tables_dir)`` returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.chat import render_perspectives
from larder.llm.columns import held_out, row_digest
from larder.llm.contamination import contamination
from larder.llm.jaccard_join import similar_documents
from larder.llm.language import detect_language, train_language
from larder.llm.licenses import scan_licences
from larder.llm.line_frequency import drop_boilerplate
from larder.llm.merkle import fold_proof, merkle_manifest
from larder.llm.neighbours import nearest_neighbours
from larder.llm.packing import pack_documents
from larder.llm.quality import QualityModel, quality_score, train_quality
from larder.llm.simhash import near_duplicates
from larder.llm.token_store import read_tokens, write_tokens
from larder.llm.whitening import fit_whitening, whitened
from larder.session import scratch_path
from larder.sources.tables import read_table

#: From this probability on, a text counts as good.
GOOD_FROM = 0.7
#: A source comes once in a sequence, so longer ones would stay half empty where one source is large.
SEQUENCE_WORDS = 1024


def licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that the documents name or quote."""
    return scan_licences(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents as compressed token files, read back: place, length and checksum of each one's ids.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; it defaults to the environment's TOKENIZER_DIR."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = scratch_path(spark, "tokens")
    write_tokens(read_table(spark, tables_dir, "documents"), path, tokenizer)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as training text from each participant's side."""
    return render_perspectives(read_table(spark, tables_dir, "conversations"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without lines that stand on many pages of their source."""
    return drop_boilerplate(read_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in passages of the benchmark, and in which items."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "near_item_ids",
    )


def with_packing_columns(docs: DataFrame) -> DataFrame:
    """Id, source, length in words and group of equal texts (case and white space aside)."""
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"), "")
    docs = docs.select("doc_id", "source", words.alias("words"))
    return docs.select("doc_id", "source", F.size("words").alias("length"), F.xxhash64("words").alias("duplicates"))


def with_near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Like ``with_packing_columns``, but near duplicates form one group as well."""
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"), "")
    # Joined words have the same fingerprint wherever the words are equal.
    docs = docs.select("doc_id", "source", F.size(words).alias("length"), F.array_join(words, " ").alias("text"))
    groups = near_duplicates(docs).groupBy("row_key").agg(F.min("root").alias("duplicates"))
    keyed = docs.select("doc_id", "source", "length", F.xxhash64("doc_id", "text").alias("row_key"))
    return keyed.join(groups, "row_key").drop("row_key")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in training sequences of ``SEQUENCE_WORDS`` words, near duplicates apart."""
    return pack_documents(with_near_duplicate_groups(read_table(spark, tables_dir, "documents")), SEQUENCE_WORDS)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_language(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), detect_language(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), "found.ambiguous"
    )


def labelled_quality_model(spark: SparkSession, tables_dir: str) -> QualityModel:
    """A quality model from the labelled documents that are not held out."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    return train_quality(read_table(spark, tables_dir, "documents"), labels)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, from 0 to 1, and whether it counts as good."""
    model = labelled_quality_model(spark, tables_dir)
    docs = read_table(spark, tables_dir, "documents")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a Merkle tree, and whether its proof uncovers lost line breaks.

    The check treats documents with an even crc32 of their id as if their line breaks had gone."""
    docs = read_table(spark, tables_dir, "documents")

    def digest(text: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    stripped = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0) & F.col("text").contains("\n")
    found = F.when(stripped, digest(F.translate("text", "\n", ""))).otherwise(F.col("leaf"))
    leaves = docs.withColumn("leaf", digest(F.col("text"))).select("doc_id", "source", "leaf", found.alias("found_leaf"))
    manifest = merkle_manifest(leaves, "leaf", "source", "doc_id")
    siblings = F.array_join(F.transform("proof", lambda run: F.concat(run.left, run.right)), "")
    checked = manifest.withColumn("folded_root", fold_proof(F.col("found_leaf"), F.col("proof")))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share at least nine tenths of their three-word shingles, as groups."""
    return similar_documents(read_table(spark, tables_dir, "documents"), percent=90, shingle=3)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's values on the first four whitened components."""
    vectors = read_table(spark, tables_dir, "embeddings")
    model = fit_whitening(vectors)
    if model is None:
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], schema)
    found = vectors.select("vec_id", whitened(F.col("embedding"), model).alias("found")).where("found IS NOT NULL")
    found = found.select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened"))
    explained = F.array(*(F.lit(float(share)) for share in model.explained))
    return found.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.element_at(explained, F.col("place") + 1).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
