import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from larder.sources.tables import read_table
from tests.llm.rows import no_documents, odd_documents


@pytest.mark.parametrize("name, step", corpus_pipeline.STAGES[:-1])
def test_steps_keep_the_columns_and_survive_odd_rows(spark, sf_small, name, step):
    for docs in (odd_documents(spark), no_documents(spark)):
        kept = step(spark, docs, sf_small)
        assert kept.columns == docs.columns and kept.count() <= docs.count()


def test_documents_are_packed_once(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    packed = corpus_pipeline.run(spark, odd_dir)
    lengths = packed.groupBy("sequence").agg(F.sum("length").alias("length"))
    assert lengths.agg(F.max("length")).first()[0] <= corpus_pipeline.SEQUENCE_WORDS
    assert packed.select("doc_id").subtract(docs.select("doc_id")).isEmpty()
    assert 0.6 * docs.count() < packed.select("doc_id").distinct().count() < docs.count()
    assert packed.groupBy("doc_id", "piece").count().where("count > 1").isEmpty()
