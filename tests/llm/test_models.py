import random

import numpy as np
from pyspark.sql import functions as F

from larder.llm.columns import sample_per_label
from larder.llm.language import LanguageModel, codewords, detect_language, train_language
from larder.llm.quality import quality_score, train_quality
from tests.llm.rows import no_documents, odd_documents, prose

ALPHABETS = {"aa": "abcdeé", "bb": "efghij", "cc": "ijklmñ", "dd": "mnopqr", "ee": "abefij"}


def test_codewords_differ_in_about_half_of_their_bits():
    for count in (2, 3, 5, 9, 40):
        codes = codewords(count)
        apart = (codes[:, None, :] != codes[None, :, :]).sum(axis=2)[~np.eye(count, dtype=bool)]
        assert apart.min() >= codes.shape[1] // 2


def test_languages_of_unseen_texts(spark):
    rows = [(i, prose(i, 40, ALPHABETS[lang]), lang) for i, lang in enumerate(list(ALPHABETS) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language(docs.where("doc_id < 120"))
    found = docs.where("doc_id >= 120").select("lang", detect_language(F.col("text"), model).alias("found")).collect()
    assert np.mean([r.lang == r.found.lang for r in found]) > 0.95
    assert all(0 <= r.found.score <= 1 for r in found)
    mixed = prose(1, 40, ALPHABETS["aa"]) + " " + prose(2, 40, ALPHABETS["dd"])
    assert model.predict(mixed)[1] < np.mean([r.found.score for r in found])


def test_language_of_odd_rows(spark):
    docs = odd_documents(spark)
    found = docs.select("text", detect_language(F.col("text"), train_language(docs)).alias("f")).collect()
    assert {r.f.lang for r in found if r.text in (None, "", " \n\t ", "12 34 ;;; \U0001f600")} == {"und"}
    untrained = train_language(no_documents(spark))
    assert {r[0].lang for r in docs.select(detect_language(F.col("text"), untrained)).collect()} == {"und"}


def test_quality_of_unseen_texts(spark):
    rng = random.Random(4)
    texts = []
    for i in range(600):
        good = rng.random() < 0.7
        text = prose(i, rng.randint(20, 200))
        texts.append((i, text if good else text.upper().replace(" ", "!! "), int(good)))
    docs = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    model = train_quality(docs, docs.where("doc_id < 400"))
    rows = docs.where("doc_id >= 400").select("quality", quality_score(F.col("text"), model).alias("score")).collect()
    assert np.mean([(r.score >= 0.7) == r.quality for r in rows]) > 0.95


def test_quality_without_examples_or_text(spark):
    docs = odd_documents(spark)
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    model = train_quality(docs, labels)
    assert {round(r[0], 6) for r in docs.select(quality_score(F.col("text"), model)).collect()} == {1.0}
    assert train_quality(no_documents(spark), labels.where("false")) == model


def test_a_common_label_gives_the_same_sample_without_ranking_all_of_it(spark):
    labels = spark.range(60_000).selectExpr("id", "if(id % 50 = 0, 'rare', 'common') as label")
    docs = labels.selectExpr("id as doc_id", "string(id) as text")
    found = sample_per_label(labels, docs, "doc_id", "text", 500).collect()
    ranked = labels.orderBy(F.xxhash64("id"), "id").collect()
    first = {name: [str(r.id) for r in ranked if r.label == name][:500] for name in ("rare", "common")}
    assert {name: sorted(r.text for r in found if r.label == name) for name in first} == {k: sorted(v) for k, v in first.items()}


def test_signs_that_are_no_letters_have_no_language():
    model = LanguageModel(["en"], np.ones((1, 1)), np.ones((1 << 16, 1)), np.ones(1))
    assert [model.predict(text)[0] for text in ("½ ②", "Ⅷ 12", None, "", "é")] == ["und", "und", "und", "und", "en"]
