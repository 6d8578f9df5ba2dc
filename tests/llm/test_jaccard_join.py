import random

import pytest

from larder.llm import jaccard_join
from larder.llm.jaccard_join import similar_documents
from tests.llm.rows import no_documents, odd_documents, prose


def plain_set(text, shingle=3):
    words = (text or "").lower().split()
    if len(words) < shingle:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + shingle]) for i in range(len(words) - shingle + 1)}


def plain_groups(texts, percent):
    """Components over all pairs of made-up texts."""
    sets = [plain_set(text) for text in texts]
    group = list(range(len(texts)))

    def leader(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            common = len(one & sets[j])
            if common and 100 * common >= percent * (len(one) + len(sets[j]) - common):
                a, b = sorted((leader(i), leader(j)))
                group[b] = a
    return [leader(i) for i in range(len(texts))], [len(s) for s in sets]


def mixed_texts():
    """Near copies of near copies, short texts, and unlike texts with one passage in common."""
    rng = random.Random(11)
    passage = prose(99, 60)
    texts = [prose(i, rng.choice([1, 2, 5, 12, 40, 90, 200])) for i in range(60)]
    texts += [f"{prose(200 + i, 40)} {passage} {prose(300 + i, 40)}" for i in range(40)]
    for _ in range(260):
        words = rng.choice(texts).split()
        for _ in range(rng.choice([0, 1, 1, 2, 5])):
            words[rng.randrange(len(words))] = rng.choice(["changed", "other", prose(rng.randrange(999), 1)])
        texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent, piece", [(90, 1 << 21), (80, 1 << 21), (80, 3000)])
def test_groups_are_those_of_all_pairs(spark, monkeypatch, percent, piece):
    monkeypatch.setattr(jaccard_join, "PIECE_MEMBERS", piece)  # small pieces split the larger groups
    texts = mixed_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.component_id, r.n_shingles) for r in similar_documents(docs, percent, 3).collect()}
    groups, sizes = plain_groups(texts, percent)
    assert found == dict(enumerate(zip(groups, sizes, strict=True)))
    assert 20 < len(set(groups)) < len(texts)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = similar_documents(docs).collect()
    assert len(found) == docs.count()
    alone = [r for r in found if r.n_shingles == 0]
    assert all(r.component_id == r.doc_id for r in alone) and {r.doc_id for r in alone} == {None, 2, 3, 4}
    assert [r.component_id for r in found if r.doc_id == 1] == [1, 1, 1]
    assert similar_documents(no_documents(spark)).count() == 0
