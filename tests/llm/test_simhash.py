import random

import xxhash

from larder.llm.components import connected_components
from larder.llm.simhash import keep_one_of_each, near_duplicates, simhash
from tests.llm.rows import no_documents, odd_documents, prose


def plain_simhash(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split() if w]
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_follows_its_definition():
    texts = ["", None, "one", "One TWO", "a b c", "É b\tc\n d", prose(3, 500)]
    assert [simhash(t) for t in texts] == [plain_simhash(t) for t in texts]


def test_groups_are_those_of_all_pairs(spark):
    rng = random.Random(5)
    texts = [prose(i, 60) for i in range(30)]
    for i in range(60):  # near copies of near copies
        words = rng.choice(texts).split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    marks = [simhash(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, one in enumerate(marks):
            group[i] = min(group[j] for j, two in enumerate(marks) if (one ^ two).bit_count() <= 2)
    assert {row.doc_id: row.component_id for row in got} == dict(enumerate(group))
    assert len(set(group)) < len(set(marks))
    assert {row.doc_id: row.fingerprint % (1 << 64) for row in got} == dict(enumerate(marks))


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 400)] + [(7, i) for i in range(1000, 1200)] + [(5, 5), (None, 3)]
    roots = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert roots == {**{i: 100 for i in range(101, 401)}, **{i: 7 for i in range(1000, 1200)}}


def test_odd_rows_and_one_of_each(spark):
    docs = odd_documents(spark)
    found = near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {r.component_id for r in found if r.fingerprint == 0} == {2}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    texts = [row.text for row in kept.collect()]
    assert texts.count("Plain words here.") == 1
    assert sum(1 for text in texts if not (text or "").strip()) == 1
    assert "No id at all." in texts and "Another text of the same id." in texts
    assert near_duplicates(no_documents(spark)).count() == 0
    assert keep_one_of_each(no_documents(spark)).count() == 0
