import re

from larder.llm.contamination import contamination, keep_uncontaminated
from tests.llm.rows import no_documents, odd_documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_hits(text, items):
    found, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(10, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            for j in range(len(found) - size + 1):
                if found[j : j + size] == item[i : i + size]:
                    hit.update(range(j, j + size))
                    names.add(str(name))
    return len(found), len(hit), sorted(names)


def test_matches_are_those_of_a_full_search(spark):
    items = [(1, prose(1, 40)), (10, prose(2, 12)), (2, "only Four WORDS here"), (3, "a a a a a a a a a a a a"), (4, None), (5, "..."), (6, prose(1, 40))]
    passage = items[0][1].split()
    texts = [
        f"{prose(11, 30)} {' '.join(passage[5:20])}, {prose(12, 20)}",
        " ".join(passage[:9]),
        items[1][1].upper() + "! " + " ".join(passage[20:35]) + " " + " ".join(passage[3:14]),
        "well, only four words here; only four words",
        "a " * 15,
        "É" + prose(13, 50),
        "",
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = {row.doc_id: (row.n_words, row.n_hit, row.item_ids) for row in got.collect()}
    assert got == {i: plain_hits(text, items) for i, text in enumerate(texts)}


def test_words_slightly_out_of_place_match_nearly(spark):
    item = prose(1, 10).split()
    swapped = item[:3] + [item[4], item[3]] + item[5:]
    docs = spark.createDataFrame([(1, " ".join(swapped)), (2, " ".join(item[:5] + ["x"] * 5))], "doc_id long, text string")
    items = spark.createDataFrame([(9, " ".join(item))], "item_id long, text string")
    got = {row.doc_id: (row.n_hit, row.near_item_ids) for row in contamination(docs, items).collect()}
    assert got == {1: (0, ["9"]), 2: (0, [])}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    items = spark.createDataFrame([(1, "plain words here"), (None, "no id at all"), (None, None)], "item_id long, text string")
    found = contamination(docs, items).collect()
    assert len(found) == docs.count()
    assert sorted((r.n_hit, r.item_ids) for r in found if r.n_hit) == [(3, ["1"]), (3, ["1"]), (4, [])]
    kept = keep_uncontaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 3
    none = items.where("false")
    assert keep_uncontaminated(docs, none).count() == docs.count()
    assert contamination(no_documents(spark), items).count() == 0
