import random

from larder.llm.packing import pack, pack_documents
from larder.llm.queries import packed_sequences
from tests.llm.rows import prose


def test_tightest_compatible_sequence_is_chosen():
    # 60 and 50 open a sequence each; 40 fits the first exactly, but shares its source.
    sequences, offsets = pack([60, 50, 40, 10], ["a", "b", "a", "c"], [None, None, None, None], 100)
    assert sequences == [0, 1, 1, 1] and offsets == [0, 0, 50, 90]
    assert pack([30, 30], [None, None], ["x", "x"], 100)[0] == [0, 1]


def test_every_word_is_placed_without_conflicts(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice([0, 5, 50, 99, 100, 101, 250, 1000]), rng.choice("aaaabcdefgh"), rng.randint(0, 300)) for i in range(9000)]
    found = pack_documents(spark.createDataFrame(rows, "doc_id long, length int, source string, duplicates long"), 100).collect()
    source, group, used, total = {r[0]: r[2] for r in rows}, {r[0]: r[3] for r in rows}, {}, {}
    for row in found:
        total[row.doc_id] = total.get(row.doc_id, 0) + row.length
        used.setdefault(row.sequence, []).append(row)
    assert total == {r[0]: r[1] for r in rows}
    for rows_ in used.values():
        rows_.sort(key=lambda r: (r.offset, r.length))
        assert all(a.offset + a.length == b.offset for a, b in zip(rows_, rows_[1:], strict=False))
        assert rows_[-1].offset + rows_[-1].length <= 100
        assert len({source[r.doc_id] for r in rows_}) == len({group[r.doc_id] for r in rows_}) == len(rows_)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (None, 5, "a", 1), (1, 5, "a", 1), (1, 5, "a", 1), (2, -3, None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, length int, source string, duplicates long")
    found = pack_documents(docs, 10).collect()
    assert sorted(r.length for r in found) == [0, 0, 5, 5, 5]
    assert len({r.sequence for r in found if r.length}) == 3
    assert pack_documents(docs.where("false"), 10).count() == 0


def test_near_duplicates_of_different_sources_stay_apart(spark, tmp_path):
    text = prose(3, 450)
    rows = [(1, "a", text + " one"), (2, "b", text + " two"), (3, "c", text.upper() + "\none"), (3, "c", text.upper() + "\none")]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = packed_sequences(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == [1, 2, 3, 3]
    assert len({r.sequence for r in found}) == 4
