from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from larder.llm import merkle
from larder.llm.columns import row_digest
from larder.llm.merkle import fold_proof, merkle_manifest
from tests.llm.rows import no_documents, odd_documents


def joined(*digests):
    return sha256("".join(digests).encode()).hexdigest()


def plain_tree(digests):
    """Root of a list of digests, and the siblings of each one, from the lists of all levels."""
    ways, nodes, level = [[] for _ in digests], list(range(len(digests))), list(digests)
    while len(level) > 1:
        for leaf, node in enumerate(nodes):
            first = node // 3 * 3
            ways[leaf].append(("".join(level[first:node]), "".join(level[node + 1 : first + 3])))
            nodes[leaf] = node // 3
        level = [joined(*level[i : i + 3]) for i in range(0, len(level), 3)]
    return level[0], ways


@pytest.mark.parametrize("levels", [8, 2, 1])
def test_trees_are_those_of_plain_lists(spark, monkeypatch, levels):
    # Small blocks need several passes.
    monkeypatch.setattr(merkle, "TASK_NODES", 50)
    sizes = {None: 5, "a": 1, "b": 3, "c": 28, "d": 82, "z": 10, "é": 2}
    rows = [(n * 7 % 1000, group) for group, size in sizes.items() for n in range(size)]
    leaves = spark.createDataFrame(rows, "id long, host string").withColumn("mark", row_digest(F.col("id"), F.col("host")))
    found = merkle_manifest(leaves.repartition(5), "mark", "host", "id", levels)
    found = found.withColumn("folded", fold_proof(F.col("mark"), F.col("proof")))
    found = {(r.host, r.id): r for r in found.collect()}
    assert len(found) == len(rows)
    trees = {}
    for group in sizes:
        ids = sorted(i for i, g in rows if g == group)
        framed = "-" if group is None else f"{len(group.encode())}:{group}"
        trees[group] = ids, *plain_tree([joined(f"{len(str(i))}:{i}{framed}") for i in ids])
    root, above = plain_tree([root for _, root, _ in trees.values()])
    for (group, (ids, subroot, ways)), way in zip(trees.items(), above, strict=True):
        for i, own in zip(ids, ways, strict=True):
            row = found[group, i]
            assert (row.subroot, row.root, row.folded) == (subroot, root, root)
            assert [tuple(run) for run in row.proof] == own + way


def test_a_changed_leaf_does_not_fold_to_the_root_and_odd_rows_do(spark):
    docs = odd_documents(spark).withColumn("proof", F.lit("an own column"))
    leaves = docs.withColumn("mark", row_digest(*(F.col(c) for c in docs.columns)))
    found = merkle_manifest(leaves, "mark", "source", "doc_id")
    assert found.columns == [*(c for c in leaves.columns if c != "proof"), "subroot", "root", "proof"]
    checked = found.select(
        (fold_proof(F.col("mark"), F.col("proof")) == F.col("root")).alias("intact"),
        (fold_proof(F.sha2(F.col("mark"), 256), F.col("proof")) == F.col("root")).alias("changed"),
    ).collect()
    assert [tuple(r) for r in checked] == [(True, False)] * docs.count()
    none = no_documents(spark).withColumn("mark", F.lit("x"))
    assert merkle_manifest(none, "mark", "source", "doc_id").count() == 0
