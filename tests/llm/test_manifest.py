"""The manifest against a tree built level by level, on records made up here."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from mandicast.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root and each leaf's siblings, built level by level."""
    proofs, owners, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for j in run:
                for leaf in owners[j]:
                    proofs[leaf] += [nodes[k] for k in run if k != j]
        owners = [[leaf for j in run for leaf in owners[j]] for run in runs]
        nodes = [h(*[nodes[j] for j in run]) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("n", [1, 2, 7, 8, 9, 64, 65, 100, 511, 513, 1000])
def test_nodes_stand_where_their_subtree_sizes_say(n):
    leaves, top = [h(str(i)) for i in range(n)], manifest.height(n)
    log = manifest.append_nodes(leaves, top)
    root, proofs = tree(leaves)
    assert log[-1] == root and len(set(log)) == len(log)
    assert [log[manifest.place(0, i, n, top)] for i in range(n)] == leaves
    for i, (lefts, rights) in enumerate(manifest.sibling_paths(log, n, top, [], [])):
        assert "".join(a + b for a, b in zip(lefts, rights)) == "".join(proofs[i])
        assert manifest.fold(leaves[i], lefts, rights) == root


def text(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_proofs_match_a_tree_built_level_by_level(spark, levels):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["en"] * 6 + ["é", "de", None]), rnd.choice([None, "", "Né", "abc"])) for i in range(700)]
    rows += [(700, "only one", "x" * 50_000), (3, "en", "again"), (5, "en", "twice"), (5, "en", "twice")]
    rnd.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("tree", F.lit("clash"))
    fields = [F.col("doc_id"), F.col("lang")]
    now = manifest.record_digest([*fields, F.when(F.col("text") == "abc", "abd").otherwise(F.col("text"))])
    found = manifest.prove_records(docs, manifest.record_digest([*fields, F.col("text")]), now, levels=levels).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append((r[0], h(*map(text, r)), r[2] != "abc"))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf for _, leaf, _ in sorted(groups[g])]) for g in names}
    root, above = tree([trees[g][0] for g in names])
    expected = []
    for up, g in zip(above, names):
        for (doc_id, leaf, intact), proof in zip(sorted(groups[g]), trees[g][1]):
            expected.append((doc_id, leaf, trees[g][0], root, h(*proof, *up), intact))
    assert sorted((*r[:5], r.verified) for r in found) == sorted(expected)
    assert all((r.folded_root == root) == r.verified for r in found)


def test_empty_table_and_single_record(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, lang string")
    leaf = manifest.record_digest([F.col("doc_id"), F.col("lang")])
    row = manifest.prove_records(docs, leaf, leaf).first()
    assert row.leaf == row.subroot == row.root == h("1:1", "-") and row.verified and row.proof_sha256 == h()
    assert manifest.prove_records(docs.filter("doc_id > 1"), leaf, leaf).isEmpty()
