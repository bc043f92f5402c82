"""The Merkle manifest against trees built node by node, on small invented rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from listenlake.llm.merkle import folded_root, leaf_digest, merkle_manifest, proof_text


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """The last node, and all siblings on the way to it from each leaf."""
    proofs, below, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(level) > 1:
        runs = [range(i, min(i + 2, len(level))) for i in range(0, len(level), 2)]
        for run in runs:
            for node in run:
                for i in below[node]:
                    proofs[i] += [level[other] for other in run if other != node]
        below = [[i for node in run for i in below[node]] for run in runs]
        level = [digest(*(level[node] for node in run)) for run in runs]
    return level[0], proofs


def rows():
    groups = [("en", 37), (None, 1), ("", 2), ("é", 5), ("de", 8), ("fr", 9)]
    found = [(k * 100 + i, f"text {i} é", g, i if i % 3 else None) for k, (g, n) in enumerate(groups) for i in range(n)]
    return found + [(None, None, "de", 3), (900, "", "de", None)]


@pytest.mark.parametrize("block_levels", [1, 3, 12])
def test_manifest_equals_trees_built_node_by_node(spark, block_levels):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, lang string, tree long").repartition(5)
    values = ["doc_id", "lang", "tree", "text"]
    by_group = {}
    for doc_id, text, lang, n in rows():
        by_group.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf(doc_id, lang, n, text)))
    order = sorted(by_group, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([x for *_, x in sorted(by_group[g])]) for g in order}
    root, top_proofs = plain_tree([trees[g][0] for g in order])
    expected = {
        own: (trees[g][0], root, "".join(proof + top_proofs[k]))
        for k, g in enumerate(order)
        for (*_, own), proof in zip(sorted(by_group[g]), trees[g][1])
    }
    # A changed row no longer leads to the root; all others do.
    shown = docs.withColumn("shown", leaf_digest("doc_id", "lang", F.expr("IF(doc_id = 3, 8, tree)"), "text"))
    manifest = merkle_manifest(shown, values, keep=("shown",), block_levels=block_levels)
    found = manifest.select(
        "*", proof_text(F.col("proof")).alias("siblings"), folded_root(F.col("shown"), F.col("proof")).alias("folded")
    ).collect()
    assert len(found) == len(rows())
    assert {r.leaf: (r.subroot, r.root, r.siblings) for r in found} == expected
    assert {r.doc_id for r in found if r.folded != root} == {3}


def test_repeated_rows_single_rows_and_empty_tables(spark):
    one = spark.createDataFrame([(1, "a", "en")], "doc_id long, text string, lang string")
    only = merkle_manifest(one, ["doc_id", "text"]).first()
    assert only.leaf == only.subroot == only.root and only.proof == []
    twice = merkle_manifest(one.unionByName(one), ["doc_id", "text"]).collect()
    assert len(twice) == 2 and {r.root for r in twice} == {digest(only.leaf, only.leaf)}
    assert merkle_manifest(one.where("false"), ["doc_id", "text"]).count() == 0
