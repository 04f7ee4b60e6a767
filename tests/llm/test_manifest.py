"""Merkle manifest against a plain tree, for trees of all shapes."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from varloom.llm import manifest


def h(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def climb(nodes, fanout):
    """Top of the tree and each leaf's joined siblings, level by level."""
    own, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf, at in enumerate(own):
            run = at // fanout * fanout
            proofs[leaf].append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + fanout])))
            own[leaf] = at // fanout
        nodes = [h(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout,height,sizes", [
    (8, 4, {None: 1, "de": 9, "en": 70}), (2, 1, {None: 3, "": 1, "Z": 2, "a": 37, "é": 5}), (3, 1, {"a": 1}),
    (3, 2, {f"t{i:02}": 1 + 7 * i for i in range(11)}), (2, 2, {"x": 33})])
def test_equals_plain_tree(spark, fanout, height, sizes):
    rows = [(i * 7 % 101, lang, h(str(lang), str(i))) for lang, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "at long, lang string, leaf string").repartition(4)
    got = manifest.with_proofs(leaves, "lang", "at", fanout, height).select("row.*", "subroot", "root", "proof").collect()
    trees = sorted(sizes, key=lambda t: (t is not None, (t or "").encode()))
    ordered = {t: sorted(r for r in rows if r[1] == t) for t in trees}
    tops = {t: climb([r[2] for r in ordered[t]], fanout) for t in trees}
    root, upper = climb([tops[t][0] for t in trees], fanout)
    expected = {r: (tops[t][0], root, below + upper[k]) for k, t in enumerate(trees)
                for r, below in zip(ordered[t], tops[t][1])}
    assert len(got) == len(rows)
    assert {(r.at, r.lang, r.leaf): (r.subroot, r.root, [tuple(p) for p in r.proof]) for r in got} == expected


def test_proofs_tell_altered_rows(spark):
    rows = [(1, "a", "Text"), (2, None, None), (None, "a", "é" * 9), (2, None, None), (5, "b", "x" * 1_000_000)]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("order", F.lit(1))
    leaf = manifest.leaf([F.col(c) for c in ("doc_id", "lang", "text")])
    got = manifest.with_proofs(documents.withColumn("leaf", leaf), "lang", "doc_id").cache()
    assert {r.leaf for r in got.select("row.leaf").collect()} >= {h("1:1", "1:a", "4:Text"), h("1:2", "-", "-"), h("-", "1:a", "18:", "é" * 9)}
    assert got.where(manifest.folded(F.col("row.leaf"), F.col("proof")) == F.col("root")).count() == 5
    other = manifest.digest(F.col("row.leaf"))
    assert got.where(manifest.folded(other, F.col("proof")) == F.col("root")).count() == 0


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert manifest.with_proofs(empty, "lang", "doc_id").count() == 0
