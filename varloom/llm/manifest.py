"""Merkle manifest of a dataset: one root hash for all rows, and for every row the
proof that ties it to that root.

Leaves are ordered within trees (one for each language, say) and cut into aligned
blocks. Every block first hashes its own subtree. Then
blocks exchange roots like a butterfly: in each round those of an aligned group
swap the ancestors that they have reached, and each hashes the next ancestor for
itself. That repeats hashes, but every block has gathered all siblings above
it when the root is reached, and nothing has to be handed down again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varloom.operators.ordered import ranked
from varloom.session import stored

PROOF = "array<struct<left:string,right:string>>"
PROOF_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf(values: Sequence[Column]) -> Column:
    """Hash of a row's values: each as its UTF-8 byte count, a colon and itself, or '-' if null."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda node, level: digest(F.concat(level["left"], node, level["right"])))


def subtree(nodes: list[str], total: int, fanout: int, height: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Top node of a block and, for each level below it, every node's siblings to the left and right.

    total: leaves in the whole tree; a tree of one block ends where one node is left."""
    levels = []
    while len(levels) < height and total > 1:
        beside, above = [], []
        for k in range(0, len(nodes), fanout):
            run = nodes[k : k + fanout]
            beside += [("".join(run[:i]), "".join(run[i + 1 :])) for i in range(len(run))]
            above.append(hashlib.sha256("".join(run).encode()).hexdigest())
        levels.append(beside)
        nodes, total = above, -(-total // fanout)
    return nodes[0], levels


def swapped(nodes: DataFrame, stride: int, fanout: int) -> DataFrame:
    """One round: each of `nodes` (tree, at, count, node, proof) receives the ancestors that
    its group's other subtrees have reached, and hashes them to the next one.

    A subtree spans `stride` places. A place gets each ancestor from the same
    place in that subtree; a short last subtree sends to several. Trees with a
    single ancestor left stay as they are.
    """
    size = lambda subtree: f"least({stride}, count - {subtree} * {stride})"
    sent = nodes.withColumn("_from", F.expr(f"at div {stride}")).withColumn("_to", F.explode(F.expr(
        f"sequence(_from div {fanout} * {fanout}, least(_from div {fanout} * {fanout} + {fanout - 1}, (count - 1) div {stride}))")))
    sent = sent.where(f"at % {stride} < {size('_to')}").withColumn("_place", F.explode(F.expr(
        f"sequence(_to * {stride} + at % {stride}, _to * {stride} + {size('_to')} - 1, {size('_from')})")))
    met = sent.groupBy("tree", F.col("_place").alias("at")).agg(
        F.first("count").alias("count"), F.sort_array(F.collect_list(F.struct("_from", "node"))).alias("_run"),
        F.first(F.when(F.col("_place") == F.col("at"), F.col("proof")), ignorenulls=True).alias("proof"))
    joined = lambda run: F.array_join(F.transform(run, lambda n: n["node"]), "")
    own = F.expr(f"at div {stride}")
    beside = F.struct(joined(F.filter("_run", lambda n: n["_from"] < own)).alias("left"),
                      joined(F.filter("_run", lambda n: n["_from"] > own)).alias("right"))
    open_ = F.col("count") > stride
    return met.select(
        "tree", "at", "count", F.when(open_, digest(joined(F.col("_run")))).otherwise(F.col("_run")[0]["node"]).alias("node"),
        F.when(open_, F.concat("proof", F.array(beside))).otherwise(F.col("proof")).alias("proof"))


def butterfly(nodes: DataFrame, fanout: int) -> DataFrame:
    """Repeat the exchange until every node has its tree's root in `node` and all siblings on the way in `proof`."""
    nodes = nodes.withColumn("proof", F.array().cast(PROOF))
    stride, most = 1, nodes.agg(F.max("count")).first()[0] or 0
    while stride < most:
        nodes = swapped(nodes, stride, fanout)
        stride *= fanout
    return stored(nodes, "manifest-nodes")


def with_proofs(leaves: DataFrame, tree: str, order: str, fanout: int = 8, height: int = 4) -> DataFrame:
    """row (all columns of `leaves`), subroot, root and proof for every leaf.

    leaves: a column `leaf` with the hash of each row, and more. Leaves with the
    same value of `tree` (text; null is a value too) form one tree, in ascending
    order of `order`, nulls first; ties are ordered by hash. Every `fanout`
    neighbours have their hash as parent, until one node is left: the subroot.
    A lone leaf is its own subroot. The subroots, in order of `tree` (null
    first), form the tree above them in the same way. `height` levels are hashed
    within blocks, the others by exchange between them.
    proof: for each level up to the root, the joined siblings on either side.
    An empty table gives an empty one.
    """
    size = fanout**height
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    rows = stored(leaves.select(name.alias("tree"), F.col(order).alias("order"), "leaf", F.struct("*").alias("row")), "leaves")
    rows = ranked(rows, ["order", "leaf"], ["tree"], "rank", "total").drop("order")
    rows = rows.withColumn("at", F.expr(f"rank div {size}"))

    def hashed(block: pa.Table) -> pa.Table:
        block = block.sort_by("rank")
        top, _ = subtree(block["leaf"].to_pylist(), block["total"][0].as_py(), fanout, height)
        return block.slice(0, 1).select(["tree", "at", "total"]).append_column("node", pa.array([top]))

    def proven(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("rank")
        _, levels = subtree(block["leaf"].to_pylist(), block["total"][0].as_py(), fanout, height)
        upper = [(s["left"], s["right"]) for s in above["proof"][0].as_py()]
        n = block.num_rows
        sides = [s for i in range(n) for s in (*(level[i // fanout**k] for k, level in enumerate(levels)), *upper)]
        left, right = zip(*sides) if sides else ((), ())
        pairs = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
        ends = pa.array(range(0, n * (len(levels) + len(upper)) + 1, len(levels) + len(upper)) if sides else [0] * (n + 1), pa.int32())
        same = lambda c: pa.array([above[c][0].as_py()] * n, pa.string())
        return pa.table({"row": block["row"], "subroot": same("subroot"), "root": same("root"),
                         "proof": pa.ListArray.from_arrays(ends, pairs)})

    blocks = stored(rows.select("tree", "at", "rank", "total", "leaf").groupBy("tree", "at").applyInArrow(
        hashed, "tree string, at long, total long, node string"), "manifest-blocks")
    blocks = butterfly(blocks.select("tree", "at", F.expr(f"(total - 1) div {size} + 1").alias("count"), "node"), fanout)
    tops = ranked(blocks.where("at = 0").select(F.col("tree").alias("name"), "node"), ["name"], (), "at", "count")
    # The tops are exchanged as places of one more tree; `at` leads back to their names.
    roots = butterfly(tops.select(F.lit("").alias("tree"), "at", "count", "node"), fanout).select(
        "at", F.col("node").alias("root"), F.col("proof").alias("more"))
    named = tops.select("name", "at").join(roots, "at").select(F.col("name").alias("tree"), "root", "more")
    above = blocks.join(named, "tree").select(
        "tree", "at", F.col("node").alias("subroot"), "root", F.concat("proof", "more").alias("proof"))
    row = rows.schema["row"].dataType.simpleString()
    return rows.groupBy("tree", "at").cogroup(above.groupBy("tree", "at")).applyInArrow(
        proven, f"row {row}, subroot string, root string, proof {PROOF}")
