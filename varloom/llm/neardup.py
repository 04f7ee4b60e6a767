"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its 5-word shingles, sketched by the least hash of the
set under each of `SKETCH` hash functions. Two documents agree on one such
minwise token with a probability equal to their similarity. In each tree, a
node picks `BRANCHES` of the functions, and its documents move on to the
children named by their tokens there. Nodes small enough, or alike throughout,
are compared document by document; others branch again. With two branches a pair of similarity
0.75 stays together with a probability of 8/9 or more at any depth, and
independent trees repeat that up to the wanted recall.

Comparing a node yields a spanning forest of its similar documents, not all
pairs. Documents that the sketches link are compared again on their full sets,
and only these comparisons decide.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varloom.llm.components import components
from varloom.llm.textscan import BASE, Scan, mix, ngrams, pieces
from varloom.session import stored

SHINGLE, SIMILAR = 5, 75  # words; percent of the union that the intersection must reach
SKETCH, LIKELY = 64, 0.5  # an estimate under 0.5 has a chance of 5 in a million at similarity 0.75
BRANCHES, DEPTH, RECALL = 2, 4, 0.9999
NODE_ROWS = 500
#: Bytes of sketches or sets that are compared in one group.
GROUP_BYTES = 8 << 20

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
FACTORS = mix(np.arange(1, SKETCH + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, text by text, and the number of each.

    A text with fewer than SHINGLE words has their whole sequence as its one
    shingle; one without words has none.
    """
    at = Scan(texts, LOWER)
    starts, ends = at.runs(~at.blank())
    text, words = at.text_of(starts), at.hashes(starts, ends)
    counts = np.bincount(text, minlength=len(texts))
    first = np.cumsum(counts) - counts
    whole = np.flatnonzero(text[: max(0, len(text) - SHINGLE + 1)] == text[SHINGLE - 1 :])
    owners, shingles = [text[whole]], [ngrams(words, SHINGLE)[whole]]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(counts == n)
        owners.append(short)
        shingles.append(mix(ngrams(words, n)[first[short]] + np.uint64(n)))
    owner, shingle = np.concatenate(owners), np.concatenate(shingles)
    salt = mix(np.arange(len(texts), dtype=np.uint64))
    _, kept = np.unique(shingle ^ salt[owner], return_index=True)
    kept = kept[np.argsort(owner[kept], kind="stable")]
    return shingle[kept], np.bincount(owner[kept], minlength=len(texts))


def sketches(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and sketch of each document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in pieces(batch.column(1).to_pylist()):
                shingles, counts = shingle_sets(texts)
                full = np.flatnonzero(counts)
                at = (np.cumsum(counts) - counts)[full]
                keys, sketch = np.zeros((len(texts), 2), np.uint64), np.zeros((len(texts), SKETCH), np.uint32)
                if len(full):
                    keys[full, 0] = np.add.reduceat(shingles, at)
                    keys[full, 1] = np.add.reduceat(mix(shingles), at)
                    for k, factor in enumerate(FACTORS):
                        sketch[full, k] = np.minimum.reduceat(((shingles * factor) >> np.uint64(32)).astype(np.uint32), at)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(counts, pa.int64()),
                     pa.array([k.tobytes() for k in keys]), pa.array([s.tobytes() for s in sketch])],
                    ["doc_id", "n_shingles", "set_key", "sketch"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, n_shingles long, set_key binary, sketch binary")


def shingle_rows(documents: DataFrame) -> DataFrame:
    """doc_id and vector: the full set of each document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in pieces(batch.column(1).to_pylist()):
                shingles, counts = shingle_sets(texts)
                sets = np.split(shingles, np.cumsum(counts)[:-1])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)),
                                                  pa.array([np.sort(s).tobytes() for s in sets])], ["doc_id", "vector"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, vector binary")


Near = Callable[[int, np.ndarray], np.ndarray]


def near_by_sketch(vectors: list[bytes]) -> Near:
    rows = np.frombuffer(b"".join(vectors), np.uint32).reshape(-1, SKETCH)
    return lambda i, others: (rows[others] == rows[i]).sum(axis=1) >= LIKELY * SKETCH


def near_by_set(vectors: list[bytes]) -> Near:
    joined = np.frombuffer(b"".join(vectors), np.uint64)
    sizes = np.fromiter(map(len, vectors), np.int64, len(vectors)) // 8
    ends = np.cumsum(sizes)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        own = joined[ends[i] - sizes[i] : ends[i]]
        place = np.minimum(np.searchsorted(own, joined), len(own) - 1)
        total = np.concatenate(([0], np.cumsum(own[place] == joined)))
        common = (total[ends] - total[ends - sizes])[others]
        return 100 * common >= SIMILAR * (sizes[i] + sizes[others] - common)

    return near


def forest(n: int, near: Near) -> list[tuple[int, int]]:
    """Links that connect the same documents as all links would.

    Each document reached is compared with all that are not yet.
    """
    links, left = [], np.arange(n)
    while len(left) > 1:
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            i = reached.pop()
            hit = near(i, left)
            links += [(i, int(j)) for j in left[hit]]
            reached += left[hit].tolist()
            left = left[~hit]
    return links


def compared(rows: DataFrame, measure: Callable[[list[bytes]], Near], total: int) -> DataFrame:
    """Links a, b between documents of the same `node`. rows: node, doc_id, vector."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        nodes = table.column("node").to_numpy()
        ids, vectors = table.column("doc_id").to_numpy(), table.column("vector").to_pylist()
        cuts = [0, *(np.flatnonzero(nodes[1:] != nodes[:-1]) + 1).tolist(), len(nodes)]
        a, b = [], []
        for lo, hi in zip(cuts, cuts[1:]):
            for i, j in forest(hi - lo, measure(vectors[lo:hi])):
                a.append(ids[lo + i])
                b.append(ids[lo + j])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    groups = max(1, math.ceil(total / GROUP_BYTES))
    return rows.select("node", "doc_id", "vector", F.pmod(F.xxhash64("node"), F.lit(groups)).alias("bundle")).groupBy(
        "bundle").applyInArrow(compare, "a long, b long")


def linked(rows: DataFrame, measure: Callable[[list[bytes]], Near]) -> DataFrame:
    """Links a, b that connect all similar documents of each node, however large it is.

    rows: node, doc_id, vector. A node beyond GROUP_BYTES is dealt to several
    groups, which all get one document in common. Where that leaves documents
    apart from the node's largest component, they are compared with every group.
    """
    weight = F.octet_length("vector") + 64
    sizes = stored(rows.groupBy("node").agg(
        F.sum(weight).alias("bytes"), F.min(F.struct(F.xxhash64("doc_id"), "doc_id"))["doc_id"].alias("pivot"))
        .withColumn("parts", F.ceil(F.col("bytes") / GROUP_BYTES).cast("int")), "node-sizes")
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("parts")).cast("int")
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    dealt = rows.join(sizes, "node").withColumn(
        "part", F.explode(F.when(F.col("doc_id") == F.col("pivot"), everywhere).otherwise(F.array(part))))
    links = stored(compared(dealt.withColumn("node", F.xxhash64("node", "part")), measure, total), "node-links")
    split = sizes.where("parts > 1")
    if split.isEmpty():
        return links
    member = rows.join(split, "node").join(
        components(links).withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    largest = (member.groupBy("node", "component").count().groupBy("node")
               .agg(F.max_by("component", F.struct("count", "component")).alias("main")))
    apart = stored(member.join(largest, "node").where("component != main").drop("main", "component"), "apart")
    rest = apart.groupBy("node").agg(F.ceil(F.sum(weight) / GROUP_BYTES).cast("int").alias("shares"))
    if rest.isEmpty():
        return links
    share = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col("shares")).cast("int")
    shares = F.sequence(F.lit(0), F.col("shares") - 1)
    blocks = rows.join(split, "node").join(rest, "node").select("node", "doc_id", "vector", part.alias("part"), F.explode(shares).alias("share"))
    guests = apart.join(rest, "node").select("node", "doc_id", "vector", F.explode(everywhere).alias("part"), share.alias("share"))
    again = blocks.union(guests).dropDuplicates(["node", "part", "share", "doc_id"])
    return links.union(compared(again.withColumn("node", F.xxhash64("node", "part", "share")), measure, 2 * total))


def token_at(function: Column) -> Column:
    """The sketch's 4-byte token for one of the hash functions."""
    return F.substring("sketch", function * 4 + 1, F.lit(4))


def alike_nodes(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Nodes whose documents resemble one of them in half of their tokens on average.

    Branching would copy such a group without ever splitting it, while comparing
    it takes little more than one look at each document.
    """
    sketched = members.join(sets, "doc_id")
    one = sketched.groupBy("node").agg(F.min(F.struct(F.xxhash64("doc_id"), "sketch"))["sketch"].alias("one"))
    same = sum((F.when(F.substring("sketch", k * 4 + 1, 4) == F.substring("one", k * 4 + 1, 4), 1).otherwise(0)
                for k in range(0, SKETCH, 4)), F.lit(0))
    return stored(sketched.join(one, "node").groupBy("node").agg(F.avg(same).alias("same"))
                  .where(F.col("same") >= SKETCH // 4 / 2).select("node"), "alike-nodes")


def leaf_nodes(sets: DataFrame, trees: int) -> DataFrame:
    """node, doc_id for every node that is compared. sets: doc_id, sketch.

    A node that holds the same documents as another one is left out.
    """
    level = sets.select("doc_id", "sketch", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(trees).cast("long"))).alias("node"))
    leaves = None
    for depth in range(DEPTH):
        pick = [(F.pmod(F.xxhash64("node", F.lit(b)), F.lit(SKETCH // BRANCHES)) + b * SKETCH // BRANCHES).cast("int")
                for b in range(BRANCHES)]
        chosen = level.select("doc_id", "sketch", "node", F.explode(F.array(*pick)).alias("function"))
        placed = stored(chosen.select("doc_id", F.xxhash64("node", "function", token_at(F.col("function"))).alias("node")),
                        "node-members")
        sizes = (placed.groupBy("node").agg(F.count("*").alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("who"))
                 .where("n > 1").groupBy("n", "who").agg(F.min("node").alias("node")))
        placed = stored(placed.join(sizes.select("node", "n"), "node"), "shared-nodes")
        last = depth == DEPTH - 1
        small = placed.select("node", "doc_id") if last else placed.where(F.col("n") <= NODE_ROWS).select("node", "doc_id")
        leaves = small if leaves is None else leaves.union(small)
        large = placed.where(F.col("n") > NODE_ROWS).select("node", "doc_id")
        if last or large.isEmpty():
            return leaves
        alike = alike_nodes(large, sets)
        leaves = leaves.union(large.join(alike, "node", "left_semi"))
        level = large.join(alike, "node", "left_anti").join(sets, "doc_id")


def near_duplicates(documents: DataFrame, recall: float = RECALL) -> DataFrame:
    """doc_id, n_shingles and component_id of each document.

    component_id is the smallest doc_id that links of similarity 0.75 or more
    lead to. Documents without words, null texts included, stay alone. Rows that
    share a doc_id count as one document; a row without one has no component.
    """
    trees = max(1, math.ceil(math.log(1 - recall) / math.log(1 / 9)))
    sketched = stored(sketches(documents), "sketches")
    worded = sketched.where("n_shingles > 0 and doc_id is not null")
    classes = stored(worded.groupBy("n_shingles", "set_key").agg(
        F.min(F.struct("doc_id", "sketch")).alias("first")).select("n_shingles", "set_key", "first.*"), "equal-sets")
    sets = classes.select("doc_id", "sketch")
    nodes = leaf_nodes(sets, trees).join(sets.withColumnRenamed("sketch", "vector"), "doc_id")
    likely = components(linked(nodes, near_by_sketch))
    groups = stored(likely.select(F.col("component").alias("node"), F.col("id").alias("doc_id")), "likely-groups")
    texts = documents.select("doc_id", "text").join(groups.select("doc_id"), "doc_id", "left_semi")
    full = stored(shingle_rows(texts).join(groups, "doc_id"), "full-sets")
    found = components(linked(full, near_by_set))
    named = classes.select("n_shingles", "set_key", F.col("doc_id").alias("id")).join(found, "id", "left").select(
        "n_shingles", "set_key", F.coalesce("component", "id").alias("component_id"))
    return sketched.select("doc_id", "n_shingles", "set_key").join(named, ["n_shingles", "set_key"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
