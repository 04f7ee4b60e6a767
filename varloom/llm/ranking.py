"""Ranked lexical search of many texts against all documents, by vector length.

A document is a vector of impacts: for each term its weight times a factor that
grows with its occurrences and shrinks with the document's length. Only terms of
the searched items matter, so only they are kept. Vectors are ordered by length
and read in buckets. A bucket is skipped for an item if the longest vector in it
cannot reach the item's present tenth score (Cauchy-Schwarz). Inside a bucket,
an item's heaviest coordinates are multiplied out and the rest is bounded by the
lengths that remain; the few documents left are scored exactly, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varloom.llm.decontaminate import WordScan
from varloom.llm.textscan import pieces
from varloom.session import stored

#: Terms of the items that are searched for in one pass over the documents (some 100 bytes each in every task).
PASS_TERMS = 500_000
#: Longest vectors that are searched first, so that every task starts with scores to beat.
SEEDS = 4096
BUCKET = 4096
#: Coordinates of an item that are multiplied out before the rest is bounded.
FOCUS = 12
SLACK = 1 + 1e-9  # lengths are rounded, scores are not


def term_counts(texts: list[str | None], vocabulary: np.ndarray | None = None) -> Iterator[tuple]:
    """For runs of texts: index of the first one, terms in each text, and text, term and count of every
    distinct term of a text. Terms are 64-bit hashes, or places in a sorted `vocabulary` (others left out)."""
    for first, run in pieces(texts):
        at = WordScan(run)
        words, text = at.words, at.text
        if vocabulary is not None:
            place = np.searchsorted(vocabulary, words)
            known = np.append(vocabulary, 0)[place] == words
            known &= place < len(vocabulary)
            words, text = place[known], text[known]
        order = np.lexsort((words, text))
        words, text = words[order], text[order]
        start = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (text[1:] != text[:-1]))[: len(words)])
        yield first, at.counts, text[start], words[start], np.diff(np.append(start, len(words)))


def item_passes(items: DataFrame, limit: int) -> Iterator[list[tuple]]:
    """The items as (id, term hashes, counts), in runs of up to `limit` terms or one longer item."""
    run, held = [], 0
    for item_id, text in items.toLocalIterator():
        for _, _, _, terms, counts in term_counts([text]):
            if run and held + len(terms) > limit:
                yield run
                run, held = [], 0
            if len(terms):
                run.append((item_id, terms, counts))
                held += len(terms)
    if run:
        yield run


def counted(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, n (terms with repeats), terms and counts (of the vocabulary's terms) of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sizes, text, terms, counts in term_counts(batch.column(1).to_pylist(), shared.value):
                ends = pa.array(np.searchsorted(text, np.arange(len(sizes) + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(c.astype(np.int32))) for c in (terms, counts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sizes)), pa.array(sizes), *lists],
                                                 ["doc_id", "n", "terms", "counts"])

    return documents.mapInArrow(scan, "doc_id long, n long, terms array<int>, counts array<int>")


def impacts(docs: DataFrame, weights: np.ndarray, documents: int, total: int) -> DataFrame:
    """doc_id, terms, impacts and length (Euclidean) of every document with a known term."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts = (batch.column(c).flatten().to_numpy() for c in (2, 3))
            ends = batch.column(2).offsets.to_numpy()
            ends = ends - ends[0]
            norms = np.array([25 + 75 * n * documents // total for n in batch.column(1).to_pylist()], np.int64)
            counts = counts.astype(np.int64)
            values = weights[terms] * (10**9 * counts // (1000 * counts + 8 * np.repeat(norms, np.diff(ends))))
            squares = np.concatenate(([0.0], np.cumsum(values.astype(float) ** 2)))
            length = np.sqrt(np.maximum(squares[ends[1:]] - squares[ends[:-1]], 0))
            for k in np.flatnonzero(np.diff(ends)):  # differences of long sums are inexact
                length[k] = np.linalg.norm(values[ends[k] : ends[k + 1]].astype(float))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)),
                 pa.array(length)], ["doc_id", "terms", "impacts", "length"])

    return docs.where(F.size("terms") > 0).mapInArrow(scan, "doc_id long, terms array<int>, impacts array<long>, length double")


class Bucket:
    """Vectors of similar length, also by coordinate: which documents have a term, and its impact there."""

    def __init__(self, batch: pa.RecordBatch, n_terms: int):
        self.ids = batch.column(0).to_numpy()
        self.terms, self.values = (batch.column(c).flatten().to_numpy() for c in (1, 2))
        self.ends = batch.column(1).offsets.to_numpy()
        self.ends = self.ends - self.ends[0]
        self.length = batch.column(3).to_numpy()
        order = np.argsort(self.terms, kind="stable")
        self.row = np.repeat(np.arange(len(self.ids)), np.diff(self.ends))[order]
        self.value = self.values[order]
        self.of_term = np.searchsorted(self.terms[order], np.arange(n_terms + 1))

    def candidates(self, terms: np.ndarray, counts: np.ndarray, least: int, focus: int) -> np.ndarray:
        """Documents that may score `least` or more for an item, whose terms come heaviest first.

        The first `focus` coordinates are multiplied out."""
        known, rest = np.zeros(len(self.ids)), self.length**2
        for t, c in zip(terms[:focus], counts[:focus]):
            span = slice(self.of_term[t], self.of_term[t + 1])
            value = self.value[span].astype(float)
            known[self.row[span]] += c * value
            rest[self.row[span]] -= value**2
        left = np.linalg.norm(counts[focus:].astype(float))
        bound = known + left * np.sqrt(np.maximum(rest, 0) + self.length**2 * 1e-12)
        return np.flatnonzero(bound * SLACK >= least)

    def scores(self, rows: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Exact scores of some documents; item: how often it has each term."""
        sizes = self.ends[rows + 1] - self.ends[rows]
        first = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.ends[rows] - first, sizes)
        return np.add.reduceat(item[self.terms[at]] * self.values[at], first) if len(rows) else np.zeros(0, np.int64)


def searched(vectors: DataFrame, items: list[tuple], n_terms: int, k: int, floors: list[int]) -> DataFrame:
    """item (place in `items`), doc_id and score: each task's k best documents for every item.

    Tasks read their vectors from the longest to the shortest. items: terms and
    counts, heaviest first; floors: a score that k documents are known to reach."""
    shared, size, focus = vectors.sparkSession.sparkContext.broadcast((items, floors)), BUCKET, FOCUS

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, floors = shared.value
        least = list(floors)
        reach = [float(np.linalg.norm(counts.astype(float))) for _, counts in items]
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]
        whole = np.zeros(n_terms, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                bucket = Bucket(batch.slice(start, size), n_terms)
                longest = bucket.length.max() * SLACK
                for i, (terms, counts) in enumerate(items):
                    if reach[i] * longest < least[i]:
                        continue
                    rows = bucket.candidates(terms, counts, least[i], focus)
                    whole[terms] = counts
                    score = bucket.scores(rows, whole)
                    whole[terms] = 0
                    fit = score >= max(1, least[i])
                    if fit.any():
                        score, ids = np.append(best[i][0], score[fit]), np.append(best[i][1], bucket.ids[rows[fit]])
                        top = np.lexsort((ids, -score))[:k]
                        best[i] = score[top], ids[top]
                        if len(top) == k:
                            least[i] = max(least[i], int(score[top[-1]]))
        sizes = [len(s) for s, _ in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(items)), sizes).astype(np.int32)), pa.array(np.concatenate([b[1] for b in best])),
             pa.array(np.concatenate([b[0] for b in best]))], ["item", "doc_id", "score"])

    return vectors.select("doc_id", "terms", "impacts", "length").mapInArrow(scan, "item int, doc_id long, score long")


def best_of(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the k best documents for each item.

    A term is a run of letters, digits and characters beyond ASCII, with A-Z in
    lower case. Its weight falls with the number of documents that hold it:
    floor(1000 ln((2N + 2) / (2 df + 1))). A document's score sums, over the
    item's terms with repeats, weight * (10^9 tf div (1000 tf + 8 m)), where
    m = 25 + 75 n N div L for n terms in the document, L in all N documents that
    have any. Equal scores are ranked by ascending id; documents without a common
    term are not ranked.

    Null texts have no terms. Rows without doc_id can't be named and are left
    out. Rows that share an id are ranked one by one, as are repeated items, also
    those without id. Empty tables give an empty result. Terms are compared by
    64-bit hashes. Items are searched for in passes of PASS_TERMS terms.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    kind = items.schema["item_id"].dataType
    result = documents.sparkSession.createDataFrame([], f"item_id {kind.simpleString()}, rank int, doc_id long, score long")
    for run in item_passes(items.select("item_id", F.col("text").cast("string")), PASS_TERMS):
        vocabulary = np.unique(np.concatenate([terms for _, terms, _ in run]))
        docs = stored(counted(texts, vocabulary), "term-counts")
        n, total = docs.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
        if not n:
            break
        held = np.zeros(len(vocabulary), np.int64)
        for term, count in docs.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[term] = count
        weights = np.array([floor(1000 * log((2 * n + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
        sought = []
        for _, terms, counts in run:
            terms = np.searchsorted(vocabulary, terms)
            order = np.argsort(-(counts * weights[terms]), kind="stable")
            sought.append((terms[order], counts[order]))
        by_length = [F.desc("length"), F.col("doc_id")]
        vectors = impacts(docs, weights, n, total)
        vectors = stored(vectors.repartitionByRange(*by_length).sortWithinPartitions(*by_length), "impact-vectors")
        search = lambda part, floors: best_of(searched(part, sought, len(vocabulary), k, floors), k)
        seeds = vectors.orderBy(*by_length).limit(SEEDS)
        floors = [0] * len(sought)
        for item, least in search(seeds, floors).where(F.col("rank") == k).select("item", "score").collect():
            floors[item] = least
        names = documents.sparkSession.createDataFrame([(i, name) for i, (name, _, _) in enumerate(run)],
                                                       f"item int, item_id {kind.simpleString()}")
        found = search(vectors, floors).join(F.broadcast(names), "item")
        result = result.unionByName(found.select("item_id", "rank", "doc_id", "score"))
    return result
