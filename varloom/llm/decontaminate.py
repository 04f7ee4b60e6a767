"""Benchmark decontamination by winnowing.

A window is `WINDOW` consecutive words of a benchmark item, or the whole item
if it is shorter. The fingerprint of a window is the least hash of its
`GRAM`-word grams. Equal windows have equal fingerprints, so every shared span
of `WINDOW` words or more is found; neighbouring windows mostly share their
fingerprint, so few are looked up. A document window whose fingerprint occurs
in the benchmark is then compared by its words.

The benchmark's distinct fingerprints go to the tasks in blocks of at most
`BLOCK` (8 bytes each); a larger benchmark takes several passes over the
documents and misses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varloom.llm.textscan import Scan, mix, ngrams, pieces
from varloom.session import stored

WINDOW, GRAM = 10, 5
BLOCK = 4_000_000

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a blank.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

HITS = "array<struct<start:int,size:int,words:binary>>"


def window_fingerprints(words: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and fingerprint of each run of `size` words inside one text."""
    gram = min(GRAM, size)
    grams = ngrams(words, gram)
    count = max(0, len(words) - size + 1)
    least = reduce(np.minimum, (grams[j : j + count] for j in range(size - gram + 1)))
    first = np.flatnonzero(text[:count] == text[size - 1 :][:count])
    return first, mix(least[first] + np.uint64(size))


class WordScan(Scan):
    """Texts with their folded words, the words' hashes and the text of each."""

    def __init__(self, texts: list[bytes]):
        super().__init__(texts, FOLD)
        self.word_starts, self.word_ends = self.runs(self.data != 32)
        self.words = self.hashes(self.word_starts, self.word_ends)
        self.text = self.text_of(self.word_starts)
        self.counts = np.bincount(self.text, minlength=len(texts))

    def spelled(self, first: int, size: int) -> bytes:
        return b" ".join(self.bytes[self.word_starts[first] : self.word_ends[first + size - 1]].split())


def item_windows(benchmark: DataFrame) -> DataFrame:
    """item_id (string), size, words, fingerprint of every window of every item."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, texts in pieces(batch.column(1).to_pylist()):
                at = WordScan(texts)
                short = np.unique(at.counts[(at.counts > 0) & (at.counts < WINDOW)])
                rows = []
                for size in [*short.tolist(), WINDOW]:
                    starts, prints = window_fingerprints(at.words, at.text, size)
                    for p, h in zip(starts.tolist(), prints.view(np.int64).tolist()):
                        if size == WINDOW or at.counts[at.text[p]] == size:
                            rows.append((ids[first + at.text[p]], size, at.spelled(p, size), h))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows) if rows else [[]] * 4, (pa.string(), pa.int32(), pa.binary(), pa.int64()))],
                    ["item_id", "size", "words", "fingerprint"])

    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    return items.where("item_id is not null and text is not null").mapInArrow(
        scan, "item_id string, size int, words binary, fingerprint long")


def candidate_windows(documents: DataFrame, known: dict[int, np.ndarray]) -> DataFrame:
    """Per document its number of words and the windows whose fingerprint is known.

    documents: row, id, text. known: for each window size the sorted fingerprints to look for.
    """
    context = documents.sparkSession.sparkContext
    shared = context.broadcast({size: (prints, np.bincount(
        (prints & np.uint64(0xFFFFF)).astype(np.int64), minlength=1 << 20) > 0) for size, prints in known.items()})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros(batch.num_rows, np.int64)
            hits: list[list[dict] | None] = [None] * batch.num_rows
            for first, texts in pieces(batch.column(2).to_pylist()):
                at = WordScan(texts)
                counts[first : first + len(texts)] = at.counts
                before = np.cumsum(at.counts) - at.counts
                for size, (prints, seen) in shared.value.items():
                    starts, found = window_fingerprints(at.words, at.text, size)
                    maybe = np.flatnonzero(seen[(found & np.uint64(0xFFFFF)).astype(np.int64)])
                    for p in starts[maybe[np.isin(found[maybe], prints)]].tolist():
                        k = first + at.text[p]
                        hits[k] = hits[k] or []
                        hits[k].append({"start": p - before[at.text[p]], "size": size, "words": at.spelled(p, size)})
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts), pa.array(hits, HIT_TYPE)],
                ["row", "id", "n_words", "hits"])

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(scan, f"row long, id {kind}, n_words long, hits {HITS}")


HIT_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("size", pa.int32()), ("words", pa.binary())]))


def covered_words() -> Column:
    """Words of a window that no window before it in (start, size) order covers."""
    earlier = Window.partitionBy("row").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    reached = F.coalesce(F.max(end).over(earlier), F.lit(0))
    return F.greatest(F.lit(0), end - F.greatest("start", reached))


def contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  block: int = BLOCK) -> DataFrame:
    """One row per document: its id, n_words, n_hit and the sorted item_ids found in it.

    n_hit counts the words inside any occurrence of a benchmark window. A null
    or wordless text has no words and no hits; items without id, text or words
    are never found; documents with the same id are judged one by one.
    """
    windows = stored(item_windows(benchmark), "benchmark-windows")
    prints = windows.select("size", "fingerprint").distinct()
    blocks = max(1, -(-prints.count() // block))
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                             F.col(text_col).cast("string").alias("text"))
    if blocks > 1:  # every pass must see the same row numbers
        texts = stored(texts, "numbered-documents")
    found = None
    for k in range(blocks):
        part = prints.where(F.pmod("fingerprint", F.lit(blocks)) == k).toPandas()
        known = {int(size): np.sort(g.fingerprint.to_numpy().view(np.uint64)) for size, g in part.groupby("size")}
        scanned = stored(candidate_windows(texts, known), "benchmark-hits")
        rows = scanned if found is None else rows
        hits = scanned.select("row", F.inline("hits"))
        found = hits if found is None else found.unionByName(hits)
    matched = stored(found.join(windows.select("size", "words", "item_id").distinct(), ["size", "words"])
                     .select("row", "start", "size", "item_id"), "benchmark-matches")
    words = (matched.select("row", "start", "size").distinct().withColumn("new", covered_words())
             .groupBy("row").agg(F.sum("new").cast("long").alias("n_hit")))
    items = matched.groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return (rows.select("row", "id", "n_words").join(words.join(items, "row"), "row", "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
