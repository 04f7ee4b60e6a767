"""Removal of lines that many documents share: notices, menus, bylines.

Every long line of every document is reduced to a 128-bit hash of its
normalised text. Hashes found in many documents are common; all their lines go,
but for those of the last document that holds them, so one copy stays in the
corpus. Kept lines are put together again in their order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.session import stored

BLANKS = " \t\n\v\f\r"
#: Hashes that hold more than one part in so many of all (document, hash) pairs are looked up by
#: broadcast, so that none of them fills a task. There can be no more of them than this.
HOT = 10_000


def line_keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """Per line the hash of its normalised text, None if that has fewer than `min_chars` code points.

    Normalised: without blanks at either end, A-Z in lower case. A null text is one empty line."""
    keys = []
    for line in (text or "").split("\n"):
        key = line.strip(BLANKS)
        keys.append(hashlib.md5(key.encode("utf-8", "replace").lower()).digest() if len(key) >= min_chars else None)
    return keys


def held_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """doc_id, key: the distinct long lines of each document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = set(line_keys(text.as_py(), min_chars)) - {None}
                keys += found
                ids += [doc_id] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "key"])

    return documents.where("doc_id is not null and text is not null").mapInArrow(scan, "doc_id long, key binary")


def common_lines(held: DataFrame, min_documents: int) -> DataFrame:
    """doc_id, keys: the common lines that each document loses."""
    common = stored(held.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("last"))
                    .where(F.col("n") >= min_documents), "common-lines")
    hot = F.col("n") > held.count() / HOT
    few = F.broadcast(common.where(hot))
    rest = held.join(few, "key", "left_anti").join(common.where(~hot), "key")
    lost = held.join(few, "key").unionByName(rest).where("doc_id < last")
    return lost.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))


def without_common_lines(documents: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """doc_id, kept (text), n_lines and n_dropped of every document.

    A line of at least `min_chars` code points goes if at least `min_documents`
    documents hold it and this is not the one with the largest id among them.
    A null or empty text is one empty line. Rows that share an id count as one
    document and lose the same lines. Rows without id don't count and keep all
    their lines. An empty table gives an empty one.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, keys in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                text, lost = text.as_py() or "", set(keys.as_py() or ())
                lines = text.split("\n")
                if lost:
                    kept = [line for line, key in zip(lines, line_keys(text, min_chars)) if key not in lost]
                    rows.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
                else:
                    rows.append((doc_id, text, len(lines), 0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                ["doc_id", "kept", "n_lines", "n_dropped"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    held = stored(held_lines(texts, min_chars).distinct(), "held-lines")
    lost = stored(common_lines(held, min_documents), "lost-lines")
    # The lost lines grow with the corpus, so they are never broadcast.
    return texts.join(lost.hint("merge"), "doc_id", "left").select("doc_id", "text", "keys").mapInArrow(
        cut, "doc_id long, kept string, n_lines long, n_dropped long")
