"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over windows of WINDOW bytes; the highest
response of each filter in a window goes to a softmax over the languages. The
network is trained in numpy on a bounded sample of labelled texts. A text's
prediction is the mean over all of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varloom.llm.textscan import pieces

WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 12
#: Labelled texts per language that the network is trained on, and windows taken from each.
SAMPLE_TEXTS, SAMPLE_WINDOWS = 600, 3


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, the last of each filled up with zeros, and their text."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts])
    padded = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist()))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), counts)


@dataclass
class ByteNetwork:
    """tables: per width, place in the filter and byte, the weights of all filters."""

    languages: list[str]
    tables: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], seed: int = 11) -> ByteNetwork:
        random = np.random.default_rng(seed)
        return cls(languages, [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                   random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32),
                   np.zeros(len(languages), np.float32))

    def responses(self, windows: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Response of each filter at each place: (window, place, filter)."""
        places = WINDOW - len(table) + 1
        total = table[0][windows[:, :places]]
        for j in range(1, len(table)):
            total += table[j][windows[:, j : j + places]]
        return total

    def chances(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled, 0) @ self.output + self.bias
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def predict(self, windows: np.ndarray, batch: int = 64) -> np.ndarray:
        """Chance of each language for each window."""
        parts = [self.chances(np.concatenate([self.responses(windows[k : k + batch], t).max(axis=1) for t in self.tables], axis=1))
                 for k in range(0, len(windows), batch)]
        return np.concatenate(parts)

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.01, seed: int = 5) -> None:
        """Adam on the cross-entropy; the gradient goes to the place of each filter's highest response."""
        random = np.random.default_rng(seed)
        weights = [*self.tables, self.output, self.bias]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step, filters = 0, np.arange(FILTERS)
        for _ in range(epochs):
            order = random.permutation(len(windows))
            for k in range(0, len(order), batch):
                x, y = windows[order[k : k + batch]], labels[order[k : k + batch]]
                found = [self.responses(x, t) for t in self.tables]
                best = [r.argmax(axis=1) for r in found]
                pooled = np.concatenate([np.take_along_axis(r, b[:, None], 1)[:, 0] for r, b in zip(found, best)], axis=1)
                error = self.chances(pooled)
                error[np.arange(len(y)), y] -= 1
                error /= len(y)
                back = (error @ self.output.T) * (pooled > 0)
                slopes = []
                for n, (table, at) in enumerate(zip(self.tables, best)):
                    slope = np.zeros_like(table)
                    part = back[:, n * FILTERS : (n + 1) * FILTERS]
                    for j in range(len(table)):
                        np.add.at(slope[j], (np.take_along_axis(x, at + j, 1), filters[None]), part)
                    slopes.append(slope)
                slopes += [np.maximum(pooled, 0).T @ error, error.sum(axis=0)]
                step += 1
                for w, g, m, v in zip(weights, slopes, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def fit_network(labelled: DataFrame, texts: int = SAMPLE_TEXTS) -> ByteNetwork:
    """A network trained on up to `texts` texts of each language. labelled: doc_id, text, lang.

    Rows without text or language are left out; without any row the network
    knows no language.
    """
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    spare = F.greatest(F.lit(1), F.length("text") - WINDOW)
    cuts = [F.substring("text", (1 + F.pmod(F.xxhash64("doc_id", F.lit(k)), spare)).cast("int"), F.lit(WINDOW)) for k in range(SAMPLE_WINDOWS)]
    rows = (labelled.where("text is not null and lang is not null")
            .select("doc_id", "lang", F.array(*cuts).alias("cuts")).withColumn("rank", rank).where(F.col("rank") <= texts)
            .select("lang", "rank", F.posexplode("cuts")).toPandas().sort_values(["lang", "rank", "pos"]))
    network = ByteNetwork.new(sorted(rows["lang"].unique().tolist()))
    if len(rows):
        random = np.random.default_rng(3)
        long = [t.encode("utf-8", "replace")[:WINDOW] for t in rows["col"]]
        short = [t[: random.integers(8, WINDOW)] for t in long]  # short texts must be told apart too
        labels = np.searchsorted(network.languages, rows["lang"].to_numpy(str))
        network.train(windows_of(long + short)[0], np.concatenate((labels, labels)))
    return network


def with_language(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """doc_id, lang_pred and score of every document, judged by its whole text.

    Texts that are null or have no letter get `und` and score 0.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in pieces(batch.column(1).to_pylist()):
                windows, owner = windows_of(texts)
                share = np.bincount(owner, minlength=len(texts))[:, None]
                starts = np.flatnonzero(np.diff(owner, prepend=-1))
                mean = np.add.reduceat(network.predict(windows), starts, axis=0) / share
                best = mean.argmax(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array([network.languages[k] for k in best]),
                     pa.array(mean.max(axis=1).astype(float))], ["doc_id", "lang_pred", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    text = F.when(F.col("text").cast("string").rlike(r"\p{L}"), F.col("text").cast("string"))
    cleaned = documents.select("doc_id", text.alias("text"))
    unknown = cleaned.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    if not network.languages:
        return unknown
    return cleaned.where("text is not null").mapInArrow(scan, f"doc_id {kind}, lang_pred string, score double").union(
        unknown.where(cleaned["text"].isNull()))
