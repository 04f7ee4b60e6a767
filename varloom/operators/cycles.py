"""Base quality and composition by sequencing cycle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = ["sample", "library", "stage", "mate"]
SUMS = ["bases", "quality", "a", "c", "g", "t", "n"]
#: Which sum a letter adds to; others only count as bases.
LETTERS = np.zeros(256, np.int64)
for _i, _pair in enumerate(("Aa", "Cc", "Gg", "Tt", "Nn"), 1):
    LETTERS[list(_pair.encode())] = _i


def cycle_figures(reads: DataFrame) -> DataFrame:
    """Per library, stage, mate and cycle (1-based place in the read): bases,
    mean_quality, and the number of a, c, g, t and n in either case.

    Each batch of reads is added up place by place, so a task passes on a row per
    group and cycle and no row per base."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(zip(*(batch.column(k).to_pylist() for k in range(4))))
            groups = {key: i for i, key in enumerate(dict.fromkeys(keys))}
            seq, qual = ([x or "" for x in batch.column(k).to_pylist()] for k in (4, 5))
            sizes = np.fromiter(map(len, seq), np.int64, len(seq))
            width = int(sizes.max(initial=0)) + 1
            first = np.cumsum(sizes) - sizes
            place = np.arange(sizes.sum()) - np.repeat(first, sizes)
            cell = np.repeat(np.fromiter(map(groups.get, keys), np.int64, len(keys)), sizes) * width + place
            letters = LETTERS[np.frombuffer("".join(seq).encode("ascii", "replace"), np.uint8)]
            scores = np.frombuffer("".join(qual).encode("ascii", "replace"), np.uint8).astype(np.int64) - 33
            cells = len(groups) * width
            sums = [np.bincount(cell, minlength=cells), np.bincount(cell, scores, cells).astype(np.int64)]
            sums += [np.bincount(cell[letters == k], minlength=cells) for k in range(1, 6)]
            seen = np.flatnonzero(sums[0])
            names = list(groups)
            labels = zip(*(names[i] for i in (seen // width).tolist())) if len(seen) else [[]] * 4
            types = (pa.string(), pa.string(), pa.string(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, t) for c, t in zip(labels, types)), pa.array((seen % width + 1).astype(np.int32)), *(pa.array(s[seen]) for s in sums)],
                [*GROUP, "cycle", *SUMS])

    ordered = reads.where("length(seq) = length(qual)").select(*GROUP, "seq", "qual")
    parts = ordered.mapInArrow(scan, "sample string, library string, stage string, mate int, cycle int, " + ", ".join(f"{s} long" for s in SUMS))
    total = parts.groupBy(*GROUP, "cycle").agg(*(F.sum(s).alias(s) for s in SUMS))
    return total.select(*GROUP, "cycle", "bases", (F.col("quality") / F.col("bases")).alias("mean_quality"), *SUMS[2:])
