"""Pileup and read depth.

The pileup counts every aligned base (CIGAR M/=/X) of non-duplicate records per
(sample, contig, pos, base, strand, qual). Reads are shuffled whole, to the
stretch of the genome that they lie in, and only there taken apart into bases:
a read is far smaller than a row for each of its bases.

Depth is derived without exploding bases: every aligned block [start, end)
contributes +1 at start and -1 at end. Blocks are cut at the edges of fixed
stretches of a contig, whose depth is summed on its own (see `interval_depth`),
so no task ever holds a whole contig of one sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varloom.functions import cigar as cg
from varloom.operators import intervals

DEPTH_BLOCK = 1 << 20
PILEUP_BIN = 1 << 14
#: Stands for each base or quality of a read that has none at all.
UNKNOWN = "\ue000"


def aligned_blocks(aln: DataFrame, *more: str) -> DataFrame:
    """One row per aligned CIGAR block: sample, contig, strand, ref_start, read_off, len (+ seq, qual and the
    columns `more`)."""
    blocks = aln.filter(F.col("pos").isNotNull() & F.col("contig").isNotNull()).select(
        "sample", "contig", "strand", "seq", "qual", *more,
        F.explode(cg.aligned_blocks(F.col("cigar"), F.col("pos"))).alias("_b"),
    )
    return blocks.select(
        "sample", "contig", "strand", "seq", "qual", *more,
        F.col("_b.ref_start").alias("ref_start"), F.col("_b.read_off").alias("read_off"), F.col("_b.len").alias("len"),
    )


def aligned_bases(reads: DataFrame, *more: str) -> DataFrame:
    """One row per aligned read base (CIGAR M/=/X): sample, contig, pos, base
    (upper case), strand, qual (Phred) and the reads' columns `more`."""
    blocks = aligned_blocks(reads, *more)
    bases = blocks.select(
        "sample", "contig", "strand", "seq", "qual", "ref_start", "read_off", *more,
        F.explode(F.sequence(F.lit(0), F.col("len") - 1)).alias("_i"),
    )
    q = F.col("read_off") + F.col("_i") + 1
    return bases.select(
        "sample",
        "contig",
        (F.col("ref_start") + F.col("_i")).alias("pos"),
        F.upper(F.substring(F.col("seq"), q, 1)).alias("base"),
        "strand",
        (F.ascii(F.substring(F.col("qual"), q, 1)) - 33).cast("int").alias("qual"),
        *more,
    )


def bases_at(reads: DataFrame, sites: DataFrame, *more: str, keys=("contig",), bin_size: int = 256) -> DataFrame:
    """One row per aligned base at a site: the columns of `sites` (keys, pos and
    others), sample, base, qual (Phred) and the reads' columns `more`.

    Whole blocks are joined to the sites in their bins of `bin_size` bases, so only
    bases at sites become rows. With sample among `keys`, sites belong to samples."""
    blocks = aligned_blocks(reads, *more).withColumn("_bin", F.explode(F.sequence(
        F.expr(f"ref_start div {bin_size}"), F.expr(f"(ref_start + len - 1) div {bin_size}"))))
    found = blocks.join(sites.withColumn("_bin", F.expr(f"pos div {bin_size}")), [*keys, "_bin"]).where(
        "ref_start <= pos and pos < ref_start + len")
    at = (F.col("read_off") + F.col("pos") - F.col("ref_start") + 1).cast("int")
    rest = [c for c in sites.columns if c not in ("sample", *more)]
    return found.select(
        "sample", *rest, F.upper(F.substring(F.col("seq"), at, 1)).alias("base"),
        (F.ascii(F.substring(F.col("qual"), at, 1)) - 33).cast("int").alias("qual"), *more)


def binned_blocks(reads: DataFrame, size: int) -> DataFrame:
    """Aligned blocks, cut at multiples of `size`: sample, contig, strand, bin, at (place of the first base in
    the bin), bases (upper case) and quals, two texts of equal length."""
    bin_of = lambda pos: F.floor(pos / size)
    blocks = aligned_blocks(reads).withColumn("bin", F.explode(F.sequence(
        bin_of(F.col("ref_start")), bin_of(F.col("ref_start") + F.col("len") - 1))))
    start = F.greatest("ref_start", F.col("bin") * size)
    n = (F.least(F.col("ref_start") + F.col("len"), (F.col("bin") + 1) * size) - start).cast("int")
    first = (F.col("read_off") + start - F.col("ref_start") + 1).cast("int")
    part = lambda text: F.coalesce(F.rpad(F.substring(text, first, n), n, F.lit("\0")), F.repeat(F.lit(UNKNOWN), n))
    return blocks.select("sample", "contig", "strand", "bin", (start - F.col("bin") * size).cast("int").alias("at"),
                         part(F.upper("seq")).alias("bases"), part(F.col("qual")).alias("quals"))


def codes(texts: pa.Array) -> np.ndarray:
    """Code points of all texts in one row."""
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.int64)
    ends = np.frombuffer(offsets, np.int64 if pa.types.is_large_string(texts.type) else np.int32)[texts.offset:]
    text = np.frombuffer(data, np.uint8)[ends[0]:ends[len(texts)]]
    if text.size and text.max() > 127:  # other than ASCII
        text = np.frombuffer(text.tobytes().decode().encode("utf-32-le"), np.uint32)
    return text.astype(np.int64)


def places(blocks: pa.RecordBatch) -> np.ndarray:
    """Place in the bin of every base of `binned_blocks`."""
    lengths = pc.utf8_length(blocks["bases"]).to_numpy()
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths - blocks["at"].to_numpy(), lengths)


def pileup(reads: DataFrame, size: int = PILEUP_BIN) -> DataFrame:
    """Per (sample, contig, pos, base, strand, qual): n aligned bases.
    `reads` are the records to count (non-duplicate, quality-filtered)."""

    def letters(points: np.ndarray) -> pa.Array:
        found, where = np.unique(points, return_inverse=True)
        known = pa.array([None if chr(p) == UNKNOWN else chr(p) if p else "" for p in found], pa.string())
        return known.take(pa.array(where))

    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:  # a key holds place, base and quality, with 21 bits for a code point
            new, more = np.unique(places(batch) << 42 | codes(batch["bases"]) << 21 | codes(batch["quals"]), return_counts=True)
            keys, where = np.unique(np.concatenate((keys, new)), return_inverse=True)
            n = np.bincount(where, np.concatenate((n, more)), len(keys)).astype(np.int64)
        sample, contig, strand, bin_ = key
        same = lambda value: pa.repeat(value.cast(pa.string()), len(keys))
        qual = keys & (1 << 21) - 1
        yield pa.RecordBatch.from_arrays([
            same(sample), same(contig), pa.array(bin_.as_py() * size + (keys >> 42)), letters(keys >> 21 & (1 << 21) - 1), same(strand),
            pa.array(qual - 33, pa.int32(), mask=qual == ord(UNKNOWN)), pa.array(n)], ["sample", "contig", "pos", "base", "strand", "qual", "n"])

    return binned_blocks(reads, size).groupBy("sample", "contig", "strand", "bin").applyInArrow(
        count, "sample string, contig string, pos long, base string, strand string, qual int, n long")


def depth_runs(reads: DataFrame, block_size: int = DEPTH_BLOCK) -> DataFrame:
    """Maximal runs of equal non-zero read depth: sample, contig, start, end, depth."""
    b = aligned_blocks(reads).select("sample", "contig", F.col("ref_start").alias("start"),
                                     (F.col("ref_start") + F.col("len")).alias("end"))
    return interval_depth(b, ["sample", "contig"], block_size=block_size)


def interval_depth(iv: DataFrame, group_cols, start: str = "start", end: str = "end",
                   block_size: int = DEPTH_BLOCK, weight: str | None = None) -> DataFrame:
    """Maximal runs of equal non-zero coverage by the intervals [start, end) of
    each group: group columns, start, end, depth (number of covering intervals,
    or the sum of their column `weight`).

    Intervals are cut at the edges of position blocks, so that the depth in a block
    follows from its own events (+1 at start, -1 at end, pre-aggregated per
    position). Only the runs that touch an edge are then looked at again, to join
    those that go on in the next block.
    """
    g = list(group_cols)
    block_of = lambda pos: F.floor(pos / block_size)
    cut = iv.filter(F.col(end) > F.col(start)).select(
        *g, F.col(start).alias("s"), F.col(end).alias("e"), (F.col(weight) if weight else F.lit(1)).alias("w"),
        F.explode(F.sequence(block_of(F.col(start)), block_of(F.col(end) - 1))).alias("_blk"))
    event = lambda pos, delta: F.struct(pos.cast("bigint").alias("pos"), delta.alias("delta"))
    events = cut.select(*g, "_blk", F.explode(F.array(
        event(F.greatest("s", F.col("_blk") * block_size), F.col("w")),
        event(F.least("e", (F.col("_blk") + 1) * block_size), -F.col("w")))).alias("_e"))
    changes = events.groupBy(*g, "_blk", F.col("_e.pos").alias("start")).agg(F.sum("_e.delta").alias("_delta")).where("_delta != 0")
    order = Window.partitionBy(*g, "_blk").orderBy("start")
    runs = changes.select(
        *g, "start", F.lead("start").over(order).alias("end"),
        F.sum("_delta").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("depth")).where("depth > 0")
    at_edge = (F.col("start") % block_size == 0) | (F.col("end") % block_size == 0)
    along = Window.partitionBy(*g).orderBy("start")  # two runs a block at most
    goes_on = (F.lag("end").over(along) == F.col("start")) & (F.lag("depth").over(along) == F.col("depth"))
    edge = runs.where(at_edge).withColumn("_new", F.when(goes_on, 0).otherwise(1))
    edge = edge.withColumn("_run", F.sum("_new").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    joined = edge.groupBy(*g, "_run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("depth").alias("depth"))
    return runs.where(~at_edge).unionByName(joined.drop("_run"))


def coverage_by_window(runs: DataFrame, windows: DataFrame, samples: DataFrame, window_kb: int) -> DataFrame:
    """Per (sample, window), zeros included: bases (sum of depth), covered
    positions (depth >= 1) and mean depth. Runs are cut at window edges by
    arithmetic on the window index, then summed."""
    size = intervals.window_size(window_kb)
    pieces = runs.withColumn(
        "_w", F.explode(F.sequence(F.expr(f"start div {size}"), F.expr(f"(end - 1) div {size}")))
    ).withColumn("_len", F.least(F.col("end"), (F.col("_w") + 1) * size) - F.greatest(F.col("start"), F.col("_w") * size))
    per = pieces.groupBy("sample", "contig", (F.col("_w") * size).alias("start")).agg(
        F.sum(F.col("_len") * F.col("depth")).alias("bases"), F.sum("_len").alias("covered")
    )
    grid = samples.crossJoin(F.broadcast(windows.select("tile_id", "contig", "start", "end")))
    out = grid.join(per, ["sample", "contig", "start"], "left")
    bases = F.coalesce(F.col("bases"), F.lit(0)).cast("bigint")
    return out.select(
        "sample", "tile_id", "contig", "start", "end",
        bases.alias("bases"),
        F.coalesce(F.col("covered"), F.lit(0)).cast("bigint").alias("covered"),
        F.when(F.col("end") > F.col("start"), bases / (F.col("end") - F.col("start"))).alias("mean_depth"),
    )


def depth_quantiles(runs: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Per sample, depth quantiles over covered positions.

    A depth histogram (positions per depth value) is built by aggregation; it
    has one row per distinct depth, so the cumulative scan per sample runs over
    a small table. The answer is exact: the smallest depth whose cumulative
    count reaches q*N.
    """
    hist = runs.groupBy("sample", "depth").agg(F.sum(F.col("end") - F.col("start")).alias("_n"))
    w = Window.partitionBy("sample").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("_n").over(w)).withColumn(
        "_tot", F.sum("_n").over(Window.partitionBy("sample"))
    )
    aggs = []
    for q in quantiles:
        name = "p" + str(int(round(q * 100)))
        aggs.append(F.min(F.when(F.col("_cum") >= F.lit(q) * F.col("_tot"), F.col("depth"))).alias(name))
    return hist.groupBy("sample").agg(*aggs)


def target_coverage(runs: DataFrame, targets: DataFrame, samples: DataFrame, min_depth: int = 20,
                    bin_size: int = 100_000) -> DataFrame:
    """Per (sample, target), zeros included: mean depth and the share of the
    target's positions with depth >= min_depth (binned overlap join)."""
    r = runs.select(F.col("sample"), F.col("contig").alias("_rc"), F.col("start").alias("_rs"),
                    F.col("end").alias("_re"), "depth")
    t = targets.select("target_id", "contig", "start", "end")
    ov = intervals.bin_overlap_join(r, t, bin_size, lkeys=("_rc", "_rs", "_re"), rkeys=("contig", "start", "end"))
    ov = ov.withColumn("_len", F.least(F.col("_re"), F.col("end")) - F.greatest(F.col("_rs"), F.col("start")))
    per = ov.groupBy("sample", "target_id").agg(
        F.sum(F.col("_len") * F.col("depth")).alias("_bases"),
        F.sum(F.when(F.col("depth") >= int(min_depth), F.col("_len")).otherwise(0)).alias("_deep"),
    )
    grid = samples.crossJoin(F.broadcast(t))
    out = grid.join(per, ["sample", "target_id"], "left")
    width = F.col("end") - F.col("start")
    return out.select(
        "sample", "target_id", "contig", "start", "end",
        F.when(width > 0, F.coalesce(F.col("_bases"), F.lit(0)) / width).alias("mean_depth"),
        F.when(width > 0, F.coalesce(F.col("_deep"), F.lit(0)) / width).alias("pct20"),
    )
