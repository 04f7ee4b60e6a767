"""Genome intervals: fixed-size windows, whole-contig intervals, binned overlap
joins and interval merging.

All coordinates are 0-based half-open. Windows come from the contig table,
which is bounded by the reference assembly (one row per contig), so it is the
only side ever broadcast explicitly; every other join is left to adaptive
execution, which broadcasts only what it has measured to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varloom.operators.ordered import running_totals


def window_size(window_kb: int) -> int:
    if window_kb is None or int(window_kb) <= 0:
        raise ValueError(f"window_kb must be positive, got {window_kb!r}")
    return int(window_kb) * 1000


def n_windows(length_col, size: int):
    """Windows tiling a contig: ceil(length / size), one for an empty contig."""
    return F.greatest(F.expr(f"CAST(ceil({length_col} / {size}) AS BIGINT)"), F.lit(1)).cast("bigint")


def tile_windows(contigs: DataFrame, window_kb: int = 100) -> DataFrame:
    """Cut each contig (contig, contig_idx, length) into consecutive windows of
    window_kb*1000 bases, the last one short; an empty contig gets (0, 0).

    tile_id is the 0-based rank of the window over (contig_idx, start): the
    number of windows of earlier contigs plus the window's index in its contig.
    """
    size = window_size(window_kb)
    per_contig = contigs.select("contig", "contig_idx", "length").withColumn("_nw", n_windows("length", size))
    # Prefix over the contig table (one row per contig, small by construction).
    first_tile = running_totals(per_contig, "contig_idx", {"_first": F.col("_nw")})
    win = first_tile.select(
        "contig",
        "contig_idx",
        "length",
        "_first",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_nw") - 1)).alias("_i"),
    )
    return win.select(
        (F.col("_first") + F.col("_i")).alias("tile_id"),
        "contig",
        F.col("contig_idx").cast("int").alias("contig_idx"),
        (F.col("_i") * size).alias("start"),
        F.least((F.col("_i") + 1) * size, F.col("length")).cast("bigint").alias("end"),
    )


def contig_windows(contigs: DataFrame) -> DataFrame:
    """One interval (0, length) per contig."""
    return contigs.select(
        "contig",
        F.col("contig_idx").cast("int").alias("contig_idx"),
        F.lit(0).cast("bigint").alias("start"),
        F.col("length").cast("bigint").alias("end"),
    )


def window_of(pos_col, size: int):
    """Index of the fixed-size window that contains a 0-based position."""
    return F.expr(f"{pos_col} div {size}")


def assign_windows(records: DataFrame, windows: DataFrame, window_kb: int, start="pos", end="end") -> DataFrame:
    """Pair each record [start, end) with every window of its contig that it
    overlaps. Windows are regular, so the window indices a record touches are
    computed arithmetically and the match is an equi-join on (contig, start),
    never a theta join. Records on contigs with no windows give no row; empty
    records and zero-length windows match nothing."""
    size = window_size(window_kb)
    r = records.filter(F.col(end) > F.col(start)).withColumn(
        "_w",
        F.explode(F.sequence(F.expr(f"`{start}` div {size}"), F.expr(f"(`{end}` - 1) div {size}"))),
    ).withColumn("_wstart", F.col("_w") * size)
    w = windows.select(
        F.col("contig").alias("_wcontig"),
        F.col("start").alias("_wstart2"),
        F.col("end").alias("_wend"),
        "tile_id",
    )
    joined = r.join(
        F.broadcast(w),
        (r["contig"] == w["_wcontig"]) & (r["_wstart"] == w["_wstart2"]),
        "inner",
    ).filter((F.col("_wend") > F.col(start)) & (F.col(end) > F.col("_wstart2")) & (F.col("_wend") > F.col("_wstart2")))
    return joined.drop("_w", "_wstart", "_wcontig", "_wstart2", "_wend")


def bin_overlap_join(left: DataFrame, right: DataFrame, bin_size: int, how: str = "inner",
                     lkeys=("contig", "start", "end"), rkeys=("contig", "start", "end")) -> DataFrame:
    """Overlap join of two interval tables of arbitrary intervals.

    Both sides are exploded over the bins of `bin_size` bases they touch, joined
    on (contig, bin) and filtered by the exact overlap test; a pair is kept only
    in the bin holding the greater of the two starts, so each overlapping pair
    appears once without a distinct. `left` columns must not clash with `right`.
    """
    lc, ls, le = lkeys
    rc, rs, re_ = rkeys
    lb = left.withColumn(
        "_bin", F.explode(F.sequence(F.expr(f"`{ls}` div {bin_size}"), F.expr(f"greatest(`{le}` - 1, `{ls}`) div {bin_size}")))
    )
    rb = right.withColumn(
        "_rbin", F.explode(F.sequence(F.expr(f"`{rs}` div {bin_size}"), F.expr(f"greatest(`{re_}` - 1, `{rs}`) div {bin_size}")))
    )
    cond = (lb[lc] == rb[rc]) & (lb["_bin"] == rb["_rbin"])
    joined = lb.join(rb, cond, "inner").filter(
        (F.col(ls) < F.col(re_)) & (F.col(rs) < F.col(le))
        & (F.expr(f"greatest(`{ls}`, `{rs}`) div {bin_size}") == F.col("_bin"))
    )
    return joined.drop("_bin", "_rbin")


def merge_intervals(intervals: DataFrame, group_cols, start="start", end="end", touch: bool = True,
                    count_col: str | None = None, block_size: int = 1 << 20) -> DataFrame:
    """Merge overlapping (and, with `touch`, adjacent) intervals per group into
    maximal ones: gaps-and-islands over intervals sorted by start, where an
    interval opens a new island when it starts after the maximum end of all
    earlier ones. Both the running maximum and the island numbering run by
    position blocks (`ordered.running_max` / `running_totals`), so one hot
    contig is spread over many tasks. Identical intervals are counted once
    first, which also makes the order unique.
    """
    from varloom.operators.ordered import running_max, running_totals

    g = list(group_cols)
    uniq = intervals.groupBy(*g, start, end).agg(F.count(F.lit(1)).alias("_k"))
    blk = F.expr(f"`{start}` div {int(block_size)}")
    with_max = running_max(uniq, [start, end], {"_prev_end": F.col(end)}, group_cols=g, block=blk)
    opens = F.col("_prev_end").isNull() | (
        (F.col(start) > F.col("_prev_end")) if touch else (F.col(start) >= F.col("_prev_end"))
    )
    flagged = with_max.withColumn("_open", opens.cast("int"))
    numbered = running_totals(flagged, [start, end], {"_island": F.col("_open")}, group_cols=g, block=blk,
                              inclusive=True)
    aggs = [F.min(start).alias(start), F.max(end).alias(end)]
    if count_col:
        aggs.append(F.sum("_k").cast("bigint").alias(count_col))
    return numbered.groupBy(*g, "_island").agg(*aggs).drop("_island")
