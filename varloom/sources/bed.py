"""Capture-target BED text (one row per line) into intervals.

Lines are read in line order; a trailing carriage return is removed; empty,
'#', 'track' and 'browser' lines are skipped. The target id is the 0-based
order of a kept line. A kept line with fewer than three fields or a
non-integer coordinate fails the job (strict casts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.operators.ordered import DEFAULT_BLOCK, dense_index


def read_bed(lines: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """tile_id, contig, start, end, name."""
    clean = lines.select("line_id", F.regexp_replace("line", r"\r$", "").alias("line"))
    kept = clean.filter(
        (F.col("line") != "")
        & ~F.col("line").startswith("#")
        & ~F.col("line").startswith("track")
        & ~F.col("line").startswith("browser")
    )
    f = F.split(F.col("line"), "\t")
    short = F.size(f) < 3
    parsed = kept.select(
        "line_id",
        F.when(short, F.raise_error(F.concat(F.lit("BED line with fewer than three fields: "), F.col("line"))))
        .otherwise(F.get(f, 0)).alias("contig"),
        F.get(f, 1).cast("bigint").alias("start"),
        F.get(f, 2).cast("bigint").alias("end"),
        F.nullif(F.get(f, 3), F.lit("")).alias("name"),
    )
    ranked = dense_index(parsed, ["line_id"], block_size=block_size, out_col="tile_id")
    return ranked.select(F.col("tile_id").cast("bigint"), "contig", "start", "end", "name")


def normalize_targets(targets: DataFrame, contigs: DataFrame) -> DataFrame:
    """Drop empty and unknown-contig intervals, clip to the contig length,
    merge overlapping or touching intervals per contig and rank them by
    (contig_idx, start): target_id, contig, contig_idx, start, end, n_targets."""
    from varloom.operators.intervals import merge_intervals

    c = contigs.select(F.col("contig").alias("_c"), "contig_idx", F.col("length").alias("_len"))
    t = targets.join(F.broadcast(c), targets["contig"] == c["_c"], "inner").select(
        "contig", "contig_idx", "start", F.least(F.col("end"), F.col("_len")).alias("end")
    ).filter(F.col("end") > F.col("start"))
    merged = merge_intervals(t, ["contig", "contig_idx"], touch=True, count_col="n_targets")
    ranked = dense_index(merged, ["contig_idx", "start"], block=F.col("contig_idx"), out_col="target_id")
    return ranked.select(
        F.col("target_id").cast("bigint"), "contig", F.col("contig_idx").cast("int"), "start", "end",
        F.col("n_targets").cast("bigint"),
    )
