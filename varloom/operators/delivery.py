"""Intake of a delivery of sequencing lanes: which lanes are new, complete and well-formed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.operators.reads import LANE, pair_mates
from varloom.session import stored
from varloom.sources import fastq


def judged_lanes(sheet: DataFrame, known: DataFrame, fastq_lines: DataFrame, bad_files: DataFrame) -> DataFrame:
    """sample, library, lane, status, r1_file and r2_file of every lane of `sheet`.

    status is the first that applies: conflict (rows that differ), known (`known`
    lists the lane), missing_file, malformed (a file of `bad_files`), else null:
    whether mates agree is still to be seen."""
    rows = fastq.normalized_sheet(sheet).groupBy(*LANE).agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct("r1_file", "r2_file")).alias("_files")).select(*LANE, "_n", "_files.*")
    held = fastq.normalized_sheet(known).select(*LANE).distinct().withColumn("_known", F.lit(True))
    rows = rows.join(held, LANE, "left")
    files = fastq_lines.select("file").distinct().join(bad_files.select("file").distinct().withColumn("_bad", F.lit(True)), "file", "left")
    for mate in ("r1", "r2"):
        state = files.select(F.col("file").alias(f"{mate}_file"), F.coalesce("_bad", F.lit(False)).alias(f"_{mate}"))
        rows = rows.join(state, f"{mate}_file", "left")
    status = (F.when(F.col("_n") > 1, "conflict").when(F.col("_known"), "known")
              .when(F.col("_r1").isNull() | F.col("_r2").isNull(), "missing_file").when(F.col("_r1") | F.col("_r2"), "malformed"))
    return rows.select(*LANE, status.alias("status"), "r1_file", "r2_file")


def accepted(lanes: DataFrame, fastq_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Final status and number of pairs of each judged lane, and the read pairs of the accepted ones.

    A lane with an orphan or with mates that disagree in name is unpaired."""
    open_ = lanes.where("status is null").drop("status")
    reads = fastq.read_fastq(fastq_lines, keep_header=True)
    pairs = stored(pair_mates(open_, reads), "delivered-pairs")
    counts = pairs.groupBy(*LANE).agg(F.count(F.lit(1)).alias("_pairs"), F.bool_and(F.col("status") == "ok").alias("_sound"))
    counts = stored(counts, "delivered-lanes")
    sound = F.coalesce("_sound", F.lit(False))
    status = F.coalesce("status", F.when(sound, "accepted").otherwise("unpaired"))
    judged = lanes.join(counts, LANE, "left").select(
        *LANE, status.alias("status"), F.when(status == "accepted", F.col("_pairs")).otherwise(0).cast("bigint").alias("pairs"))
    return judged, pairs.join(counts.where("_sound"), LANE, "left_semi").drop("status")
