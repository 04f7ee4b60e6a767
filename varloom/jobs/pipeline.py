"""Whole-stage jobs: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varloom.jobs.common import contigs
from varloom.operators import reads as rd
from varloom.plans import stages
from varloom.session import stored
from varloom.sources import fasta, fastq
from varloom.jobs import common
from varloom.tables import Tables


def _aligned(spark: SparkSession, root: str, skip_trimming: bool = False) -> DataFrame:
    t = Tables(spark, root)
    lanes = fastq.clean_sheet(t.sample_sheet, t.fastq_lines)
    pairs = rd.pair_mates(lanes, fastq.read_fastq(t.fastq_lines, keep_header=True))
    mates = stages.pair_reads_for_alignment(stages.trimmed_or_raw(pairs, skip_trimming))
    chunks = common.chunks(spark, root)
    return common.stage_output(
        spark, root, f"aligned_{skip_trimming}",
        lambda: stages.align_reads(stored(mates, "mates"), rd.read_groups(lanes, t.fastq_lines), chunks),
    )


def align_sample(spark: SparkSession, root: str, skip_trimming: bool = False) -> DataFrame:
    """Trimmed pairs of every sample placed on the reference, with read groups,
    per-record mapping-quality filter, lanes merged, duplicates marked and
    coordinate rank."""
    fin = stages.finish(_aligned(spark, root, skip_trimming), contigs(spark, root))
    return fin.select("sample", "library", "rg_id", "name", "mate", "flag", "contig", "pos", "end", "strand",
                      "mapq", "cigar", "is_dup", "rank")


def run_all_stages(spark: SparkSession, root: str, skip_trimming: bool = False, window_kb: int = 100) -> DataFrame:
    """Prepare, trim, align, call and genotype every sample as one plan: the
    joint records of the cohort's variant sites."""
    t = Tables(spark, root)
    ctg = contigs(spark, root)
    chunks = common.chunks(spark, root)
    fin = common.stage_output(spark, root, f"finished_{skip_trimming}",
                              lambda: stages.finish(_aligned(spark, root, skip_trimming), ctg))
    records = common.stage_output(spark, root, f"gvcf_{skip_trimming}_{window_kb}",
                                  lambda: stages.call(fin, chunks, ctg, window_kb))
    return stages.genotype(records, ctg)
