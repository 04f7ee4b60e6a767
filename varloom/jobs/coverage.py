"""Pileup, depth and coverage jobs: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.jobs.common import alignments, contigs, marked_alignments
from varloom.operators import coverage as cov
from varloom.operators import intervals
from varloom.sources import bed
from varloom.tables import Tables


def counted_reads(spark: SparkSession, root: str) -> DataFrame:
    """Records that count towards pileup and depth: mapq >= 20 and not duplicates."""
    return marked_alignments(spark, root).filter(~F.col("is_dup"))


def samples(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null samples of the alignment records."""
    return alignments(spark, root).filter(F.col("sample").isNotNull()).select("sample").distinct()


def pileup(spark: SparkSession, root: str) -> DataFrame:
    """Aligned bases per sample, position, base, strand and quality."""
    return cov.pileup(counted_reads(spark, root))


def coverage_bedgraph(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of equal non-zero depth per sample and contig."""
    return cov.depth_runs(counted_reads(spark, root))


def coverage_by_window(spark: SparkSession, root: str, window_kb: int = 100) -> DataFrame:
    """Aligned bases, covered positions and mean depth per sample and window."""
    windows = intervals.tile_windows(contigs(spark, root), window_kb)
    runs = cov.depth_runs(counted_reads(spark, root))
    return cov.coverage_by_window(runs, windows, samples(spark, root), window_kb)


def depth_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of depth over covered positions per sample."""
    return cov.depth_quantiles(cov.depth_runs(counted_reads(spark, root)))


def bed_read(spark: SparkSession, root: str) -> DataFrame:
    """Capture targets from BED text with their line ordinal as id."""
    return bed.read_bed(Tables(spark, root).interval_lines)


def interval_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Clean, merged and ordered capture targets."""
    return bed.normalize_targets(bed_read(spark, root), contigs(spark, root))


def target_coverage(spark: SparkSession, root: str, min_depth: int = 20) -> DataFrame:
    """Mean depth and share of bases at min_depth or more per sample and target."""
    targets = interval_normalize(spark, root)
    runs = cov.depth_runs(counted_reads(spark, root))
    return cov.target_coverage(runs, targets, samples(spark, root), min_depth)
