"""Per-sample calling jobs: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.jobs.common import contigs
from varloom.jobs.coverage import counted_reads
from varloom.operators import alignments as al
from varloom.operators import calling, intervals
from varloom.sources import fasta
from varloom.jobs import common
from varloom.tables import Tables


def _chunks(spark: SparkSession, root: str) -> DataFrame:
    return common.chunks(spark, root)


def genotype_likelihood(spark: SparkSession, root: str, heterozygosity: float = 0.01) -> DataFrame:
    """Diploid SNV likelihoods, GQ and GT for every covered position of each sample."""
    calls = calling.genotype_likelihoods(counted_reads(spark, root), _chunks(spark, root), heterozygosity)
    return calls.drop("ad", "nonref_pl")


def ref_confidence(spark: SparkSession, root: str, resolution: str = "bp", window_kb: int = 100) -> DataFrame:
    """Genomic-VCF records with reference confidence, per base ('bp') or banded."""
    calls = calling.genotype_likelihoods(counted_reads(spark, root), _chunks(spark, root))
    windows = intervals.tile_windows(contigs(spark, root), window_kb)
    return calling.reference_confidence(calls, windows, window_kb, resolution)


def call_sample(spark: SparkSession, root: str, window_kb: int = 100, max_reads: int = 0,
                heterozygosity: float = 0.01) -> DataFrame:
    """Per sample and window: pileup, SNV
    genotypes and per-base reference-confidence gVCF records. All reads count,
    unless max_reads caps those that start at one position."""
    reads = counted_reads(spark, root)
    if max_reads:
        reads = al.downsample_start(reads, max_reads)
    calls = calling.genotype_likelihoods(reads, _chunks(spark, root), heterozygosity)
    windows = intervals.tile_windows(contigs(spark, root), window_kb)
    return calling.reference_confidence(calls, windows, window_kb, "bp")


def gvcf_bands(spark: SparkSession, root: str, window_kb: int = 100) -> DataFrame:
    """GVCF-mode records: consecutive hom-ref positions of one window and one
    GQ band merged into blocks (END, min GQ, min DP); variants pass through."""
    return ref_confidence(spark, root, resolution="banded", window_kb=window_kb)


def call_units(spark: SparkSession, root: str, units: DataFrame, window_kb: int) -> DataFrame:
    """gVCF records of the given (sample, window) units alone, those of a unit in one partition.
    Reads that touch none of them are left out before they are taken apart into bases."""
    chunk = 1000 * max(n for n in (1, 2, 3, 4) if window_kb % n == 0)  # windows are whole chunks
    calls = calling.genotype_likelihoods(
        counted_reads(spark, root), common.chunks(spark, root, chunk), chunk=chunk,
        units=units.select("sample", "contig", "start"), unit_size=window_kb * 1000)
    return calling.reference_confidence(calls, intervals.tile_windows(contigs(spark, root), window_kb), window_kb)
