"""Jobs that weigh aligned bases at or away from called variants: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varloom.jobs import common
from varloom.jobs.calling import genotype_likelihood
from varloom.jobs.coverage import counted_reads, samples
from varloom.jobs.gvcf import gvcf_samples, site_join
from varloom.operators import comparison, contamination, joint, phasing, recalibration
from varloom.session import scratch_dir, stored
from varloom.sinks import files


def phase_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every sample's heterozygous SNVs with their phase set and phased genotype."""
    sites = phasing.heterozygous_snvs(common.genome_records(spark, root))
    return phasing.phased(phasing.linked_sites(sites, counted_reads(spark, root)))


def estimate_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Share of each sample's reads that comes from another individual, with its likelihood."""
    sites = contamination.informative_sites(stored(joint.allele_counts(site_join(spark, root)), "allele-counts"))
    return contamination.contamination(contamination.site_bases(counted_reads(spark, root), sites), samples(spark, root))


def recalibrate_base_quality(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Error rates per read group, quality, cycle and context.

    `path` (a new shared folder by default) gets the finished alignments with the
    qualities that follow from these rates, one folder per sample."""
    sites = joint.variant_sites(common.genome_records(spark, root))
    counts = recalibration.error_counts(counted_reads(spark, root), recalibration.masked_genome(common.chunks(spark, root), sites))
    counts = stored(counts, "base-errors")
    path = path or scratch_dir(spark, "recalibrated")
    if not files.finished(spark, path):
        corrected = recalibration.with_corrected_qualities(common.marked_alignments(spark, root), counts)
        files.write_alignments(corrected, common.contigs(spark, root), path)
    return counts


def count_alleles(spark: SparkSession, root: str) -> DataFrame:
    """Fragments that carry each allele, per cohort SNV and sample."""
    counts = stored(joint.allele_counts(site_join(spark, root)), "allele-counts")
    return comparison.allele_fragments(counted_reads(spark, root), counts, samples(spark, root))


def compare_calls(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of the SNVs called from each sample's reads with those of its gVCF."""
    both = samples(spark, root).join(gvcf_samples(spark, root), "sample")
    return comparison.compared_calls(genotype_likelihood(spark, root), common.genome_records(spark, root), both)
