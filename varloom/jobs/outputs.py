"""Jobs that write stage outputs and read them back: (spark, tables_dir) -> DataFrame.

Each job writes to a new folder under the session's checkpoint folder
(`spark.checkpoint.dir`, shared storage on a cluster) and returns the written
data as read back from there, so its result is what a later stage would read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.jobs import gvcf as gvcf_jobs
from varloom.jobs.common import contigs, marked_alignments
from varloom.operators import joint
from varloom.session import scratch_dir
from varloom.sinks import files
from varloom.sources.cohort import read_cohort as scan_cohort


def _fresh(spark: SparkSession, name: str) -> str:
    return scratch_dir(spark, f"{name}-{uuid.uuid4().hex}")


def write_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Finished alignments written per sample in coordinate order, read back."""
    path = _fresh(spark, "alignments")
    files.write_alignments(marked_alignments(spark, root), contigs(spark, root), path)
    return spark.read.parquet(path)


def write_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Cohort store after importing all samples twice (the second import adds nothing), read back."""
    path = gvcf_jobs.cohort_store(spark, root)
    return scan_cohort(spark, gvcf_jobs.cohort_store(spark, root, path))


def read_cohort(spark: SparkSession, root: str, contig_names=None) -> DataFrame:
    """Cohort records of the given contigs (all when None) from a fresh store."""
    return scan_cohort(spark, gvcf_jobs.cohort_store(spark, root), contig_names)


def joint_vcf_lines(spark: SparkSession, root: str) -> DataFrame:
    """Multi-sample VCF text of the joint genotypes: sec, k1, k2 order key and line."""
    rows = gvcf_jobs.genotype_cohort(spark, root)
    return joint.vcf_lines(rows, gvcf_jobs.gvcf_samples(spark, root), contigs(spark, root))


def write_vcf(spark: SparkSession, root: str) -> DataFrame:
    """Joint VCF written as ordered text; the lines read back with their part file."""
    path = _fresh(spark, "joint-vcf")
    files.write_text(joint_vcf_lines(spark, root), path, ["sec", "k1", "k2"])
    return spark.read.text(path).select(F.col("_metadata.file_name").alias("part"), "value")
