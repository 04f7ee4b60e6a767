"""Shared inputs of the jobs: parsed tables derived from the raw line tables.

Reference tables (contig dictionary, sequence chunks) and finished alignments
are stage outputs: they are stored as Parquet in the session's shared folder,
which cuts their lineage, and later stages read only the columns they use. A
stage is built anew when the input files have changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varloom.operators import alignments as al
from varloom.operators import gvcf as gv
from varloom.session import stored
from varloom.sources import fasta, sam, vcf
from varloom.tables import Tables

_STAGE_OUTPUTS: dict[tuple, tuple] = {}


def input_state(spark: SparkSession, root: str) -> tuple:
    """Name, size and time of change of every input file of a folder."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files))


def stage_output(spark: SparkSession, root: str, name: str, build) -> DataFrame:
    """Stored result of `build()` for this session and the present input files."""
    key = (spark.sparkContext.applicationId, root, name)
    state = input_state(spark, root)
    if _STAGE_OUTPUTS.get(key, (None, None))[0] != state:
        _STAGE_OUTPUTS[key] = (state, stored(build(), name))
    return _STAGE_OUTPUTS[key][1]


def contigs(spark: SparkSession, root: str) -> DataFrame:
    """Genome dictionary: contig, contig_idx, length."""
    return stage_output(spark, root, "contigs", lambda: fasta.contig_lengths(Tables(spark, root).genome_fasta))


def chunks(spark: SparkSession, root: str, size: int = 4096) -> DataFrame:
    """Genome sequence in fixed-size chunks (see `fasta.reference_chunks`)."""
    return stage_output(spark, root, f"chunks-{size}", lambda: fasta.reference_chunks(Tables(spark, root).genome_fasta, size))


def alignments(spark: SparkSession, root: str) -> DataFrame:
    """Parsed SAM records with sample and library of their read group."""
    return sam.alignments(Tables(spark, root).sam_lines)


def kept_alignments(spark: SparkSession, root: str, min_mapq: int = 20) -> DataFrame:
    """Records passing the per-record mapping-quality filter."""
    return al.filter_mapq(alignments(spark, root), min_mapq)


def marked_alignments(spark: SparkSession, root: str, min_mapq: int = 20) -> DataFrame:
    """Kept records with their duplicate flag (the finished alignment table),
    range-partitioned by coordinate."""
    return stage_output(spark, root, f"marked_{min_mapq}",
                        lambda: al.mark_duplicates(stored(kept_alignments(spark, root, min_mapq), "kept-alignments")))


def gvcf_records(spark: SparkSession, root: str) -> DataFrame:
    """Parsed gVCF records of every sample (any contig)."""
    return vcf.read_gvcf(Tables(spark, root).gvcf_lines)


def genome_records(spark: SparkSession, root: str) -> DataFrame:
    """gVCF records on genome contigs, with contig_idx."""
    return gv.on_genome(gvcf_records(spark, root), contigs(spark, root))
