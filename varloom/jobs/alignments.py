"""Alignment jobs over a folder of input tables: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.jobs.common import alignments, contigs, kept_alignments, marked_alignments
from varloom.operators import alignments as al
from varloom.operators import intervals, unaligned, validation
from varloom.operators.ordered import nsjoin
from varloom.session import scratch_dir, stored
from varloom.sinks import commits, files
from varloom.sources import sam
from varloom.tables import Tables


def sam_alignments(spark: SparkSession, root: str) -> DataFrame:
    """SAM records as alignment rows with sample, 0-based positions and end."""
    return alignments(spark, root).select(*sam.ALIGNMENT_COLUMNS)


def seqdict_read(spark: SparkSession, root: str) -> DataFrame:
    """Contig names and lengths from the @SQ lines of every SAM file."""
    return sam.sq_lines(Tables(spark, root).sam_lines)


def mapq_filter(spark: SparkSession, root: str, min_mapq: int = 20) -> DataFrame:
    """Records with mapping quality >= min_mapq, judged per record."""
    return kept_alignments(spark, root, min_mapq).select(
        "file", "name", "flag", "sample", "contig", "pos", "mapq"
    )


def sample_filter(spark: SparkSession, root: str, sample: str | None = None) -> DataFrame:
    """Records of one sample; without a name, the first sample in name order."""
    aln = alignments(spark, root)
    if sample is not None:
        return al.filter_sample(aln, sample).select("file", "name", "flag")
    first = aln.agg(F.min("sample").alias("_pick"))
    return aln.join(F.broadcast(first), aln["sample"] == first["_pick"]).select("file", "name", "flag")


def mapping_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-sample alignment summary."""
    return al.mapping_stats(alignments(spark, root))


def insert_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Insert-size distribution per sample and library."""
    return al.insert_size_histogram(alignments(spark, root))


def reads_per_contig(spark: SparkSession, root: str) -> DataFrame:
    """Mapped and mapq>=20 records per sample and genome contig, zeros included."""
    return al.reads_per_contig(alignments(spark, root), contigs(spark, root))


def interval_overlap(spark: SparkSession, root: str, window_kb: int = 100) -> DataFrame:
    """Every mapped record paired with each window it overlaps."""
    windows = intervals.tile_windows(contigs(spark, root), window_kb)
    aln = alignments(spark, root).filter(F.col("pos").isNotNull() & F.col("end").isNotNull())
    return intervals.assign_windows(aln, windows, window_kb).select("file", "name", "flag", "tile_id")


def coordinate_sort(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Rank of every record in its sample's coordinate order. `path` (a new shared folder
    by default) gets the records in that order, range-partitioned."""
    path = path or scratch_dir(spark, "sorted-alignments")
    if not files.finished(spark, path):
        ranked = al.coordinate_rank(alignments(spark, root), contigs(spark, root))
        ranked.repartitionByRange("sample", "rank").sortWithinPartitions("sample", "rank").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("sample", "name", "flag", "rank")


def mark_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate flag of every record passing the mapping-quality filter."""
    return marked_alignments(spark, root).select("sample", "name", "mate", "is_dup")


def finish_alignments(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Filtered, duplicate-marked and coordinate-ranked records of every sample.

    They are kept at `path` (a new shared folder by default; see `sinks.commits`),
    a folder per sample in rank order. Samples that it holds are not finished again."""
    path = path or scratch_dir(spark, "finished-alignments")
    done = commits.commits(spark, path)
    if done is None:
        marked = marked_alignments(spark, root)
    else:
        kept = nsjoin(kept_alignments(spark, root), F.broadcast(done.select("sample")), ["sample"], "left_anti")
        marked = al.mark_duplicates(stored(kept, "kept-alignments"))
    if done is None or not marked.isEmpty():
        ranked = al.coordinate_rank(marked, contigs(spark, root))
        commits.append_units(ranked.repartitionByRange("sample", "rank").sortWithinPartitions("sample", "rank"), path, ["sample"], ["sample"])
    return commits.read_units(spark, path, ["sample"]).select("sample", "name", "mate", "contig", "pos", "mapq", "is_dup", "rank")


def downsample_start(spark: SparkSession, root: str, max_reads: int = 50) -> DataFrame:
    """At most max_reads filtered records starting at any position of a sample."""
    return al.downsample_start(kept_alignments(spark, root), max_reads).select(
        "sample", "name", "mate", "contig", "pos"
    )


def duplicate_rate_by_library(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate figures per sample and library."""
    return al.duplicate_rate_by_library(marked_alignments(spark, root))


def library_complexity(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct molecules per library."""
    return al.library_complexity(al.duplicate_rate_by_library(marked_alignments(spark, root)))


def alignments_to_fastq(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The reads of all alignments as sequenced. `path` (a new shared folder by default)
    gets their FASTQ text: per file and read group two with mates in equal order and one with single reads."""
    reads = stored(unaligned.sequenced_reads(alignments(spark, root)), "sequenced-reads")
    path = path or scratch_dir(spark, "unaligned-fastq")
    if not files.finished(spark, path):
        files.write_text(unaligned.fastq_text(reads), path, ["name", "copy", "slot"], file_col="output", compression="gzip")
    return reads.drop("copy", "paired")


def validate_alignments(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Problems of SAM records, one row each. Under `path` (a new shared folder by default),
    `records` gets the sound records and `quarantine` the lines of the others with their problems."""
    path = path or scratch_dir(spark, "validated-alignments")
    checked = stored(validation.checked_records(Tables(spark, root).sam_lines, contigs(spark, root)), "checked-records")
    checked.where("size(problems) = 0").select("record.*").write.mode("overwrite").parquet(f"{path}/records")
    held = checked.where("size(problems) > 0").drop("record")
    held.write.mode("overwrite").parquet(f"{path}/quarantine")
    return held.select("line_id", F.explode("problems").alias("problem"), "file", "name")
