"""Reference preparation jobs over a folder of input tables.

Each function takes (spark, tables_dir) and returns a lazy DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.operators import intervals, reference
from varloom.session import scratch_dir
from varloom.jobs import common
from varloom.sinks import files
from varloom.sources import fasta
from varloom.tables import Tables


def _genome(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).genome_fasta


def _dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The sequence dictionary, computed once for all jobs that write or extend it."""
    return common.stage_output(spark, root, "dictionary", lambda: reference.seq_dictionary(_genome(spark, root)))


def fasta_contigs(spark: SparkSession, root: str) -> DataFrame:
    """Sequence lines keyed by contig with their base offset inside the contig."""
    return fasta.reference_lines(_genome(spark, root)).drop("line_id")


def contig_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Length of every contig (white space removed), in dictionary order."""
    return fasta.contig_lengths(_genome(spark, root))


def seq_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Name, length and MD5 of every contig."""
    return _dictionary(spark, root)


def fasta_index(spark: SparkSession, root: str) -> DataFrame:
    """FASTA index values (length, offset, line bases, line width) per contig."""
    return fasta.fasta_index(_genome(spark, root)).drop("contig_idx")


def prepare_reference(spark: SparkSession, root: str, window_kb: int = 100, folder: str | None = None) -> DataFrame:
    """Write the files that later stages use: sequence dictionary, FASTA index,
    window BED and contig BED. Those that `folder` (a new shared one by default)
    already holds are left as they are. Returns dictionary values and window
    count of each contig."""
    folder = folder or scratch_dir(spark, "reference")
    write_dict(spark, root, path=f"{folder}/genome.dict")
    write_fai(spark, root, path=f"{folder}/genome.fai")
    write_bed(spark, root, window_kb, path=f"{folder}/windows.bed")
    whole = contig_windows(spark, root).withColumn("tile_id", F.col("contig_idx"))
    files.written_text(reference.bed_lines(whole), f"{folder}/contigs.bed", "contigs-bed")
    return reference.prepare_summary(_dictionary(spark, root), window_kb)


def tile_windows(spark: SparkSession, root: str, window_kb: int = 100) -> DataFrame:
    """Fixed-size windows over every contig."""
    return intervals.tile_windows(common.contigs(spark, root), window_kb)


def contig_windows(spark: SparkSession, root: str) -> DataFrame:
    """One whole-contig interval per contig."""
    return intervals.contig_windows(common.contigs(spark, root))


def write_bed(spark: SparkSession, root: str, window_kb: int = 100, path: str | None = None) -> DataFrame:
    """Window BED text, written to `path` in line order."""
    return files.written_text(reference.bed_lines(tile_windows(spark, root, window_kb)), path, "windows-bed")


def write_dict(spark: SparkSession, root: str, fasta_path: str | None = None,
               path: str | None = None) -> DataFrame:
    """Sequence dictionary text, written to `path` in line order; the source path defaults to the FASTA table's absolute path."""
    source = fasta_path or os.path.abspath(Tables(spark, root).path("genome_fasta"))
    return files.written_text(reference.dict_lines(_dictionary(spark, root), source), path, "dict")


def write_fai(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """FASTA index text, written to `path` in line order."""
    return files.written_text(reference.fai_lines(fasta.fasta_index(_genome(spark, root))), path, "fai")


def fasta_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Contigs whose text breaks FASTA conventions."""
    return reference.fasta_anomalies(_genome(spark, root))
