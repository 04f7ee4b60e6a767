"""Work-unit ledger jobs: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.jobs import calling
from varloom.jobs.common import contigs, genome_records
from varloom.operators import ledger as lg
from varloom.session import scratch_dir, stored
from varloom.sinks import commits, files
from varloom.sources import fastq, sam, vcf
from varloom.tables import Tables


def ledger_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current row per work unit: latest committed attempt, or 'started'."""
    return lg.latest(Tables(spark, root).unit_ledger)


def ledger_daily_commits(spark: SparkSession, root: str) -> DataFrame:
    """Units first committed per stage and day."""
    return lg.daily_commits(lg.first_commits(Tables(spark, root).unit_ledger))


def _aligned_samples(t: Tables) -> DataFrame:
    return sam.read_group_lines(t.sam_lines).select(F.col("sm").alias("sample")).filter(
        F.col("sample").isNotNull()
    ).distinct()


def _pending_calls(spark: SparkSession, root: str, ledger: DataFrame) -> DataFrame:
    windows = lg.windows_sized(contigs(spark, root), lg.call_window_kb(ledger))
    return lg.pending_call_units(_aligned_samples(Tables(spark, root)), windows, ledger)


def resume_units(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Call the (sample, window) units that have no committed output; returns those units.

    Their records go to `store`/calls (a new shared folder by default), which
    leaves other units' records as they are. Only then `store`/ledger gets a row
    for each unit, so a run that breaks off is made up for by the next one, and
    a run after a complete one finds nothing to do.
    """
    store = store or scratch_dir(spark, "called-units")
    ledger = Tables(spark, root).unit_ledger
    added = commits.existing(spark, f"{store}/ledger")
    if added is not None:
        ledger = ledger.unionByName(added)
    units = stored(_pending_calls(spark, root, ledger), "pending-units")
    if not units.isEmpty():
        window_kb = lg.call_window_kb(ledger).first()["window_kb"]
        files.write_units(calling.call_units(spark, root, units, window_kb), f"{store}/calls")
        lg.commits(units, ledger, window_kb, f"{store}/calls").write.mode("append").parquet(f"{store}/ledger")
    return units


def pending_units(spark: SparkSession, root: str) -> DataFrame:
    """Calling and genotyping units without committed output."""
    ledger = Tables(spark, root).unit_ledger
    unit = ["sample", "contig", "start", "end"]
    call = _pending_calls(spark, root, ledger).select(F.lit("call").alias("stage"), *unit)
    geno = lg.pending_genotype_units(contigs(spark, root), ledger).select(F.lit("genotype").alias("stage"), *unit)
    return call.unionByName(geno)


def compact_outputs(spark: SparkSession, root: str, n: int = 500, path: str | None = None) -> DataFrame:
    """Merge each sample's committed per-window outputs into one, in coordinate order.

    The merged outputs go to `path` (a new shared folder by default) in one
    distributed write, into a folder named for the list of inputs: it is left as
    it is while the list is the same, and a longer list is merged anew. Returned are the rounds in which a merge of at most `n`
    inputs at a time makes the same outputs, with the records of each chunk.
    """
    path = path or scratch_dir(spark, "merged-calls")
    inputs = stored(lg.merge_inputs(Tables(spark, root).unit_ledger, contigs(spark, root)), "merge-inputs")
    merged = lg.input_records(inputs, genome_records(spark, root))
    held = inputs.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64(*inputs.columns)), F.lit(0))).first()
    path = f"{path}/inputs={held[0]}-{held[1] & (1 << 64) - 1:016x}"
    if not files.finished(spark, path):
        files.write_merged(merged, path)
    return lg.merge_counts(inputs, spark.read.schema(merged.schema).parquet(path), n)


def cohort_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Which samples have a sheet entry, alignments and a gVCF."""
    t = Tables(spark, root)
    sheet = fastq.clean_sheet(t.sample_sheet, t.fastq_lines).select("sample")
    gv = vcf.file_samples(t.gvcf_lines).select("sample")
    return lg.completeness(sheet, _aligned_samples(t), gv)
