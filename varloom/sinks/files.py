"""Writers for job outputs: ordered text files, coordinate-sorted alignment
tables and the cohort store partitioned by contig.

Every writer is one distributed write. Rows are range-partitioned on their
order key and sorted within partitions, so the part files of an output, taken
in name order, are in output order, and no task has to hold a whole file or
a whole contig: range bounds split a hot contig (or sample) across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.operators.alignments import with_contig_idx
from varloom.session import scratch_dir, stored
from varloom.sinks import commits

UNKNOWN_LAST = 1 << 30  # contig_idx given to contigs missing from the dictionary, so they sort last


def write_text(lines: DataFrame, path: str, order_cols, file_col: str | None = None,
               compression: str | None = None, mode: str = "overwrite") -> None:
    """Write the `line` column as text in `order_cols` order.

    With `file_col`, every value gets its own folder (`file_col=value`), as
    one text output per sample. `compression` is a Spark text codec such as
    'gzip' (one unsplittable file per part).
    """
    keys = ([file_col] if file_col else []) + list(order_cols)
    ordered = lines.repartitionByRange(*keys).sortWithinPartitions(*keys)
    writer = ordered.select(*([file_col] if file_col else []), "line").write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    if file_col:
        writer = writer.partitionBy(file_col)
    writer.text(path)


def finished(spark: SparkSession, path: str) -> bool:
    """Whether a write to `path` was completed."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


def written_text(lines: DataFrame, path: str | None, name: str, **options) -> DataFrame:
    """Write `lines` in line_no order (see `write_text`), unless `path` already
    holds a complete output, and return them. Without a path they go to a new
    shared folder called after `name`. Lines that are written are computed once."""
    spark = lines.sparkSession
    path = path or scratch_dir(spark, name)
    if not finished(spark, path):
        lines = stored(lines, f"{name}-lines")
        write_text(lines, path, ["line_no"], **options)
    return lines


def write_missing_files(lines: DataFrame, path: str, compression: str | None = None) -> None:
    """Write text lines (file, line_no, line) as `write_text` does, without the
    files that `path` already holds."""
    if finished(lines.sparkSession, path):
        held = lines.sparkSession.read.text(path).select(F.col("file").cast("string")).distinct()
        lines = lines.join(stored(held, "held-files"), "file", "left_anti")
    write_text(lines, path, ["line_no"], file_col="file", compression=compression, mode="append")


def write_alignments(aln: DataFrame, contigs: DataFrame, path: str) -> None:
    """Finished alignments as Parquet, one folder per sample, records in
    (dictionary contig order, pos, name, mate) order; unknown contigs and
    unmapped records last.

    Parquet row-group statistics on contig_idx and pos act as the region
    index: a filter on them skips row groups. Rewriting a sample replaces only
    that sample's folder (dynamic partition overwrite).
    """
    keyed = with_contig_idx(aln.drop("contig_idx") if "contig_idx" in aln.columns else aln, contigs)
    keyed = keyed.withColumn("contig_idx", F.coalesce(F.col("contig_idx"), F.lit(UNKNOWN_LAST)))
    keyed = keyed.withColumn("_p", F.coalesce(F.col("pos"), F.lit(-1)))
    order = ["sample", "contig_idx", "_p", "name", "mate"]
    out = keyed.repartitionByRange(*order).sortWithinPartitions(*order).drop("_p")
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("sample").parquet(path))


def write_units(records: DataFrame, path: str) -> None:
    """gVCF records as Parquet, one folder per sample and window (tile_id), in
    position order. Only the folders of windows among `records` are replaced.

    Records are written by the tasks that make them: a window has one file if all
    of its records are in one partition, as those of `calling.call_units` are."""
    unit = ["sample", "tile_id"]
    (records.sortWithinPartitions(*unit, "pos").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*unit).parquet(path))


def write_merged(records: DataFrame, path: str) -> None:
    """Records of many inputs (unit_start, unit_end) as one output per sample, in
    the order of contig, input and position."""
    order = ["sample", "contig_idx", "unit_start", "unit_end", "pos"]
    records.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("sample").parquet(path)


def import_cohort(spark: SparkSession, records: DataFrame, path: str, batch_size: int = 50) -> DataFrame:
    """Append the gVCF records of samples not yet in the cohort store at `path`
    (see `sinks.commits`; partitioned by contig) and return what was imported.

    Samples are imported in batches of `batch_size`, each committed when all of
    its records are written: a sample is there whole or not at all, and an import
    that broke off goes on with the batches that are missing. Rows are
    range-partitioned by (contig, pos), so one large contig is written by many tasks.
    """
    done = commits.commits(spark, path)
    if done is not None:
        records = records.join(done.select("sample"), "sample", "left_anti")
    # More batches than one are parsed once, into a folder for each.
    names = sorted(r.sample for r in records.select("sample").distinct().collect())
    if len(names) > batch_size:
        numbers = spark.createDataFrame([(name, i // batch_size) for i, name in enumerate(names)], "sample string, _batch int")
        staged = scratch_dir(spark, "cohort-batches")
        records.join(F.broadcast(numbers), "sample").select(*records.columns, "_batch").write.partitionBy("_batch").parquet(staged)
        schema = records.schema
        parts = [spark.read.schema(schema).parquet(f"{staged}/_batch={k}") for k in range(-(-len(names) // batch_size))]
    else:
        parts = [records] if names else []
    new = [commits.append_units(part.repartitionByRange("contig", "pos").sortWithinPartitions("contig", "pos", "sample"),
                                path, ["sample"], ["contig"]) for part in parts]
    return commits.read_units(spark, path, ["contig"], new) if new else records.limit(0)
