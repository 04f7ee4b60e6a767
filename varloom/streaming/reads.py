"""FASTQ lines as a stream: running per-file read and base-quality totals.

Lines of a record may arrive in any order and in different micro-batches. A
stateful operator keyed by (file, record ordinal) keeps the lines seen so far
and emits the record's figures once all four lines are there, then drops its
state; each micro-batch's figures are written under their batch id, so a
batch replayed after a restart replaces its own output instead of adding to
it. The per-file totals are the sum over batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from varloom.functions import seq as sq
from varloom.sources import fastq
from varloom.tables import Tables

LINE_SCHEMA = "line_id bigint, file string, line_no bigint, line string"
FIGURES = ["reads", "bases", "q20_bases", "q30_bases", "gc_bases", "n_bases"]
RECORD_SCHEMA = "file string, ordinal long, seq string, qual string"


def record_figures(records: DataFrame) -> DataFrame:
    """Per-record figures: file, bases, q20, q30, GC and N counts."""
    return records.select(
        "file", F.lit(1).cast("bigint").alias("reads"), F.length("seq").cast("bigint").alias("bases"),
        sq.count_quality_at_least(F.col("qual"), 20).cast("bigint").alias("q20_bases"),
        sq.count_quality_at_least(F.col("qual"), 30).cast("bigint").alias("q30_bases"),
        sq.count_chars(F.col("seq"), "[GCgc]").cast("bigint").alias("gc_bases"),
        sq.count_chars(F.col("seq"), "[Nn]").cast("bigint").alias("n_bases"),
    )


def per_file(figures: DataFrame) -> DataFrame:
    return figures.groupBy("file").agg(*[F.sum(c).cast("bigint").alias(c) for c in FIGURES])


def streaming_read_qc(spark: SparkSession, root: str) -> DataFrame:
    """Final per-file totals of the stream over the whole table (complete records)."""
    return per_file(record_figures(fastq.read_fastq(Tables(spark, root).fastq_lines)))


def _assemble(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    lines = dict(state.get[0]) if state.exists else {}
    for pdf in pdfs:
        for slot, line in zip(pdf["slot"].tolist(), pdf["line"].tolist()):
            lines[int(slot)] = line
    if len(lines) == 4:
        state.remove()
        ok = (lines[0].startswith("@") and lines[2].startswith("+") and len(lines[1]) == len(lines[3]))
        if ok:
            yield pd.DataFrame({"file": [key[0]], "ordinal": [int(key[1])], "seq": [lines[1]], "qual": [lines[3]]})
    else:
        state.update((list(lines.items()),))


def run_read_qc(spark: SparkSession, source_dir: str, checkpoint_dir: str, out_dir: str):
    """Start the stream; figures land in out_dir/batch=<id>/, totals via `read_totals`."""
    lines = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source_dir)
    keyed = lines.select("file", F.expr("(line_no - 1) div 4").alias("ordinal"),
                         ((F.col("line_no") - 1) % 4).cast("int").alias("slot"), "line")
    records = keyed.groupBy("file", "ordinal").applyInPandasWithState(
        _assemble, RECORD_SCHEMA, "lines array<struct<_1:int,_2:string>>", "append", GroupStateTimeout.NoTimeout
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        per_file(record_figures(batch)).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return records.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write).start()


def read_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-file totals over all written micro-batches."""
    return per_file(spark.read.parquet(out_dir))
