"""Work-unit ledger as a stream of arriving rows.

Both jobs keep per-unit state in Spark's state store through a streaming
aggregation whose functions are order-free and idempotent (latest by a total
order, earliest commit time): rows that arrive late or are replayed after a
restart from the checkpoint change nothing they should not. Each micro-batch
rewrites the small current-state table from the complete aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.operators import ledger as lg
from varloom.tables import Tables

LEDGER_SCHEMA = ("entry_id bigint, sample string, stage string, contig string, start bigint, `end` bigint, "
                 "window_kb int, output string, committed_at timestamp, attempt int")


def read_ledger_stream(spark: SparkSession, source_dir: str, max_files: int = 1) -> DataFrame:
    """Ledger rows arriving as Parquet files in `source_dir`."""
    return spark.readStream.schema(LEDGER_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(source_dir)


def latest_stream(rows: DataFrame) -> DataFrame:
    """Streaming current state per unit (complete output mode)."""
    cols = ["window_kb", "output", "committed_at", "attempt"]
    per = rows.groupBy(*lg.UNIT).agg(F.max_by(F.struct(*cols), lg.latest_key()).alias("_r"))
    return per.select(
        *lg.UNIT, *[F.col(f"_r.{c}").alias(c) for c in cols],
        F.when(F.col("_r.committed_at").isNotNull(), "committed").otherwise("started").alias("status"),
    )


def first_commit_stream(rows: DataFrame) -> DataFrame:
    """Streaming earliest commit per unit (complete output mode)."""
    return rows.filter(F.col("committed_at").isNotNull()).groupBy(*lg.UNIT).agg(
        F.min("committed_at").alias("first_commit")
    )


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def run_latest(spark: SparkSession, source_dir: str, checkpoint_dir: str, table_dir: str):
    """Start the upsert of arriving ledger rows into the current-state table."""
    q = (latest_stream(read_ledger_stream(spark, source_dir)).writeStream.outputMode("complete")
         .option("checkpointLocation", checkpoint_dir).foreachBatch(_overwrite(table_dir)).start())
    return q


def run_daily_commits(spark: SparkSession, source_dir: str, checkpoint_dir: str, table_dir: str):
    """Start the per-(stage, day) count of first commits over arriving rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        lg.daily_commits(batch).write.mode("overwrite").parquet(table_dir)

    return (first_commit_stream(read_ledger_stream(spark, source_dir)).writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint_dir).foreachBatch(write).start())


def ledger_daily_commits(spark: SparkSession, root: str) -> DataFrame:
    """Final result of the daily-commit stream over the whole ledger table."""
    return lg.daily_commits(lg.first_commits(Tables(spark, root).unit_ledger))
