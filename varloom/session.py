"""Spark session defaults for varloom jobs.

On a cluster, the session is normally created by the platform; `configure` only
fills in settings that are still unset, so cluster-wide choices win.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins at runtime
# (broadcast conversion from measured sizes, skew splitting, partition coalescing).
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "varloom") -> SparkSession:
    """Local session for development and tests (UI off, small shuffle fan-out)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply DEFAULTS where the session leaves them unset."""
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate data, on storage that every executor shares.

    That is the session's checkpoint folder: the one chosen with
    `setCheckpointDir`, else the setting `spark.checkpoint.dir`. A session on
    one machine that has neither gets a fresh local folder; a cluster session
    without one is refused, as its executors would not see each other's files.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            if not context.master.startswith("local") or context.master.startswith("local-cluster"):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            path = tempfile.mkdtemp(prefix="varloom-ckpt-")
        context.setCheckpointDir(path)
    return context.getCheckpointDir()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder, used by nothing else, under the shared folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written as Parquet to the shared folder and read back.

    Cuts the lineage: what follows neither recomputes `df` nor needs the
    executors that made it, and reads only the columns and rows it asks for.
    Zstandard packs bases and qualities far better than the default codec.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
