"""Parquet tables that grow by whole units, such as samples or lanes.

Every append writes a folder of its own under `rows` and then, as one small file
under `commits`, the units that it holds. Only rows of committed folders count, so
a write that broke off leaves nothing behind that is read, and its units are
written again by the next run. One run at a time may append to a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varloom.operators.ordered import nsjoin


def existing(spark: SparkSession, path: str) -> DataFrame | None:
    """What a folder holds as Parquet, None if it holds nothing yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def commits(spark: SparkSession, path: str) -> DataFrame | None:
    """The units of a table with n_rows and the batch that holds them; None before the first append."""
    return existing(spark, f"{path}/commits")


def append_units(rows: DataFrame, path: str, unit: Sequence[str], partition_by: Sequence[str] = ()) -> str:
    """Append the rows of units that the table doesn't hold yet; the name of their batch.

    Rows are written in the order and partitioning they come in, with a folder per value of `partition_by`."""
    spark, unit = rows.sparkSession, list(unit)
    done = commits(spark, path)
    if done is not None:
        rows = nsjoin(rows, done.select(unit), unit, "left_anti")
    batch = f"b-{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(f"{path}/rows/batch={batch}")
    written = spark.read.schema(rows.schema).parquet(f"{path}/rows/batch={batch}")
    units = written.groupBy(*unit).agg(F.count(F.lit(1)).alias("n_rows")).withColumn("batch", F.lit(batch))
    units.coalesce(1).write.mode("append").parquet(f"{path}/commits")
    return batch


def read_units(spark: SparkSession, path: str, partitioned_by: Sequence[str] = (), batches: Sequence[str] | None = None) -> DataFrame:
    """All committed rows, or those of some batches. Only their folders are listed and read.

    Values of partition columns are read as the text that they were written as."""
    if batches is None:
        batches = [r.batch for r in commits(spark, path).select("batch").distinct().collect()]
    found = spark.read.parquet(f"{path}/rows")
    text = {"batch", *partitioned_by}
    schema = T.StructType([T.StructField(f.name, T.StringType() if f.name in text else f.dataType) for f in found.schema])
    return spark.read.schema(schema).parquet(f"{path}/rows").where(F.col("batch").isin(list(batches))).drop("batch")
