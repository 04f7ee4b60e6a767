"""The cohort store: all samples' gVCF records as Parquet partitioned by contig
(written by `varloom.sinks.files.import_cohort`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.sinks.commits import read_units


def read_cohort(spark: SparkSession, path: str, contigs=None) -> DataFrame:
    """Cohort records, optionally of the given contigs only.

    The contig filter is on the partition column, so the scan lists and reads
    only those contigs' folders (partition pruning); per-contig joint
    genotyping reads one contig this way.
    """
    df = read_units(spark, path, ["contig"])
    if contigs is not None:
        df = df.filter(F.col("contig").isin(list(contigs)))
    return df
