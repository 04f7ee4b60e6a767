"""Access to the input tables of a run: text lines of the original files held in Parquet.

Every table is read with an explicit column list so that the Parquet scan only
reads what a job uses; filters written on these DataFrames push down to the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Column lists of the input tables (one row per line of the original text file,
# plus the sample sheet and the work-unit ledger).
SCHEMAS = {
    "genome_fasta": ["line_id", "line"],
    "interval_lines": ["line_id", "line"],
    "sample_sheet": ["entry_id", "sample", "library", "lane", "flowcell", "r1_file", "r2_file", "platform"],
    "fastq_lines": ["line_id", "file", "line_no", "line"],
    "delivery_sheet": ["entry_id", "sample", "library", "lane", "flowcell", "r1_file", "r2_file", "platform"],
    "delivery_fastq_lines": ["line_id", "file", "line_no", "line"],
    "sam_lines": ["line_id", "file", "line"],
    "gvcf_lines": ["line_id", "file", "line"],
    "unit_ledger": ["entry_id", "sample", "stage", "contig", "start", "end", "window_kb", "output",
                    "committed_at", "attempt"],
}


class Tables:
    """Lazy reader of the named input tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        cols = SCHEMAS.get(name)
        return df.select(*cols) if cols else df

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)
