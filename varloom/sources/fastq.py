"""FASTQ text (one row per line with file and 1-based line number) into reads,
and the sample sheet into clean library lanes.

A record is lines 4k+1..4k+4 of its file; lines are grouped by (file, ordinal)
with one aggregation, so record assembly never depends on how lines were split
over tasks. Malformed records go to a quarantine table with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.functions.seq import stripped


def _assembled(fastq_lines: DataFrame) -> DataFrame:
    slot = (F.col("line_no") - 1) % 4
    rec = fastq_lines.select(
        "file", F.expr("(line_no - 1) div 4").alias("ordinal"), slot.alias("_slot"), "line"
    )
    return rec.groupBy("file", "ordinal").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.max(F.when(F.col("_slot") == i, F.col("line"))).alias(n) for i, n in
          enumerate(["header", "seq", "sep", "qual"])],
    )


def _reason():
    return (
        F.when((F.col("_n") < 4) | F.col("header").isNull() | F.col("seq").isNull() | F.col("sep").isNull()
               | F.col("qual").isNull(), "truncated")
        .when(~F.col("header").startswith("@"), "bad_header")
        .when(~F.col("sep").startswith("+"), "bad_separator")
        .when(F.length("seq") != F.length("qual"), "length_mismatch")
    )


def read_fastq(fastq_lines: DataFrame, keep_header: bool = False) -> DataFrame:
    """Good records: file, ordinal, name, comment, seq, qual (+ header line)."""
    rec = _assembled(fastq_lines).withColumn("_bad", _reason()).filter(F.col("_bad").isNull())
    body = F.substring(F.col("header"), 2, 1 << 30)
    cols = [
        "file", "ordinal",
        F.regexp_extract(body, r"^([^ ]*)", 1).alias("name"),
        F.when(body.contains(" "), F.regexp_extract(body, r"^[^ ]* (.*)$", 1)).alias("comment"),
        "seq", "qual",
    ]
    if keep_header:
        cols.append("header")
    return rec.select(*cols)


def quarantine(fastq_lines: DataFrame) -> DataFrame:
    """Malformed records: file, ordinal, reason and their lines as written."""
    bad = _assembled(fastq_lines).withColumn("reason", _reason()).filter(F.col("reason").isNotNull())
    lines = fastq_lines.select("file", F.expr("(line_no - 1) div 4").alias("ordinal"), "line_no", "line")
    return lines.join(bad.select("file", "ordinal", "reason"), ["file", "ordinal"]).groupBy("file", "ordinal", "reason").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]).alias("lines"))


def file_records(fastq_lines: DataFrame) -> DataFrame:
    """Whole records per file: file, n_records (line count div 4)."""
    return fastq_lines.groupBy("file").agg(F.expr("count(1) div 4").alias("n_records"))


def normalized_sheet(sheet: DataFrame) -> DataFrame:
    """Sheet rows with sample and library trimmed and the platform in upper case;
    rows equal apart from entry_id once."""
    return sheet.select(
        stripped("sample").alias("sample"), stripped("library").alias("library"), "lane", "flowcell", "r1_file",
        "r2_file", F.upper("platform").alias("platform"),
    ).distinct()


def clean_sheet(sheet: DataFrame, fastq_lines: DataFrame) -> DataFrame:
    """One row per library lane: sample and library trimmed, platform upper
    case, rows equal apart from entry_id collapsed; two differing rows for one
    (sample, library, lane) fail the job. n_r1, n_r2: whole records in the
    lane's read files (0 when a file is absent)."""
    from pyspark.sql import Window

    clean = normalized_sheet(sheet)
    n = F.count(F.lit(1)).over(Window.partitionBy("sample", "library", "lane"))
    clean = clean.withColumn("_n", n).withColumn(
        "sample",
        F.when(F.col("_n") > 1, F.raise_error(F.concat(F.lit("conflicting sample sheet rows for lane "),
                                                       F.col("sample"), F.lit(" "), F.col("library"), F.lit(" "),
                                                       F.col("lane").cast("string"))))
        .otherwise(F.col("sample")),
    ).drop("_n")
    counts = file_records(fastq_lines)
    r1 = counts.select(F.col("file").alias("_f1"), F.col("n_records").alias("n_r1"))
    r2 = counts.select(F.col("file").alias("_f2"), F.col("n_records").alias("n_r2"))
    out = clean.join(r1, clean["r1_file"] == r1["_f1"], "left").join(r2, clean["r2_file"] == r2["_f2"], "left")
    return out.select(
        "sample", "library", "lane", "flowcell", "r1_file", "r2_file", "platform",
        F.coalesce(F.col("n_r1"), F.lit(0)).cast("bigint").alias("n_r1"),
        F.coalesce(F.col("n_r2"), F.lit(0)).cast("bigint").alias("n_r2"),
    )


def missing_files(sheet: DataFrame, fastq_lines: DataFrame) -> DataFrame:
    """Sheet lanes with a read file that has no line at all, and which of the two it is."""
    lanes = sheet.select(stripped("sample").alias("sample"), stripped("library").alias("library"), "lane", "r1_file", "r2_file").distinct()
    arrived = fastq_lines.select("file").distinct()
    r1, r2 = (arrived.select(F.col("file").alias(f"{r}_file"), F.lit(False).alias(f"{r}_missing")) for r in ("r1", "r2"))
    seen = lanes.join(r1, "r1_file", "left").join(r2, "r2_file", "left")
    return seen.select("sample", "library", "lane", "r1_file", "r2_file", F.coalesce("r1_missing", F.lit(True)).alias("r1_missing"),
                       F.coalesce("r2_missing", F.lit(True)).alias("r2_missing")).filter("r1_missing or r2_missing")
