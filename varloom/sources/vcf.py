"""Genomic VCF text (one row per line, per file) into site and block records.

The sample of a file is the tenth field of its '#CHROM' line. Record lines
repeated verbatim within a file are read once. FORMAT keys are matched to the
sample's values by position; a key the record lacks gives null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GVCF_COLUMNS = ["sample", "contig", "pos", "end", "ref", "alt", "qual", "is_block", "gt", "gq", "dp", "min_dp",
                "ad", "pl"]


def file_samples(gvcf_lines: DataFrame) -> DataFrame:
    """file, sample: one row per file with a '#CHROM' line."""
    head = gvcf_lines.filter(F.col("line").startswith("#CHROM")).select(
        "file", "line_id", F.get(F.split("line", "\t"), 9).alias("sample")
    )
    return head.groupBy("file").agg(F.min_by("sample", "line_id").alias("sample"))


def _int_list(c: Column) -> Column:
    return F.when(c.isNotNull() & (c != "."), F.transform(F.split(c, ","), lambda x: x.try_cast("int")))


def records(gvcf_lines: DataFrame) -> DataFrame:
    """gVCF records with gvcf-read columns plus file and line (verbatim text)."""
    body = gvcf_lines.filter(~F.col("line").startswith("#"))
    body = body.groupBy("file", "line").agg(F.min("line_id").alias("line_id"))
    f = F.split("line", "\t")
    keys = F.split(F.get(f, 8), ":")
    vals = F.split(F.get(f, 9), ":")
    fmt = F.map_from_entries(F.transform(keys, lambda k, i: F.struct(k, F.get(vals, i))))
    info_end = F.regexp_extract(F.get(f, 7), r"(?:^|;)END=(\d+)", 1)
    parsed = body.select(
        "file",
        "line",
        "line_id",
        F.get(f, 0).alias("contig"),
        (F.get(f, 1).try_cast("bigint") - 1).alias("pos"),
        F.get(f, 3).alias("ref"),
        F.split(F.get(f, 4), ",").alias("alt"),
        F.when(F.get(f, 5) != ".", F.get(f, 5).try_cast("double")).alias("qual"),
        F.nullif(info_end, F.lit("")).try_cast("bigint").alias("_end"),
        fmt.alias("_fmt"),
    )
    return parsed.select(
        "file", "line", "line_id", "contig", "pos",
        F.coalesce(F.col("_end"), F.col("pos") + F.length("ref")).alias("end"),
        "ref", "alt", "qual",
        (F.col("alt") == F.array(F.lit("<NON_REF>"))).alias("is_block"),
        F.col("_fmt")["GT"].alias("gt"),
        F.col("_fmt")["GQ"].try_cast("int").alias("gq"),
        F.col("_fmt")["DP"].try_cast("int").alias("dp"),
        F.col("_fmt")["MIN_DP"].try_cast("int").alias("min_dp"),
        _int_list(F.col("_fmt")["AD"]).alias("ad"),
        _int_list(F.col("_fmt")["PL"]).alias("pl"),
    )


def read_gvcf(gvcf_lines: DataFrame, keep_text: bool = False) -> DataFrame:
    """gVCF records with the sample of their file (records on any contig)."""
    rec = records(gvcf_lines)
    fs = file_samples(gvcf_lines).withColumnRenamed("file", "_f")
    out = rec.join(F.broadcast(fs), rec["file"] == fs["_f"], "left").drop("_f")
    cols = GVCF_COLUMNS + (["file", "line", "line_id"] if keep_text else [])
    return out.select(*cols)


def gt_alleles(gt: Column) -> Column:
    """Allele strings of a genotype ('0/1', '1|2', './.')."""
    return F.split(gt, "[/|]")


def is_variant(gt: Column) -> Column:
    """Some allele is neither '0' nor '.'."""
    return F.exists(gt_alleles(gt), lambda a: (a != "0") & (a != "."))


def is_nocall(gt: Column) -> Column:
    return gt.contains(".")


def is_het(gt: Column) -> Column:
    """The genotype's alleles differ."""
    a = gt_alleles(gt)
    return F.size(F.array_distinct(a)) > 1
