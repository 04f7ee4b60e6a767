"""Reference-derived tables: sequence dictionary, FASTA anomalies, the
preparation summary, the text forms of dictionary/index/window files, and the
reference k-mer index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.operators.intervals import n_windows, window_size
from varloom.operators.ordered import DEFAULT_BLOCK
from varloom.sources import fasta


def seq_dictionary(lines: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """contig, contig_idx, length, md5 of the contig sequence exactly as kept
    (white space removed, soft-masked case kept).

    MD5 does not compose over pieces, so each contig's lines are gathered into
    one row: the group is bounded by the contig length (at most 2^31-1 bases by
    the SAM/FASTA index conventions), not by the number of samples or reads.
    """
    hdr = fasta.headers(lines, block_size).drop("next_id")
    body = fasta.owned_lines(lines, block_size).filter(F.length("bases") > 0)
    per_header = body.groupBy("hdr_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_id", "bases"))), lambda x: x["bases"]), ""
        ).alias("_seq")
    )
    out = hdr.join(per_header, hdr["line_id"] == per_header["hdr_id"], "left").withColumn(
        "_seq", F.coalesce(F.col("_seq"), F.lit(""))
    )
    return out.select(
        "contig",
        "contig_idx",
        F.length("_seq").cast("bigint").alias("length"),
        F.md5(F.col("_seq")).alias("md5"),
    )


def prepare_summary(dictionary: DataFrame, window_kb: int = 100) -> DataFrame:
    """contig, contig_idx, length, md5, n_windows: the sequence dictionary with the number of windows."""
    size = window_size(window_kb)
    return dictionary.withColumn("n_windows", n_windows("length", size))


def fasta_anomalies(lines: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Per contig: uneven_wrap, has_cr, strip_diff, empty, lower_bases, n_bases.

    Uneven wrapping is tested in two passes (per-contig last line first, then
    the other lines against the first), both as aggregations over the contig
    table, so no window runs over a whole contig.
    """
    hdr = fasta.headers(lines, block_size).drop("next_id")
    body = fasta.owned_lines(lines, block_size)
    chars = F.length(F.regexp_replace(F.col("line"), r"[\r\n]+$", ""))
    seq_lines = body.filter(F.length("bases") > 0).withColumn("_cc", chars)
    ends = seq_lines.groupBy("hdr_id").agg(
        F.max("line_id").alias("_last_id"), F.min_by("_cc", "line_id").alias("_first_cc")
    )
    uneven = (
        seq_lines.join(ends, "hdr_id")
        .filter(F.col("line_id") != F.col("_last_id"))
        .groupBy("hdr_id")
        .agg(F.max((F.col("_cc") != F.col("_first_cc")).cast("int")).alias("_uneven"))
    )
    cr_body = body.groupBy("hdr_id").agg(
        F.max(F.col("line").endswith("\r").cast("int")).alias("_cr"),
        F.sum(F.length("bases")).alias("_len"),
        F.sum(chars).alias("_fai_len"),
        F.sum(F.length("bases") - F.length(F.regexp_replace("bases", "[acgtn]", ""))).alias("_lower"),
        F.sum(F.length("bases") - F.length(F.regexp_replace("bases", "[Nn]", ""))).alias("_n"),
    )
    hdr_cr = lines.filter(fasta.is_header()).select(
        F.col("line_id").alias("_hid"), F.col("line").endswith("\r").alias("_hcr")
    )
    out = (
        hdr.join(hdr_cr, hdr["line_id"] == hdr_cr["_hid"], "left")
        .join(cr_body, hdr["line_id"] == cr_body["hdr_id"], "left")
        .drop("hdr_id")
        .join(uneven, hdr["line_id"] == uneven["hdr_id"], "left")
    )
    length = F.coalesce(F.col("_len"), F.lit(0))
    return out.select(
        "contig",
        F.coalesce(F.col("_uneven") == 1, F.lit(False)).alias("uneven_wrap"),
        (F.coalesce(F.col("_cr") == 1, F.lit(False)) | F.coalesce(F.col("_hcr"), F.lit(False))).alias("has_cr"),
        (F.coalesce(F.col("_fai_len"), F.lit(0)) - length).cast("bigint").alias("strip_diff"),
        (length == 0).alias("empty"),
        F.coalesce(F.col("_lower"), F.lit(0)).cast("bigint").alias("lower_bases"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_bases"),
    )


def bed_lines(windows: DataFrame) -> DataFrame:
    """Window BED text: line_no = tile_id, 'contig<TAB>start<TAB>end'."""
    return windows.select(
        F.col("tile_id").cast("bigint").alias("line_no"),
        F.concat_ws("\t", "contig", F.col("start").cast("string"), F.col("end").cast("string")).alias("line"),
    )


def dict_lines(dictionary: DataFrame, fasta_path: str) -> DataFrame:
    """Sequence dictionary text: '@HD VN:1.6' then one '@SQ' line per contig."""
    spark = dictionary.sparkSession
    hd = spark.range(1).select(F.lit(0).cast("bigint").alias("line_no"), F.lit("@HD\tVN:1.6").alias("line"))
    sq = dictionary.select(
        (F.col("contig_idx") + 1).cast("bigint").alias("line_no"),
        F.concat(
            F.lit("@SQ\tSN:"), F.col("contig"),
            F.lit("\tLN:"), F.col("length").cast("string"),
            F.lit("\tM5:"), F.col("md5"),
            F.lit("\tUR:file:"), F.lit(fasta_path),
        ).alias("line"),
    )
    return hd.unionByName(sq)


def fai_lines(index: DataFrame) -> DataFrame:
    """FASTA index text: five tab-separated columns per contig, in file order."""
    return index.select(
        F.col("contig_idx").cast("bigint").alias("line_no"),
        F.concat_ws(
            "\t",
            "contig",
            F.col("length").cast("string"),
            F.col("offset").cast("string"),
            F.col("linebases").cast("string"),
            F.col("linewidth").cast("string"),
        ).alias("line"),
    )
