"""SAM text (one row per line, per file) into alignment and header tables.

Record lines repeated verbatim within a file are read once. The sample of a
record is the SM of its file's @RG line whose ID equals the record's RG tag;
header tables are one row per header line and are joined by (file, ID).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.functions import cigar as cg
from varloom.session import stored


def _tag(line, key: str):
    """Value of a 'KEY:value' field of a tab-separated header line, null if absent."""
    return F.nullif(F.regexp_extract(line, rf"(?:^|\t){key}:([^\t]*)", 1), F.lit(""))


def read_group_lines(sam_lines: DataFrame) -> DataFrame:
    """@RG header lines: file, rg_id, sm, lb, pl, pu (one row per (file, ID))."""
    rg = sam_lines.filter(F.col("line").startswith("@RG")).select(
        "file",
        "line_id",
        _tag(F.col("line"), "ID").alias("rg_id"),
        _tag(F.col("line"), "SM").alias("sm"),
        _tag(F.col("line"), "LB").alias("lb"),
        _tag(F.col("line"), "PL").alias("pl"),
        _tag(F.col("line"), "PU").alias("pu"),
    )
    first = rg.groupBy("file", "rg_id").agg(F.min_by(F.struct("sm", "lb", "pl", "pu"), "line_id").alias("_v"))
    return first.select("file", "rg_id", "_v.sm", "_v.lb", "_v.pl", "_v.pu")


def sq_lines(sam_lines: DataFrame) -> DataFrame:
    """@SQ header lines per file: file, contig, contig_idx, length.

    The contig is the value of the field starting with 'SN:' (lines without it
    are dropped), the length the integer after 'LN:' (null without it). When a
    name repeats in a file the last line gives the length and the first keeps
    its place; contig_idx is the 0-based order of first appearance.
    """
    from pyspark.sql import Window

    sq = sam_lines.filter(F.col("line").startswith("@SQ")).select(
        "file",
        "line_id",
        F.split(F.col("line"), "\t").alias("_f"),
    )
    sq = sq.select(
        "file",
        "line_id",
        F.get(F.filter("_f", lambda x: x.startswith("SN:")), 0).alias("_sn"),
        F.get(F.filter("_f", lambda x: x.startswith("LN:")), 0).alias("_ln"),
    ).filter(F.col("_sn").isNotNull())
    sq = sq.select(
        "file",
        "line_id",
        F.substring("_sn", 4, 1 << 30).alias("contig"),
        F.substring("_ln", 4, 1 << 30).try_cast("bigint").alias("length"),
    )
    per_name = sq.groupBy("file", "contig").agg(
        F.min("line_id").alias("_first"), F.max_by("length", "line_id").alias("length")
    )
    # Header lines per file are bounded by the number of contigs of the reference.
    order = Window.partitionBy("file").orderBy("_first")
    return per_name.select(
        "file", "contig", (F.row_number().over(order) - 1).cast("int").alias("contig_idx"), "length"
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """file, line and smallest line_id of every different line of a file.

    Few lines repeat: only those that share their hash with another one are
    brought together and compared, all others stay where they are."""
    hashed = lines.select("file", "line", "line_id", F.xxhash64("file", "line").alias("_hash"))
    shared = stored(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash"), "shared-hashes")
    again = hashed.join(shared, "_hash", "left_semi").groupBy("file", "line").agg(F.min("line_id").alias("line_id"))
    return hashed.join(shared, "_hash", "left_anti").select(again.columns).unionByName(again)


def records(sam_lines: DataFrame) -> DataFrame:
    """Alignment records: file, sample, rg_id, name, flag, mate, contig, pos,
    end, strand, mapq, cigar, mate_contig, mate_pos, tlen, seq, qual, line_id.

    Coordinates become 0-based; end adds the reference-consuming CIGAR lengths
    (M, D, N, =, X) to pos and is null when unmapped or without CIGAR.
    """
    body = distinct_lines(sam_lines.filter(~F.col("line").startswith("@")))
    f = F.split(F.col("line"), "\t")
    parsed = body.select(
        "file",
        "line_id",
        F.get(f, 0).alias("name"),
        F.get(f, 1).try_cast("int").alias("flag"),
        F.get(f, 2).alias("_rname"),
        F.get(f, 3).try_cast("bigint").alias("_pos1"),
        F.get(f, 4).try_cast("int").alias("mapq"),
        F.get(f, 5).alias("cigar"),
        F.get(f, 6).alias("_rnext"),
        F.get(f, 7).try_cast("bigint").alias("_pnext"),
        F.get(f, 8).try_cast("bigint").alias("tlen"),
        F.get(f, 9).alias("seq"),
        F.get(f, 10).alias("qual"),
        F.nullif(F.regexp_extract(F.col("line"), r"\tRG:Z:([^\t]*)", 1), F.lit("")).alias("rg_id"),
    )
    contig = F.when(F.col("_rname") != "*", F.col("_rname"))
    pos = F.when(F.col("_pos1") != 0, F.col("_pos1") - 1)
    unmapped = (F.col("flag").bitwiseAND(4) != 0) | (F.col("cigar") == "*")
    out = parsed.select(
        "file",
        "rg_id",
        "name",
        "flag",
        F.when(F.col("flag").bitwiseAND(64) != 0, 1).when(F.col("flag").bitwiseAND(128) != 0, 2).otherwise(0)
        .cast("int").alias("mate"),
        contig.alias("contig"),
        pos.alias("pos"),
        F.when(~unmapped & pos.isNotNull(), pos + cg.reference_span(F.col("cigar"))).alias("end"),
        F.when(F.col("flag").bitwiseAND(16) != 0, "-").otherwise("+").alias("strand"),
        "mapq",
        "cigar",
        F.when(F.col("_rnext") == "=", F.col("_rname")).when(F.col("_rnext") != "*", F.col("_rnext")).alias(
            "mate_contig"
        ),
        F.when(F.col("_pnext") != 0, F.col("_pnext") - 1).alias("mate_pos"),
        "tlen",
        "seq",
        "qual",
        "line_id",
    )
    return out


def alignments(sam_lines: DataFrame) -> DataFrame:
    """`records` with the sample (SM) and library (LB) of the record's read group."""
    rg = read_group_lines(sam_lines).select(
        F.col("file").alias("_rg_file"), F.col("rg_id").alias("_rg_id"), F.col("sm").alias("sample"),
        F.col("lb").alias("library"),
    )
    rec = records(sam_lines)
    # One row per file and lane: small, so the records stay where they are.
    joined = rec.join(F.broadcast(rg), (rec["file"] == rg["_rg_file"]) & (rec["rg_id"] == rg["_rg_id"]), "left")
    return joined.drop("_rg_file", "_rg_id")


ALIGNMENT_COLUMNS = [
    "file", "sample", "rg_id", "name", "flag", "mate", "contig", "pos", "end", "strand", "mapq", "cigar",
    "mate_contig", "mate_pos", "tlen", "seq", "qual",
]
