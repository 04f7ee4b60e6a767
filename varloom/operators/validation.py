"""Checks of SAM text from elsewhere: broken, repeated and contradictory records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varloom.functions import cigar as cg
from varloom.sources import sam

#: Eleven fields, of which FLAG, POS, MAPQ, PNEXT and TLEN are integers.
WHOLE = r"^[^\t]*\t[+-]?\d+\t[^\t]*\t[+-]?\d+\t[+-]?\d+\t[^\t]*\t[^\t]*\t[+-]?\d+\t[+-]?\d+\t[^\t]*\t"
ENDS = ["file", "name"]


def bit(n: int) -> Column:
    return F.col("flag").bitwiseAND(n) != 0


def with_mates(records: DataFrame) -> DataFrame:
    """Primary records of pairs get `others`, the number of such records of the other mate, and one of these as `other`."""
    paired = records.where(bit(1) & ~bit(256) & ~bit(2048))
    end = F.struct("contig", "pos", bit(16).alias("reverse"), bit(4).alias("unmapped"))
    mates = paired.groupBy(*ENDS).agg(
        *[F.count_if(F.col("mate") == m).alias(f"_n{m}") for m in (1, 2)],
        *[F.first(F.when(F.col("mate") == m, end), ignorenulls=True).alias(f"_end{m}") for m in (1, 2)])
    found = paired.select("line_id", "mate", *ENDS).join(mates, ENDS).select(
        "line_id", F.when(F.col("mate") == 1, F.col("_n2")).when(F.col("mate") == 2, F.col("_n1")).otherwise(0).alias("others"),
        F.when(F.col("mate") == 1, F.col("_end2")).when(F.col("mate") == 2, F.col("_end1")).alias("other"))
    return records.join(found, "line_id", "left")


def checked_records(sam_lines: DataFrame, contigs: DataFrame) -> DataFrame:
    """Every record line: line_id, file, name, line, `problems` (none: an empty list) and, if it could be read, `record`.

    A malformed or repeated line has that one problem and counts as nobody's mate."""
    lines = sam_lines.where(~F.col("line").startswith("@"))
    whole = F.col("line").rlike(WHOLE)
    records = with_mates(sam.alignments(sam_lines.where(F.col("line").startswith("@") | whole)))
    known = contigs.select(F.col("contig").alias("_contig"), F.col("length").alias("_length"))
    records = records.join(F.broadcast(known), F.col("contig") == F.col("_contig"), "left")  # one row per contig of the genome
    spelled, seen = F.col("seq") != "*", F.col("other.contig").eqNullSafe(F.col("mate_contig")) & F.col("other.pos").eqNullSafe(F.col("mate_pos"))
    problems = {
        "no_sample": F.col("sample").isNull(), "unknown_contig": F.col("contig").isNotNull() & F.col("_contig").isNull(),
        "past_end": F.col("end") > F.col("_length"),
        "seq_length": spelled & (F.col("cigar") != "*") & (cg.read_span(F.col("cigar")) != F.length("seq")),
        "qual_length": spelled & (F.col("qual") != "*") & (F.length("qual") != F.length("seq")),
        "no_mate": F.col("others") == 0, "many_mates": F.col("others") > 1,
        "mate_disagrees": (F.col("others") == 1) & ~(seen & (F.col("other.reverse") == bit(32)) & (F.col("other.unmapped") == bit(8)))}
    found = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in problems.items()]))
    read = records.select("line_id", found.alias("_found"), F.struct(*sam.ALIGNMENT_COLUMNS).alias("record"))
    unread = F.array(F.when(whole, F.lit("repeated")).otherwise(F.lit("malformed")))
    return lines.join(read, "line_id", "left").select(
        "line_id", "file", F.split_part("line", F.lit("\t"), F.lit(1)).alias("name"), "line", F.coalesce("_found", unread).alias("problems"), "record")
