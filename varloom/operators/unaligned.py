"""Alignments back to the reads that they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varloom.functions.seq import revcomp


def sequenced_reads(aln: DataFrame) -> DataFrame:
    """file, sample, rg_id, name, mate, seq, qual and has_mate of every primary record
    with a sequence, as sequenced: reverse-strand reads are turned back.

    has_mate: the other mate (1 or 2) is there too, in the same file and read
    group. copy and paired serve `fastq_text`: records of equal name and mate are
    numbered, and each is paired with the other mate's record of that number."""
    reads = aln.where((F.col("flag").bitwiseAND(256 + 2048) == 0) & (F.col("seq") != "*"))
    back = F.col("strand") == "-"
    fragment = Window.partitionBy("file", "rg_id", "name")
    here, other = (F.count_if(F.col("mate") == m).over(fragment) for m in (1, 2))
    copy = F.row_number().over(Window.partitionBy("file", "rg_id", "name", "mate").orderBy("line_id"))
    mates = F.when(F.col("mate") == 1, other).when(F.col("mate") == 2, here).otherwise(0)
    return reads.select(
        "file", "sample", "rg_id", "name", "mate", F.when(back, revcomp(F.col("seq"))).otherwise(F.col("seq")).alias("seq"),
        F.when(back, F.reverse("qual")).otherwise(F.col("qual")).alias("qual"), (mates > 0).alias("has_mate"),
        copy.alias("copy"), (copy <= mates).alias("paired"))


def fastq_text(reads: DataFrame) -> DataFrame:
    """FASTQ lines (output, name, copy, slot, line) of `sequenced_reads`: per file and read
    group an output for each mate, in the same order by name, and one for reads without a mate."""
    kind = F.when(F.col("paired"), F.concat(F.lit("R"), F.col("mate").cast("string"))).otherwise("single")
    output = F.concat_ws(".", "file", F.coalesce("rg_id", F.lit("no_group")), kind, F.lit("fastq.gz"))
    # Single reads of both mates may share a name; `copy` keeps their lines together.
    order = F.when(F.col("paired"), F.col("copy")).otherwise(F.col("copy") * 3 + F.col("mate"))
    record = F.array(F.concat(F.lit("@"), "name"), F.col("seq"), F.lit("+"), F.col("qual"))
    return reads.select(output.alias("output"), "name", order.alias("copy"), F.posexplode(record).alias("slot", "line"))
