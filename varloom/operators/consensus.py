"""Every sample's own genome: the reference with its called SNVs, N where nothing is known.

Genome chunks hold a whole number of output lines, so chunks are filled and wrapped
on their own and no line crosses from one to the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varloom.operators.cover import latest_cover
from varloom.sources.vcf import gt_alleles

WIDTH = 60
CHUNK = 64 * WIDTH
#: Letters that stand for two different bases.
IUPAC = {"AC": "M", "AG": "R", "AT": "W", "CG": "S", "CT": "Y", "GT": "K"}


def called_base() -> Column:
    """What a record says about its positions: '=' (as the genome), a letter for its one base, or N."""
    alleles = gt_alleles(F.col("gt"))
    base = F.transform(alleles, lambda a: F.upper(F.when(a == "0", F.col("ref")).otherwise(F.get("alt", a.try_cast("int") - 1))))
    codes = F.create_map(*(F.lit(x) for pair in IUPAC.items() for x in pair))
    both = F.array_join(F.array_sort(F.array_distinct(base)), "")
    single = F.col("ref").rlike("^[ACGTacgt]$") & F.forall(base, lambda b: F.coalesce(b.rlike("^[ACGT]$"), F.lit(False)))
    return (F.when(F.col("gt").isNull() | F.col("gt").contains("."), "N").when(F.forall(alleles, lambda a: a == "0"), "=")
            .when(single & (F.length(both) == 1), both).when(single, F.coalesce(codes[both], F.lit("N"))).otherwise("N"))


def consensus_lines(recs: DataFrame, chunks: DataFrame, contigs: DataFrame, samples: DataFrame) -> DataFrame:
    """sample, line_no (0-based within the sample) and line: a header per contig, then
    its characters in lines of WIDTH.

    chunks: the genome in pieces of CHUNK bases. Where records overlap, the one that starts last counts."""
    cover = latest_cover(recs.withColumn("base", called_base()), "base")
    cover = cover.withColumn("chunk", F.explode(F.sequence(F.expr(f"start div {CHUNK}"), F.expr(f"(end - 1) div {CHUNK}"))))
    first = F.col("chunk") * CHUNK
    parts = cover.groupBy("sample", "contig", "chunk").agg(F.collect_list(F.struct(
        (F.greatest("start", first) - first).cast("int").alias("start"),
        (F.least("end", first + CHUNK) - first).cast("int").alias("end"), "base")).alias("parts"))
    grid = chunks.select("contig", "chunk", F.upper("seq").alias("seq")).crossJoin(F.broadcast(samples.select("sample")))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = []
            for seq, parts in zip(batch.column(3).to_pylist(), batch.column(4)):
                genome = seq.encode("ascii", "replace")
                text = bytearray(b"N" * len(genome))
                for p in parts.as_py() or ():
                    a, b = p["start"], min(p["end"], len(genome))
                    text[a:b] = genome[a:b] if p["base"] == "=" else p["base"].encode() * (b - a)
                known = bytes(text if b"N" not in genome else (78 if g == 78 else t for g, t in zip(genome, text))).decode()
                lines.append([known[i : i + WIDTH] for i in range(0, len(known), WIDTH)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(lines, pa.list_(pa.string()))], ["sample", "contig", "chunk", "lines"])

    filled = grid.join(parts, ["sample", "contig", "chunk"], "left").select("sample", "contig", "chunk", "seq", "parts").mapInArrow(
        fill, "sample string, contig string, chunk long, lines array<string>")
    # One row per contig of the genome.
    earlier = Window.orderBy("contig_idx").rowsBetween(Window.unboundedPreceding, -1)
    lines = F.ceil(F.col("length") / WIDTH) + 1
    heads = contigs.select("contig", F.coalesce(F.sum(lines).over(earlier), F.lit(0)).alias("head"))
    body = filled.join(F.broadcast(heads), "contig").select("sample", "head", "chunk", F.posexplode("lines").alias("_i", "line")).select(
        "sample", (F.col("head") + 1 + F.col("chunk") * (CHUNK // WIDTH) + F.col("_i")).alias("line_no"), "line")
    names = heads.crossJoin(F.broadcast(samples.select("sample"))).select(
        "sample", F.col("head").alias("line_no"), F.concat(F.lit(">"), "contig").alias("line"))
    return names.unionByName(body)
