"""Recalibration of base qualities from mismatches with the genome.

Where the cohort doesn't vary, a base that differs from the genome is most likely an
error of the sequencer. Errors are counted per read group and reported quality,
by cycle and by the base before. Each task counts with numpy and passes on one row
per group; the counts are then applied to all bases of all reads.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.operators.coverage import aligned_blocks
from varloom.session import stored

BASES = "ACGT"
CODES = np.full(256, 4, np.int64)
CODES[list(b"ACGTacgt")] = [0, 1, 2, 3] * 2
#: Observations that the reported quality, and a read group's overall one, count for.
PRIOR = 100
GROUP = ["sample", "rg_id", "qual", "covariate", "value"]
#: Added to cycles and contexts, so that they fill the lower half of a number.
MIDDLE = 1 << 31
#: Reads that are corrected together.
READS = 50_000


class ReadBases:
    """All bases of many reads in one row: the read of each, its code and quality, and its
    cycle and context (the base before it and itself) in reading direction."""

    def __init__(self, seq: pa.Array, qual: pa.Array, strand: pa.Array, mate: pa.Array):
        texts = [s or "" for s in seq.to_pylist()]
        scores = [(q or "")[: len(s)].ljust(len(s), "\0") for q, s in zip(qual.to_pylist(), texts)]
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.read = np.repeat(np.arange(len(texts)), self.lengths)
        self.code = CODES[np.frombuffer("".join(texts).encode("ascii", "replace"), np.uint8)]
        self.qual = np.frombuffer("".join(scores).encode("ascii", "replace"), np.uint8).astype(np.int64) - 33
        place = np.arange(len(self.read)) - self.starts[self.read]
        back = np.array(pc.equal(strand, "-"), bool)[self.read]
        cycle = np.where(back, self.lengths[self.read] - place, place + 1)
        self.cycle = np.where(np.array(pc.equal(mate, 2), bool)[self.read], -cycle, cycle)
        padded = np.concatenate(([4], self.code, [4]))
        before = np.where(back, padded[2:], padded[:-2])
        before = np.where(np.abs(self.cycle) == 1, 4, before)
        known = (before < 4) & (self.code < 4)
        # The complement of a code is 3 minus the code.
        self.context = np.where(known, np.where(back, (3 - before) * 4 + 3 - self.code, before * 4 + self.code), -1)


def masked_genome(chunks: DataFrame, sites: DataFrame, chunk: int = 4096) -> DataFrame:
    """Genome chunks with N at the sites (contig, pos), where bases may truly differ."""
    places = sites.groupBy("contig", F.expr(f"pos div {chunk}").alias("chunk")).agg(
        F.collect_set((F.col("pos") % chunk + 1).cast("int")).alias("_at"))
    hidden = F.aggregate("_at", F.col("seq"), lambda seq, at: F.overlay(seq, F.lit("N"), at, F.lit(1)))
    return chunks.join(places, ["contig", "chunk"], "left").select(
        "contig", "chunk", F.when(F.col("_at").isNull(), F.col("seq")).otherwise(hidden).alias("genome"))


def error_counts(reads: DataFrame, genome: DataFrame, chunk: int = 4096) -> DataFrame:
    """sample, rg_id, qual, covariate ('all', 'cycle' or 'context'), value, n bases, errors and empirical_qual.

    reads: records to count; genome: see `masked_genome`. Only bases where both
    are A, C, G or T count. cycle: place in reading direction, negative for mate 2."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, int] = {}
        totals = {name: np.zeros((3, 0), np.int64) for name in ("cycle", "context")}  # keys, bases, errors
        for batch in batches:
            col = dict(zip(batch.schema.names, batch.columns))
            bases = ReadBases(col["seq"], col["qual"], col["strand"], col["mate"])
            genome = [g or "" for g in col["genome"].to_pylist()]
            sizes = np.fromiter(map(len, genome), np.int64, len(genome))
            first = np.cumsum(sizes) - sizes
            row = np.repeat(np.arange(len(genome)), sizes)
            place = np.arange(len(row)) - first[row] + col["read_off"].to_numpy()[row]
            theirs = CODES[np.frombuffer("".join(genome).encode("ascii", "replace"), np.uint8)]
            inside = place < bases.lengths[row]
            row, place, theirs = row[inside], place[inside], theirs[inside]
            at = bases.starts[row] + place
            counted = (bases.code[at] < 4) & (theirs < 4)
            row, at, theirs = row[counted], at[counted], theirs[counted]
            wrong = bases.code[at] != theirs
            groups = pc.dictionary_encode(pc.binary_join_element_wise(col["sample"], col["rg_id"], "\t"))
            number = np.array([numbers.setdefault(g, len(numbers)) for g in groups.dictionary.to_pylist()], np.int64)
            group = number[groups.indices.to_numpy()[row]]
            for name, values in (("cycle", bases.cycle[at]), ("context", bases.context[at])):
                new, where = np.unique((group * 256 + bases.qual[at] + 33 << 32) + values + MIDDLE, return_inverse=True)
                more = np.stack((new, np.bincount(where, minlength=len(new)), np.bincount(where, wrong, len(new)).astype(np.int64)))
                both = np.concatenate((totals[name], more), axis=1)
                keys, where = np.unique(both[0], return_inverse=True)
                totals[name] = np.stack((keys, *(np.bincount(where, c, len(keys)).astype(np.int64) for c in both[1:])))
        rows, names = [], [g.split("\t") for g in numbers]
        for name, (keys, n, errors) in totals.items():
            for key, value, count, bad in zip((keys >> 32).tolist(), ((keys & 2 * MIDDLE - 1) - MIDDLE).tolist(), n.tolist(), errors.tolist()):
                if name == "cycle" or value >= 0:
                    text = str(value) if name == "cycle" else BASES[value // 4] + BASES[value % 4]
                    rows.append((*names[key // 256], key % 256 - 33, name, text, count, bad))
        types = (pa.string(), pa.string(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, types)],
                                         [*GROUP, "n", "errors"])

    blocks = aligned_blocks(reads.where("sample is not null"), "rg_id", "mate").withColumn("chunk", F.explode(F.sequence(
        F.expr(f"ref_start div {chunk}"), F.expr(f"(ref_start + len - 1) div {chunk}"))))
    start = F.greatest("ref_start", F.col("chunk") * chunk)
    end = F.least(F.col("ref_start") + F.col("len"), (F.col("chunk") + 1) * chunk)
    pieces = blocks.join(genome, ["contig", "chunk"]).select(
        "sample", "rg_id", "mate", "strand", "seq", "qual", (F.col("read_off") + start - F.col("ref_start")).cast("int").alias("read_off"),
        F.substring("genome", (start - F.col("chunk") * chunk + 1).cast("int"), (end - start).cast("int")).alias("genome"))
    counts = pieces.mapInArrow(scan, "sample string, rg_id string, qual int, covariate string, value string, n long, errors long")
    counts = stored(counts.groupBy(*GROUP).agg(F.sum("n").alias("n"), F.sum("errors").alias("errors")), "error-counts")
    whole = counts.where("covariate = 'cycle'").groupBy("sample", "rg_id", "qual").agg(F.sum("n").alias("n"), F.sum("errors").alias("errors"))
    whole = whole.select("sample", "rg_id", "qual", F.lit("all").alias("covariate"), F.lit("").alias("value"), "n", "errors")
    return whole.unionByName(counts).withColumn("empirical_qual", -10 * F.log10((F.col("errors") + 1) / (F.col("n") + 2)))


def corrected_qualities(bases: ReadBases, counts: pa.Table) -> np.ndarray:
    """New quality of every base from its read group's counts.

    Start from the group's error rate at the reported quality, then add what cycle
    and context differ from it. Rates are pulled to the coarser one by PRIOR
    observations, so rare groups change little. Bases other than A, C, G, T keep theirs.
    """
    qual = bases.qual + 33
    most = int(np.abs(bases.cycle).max(initial=0))
    phred = lambda errors, n, rate: -10 * np.log10((errors + PRIOR * rate) / (n + PRIOR))
    rows = {name: counts.filter(pc.equal(counts["covariate"], name)) for name in ("all", "cycle", "context")}
    column = lambda name, c: rows[name][c].to_numpy().astype(np.int64)
    reported = np.arange(256) - 33.0
    level = reported.copy()
    known = column("all", "qual") + 33
    level[known] = phred(column("all", "errors"), column("all", "n"), 10 ** (-reported[known] / 10))
    shift = {"cycle": np.zeros((256, 2 * most + 1)), "context": np.zeros((256, 17))}
    codes = {a + b: 4 * i + j for i, a in enumerate(BASES) for j, b in enumerate(BASES)}
    for name, table in shift.items():
        values = rows[name]["value"].to_pylist()
        place = np.array([int(v) + most if name == "cycle" else codes[v] for v in values], np.int64)
        fits = (place >= 0) & (place < table.shape[1])
        q = column(name, "qual")[fits] + 33
        table[q, place[fits]] = phred(column(name, "errors")[fits], column(name, "n")[fits], 10 ** (-level[q] / 10)) - level[q]
    new = level[qual] + shift["cycle"][qual, bases.cycle + most] + shift["context"][qual, bases.context]
    return np.where((bases.code < 4) & (bases.qual >= 0), np.clip(np.rint(new), 1, 93), bases.qual).astype(np.int64)


def with_corrected_qualities(reads: DataFrame, counts: DataFrame) -> DataFrame:
    """The reads with the quality string that `counts` (see `error_counts`) gives them.

    A read group is dealt in parts of some READS reads, each with the group's
    counts, whose number is bounded by qualities, cycles and contexts. Reads
    without a sample or without counts keep their qualities."""
    key = ["sample", "rg_id"]
    parts = stored(reads.where("sample is not null").groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / READS).alias("_parts")), "group-parts")
    dealt = reads.join(parts, key, "left").withColumn("_part", F.pmod(F.xxhash64("name"), F.coalesce("_parts", F.lit(1)))).select(*reads.columns, "_part")
    tables = counts.join(parts, key).withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1))).drop("_parts")

    def correct(reads: pa.Table, counts: pa.Table) -> pa.Table:
        reads = reads.drop_columns(["_part"]).combine_chunks()
        if not reads.num_rows or not counts.num_rows:
            return reads
        column = lambda c: reads[c].combine_chunks()
        bases = ReadBases(column("seq"), column("qual"), column("strand"), column("mate"))
        text = (corrected_qualities(bases, counts) + 33).astype(np.uint8).tobytes().decode("latin-1")
        ends = bases.starts + bases.lengths
        old = reads["qual"].to_pylist()
        new = [text[a:b] if q is not None and len(q) == b - a else q for q, a, b in zip(old, bases.starts.tolist(), ends.tolist())]
        return reads.set_column(reads.schema.get_field_index("qual"), "qual", pa.array(new, pa.string()))

    group = [*key, "_part"]
    return dealt.groupBy(*group).cogroup(tables.groupBy(*group)).applyInArrow(correct, dealt.drop("_part").schema)
