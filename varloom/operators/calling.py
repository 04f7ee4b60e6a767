"""Diploid SNV genotype likelihoods from aligned bases and genomic-VCF records
with per-base reference confidence.

Per site, the observed bases are reduced to three sums per base (count, and
the sums of log10(1 - e) and log10(e) over its base qualities). Reads are
shuffled whole to the piece of the genome that they lie on and summed there,
batch by batch, so a deep site takes no more memory than any other.
The likelihoods of 0, 1 and 2 alternate copies (Li 2011, Bioinformatics
27:2987, m = 2) then follow from plain column arithmetic:

    log10 L(a) = sum_ref log10(((2-a)(1-e) + a e)/2) + sum_alt log10(((2-a)e + a(1-e))/2)

with e = 10^(-q/10), i.e. L(0) = G_ref + E_alt, L(1) = (c_ref + c_alt) log10(1/2),
L(2) = E_ref + G_alt. PL(a) = round(-10 (log10 L(a) - max)), GQ = min(99,
second smallest PL), GT maximises log10 L(a) + log10 prior(a) with priors
1 - 1.5h, h, h/2 (h = heterozygosity), ties to fewer alternate copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varloom.operators.coverage import UNKNOWN, binned_blocks, codes, places
from varloom.sources.fasta import base_at

GQ_BANDS = (20, 60)  # hom-ref GQ band edges: [0,20), [20,60), [60, inf)
BASES = "ACGT"
#: Sums of a site's genome base and of its alternate base (see `site_evidence`).
PAIR = ["c_ref", "g_ref", "e_ref", "c_alt", "g_alt", "e_alt"]
#: So many neighbouring chunks of the genome are summed together, as each group has a cost of its own.
TOGETHER = 16


def site_evidence(obs: DataFrame, min_base_qual: int = 10) -> DataFrame:
    """Per (sample, contig, pos): dp and, for each base b of ACGT, c_b (bases
    seen), g_b (sum of log10(1 - e)) and e_b (sum of log10(e)) over the bases
    with quality >= min_base_qual.

    `obs` has sample, contig, pos, base, qual and optionally n (a count per
    row, as in the pileup); without n every row is one base.
    """
    n = F.col("n") if "n" in obs.columns else F.lit(1)
    usable = obs.filter((F.col("qual") >= int(min_base_qual)) & F.col("base").isin(*BASES)).select(
        "sample", "contig", "pos", "base", F.col("qual").cast("double").alias("_q"), n.cast("bigint").alias("_n")
    )
    good = F.log10(1.0 - F.pow(F.lit(10.0), -F.col("_q") / 10.0))
    err = -F.col("_q") / 10.0
    aggs = []
    for b in BASES:
        is_b = F.col("base") == b
        aggs += [
            F.sum(F.when(is_b, F.col("_n")).otherwise(0)).alias(f"c_{b}"),
            F.sum(F.when(is_b, F.col("_n") * good).otherwise(0.0)).alias(f"g_{b}"),
            F.sum(F.when(is_b, F.col("_n") * err).otherwise(0.0)).alias(f"e_{b}"),
        ]
    per_site = usable.groupBy("sample", "contig", "pos").agg(*aggs)
    return per_site.withColumn("dp", sum((F.col(f"c_{b}") for b in BASES), F.lit(0)))


def read_evidence(reads: DataFrame, chunks: DataFrame, min_base_qual: int = 10, chunk: int = 4096,
                  units: DataFrame | None = None, unit_size: int | None = None) -> DataFrame:
    """`ref_and_alt` of the aligned bases of `reads`, each site being reduced to its two
    bases where it is summed. Sites that the genome lacks or has as N are left out.

    With `units` (sample, contig, start), only sites in these windows of `unit_size` bases, a
    multiple of `chunk`, are summed, and all sites of a window come in one partition."""
    size = chunk * TOGETHER
    error = np.arange(256) - 33.0
    good = np.log10(1 - 10 ** (-np.maximum(error, 1e-9) / 10)) * (error > 0)
    code = np.full(256, -1)
    code[list(BASES.encode())] = range(4)

    def add_up(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, genome = np.zeros((3, size * 4)), np.zeros(size, np.int64)
        for batch in batches:
            at, base, qual = places(batch), np.minimum(codes(batch["bases"]), 255), codes(batch["quals"])
            qual = np.where(qual == ord(UNKNOWN), 0, np.minimum(qual, 255))
            genome[at] = codes(batch["genome"])
            used = (code[base] >= 0) & (qual - 33 >= min_base_qual)
            cell, qual = at[used] * 4 + code[base[used]], qual[used]
            for k, weight in enumerate((None, good[qual], error[qual])):
                sums[k] += np.bincount(cell, weight, size * 4)
        n, g, q = sums.reshape(3, size, 4)
        found = np.flatnonzero((n.sum(axis=1) > 0) & (genome > 0) & (genome != ord("N")))
        sample, contig, _, piece = key
        n, g, e = n[found], g[found], q[found] / -10
        letters, which = np.unique(genome[found], return_inverse=True)
        ref, row = code[np.minimum(genome[found], 255)], np.arange(len(found))
        others = np.where(np.arange(4) == ref[:, None], 0, n)
        alt = np.where(others.any(axis=1), others.argmax(axis=1), -1)  # the first of equals
        of = lambda sums, base: pa.array(np.where(base < 0, 0, sums[row, base]))
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(sample.cast(pa.string()), len(found)), pa.repeat(contig.cast(pa.string()), len(found)),
             pa.array(piece.as_py() * size + found), pa.array([chr(c) for c in letters], pa.string()).take(pa.array(which)),
             pa.array(list(BASES)).take(pa.array(alt, mask=alt < 0)), pa.array(n.sum(axis=1).astype(np.int64)),
             *(of(sums, base) for base in (ref, alt) for sums in (n.astype(np.int64), g, e))],
            ["sample", "contig", "pos", "ref", "alt", "dp", *PAIR])

    genome = chunks.select("contig", F.col("chunk").cast("bigint").alias("bin"), F.upper("seq").alias("_genome"))
    n = F.length("bases")
    start = F.expr(f"bin * {chunk} div {unit_size or size} * {unit_size or size}")
    blocks = binned_blocks(reads, chunk).withColumn("start", start)
    if units is not None:
        blocks = blocks.join(units, ["sample", "contig", "start"], "left_semi")
    blocks = blocks.join(genome, ["contig", "bin"]).select(
        "sample", "contig", "start", F.expr(f"bin div {TOGETHER}").alias("piece"), (F.col("bin") % TOGETHER * chunk + F.col("at")).cast("int").alias("at"),
        "bases", "quals", F.rpad(F.substring("_genome", F.col("at") + 1, n), n, F.lit("\0")).alias("genome"))
    # Few bytes of reads become many sites, so partitions are not to be merged by their size
    tasks = int(reads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    types = ", ".join(f"{name} {'long' if name[0] == 'c' else 'double'}" for name in PAIR)
    return blocks.repartition(tasks, "sample", "contig", "start").groupBy("sample", "contig", "start", "piece").applyInArrow(
        add_up, f"sample string, contig string, pos long, ref string, alt string, dp long, {types}")


def _of(base: Column, prefix: str, default) -> Column:
    """The `prefix`_b column for the base named by `base` (default if null)."""
    out = F.lit(default)
    for b in reversed(BASES):
        out = F.when(base == b, F.col(f"{prefix}_{b}")).otherwise(out)
    return out


def ref_and_alt(evidence: DataFrame) -> DataFrame:
    """Sites of `site_evidence` with their genome base `ref`, reduced to two bases: sample,
    contig, pos, ref, alt, dp and the sums (PAIR) of ref and of alt."""
    ref, alt = F.col("ref"), F.col("alt")
    # candidate alt per base: (count, -index) so that ties go to the earlier base
    cands = [
        F.when((ref != b) & (F.col(f"c_{b}") > 0), F.struct(F.col(f"c_{b}").alias("c"), F.lit(-i).alias("k")))
        for i, b in enumerate(BASES)
    ]
    best = F.greatest(*cands)
    out = evidence.withColumn(
        "alt", F.when(best.isNotNull(), F.element_at(F.array(*[F.lit(b) for b in BASES]), 1 - best["k"]))
    )
    sums = [_of(ref if name.endswith("ref") else alt, name[0], 0 if name[0] == "c" else 0.0).alias(name) for name in PAIR]
    return out.select("sample", "contig", "pos", "ref", "alt", "dp", *sums)


def genotype_likelihoods(obs: DataFrame, chunks: DataFrame, heterozygosity: float = 0.01, min_base_qual: int = 10,
                         chunk: int = 4096, units: DataFrame | None = None, unit_size: int | None = None) -> DataFrame:
    """sample, contig, pos, ref, alt, dp, pl, nonref_pl, ad, gq, gt for every
    covered position whose genome base is not N.

    pl: of ref/ref, ref/alt, alt/alt; nonref_pl: of ref, alt and itself with an
    allele that no read shows.

    `obs` holds reads (alignment records), or else aligned bases
    (`coverage.aligned_bases`) or their pileup counts (`coverage.pileup`). alt is
    the most frequent non-reference base, ties to the alphabetically first; null
    when none was seen. Reads can be called in some windows only (see `read_evidence`).
    """
    if "cigar" in obs.columns:
        sites = read_evidence(obs, chunks, min_base_qual, chunk, units, unit_size)
    else:
        sites = ref_and_alt(base_at(site_evidence(obs, min_base_qual), chunks, chunk).withColumn("ref", F.upper("ref_base")).filter(
            F.col("ref").isNotNull() & (F.col("ref") != "N")
        ))
    alt = F.col("alt")
    c_ref, g_ref, e_ref, c_alt, g_alt, e_alt = map(F.col, PAIR)
    half = math.log10(0.5)
    out = sites.select(
        "sample", "contig", "pos", "ref", "alt", "dp",
        c_ref.alias("_cr"), c_alt.alias("_ca"),
        (g_ref + e_alt).alias("_l0"),
        ((c_ref + c_alt) * half).alias("_l1"),
        (e_ref + g_alt).alias("_l2"),
        (c_ref * half + e_alt).alias("_l3"),
        (c_alt * half + e_ref).alias("_l4"),
        (e_ref + e_alt).alias("_l5"),
    )
    mx = F.greatest("_l0", "_l1", "_l2")
    # `round` goes through decimal numbers, which takes longer than all the rest
    pls = [F.floor(-10.0 * (F.col(f"_l{a}") - mx) + 0.5).cast("int") for a in range(6)]
    out = out.select("*", *[p.alias(f"_p{a}") for a, p in enumerate(pls)])
    h = float(heterozygosity)
    post = [F.col(f"_l{a}") + math.log10(p) for a, p in enumerate((1 - 1.5 * h, h, h / 2))]
    best_gt = F.when((post[0] >= post[1]) & (post[0] >= post[2]), "0/0").when(post[1] >= post[2], "0/1").otherwise(
        "1/1")
    p0, p1, p2 = F.col("_p0"), F.col("_p1"), F.col("_p2")
    second = p0 + p1 + p2 - F.least(p0, p1, p2) - F.greatest(p0, p1, p2)
    ad = F.when(alt.isNull(), F.array(F.col("_cr"))).otherwise(F.array(F.col("_cr"), F.col("_ca")))
    return out.select(
        "sample", "contig", F.col("pos").cast("bigint").alias("pos"), "ref", "alt",
        F.col("dp").cast("int").alias("dp"), F.array(p0, p1, p2).alias("pl"),
        F.array("_p3", "_p4", "_p5").alias("nonref_pl"), ad.cast("array<int>").alias("ad"),
        F.least(F.lit(99), second).cast("int").alias("gq"),
        best_gt.alias("gt"),
    )


def reference_confidence(calls: DataFrame, windows: DataFrame, window_kb: int,
                         resolution: str = "bp") -> DataFrame:
    """Genomic-VCF records from per-position calls.

    Every called position becomes a record with alt [alt, '<NON_REF>'] (or
    ['<NON_REF>'] when no alternate base was seen). With resolution 'bp' each
    position is its own record; with 'banded' consecutive hom-ref positions of
    one window and one GQ band merge into a block (END, min GQ, min DP), and
    blocks never cross a window because each window is called on its own. AD has
    a value for each allele and PL one for each genotype of the record.
    """
    from varloom.operators.intervals import window_size

    size = window_size(window_kb)
    w = windows.select(F.col("contig").alias("_wc"), F.col("start").alias("_ws"), "tile_id")
    recs = calls.join(F.broadcast(w), (calls["contig"] == w["_wc"]) & (F.expr(f"pos div {size}") * size == w["_ws"]))
    variant = F.col("alt").isNotNull() & (F.col("gt") != "0/0")
    alt_list = F.when(~variant, F.array(F.lit("<NON_REF>"))).otherwise(
        F.array(F.col("alt"), F.lit("<NON_REF>"))
    )
    recs = recs.select(
        "sample", "tile_id", "contig", "pos", (F.col("pos") + 1).alias("end"), "ref", alt_list.alias("alt"),
        "gt", "gq", "dp", F.col("dp").alias("min_dp"),
        F.when(variant, F.concat("pl", "nonref_pl")).otherwise(F.col("pl")).alias("pl"),
        F.when(variant | F.col("alt").isNull(), F.concat("ad", F.array(F.lit(0)))).otherwise(F.col("ad")).alias("ad"),
    ).withColumn("is_block", F.col("gt") == "0/0")
    if resolution == "bp":
        return recs
    if resolution != "banded":
        raise ValueError(f"unknown resolution {resolution!r}")
    band = F.when(F.col("gq") < GQ_BANDS[0], 0).when(F.col("gq") < GQ_BANDS[1], 1).otherwise(2)
    recs = recs.withColumn("_band", F.when(F.col("is_block"), band))
    order = Window.partitionBy("sample", "tile_id").orderBy("pos")
    prev = F.lag(F.struct("end", "_band", "is_block")).over(order)
    recs = recs.withColumn(
        "_new",
        (~F.col("is_block") | prev.isNull() | ~prev["is_block"] | (prev["end"] != F.col("pos"))
         | (prev["_band"] != F.col("_band"))).cast("int"),
    )
    recs = recs.withColumn("_grp", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    first = F.min_by(F.struct("pos", "ref", "alt", "gt", "dp", "pl", "ad", "is_block"), "pos")
    blocks = recs.groupBy("sample", "tile_id", "contig", "_grp").agg(
        first.alias("_first"), F.max("end").alias("end"), F.min("gq").alias("gq"), F.min("min_dp").alias("min_dp"))
    return blocks.select("sample", "tile_id", "contig", "_first.pos", "end", "_first.ref", "_first.alt", "_first.gt", "gq",
                         "_first.dp", "min_dp", "_first.pl", "_first.ad", "_first.is_block")
