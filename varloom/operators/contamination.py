"""Share of a sample's reads that come from another individual, by maximum likelihood.

At sites where the cohort varies, a base comes from the sample with chance 1 - c and
from a stranger with chance c; both genotypes are unknown and follow the cohort's
allele frequency. Likelihoods are summed over all sites for a whole grid of c at
once, then again on finer grids around each sample's best value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.operators.coverage import bases_at
from varloom.session import stored

MOST = 0.5
#: Grids of c: distance between points, and how far each reaches to both sides of the best point so far.
GRIDS = ((0.005, MOST), (0.0005, 0.005), (0.00005, 0.0005))
SITES_AT_ONCE = 1000


def informative_sites(counts: DataFrame) -> DataFrame:
    """contig, pos, ref, alt and f (allele frequency) of sites with one alternate base. counts: see `joint.allele_counts`."""
    one = counts.where((F.size("alts") == 1) & (F.length("ref") == 1) & (F.length(F.get("alts", 0)) == 1))
    return one.select("contig", "pos", F.upper("ref").alias("ref"), F.upper(F.get("alts", 0)).alias("alt"),
                      F.get("af", 0).alias("f")).where("f > 0 and f < 1")


def site_bases(reads: DataFrame, sites: DataFrame, min_qual: int = 10) -> DataFrame:
    """sample, f and bases (alternate or not, quality, number) of every site that a sample covers."""
    bases = bases_at(reads, sites).where(F.col("sample").isNotNull() & (F.col("qual") >= min_qual) & F.col("base").isin(F.col("ref"), F.col("alt")))
    counts = bases.groupBy("sample", "contig", "pos", "f", (F.col("base") == F.col("alt")).alias("is_alt"), "qual").agg(
        F.count(F.lit(1)).alias("n"))
    return counts.groupBy("sample", "contig", "pos", "f").agg(F.collect_list(F.struct("is_alt", "qual", "n")).alias("bases"))


def site_log_likelihoods(f: np.ndarray, site: np.ndarray, is_alt: np.ndarray, qual: np.ndarray, n: np.ndarray,
                         c: np.ndarray) -> np.ndarray:
    """Natural log likelihood of each site (rows) at each c. site, is_alt, qual, n: one entry per kind of base."""
    kinds, kind = np.unique(qual * 2 + is_alt, return_inverse=True)
    held = np.zeros((len(f), len(kinds)))
    np.add.at(held, (site, kind), n)
    error = 10.0 ** (-(kinds // 2) / 10)
    copies = np.array([0.0, 0.5, 1.0])
    alt = copies * (1 - error[:, None]) + (1 - copies) * error[:, None]  # kind x genotype
    mixed = (1 - c) * alt[:, :, None, None] + c * alt[:, None, :, None]  # kind x own x foreign x c
    chance = np.where((kinds % 2 == 1)[:, None, None, None], mixed, 1 - mixed)
    logs = (held @ np.log(np.maximum(chance, 1e-300)).reshape(len(kinds), -1)).reshape(len(f), 9, len(c))
    genotype = np.stack([(1 - f) ** 2, 2 * f * (1 - f), f**2], 1)
    logs += np.log(genotype[:, :, None] * genotype[:, None, :]).reshape(len(f), 9, 1)
    top = logs.max(1)
    return top + np.log(np.exp(logs - top[:, None]).sum(1))


def likelihoods(bases: DataFrame, step: float, reach: float) -> DataFrame:
    """sample, c and log_l at the points of a grid around each row's `best`."""
    points = np.arange(-round(reach / step), round(reach / step) + 1) * step

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, best, f = (batch.column(k) for k in range(3))
            cut = [0, *(np.flatnonzero(np.array(names[1:]) != np.array(names[:-1])) + 1).tolist(), len(names)]
            for a, b in zip(cut, cut[1:]):
                c = np.unique(np.clip(best[a].as_py() + points, 0, MOST)) if b > a else points[:0]
                total = np.zeros(len(c))
                for start in range(a, b, SITES_AT_ONCE):
                    part = batch.column(3).slice(start, min(b - start, SITES_AT_ONCE))
                    site = np.repeat(np.arange(len(part)), np.diff(part.offsets))
                    is_alt, qual, n = (x.to_numpy(zero_copy_only=False) for x in part.flatten().flatten())
                    total += site_log_likelihoods(f.slice(start, len(part)).to_numpy(), site, is_alt, qual, n, c).sum(0)
                if b > a:
                    yield pa.RecordBatch.from_arrays([pa.array([names[a].as_py()] * len(c)), pa.array(c), pa.array(total)],
                                                     ["sample", "c", "log_l"])

    return bases.select("sample", "best", "f", "bases").mapInArrow(scan, "sample string, c double, log_l double").groupBy(
        "sample", "c").agg(F.sum("log_l").alias("log_l"))


def contamination(bases: DataFrame, samples: DataFrame) -> DataFrame:
    """sample, n_sites, n_bases, contamination and log10_l of every sample; the
    last two are null without bases. bases: see `site_bases`.

    The sites' counts are stored once, sorted by sample, and only the grids, one
    small row per sample and point, are put together between rounds."""
    order = ["sample", "contig", "pos"]
    bases = stored(bases.repartitionByRange(*order).sortWithinPartitions(*order), "contamination-bases")
    best = bases.select("sample").distinct().withColumn("best", F.lit(0.0))
    for step, reach in GRIDS:
        found = likelihoods(bases.join(F.broadcast(best.select("sample", "best")), "sample"), step, reach)
        best = stored(found.groupBy("sample").agg(F.max(F.struct("log_l", -F.col("c"))).alias("_top")).select(
            "sample", (-F.col("_top.col2")).alias("best"), "_top.log_l"), "contamination-best")
    used = bases.groupBy("sample").agg(F.count(F.lit(1)).alias("n_sites"), F.sum(F.aggregate(
        "bases", F.lit(0).cast("bigint"), lambda n, b: n + b["n"])).alias("n_bases"))
    return samples.join(used.join(best, "sample"), "sample", "left").fillna(0, ["n_sites", "n_bases"]).select(
        "sample", "n_sites", "n_bases", F.abs("best").alias("contamination"), (F.col("log_l") / np.log(10)).alias("log10_l"))
