"""Stretches where both copies of a sample's genome are the same."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.sources.vcf import gt_alleles

RUNS = "sample string, contig string, start long, end long, n_sites long, n_het long"


def likeliest_states(pos: np.ndarray, chances: np.ndarray, scale: float) -> np.ndarray:
    """For each site whether it is in a run (1) or not (0), in the likeliest series of states.

    chances: (sites, 2), the chance of the data in either state. Between sites
    d bases apart the state changes with chance (1 - exp(-d / scale)) / 2."""
    with np.errstate(divide="ignore"):
        seen = np.log(chances).tolist()
    turn = (1 - np.exp(-np.diff(pos) / scale)) / 2
    turned, stayed = np.log(turn).tolist(), np.log1p(-turn).tolist()
    best, came = seen[0], []
    for now, change, stay in zip(seen[1:], turned, stayed):
        from_other = (best[1] + change > best[0] + stay, best[0] + change > best[1] + stay)
        came.append(from_other)
        best = [now[s] + (best[1 - s] + change if from_other[s] else best[s] + stay) for s in (0, 1)]
    states = [int(best[1] > best[0])]
    for from_other in reversed(came):
        states.append(states[-1] ^ from_other[states[-1]])
    return np.array(states[::-1])


def homozygous_runs(sj: DataFrame, counts: DataFrame, scale: float = 100_000.0) -> DataFrame:
    """sample, contig, start, end, n_sites and n_het of each run.

    sj: records at cohort sites (`joint.site_join`); counts: `joint.allele_counts`
    of them. Sites with one alternate allele that part of the cohort has are
    used. A task goes through the sites of one contig in one sample."""
    f = F.get("af", 0)
    sites = counts.where((F.size("alts") == 1) & (f > 0) & (f < 1)).select("contig", "pos", f.alias("f"))
    told = sj.where(F.col("source").isin("variant", "block") & (F.size("rec_pl") >= 3)).join(sites, ["contig", "pos"])
    none, one, two = (F.pow(F.lit(10.0), -F.col("rec_pl")[g] / 10) for g in range(3))
    f = F.col("f")
    told = told.select(
        "sample", "contig", "pos", (none * (1 - f) * (1 - f) + one * 2 * f * (1 - f) + two * f * f).alias("normal"),
        (none * (1 - f) + two * f).alias("run"), F.coalesce(F.size(F.array_distinct(gt_alleles(F.col("gt")))) > 1, F.lit(False)).alias("het"))

    def runs(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("pos")
        pos, het = rows["pos"].to_numpy(), rows["het"].to_numpy().astype(np.int64)
        states = likeliest_states(pos, np.column_stack([rows["normal"].to_numpy(), rows["run"].to_numpy()]), scale)
        edges = np.diff(np.concatenate([[0], states, [0]]))
        first, stop = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        hets = np.concatenate([[0], het.cumsum()])
        same = lambda k: pa.array([key[k].as_py()] * len(first), pa.string())
        return pa.table({"sample": same(0), "contig": same(1), "start": pos[first], "end": pos[stop - 1] + 1, "n_sites": stop - first,
                         "n_het": hets[stop] - hets[first]})

    return told.groupBy("sample", "contig").applyInArrow(runs, RUNS)
