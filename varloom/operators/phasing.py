"""Read-backed phasing of heterozygous SNVs.

A fragment that covers two neighbouring sites tells which of their alleles lie on
the same copy of the chromosome. Sites linked like this form phase sets. Whether
a site's alleles are swapped depends on all links before it in its set, so that is
the parity of a running count, found by position blocks like every other scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.operators.coverage import bases_at
from varloom.operators.ordered import running_max, running_totals, with_previous
from varloom.session import stored
from varloom.sources.vcf import gt_alleles

SITE = ["sample", "contig", "pos"]


def heterozygous_snvs(recs: DataFrame) -> DataFrame:
    """sample, contig, pos, gt, first and second: sites whose two called alleles
    are different bases, in the order the genotype is written."""
    alleles = gt_alleles(F.col("gt"))

    def base(i: int):
        a = F.get(alleles, i)
        return F.upper(F.when(a == "0", F.col("ref")).otherwise(F.get("alt", a.try_cast("int") - 1)))

    snv = recs.where((F.size(alleles) == 2) & (F.get(alleles, 0) != F.get(alleles, 1)) & F.col("ref").rlike("^[ACGTacgt]$"))
    snv = snv.select(*SITE, "gt", base(0).alias("first"), base(1).alias("second"))
    snv = snv.where("first rlike '^[ACGT]$' and second rlike '^[ACGT]$'")
    one = snv.groupBy(*SITE).agg(F.min(F.struct("gt", "first", "second")).alias("_one"))
    return one.select(*SITE, "_one.*")


def linked_sites(sites: DataFrame, reads: DataFrame, min_qual: int = 10) -> DataFrame:
    """Adds n_cis and n_trans: fragments that show the alleles of a site and of the
    one before it in written order or crosswise.

    A fragment shows an allele if all its bases at the site with at least
    `min_qual` equal it. What one fragment covers is short, so it is compared in
    one row."""
    sites = with_previous(sites, "pos", ["pos"], ["sample", "contig"])
    sites = stored(sites.withColumn("prev", F.col("prev.pos")), "phasing-sites")
    bases = bases_at(reads, sites.drop("gt"), "name", keys=("sample", "contig")).where(F.col("qual") >= min_qual)
    fragment = ["sample", "contig", "name"]
    shown = bases.repartition(*fragment).groupBy(*fragment, "pos", "prev", "first", "second").agg(
        F.min("base").alias("base"), F.max("base").alias("_other"))
    shown = shown.where("base = _other and (base = first or base = second)").withColumn("written", F.col("base") == F.col("first"))
    covered = shown.groupBy(*fragment).agg(F.collect_list(F.struct("pos", "prev", "written")).alias("_all"))
    before = F.map_from_entries(F.transform("_all", lambda s: F.struct(s["pos"], s["written"])))
    pairs = covered.select("sample", "contig", before.alias("_before"), F.inline("_all")).select(
        *SITE, (F.col("written") == F.try_element_at("_before", F.col("prev"))).alias("cis")).where("cis is not null")
    counts = pairs.groupBy(*SITE).agg(F.count_if("cis").alias("n_cis"), F.count_if(~F.col("cis")).alias("n_trans"))
    return sites.join(counts, SITE, "left").fillna(0, ["n_cis", "n_trans"]).drop("prev")


def phased(linked: DataFrame) -> DataFrame:
    """sample, contig, pos, n_cis, n_trans, phase_set and phased_gt ('a|b').

    A site is linked to the one before it if n_cis and n_trans differ. phase_set
    is the position of the set's first site, which keeps the written order; each
    link with more crosswise fragments swaps the order."""
    linked = stored(linked.withColumn("_open", F.col("n_cis") == F.col("n_trans")), "linked-sites")
    groups = ["sample", "contig"]
    swaps = running_totals(linked, "pos", {"_swaps": (F.col("n_trans") > F.col("n_cis")) & ~F.col("_open")}, groups, inclusive=True)
    own = {"_set": F.when(F.col("_open"), F.col("pos")), "_before": F.when(F.col("_open"), F.col("_swaps"))}
    sets = running_max(stored(swaps, "phase-swaps"), "pos", own, groups)
    start, before = (F.coalesce(value, F.col(name)) for name, value in own.items())
    swapped = (F.col("_swaps") - before) % 2 == 1
    alleles = gt_alleles(F.col("gt"))
    return sets.select(*SITE, "n_cis", "n_trans", start.alias("phase_set"),
                       F.array_join(F.when(swapped, F.reverse(alleles)).otherwise(alleles), "|").alias("phased_gt"))
