"""Reads against calls: fragments per allele at cohort sites, and calls made here against those of a gVCF."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.operators.coverage import bases_at
from varloom.sources.vcf import gt_alleles, is_nocall, is_variant

PLACE = ["sample", "contig", "pos"]
BASES = "ACGT"


def allele_fragments(reads: DataFrame, counts: DataFrame, samples: DataFrame, min_qual: int = 10) -> DataFrame:
    """Per SNV site and sample, zeros included: ref_count, alt_counts (as `alts`), other and
    discordant, each a number of fragments.

    counts: sites with ref and alts. A fragment counts once, by its bases of at
    least `min_qual`; it is discordant if they differ."""
    single = lambda b: F.upper(b).isin(*BASES)
    sites = counts.where(single(F.col("ref")) & F.forall("alts", single)).select("contig", "pos", "ref", "alts")
    bases = bases_at(reads.where("sample is not null"), sites.select("contig", "pos"), "name").where(F.col("qual") >= min_qual)
    fragments = bases.groupBy(*PLACE, "name").agg(F.min("base").alias("base"), F.max("base").alias("_last"))
    alike = F.col("base") == F.col("_last")
    held = fragments.groupBy(*PLACE).agg(
        *[F.count_if(alike & (F.col("base") == b)).alias(b) for b in BASES], F.count_if(alike).alias("_alike"),
        F.count_if(~alike).alias("discordant"))
    grid = sites.crossJoin(F.broadcast(samples.select("sample")))  # every site and sample is asked for
    out = grid.join(held, PLACE, "left").fillna(0, [*BASES, "_alike", "discordant"])
    count = F.create_map(*(x for b in BASES for x in (F.lit(b), F.col(b))))
    out = out.withColumn("ref_count", count[F.upper("ref")]).withColumn("alt_counts", F.transform("alts", lambda a: count[F.upper(a)]))
    named = F.aggregate("alt_counts", F.col("ref_count"), lambda n, c: n + c)
    return out.select("contig", "pos", "sample", "ref", "alts", "ref_count", "alt_counts", (F.col("_alike") - named).alias("other"), "discordant")


def called_snvs(recs: DataFrame) -> DataFrame:
    """sample, contig, pos and genotype (its bases in alphabetical order) of called SNVs."""
    base = F.transform(gt_alleles(F.col("gt")), lambda a: F.upper(F.when(a == "0", F.col("ref")).otherwise(F.get("alt", a.try_cast("int") - 1))))
    snv = recs.where(~is_nocall(F.col("gt")) & is_variant(F.col("gt")) & F.col("ref").rlike("^[ACGTacgt]$")).withColumn("_bases", base)
    snv = snv.where(F.forall("_bases", lambda b: F.coalesce(b.isin(*BASES), F.lit(False))))
    return snv.groupBy(*PLACE).agg(F.min(F.array_join(F.array_sort("_bases"), "")).alias("genotype"))


def compared_calls(likelihoods: DataFrame, recs: DataFrame, samples: DataFrame) -> DataFrame:
    """Per sample how the calls made from reads (`calling.genotype_likelihoods`) agree
    with those of its gVCF records: see the names of the columns.

    Both sides are laid together by position in one aggregation, with genotypes as
    numbers, as texts would have to be sorted for it. no_depth counts gVCF calls
    where no read tells anything."""
    number = lambda a, b: F.ascii(F.least(a, b)) * 256 + F.ascii(F.greatest(a, b))
    here = F.when(F.col("gt") == "0/1", number("ref", "alt")).when(F.col("gt") == "1/1", number("alt", "alt"))
    first, second = F.substring("genotype", 1, 1), F.substring("genotype", 2, 1)
    there = F.when(F.length("genotype") == 2, number(first, second)).otherwise(0)  # reads are called as diploid
    reads = likelihoods.select(*PLACE, here.alias("here"), F.lit(None).cast("int").alias("there"), F.lit(True).alias("seen"))
    theirs = called_snvs(recs).select(*PLACE, F.lit(None).cast("int").alias("here"), there.alias("there"), F.lit(False).alias("seen"))
    both = reads.unionByName(theirs).groupBy(*PLACE).agg(F.max("here").alias("here"), F.max("there").alias("there"), F.max("seen").alias("seen"))
    ours, known = F.col("here").isNotNull(), F.col("there").isNotNull()
    figures = {
        "n_reads": ours, "n_gvcf": known, "same_genotype": ours & known & (F.col("here") == F.col("there")),
        "other_genotype": ours & known & (F.col("here") != F.col("there")), "only_reads": ours & ~known, "only_gvcf": known & ~ours,
        "no_depth": known & ~F.col("seen")}
    counts = both.groupBy("sample").agg(*[F.count_if(v).alias(k) for k, v in figures.items()])
    out = samples.select("sample").join(counts, "sample", "left").fillna(0, list(figures))
    shared = F.col("same_genotype") + F.col("other_genotype")
    return out.select("sample", *figures, F.when(F.col("n_reads") > 0, shared / F.col("n_reads")).alias("precision"),
                      F.when(F.col("n_gvcf") > 0, shared / F.col("n_gvcf")).alias("recall"))
