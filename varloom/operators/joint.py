"""Cohort operators: site lookup across samples, merged allele counts, the
genotype matrix, all-sites counts, pairwise concordance, allele-frequency EM
and the joint QUAL.

Sites are the positions where any sample calls a variant. For every (site,
sample) the covering gVCF record is found with a binned equi-join (records
exploded over fixed bins, sites looked up by bin), never a theta join. Per-site
allele work is done by exploding alleles and aggregating; per-sample arrays are
only built where a row per site must carry every sample (the genotype matrix,
the EM and QUAL folds), so their size is the cohort size, not the data size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varloom.operators.cover import site_runs
from varloom.sources.fasta import base_at
from varloom.sources.vcf import gt_alleles, is_nocall, is_variant

SITE_BIN = 10_000


def variant_sites(recs: DataFrame) -> DataFrame:
    """Distinct (contig, contig_idx, pos) of variant records of any sample."""
    return recs.filter(is_variant(F.col("gt"))).select("contig", "contig_idx", "pos").distinct()


def site_join(recs: DataFrame, samples: DataFrame, bin_size: int = SITE_BIN, sites: DataFrame | None = None) -> DataFrame:
    """One row per (variant site, sample) with the sample's covering record
    (record pos <= site pos < record end): contig, contig_idx, pos, sample,
    source ('variant', 'nocall', 'block' or 'none'), gt, gq, dp and the
    record's ref, alt, ad, pl. Where records overlap, a variant record wins,
    then the one starting last.

    `sites`, the stored `variant_sites` of `recs`, lets records far from any site
    be left out before they are shuffled; this pays off if bins are small."""
    near = sites
    sites = variant_sites(recs) if sites is None else sites
    grid = sites.crossJoin(F.broadcast(samples.select("sample")))
    grid = grid.withColumn("_bin", F.expr(f"pos div {bin_size}"))
    r = recs.filter(F.col("end") > F.col("pos")).select(
        F.col("sample").alias("_s"), F.col("contig").alias("_c"), F.col("pos").alias("_p"), F.col("end").alias("_e"),
        F.struct("gt", "gq", "dp", "ref", "alt", "ad", "pl").alias("_rec"),
        F.explode(F.sequence(F.expr(f"pos div {bin_size}"), F.expr(f"(end - 1) div {bin_size}"))).alias("_rbin"),
    )
    if near is not None:
        r = r.join(near.select(F.col("contig").alias("_c"), F.expr(f"pos div {bin_size}").alias("_rbin")), ["_c", "_rbin"], "left_semi")
    cond = ((grid["sample"] == r["_s"]) & (grid["contig"] == r["_c"]) & (grid["_bin"] == r["_rbin"])
            & (r["_p"] <= grid["pos"]) & (grid["pos"] < r["_e"]))
    joined = grid.join(r, cond, "left")
    pref = F.struct(F.coalesce(is_variant(F.col("_rec.gt")), F.lit(False)), F.col("_p"))
    best = joined.groupBy("contig", "contig_idx", "pos", "sample").agg(
        F.max_by("_rec", F.when(F.col("_rec").isNotNull(), pref)).alias("_rec")
    )
    gt = F.col("_rec.gt")
    source = (F.when(F.col("_rec").isNull(), "none").when(is_variant(gt), "variant")
              .when(is_nocall(gt), "nocall").otherwise("block"))
    return best.select(
        "contig", "contig_idx", "pos", "sample", source.alias("source"),
        F.coalesce(gt, F.lit("./.")).alias("gt"), F.col("_rec.gq").alias("gq"), F.col("_rec.dp").alias("dp"),
        F.col("_rec.ref").alias("rec_ref"), F.col("_rec.alt").alias("rec_alt"),
        F.col("_rec.ad").alias("rec_ad"), F.col("_rec.pl").alias("rec_pl"),
    )


def merged_alleles(sj: DataFrame) -> DataFrame:
    """Per site: ref and the merged alternate alleles (other than <NON_REF>),
    ordered by total AD over samples (descending), then alphabetically:
    contig, contig_idx, pos, ref, alts."""
    var = sj.filter(F.col("source") == "variant")
    per_allele = var.select(
        "contig", "contig_idx", "pos", "rec_ref", "rec_ad", F.posexplode("rec_alt").alias("_i", "allele")
    ).filter(F.col("allele") != "<NON_REF>").groupBy("contig", "contig_idx", "pos", "allele").agg(
        F.sum(F.coalesce(F.get(F.col("rec_ad"), F.col("_i") + 1), F.lit(0))).alias("_ad"),
        F.min("rec_ref").alias("ref"),
    )
    per_site = per_allele.groupBy("contig", "contig_idx", "pos").agg(
        F.min("ref").alias("ref"),
        F.array_sort(F.collect_list(F.struct((-F.col("_ad")).alias("k"), F.col("allele").alias("a")))).alias("_al"),
    )
    refs = var.groupBy("contig", "pos").agg(F.min("rec_ref").alias("_vref"))
    out = per_site.join(refs, ["contig", "pos"], "right")
    return out.select(
        "contig", "contig_idx", "pos", F.col("_vref").alias("ref"),
        F.coalesce(F.transform("_al", lambda x: x["a"]), F.array().cast("array<string>")).alias("alts"),
    ).filter(F.col("contig_idx").isNotNull())


def _mapped_gt_codes(gt, rec_alt, alts):
    """Genotype allele strings mapped through the record's alt list onto the
    merged alts: '0' stays 0, an alt index becomes its merged position (1-based,
    0 if it is not among the merged alts), '.' becomes null."""
    return F.transform(
        gt_alleles(gt),
        lambda a: F.when(a == ".", F.lit(None).cast("int")).when(a == "0", F.lit(0)).otherwise(
            F.array_position(alts, F.get(rec_alt, a.try_cast("int") - 1)).cast("int")
        ),
    )


def allele_counts(sj: DataFrame) -> DataFrame:
    """Per site: ref, alts, ac, an, af, dp, n_called (called = variant or block;
    a block is two reference copies)."""
    alts = merged_alleles(sj)
    j = sj.join(alts.select("contig", "pos", "ref", "alts"), ["contig", "pos"])
    codes = F.when(F.col("source") == "variant", _mapped_gt_codes(F.col("gt"), F.col("rec_alt"), F.col("alts")))
    counted = j.withColumn("_codes", codes)
    called = F.col("source").isin("variant", "block")
    per_site = counted.groupBy("contig", "contig_idx", "pos", "ref", "alts").agg(
        F.sum(called.cast("int")).alias("n_called"),
        F.sum(F.when(F.col("source") != "none", F.col("dp"))).alias("dp"),
        F.collect_list(F.when(F.col("source") == "variant", F.col("_codes"))).alias("_all"),
    )
    flat = F.flatten(F.col("_all"))
    ac = F.transform(F.col("alts"), lambda a, i: F.size(F.filter(flat, lambda c: c == i + 1)))
    an = (F.col("n_called") * 2).cast("int")
    return per_site.select(
        "contig", "contig_idx", "pos", "ref", "alts", ac.alias("ac"), an.alias("an"),
        F.transform(ac, lambda x: F.when(an > 0, x / an)).alias("af"),
        F.coalesce(F.col("dp"), F.lit(0)).cast("bigint").alias("dp"),
        F.col("n_called").cast("int").alias("n_called"),
    )


def genotype_matrix(sj: DataFrame) -> DataFrame:
    """Per site: every sample's genotype on the merged allele list (variant gt
    indices remapped, order kept; '0/0' for a block; './.' otherwise)."""
    alts = merged_alleles(sj)
    j = sj.join(alts.select("contig", "pos", "ref", "alts"), ["contig", "pos"])
    codes = _mapped_gt_codes(F.col("gt"), F.col("rec_alt"), F.col("alts"))
    mapped = F.array_join(F.transform(codes, lambda c: F.coalesce(c.cast("string"), F.lit("."))), "/")
    g = (F.when(F.col("source") == "variant", mapped).when(F.col("source") == "block", F.lit("0/0"))
         .otherwise(F.lit("./.")))
    return j.groupBy("contig", "contig_idx", "pos", "ref", "alts").agg(
        F.map_from_entries(F.collect_list(F.struct("sample", g))).alias("gts")
    )


def all_sites(recs: DataFrame) -> DataFrame:
    """Per covered reference position: samples calling it, AN, alternate copies,
    minimum GQ and whether any copy is alternate.

    Records become runs of equal figures first (`site_runs`), so that only the
    result is as long as the genome, not each sample's share of it."""
    alt_copies = F.size(F.filter(gt_alleles(F.col("gt")), lambda a: a != "0"))
    called = recs.filter(~is_nocall(F.col("gt"))).select(
        "contig", "sample", F.col("pos").alias("start"), "end", F.lit(1).cast("long").alias("n"), alt_copies.cast("long").alias("copies"),
        F.col("gq").cast("long").alias("gq"))
    runs = site_runs(called)
    return runs.select("*", F.explode(F.sequence("start", F.col("end") - 1)).alias("pos")).select(
        "contig", "pos", F.col("n").cast("int").alias("n_called"), (F.col("n") * 2).cast("int").alias("an"),
        F.col("copies").cast("int").alias("alt_copies"), F.col("gq").cast("int").alias("min_gq"), (F.col("copies") > 0).alias("is_variant"))


def _pair_counts(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sample-pair counts of one block of sites: both called, and equal genotypes."""
    samples = np.sort(pdf["sample"].unique())
    s_idx = {s: i for i, s in enumerate(samples)}
    sites = pdf["pos"].unique()
    p_idx = {p: i for i, p in enumerate(sites)}
    codes = np.full((len(samples), len(sites)), -1, dtype=np.int64)
    genotype_code = pdf.groupby("pos")["g"].transform(lambda s: pd.factorize(s)[0]).where(pdf["g"].notna(), -1)
    codes[pdf["sample"].map(s_idx).to_numpy(), pdf["pos"].map(p_idx).to_numpy()] = genotype_code.to_numpy()
    called = (codes >= 0).astype(np.int64)
    both = called @ called.T
    same = np.zeros_like(both)
    for c in range(int(codes.max()) + 1 if codes.size else 0):
        ind = (codes == c).astype(np.int64)
        same += ind @ ind.T
    i, j = np.triu_indices(len(samples), k=1)
    return pd.DataFrame({"sample1": samples[i], "sample2": samples[j], "n_both": both[i, j],
                         "n_concordant": same[i, j]})


def concordance(sj: DataFrame, block_bases: int = 100_000) -> DataFrame:
    """Genotype concordance of every pair of samples over sites where both are
    called (genotype = unordered pair of allele strings).

    Sites are cut into genome blocks; per block the pair counts are two small
    matrix products (called x called', and per genotype class), computed in
    pandas/numpy within one task per block, and the per-block counts are then
    summed by Spark. No per-site pairs are emitted. A reference block stands for
    two copies of the site's own reference allele, wherever the block starts."""
    site = sj.filter(F.col("source") == "variant").groupBy("contig", "pos").agg(F.min("rec_ref").alias("site_ref"))
    sj = sj.join(site, ["contig", "pos"])
    ref = F.col("rec_ref")
    alleles = F.transform(
        gt_alleles(F.col("gt")),
        lambda a: F.when(a == "0", ref).when(a == ".", F.lit(".")).otherwise(
            F.get(F.col("rec_alt"), a.try_cast("int") - 1)
        ),
    )
    g = (F.when(F.col("source") == "block", F.concat_ws("/", "site_ref", "site_ref"))
         .when(F.col("source") == "variant", F.array_join(F.array_sort(alleles), "/")))
    rows = sj.select(
        "sample", F.concat_ws(":", F.col("contig"), F.col("pos").cast("string")).alias("pos"), g.alias("g"),
        F.col("contig").alias("_c"), F.expr(f"pos div {int(block_bases)}").alias("_b"),
    )
    schema = "sample1 string, sample2 string, n_both long, n_concordant long"
    per_block = rows.groupBy("_c", "_b").applyInPandas(
        lambda pdf: _pair_counts(pdf[["sample", "pos", "g"]]), schema
    )
    total = per_block.groupBy("sample1", "sample2").agg(
        F.sum("n_both").alias("n_both"), F.sum("n_concordant").alias("n_concordant")
    )
    return total.select(
        "sample1", "sample2", "n_both", "n_concordant",
        F.when(F.col("n_both") > 0, F.col("n_concordant") / F.col("n_both")).alias("concordance"),
    )


def af_em(sj: DataFrame, max_iter: int = 100, tol: float = 1e-8) -> DataFrame:
    """Per site, the maximum-likelihood alternate allele frequency over the
    called samples' genotype likelihoods (first alt), by expectation-maximisation
    from f = 0.5 (built-in higher-order functions over the site's samples)."""
    use = sj.filter(F.col("source").isin("variant", "block") & (F.size("rec_pl") >= 3))
    lk = F.transform(F.slice("rec_pl", 1, 3), lambda p: F.pow(F.lit(10.0), -p / 10.0))
    per = use.groupBy("contig", "pos").agg(F.collect_list(lk).alias("_l"), F.count(F.lit(1)).alias("n"))

    def step(f):
        def expected(acc, l):
            p0, p1, p2 = (1 - f) * (1 - f), 2 * f * (1 - f), f * f
            den = l[0] * p0 + l[1] * p1 + l[2] * p2
            return acc + F.when(den > 0, (l[1] * p1 + 2 * l[2] * p2) / den).otherwise(0.0)
        return F.aggregate(F.col("_l"), F.lit(0.0), expected) / (2 * F.col("n"))

    state = F.aggregate(
        F.sequence(F.lit(1), F.lit(int(max_iter))),
        F.struct(F.lit(0.5).alias("f"), F.lit(False).alias("done")),
        lambda s, _: F.when(s["done"], s).otherwise(
            F.struct(step(s["f"]).alias("f"), (F.abs(step(s["f"]) - s["f"]) < tol).alias("done"))
        ),
    )
    return per.select("contig", "pos", F.col("n").cast("int"), state["f"].alias("af"))


def site_quality(likelihoods: list, theta: float) -> float:
    """-10 log10 P(AC = 0 | data) of one site.

    likelihoods: per sample, those of 0, 1 and 2 alternate copies. Samples are
    added one by one to y[k] = P(data | k of the alleles so far are alternate),
    O(n^2) for n samples. Each step is scaled, and y[0] is also kept as a
    logarithm, so that nothing over- or underflows in a large cohort.
    """
    y, scale, none = np.ones(1), 0.0, 0.0
    for j, (l0, l1, l2) in enumerate((np.maximum(l, 1e-300) for l in likelihoods), start=1):
        k = np.arange(2 * j + 1)
        old = np.concatenate((np.zeros(2), y, np.zeros(2)))
        y = ((2 * j - k) * (2 * j - k - 1) * old[2:] * l0 + 2 * k * (2 * j - k) * old[1:-1] * l1
             + k * (k - 1) * old[:-2] * l2) / (2 * j * (2 * j - 1))
        top = y.max()
        y, scale, none = y / top, scale + np.log(top), none + np.log(l0)
    copies = np.arange(1, len(y))
    ref_prior = 1 - (theta / copies).sum()
    variant = scale + np.log((y[1:] * theta / copies).sum())
    return float(10 / np.log(10) * np.logaddexp(0.0, variant - none - np.log(ref_prior)))


def recalled(sj: DataFrame) -> DataFrame:
    """Every sample's call at every site, made anew on the site's merged alleles:
    contig, contig_idx, pos, ref, alts, sample, gt, gq, dp, pl and copies.

    The record's likelihoods are read for each pair of merged alleles; an allele
    that the record lacks counts as <NON_REF>. The most likely pair is the
    genotype and its lead over the next one the quality (at most 99); without
    any lead of one pair over the others it is './.'. A record without
    likelihoods keeps its genotype. copies: least Phred likelihood with 0, 1
    and 2 alternate copies, null if there are no likelihoods."""
    alts = merged_alleles(sj).select("contig", "pos", "ref", "alts")
    j = sj.join(alts, ["contig", "pos"])
    place = lambda allele: F.nullif(F.array_position("rec_alt", allele), F.lit(0))
    j = j.withColumn("_own", F.concat(F.array(F.lit(0).cast("bigint")), F.transform(
        "alts", lambda a: F.coalesce(place(a), place(F.lit("<NON_REF>"))))))

    def likelihood(x: Column, y: Column) -> Column:
        high, low = F.when(x >= y, x).otherwise(y), F.when(x >= y, y).otherwise(x)
        return F.get("rec_pl", (high * (high + 1) / 2 + low).cast("int"))

    def pairs_up_to(x: Column, k: Column) -> Column:
        return F.transform(F.slice("_own", F.lit(1), k + 1), lambda y, i: F.struct(
            likelihood(x, y).alias("pl"), (k * (k + 1) / 2 + i).cast("int").alias("rank"),
            F.concat_ws("/", i.cast("string"), k.cast("string")).alias("gt"),
            ((i > 0).cast("int") + (k > 0).cast("int")).alias("copies")))

    j = j.withColumn("_pairs", F.flatten(F.transform("_own", pairs_up_to)))
    j = j.withColumn("_known", F.array_sort(F.filter("_pairs", lambda p: p["pl"].isNotNull())))
    best, least = F.get("_known", 0), F.get("_known", 0)["pl"]
    informed = F.element_at("_known", -1)["pl"] > least
    kept = F.when(F.col("source") == "variant", F.array_join(
        F.transform(_mapped_gt_codes(F.col("gt"), F.col("rec_alt"), F.col("alts")),
                    lambda c: F.coalesce(c.cast("string"), F.lit("."))), "/")).when(
        F.col("source") == "block", "0/0").otherwise("./.")
    some = F.size("_known") > 0
    return j.select(
        "contig", "contig_idx", "pos", "ref", "alts", "sample",
        F.when(~some, kept).when(informed, best["gt"]).otherwise("./.").alias("gt"),
        F.when(some, F.least(F.lit(99), F.get("_known", 1)["pl"] - least)).otherwise(F.col("gq")).alias("gq"), "dp",
        F.when(some, F.transform("_pairs", lambda p: p["pl"] - least)).alias("pl"),
        F.when(some, F.transform(F.array(*map(F.lit, range(3))), lambda n: F.array_min(
            F.transform(F.filter("_known", lambda p: p["copies"] == n), lambda p: p["pl"])))).alias("copies"),
    )


def _with_counts(sites: DataFrame) -> DataFrame:
    """Adds ac, an and af, counted in the genotypes of `gts`."""
    alleles = F.flatten(F.transform(F.map_values("gts"), lambda c: gt_alleles(c["gt"])))
    sites = sites.withColumn("_alleles", F.filter(alleles, lambda a: a != "."))
    sites = sites.withColumn("an", F.size("_alleles")).withColumn("ac", F.transform(
        "alts", lambda _, i: F.size(F.filter("_alleles", lambda a: a == (i + 1).cast("string")))))
    return sites.withColumn("af", F.transform("ac", lambda n: F.when(F.col("an") > 0, n / F.col("an")))).drop("_alleles")


JOINT_COLUMNS = ["contig", "contig_idx", "pos", "ref", "alts", "ac", "an", "af", "dp", "qual", "gts"]


def joint_calls(sj: DataFrame, heterozygosity: float = 0.01) -> DataFrame:
    """One record per site: merged alleles, counts, depth, QUAL and every
    sample's new call (`gts`: sample to gt, gq, dp, pl).

    QUAL comes from the allele-count posterior (Li 2011) over the samples'
    likelihoods of 0, 1 and 2 alternate copies, with prior theta / k for k >= 1
    copies in the cohort."""
    theta = float(heterozygosity)

    @F.pandas_udf("double")
    def quality(sites: pd.Series) -> pd.Series:
        return sites.map(lambda samples: site_quality([10.0 ** (-np.asarray(s, float) / 10) for s in samples], theta)
                         if len(samples) else None)

    calls = recalled(sj)
    full = F.size("copies") == F.size(F.filter("copies", lambda c: c.isNotNull()))
    sites = calls.groupBy("contig", "contig_idx", "pos", "ref", "alts").agg(
        F.coalesce(F.sum("dp"), F.lit(0)).cast("bigint").alias("dp"), F.collect_list(F.when(full, F.col("copies"))).alias("_copies"),
        F.map_from_entries(F.collect_list(F.struct("sample", F.struct("gt", "gq", "dp", "pl")))).alias("gts"))
    return _with_counts(sites).withColumn("qual", quality("_copies")).select(JOINT_COLUMNS)


def reference_sites(recs: DataFrame, chunks: DataFrame) -> DataFrame:
    """Joint records of the covered positions where no sample has a variant:
    no alternate allele, no QUAL, and the calls of the samples that cover them.
    Of records that overlap, the one that starts last counts."""
    cover = recs.filter(~is_variant(F.col("gt")) & (F.col("end") > F.col("pos"))).select(
        "contig", "contig_idx", "sample", (-F.col("pos")).alias("_from"), F.struct("gt", "gq", "dp", "pl").alias("_call"),
        F.explode(F.sequence(F.col("pos"), F.col("end") - 1)).alias("pos"))
    cover = cover.join(variant_sites(recs), ["contig", "contig_idx", "pos"], "left_anti")
    sites = cover.groupBy("contig", "contig_idx", "pos").agg(
        F.array_sort(F.collect_list(F.struct("sample", "_from", "_call"))).alias("_all"))
    first = F.filter("_all", lambda c, i: (i == 0) | (c["sample"] != F.get("_all", i - 1)["sample"]))
    sites = sites.withColumn("gts", F.map_from_entries(F.transform(first, lambda c: F.struct(c["sample"], c["_call"]))))
    sites = sites.withColumn("alts", F.array().cast("array<string>")).withColumn("qual", F.lit(None).cast("double"))
    depth = F.aggregate(F.map_values("gts"), F.lit(0).cast("bigint"), lambda n, c: n + F.coalesce(c["dp"], F.lit(0)))
    return _with_counts(base_at(sites.withColumn("dp", depth), chunks, out_col="ref")).select(JOINT_COLUMNS)


def matrix_rows(matrix: DataFrame) -> DataFrame:
    """Rows of `genotype_matrix` as joint records: genotypes without quality, depth and likelihoods."""
    call = lambda _, gt: F.struct(gt.alias("gt"), F.lit(None).cast("int").alias("gq"), F.lit(None).cast("int").alias("dp"),
                                  F.lit(None).cast("array<int>").alias("pl"))
    rows = matrix.withColumn("gts", F.transform_values("gts", call)).withColumn("qual", F.lit(None).cast("double"))
    return _with_counts(rows.withColumn("dp", F.lit(None).cast("bigint"))).select(JOINT_COLUMNS)


def count_rows(counts: DataFrame) -> DataFrame:
    """Rows of `allele_counts` as joint records without calls."""
    calls = F.lit(None).cast("map<string,struct<gt:string,gq:int,dp:int,pl:array<int>>>")
    return counts.withColumn("qual", F.lit(None).cast("double")).withColumn("gts", calls).select(JOINT_COLUMNS)


# Meta lines that open a multi-sample VCF, in file order.
VCF_HEADER = (
    "##fileformat=VCFv4.2",
    '##INFO=<ID=AC,Number=A,Type=Integer,Description="Allele count in genotypes, for each ALT allele">',
    '##INFO=<ID=AN,Number=1,Type=Integer,Description="Total number of alleles in called genotypes">',
    '##INFO=<ID=AF,Number=A,Type=Float,Description="Allele frequency, for each ALT allele">',
    '##INFO=<ID=DP,Number=1,Type=Integer,Description="Combined depth across samples">',
    '##FORMAT=<ID=GT,Number=1,Type=String,Description="Genotype">',
    '##FORMAT=<ID=GQ,Number=1,Type=Integer,Description="Genotype quality">',
    '##FORMAT=<ID=DP,Number=1,Type=Integer,Description="Depth of the sample">',
    '##FORMAT=<ID=PL,Number=G,Type=Integer,Description="Phred-scaled genotype likelihoods">',
)
VCF_FIXED = ("#CHROM", "POS", "ID", "REF", "ALT", "QUAL", "FILTER", "INFO", "FORMAT")


def vcf_lines(rows: DataFrame, samples: DataFrame, contigs: DataFrame) -> DataFrame:
    """Multi-sample VCF text of joint rows (contig, contig_idx, pos, ref, alts,
    ac, an, af, dp, qual, gts): meta lines, one '##contig' line per dictionary
    contig, the '#CHROM' line with the samples in name order, then one record
    per site. Returns sec, k1, k2 (the order key) and line.

    The sample names form one small row (bounded by the cohort size) that is
    broadcast to every site. Without samples the text ends with the INFO column.
    """
    names = samples.agg(F.array_sort(F.collect_set("sample")).alias("_names"))
    meta = names.select(F.posexplode(F.array(*[F.lit(x) for x in VCF_HEADER])).alias("_i", "line")).select(
        F.lit(0).alias("sec"), F.col("_i").cast("bigint").alias("k1"), F.lit(0).cast("bigint").alias("k2"), "line")
    contig_lines = contigs.select(
        F.lit(1).alias("sec"), F.col("contig_idx").cast("bigint").alias("k1"), F.lit(0).cast("bigint").alias("k2"),
        F.concat(F.lit("##contig=<ID="), F.col("contig"), F.lit(",length="), F.col("length").cast("string"),
                 F.lit(">")).alias("line"))
    called = F.size("_names") > 0
    chrom = names.select(
        F.lit(2).alias("sec"), F.lit(0).cast("bigint").alias("k1"), F.lit(0).cast("bigint").alias("k2"),
        F.concat_ws("\t", *[F.lit(x) for x in VCF_FIXED[:-1]], F.when(called, F.lit(VCF_FIXED[-1])),
                    F.when(called, F.array_join("_names", "\t"))).alias("line"))
    per_alt = lambda key, values: F.when(F.size("alts") > 0, F.concat(F.lit(f"{key}="), F.array_join(values, ",")))
    info = F.concat_ws(
        ";", per_alt("AC", F.transform("ac", lambda x: x.cast("string"))), F.concat(F.lit("AN="), F.col("an").cast("string")),
        per_alt("AF", F.transform("af", lambda x: F.format_string("%.4f", x))), F.concat(F.lit("DP="), F.col("dp").cast("string")),
    )
    text = lambda c: F.coalesce(c.cast("string"), F.lit("."))

    def call(sample: Column) -> Column:
        c = F.try_element_at("gts", sample)
        return F.concat_ws(":", F.coalesce(c["gt"], F.lit("./.")), text(c["gq"]), text(c["dp"]),
                           F.coalesce(F.array_join(F.transform(c["pl"], text), ","), F.lit(".")))

    gts = F.array_join(F.transform("_names", call), "\t")
    body = rows.crossJoin(F.broadcast(names)).select(
        F.lit(3).alias("sec"), F.col("contig_idx").cast("bigint").alias("k1"), (F.col("pos") + 1).alias("k2"),
        F.concat_ws(
            "\t", "contig", (F.col("pos") + 1).cast("string"), F.lit("."), "ref",
            F.when(F.size("alts") > 0, F.array_join("alts", ",")).otherwise("."),
            F.coalesce(F.format_string("%.2f", "qual"), F.lit(".")), F.lit("."), info,
            F.when(called, F.lit("GT:GQ:DP:PL")), F.when(called, gts),
        ).alias("line"))
    return meta.unionByName(contig_lines).unionByName(chrom).unionByName(body)


def sample_calls(sj: DataFrame) -> DataFrame:
    """contig, pos, sample, ref, alts, gt, gq, dp and pl: `recalled` calls that rest on likelihoods alone.

    Without a complete set of likelihoods, or if none stands out, gt is './.' and gq and pl are null."""
    told = F.coalesce(F.forall("pl", lambda p: p.isNotNull()) & F.exists("pl", lambda p: p > 0), F.lit(False))
    return recalled(sj).select(
        "contig", "pos", "sample", "ref", "alts", F.when(told, F.col("gt")).otherwise("./.").alias("gt"),
        F.when(told, F.col("gq")).cast("int").alias("gq"), "dp", F.when(told, F.col("pl")).alias("pl"))
