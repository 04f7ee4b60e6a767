"""gVCF and cohort operators against direct Python versions."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_same, duck
from varloom.jobs import gvcf as G
from varloom.jobs.sql import sql_for
from varloom.operators import gvcf as gv
from varloom.operators import joint
from varloom.sources import vcf


def test_variant_stats_match_sql(spark, sf001):
    assert_same(G.variant_stats(spark, sf001), duck(sf001), sql_for("variant_stats"))


def _gvcf(spark, sample, records):
    # made-up gVCF text for the test
    lines = ["##fileformat=VCFv4.2", "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\t" + sample]
    lines += records
    return spark.createDataFrame([(i, f"{sample}.g.vcf", ln) for i, ln in enumerate(lines)],
                                 "line_id long, file string, line string")


def test_parse_gvcf_fields(spark):
    lines = _gvcf(spark, "S", [
        "c\t10\t.\tA\t<NON_REF>\t.\t.\tEND=20\tGT:DP:GQ:MIN_DP:PL\t0/0:7:21:5:0,21,210",
        "c\t21\t.\tC\tT,G,<NON_REF>\t50.5\t.\tDP=9\tGT:AD:DP:GQ:PL\t1/2:1,4,4,0:9:30:90,60,50,40,0,30,1,2,3,4",
        "c\t21\t.\tC\tT,G,<NON_REF>\t50.5\t.\tDP=9\tGT:AD:DP:GQ:PL\t1/2:1,4,4,0:9:30:90,60,50,40,0,30,1,2,3,4",
        "c\t30\t.\tG\t<NON_REF>\t.\t.\t.\tGT:DP\t./.:0",
    ])
    got = {r.pos: r for r in vcf.read_gvcf(lines).collect()}
    assert len(got) == 3
    assert (got[9].end, got[9].is_block, got[9].gq, got[9].min_dp, got[9].pl) == (20, True, 21, 5, [0, 21, 210])
    assert (got[20].end, got[20].alt, got[20].qual, got[20].ad, got[20].min_dp) == (21, ["T", "G", "<NON_REF>"], 50.5,
                                                                                  [1, 4, 4, 0], None)
    assert (got[29].gt, got[29].gq, got[29].pl) == ("./.", None, None)


def _records(spark, rows):
    return spark.createDataFrame(
        rows, "sample string, contig string, contig_idx int, pos long, end long, ref string, alt array<string>, "
              "gt string, gq int, dp int, min_dp int, ad array<int>, pl array<int>")


def test_reband_merges_adjacent_blocks_of_one_band(spark):
    nr = ["<NON_REF>"]
    rows = [
        ("s", "c", 0, 0, 5, "A", nr, "0/0", 30, 10, 8, None, None),
        ("s", "c", 0, 5, 9, "A", nr, "0/0", 50, 10, None, None, None),
        ("s", "c", 0, 9, 10, "A", nr, "0/0", 70, 10, 9, None, None),
        ("s", "c", 0, 10, 11, "A", ["T", "<NON_REF>"], "0/1", 40, 12, None, [6, 6, 0], None),
        ("s", "c", 0, 11, 20, "A", nr, "0/0", 70, 10, 9, None, None),
        ("s", "c", 0, 21, 25, "A", nr, "0/0", 70, 10, 3, None, None),
        ("s", "c", 0, 25, 26, "A", nr, "./.", None, 0, None, None, None),
    ]
    for block in (2, 1 << 20):
        got = sorted((r.pos, r.end, r.kind, r.gq, r.min_dp, r.n_records)
                     for r in gv.reband(_records(spark, rows), block).collect())
        assert got == [(0, 9, "block", 30, 8, 2), (9, 10, "block", 70, 9, 1), (10, 11, "variant", 40, 12, 1),
                       (11, 20, "block", 70, 9, 1), (21, 25, "block", 70, 3, 1), (25, 26, "nocall", None, 0, 1)]


def test_callable_regions_merge(spark):
    nr = ["<NON_REF>"]
    rows = [("s", "c", 0, a, b, "A", nr, gt, gq, 5, 5, None, None) for a, b, gt, gq in
            [(0, 5, "0/0", 30), (5, 8, "0/1", 25), (8, 9, "0/0", 10), (9, 12, "0/0", 99), (11, 15, "1/1", 99),
             (20, 22, "./.", 99)]]
    got = sorted((r.start, r.end) for r in gv.callable_regions(_records(spark, rows)).collect())
    assert got == [(0, 8), (9, 15)]


@pytest.mark.parametrize("k", [1, 3, 7, 200])
def test_shards(spark, sf001, k):
    recs = G.genome_records(spark, sf001)
    fixed = gv.shard_fixed(recs, 7).collect()
    bal = gv.shard_balanced(recs, k).collect()
    for sample in {r.sample for r in bal}:
        sizes = {}
        for r in bal:
            if r.sample == sample:
                sizes[r.shard] = sizes.get(r.shard, 0) + 1
        m = sum(sizes.values())
        assert sorted(sizes) == list(range(min(k, m)))
        expect = [m // k + (1 if i < m % k else 0) for i in range(min(k, m))]
        assert [sizes[i] for i in sorted(sizes)] == expect
        fs = {}
        for r in fixed:
            if r.sample == sample:
                fs[r.shard] = fs.get(r.shard, 0) + 1
        assert all(fs[i] == 7 for i in range(max(fs)))


def _brute_site_join(recs, samples):
    sites = sorted({(r.contig, r.pos) for r in recs if any(a not in ("0", ".") for a in r.gt.replace("|", "/").split("/"))})
    out = {}
    for (c, p), s in itertools.product(sites, samples):
        cover = [r for r in recs if r.sample == s and r.contig == c and r.pos <= p < r.end]
        out[(c, p, s)] = len(cover) > 0
    return out


def test_site_join_matches_brute_force(spark, sf001):
    recs = G.genome_records(spark, sf001)
    samples = G.gvcf_samples(spark, sf001)
    sj = joint.site_join(recs, samples, bin_size=97).collect()
    want = _brute_site_join(recs.collect(), [r.sample for r in samples.collect()])
    assert {(r.contig, r.pos, r.sample): r.source != "none" for r in sj} == want


def test_allele_counts_laws(spark, sf001):
    ac = G.joint_allele_counts(spark, sf001).collect()
    assert ac and all(any(x > 0 for x in r.ac) for r in ac)
    assert all(r.an == 2 * r.n_called for r in ac)
    allsites = {(r.contig, r.pos): r for r in G.joint_all_sites(spark, sf001).collect()}
    for r in ac:
        assert allsites[(r.contig, r.pos)].is_variant


def test_af_em_matches_numpy(spark, sf001):
    sj = G.site_join(spark, sf001)
    got = {(r.contig, r.pos): r.af for r in joint.af_em(sj).collect()}
    use = [r for r in sj.collect() if r.source in ("variant", "block") and r.rec_pl and len(r.rec_pl) >= 3]
    by = {}
    for r in use:
        by.setdefault((r.contig, r.pos), []).append([10 ** (-x / 10) for x in r.rec_pl[:3]])
    for site, ls in by.items():
        L = np.array(ls)
        f = 0.5
        for _ in range(100):
            p = np.array([(1 - f) ** 2, 2 * f * (1 - f), f * f])
            den = L @ p
            nf = float(np.sum((L[:, 1] * p[1] + 2 * L[:, 2] * p[2]) / den) / (2 * len(ls)))
            done = abs(nf - f) < 1e-8
            f = nf
            if done:
                break
        assert abs(got[site] - f) < 1e-9


def test_concordance_by_hand(spark):
    # Blocks start at different bases; at site 10 the reference is A.
    rows = [
        ("c", 10, "s1", "variant", "0/1", "A", ["T", "<NON_REF>"]), ("c", 10, "s2", "block", "0/0", "G", ["<NON_REF>"]),
        ("c", 10, "s3", "block", "0/0", "C", ["<NON_REF>"]), ("c", 10, "s4", "variant", "1/0", "A", ["T", "<NON_REF>"]),
        ("c", 20, "s1", "variant", "1/1", "C", ["G", "<NON_REF>"]), ("c", 20, "s2", "variant", "0/0", "C", ["T", "<NON_REF>"]),
        ("c", 20, "s3", "block", "0/0", "A", ["<NON_REF>"]), ("c", 20, "s4", "none", None, None, None),
    ]
    sj = spark.createDataFrame(rows, "contig string, pos long, sample string, source string, gt string, rec_ref string, rec_alt array<string>")
    got = {(r.sample1, r.sample2): (r.n_both, r.n_concordant) for r in joint.concordance(sj).collect()}
    assert got == {("s1", "s2"): (2, 0), ("s1", "s3"): (2, 0), ("s1", "s4"): (1, 1), ("s2", "s3"): (2, 2),
                   ("s2", "s4"): (1, 0), ("s3", "s4"): (1, 0)}


def test_site_quality_matches_sum_over_genotypes():
    theta = 0.01
    likelihoods = [(0.9, 0.4, 1e-3), (0.2, 1.0, 0.1), (1.0, 0.3, 1e-6), (1e-4, 0.2, 1.0)]
    weight = [0.0] * 9
    for g in itertools.product(range(3), repeat=4):
        p = math.prod(l[k] * (2 if k == 1 else 1) for l, k in zip(likelihoods, g))
        weight[sum(g)] += p / math.comb(8, sum(g))
    prior = [1 - sum(theta / k for k in range(1, 9))] + [theta / k for k in range(1, 9)]
    chance = weight[0] * prior[0] / sum(w * p for w, p in zip(weight, prior))
    assert joint.site_quality(likelihoods, theta) == pytest.approx(-10 * math.log10(chance))


def test_site_quality_of_a_large_cohort():
    absent = joint.site_quality([(1.0, 1e-3, 1e-9)] * 2000, 0.01)
    one = joint.site_quality([(1.0, 1e-3, 1e-9)] * 1999 + [(1e-12, 1.0, 1e-12)], 0.01)
    many = joint.site_quality([(1e-9, 1e-3, 1.0)] * 2000, 0.01)
    assert 0 <= absent < 1 and 50 < one < 120 and 170_000 < many < 181_000


def test_joint_calls_by_hand(spark):
    nr, likely = "<NON_REF>", [90, 60, 50, 40, 0, 30, 95, 96, 97, 98]
    rows = [
        ("a", "c", 0, 5, 6, "A", ["T", "G", nr], "1/2", 30, 9, None, [1, 5, 3, 0], likely),
        ("b", "c", 0, 0, 9, "C", [nr], "0/0", 20, 7, None, None, [0, 20, 200]),
        ("d", "c", 0, 5, 6, "A", ["G", nr], "0/1", 50, 8, None, [4, 4, 0], [0, 12, 80, 70, 75, 90]),  # called 0/1, but 0/0 is likelier
        ("e", "c", 0, 4, 7, "C", [nr], "0/0", 0, 0, None, None, [0, 0, 0]),
        ("f", "c", 0, 5, 6, "A", ["T", nr], "1/1", 11, 3, None, None, None),
    ]
    recs = _records(spark, rows)
    (got,) = joint.joint_calls(joint.site_join(recs, recs.select("sample").distinct())).collect()
    # G has 3 + 4 reads, T has 5
    assert (got.ref, got.alts, got.ac, got.an, got.dp) == ("A", ["G", "T"], [1, 3], 8, 27)
    calls = {s: (c.gt, c.gq, c.pl) for s, c in got.gts.items()}
    assert calls == {
        "a": ("1/2", 30, [90, 40, 30, 60, 0, 50]), "b": ("0/0", 20, [0, 20, 200, 20, 200, 200]),
        "d": ("0/0", 12, [0, 12, 80, 70, 75, 90]), "e": ("./.", 0, [0] * 6), "f": ("2/2", 11, None)}
    assert got.qual > 20
    chunks = spark.createDataFrame([("c", 0, 0, "CCCCCACCCG")], "contig string, contig_idx int, chunk long, seq string")
    rest = {r.pos: r for r in joint.reference_sites(recs, chunks).collect()}
    assert sorted(rest) == [0, 1, 2, 3, 4, 6, 7, 8] and all(r.ref == "C" and r.alts == [] for r in rest.values())
    assert rest[4].an == 4 and set(rest[4].gts) == {"b", "e"} and rest[8].dp == 7


def test_all_sites_hold_every_covered_position(spark, sf0001):
    got = G.genotype_cohort_all_sites(spark, sf0001).select("contig", "pos").collect()
    covered = {(r.contig, p) for r in G.genome_records(spark, sf0001).collect() for p in range(r.pos, r.end)}
    assert len(got) == len(set(got)) and set(map(tuple, got)) == covered


def test_records_away_from_sites_can_be_left_out_before_the_join(spark):
    schema = "sample string, contig string, contig_idx int, pos long, end long, gt string, gq int, dp int, ref string, alt array<string>, ad array<int>, pl array<int>"
    rec = lambda sample, pos, end, gt: (sample, "c", 0, pos, end, gt, 50, 9, "A", ["C", "<NON_REF>"], [4, 5, 0], [50, 0, 50])
    recs = spark.createDataFrame([rec("a", 7, 8, "0/1"), rec("a", 30, 31, "0/0"), rec("b", 2, 12, "0/0"), rec("b", 12, 13, "1/1"),
                                  rec("b", 40, 90, "0/0")], schema)
    samples = recs.select("sample").distinct()
    rows = lambda joined: sorted(map(repr, joined.collect()))
    near = joint.site_join(recs, samples, bin_size=1, sites=joint.variant_sites(recs))
    assert rows(near) == rows(joint.site_join(recs, samples)) and near.count() == 4
    assert {r.source for r in near.where("pos = 7").collect()} == {"variant", "block"}
