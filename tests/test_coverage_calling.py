"""Depth runs, pileup and genotype likelihoods against direct computations."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from varloom.jobs import calling as CALL
from varloom.jobs import coverage as C
from varloom.operators import calling
from varloom.operators import coverage as cov
from varloom.sources import fasta


def _per_position(blocks):
    depth = {}
    for b in blocks:
        for p in range(b.ref_start, b.ref_start + b.len):
            k = (b.sample, b.contig, p)
            depth[k] = depth.get(k, 0) + 1
    return depth


@pytest.mark.parametrize("block", [64, 1000, 1 << 20])
def test_depth_runs_equal_per_position_depth(spark, sf001, block):
    reads = C.counted_reads(spark, sf001)
    blocks = cov.aligned_blocks(reads).select("sample", "contig", "ref_start", "len").collect()
    want = _per_position(blocks)
    runs = cov.depth_runs(reads, block_size=block).collect()
    got = {}
    for r in runs:
        for p in range(r.start, r.end):
            assert (r.sample, r.contig, p) not in got  # runs never overlap
            got[(r.sample, r.contig, p)] = r.depth
    assert got == want
    # maximal: adjacent runs of one sample and contig differ in depth
    by = {}
    for r in runs:
        by.setdefault((r.sample, r.contig), []).append(r)
    for rs in by.values():
        rs.sort(key=lambda r: r.start)
        for a, b in zip(rs, rs[1:]):
            assert a.end < b.start or a.depth != b.depth


def test_pileup_total_equals_depth_sum(spark, sf001):
    reads = C.counted_reads(spark, sf001)
    n = cov.pileup(reads).agg(F.sum("n")).first()[0]
    runs = cov.depth_runs(reads).agg(F.sum(F.col("depth") * (F.col("end") - F.col("start")))).first()[0]
    assert n == runs


def test_depth_quantiles_are_exact(spark, sf001):
    runs = cov.depth_runs(C.counted_reads(spark, sf001))
    per = {}
    for r in runs.collect():
        per.setdefault(r.sample, []).extend([r.depth] * (r.end - r.start))
    got = {r.sample: r for r in cov.depth_quantiles(runs).collect()}
    for s, values in per.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[s], col)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks)


def _lik(obs, ref, alt, h=0.01):
    ll = []
    for a in range(3):
        s = 0.0
        for base, q, n in obs:
            e = 10 ** (-q / 10)
            if base == ref:
                s += n * math.log10(((2 - a) * (1 - e) + a * e) / 2)
            elif base == alt:
                s += n * math.log10(((2 - a) * e + a * (1 - e)) / 2)
        ll.append(s)
    mx = max(ll)
    pl = [round(-10 * (x - mx)) for x in ll]
    prior = [1 - 1.5 * h, h, h / 2]
    post = [x + math.log10(p) for x, p in zip(ll, prior)]
    gt = ["0/0", "0/1", "1/1"][post.index(max(post))]
    return pl, min(99, sorted(pl)[1]), gt


def test_genotype_likelihoods_match_formula(spark):
    genome = spark.createDataFrame([(0, ">c"), (1, "ACGTNacgt")], "line_id long, line string")
    chunks = fasta.reference_chunks(genome, chunk=4)
    pile = [
        ("s", "c", 0, "A", "+", 30, 5), ("s", "c", 0, "G", "-", 20, 4), ("s", "c", 0, "G", "+", 35, 1),
        ("s", "c", 1, "C", "+", 30, 12), ("s", "c", 1, "T", "+", 5, 3),
        ("s", "c", 2, "A", "+", 30, 6), ("s", "c", 2, "A", "-", 30, 1),
        ("s", "c", 3, "T", "+", 30, 2), ("s", "c", 3, "C", "+", 30, 1), ("s", "c", 3, "G", "+", 30, 1),
        ("s", "c", 4, "A", "+", 30, 3),
        ("s", "c", 5, "N", "+", 30, 3),
        ("s", "c", 6, "C", "+", 30, 3),
    ]
    df = spark.createDataFrame(pile, "sample string, contig string, pos long, base string, strand string, qual int, n long")
    got = {r.pos: r for r in calling.genotype_likelihoods(df, chunks, chunk=4).collect()}
    seq = "ACGTNacgt"
    assert 4 not in got and 5 not in got  # ref N; N bases only
    for pos, r in got.items():
        obs = {}
        for _, _, p, b, _, q, n in pile:
            if p == pos and q >= 10 and b in "ACGT":
                obs[(b, q)] = obs.get((b, q), 0) + n
        ref = seq[pos].upper()
        counts = {}
        for (b, q), n in obs.items():
            if b != ref:
                counts[b] = counts.get(b, 0) + n
        alt = min(counts, key=lambda b: (-counts[b], b)) if counts else None
        pl, gq, gt = _lik([(b, q, n) for (b, q), n in obs.items()], ref, alt)
        assert (r.ref, r.alt, r.dp) == (ref, alt, sum(obs.values()))
        assert max(abs(x - y) for x, y in zip(r.pl, pl)) <= 1 and r.gq == gq and r.gt == gt


def test_likelihoods_same_from_bases_and_pileup(spark, sf0001):
    from varloom.jobs import common
    from varloom.jobs.coverage import counted_reads

    reads = counted_reads(spark, sf0001)
    chunks = common.chunks(spark, sf0001)
    cols = ["sample", "contig", "pos", "ref", "alt", "dp", "pl", "ad", "gq", "gt"]
    a = calling.genotype_likelihoods(cov.aligned_bases(reads), chunks).select(cols)
    b = calling.genotype_likelihoods(cov.pileup(reads), chunks).select(cols)
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_reads_give_the_same_rows_as_their_bases(spark, sf0001):
    from varloom.jobs import common
    from varloom.jobs.coverage import counted_reads

    # Made-up reads: short of bases, without qualities, with a deletion, in lower case, over the edge of a bin.
    odd = spark.createDataFrame(
        [("s", "chr1", "+", "AC", "II", "4M", 14), ("s", "chr1", "-", "ACGT", None, "4M", 14), (None, "chr1", "+", "acgtn", "IIII#", "2M3D3M", 15),
         ("s", "chr1", "+", "ACGTA", "IIIII", "1S4M", 13), ("s", "chr1", "+", "ACGT", "IIII", "0M", 3)],
        "sample string, contig string, strand string, seq string, qual string, cigar string, pos long")
    genome = fasta.reference_chunks(spark.createDataFrame([(0, ">chr1"), (1, "ACGTNacgtRACGTACGTACGTAC")], "line_id long, line string"))
    for reads, size, chunks in ((odd, 16, genome), (counted_reads(spark, sf0001), 1000, common.chunks(spark, sf0001))):
        got = cov.pileup(reads, size)
        expected = cov.aligned_bases(reads).groupBy(got.columns[:-1]).agg(F.count(F.lit(1)).alias("n"))
        assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
        cols = ["sample", "contig", "pos", "ref", "alt", "dp", "ad", "gt"]
        calls = [calling.genotype_likelihoods(obs, chunks).select(cols) for obs in (reads, cov.aligned_bases(reads))]
        assert not calls[0].isEmpty() and calls[0].exceptAll(calls[1]).isEmpty() and calls[1].exceptAll(calls[0]).isEmpty()


def test_reads_are_shuffled_whole(spark, sf0001):
    from varloom.jobs import common
    from varloom.jobs.coverage import counted_reads

    reads = counted_reads(spark, sf0001)
    for df in (cov.pileup(reads), calling.genotype_likelihoods(reads, common.chunks(spark, sf0001))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1 and "HashAggregate" not in plan


def test_calls_of_chosen_windows_come_window_by_window(spark, sf0001):
    from varloom.jobs import common
    from varloom.jobs.coverage import counted_reads

    reads, window = counted_reads(spark, sf0001), F.expr("pos div 2000 * 2000").alias("start")
    key, cols = ["sample", "contig", "start"], ["sample", "contig", "pos", "ref", "alt", "dp", "ad", "gt"]
    every = calling.genotype_likelihoods(reads, common.chunks(spark, sf0001)).select(*cols, window)
    units = every.where("start > 0 or contig = 'chr1'").select(key).distinct()
    calls = calling.genotype_likelihoods(reads, common.chunks(spark, sf0001, 100), chunk=100, units=units, unit_size=2000)
    got, expected = calls.select(cols), every.join(units, key, "left_semi").select(cols)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    places = calls.select("sample", "contig", window, F.spark_partition_id()).distinct()
    assert places.count() == units.count() > 20, "a window's calls are in one partition, so that it is written as one file"


def test_records_have_a_value_per_allele_and_genotype(spark, sf0001):
    for records in (CALL.call_sample(spark, sf0001), CALL.ref_confidence(spark, sf0001, resolution="banded")):
        alleles = F.size("alt") + 1
        wrong = (F.size("ad") != alleles) | (F.size("pl") != alleles * (alleles + 1) / 2) | F.exists("pl", lambda p: p < 0)
        assert records.where(wrong).count() == 0 and records.where("size(alt) = 2").count() > 0


def test_depth_is_summed_per_stretch_and_joined_over_edges(spark):
    rows = [("s", 0, 25, 1), ("s", 5, 10, 2), ("s", 10, 12, 2), ("t", 8, 10, 1), ("t", 10, 14, 1), (None, 3, 4, 1), ("s", 7, 7, 9)]
    runs = cov.interval_depth(spark.createDataFrame(rows, "sample string, start long, end long, w int"), ["sample"], block_size=10, weight="w")
    assert {tuple(r) for r in runs.collect()} == {
        ("s", 0, 5, 1), ("s", 5, 12, 3), ("s", 12, 25, 1), ("t", 8, 14, 1), (None, 3, 4, 1)}
    assert "Join" not in runs._jdf.queryExecution().executedPlan().toString(), "changes of depth are not joined with sums of earlier ones"


def test_likelihoods_round_without_decimal_numbers(spark):
    reads = spark.createDataFrame([("s", "c", "+", 0, "4M", "ACGT", "IIII"), ("s", "c", "-", 0, "4M", "AGGA", "I5II")],
                                  "sample string, contig string, strand string, pos long, cigar string, seq string, qual string")
    chunks = spark.createDataFrame([("c", 0, "ARGN")], "contig string, chunk long, seq string")
    calls = calling.genotype_likelihoods(reads, chunks)
    assert "round(" not in calls._jdf.queryExecution().optimizedPlan().toString()
    got = sorted(map(tuple, calls.collect()))
    assert got == sorted(map(tuple, calling.genotype_likelihoods(cov.aligned_bases(reads), chunks).collect()))
    assert [(r[2], r[3], r[4], r[5]) for r in got] == [(0, "A", None, 2), (1, "R", "C", 2), (2, "G", None, 2)]


def test_codes_of_texts():
    import pyarrow as pa

    for kind in (pa.string(), pa.large_string()):
        texts = pa.array(["xx", "AC", "", "G\0", "é\ue000", "z"], kind)
        assert cov.codes(texts.slice(1, 3)).tolist() == [65, 67, 71, 0]
        assert cov.codes(texts.slice(3, 2)).tolist() == [71, 0, 233, 0xe000]
        assert cov.codes(texts.slice(0, 0)).tolist() == cov.codes(pa.array([""], kind)).tolist() == []
