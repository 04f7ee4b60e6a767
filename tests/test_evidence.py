"""Phasing, contamination and quality recalibration against hand-made cases and plain versions."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from varloom.operators import contamination, phasing, recalibration

READS = "sample string, contig string, name string, mate int, strand string, pos long, cigar string, seq string, qual string, rg_id string"


def read(name, pos, seq, qual="I", cigar=None, mate=1, strand="+", sample="s", rg="g"):
    return (sample, "c", name, mate, strand, pos, cigar or f"{len(seq)}M", seq, qual * len(seq) if len(qual) == 1 else qual, rg)


def test_phase_sets_follow_the_links(spark):
    # Sites at 10, 14, 18, 30, 34 and 38; made-up fragments link some of them.
    site = lambda pos, gt, ref, alt: ("s", "c", pos, gt, ref, alt)
    recs = spark.createDataFrame([
        site(10, "0/1", "A", ["C", "<NON_REF>"]), site(14, "0/1", "a", ["g"]), site(18, "1|2", "T", ["C", "G"]),
        site(30, "0/1", "A", ["C"]), site(34, "1/0", "A", ["C"]), site(38, "0/1", "A", ["C"]),
        site(12, "1/1", "A", ["C"]), site(16, "0/1", "AT", ["A"]), site(17, "./1", "A", ["C"]), ("t", "c", 14, "0/1", "A", ["G"])],
        "sample string, contig string, pos long, gt string, ref string, alt array<string>")
    reads = spark.createDataFrame([
        read("x1", 10, "Attt" + "g"),                       # 10 first, 14 second: crosswise
        read("x2", 10, "C"), read("x2", 14, "A", mate=2),   # the mates of one fragment: crosswise
        read("low", 10, "AtttA", qual="I+++*"),             # the base at 14 is of quality 9
        read("odd", 10, "TtttA"),                           # neither allele at 10
        read("both", 10, "AtttA"), read("both", 14, "G", mate=2),  # mates disagree at 14
        read("y1", 14, "GtttG"), read("y2", 14, "Attt" + "C"), read("y3", 14, "GttttG", cigar="4M1I1M"),  # 14-18: as written
        read("z1", 30, "AtttC"), read("z2", 30, "AtttA"),   # a tie
        read("w", 34, "CtttC"),                             # both second written alleles differ: 34 first (C), 38 second (C)
        read("far", 10, "A" + "A", cigar="1M7N1M"), read("other", 10, "AtttA", sample="t")], READS)
    got = phasing.phased(phasing.linked_sites(phasing.heterozygous_snvs(recs), reads)).collect()
    assert sorted(tuple(r)[0:1] + tuple(r)[2:] for r in got) == [
        ("s", 10, 0, 0, 10, "0|1"), ("s", 14, 0, 2, 10, "1|0"), ("s", 18, 3, 0, 10, "2|1"), ("s", 30, 0, 0, 30, "0|1"),
        ("s", 34, 1, 1, 34, "1|0"), ("s", 38, 0, 1, 34, "1|0"), ("t", 14, 0, 0, 14, "0|1")]


def plain_log10(sites, c):
    total = 0
    for f, bases in sites:
        p = [(1 - f) ** 2, 2 * f * (1 - f), f * f]
        site = 0
        for g in range(3):
            for h in range(3):
                term = p[g] * p[h]
                for is_alt, qual, n in bases:
                    e = 10 ** (-qual / 10)
                    a = lambda x: x / 2 * (1 - e) + (1 - x / 2) * e
                    alt = (1 - c) * a(g) + c * a(h)
                    term *= (alt if is_alt else 1 - alt) ** n
                site += term
        total += math.log10(site)
    return total


def test_contamination_is_the_most_likely_share(spark):
    r = random.Random(2)
    rows, plain = [], {}
    for sample, share in (("clean", 0), ("mixed", 0.12), ("half", 0.5)):
        for pos in range(150):
            f = r.uniform(0.05, 0.95)
            own, other = (sum(r.random() < f for _ in range(2)) for _ in range(2))
            alts = Counter((r.random() < (other if r.random() < share else own) / 2, r.choice([20, 30])) for _ in range(12))
            bases = [(a, q, n) for (a, q), n in alts.items()]
            rows.append((sample, "c", pos, f, bases))
            plain.setdefault(sample, []).append((f, bases))
    bases = spark.createDataFrame(rows, "sample string, contig string, pos long, f double, bases array<struct<is_alt:boolean,qual:int,n:long>>")
    got = contamination.contamination(bases, spark.createDataFrame([("clean",), ("mixed",), ("half",), ("none",)], "sample string"))
    got = {x.sample: x for x in got.collect()}
    assert tuple(got.pop("none")) == ("none", 0, 0, None, None)
    for sample, x in got.items():
        assert (x.n_sites, x.n_bases) == (150, 1800)
        best = max(range(0, 501), key=lambda k: plain_log10(plain[sample], k / 1000)) / 1000
        assert abs(x.contamination - best) <= 0.001
        assert x.log10_l == pytest.approx(plain_log10(plain[sample], x.contamination), abs=1e-6)
    assert abs(got["mixed"].contamination - 0.12) < 0.04 and got["clean"].contamination < 0.02


def test_site_bases_are_those_that_show_an_allele(spark):
    reads = spark.createDataFrame([read("a", 4, "ccAc"), read("b", 6, "g"), read("c", 6, "T"), read("d", 6, "A", qual="*"),
                                   read("e", 5, "AAA", cigar="1M1D2M"), read("f", 6, "A", sample=None)], READS)
    sites = spark.createDataFrame([("c", 6, "A", "G", 0.25)], "contig string, pos long, ref string, alt string, f double")
    (row,) = contamination.site_bases(reads, sites).collect()
    assert (row.sample, row.pos, row.f, sorted(map(tuple, row.bases))) == ("s", 6, 0.25, [(False, 40, 1), (True, 40, 1)])


def flip(seq):
    return seq[::-1].translate(str.maketrans("ACGTacgt", "TGCAtgca"))


def plain_errors(reads, genome, hidden):
    counts = Counter()
    for sample, _, _, mate, strand, pos, cigar, seq, qual, rg in reads:
        place, at = 0, pos
        for size, op in re.findall(r"(\d+)([MIDNS])", cigar):
            for _ in range(int(size)):
                if op == "M" and at < len(genome) and at not in hidden:
                    base, theirs = seq[place].upper(), genome[at].upper()
                    if base in "ACGT" and theirs in "ACGT" and sample:
                        key, wrong = (sample, rg, ord(qual[place]) - 33), base != theirs
                        i = place if strand == "+" else len(seq) - 1 - place
                        way = (seq if strand == "+" else flip(seq)).upper()
                        groups = [("all", ""), ("cycle", ("-" if mate == 2 else "") + str(i + 1))]
                        groups += [("context", way[i - 1 : i + 1])] if i and way[i - 1] in "ACGT" else []
                        for g in groups:
                            counts[(*key, *g, "n")] += 1
                            counts[(*key, *g, "errors")] += wrong
                place += op in "MIS"
                at += op in "MDN"
    return {k[:-1]: (n, counts[(*k[:-1], "errors")]) for k, n in counts.items() if k[-1] == "n"}


def sequenced(r, genome, n, rate):
    """Made-up reads whose bases are wrong at a rate by reported quality."""
    out = []
    for i in range(n):
        pos, strand = r.randrange(len(genome) - 60), r.choice("+-")
        cigar = r.choice(["50M", "5S45M", "20M3D30M", "20M2I28M"])
        seq, at = "", pos
        for size, op in re.findall(r"(\d+)([MIDS])", cigar):
            seq += genome[at : at + int(size)] if op == "M" else "N" * int(size) if op == "S" else "G" * int(size) if op == "I" else ""
            at += int(size) if op in "MD" else 0
        qual = [r.choice([20, 30]) for _ in seq]
        seq = "".join(r.choice("ACGT".replace(b.upper(), "")) if b in "ACGT" and r.random() < rate[q] else b for b, q in zip(seq, qual))
        out.append((r.choice(["s", "t", None]), "c", f"r{i}", r.choice([0, 1, 2]), strand, pos, cigar, seq, "".join(chr(q + 33) for q in qual), "g"))
    return out


def test_errors_are_counted_and_qualities_corrected(spark):
    r = random.Random(5)
    genome = "".join(r.choice("ACGT") for _ in range(300)) + "nnNNacgt" + "".join(r.choice("ACGT") for _ in range(200))
    reads = sequenced(r, genome, 1500, {20: 0.1, 30: 0.001})
    hidden = {7, 64, 65, 130}
    chunks = spark.createDataFrame([("c", k, genome[k * 64 : k * 64 + 64]) for k in range(8)], "contig string, chunk long, seq string")
    sites = spark.createDataFrame([("c", p) for p in hidden], "contig string, pos long")
    aligned = spark.createDataFrame(reads, READS)
    counts = recalibration.error_counts(aligned, recalibration.masked_genome(chunks, sites, 64), 64)
    got = {tuple(x)[:5]: (x.n, x.errors) for x in counts.collect()}
    assert got == plain_errors(reads, genome, hidden)
    one = counts.where("covariate = 'all'").first()
    assert one.empirical_qual == pytest.approx(-10 * math.log10((one.errors + 1) / (one.n + 2)))

    back = {x.name: x for x in recalibration.with_corrected_qualities(aligned, counts).collect()}
    assert len(back) == len(reads)
    found = {20: [], 30: []}
    for row in reads:
        new = back[row[2]]
        assert tuple(new)[:8] == row[:8] and len(new.qual) == len(row[8])
        for base, old, q in zip(row[7], row[8], new.qual):
            if row[0] is None or base not in "ACGT":
                assert base in "acgt" or old == q
            else:
                found[ord(old) - 33].append(ord(q) - 33)
    assert abs(np.mean(found[20]) - 10) < 1 and np.mean(found[30]) > 24


def test_errors_of_a_task_are_added_up_before_they_are_passed_on(spark):
    reads = spark.createDataFrame([("s", "c", f"r{i}", 1, "+", 0, "4M", "ACGA", "IIII", "g") for i in range(40)], READS).coalesce(1)
    chunks = spark.createDataFrame([("c", 0, "ACGT")], "contig string, chunk long, genome string")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {tuple(r)[3:7] for r in recalibration.error_counts(reads, chunks, 64).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == {("all", "", 160, 40), *(("cycle", str(c), 40, 40 * (c == 4)) for c in range(1, 5)),
                   ("context", "AC", 40, 0), ("context", "CG", 40, 0), ("context", "GA", 40, 40)}
