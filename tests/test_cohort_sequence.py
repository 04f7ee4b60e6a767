"""Diversity and consensus sequences against plain position-by-position versions."""

import random

import pytest

from varloom.operators import consensus, intervals
from varloom.sources import fasta

RECORD = "sample string, contig string, contig_idx int, pos long, end long, ref string, alt array<string>, gt string"
LENGTHS = {"c1": 500, "c2": 130, "c3": 0, "c4": 60}


def case(seed=3):
    """Made-up records, some of them overlapping, and the genome they are about."""
    r = random.Random(seed)
    genome = {c: "".join(r.choice("ACGTacgtN" if r.random() < 0.1 else "ACGT") for _ in range(n)) for c, n in LENGTHS.items()}
    recs = {}
    for sample in ("s1", "s2", "s3"):
        for k, (contig, n) in enumerate(LENGTHS.items()):
            pos = 0
            while pos < n:
                pos += r.choice([0, 0, 0, 5])
                size = r.choice([1, 1, 1, 4, 40])
                ref = r.choice(["A", "c", "G", "T"]) if r.random() < 0.9 else "AT"
                gt, alt = r.choice([("0/0", ["<NON_REF>"]), ("0/1", ["G", "<NON_REF>"]), ("1/2", ["t", "C"]), ("1|1", ["A"]),
                                    ("./.", ["<NON_REF>"]), ("0/1", ["GA"]), ("0", ["<NON_REF>"])])
                end = pos + (size if alt == ["<NON_REF>"] else len(ref))
                if pos < n:
                    recs[sample, contig, pos] = (sample, contig, k, pos, min(end, n), ref, alt, gt)
                pos = max(pos + 1, end - r.choice([0, 0, 7]))
    return genome, list(recs.values())


def counting(recs, sample, contig, pos, called=False):
    """The record that counts at a place: of those that cover it, the one that starts last."""
    found = [x for x in recs if x[0] == sample and x[1] == contig and x[3] <= pos < x[4] and not (called and "." in x[7])]
    return max(found, key=lambda x: x[3], default=None)


def alleles(rec):
    gt = rec[7].replace("|", "/").split("/")
    return ["0" if a == "0" else rec[6][int(a) - 1].upper() for a in gt if a != "."]


def test_consensus_masks_what_is_unknown(spark, monkeypatch):
    monkeypatch.setattr(consensus, "CHUNK", 120)
    genome, recs = case(5)
    text = [x for c, seq in genome.items() for x in (f">{c}", *(seq[i : i + 50] for i in range(0, len(seq), 50)))]
    lines = spark.createDataFrame(list(enumerate(text)), "line_id long, line string")
    contigs = spark.createDataFrame([(c, i, n) for i, (c, n) in enumerate(LENGTHS.items())], "contig string, contig_idx int, length long")
    samples = spark.createDataFrame([("s1",), ("s2",), ("s3",), ("empty",)], "sample string")
    got = consensus.consensus_lines(spark.createDataFrame(recs, RECORD), fasta.reference_chunks(lines, chunk=120), contigs, samples)
    by_sample = {}
    for x in got.orderBy("sample", "line_no").collect():
        by_sample.setdefault(x.sample, []).append(x)
    code = {frozenset(k): v for k, v in consensus.IUPAC.items()}
    for sample in ("s1", "s2", "s3", "empty"):
        want = []
        for contig, seq in genome.items():
            own = ""
            for at, base in enumerate(seq.upper()):
                rec = counting(recs, sample, contig, at)
                if rec is None or "." in rec[7] or base == "N":
                    own += "N"
                elif set(rec[7]) <= set("0/|"):
                    own += base
                else:
                    called = {rec[5].upper() if a == "0" else a for a in alleles(rec)}
                    single = all(len(b) == 1 for b in {*called, rec[5]})
                    own += "N" if not single else min(called) if len(called) == 1 else code[frozenset(called)]
            want += [f">{contig}", *(own[i : i + 60] for i in range(0, len(own), 60))]
        assert [x.line for x in by_sample[sample]] == want
        assert [x.line_no for x in by_sample[sample]] == list(range(len(want)))
