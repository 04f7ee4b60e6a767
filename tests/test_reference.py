"""Reference preparation: parity with SQL over the tables and FASTA edge cases."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, duck
from varloom.jobs import reference as R
from varloom.jobs.sql import sql_for
from varloom.operators import intervals, reference
from varloom.sources import fasta


@pytest.mark.parametrize("name", ["contig_lengths", "seq_dictionary", "fasta_index", "tile_windows"])
def test_reference_jobs_match_sql(spark, sf001, name):
    assert_same(getattr(R, name)(spark, sf001), duck(sf001), sql_for(name))


def _lines(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id long, line string")


EDGE = [
    ">c1 first contig",
    "ACGTacgt",
    "AC GT\r",
    "",
    ">c2",
    ">c3\tdesc",
    "NNNN  ",
    "ggg",
]


def _python_fasta(texts):
    seqs, order = {}, []
    name = None
    for t in texts:
        if t.startswith(">"):
            name = t[1:].split()[0]
            order.append(name)
            seqs[name] = ""
        else:
            seqs[name] += "".join(t.split())
    return order, seqs


@pytest.mark.parametrize("block", [1, 3, 1 << 20])
def test_fasta_edge_cases(spark, block):
    lines = _lines(spark, EDGE)
    order, seqs = _python_fasta(EDGE)
    got = {r.contig: (r.contig_idx, r.length, r.md5) for r in reference.seq_dictionary(lines, block).collect()}
    want = {c: (i, len(seqs[c]), hashlib.md5(seqs[c].encode()).hexdigest()) for i, c in enumerate(order)}
    assert got == want
    ref = fasta.reference_lines(lines, block).orderBy("contig_idx", "line_no").collect()
    rebuilt = {}
    for r in ref:
        assert r.off == len(rebuilt.get(r.contig, ""))
        rebuilt[r.contig] = rebuilt.get(r.contig, "") + r.bases
    assert rebuilt == {c: s for c, s in seqs.items() if s}


def test_fasta_index_edge_cases(spark):
    lines = _lines(spark, EDGE)
    idx = {r.contig: (r.length, r.offset, r.linebases, r.linewidth) for r in fasta.fasta_index(lines).collect()}
    # text as bytes: each line plus one newline
    assert idx["c1"] == (8 + 5 + 0, len(EDGE[0]) + 1, 8, 9)
    assert idx["c2"] == (0, sum(len(t) + 1 for t in EDGE[:5]), 0, 0)
    assert idx["c3"] == (6 + 3, sum(len(t) + 1 for t in EDGE[:6]), 6, 7)


@pytest.mark.parametrize("texts,message", [
    ([">a", "AC", ">a", "GT"], "duplicate contig name"),
    (["ACGT", ">a", "AC"], "before the first header"),
    ([">", "AC"], "no name"),
])
def test_fasta_structure_errors_fail(spark, texts, message):
    with pytest.raises(Exception, match=message):
        reference.seq_dictionary(_lines(spark, texts)).collect()
    if message == "before the first header":
        with pytest.raises(Exception, match=message):
            fasta.contig_lengths(_lines(spark, texts)).collect()


def test_blank_text_before_header_is_allowed(spark):
    out = fasta.contig_lengths(_lines(spark, ["", "  ", ">a", "AC"])).collect()
    assert [(r.contig, r.length) for r in out] == [("a", 2)]


@pytest.mark.parametrize("length", [0, 1, 999, 1000, 1001, 3000, 3001])
def test_tile_windows_edges(spark, length):
    contigs = spark.createDataFrame([("x", 0, length), ("y", 1, 5)], "contig string, contig_idx int, length long")
    w = intervals.tile_windows(contigs, 1).orderBy("tile_id").collect()
    xs = [(r.start, r.end) for r in w if r.contig == "x"]
    if length == 0:
        assert xs == [(0, 0)]
    else:
        assert xs[0][0] == 0 and xs[-1][1] == length
        assert all(a[1] == b[0] for a, b in zip(xs, xs[1:]))
        assert all(e - s == 1000 for s, e in xs[:-1]) and 0 < xs[-1][1] - xs[-1][0] <= 1000
    assert [r.tile_id for r in w] == list(range(len(w)))
    with pytest.raises(ValueError):
        intervals.tile_windows(contigs, 0)


def test_text_outputs(spark, sf0001):
    bed = R.write_bed(spark, sf0001).orderBy("line_no").collect()
    win = R.tile_windows(spark, sf0001).orderBy("tile_id").collect()
    assert [b.line for b in bed] == [f"{w.contig}\t{w.start}\t{w.end}" for w in win]
    d = R.write_dict(spark, sf0001, "/ref/genome.fa").orderBy("line_no").collect()
    assert d[0].line == "@HD\tVN:1.6" and all(x.line.endswith("\tUR:file:/ref/genome.fa") for x in d[1:])
    fai = R.write_fai(spark, sf0001).orderBy("line_no").collect()
    assert len(fai) == len(d) - 1 and all(len(x.line.split("\t")) == 5 for x in fai)
