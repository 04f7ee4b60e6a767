"""Curves by cycle, and alignments turned back into reads."""

import glob
import gzip
import random
from collections import Counter
from urllib.parse import unquote

from varloom.jobs import alignments, reads
from varloom.operators import cycles

COMPLEMENT = str.maketrans("ACGTacgt", "TGCAtgca")


def test_cycle_figures_equal_plain_counts(spark):
    r = random.Random(1)
    rows = []
    for i in range(400):
        n = r.randrange(0, 30)
        rows.append((r.choice("st"), r.choice(["l", None]), "before", r.choice([1, 2]), "".join(r.choice("ACGTNacgtn.") for _ in range(n)),
                     "".join(chr(33 + r.randrange(40)) for _ in range(n))))
    want = {}
    for *key, seq, qual in rows:
        for i, (base, q) in enumerate(zip(seq, qual), 1):
            want.setdefault((*key, i), Counter()).update({"bases": 1, "quality": ord(q) - 33, base.lower(): 1})
    df = spark.createDataFrame(rows, "sample string, library string, stage string, mate int, seq string, qual string")
    got = {tuple(x)[:5]: (x.bases, round(x.mean_quality, 9), x.a, x.c, x.g, x.t, x.n) for x in cycles.cycle_figures(df).collect()}
    assert got == {k: (v["bases"], round(v["quality"] / v["bases"], 9), *(v[b] for b in "acgtn")) for k, v in want.items()}


def test_cycles_add_up_to_the_quality_report(spark, sf0001):
    total = Counter()
    for x in reads.cycle_quality(spark, sf0001).collect():
        total[x.sample, x.library, x.stage] += x.bases
    assert total == {(x.sample, x.library, x.stage): x.bases for x in reads.qc_report(spark, sf0001).collect() if x.bases}


def test_alignments_give_back_their_reads(spark, tmp_path):
    sam = lambda name, flag, seq, qual, rg="a", cigar="4M": f"{name}\t{flag}\tc\t9\t60\t{cigar}\t=\t9\t0\t{seq}\t{qual}" + (f"\tRG:Z:{rg}" if rg else "")
    lines = ["@RG\tID:a\tSM:s", sam("p", 99, "ACGn", "1234"), sam("p", 147, "AACg", "5678"), sam("p", 99, "ACGn", "1234"),
             sam("b", 83, "TTTA", "abcd"), sam("b", 163, "CCCC", "efgh"), sam("alone", 73, "GGGG", "ijkl"), sam("zero", 0, "GATC", "mnop"),
             sam("p", 2147, "ACGT", "1234"), sam("p", 355, "ACGT", "1234"), sam("none", 99, "*", "*"), sam("un", 77, "AC", "qr", None, "*"),
             sam("un", 141, "GT", "st", None, "*"), sam("x", 99, "AC", "uv"), sam("x", 147, "AC", "wx", "b")]
    spark.createDataFrame([(i, "f.sam", x) for i, x in enumerate(lines)], "line_id long, file string, line string").write.parquet(
        f"{tmp_path}/sam_lines.parquet")
    got = alignments.alignments_to_fastq(spark, str(tmp_path), f"{tmp_path}/out")
    assert got.columns == ["file", "sample", "rg_id", "name", "mate", "seq", "qual", "has_mate"]
    flip = lambda s: s[::-1].translate(COMPLEMENT)
    want = {("s", "a", "p", 1, "ACGn", "1234", True), ("s", "a", "p", 2, flip("AACg"), "8765", True), ("s", "a", "b", 1, "TAAA", "dcba", True),
            ("s", "a", "b", 2, "CCCC", "efgh", True), ("s", "a", "alone", 1, "GGGG", "ijkl", False), ("s", "a", "zero", 0, "GATC", "mnop", False),
            (None, None, "un", 1, "AC", "qr", True), (None, None, "un", 2, "GT", "st", True), ("s", "a", "x", 1, "AC", "uv", False),
            (None, "b", "x", 2, "GT", "xw", False)}
    rows = [tuple(x)[1:] for x in got.collect()]
    assert set(rows) == want and len(rows) == len(want)
    text = {}
    for part in sorted(glob.glob(f"{tmp_path}/out/output=*/part-*")):
        with gzip.open(part, "rt") as lines:
            text.setdefault(unquote(part.split("output=")[1].split("/")[0]), []).extend(lines.read().splitlines())
    assert text["f.sam.a.R1.fastq.gz"] == ["@b", "TAAA", "+", "dcba", "@p", "ACGn", "+", "1234"]
    assert text["f.sam.a.R2.fastq.gz"] == ["@b", "CCCC", "+", "efgh", "@p", "cGTT", "+", "8765"]
    assert text["f.sam.a.single.fastq.gz"][::4] == ["@alone", "@x", "@zero"]
    assert sorted(text) == ["f.sam.a.R1.fastq.gz", "f.sam.a.R2.fastq.gz", "f.sam.a.single.fastq.gz", "f.sam.b.single.fastq.gz",
                            "f.sam.no_group.R1.fastq.gz", "f.sam.no_group.R2.fastq.gz"]
