"""Alignment operators against SQL and against brute-force Python versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, duck
from varloom.functions import seq as sq
from varloom.jobs import alignments as A
from varloom.jobs.sql import sql_for
from varloom.operators import alignments as al
from varloom.sources import sam


@pytest.mark.parametrize("name", ["mapq_filter", "mapping_stats"])
def test_alignment_jobs_match_sql(spark, sf001, name):
    assert_same(getattr(A, name)(spark, sf001), duck(sf001), sql_for(name))


def _sam(spark, records, rgs=(("rg1", "S1", "L1"),)):
    # made-up SAM header and records for the test
    lines = ["@HD\tVN:1.6"] + [f"@RG\tID:{i}\tSM:{s}\tLB:{lb}\tPU:FC.1" for i, s, lb in rgs]
    lines += ["\t".join(map(str, r)) for r in records]
    return spark.createDataFrame([(i, "t.sam", ln) for i, ln in enumerate(lines)], "line_id long, file string, line string")


def rec(name, flag, contig, pos1, mapq, cigar, qual_char="I", length=10, rg="rg1"):
    return (name, flag, contig, pos1, mapq, cigar, "=", 1, 0, "A" * length, qual_char * length, f"RG:Z:{rg}")


def test_parse_positions_and_end(spark):
    lines = _sam(spark, [rec("r1", 99, "c", 11, 60, "2S5M1D3M"), rec("r2", 4, "*", 0, 0, "*")])
    got = {r.name: r for r in sam.alignments(lines).collect()}
    assert got["r1"].pos == 10 and got["r1"].end == 19 and got["r1"].mate == 1 and got["r1"].sample == "S1"
    assert got["r2"].pos is None and got["r2"].end is None and got["r2"].contig is None


def test_duplicate_lines_read_once(spark):
    r = rec("r1", 99, "c", 11, 60, "10M")
    assert sam.alignments(_sam(spark, [r, r])).count() == 1


def _brute_dups(kept):
    """Duplicate flags by direct enumeration of fragments."""
    frags = {}
    for r in kept:
        frags.setdefault((r["sample"], r["name"]), []).append(r)

    def end5(r):
        return (r["contig"], r["pos"] - r["lclip"] if r["strand"] == "+" else r["end"] - 1 + r["tclip"], r["strand"])

    score = {k: sum(x["score"] for x in v) for k, v in frags.items()}
    flags = {}
    pairs = {k: v for k, v in frags.items() if len(v) >= 2}
    singles = {k: v for k, v in frags.items() if len(v) == 1}
    by_sig = {}
    for k, v in pairs.items():
        sig = (k[0], v[0]["library"], tuple(sorted(end5(x) for x in v)))
        by_sig.setdefault(sig, []).append(k)
    for ks in by_sig.values():
        best = min(ks, key=lambda k: (-score[k], k[1]))
        for k in ks:
            flags[k] = k != best
    pair_ends = {(k[0], v[0]["library"], end5(x)) for k, v in pairs.items() for x in v}
    by_end = {}
    for k, v in singles.items():
        e = (k[0], v[0]["library"], end5(v[0]))
        if e in pair_ends:
            flags[k] = True
        else:
            by_end.setdefault(e, []).append(k)
    for ks in by_end.values():
        best = min(ks, key=lambda k: (-score[k], k[1]))
        for k in ks:
            flags[k] = k != best
    return flags


def test_mark_duplicates_matches_brute_force(spark, sf001):
    kept = al.filter_mapq(sam.alignments(A.Tables(spark, sf001).sam_lines), 20)
    got = {(r.sample, r.name, r.mate): r.is_dup for r in al.mark_duplicates(kept).collect()}
    from varloom.functions import cigar as cg, seq as sq
    detail = kept.select(
        "sample", "name", "mate", "library", "contig", "pos", "end", "strand",
        cg.leading_soft_clip(F.col("cigar")).alias("lclip"), cg.trailing_soft_clip(F.col("cigar")).alias("tclip"),
        sq.quality_sum(F.col("qual"), 15).alias("score"),
    ).collect()
    flags = _brute_dups([r.asDict() for r in detail])
    assert got == {(r.sample, r.name, r.mate): flags[(r.sample, r.name)] for r in detail}
    # law: each pair signature keeps exactly one unflagged fragment
    assert sum(1 for v in got.values() if not v) > 0


def test_pairs_are_two_mates(spark):
    record = lambda name, flag, pos, qual="I": ("s", "l", name, flag, 1 if flag & 64 else 2, "c", pos, pos + 4, "+", "4M", qual * 4)
    rows = [record("pair", 67, 5), record("pair", 131, 50), record("copy", 67, 5, "H"), record("copy", 131, 50, "H"),
            # One mate kept, with a supplementary record elsewhere: a single, behind another of better quality.
            record("lone", 73, 90), record("lone", 73 + 2048, 5), record("best", 73, 90, "J"),
            # Its supplementary record takes the flag of the fragment and is no mate end.
            record("split", 67, 200), record("split", 131, 300), record("split", 67 + 2048, 90)]
    df = spark.createDataFrame(rows, "sample string, library string, name string, flag int, mate int, contig string, pos long, "
                                     "end long, strand string, cigar string, qual string")
    got = al.mark_duplicates(df).collect()
    assert len(got) == len(rows)
    assert {(r.name, r.is_dup) for r in got} == {("pair", False), ("copy", True), ("lone", True), ("best", False), ("split", False)}


def _moved(df, column, capsys):
    """The exchanges of a plan that move `column`."""
    capsys.readouterr()
    df.explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")
    return [n for n in nodes if ") Exchange" in n and f"{column}#" in n.split("Arguments")[0]]


def test_whole_records_move_once(spark, capsys):
    rows = [("s", "l", n, flag, mate, "c", pos, pos + 4, "+", "4M", "ACGT", "IIII")
            for n in ("a", "b") for flag, mate, pos in ((67, 1, 5), (131, 2, 50))]
    df = spark.createDataFrame(rows, "sample string, library string, name string, flag int, mate int, contig string, pos long, "
                                     "end long, strand string, cigar string, seq string, qual string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        marked = al.mark_duplicates(df)
        moves = _moved(marked, "seq", capsys)
        assert len(moves) == 1 and "rangepartitioning(sample" in moves[0]
        contigs = spark.createDataFrame([("c", 0, 100)], "contig string, contig_idx int, length long")
        ranked = al.coordinate_rank(marked, contigs)
        assert not _moved(ranked, "seq", capsys)  # they are stored in order and ranked where they are
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {(r.name, r.mate, r.is_dup, r["rank"]) for r in ranked.collect()} == {
        ("a", 1, False, 0), ("b", 1, True, 1), ("a", 2, False, 2), ("b", 2, True, 3)}


def test_finished_samples_are_left_alone(spark, tmp_path):
    sam_line = lambda sample, name, pos, mapq=60: (f"{sample}.sam", f"{name}\t0\tc\t{pos}\t{mapq}\t4M\t*\t0\t0\tACGT\tIIII\tRG:Z:g")

    def folder(name, lines):
        head = [(f"{s}.sam", f"@RG\tID:g\tSM:{s}") for s in ("a", "b")]
        spark.createDataFrame([(i, *x) for i, x in enumerate(head + lines)], "line_id long, file string, line string").write.parquet(
            f"{tmp_path}/{name}/sam_lines.parquet")
        spark.createDataFrame([(0, ">c"), (1, "ACGT" * 20)], "line_id long, line string").write.parquet(f"{tmp_path}/{name}/genome_fasta.parquet")
        return f"{tmp_path}/{name}"

    first = [sam_line("a", "x", 9), sam_line("a", "y", 5), sam_line("a", "low", 5, 3)]
    found = lambda df: sorted((r.sample, r.name, r.rank) for r in df.collect())
    store = f"{tmp_path}/store"
    assert found(A.finish_alignments(spark, folder("one", first), store)) == [("a", "x", 1), ("a", "y", 0)]
    more = folder("two", [sam_line("a", "new", 1), sam_line("b", "z", 7)])
    for _ in range(2):
        assert found(A.finish_alignments(spark, more, store)) == [("a", "x", 1), ("a", "y", 0), ("b", "z", 0)]


def test_downsample_laws(spark, sf001):
    kept = al.filter_mapq(sam.alignments(A.Tables(spark, sf001).sam_lines), 20)
    for cap in (1, 2, 50):
        out = al.downsample_start(kept, cap)
        got = {tuple(r[:3]): r[3] for r in out.groupBy("sample", "contig", "pos").count().collect()}
        full = {tuple(r[:3]): r[3] for r in kept.groupBy("sample", "contig", "pos").count().collect()}
        assert got == {k: min(v, cap) for k, v in full.items()}
        again = al.downsample_start(kept, cap)
        assert sorted(map(tuple, out.select("sample", "name", "mate").collect())) == \
            sorted(map(tuple, again.select("sample", "name", "mate").collect()))
    assert al.downsample_start(kept, 0).count() == kept.count()


def test_coordinate_rank_is_a_sort(spark, sf001):
    from varloom.jobs.common import contigs

    aln = sam.alignments(A.Tables(spark, sf001).sam_lines)
    ctg = {r.contig: r.contig_idx for r in contigs(spark, sf001).collect()}
    for parts in (1, 30):
        ranked = al.coordinate_rank(aln.repartition(parts), contigs(spark, sf001)).collect()
        by_sample = {}
        for r in ranked:
            by_sample.setdefault(r.sample, []).append(r)
        for rs in by_sample.values():
            key = sorted(rs, key=lambda r: (ctg.get(r.contig, 1 << 30), -1 if r.pos is None else r.pos, r.name, r.mate))
            assert [r.rank for r in key] == list(range(len(rs)))


def test_library_size_solves_equation(spark):
    import math

    df = spark.createDataFrame([(1000, 900), (100, 99), (50, 50), (10, 0)], "n long, c long")
    got = df.select("n", "c", al.library_size(F.col("n"), F.col("c")).alias("x")).collect()
    for r in got:
        if 0 < r.c < r.n:
            assert abs(r.c / r.x - (1 - math.exp(-r.n / r.x))) < 1e-9
        else:
            assert r.x is None


def test_only_repeated_lines_are_brought_together(spark):
    lines = spark.createDataFrame([(1, "a", "x"), (2, "a", "y"), (3, "a", "x"), (4, "b", "x"), (5, "a", "x")], "line_id long, file string, line string")
    got = sam.distinct_lines(lines)
    assert sorted(map(tuple, got.select("line_id", "file", "line").collect())) == [(1, "a", "x"), (2, "a", "y"), (4, "b", "x")]
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1  # of the repeated ones


def test_quality_sum_counts_good_bases_only(spark):
    quals = spark.createDataFrame([("a", "0/I"), ("b", ""), ("c", None), ("d", "//")], "id string, qual string")
    got = {r.id: r.s for r in quals.select("id", sq.quality_sum(F.col("qual"), 15).alias("s")).collect()}
    assert got == {"a": 15 + 40, "b": 0, "c": None, "d": 0}
