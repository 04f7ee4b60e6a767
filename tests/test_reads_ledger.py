"""Read preparation and ledger jobs against SQL, brute force and streams."""

from __future__ import annotations

import math
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, duck
from varloom.jobs import ledger as LJ
from varloom.jobs import reads as RJ
from varloom.jobs.sql import sql_for
from varloom.operators import ledger as lg
from varloom.operators import reads as rd
from varloom.sources import fastq
from varloom.streaming import ledger as ls
from varloom.streaming import reads as rs


@pytest.mark.parametrize("mod,name", [(RJ, "fastq_reads"), (RJ, "polyg_trim"), (LJ, "ledger_latest"),
                                      (LJ, "ledger_daily_commits")])
def test_jobs_match_sql(spark, sf001, mod, name):
    assert_same(getattr(mod, name)(spark, sf001), duck(sf001), sql_for(name))


def _rc(s):
    return s[::-1].translate(str.maketrans("ACGTacgt", "TGCAtgca"))


def _brute_insert(r1, r2):
    length = min(len(r1), len(r2))
    for n in range(length, 29, -1):
        a, b = r1[:n].upper(), _rc(r2[:n]).upper()
        if sum(x != y for x, y in zip(a, b)) <= min(5, math.floor(0.2 * n)):
            return n
    return None


def test_adapter_insert_matches_brute_force(spark):
    rnd = random.Random(3)
    pairs = []
    for i in range(60):
        insert = rnd.randint(10, 140)
        frag = "".join(rnd.choice("ACGT") for _ in range(insert))
        adapter = "AGATCGGAAGAGC" * 10
        r1 = (frag + adapter)[:100]
        r2 = (_rc(frag) + adapter)[:100 - rnd.randint(0, 3)]
        if i % 5 == 0:
            r1 = r1[:7] + ("A" if r1[7] != "A" else "C") + r1[8:]
        pairs.append((i, r1, r2.lower() if i % 7 == 0 else r2))
    df = spark.createDataFrame(pairs, "i int, r1 string, r2 string")
    got = {r.i: r.n for r in df.select("i", rd.adapter_insert(F.col("r1"), F.col("r2")).alias("n")).collect()}
    assert got == {i: _brute_insert(a, b) for i, a, b in pairs}


def test_quality_counts_match_direct_count(spark):
    from varloom.functions import seq as sq

    every = "".join(chr(c) for c in range(33, 127))
    rnd = random.Random(7)
    quals = [every, every[::-1], "", "!", "~", "5" * 10] + [
        "".join(rnd.choice(every) for _ in range(rnd.randint(1, 150))) for _ in range(40)
    ]
    df = spark.createDataFrame([(q,) for q in quals], "qual string")
    got = df.select(
        "qual",
        sq.count_quality_at_least(F.col("qual"), 20).alias("q20"),
        sq.count_quality_at_least(F.col("qual"), 30).alias("q30"),
        sq.count_quality_at_least(F.col("qual"), 0).alias("q0"),
        sq.count_quality_below(F.col("qual"), 15).alias("lt15"),
        sq.count_quality_below(F.col("qual"), 94).alias("lt94"),
    ).collect()
    for r in got:
        q = [ord(c) - 33 for c in r.qual]
        assert r.q20 == sum(x >= 20 for x in q) and r.q30 == sum(x >= 30 for x in q)
        assert r.q0 == len(q) and r.lt15 == sum(x < 15 for x in q) and r.lt94 == len(q)


def test_fastq_quarantine_and_pairing(spark):
    # made-up FASTQ text for the test: one bad separator, one truncated record, one orphan
    r1 = ["@a/1", "ACGT", "+", "IIII", "@b/1", "ACGT", "-", "IIII", "@c/1", "ACG", "+", "III"]
    r2 = ["@a/2", "ACGT", "+", "IIII", "@x/2", "ACGT", "+", "IIII", "@c/2", "AC", "+", "II", "@d/2", "A"]
    rows = [(i, "r1.fq", n + 1, t) for i, (n, t) in enumerate(enumerate(r1))]
    rows += [(100 + i, "r2.fq", n + 1, t) for i, (n, t) in enumerate(enumerate(r2))]
    lines = spark.createDataFrame(rows, "line_id long, file string, line_no long, line string")
    q = sorted((r.file, r.ordinal, r.reason) for r in fastq.quarantine(lines).collect())
    assert q == [("r1.fq", 1, "bad_separator"), ("r2.fq", 3, "truncated")]
    sheet = spark.createDataFrame([(0, "S ", "L", 1, "FC", "r1.fq", "r2.fq", "illumina")],
                                  "entry_id long, sample string, library string, lane int, flowcell string, "
                                  "r1_file string, r2_file string, platform string")
    lanes = fastq.clean_sheet(sheet, lines)
    lane = lanes.first()
    assert (lane.sample, lane.platform, lane.n_r1, lane.n_r2) == ("S", "ILLUMINA", 3, 3)
    pairs = rd.pair_mates(lanes, fastq.read_fastq(lines, keep_header=True))
    got = sorted((r.ordinal, r.status) for r in pairs.collect())
    assert got == [(0, "ok"), (1, "orphan_r2"), (2, "ok")]


def test_conflicting_sheet_rows_fail(spark):
    sheet = spark.createDataFrame([(0, "S", "L", 1, "FC", "a", "b", "X"), (1, "S", "L", 1, "FC2", "a", "b", "X")],
                                  "entry_id long, sample string, library string, lane int, flowcell string, "
                                  "r1_file string, r2_file string, platform string")
    lines = spark.createDataFrame([], "line_id long, file string, line_no long, line string")
    with pytest.raises(Exception, match="conflicting"):
        fastq.clean_sheet(sheet, lines).collect()


def test_read_filter_reasons(spark):
    df = spark.createDataFrame([
        (0, "A" * 20, "I" * 20, "A" * 20, "I" * 20),
        (1, "A" * 10, "I" * 10, "A" * 20, "#" * 20),
        (2, "N" * 6 + "A" * 14, "I" * 20, "A" * 20, "#" * 20),
        (3, "A" * 20, "#" * 9 + "I" * 11, "A" * 20, "#" * 8 + "I" * 12),
    ], "ordinal int, r1_seq string, r1_qual string, r2_seq string, r2_qual string")
    got = {r.ordinal: (r.keep, r.reason) for r in rd.filter_decision(df).collect()}
    assert got == {0: (True, None), 1: (False, "too_short"), 2: (False, "too_many_n"), 3: (False, "low_quality")}


def test_kmer_spectrum_law(spark, sf001):
    spec = RJ.read_kmer_spectrum(spark, sf001).collect()
    est = {r.sample: r.distinct_kmers for r in RJ.distinct_kmers_estimate(spark, sf001).collect()}
    exact = {}
    for r in spec:
        exact[r.sample] = exact.get(r.sample, 0) + r.n_kmers
    assert all(abs(est[s] - n) <= 0.02 * n for s, n in exact.items())


def _simulate_plan(m, n):
    n = max(n, 2)
    rows, r, size = [], 0, m
    while size > n:
        chunks = [min(n, size - i) for i in range(0, size, n)]
        rows += [(r, c, k, False) for c, k in enumerate(chunks)]
        size, r = len(chunks), r + 1
    rows.append((r, 0, size, True))
    return rows


@pytest.mark.parametrize("n", [0, 2, 3, 4, 5, 500])
def test_merge_plan_matches_loop(spark, n):
    counts = {"a": 1, "b": 4, "c": 5, "d": 6, "e": 26}
    inputs = spark.createDataFrame([(s,) for s, m in counts.items() for _ in range(m)], "sample string")
    got = {}
    for r in lg.merge_plan(inputs, n).collect():
        got.setdefault(r.sample, []).append((r.round, r.chunk_no, r.n_inputs, r.final))
    assert {s: sorted(v) for s, v in got.items()} == {s: _simulate_plan(m, n) for s, m in counts.items()}


def test_second_run_has_no_pending_units(spark, sf001):
    pending = LJ.resume_units(spark, sf001)
    led = spark.read.parquet(os.path.join(sf001, "unit_ledger.parquet"))
    wkb = lg.call_window_kb(led).first()[0]
    done = pending.select("sample", F.lit("call").alias("stage"), "contig", "start", "end",
                          F.lit(wkb).alias("window_kb"), F.lit("x").alias("output"),
                          F.current_timestamp().cast("timestamp").alias("committed_at"), F.lit(0).alias("attempt"),
                          F.lit(-1).cast("bigint").alias("entry_id"))
    after = led.unionByName(done.select(*led.columns))
    from varloom.jobs.common import contigs
    from varloom.sources import sam
    windows = lg.windows_sized(contigs(spark, sf001), lg.call_window_kb(after))
    samples = sam.read_group_lines(spark.read.parquet(os.path.join(sf001, "sam_lines.parquet"))).select(
        F.col("sm").alias("sample")).distinct()
    assert pending.count() > 0
    assert lg.pending_call_units(samples, windows, after).count() == 0


def test_resumed_run_calls_only_what_is_missing(spark, sf0001, monkeypatch):
    from varloom.jobs import calling
    from varloom.session import scratch_dir

    store = scratch_dir(spark, "resume")
    with monkeypatch.context() as broken:  # the run breaks off between the outputs and their ledger rows
        broken.setattr(lg, "commits", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            LJ.resume_units(spark, sf0001, store)
    units = LJ.resume_units(spark, sf0001, store)
    assert units.count() > 0 and units.count() == spark.read.parquet(f"{store}/ledger").count()
    kb = lg.call_window_kb(spark.read.parquet(os.path.join(sf0001, "unit_ledger.parquet"))).first()[0]
    cols = ["sample", "tile_id", "pos", "gt", "gq", "dp", "pl"]
    every = calling.call_sample(spark, sf0001, kb).join(units.select("sample", "tile_id"), ["sample", "tile_id"], "left_semi")
    key = lambda df: sorted(map(repr, df.select(F.col("sample").cast("string"), F.col("tile_id").cast("long"), *cols[2:]).collect()))
    assert key(spark.read.parquet(f"{store}/calls")) == key(every) != []
    assert LJ.resume_units(spark, sf0001, store).count() == 0


def test_merged_outputs_hold_all_records_in_order(spark, sf0001):
    from varloom.jobs.common import contigs, genome_records
    from varloom.session import scratch_dir

    path = scratch_dir(spark, "merged")
    got = LJ.compact_outputs(spark, sf0001, 3, path).collect()
    inputs = lg.merge_inputs(spark.read.parquet(os.path.join(sf0001, "unit_ledger.parquet")), contigs(spark, sf0001)).collect()
    recs = genome_records(spark, sf0001).collect()
    for sample in {r.sample for r in inputs}:
        sizes = [sum(r.sample == sample and r.contig == i.contig and i.unit_start <= r.pos < i.unit_end for r in recs)
                 for i in sorted((i for i in inputs if i.sample == sample), key=lambda i: (i.contig_idx, i.unit_start, i.unit_end))]
        want, number = [], 0
        while len(sizes) > 3:
            parts = [sizes[k : k + 3] for k in range(0, len(sizes), 3)]
            want += [(number, k, len(p), sum(p), False) for k, p in enumerate(parts)]
            sizes, number = [sum(p) for p in parts], number + 1
        want.append((number, 0, len(sizes), sum(sizes), True))
        assert sorted(tuple(r)[1:] for r in got if r.sample == sample) == want
        rows = spark.read.parquet(path).where(F.col("sample") == sample).select(
            F.col("_metadata.file_name").alias("file"), "contig_idx", "unit_start", "unit_end", "pos").toPandas()
        ordered = rows.sort_values("file", kind="stable").drop(columns="file").values.tolist()
        assert len(ordered) == want[-1][3] and ordered == sorted(ordered)


def test_ledger_streams_equal_batch_and_survive_restart(spark, sf001):
    led = spark.read.parquet(os.path.join(sf001, "unit_ledger.parquet"))
    work = tempfile.mkdtemp(prefix="ledger-stream-")
    src = os.path.join(work, "src")
    parts = led.orderBy(F.rand(5)).randomSplit([1.0, 1.0, 1.0], seed=11)
    ck, out, ck2, out2 = (os.path.join(work, x) for x in ("ck", "latest", "ck2", "daily"))
    parts[0].write.parquet(os.path.join(src, "p0"))
    for i, part in enumerate(parts):
        if i:
            part.write.parquet(os.path.join(src, f"p{i}"))
        # a fresh query from the same checkpoint each time: a restart
        for run, c, o in ((ls.run_latest, ck, out), (ls.run_daily_commits, ck2, out2)):
            q = run(spark, src + "/*", c, o)
            q.processAllAvailable()
            q.stop()
    # replaying the same rows again changes nothing
    led.write.parquet(os.path.join(src, "replay"))
    for run, c, o in ((ls.run_latest, ck, out), (ls.run_daily_commits, ck2, out2)):
        q = run(spark, src + "/*", c, o)
        q.processAllAvailable()
        q.stop()
    latest = spark.read.parquet(out)
    batch = lg.latest(led)
    assert sorted(map(tuple, latest.collect())) == sorted(map(tuple, batch.select(*latest.columns).collect()))
    daily = spark.read.parquet(out2)
    want = lg.daily_commits(lg.first_commits(led))
    assert sorted(map(tuple, daily.collect())) == sorted(map(tuple, want.select(*daily.columns).collect()))


def test_read_qc_stream_any_arrival_order(spark, sf0001):
    lines = spark.read.parquet(os.path.join(sf0001, "fastq_lines.parquet"))
    work = tempfile.mkdtemp(prefix="readqc-stream-")
    src, ck, out = (os.path.join(work, x) for x in ("src", "ck", "out"))
    for i, part in enumerate(lines.orderBy(F.rand(9)).randomSplit([1.0, 1.0], seed=3)):
        part.write.parquet(os.path.join(src, f"p{i}"))
        q = rs.run_read_qc(spark, src + "/*", ck, out)
        q.processAllAvailable()
        q.stop()
    got = sorted(map(tuple, rs.read_totals(spark, out).collect()))
    want = rs.per_file(rs.record_figures(fastq.read_fastq(lines)))
    assert got == sorted(map(tuple, want.collect()))


def test_missing_files_by_hand(spark):
    sheet = spark.createDataFrame([("s\t", "l", 1, "a", "b"), ("s", "l", 1, "a", "b"), ("s", "l", 2, "a", "x"), ("t", "m", 1, "y", "y")],
                                  "sample string, library string, lane int, r1_file string, r2_file string")
    lines = spark.createDataFrame([("a", ""), ("a", "@"), ("b", None)], "file string, line string")
    assert sorted(map(tuple, fastq.missing_files(sheet, lines).collect())) == [
        ("s", "l", 2, "a", "x", False, True), ("t", "m", 1, "y", "y", True, True)]


def test_reports_add_up(spark, sf0001):
    from varloom.jobs import gvcf as G
    from varloom.jobs import reads as R

    report = R.pair_report(spark, sf0001).collect()
    assert sum(r.ok + r.orphan_r1 + r.orphan_r2 + r.name_mismatch for r in report) == R.pair_mates(spark, sf0001).count()
    assert len(report) == R.sample_sheet_clean(spark, sf0001).count()
    dropped = sum(r.records for r in G.gvcf_unknown_contigs(spark, sf0001).collect())
    assert dropped > 0 and dropped + G.contig_semi(spark, sf0001).count() == G.gvcf_read(spark, sf0001).count()
    bad = R.fastq_quarantine(spark, sf0001).collect()
    assert {r.reason for r in bad} >= {"truncated", "bad_header", "length_mismatch"}
    assert all(1 <= len(r.lines) <= 4 and (r.reason == "truncated") == (len(r.lines) < 4) for r in bad)
