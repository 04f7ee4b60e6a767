"""Jobs over small made-up tables whose results are worked out by hand."""

import pytest

from varloom.jobs import alignments, coverage, gvcf, ledger, reads, reference

GENOME = [">chr2 made up", "N" * 10 + "A" * 50, *["A" * 60] * 24, ">chr10", "aac", "cNgg", "t\r", ">chrX", "C" * 60, "C" * 40, ">chrY", "G" * 60, ">none"]
TARGETS = ["track x", "#c", "", "chr2\t990\t1000\ta\r", "chr2\t1000\t1005", "chr2\t7\t7", "chr2\t1499\t1600\tb", "chrZ\t0\t5", "CHR2\t0\t5", "chrX\t5\t9"]


def record(name, flag, contig, pos, mapq, n, mate="*\t0\t0", qual="I", group="r1"):
    return f"{name}\t{flag}\t{contig}\t{pos}\t{mapq}\t{f'{n}M' if pos else '*'}\t{mate}\t{'A' * n}\t{qual * n}\tRG:Z:{group}"


SAM = ["@HD\tVN:1.6", "@SQ\tSN:chr2\tLN:1500", "@SQ\tLN:8\tSN:chr10", "@SQ\tLN:5", "@SQ\tSN:chrX\tM5:0", "@SQ\tSN:chr2\tLN:1400",
       "@RG\tID:r1\tSM:s1\tLB:l1\tPU:FC.1", "@RG\tID:r2\tPU:FC.2\tSM:s2",
       record("p1", 99, "chr2", 991, 60, 20, "=\t1091\t120"), record("p1", 147, "chr2", 1091, 60, 20, "=\t991\t-120"),
       record("p2", 99, "chr2", 991, 60, 20, "=\t1091\t120", "5"), record("p2", 147, "chr2", 1091, 60, 20, "=\t991\t-120", "5"),
       record("q1", 0, "chrY", 1, 20, 10), record("q1", 0, "chrY", 1, 20, 10), record("q2", 0, "chrX", 1, 19, 10, group="r2"),
       record("u", 4, "*", 0, 0, 10, group="r2"), record("x", 0, "chrZ", 1, 60, 10)]


def site(contig, pos, ref, alts, gt, ad=".", gq=50, end=None):
    alleles = len(alts.split(",")) + 1
    pl = ",".join("0" * (alleles * (alleles + 1) // 2))
    return f"{contig}\t{pos}\t.\t{ref}\t{alts}\t.\t.\t{f'END={end}' if end else '.'}\tGT:AD:DP:GQ:PL\t{gt}:{ad}:9:{gq}:{pl}"


GVCF = ["##fileformat=VCFv4.2", "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\ts1",
        site("chr10", 1, "A", "<NON_REF>", "0/0", gq=5, end=3), site("chr10", 3, "C", "<NON_REF>", "0/0", gq=5, end=5),
        site("chr2", 11, "A", "C,<NON_REF>", "0/1", "5,4,0"), site("chr2", 21, "A", "C,G,<NON_REF>", "1/2", "0,3,4,0"),
        site("chr2", 30, "A", "<NON_REF>", "0/0", "9,0", 25, 1500),
        site("chrX", 5, "C", "T,<NON_REF>", "1/1", "0,7,0"), site("chrX", 7, "C", "<NON_REF>", "0/0", "8,1", 5), site("chrZ", 1, "C", "T", "0/1", "1,1")]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small"))
    lines = lambda texts: [(i, t) for i, t in enumerate(texts)]
    fastq = ["@I:1:FC:1:1:1:1 1:N:0:A", "ACGT", "+", "IIII"]
    tables = {
        "genome_fasta": (lines(GENOME), "line_id long, line string"), "interval_lines": (lines(TARGETS), "line_id long, line string"),
        "sam_lines": ([(i, "f", t) for i, t in enumerate(SAM)], "line_id long, file string, line string"),
        "gvcf_lines": ([(i, "g", t) for i, t in enumerate(GVCF)], "line_id long, file string, line string"),
        "fastq_lines": ([(i, "a1", i + 1, t) for i, t in enumerate(fastq)], "line_id long, file string, line_no long, line string"),
        "sample_sheet": ([(1, "s1", "l1", 1, "FC", "a1", "a2", "ILLUMINA"), (2, "s2", "l9", 2, "FC", "b1", "b2", "ILLUMINA")],
                         "entry_id long, sample string, library string, lane int, flowcell string, r1_file string, r2_file string, platform string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def held(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=lambda r: [(x is None, x) for x in r])


def test_headers_and_targets(spark, root):
    assert held(alignments.seqdict_read(spark, root), "file", "contig_idx", "contig", "length") == [
        ("f", 0, "chr2", 1400), ("f", 1, "chr10", 8), ("f", 2, "chrX", None)]
    assert held(coverage.bed_read(spark, root), "tile_id", "contig", "start", "end", "name") == [
        (0, "chr2", 990, 1000, "a"), (1, "chr2", 1000, 1005, None), (2, "chr2", 7, 7, None), (3, "chr2", 1499, 1600, "b"),
        (4, "chrZ", 0, 5, None), (5, "CHR2", 0, 5, None), (6, "chrX", 5, 9, None)]
    assert held(coverage.interval_normalize(spark, root), "target_id", "contig", "contig_idx", "start", "end", "n_targets") == [
        (0, "chr2", 0, 990, 1005, 2), (1, "chr2", 0, 1499, 1500, 1), (2, "chrX", 2, 5, 9, 1)]
    assert held(reference.fasta_anomalies(spark, root), "contig", "uneven_wrap", "has_cr", "empty", "lower_bases", "n_bases") == [
        ("chr10", True, True, False, 7, 1), ("chr2", False, False, False, 0, 10), ("chrX", False, False, False, 0, 0),
        ("chrY", False, False, False, 0, 0), ("none", False, False, True, 0, 0)]


def test_alignment_records(spark, root):
    assert held(alignments.mapq_filter(spark, root), "name", "flag") == [("p1", 99), ("p1", 147), ("p2", 99), ("p2", 147), ("q1", 0), ("x", 0)]
    assert held(alignments.sample_filter(spark, root, "s2"), "name", "flag") == [("q2", 0), ("u", 4)]
    assert held(alignments.insert_size_histogram(spark, root), "sample", "library", "insert_size", "n") == [("s1", "l1", 120, 2)]
    counts = {(s, c): (m, q) for s, c, m, q in held(alignments.reads_per_contig(spark, root), "sample", "contig", "mapped", "mapq20")}
    assert len(counts) == 10 and {k: v for k, v in counts.items() if v != (0, 0)} == {
        ("s1", "chr2"): (4, 4), ("s1", "chrY"): (1, 1), ("s2", "chrX"): (1, 0)}
    assert held(alignments.interval_overlap(spark, root, window_kb=1), "name", "flag", "tile_id") == [
        ("p1", 99, 0), ("p1", 99, 1), ("p1", 147, 1), ("p2", 99, 0), ("p2", 99, 1), ("p2", 147, 1), ("q1", 0, 4), ("q2", 0, 3)]
    assert held(alignments.duplicate_rate_by_library(spark, root), "sample", "library", "records", "pairs", "singles", "dup_records",
                "dup_pairs", "dup_fraction") == [("s1", "l1", 6, 2, 2, 2, 1, 1 / 3)]


def test_coverage_of_windows_and_targets(spark, root):
    windows = held(coverage.coverage_by_window(spark, root, window_kb=1), "sample", "tile_id", "bases", "covered", "mean_depth")
    assert [w for w in windows if w[2]] == [("s1", 0, 10, 10, 0.01), ("s1", 1, 30, 30, 0.06), ("s1", 4, 10, 10, 10 / 60)]
    assert {w[:2] for w in windows} >= {(s, t) for s in ("s1", "s2") for t in range(5)}
    assert held(coverage.target_coverage(spark, root, min_depth=1), "sample", "target_id", "mean_depth", "pct20") == [
        ("s1", 0, 1.0, 1.0), ("s1", 1, 0.0, 0.0), ("s1", 2, 0.0, 0.0), ("s2", 0, 0.0, 0.0), ("s2", 1, 0.0, 0.0), ("s2", 2, 0.0, 0.0)]


def test_gvcf_records(spark, root):
    variants = [("chr2", 10), ("chr2", 20), ("chrX", 4)]
    kept = lambda mode: held(gvcf.output_mode(spark, root, mode), "contig", "pos")
    assert kept("variants_only") == variants
    assert kept("all_confident") == sorted([*variants, ("chr2", 29)]) and kept("all_active") == sorted([*variants, ("chrX", 6)])
    with pytest.raises(ValueError):
        kept("other")
    assert held(gvcf.split_multiallelic(spark, root), "contig", "pos", "alt", "allele_index", "copies", "ad_ref", "ad_alt", "multiallelic") == [
        ("chr2", 10, "C", 1, 1, 5, 4, False), ("chr2", 20, "C", 1, 1, 0, 3, True), ("chr2", 20, "G", 2, 1, 0, 4, True), ("chrX", 4, "T", 1, 2, 0, 7, False)]
    density = held(gvcf.variant_density_by_window(spark, root, window_kb=1), "sample", "tile_id", "variants", "het")
    assert [d for d in density if d[2]] == [("s1", 0, 2, 2), ("s1", 3, 1, 0)] and len(density) >= 5
    assert held(gvcf.dict_order(spark, root), "rank", "contig", "pos") == [
        (0, "chr2", 10), (1, "chr2", 20), (2, "chr2", 29), (3, "chr10", 0), (4, "chr10", 2), (5, "chrX", 4), (6, "chrX", 6)]
    assert held(gvcf.gvcf_coverage_check(spark, root), "contig", "records", "overlap_bases", "uncovered_bases") == [
        ("chr10", 2, 1, 3), ("chr2", 3, 0, 17), ("chrX", 2, 0, 98), ("chrY", 0, 0, 60), ("none", 0, 0, 0)]
    assert held(gvcf.sex_check_metrics(spark, root), "sample", "x_variants", "x_het_rate", "y_reads", "y_per_million") == [
        ("s1", 1, 0.0, 1, 1e6 / 6), ("s2", 0, None, 0, None)]
    matrix = {(r.contig, r.pos): (r.alts, r.gts) for r in gvcf.genotype_matrix(spark, root).collect()}
    assert set(matrix) == set(variants) and matrix["chr2", 10] == (["C"], {"s1": "0/1"}) and matrix["chrX", 4] == (["T"], {"s1": "1/1"})


def test_lanes_and_samples(spark, root):
    assert held(reads.read_group_audit(spark, root), "sample", "library", "lane", "rg_found", "lb_matches", "header_matches") == [
        ("s1", "l1", 1, True, True, True), ("s2", "l9", 2, True, False, False)]
    assert held(ledger.cohort_completeness(spark, root), "sample", "in_sheet", "has_alignments", "has_gvcf") == [
        ("s1", True, True, True), ("s2", True, True, False)]
