"""Fragments by allele, calls against a gVCF, and calls made anew: hand-made cases."""

from varloom.operators import comparison, joint

READS = "sample string, contig string, name string, strand string, pos long, cigar string, seq string, qual string"


def read(name, pos, seq, qual="I", sample="s"):
    return (sample, "c", name, "+", pos, f"{len(seq)}M", seq, qual * len(seq))


def test_each_fragment_counts_once(spark):
    reads = spark.createDataFrame([
        read("a", 4, "ttA"), read("a", 6, "A"), read("b", 6, "g"), read("c", 6, "G"), read("d", 6, "A"), read("d", 6, "G"),
        read("e", 6, "T"), read("f", 6, "N"), read("g", 6, "A", "*"), read("h", 6, "C", sample="t"), read("i", 6, "A", sample=None)], READS)
    sites = spark.createDataFrame([("c", 6, "a", ["G", "C"]), ("c", 5, "T", ["TA"]), ("c", 90, "T", ["A"])], "contig string, pos long, ref string, alts array<string>")
    got = comparison.allele_fragments(reads, sites, spark.createDataFrame([("s",), ("t",)], "sample string"))
    assert sorted(tuple(r)[1:] for r in got.collect()) == [
        (6, "s", "a", ["G", "C"], 1, [2, 0], 2, 1), (6, "t", "a", ["G", "C"], 0, [0, 1], 0, 0),
        (90, "s", "T", ["A"], 0, [0], 0, 0), (90, "t", "T", ["A"], 0, [0], 0, 0)]


def test_calls_are_compared_by_position(spark):
    likelihoods = spark.createDataFrame(
        [("s", "c", 1, "A", "C", "0/1"), ("s", "c", 2, "A", "C", "1/1"), ("s", "c", 3, "A", "G", "0/1"), ("s", "c", 4, "A", None, "0/0"),
         ("x", "c", 1, "A", "C", "0/1")], "sample string, contig string, pos long, ref string, alt string, gt string")
    recs = spark.createDataFrame(
        [("s", "c", 1, "a", ["c", "<NON_REF>"], "1|0"), ("s", "c", 2, "A", ["C"], "0/1"), ("s", "c", 4, "A", ["C"], "1/1"),
         ("s", "c", 5, "A", ["C"], "0/1"), ("s", "c", 6, "AT", ["A"], "0/1"), ("s", "c", 7, "A", ["C"], "./1"), ("s", "c", 3, "A", ["<NON_REF>"], "0/0")],
        "sample string, contig string, pos long, ref string, alt array<string>, gt string")
    got = comparison.compared_calls(likelihoods, recs, spark.createDataFrame([("s",), ("none",)], "sample string"))
    assert sorted(map(tuple, got.collect())) == [("none", 0, 0, 0, 0, 0, 0, 0, None, None), ("s", 3, 4, 1, 1, 1, 2, 1, 2 / 3, 0.5)]


def test_calls_rest_on_likelihoods_of_merged_alleles(spark):
    rec = lambda sample, pos, end, alt, gt, pl, ad=None: (sample, "c", 0, pos, end, "A", alt, gt, 50, 9, ad, pl)
    recs = spark.createDataFrame([
        rec("s", 5, 6, ["C", "<NON_REF>"], "0/1", [40, 0, 60, 70, 80, 90], [4, 5, 0]),
        rec("t", 5, 6, ["G", "<NON_REF>"], "1/1", [90, 30, 0, 95, 35, 99], [0, 9, 0]),
        rec("u", 0, 9, ["<NON_REF>"], "0/0", [0, 20, 200]), rec("v", 5, 6, ["C"], "0/1", [40, 0, 60], [1, 1]),
        rec("w", 0, 9, ["<NON_REF>"], "0/0", [0, 0, 0]), rec("x", 0, 9, ["<NON_REF>"], "0/0", [0, 20])],
        "sample string, contig string, contig_idx int, pos long, end long, ref string, alt array<string>, gt string, gq int, dp int, ad array<int>, pl array<int>")
    samples = spark.createDataFrame([(x,) for x in "stuvwxy"], "sample string")
    got = {r.sample: (r.alts, r.gt, r.gq, r.dp, r.pl) for r in joint.sample_calls(joint.site_join(recs, samples)).collect()}
    alts = ["G", "C"]  # by depth
    assert got == {
        # G stands for <NON_REF>: 0/0, 0/G, G/G, 0/C, G/C, C/C
        "s": (alts, "0/2", 40, 9, [40, 70, 90, 0, 80, 60]), "t": (alts, "1/1", 30, 9, [90, 30, 0, 95, 35, 99]),
        "u": (alts, "0/0", 20, 9, [0, 20, 200, 20, 200, 200]), "v": (alts, "./.", None, 9, None),
        "w": (alts, "./.", None, 9, None), "x": (alts, "./.", None, 9, None), "y": (alts, "./.", None, None, None)}


def test_positions_are_compared_without_sorting_them(spark):
    likelihoods = spark.createDataFrame([("s", "c", 1, "A", "C", "0/1")], "sample string, contig string, pos long, ref string, alt string, gt string")
    recs = spark.createDataFrame([("s", "c", 1, "A", ["C"], "0/0/1"), ("s", "c", 2, "A", ["C"], "1")],
                                 "sample string, contig string, pos long, ref string, alt array<string>, gt string")
    got = comparison.compared_calls(likelihoods, recs, spark.createDataFrame([("s",)], "sample string"))
    assert [tuple(r)[:7] for r in got.collect()] == [("s", 1, 2, 0, 1, 0, 1)]
    # the one sort left is that of the called SNVs of the gVCFs
    assert got._jdf.queryExecution().sparkPlan().toString().count("SortAggregate") <= 2
