"""Writers and the cohort store: order round trips, idempotent import, pruning and VCF text."""

from __future__ import annotations

import glob
import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from varloom.jobs import common
from varloom.operators import joint
from varloom.sinks import files
from varloom.sources.cohort import read_cohort


def _parts(folder: str, pattern: str = "part-*") -> list[str]:
    return sorted(glob.glob(os.path.join(folder, pattern)))


def test_write_text_keeps_order_across_parts(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 5), rnd.randint(0, 10_000), f"line {i}") for i in range(3000)]
    rows += [(2, 7, "same key"), (2, 7, "same key")]  # repeated rows stay
    df = spark.createDataFrame(rows, "a int, b long, line string").repartition(7)
    out = tempfile.mkdtemp(prefix="varloom-text-")
    files.write_text(df, os.path.join(out, "t"), ["a", "b"])
    got = []
    for p in _parts(os.path.join(out, "t")):
        with open(p) as fh:
            got += fh.read().splitlines()
    by_line = {}
    for a, b, line in rows:
        by_line.setdefault(line, (a, b))
    keys = [by_line[x] for x in got]
    assert len(got) == len(rows) and keys == sorted(keys)


def test_write_text_one_folder_per_file(spark):
    df = spark.createDataFrame([("s1", 2, "b"), ("s2", 1, "x"), ("s1", 1, "a")], "sample string, k int, line string")
    out = os.path.join(tempfile.mkdtemp(prefix="varloom-text-"), "t")
    files.write_text(df, out, ["k"], file_col="sample")
    text = {}
    for s in ("s1", "s2"):
        text[s] = "".join(open(p).read() for p in _parts(os.path.join(out, f"sample={s}")))
    assert text == {"s1": "a\nb\n", "s2": "x\n"}


def test_write_alignments_in_coordinate_order(spark, sf0001):
    aln = common.marked_alignments(spark, sf0001)
    contigs = common.contigs(spark, sf0001)
    out = os.path.join(tempfile.mkdtemp(prefix="varloom-aln-"), "a")
    files.write_alignments(aln, contigs, out)
    back = spark.read.parquet(out)
    assert back.count() == aln.count()
    for folder in glob.glob(os.path.join(out, "sample=*")):
        keys = []
        for p in _parts(folder):
            t = pq.read_table(p, columns=["contig_idx", "pos", "name", "mate"]).to_pylist()
            keys += [(r["contig_idx"], -1 if r["pos"] is None else r["pos"], r["name"], r["mate"]) for r in t]
        assert keys == sorted(keys)


def test_import_cohort_is_idempotent_and_pruned(spark):
    recs = spark.createDataFrame(
        [("s1", "c1", 0, 5), ("s1", "c2", 3, 1), ("s2", "c1", 0, 7), ("s2", "c1", 9, 2)],
        "sample string, contig string, pos long, dp int",
    )
    path = os.path.join(tempfile.mkdtemp(prefix="varloom-cohort-"), "store")
    assert files.import_cohort(spark, recs, path).count() == 4
    assert files.import_cohort(spark, recs, path).count() == 0
    assert read_cohort(spark, path).count() == 4
    s3 = spark.createDataFrame([("s3", "c2", 4, 3)], "sample string, contig string, pos long, dp int")
    files.import_cohort(spark, recs.unionByName(s3), path)
    assert read_cohort(spark, path).count() == 5
    c2 = read_cohort(spark, path, ["c2"])
    assert sorted((r.sample, r.pos) for r in c2.collect()) == [("s1", 3), ("s3", 4)]
    plan = spark._jvm.PythonSQLUtils.explainString(c2._jdf.queryExecution(), "formatted")
    (filters,) = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert "c2" in filters and "batch" in filters


def test_broken_import_is_completed_by_the_next(spark):
    rows = [(s, c, p, p % 7) for s in ("s1", "s2", "s3", "s4", "s5") for c in ("1", "02") for p in range(6)]
    recs = spark.createDataFrame(rows, "sample string, contig string, pos long, dp int")
    broken = recs.withColumn("dp", F.when((F.col("sample") == "s4") & (F.col("pos") == 5), F.raise_error(F.lit("disk lost")).cast("int"))
                             .otherwise(F.col("dp")))
    path = os.path.join(tempfile.mkdtemp(prefix="varloom-cohort-"), "store")
    files.import_cohort(spark, recs.where("sample < 's3'"), path, batch_size=1)
    with pytest.raises(Exception, match="disk lost"):
        files.import_cohort(spark, broken, path)
    assert {r.sample for r in read_cohort(spark, path).collect()} == {"s1", "s2"}
    for size in (2, 50):
        files.import_cohort(spark, recs, path, batch_size=size)
        assert sorted(map(tuple, read_cohort(spark, path).select("sample", "contig", "pos", "dp").collect())) == sorted(rows)
    assert read_cohort(spark, path, ["02"]).count() == 30


def test_vcf_lines(spark):
    rows = spark.createDataFrame(
        [("c2", 1, 4, "A", ["G"], [1], 4, [0.25], 9, 31.5, {"s2": ("0/1", 40, 5, [40, 0, 50]), "s1": ("0/0", 9, 4, None)}),
         ("c1", 0, 0, "C", ["T", "G"], [2, 1], 4, [0.5, 0.25], 12, 50.0, {"s2": ("1/2", None, None, None)})],
        "contig string, contig_idx int, pos long, ref string, alts array<string>, ac array<int>, an int, "
        "af array<double>, dp long, qual double, gts map<string,struct<gt:string,gq:int,dp:int,pl:array<int>>>",
    )
    samples = spark.createDataFrame([("s2",), ("s1",)], "sample string")
    contigs = spark.createDataFrame([("c1", 0, 10), ("c2", 1, 20)], "contig string, contig_idx int, length long")
    got = [r.line for r in joint.vcf_lines(rows, samples, contigs).orderBy("sec", "k1", "k2").collect()]
    assert got[0] == "##fileformat=VCFv4.2"
    assert got[len(joint.VCF_HEADER):len(joint.VCF_HEADER) + 2] == ["##contig=<ID=c1,length=10>",
                                                                   "##contig=<ID=c2,length=20>"]
    assert got[-3] == "\t".join(joint.VCF_FIXED + ("s1", "s2"))
    assert got[-2] == "c1\t1\t.\tC\tT,G\t50.00\t.\tAC=2,1;AN=4;AF=0.5000,0.2500;DP=12\tGT:GQ:DP:PL\t./.:.:.:.\t1/2:.:.:."
    assert got[-1] == "c2\t5\t.\tA\tG\t31.50\t.\tAC=1;AN=4;AF=0.2500;DP=9\tGT:GQ:DP:PL\t0/0:9:4:.\t0/1:40:5:40,0,50"


def test_reference_files_are_written_once(spark, sf0001):
    from varloom.jobs import reference
    from varloom.session import scratch_dir

    folder = scratch_dir(spark, "reference")
    reference.prepare_reference(spark, sf0001, folder=folder)
    outputs = {"genome.dict": reference.write_dict, "genome.fai": reference.write_fai, "windows.bed": reference.write_bed}
    local = folder.removeprefix("file:")
    for name, job in outputs.items():
        text = "".join(open(p).read() for p in _parts(os.path.join(local, name)))
        assert text.splitlines() == [r.line for r in job(spark, sf0001).orderBy("line_no").collect()] != []
    contigs = [f"{r.contig}\t0\t{r.length}" for r in common.contigs(spark, sf0001).orderBy("contig_idx").collect()]
    assert "".join(open(p).read() for p in _parts(os.path.join(local, "contigs.bed"))).splitlines() == contigs
    before = {p: os.stat(p).st_mtime_ns for p in _parts(local, "*/part-*")}
    reference.prepare_reference(spark, sf0001, folder=folder)
    assert before == {p: os.stat(p).st_mtime_ns for p in _parts(local, "*/part-*")}


def test_trimmed_libraries_are_written_once(spark, sf0001):
    import gzip
    from urllib.parse import unquote

    from varloom.jobs import reads
    from varloom.session import scratch_dir

    folder = scratch_dir(spark, "libraries")
    pairs = reads.trim_libraries(spark, sf0001, folder).count()
    want = {}
    for r in reads.write_trimmed(spark, sf0001).orderBy("file", "line_no").collect():
        want.setdefault(r.file, []).append(r.line)
    got = {}
    for p in _parts(folder.removeprefix("file:"), "fastq/file=*/part-*"):
        with gzip.open(p, "rt") as text:
            got.setdefault(unquote(os.path.basename(os.path.dirname(p)).removeprefix("file=")), []).extend(text.read().splitlines())
    assert got == want and sum(map(len, got.values())) == 8 * pairs
    report = spark.read.parquet(f"{folder}/qc").collect()
    assert sum(r.reads for r in report if r.stage == "after") == 2 * pairs
    assert len(report) == 2 * len({(r.sample, r.library) for r in report})
    reads.trim_libraries(spark, sf0001, folder)
    assert spark.read.text(f"{folder}/fastq").count() == 8 * pairs
