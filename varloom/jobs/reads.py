"""Read preparation, k-mer and placement jobs: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.operators import cycles, delivery, kmers
from varloom.operators import reads as rd
from varloom.session import scratch_dir, stored
from varloom.sinks import commits, files
from varloom.sources import fastq, sam
from varloom.jobs import common
from varloom.tables import Tables


def _lanes(t: Tables) -> DataFrame:
    return fastq.clean_sheet(t.sample_sheet, t.fastq_lines)


def _pairs(t: Tables) -> DataFrame:
    return rd.pair_mates(_lanes(t), fastq.read_fastq(t.fastq_lines, keep_header=True))


def fastq_reads(spark: SparkSession, root: str) -> DataFrame:
    """One record per four FASTQ lines (malformed records left out)."""
    return fastq.read_fastq(Tables(spark, root).fastq_lines)


def fastq_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Malformed FASTQ records of all read files, with their reason and lines."""
    t = Tables(spark, root)
    return fastq.quarantine(t.fastq_lines.unionByName(t.delivery_fastq_lines))


def accept_delivery(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every lane of the delivery with its status and the number of read pairs taken in.

    `store` (a new shared folder by default) gets the pairs of accepted lanes and,
    apart, the malformed records of held-back files. What it holds already is not added again."""
    t = Tables(spark, root)
    store, lines = store or scratch_dir(spark, "deliveries"), t.delivery_fastq_lines
    bad = stored(fastq.quarantine(lines), "malformed-reads")
    lanes = stored(delivery.judged_lanes(t.delivery_sheet, t.sample_sheet, lines, bad), "judged-lanes")
    judged, pairs = delivery.accepted(lanes, lines)
    commits.append_units(bad, f"{store}/quarantine", ["file"])
    commits.append_units(pairs, f"{store}/pairs", rd.LANE)
    return judged


def sheet_missing_files(spark: SparkSession, root: str) -> DataFrame:
    """Lanes of both sheets whose read files have not arrived, to be chased before trimming."""
    t = Tables(spark, root)
    return fastq.missing_files(t.sample_sheet.unionByName(t.delivery_sheet), t.fastq_lines.unionByName(t.delivery_fastq_lines))


def pair_report(spark: SparkSession, root: str) -> DataFrame:
    """Per sheet lane the numbers of sound pairs, orphans and mates that disagree in name."""
    t = Tables(spark, root)
    counts = rd.pair_report(_pairs(t))
    lanes = _lanes(t).select("sample", "library", "lane")
    return lanes.join(counts, lanes.columns, "left").fillna(0, ["ok", "orphan_r1", "orphan_r2", "name_mismatch"])


def sample_sheet_clean(spark: SparkSession, root: str) -> DataFrame:
    """Validated library lanes with their read-file record counts."""
    return _lanes(Tables(spark, root))


def pair_mates(spark: SparkSession, root: str) -> DataFrame:
    """R1/R2 records matched by ordinal per lane, with orphan and name checks."""
    return _pairs(Tables(spark, root)).select(
        "sample", "library", "lane", "ordinal", "r1_name", "r2_name", "status"
    )


def read_group(spark: SparkSession, root: str) -> DataFrame:
    """Read group of every lane from its first R1 header."""
    t = Tables(spark, root)
    return rd.read_groups(_lanes(t), t.fastq_lines)


def read_group_audit(spark: SparkSession, root: str) -> DataFrame:
    """Sheet lanes checked against aligned read groups and FASTQ headers."""
    t = Tables(spark, root)
    return rd.read_group_audit(_lanes(t), t.fastq_lines, sam.read_group_lines(t.sam_lines))


def polyg_trim(spark: SparkSession, root: str, min_len: int = 10) -> DataFrame:
    """Every read with a trailing poly-G run of at least min_len removed."""
    r = fastq_reads(spark, root)
    s, q, k = rd.trim_poly_g(F.col("seq"), F.col("qual"), min_len)
    return r.select("file", "ordinal", s.alias("seq"), q.alias("qual"), k.alias("trimmed"))


def adapter_trim(spark: SparkSession, root: str) -> DataFrame:
    """Pairs cut to their insert length where the mates overlap past the adapter."""
    p = _pairs(Tables(spark, root)).filter(F.col("status") == "ok")
    return rd.trim_adapters(p).select(
        "sample", "library", "lane", "ordinal", "r1_seq", "r1_qual", "r2_seq", "r2_qual", "insert"
    )


def read_filter(spark: SparkSession, root: str) -> DataFrame:
    """Keep/drop decision with reason for every raw pair."""
    p = _pairs(Tables(spark, root)).filter(F.col("status") == "ok")
    return rd.filter_decision(p).select("sample", "library", "lane", "ordinal", "keep", "reason")


def trimmed_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Kept pairs after poly-G trimming, adapter trimming and filtering (with headers)."""
    return common.stage_output(spark, root, "trimmed", lambda: rd.trim_pairs(_pairs(Tables(spark, root))).filter(F.col("keep")))


def trim_libraries(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Trimmed, filtered read pairs of every lane.

    `folder` (a new shared one by default) gets the trimmed FASTQ text of the
    lanes that it lacks, the quality report and the pair report, which counts
    orphans and mates that disagree in name."""
    folder = folder or scratch_dir(spark, "trimmed-libraries")
    write_trimmed(spark, root, f"{folder}/fastq")
    for name, report in (("qc", qc_report), ("pairs", pair_report)):
        if not files.finished(spark, f"{folder}/{name}"):
            report(spark, root).write.mode("overwrite").parquet(f"{folder}/{name}")
    return trimmed_pairs(spark, root).select(
        "sample", "library", "lane", "ordinal", F.col("r1_name").alias("name"),
        "r1_seq", "r1_qual", "r2_seq", "r2_qual",
    )


def qc_report(spark: SparkSession, root: str) -> DataFrame:
    """Per library read and base-quality figures before and after trimming. A
    library without reads at a stage has counts of 0 there and no rates."""
    t = Tables(spark, root)
    lanes = _lanes(t)
    reads = fastq.read_fastq(t.fastq_lines)
    sources = lanes.select("sample", "library", F.explode(F.array("r1_file", "r2_file")).alias("_f")).distinct()
    before = reads.join(sources, reads["file"] == sources["_f"]).select("sample", "library", "seq", "qual")
    mates = F.explode(F.array(*(F.struct(F.col(f"{m}_seq").alias("seq"), F.col(f"{m}_qual").alias("qual")) for m in ("r1", "r2"))))
    after = trimmed_pairs(spark, root).select("sample", "library", mates.alias("_m")).select("sample", "library", "_m.*")
    key = ["sample", "library", "stage"]
    figures = rd.qc_figures(before.withColumn("stage", F.lit("before")).unionByName(after.withColumn("stage", F.lit("after"))), key)
    every = lanes.select("sample", "library").distinct().withColumn("stage", F.explode(F.array(F.lit("before"), F.lit("after"))))
    return every.join(figures, key, "left").fillna(0, ["reads", "bases"])


def cycle_quality(spark: SparkSession, root: str) -> DataFrame:
    """Mean base quality and base composition per library and cycle, before and after trimming."""
    t = Tables(spark, root)
    files_of = F.explode(F.array(*(F.struct(F.lit(i).alias("mate"), F.col(f"r{i}_file").alias("_f")) for i in (1, 2))))
    sources = _lanes(t).select("sample", "library", files_of.alias("_s")).select("sample", "library", "_s.*").distinct()
    reads = fastq.read_fastq(t.fastq_lines)
    before = reads.join(sources, reads["file"] == sources["_f"]).select("sample", "library", "mate", "seq", "qual")
    mates = F.explode(F.array(*(F.struct(F.lit(i).alias("mate"), F.col(f"r{i}_seq").alias("seq"), F.col(f"r{i}_qual").alias("qual")) for i in (1, 2))))
    after = trimmed_pairs(spark, root).select("sample", "library", mates.alias("_m")).select("sample", "library", "_m.*")
    return cycles.cycle_figures(before.withColumn("stage", F.lit("before")).unionByName(after.withColumn("stage", F.lit("after"))))


def write_trimmed(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Trimmed FASTQ text, written gzipped to `path` with a folder per output
    file, in line order. Files that `path` already holds are left as they are."""
    lines = stored(rd.trimmed_fastq_lines(trimmed_pairs(spark, root), _lanes(Tables(spark, root))), "trimmed-lines")
    path = path or scratch_dir(spark, "trimmed-fastq")
    files.write_missing_files(lines, path, compression="gzip")
    return lines


def _sample_reads(t: Tables) -> DataFrame:
    lanes = _lanes(t)
    files = lanes.select("sample", F.explode(F.array("r1_file", "r2_file")).alias("_f")).distinct()
    reads = fastq.read_fastq(t.fastq_lines)
    return reads.join(files, reads["file"] == files["_f"]).select("sample", "seq")


def read_kmer_spectrum(spark: SparkSession, root: str, k: int = 21) -> DataFrame:
    """Per sample k-mer multiplicity histogram of raw reads."""
    return rd.kmer_spectrum(rd.read_kmers(_sample_reads(Tables(spark, root)), k))


def distinct_kmers_estimate(spark: SparkSession, root: str, k: int = 21) -> DataFrame:
    """Approximate distinct canonical k-mers per sample."""
    return rd.distinct_kmers(rd.read_kmers(_sample_reads(Tables(spark, root)), k))


def reference_kmer_counts(spark: SparkSession, root: str, k: int = 21, max_occ: int = 64) -> DataFrame:
    """Occurrences of every reference k-mer, with the repeat mark."""
    chunks = common.chunks(spark, root)
    return kmers.reference_kmer_counts(chunks, k, max_occ)


def _read_table(t: Tables) -> DataFrame:
    """All sheet reads with a unique id: sample, library, lane, file, ordinal, mate, name, seq, qual, header."""
    lanes = _lanes(t)
    reads = fastq.read_fastq(t.fastq_lines, keep_header=True)
    out = None
    for mate, which in ((1, "r1"), (2, "r2")):
        part = rd.lane_reads(lanes, reads, which).withColumn("mate", F.lit(mate))
        out = part if out is None else out.unionByName(part)
    return out.withColumn("read_id", F.struct("file", "ordinal"))


def kmer_place(spark: SparkSession, root: str) -> DataFrame:
    """Best seed-and-vote placement with mapping quality for every read."""
    t = Tables(spark, root)
    reads = _read_table(t)
    chunks = common.chunks(spark, root)
    placed = kmers.place_reads(reads.select("read_id", "seq"), chunks)
    return reads.select("read_id", "sample", "file", "ordinal", "mate", "name").join(placed, "read_id").drop("read_id")
