"""Read-level operators: mate pairing, read groups, poly-G and adapter
trimming, pair filtering, QC figures, trimmed FASTQ text and read k-mers.

Everything is a column expression over one read or pair, except the adapter
overlap search, whose O(L^2) mismatch counts per pair run as a vectorised
pandas UDF (numpy over all pairs of an Arrow batch) - the one place where built-in
higher-order functions would be interpreted element by element.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varloom.functions import seq as sq
from varloom.operators.ordered import DEFAULT_BLOCK, dense_index

LANE = ["sample", "library", "lane"]


def lane_reads(lanes: DataFrame, reads: DataFrame, which: str) -> DataFrame:
    """Records of each lane's R1 ('r1') or R2 ('r2') file, keyed by lane and ordinal."""
    files = lanes.select(*LANE, F.col(f"{which}_file").alias("_file"))
    return reads.join(F.broadcast(files), reads["file"] == files["_file"]).drop("_file")


def pair_mates(lanes: DataFrame, reads: DataFrame) -> DataFrame:
    """R1 and R2 records of each lane matched on ordinal (full outer): sample,
    library, lane, ordinal, r1_name, r2_name, status and both mates' seq/qual/
    header. Names are compared without a trailing '/1' or '/2'."""
    cols = ["name", "seq", "qual", "header"]
    r1 = lane_reads(lanes, reads, "r1").select(*LANE, "ordinal", *[F.col(c).alias(f"r1_{c}") for c in cols])
    r2 = lane_reads(lanes, reads, "r2").select(*LANE, "ordinal", *[F.col(c).alias(f"r2_{c}") for c in cols])
    p = r1.join(r2, LANE + ["ordinal"], "full")

    def strip(c: Column) -> Column:
        return F.regexp_replace(c, "/[12]$", "")

    status = (
        F.when(F.col("r2_name").isNull(), "orphan_r1")
        .when(F.col("r1_name").isNull(), "orphan_r2")
        .when(strip(F.col("r1_name")) != strip(F.col("r2_name")), "name_mismatch")
        .otherwise("ok")
    )
    return p.withColumn("status", status)


def pair_report(pairs: DataFrame) -> DataFrame:
    """Per lane: pairs, orphans of each side and name mismatches."""
    return pairs.groupBy(*LANE).agg(
        F.sum((F.col("status") == "ok").cast("bigint")).alias("ok"),
        F.sum((F.col("status") == "orphan_r1").cast("bigint")).alias("orphan_r1"),
        F.sum((F.col("status") == "orphan_r2").cast("bigint")).alias("orphan_r2"),
        F.sum((F.col("status") == "name_mismatch").cast("bigint")).alias("name_mismatch"),
    )


def read_groups(lanes: DataFrame, fastq_lines: DataFrame) -> DataFrame:
    """Read group of each lane from line 1 of its R1 file: ID = first four
    ':'-fields of the trimmed header joined by '_' with '@' removed, SM = sample,
    LB = ID_sample, PL = ILLUMINA."""
    first = fastq_lines.filter(F.col("line_no") == 1).select(F.col("file").alias("_f"), sq.stripped("line").alias("header"))
    j = lanes.join(first, lanes["r1_file"] == first["_f"])
    rg_id = F.replace(F.array_join(F.slice(F.split("header", ":"), 1, 4), "_"), F.lit("@"), F.lit(""))
    out = j.select(*LANE, "header", rg_id.alias("rg_id"), F.col("sample").alias("sm"))
    out = out.withColumn("lb", F.concat(F.col("rg_id"), F.lit("_"), F.col("sample"))).withColumn("pl", F.lit("ILLUMINA"))
    return out.withColumn(
        "rg_line",
        F.concat(F.lit("@RG\tID:"), F.col("rg_id"), F.lit("\tSM:"), F.col("sm"), F.lit("\tLB:"), F.col("lb"),
                 F.lit("\tPL:"), F.col("pl")),
    )


def read_group_audit(lanes: DataFrame, fastq_lines: DataFrame, sam_rg: DataFrame) -> DataFrame:
    """Per lane: an aligned read group with SM = sample and PU = flowcell.lane
    exists (rg_found), one of those has LB = library (lb_matches), and the R1
    file's first header carries the lane's flowcell and lane (header_matches)."""
    pu = F.concat(F.col("flowcell"), F.lit("."), F.col("lane").cast("string"))
    l = lanes.withColumn("_pu", pu)
    rg = sam_rg.select(F.col("sm").alias("_sm"), F.col("pu").alias("_rpu"), F.col("lb").alias("_lb"))
    found = l.join(rg, (l["sample"] == rg["_sm"]) & (l["_pu"] == rg["_rpu"]), "left").groupBy(*LANE).agg(
        F.max(F.col("_sm").isNotNull()).alias("rg_found"),
        F.coalesce(F.max(F.col("_lb") == F.col("library")), F.lit(False)).alias("lb_matches"),
    )
    first = fastq_lines.filter(F.col("line_no") == 1).select(F.col("file").alias("_f"), F.split("line", ":").alias("_h"))
    hm = l.join(first, l["r1_file"] == first["_f"], "left").select(
        *LANE,
        F.coalesce(
            (F.size("_h") >= 4) & (F.get("_h", 2) == F.col("flowcell")) & (F.get("_h", 3) == F.col("lane").cast("string")),
            F.lit(False),
        ).alias("header_matches"),
    )
    return found.join(hm, LANE).select(*LANE, "rg_found", "lb_matches", "header_matches")


def poly_g_length(seq: Column) -> Column:
    """Length of the run of upper-case 'G' at the end of seq."""
    return F.length(seq) - F.length(F.regexp_replace(seq, "G+$", ""))


def trim_poly_g(seq: Column, qual: Column, min_len: int = 10):
    """(seq, qual, trimmed) with a trailing G run of at least min_len removed."""
    k = poly_g_length(seq)
    cut = k >= int(min_len)
    keep = F.length(seq) - k
    return (
        F.when(cut, F.substring(seq, 1, keep)).otherwise(seq),
        F.when(cut, F.substring(qual, 1, keep)).otherwise(qual),
        F.when(cut, k).otherwise(0).cast("int"),
    )


_COMPLEMENT = bytes.maketrans(b"ACGT", b"TGCA")


def overlap_inserts(r1: list, r2: list, min_overlap: int = 30, max_mismatch: int = 5, max_rate: float = 0.2) -> np.ndarray:
    """Insert length of every pair of mates (see `adapter_insert`), 0 where there is none.

    Pairs whose shorter mates are equally long are compared at once, for one
    insert length after the other from the longest, until each has its own."""
    found = np.zeros(len(r1), np.int32)
    by_length: dict[int, list[int]] = {}
    for i, (x, y) in enumerate(zip(r1, r2)):
        if x is not None and y is not None:
            by_length.setdefault(min(len(x), len(y)), []).append(i)
    for length, rows in by_length.items():
        bases = lambda reads: b"".join(reads[i][:length].encode("ascii", "replace") for i in rows).upper()
        matrix = lambda data: np.frombuffer(data, np.uint8).reshape(len(rows), length)
        if length < min_overlap:
            continue
        left, other, open_rows = matrix(bases(r1)), matrix(bases(r2).translate(_COMPLEMENT)), np.array(rows)
        for n in range(length, min_overlap - 1, -1):
            unlike = np.count_nonzero(left[:, :n] != other[:, n - 1 :: -1], axis=1)
            fits = unlike <= min(max_mismatch, int(max_rate * n))
            if fits.any():
                found[open_rows[fits]] = n
                left, other, open_rows = left[~fits], other[~fits], open_rows[~fits]
            if not len(open_rows):
                break
    return found


@F.pandas_udf(T.IntegerType())
def _overlap_insert(r1: pd.Series, r2: pd.Series) -> pd.Series:
    found = pd.Series(overlap_inserts(r1.tolist(), r2.tolist()), dtype="Int32")
    return found.where(found > 0)


def adapter_insert(r1_seq: Column, r2_seq: Column) -> Column:
    """Largest n in [30, L] (L = shorter mate) where r1[:n] and the reverse
    complement of r2[:n] differ at no more than min(5, floor(0.2 n)) positions;
    null when there is none."""
    return _overlap_insert(r1_seq, r2_seq)


def trim_adapters(pairs: DataFrame) -> DataFrame:
    """Cut both mates (and qualities) to the insert length n when n < L;
    `insert` is n then, null otherwise."""
    n = adapter_insert(F.col("r1_seq"), F.col("r2_seq"))
    p = pairs.withColumn("_n", n).withColumn("_L", F.least(F.length("r1_seq"), F.length("r2_seq")))
    cut = F.col("_n").isNotNull() & (F.col("_n") < F.col("_L"))
    for m in ("r1", "r2"):
        for part in ("seq", "qual"):
            c = f"{m}_{part}"
            p = p.withColumn(c, F.when(cut, F.substring(F.col(c), 1, F.col("_n"))).otherwise(F.col(c)))
    return p.withColumn("insert", F.when(cut, F.col("_n")).cast("int")).drop("_n", "_L")


FAILURES = ("too_short", "too_many_n", "low_quality")  # filter tests, in the order they are judged


def mate_failure(seq: Column, qual: Column) -> Column:
    """1-based rank in FAILURES of the first test a mate fails: too_short
    (< 15 bases), too_many_n (> 5 N), low_quality (> 40 % of bases under Q15);
    null when it passes."""
    low = sq.count_quality_below(qual, 15)
    return (
        F.when(F.length(seq) < 15, 1)
        .when(sq.count_chars(seq, "[Nn]") > 5, 2)
        .when(low > 0.4 * F.length(seq), 3)
    )


def filter_decision(pairs: DataFrame) -> DataFrame:
    """keep and reason (first of too_short, too_many_n, low_quality failed by either mate).

    Each mate's verdict appears once in the expression (the earlier failure
    of the two is their least rank), so predicates on keep stay small when
    the optimizer substitutes them into a filter.
    """
    rank = F.least(mate_failure(F.col("r1_seq"), F.col("r1_qual")), mate_failure(F.col("r2_seq"), F.col("r2_qual")))
    p = pairs.withColumn("_rank", rank)
    reason = F.lit(None).cast("string")
    for i, r in reversed(list(enumerate(FAILURES, start=1))):
        reason = F.when(F.col("_rank") == i, F.lit(r)).otherwise(reason)
    return p.withColumn("reason", reason).withColumn("keep", F.col("_rank").isNull()).drop("_rank")


def trim_pairs(pairs: DataFrame, min_poly_g: int = 10) -> DataFrame:
    """Poly-G trim each mate, adapter trim the pair, then decide on the trimmed mates."""
    p = pairs.filter(F.col("status") == "ok")
    for m in ("r1", "r2"):
        # the run length is computed once and referenced by the cuts of seq and qual
        p = p.withColumn(f"_g_{m}", poly_g_length(F.col(f"{m}_seq")))
        k = F.col(f"_g_{m}")
        cut = k >= int(min_poly_g)
        keep = F.length(f"{m}_seq") - k
        p = p.withColumn(f"{m}_qual", F.when(cut, F.substring(f"{m}_qual", F.lit(1), keep)).otherwise(F.col(f"{m}_qual")))
        p = p.withColumn(f"{m}_seq", F.when(cut, F.substring(f"{m}_seq", F.lit(1), keep)).otherwise(F.col(f"{m}_seq")))
    return filter_decision(trim_adapters(p.drop("_g_r1", "_g_r2")))


def qc_figures(mates: DataFrame, group_cols) -> DataFrame:
    """reads, bases, q20/q30 rates, GC rate and mean length of mates (seq, qual)."""
    m = mates.select(
        *group_cols, F.length("seq").alias("_len"),
        sq.count_quality_at_least(F.col("qual"), 20).alias("_q20"),
        sq.count_quality_at_least(F.col("qual"), 30).alias("_q30"),
        sq.count_chars(F.col("seq"), "[GCgc]").alias("_gc"),
    )
    agg = m.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("reads"), F.sum("_len").alias("bases"), F.sum("_q20").alias("_q20"),
        F.sum("_q30").alias("_q30"), F.sum("_gc").alias("_gc"),
    )

    def rate(c: str) -> Column:
        return F.when(F.col("bases") > 0, F.col(c) / F.col("bases"))

    return agg.select(
        *group_cols, F.col("reads").cast("bigint"), F.col("bases").cast("bigint"), rate("_q20").alias("q20_rate"),
        rate("_q30").alias("q30_rate"), rate("_gc").alias("gc_rate"),
        F.when(F.col("reads") > 0, F.col("bases") / F.col("reads")).alias("mean_length"),
    )


def trimmed_fastq_lines(kept: DataFrame, lanes: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """FASTQ text of kept pairs per lane: file = <r?_file>.trimmed.gz, line_no
    (1-based, pairs in ordinal order), line."""
    files = lanes.select(*LANE, "r1_file", "r2_file")
    k = dense_index(kept.join(files, LANE), ["ordinal"], group_cols=LANE,
                    block=F.expr(f"ordinal div {int(block_size)}"), out_col="_rank")
    out = None
    for m in ("r1", "r2"):
        rec = k.select(
            F.concat(F.col(f"{m}_file"), F.lit(".trimmed.gz")).alias("file"),
            F.col("_rank"),
            F.array(F.col(f"{m}_header"), F.col(f"{m}_seq"), F.lit("+"), F.col(f"{m}_qual")).alias("_lines"),
        ).select("file", "_rank", F.posexplode("_lines").alias("_slot", "line"))
        rec = rec.select("file", (F.col("_rank") * 4 + F.col("_slot") + 1).cast("bigint").alias("line_no"), "line")
        out = rec if out is None else out.unionByName(rec)
    return out


def read_kmers(reads: DataFrame, k: int = 21, group_cols=("sample",)) -> DataFrame:
    """Canonical k-mers of reads (upper-cased; k-mers with characters other
    than A, C, G, T skipped): group columns + kmer, one row per occurrence."""
    up = reads.select(*group_cols, F.upper("seq").alias("_s")).withColumn("_rc", sq.revcomp(F.col("_s")))
    kmers = up.select(
        *group_cols, "_s", "_rc", F.explode(F.sequence(F.lit(0), F.length("_s") - k)).alias("_i")
    ).filter(F.length("_s") >= k)
    fwd = F.substring(F.col("_s"), F.col("_i") + 1, k)
    rev = F.substring(F.col("_rc"), F.length("_s") - F.col("_i") - k + 1, k)
    out = kmers.select(*group_cols, fwd.alias("_f"), rev.alias("_r")).filter(~F.col("_f").rlike("[^ACGT]"))
    return out.select(*group_cols, F.least("_f", "_r").alias("kmer"))


def kmer_spectrum(kmers: DataFrame, group_cols=("sample",)) -> DataFrame:
    """(group, multiplicity, n_kmers): distinct k-mers seen exactly that many times."""
    per = kmers.groupBy(*group_cols, "kmer").agg(F.count(F.lit(1)).alias("multiplicity"))
    return per.groupBy(*group_cols, "multiplicity").agg(F.count(F.lit(1)).alias("n_kmers"))


def distinct_kmers(kmers: DataFrame, group_cols=("sample",), rsd: float = 0.004) -> DataFrame:
    """HyperLogLog++ estimate of distinct k-mers per group (relative standard
    deviation `rsd`, so 2 % is several standard deviations)."""
    return kmers.groupBy(*group_cols).agg(
        F.approx_count_distinct("kmer", rsd=rsd).cast("double").alias("distinct_kmers")
    )
