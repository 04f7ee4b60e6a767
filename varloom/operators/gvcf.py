"""Operators on per-sample gVCF records (see `varloom.sources.vcf.read_gvcf`).

Records are restricted to genome contigs by a join with the contig table
(bounded by the reference assembly, broadcast), ordered work uses block-wise
scans per (sample, contig), and per-sample summaries are partial aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.operators import intervals
from varloom.operators.coverage import interval_depth
from varloom.operators.ordered import DEFAULT_BLOCK, dense_index, ranked, running_totals, with_previous
from varloom.sources.vcf import gt_alleles, is_het, is_nocall, is_variant

BANDS = (20, 60)  # GQ band edges of hom-ref blocks: [0,20), [20,60), [60, inf)


def on_genome(recs: DataFrame, contigs: DataFrame) -> DataFrame:
    """Records whose contig is a genome contig (exact name), with contig_idx."""
    c = contigs.select(F.col("contig").alias("_c"), F.col("contig_idx").cast("int").alias("contig_idx"))
    return recs.join(F.broadcast(c), recs["contig"] == c["_c"], "inner").drop("_c")


def off_genome_counts(recs: DataFrame, contigs: DataFrame) -> DataFrame:
    """Records on contigs absent from the genome: sample, contig, records."""
    c = contigs.select(F.col("contig").alias("_c"))
    return recs.join(F.broadcast(c), recs["contig"] == c["_c"], "left_anti").groupBy("sample", "contig").agg(
        F.count(F.lit(1)).alias("records")
    )


def output_mode(recs: DataFrame, mode: str) -> DataFrame:
    """'variants_only': records with a called alternate allele; 'all_confident':
    those plus hom-ref records ('0/0') with GQ >= 20; 'all_active': variants
    plus records where reads show another allele than the reference."""
    if mode == "variants_only":
        return recs.filter(is_variant(F.col("gt")))
    if mode == "all_confident":
        return recs.filter(is_variant(F.col("gt")) | ((F.col("gt") == "0/0") & (F.col("gq") >= 20)))
    if mode == "all_active":
        seen = F.exists(F.slice("ad", 2, F.greatest(F.size("ad"), F.lit(1))), lambda n: n > 0)
        return recs.filter(is_variant(F.col("gt")) | seen)
    raise ValueError(f"unknown output mode {mode!r}")


def kind(gt) -> F.Column:
    return F.when(gt == "0/0", "block").when(is_nocall(gt), "nocall").otherwise("variant")


def reband(recs: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Merge runs of adjacent hom-ref records (each starting where the previous
    ends) of one GQ band into blocks: sample, contig, pos, end, kind, gq,
    min_dp, n_records. Variants and no-calls pass through and break runs."""
    band = F.when(F.col("gq") < BANDS[0], 0).when(F.col("gq") < BANDS[1], 1).otherwise(2)
    r = recs.select(
        "sample", "contig", "pos", "end", kind(F.col("gt")).alias("kind"), "gq",
        F.coalesce(F.col("min_dp"), F.col("dp")).alias("min_dp"),
    ).withColumn("_band", band)
    blk = F.expr(f"pos div {int(block_size)}")
    r = with_previous(r, ["pos", "end"], ["end", "kind", "_band"], group_cols=["sample", "contig"], block=blk,
                      out_col="_prev")
    joins = (
        (F.col("kind") == "block") & F.col("_prev").isNotNull() & (F.col("_prev.kind") == "block")
        & (F.col("_prev.end") == F.col("pos")) & F.col("_prev._band").eqNullSafe(F.col("_band"))
    )
    r = r.withColumn("_new", (~F.coalesce(joins, F.lit(False))).cast("int"))
    r = running_totals(r, ["pos", "end"], {"_run": F.col("_new")}, group_cols=["sample", "contig"], block=blk,
                       inclusive=True)
    return r.groupBy("sample", "contig", "_run").agg(
        F.min("pos").alias("pos"), F.max("end").alias("end"), F.first("kind").alias("kind"),
        F.min("gq").alias("gq"), F.min("min_dp").alias("min_dp"), F.count(F.lit(1)).alias("n_records"),
    ).drop("_run")


def callable_regions(recs: DataFrame, min_gq: int = 20) -> DataFrame:
    """Maximal intervals per (sample, contig) covered by confident calls
    (genotype without '.', GQ >= min_gq); overlapping or adjacent pieces join."""
    ok = recs.filter(~is_nocall(F.col("gt")) & (F.col("gq") >= int(min_gq)) & (F.col("end") > F.col("pos")))
    iv = ok.select("sample", "contig", F.col("pos").alias("start"), "end")
    return intervals.merge_intervals(iv, ["sample", "contig"], touch=True).select("sample", "contig", "start", "end")


def variants(recs: DataFrame) -> DataFrame:
    return recs.filter(is_variant(F.col("gt")))


def real_alts(alt) -> F.Column:
    return F.filter(alt, lambda a: a != "<NON_REF>")


def split_multiallelic(recs: DataFrame) -> DataFrame:
    """One row per variant record and alternate allele (other than <NON_REF>)."""
    v = variants(recs).select(
        "sample", "contig", "pos", "gt", "ad", F.posexplode("alt").alias("_i", "alt"),
        (F.size(real_alts(F.col("alt"))) > 1).alias("multiallelic"),
    ).filter(F.col("alt") != "<NON_REF>")
    idx = (F.col("_i") + 1).cast("int")
    return v.select(
        "sample", "contig", "pos", "alt", idx.alias("allele_index"),
        F.size(F.filter(gt_alleles(F.col("gt")), lambda a: a == idx.cast("string"))).cast("int").alias("copies"),
        F.get(F.col("ad"), 0).alias("ad_ref"), F.get(F.col("ad"), idx).alias("ad_alt"), "multiallelic",
    )


def variant_stats(recs: DataFrame, samples: DataFrame) -> DataFrame:
    """Per sample: variants, het, hom-alt, multi-allelic and Ts/Tv counts (zeros included)."""
    v = variants(recs)
    al = gt_alleles(F.col("gt"))
    ra = real_alts(F.col("alt"))
    pair = F.array_sort(F.array(F.upper("ref"), F.upper(F.get(ra, 0))))
    simple = (F.size(ra) == 1) & (F.length("ref") == 1) & (F.length(F.get(ra, 0)) == 1)
    ts = simple & ((pair == F.array(F.lit("A"), F.lit("G"))) | (pair == F.array(F.lit("C"), F.lit("T"))))
    per = v.groupBy("sample").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.sum(is_het(F.col("gt")).cast("bigint")).alias("n_het"),
        F.sum(((F.size(F.array_distinct(al)) == 1) & (F.get(al, 0) != "0") & (F.get(al, 0) != ".")).cast("bigint"))
        .alias("n_homalt"),
        F.sum((F.size(ra) > 1).cast("bigint")).alias("n_multiallelic"),
        F.sum(ts.cast("bigint")).alias("ts"),
        F.sum((simple & ~ts).cast("bigint")).alias("tv"),
    )
    out = samples.join(per, "sample", "left")

    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return out.select(
        "sample", z("n_variants"), z("n_het"), z("n_homalt"), z("n_multiallelic"), z("ts"), z("tv"),
        F.when(F.coalesce(F.col("tv"), F.lit(0)) > 0, F.col("ts") / F.col("tv")).alias("ts_tv"),
    )


def variant_density(recs: DataFrame, windows: DataFrame, samples: DataFrame, window_kb: int) -> DataFrame:
    """Per (sample, window), zeros included: variant calls and het calls."""
    size = intervals.window_size(window_kb)
    v = variants(recs).groupBy("sample", "contig", (F.col("pos") - F.col("pos") % size).alias("start")).agg(
        F.count(F.lit(1)).alias("variants"), F.sum(is_het(F.col("gt")).cast("bigint")).alias("het")
    )
    grid = samples.crossJoin(F.broadcast(windows.select("tile_id", "contig", "start")))
    out = grid.join(v, ["sample", "contig", "start"], "left")
    return out.select(
        "sample", "tile_id",
        F.coalesce(F.col("variants"), F.lit(0)).cast("bigint").alias("variants"),
        F.coalesce(F.col("het"), F.lit(0)).cast("bigint").alias("het"),
    )


def _ordered_index(recs: DataFrame, group_cols, block_size: int, out_col: str = "idx") -> DataFrame:
    blk = F.struct(F.col("contig_idx"), F.expr(f"pos div {int(block_size)}"))
    order = ["contig_idx", "pos"] + [c for c in ("sample",) if c not in group_cols]
    return dense_index(recs, order, group_cols=list(group_cols), block=blk, out_col=out_col)


def shard_fixed(recs: DataFrame, n: int = 500, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Per sample, consecutive shards of n variant records in (contig_idx, pos) order."""
    if int(n) < 1:
        raise ValueError("shard size must be at least 1")
    idx = _ordered_index(variants(recs), ["sample"], block_size)
    return idx.select("sample", "contig", "pos", F.expr(f"idx div {int(n)}").alias("shard"))


def shard_balanced(recs: DataFrame, k: int, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Per sample, k consecutive shards whose sizes differ by at most one (the
    first m mod k shards one larger); with m < k, m shards of one record."""
    if int(k) < 1:
        raise ValueError("number of shards must be at least 1")
    v = variants(recs)
    idx = _ordered_index(v, ["sample"], block_size)
    m = v.groupBy("sample").agg(F.count(F.lit(1)).alias("_m"))
    j = idx.join(m, "sample")
    q = F.expr(f"_m div {int(k)}")
    r = F.col("_m") % int(k)
    big = r * (q + 1)
    shard = F.when(F.col("idx") < big, F.expr(f"idx div (_m div {int(k)} + 1)")).otherwise(
        r + F.floor((F.col("idx") - big) / q)
    )
    return j.select("sample", "contig", "pos", shard.cast("bigint").alias("shard"))


def dict_order(recs: DataFrame) -> DataFrame:
    """Global 0-based rank of records by (contig_idx, pos, sample), from range partitions and their row counts."""
    return ranked(recs.select("contig_idx", "pos", "sample", "contig"), ["contig_idx", "pos", "sample"]).drop("contig_idx").select(
        "sample", "contig", "pos", "rank")


def coverage_check(recs: DataFrame, contigs: DataFrame, samples: DataFrame, chunks: DataFrame,
                   chunk: int = 4096) -> DataFrame:
    """Per (sample, genome contig), zeros included: records, positions covered
    by two or more records, and non-N genome positions no record covers."""
    counts = recs.groupBy("sample", "contig").agg(F.count(F.lit(1)).alias("records"))
    runs = interval_depth(recs.select("sample", "contig", F.col("pos").alias("start"), "end"), ["sample", "contig"])
    overlap = runs.filter(F.col("depth") >= 2).groupBy("sample", "contig").agg(
        F.sum(F.col("end") - F.col("start")).alias("overlap_bases")
    )
    # non-N bases of the genome inside covered runs, counted chunk by chunk
    pieces = runs.withColumn(
        "chunk", F.explode(F.sequence(F.expr(f"start div {chunk}"), F.expr(f"(end - 1) div {chunk}")))
    )
    cs = chunks.select(F.col("contig").alias("_cc"), F.col("chunk").alias("_ck"), F.col("seq"))
    pieces = pieces.join(cs, (pieces["contig"] == cs["_cc"]) & (pieces["chunk"] == cs["_ck"]))
    lo = F.greatest(F.col("start"), F.col("chunk") * chunk) - F.col("chunk") * chunk
    hi = F.least(F.col("end"), (F.col("chunk") + 1) * chunk) - F.col("chunk") * chunk
    part = F.substring(F.col("seq"), (lo + 1).cast("int"), (hi - lo).cast("int"))
    covered = pieces.groupBy("sample", "contig").agg(
        F.sum(F.length(F.regexp_replace(part, "[Nn]", ""))).alias("_cov_acgt")
    )
    genome = chunks.groupBy("contig").agg(F.sum(F.length(F.regexp_replace("seq", "[Nn]", ""))).alias("_acgt"))
    grid = samples.crossJoin(F.broadcast(contigs.select("contig")))
    out = (grid.join(counts, ["sample", "contig"], "left").join(overlap, ["sample", "contig"], "left")
           .join(covered, ["sample", "contig"], "left").join(F.broadcast(genome), "contig", "left"))
    return out.select(
        "sample", "contig",
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.col("overlap_bases"), F.lit(0)).cast("bigint").alias("overlap_bases"),
        (F.coalesce(F.col("_acgt"), F.lit(0)) - F.coalesce(F.col("_cov_acgt"), F.lit(0))).cast("bigint")
        .alias("uncovered_bases"),
    )


def export_lines(lines_meta: DataFrame, recs_text: DataFrame, contigs: DataFrame, file_samples: DataFrame,
                 block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Clean gVCF text per file: its '##' lines (without '##contig') in order,
    one '##contig' line per genome contig in dictionary order, the '#CHROM'
    line, then the distinct record lines on genome contigs by (contig_idx,
    POS). Returns sample, line_no, line."""
    meta = lines_meta.filter(F.col("line").startswith("##") & ~F.col("line").startswith("##contig")).select(
        "file", F.lit(0).alias("_sec"), F.col("line_id").alias("_k1"), F.lit(0).cast("bigint").alias("_k2"), "line"
    )
    contig_lines = file_samples.select("file").crossJoin(F.broadcast(contigs)).select(
        "file", F.lit(1).alias("_sec"), F.col("contig_idx").cast("bigint").alias("_k1"),
        F.lit(0).cast("bigint").alias("_k2"),
        F.concat(F.lit("##contig=<ID="), F.col("contig"), F.lit(",length="), F.col("length").cast("string"),
                 F.lit(">")).alias("line"),
    )
    chrom = lines_meta.filter(F.col("line").startswith("#CHROM")).groupBy("file").agg(
        F.min_by("line", "line_id").alias("line")
    ).select("file", F.lit(2).alias("_sec"), F.lit(0).cast("bigint").alias("_k1"),
             F.lit(0).cast("bigint").alias("_k2"), "line")
    body = recs_text.select(
        "file", F.lit(3).alias("_sec"), F.col("contig_idx").cast("bigint").alias("_k1"),
        (F.col("pos") + 1).alias("_k2"), "line",
    )
    allrows = meta.unionByName(contig_lines).unionByName(chrom).unionByName(body)
    blk = F.struct(F.col("_sec"), F.col("_k1"), F.expr(f"_k2 div {int(block_size)}"))
    numbered = dense_index(allrows, ["_sec", "_k1", "_k2", "line"], group_cols=["file"], block=blk,
                           out_col="line_no")
    fs = file_samples.withColumnRenamed("file", "_f")
    return numbered.join(fs, numbered["file"] == fs["_f"], "left").select(
        "sample", F.col("line_no").cast("bigint"), "line"
    )
