"""Operators on alignment records (see `varloom.sources.sam.alignments`).

Record-level filters are plain predicates that push down; per-sample summaries
are partial aggregations; duplicate marking, ranking and depth capping use
aggregations and block-wise scans so that a hot position, contig or sample is
never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varloom.functions import cigar as cg
from varloom.functions import seq as sq
from varloom.operators.ordered import nsjoin, ranked
from varloom.session import stored


def bit(flag: str | Column, mask: int) -> Column:
    c = F.col(flag) if isinstance(flag, str) else flag
    return c.bitwiseAND(mask) != 0


def filter_mapq(aln: DataFrame, min_mapq: int = 20) -> DataFrame:
    """Records with mapq >= min_mapq, judged per record (a mate may go while its partner stays)."""
    return aln.filter(F.col("mapq") >= int(min_mapq))


def filter_sample(aln: DataFrame, sample: str) -> DataFrame:
    """Records whose read-group sample equals `sample` exactly."""
    return aln.filter(F.col("sample") == F.lit(sample))


def mapping_stats(aln: DataFrame) -> DataFrame:
    """Per-sample totals: mapped, both_mapped, proper, mapq20, secondary,
    supplementary, dup_flagged records and mean insert size."""
    mapped = ~bit("flag", 4)
    both = bit("flag", 1) & ~bit("flag", 4) & ~bit("flag", 8)
    insert_ok = bit("flag", 64) & both & (F.col("mate_contig") == F.col("contig")) & (F.col("tlen") != 0)
    def n(c: Column) -> Column:
        return F.sum(c.cast("bigint"))

    return aln.groupBy("sample").agg(
        F.count(F.lit(1)).alias("total"),
        n(mapped).alias("mapped"),
        n(both).alias("both_mapped"),
        n(bit("flag", 2)).alias("proper"),
        n(mapped & (F.col("mapq") >= 20)).alias("mapq20"),
        n(bit("flag", 256)).alias("secondary"),
        n(bit("flag", 2048)).alias("supplementary"),
        n(bit("flag", 1024)).alias("dup_flagged"),
        F.avg(F.when(insert_ok, F.abs("tlen"))).alias("mean_insert"),
    )


def insert_size_histogram(aln: DataFrame) -> DataFrame:
    """Per (sample, library, |tlen|) the number of first-mate records of pairs
    mapped to one contig with a non-zero template length."""
    ok = (
        bit("flag", 64) & ~bit("flag", 4) & ~bit("flag", 8)
        & (F.col("mate_contig") == F.col("contig")) & (F.col("tlen") != 0)
    )
    return (
        aln.filter(ok)
        .groupBy("sample", "library", F.abs("tlen").cast("bigint").alias("insert_size"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def reads_per_contig(aln: DataFrame, contigs: DataFrame) -> DataFrame:
    """Per (sample, genome contig), zeros included: mapped records and those with mapq >= 20."""
    counts = aln.filter(~bit("flag", 4) & F.col("sample").isNotNull()).groupBy("sample", "contig").agg(
        F.count(F.lit(1)).alias("mapped"), F.sum((F.col("mapq") >= 20).cast("bigint")).alias("mapq20")
    )
    samples = aln.filter(F.col("sample").isNotNull()).select("sample").distinct()
    # sample x contig grid: the contig table is bounded by the reference assembly
    grid = samples.crossJoin(F.broadcast(contigs.select("contig", "contig_idx", "length")))
    out = grid.join(counts, ["sample", "contig"], "left")
    return out.select(
        "sample", "contig", "contig_idx", "length",
        F.coalesce(F.col("mapped"), F.lit(0)).cast("bigint").alias("mapped"),
        F.coalesce(F.col("mapq20"), F.lit(0)).cast("bigint").alias("mapq20"),
    )


def with_contig_idx(aln: DataFrame, contigs: DataFrame) -> DataFrame:
    """Add contig_idx from the genome dictionary (null for unknown contigs)."""
    c = contigs.select(F.col("contig").alias("_c"), F.col("contig_idx"))
    return aln.join(F.broadcast(c), aln["contig"] == c["_c"], "left").drop("_c")


def coordinate_rank(aln: DataFrame, contigs: DataFrame, group_cols=("sample",)) -> DataFrame:
    """Add `rank`: 0-based order of each record within its sample by (genome
    contig order with unknown/absent contigs last, pos, name, mate).

    Ranks come from range partitions and their row counts (`ordered.ranked`), so
    any number of tasks share a sample, a deep position or its unmapped records.
    """
    keyed = with_contig_idx(aln, contigs).withColumn("_cidx", F.coalesce(F.col("contig_idx"), F.lit(1 << 30)))
    keyed = keyed.withColumn("_p", F.coalesce(F.col("pos"), F.lit(-1)))
    return ranked(keyed, ["_cidx", "_p", "name", "mate"], group_cols, "rank", few_groups=True).drop("_cidx", "_p")


def five_prime(aln: DataFrame) -> Column:
    """Unclipped 5' end: pos minus leading soft clip on '+', end - 1 plus trailing soft clip on '-'."""
    return F.when(F.col("strand") == "-", F.col("end") - 1 + cg.trailing_soft_clip(F.col("cigar"))).otherwise(
        F.col("pos") - cg.leading_soft_clip(F.col("cigar"))
    )


def mark_duplicates(kept: DataFrame) -> DataFrame:
    """Add is_dup to every kept record (mapping-quality filter already applied).

    A fragment is a read name within a sample. It is a pair if primary records of
    both mates are kept; secondary and supplementary records only take its flag. Pairs share a
    signature (sample, library, unordered pair of mate ends (contig, 5' end,
    strand)); per signature the fragment with the highest quality score (sum
    of base qualities >= 15), then the smallest name, stays unflagged. A single
    mate is a duplicate when a pair of its library has a mate end equal to its
    own; otherwise the best single per end stays unflagged.

    Winners are found with partial aggregations (min of (-score, name)) and
    joined back, so a hot signature is pre-aggregated before the shuffle; the
    join back is split by adaptive skew handling.

    `kept` is read twice, so it should be stored. Its whole records are shuffled
    once, by range of (sample, contig, pos, name): this is the layout of a
    coordinate-sorted file, in which later work on sites finds their reads together.
    Duplicates are sent along to the places of their records and flag them there.
    The name in the key lets range bounds split a very deep position across tasks.
    """
    rec = kept.withColumn("_end5", five_prime(kept)).withColumn("_score", sq.quality_sum(F.col("qual"), 15))
    other = F.col("flag").bitwiseAND(256 + 2048) != 0
    record = F.struct(F.struct("contig", "_end5", "strand").alias("end"), F.col("_score").alias("score"))
    frag = rec.groupBy("sample", "name").agg(
        F.min("library").alias("library"),
        *[F.min(F.when(~other & (F.col("mate") == m), record)).alias(f"_{m}") for m in (1, 2)],
        F.min(F.struct(other.alias("other"), record.alias("r")))["r"].alias("_0"),
        F.collect_set(F.struct("contig", "pos")).alias("_places"),
    )
    both = F.col("_1").isNotNull() & F.col("_2").isNotNull()
    frag = stored(frag.select(
        "sample", "name", "library", "_places", F.when(both, 2).otherwise(1).alias("_n"),
        F.when(both, F.col("_1.score") + F.col("_2.score")).otherwise(F.col("_0.score")).alias("_score"),
        F.when(both, F.array_sort(F.array("_1.end", "_2.end"))).otherwise(F.array("_0.end")).alias("_ends")), "fragments")
    rank_key = F.struct((-F.col("_score")).alias("s"), F.col("name").alias("n"))

    pairs = frag.filter(F.col("_n") >= 2).withColumn("_sig", F.struct(F.get("_ends", 0), F.get("_ends", 1)))
    best_pair = pairs.groupBy("sample", "library", "_sig").agg(F.min(rank_key).alias("_best"))
    pairs = nsjoin(pairs, best_pair, ["sample", "library", "_sig"], "left").select(
        "sample", "name", "_places", (F.col("name") != F.col("_best.n")).alias("is_dup")
    )

    pair_ends = (
        frag.filter(F.col("_n") >= 2)
        .select("sample", "library", F.explode("_ends").alias("_end"))
        .distinct()
    )
    singles = frag.filter(F.col("_n") == 1).withColumn("_end", F.get("_ends", 0))
    shadowed = nsjoin(singles, pair_ends, ["sample", "library", "_end"], "left_semi").select(
        "sample", "name", "_places", F.lit(True).alias("is_dup")
    )
    free = nsjoin(singles, pair_ends, ["sample", "library", "_end"], "left_anti")
    best_single = free.groupBy("sample", "library", "_end").agg(F.min(rank_key).alias("_best"))
    free = nsjoin(free, best_single, ["sample", "library", "_end"], "left").select(
        "sample", "name", "_places", (F.col("name") != F.col("_best.n")).alias("is_dup")
    )
    flags = pairs.unionByName(shadowed).unionByName(free).where("is_dup is null or is_dup").select(
        "sample", "name", F.explode("_places").alias("_place"), "is_dup", F.lit(True).alias("_flag"))
    place = ["sample", "contig", "pos", "name"]
    rows = kept.unionByName(flags.select("sample", "_place.*", "name", "is_dup", "_flag"), allowMissingColumns=True)
    here = Window.partitionBy(*place)
    flagged = F.when(F.max("_flag").over(here), F.max("is_dup").over(here)).otherwise(False)
    return rows.repartitionByRange(*place).withColumn("is_dup", flagged).where("_flag is null").select(*kept.columns, "is_dup")


def downsample_start(kept: DataFrame, max_reads: int = 50) -> DataFrame:
    """Keep at most `max_reads` records per (sample, contig, pos); 0 keeps all.

    The choice is by a hash of (name, mate), then name and mate, so it does not
    depend on partitioning. The row-number limit plans as a WindowGroupLimit
    that also runs before the shuffle, so a deep pile-up ships at most
    max_reads rows per map task.
    """
    if int(max_reads) <= 0:
        return kept
    order = Window.partitionBy("sample", "contig", "pos").orderBy(
        F.xxhash64("name", "mate"), F.col("name"), F.col("mate")
    )
    return kept.withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") <= int(max_reads)).drop("_rn")


def duplicate_rate_by_library(marked: DataFrame) -> DataFrame:
    """Per (sample, library): records, pairs, singles, dup_records, dup_pairs, dup_fraction."""
    frag = marked.groupBy("sample", "library", "name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("is_dup").cast("int")).alias("_d"),
    )
    per_lib = frag.groupBy("sample", "library").agg(
        F.sum("_n").alias("records"),
        F.sum((F.col("_n") >= 2).cast("bigint")).alias("pairs"),
        F.sum((F.col("_n") == 1).cast("bigint")).alias("singles"),
        F.sum("_d").cast("bigint").alias("dup_records"),
        F.sum(((F.col("_n") >= 2) & (F.col("_d") >= 2)).cast("bigint")).alias("dup_pairs"),
    )
    return per_lib.select(
        "sample", "library", F.col("records").cast("bigint").alias("records"), "pairs", "singles", "dup_records",
        "dup_pairs",
        F.when(F.col("records") > 0, F.col("dup_records") / F.col("records")).alias("dup_fraction"),
    )


def library_size(n: Column, c: Column) -> Column:
    """Distinct molecules X solving c / X = 1 - exp(-n / X) (Lander-Waterman),
    defined when 0 < c < n. Bracketing in multiples of c, then 200 bisection
    steps on the ratio X / c, all in built-in higher-order functions."""
    nd, cd = n.cast("double"), c.cast("double")

    def f(ratio):
        x = ratio * cd
        return cd / x - 1.0 + F.exp(-nd / x)

    upper = F.aggregate(
        F.sequence(F.lit(1), F.lit(60)), F.lit(100.0), lambda acc, _: F.when(f(acc) > 0, acc * 10.0).otherwise(acc)
    )
    bounds = F.aggregate(
        F.sequence(F.lit(1), F.lit(200)),
        F.struct(F.lit(1.0).alias("lo"), upper.alias("hi")),
        lambda b, _: F.when(
            f((b["lo"] + b["hi"]) / 2) > 0,
            F.struct(((b["lo"] + b["hi"]) / 2).alias("lo"), b["hi"].alias("hi")),
        ).otherwise(F.struct(b["lo"].alias("lo"), ((b["lo"] + b["hi"]) / 2).alias("hi"))),
    )
    ratio = (bounds["lo"] + bounds["hi"]) / 2
    return F.when((c > 0) & (c < n), ratio * cd)


def library_complexity(rates: DataFrame) -> DataFrame:
    """Per (sample, library): n pairs, c distinct pairs and the estimated library size."""
    n = F.col("pairs")
    c = F.col("pairs") - F.col("dup_pairs")
    return rates.select(
        "sample", "library", n.cast("bigint").alias("n"), c.cast("bigint").alias("c"),
        library_size(n, c).alias("library_size"),
    )
