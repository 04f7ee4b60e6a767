"""Stage compositions: reads to alignments, alignments to gVCF records, gVCF
records to joint genotypes, and all stages as one lazy plan.

Each function composes operators into one DataFrame and collects nothing. Only
the coordinate rank stores its rows, sorted, before later stages read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.functions import seq as sq
from varloom.operators import alignments as al
from varloom.operators import calling, intervals, joint, kmers
from varloom.operators import reads as rd
from varloom.operators.gvcf import on_genome
from varloom.session import stored

LANE = ["sample", "library", "lane"]


def pair_reads_for_alignment(pairs: DataFrame) -> DataFrame:
    """Both mates of every pair as rows: sample, library, lane, ordinal, mate,
    name, seq, qual, read_id."""
    mates = F.array(*[F.struct(
        F.lit(mate).alias("mate"), F.col("r1_name").alias("name"), F.col(f"r{mate}_seq").alias("seq"), F.col(f"r{mate}_qual").alias("qual")
    ) for mate in (1, 2)])
    return pairs.select(*LANE, "ordinal", F.explode(mates).alias("_m")).select(*LANE, "ordinal", "_m.*").withColumn("read_id", F.struct(*LANE, "ordinal", "mate"))


def align_reads(mates: DataFrame, read_groups: DataFrame, chunks: DataFrame) -> DataFrame:
    """Place mates on the reference and shape them as alignment records with
    read-group sample and library, SAM flags, strand-oriented seq/qual, CIGAR,
    mate fields and template length."""
    placed = kmers.place_reads(mates.select("read_id", "seq"), chunks)
    rg = read_groups.select(*LANE, "rg_id", F.col("lb").alias("library_tag"))
    m = mates.join(placed, "read_id").join(rg, LANE, "left")
    mate_view = m.select(
        *LANE, "ordinal", (3 - F.col("mate")).alias("mate"), F.col("contig").alias("mate_contig"),
        F.col("pos").alias("mate_pos"), F.col("strand").alias("_mstrand"), F.length("seq").alias("_mlen"),
    )
    r = m.join(mate_view, LANE + ["ordinal", "mate"], "left")
    mapped = F.col("contig").isNotNull()
    mate_mapped = F.col("mate_contig").isNotNull()
    proper = (F.col("contig") == F.col("mate_contig")) & (F.col("strand") != F.col("_mstrand"))
    flag = (
        F.lit(1) + F.when(proper, 2).otherwise(0) + F.when(~mapped, 4).otherwise(0)
        + F.when(~mate_mapped, 8).otherwise(0) + F.when(F.col("strand") == "-", 16).otherwise(0)
        + F.when(F.col("_mstrand") == "-", 32).otherwise(0) + F.when(F.col("mate") == 1, 64).otherwise(128)
    )
    same = mapped & mate_mapped & (F.col("contig") == F.col("mate_contig"))
    left = F.least(F.col("pos"), F.col("mate_pos"))
    right = F.greatest(F.col("pos") + F.length("seq"), F.col("mate_pos") + F.col("_mlen"))
    tlen = F.when(same, F.when(F.col("pos") <= F.col("mate_pos"), right - left).otherwise(left - right)).otherwise(0)
    rev = F.col("strand") == "-"
    return r.select(
        "sample", F.col("library_tag").alias("library"), "rg_id", "name", flag.alias("flag"), "mate",
        "contig", "pos", F.when(mapped, F.col("pos") + F.length("seq") - F.col("clip_left") - F.col("clip_right")).alias("end"),
        F.coalesce(F.col("strand"), F.lit("+")).alias("strand"), "mapq",
        F.when(mapped, kmers.cigar(F.length("seq"))).otherwise(F.lit("*")).alias("cigar"),
        "mate_contig", "mate_pos", tlen.cast("bigint").alias("tlen"),
        F.when(rev, sq.revcomp(F.col("seq"))).otherwise(F.col("seq")).alias("seq"),
        F.when(rev, F.reverse(F.col("qual"))).otherwise(F.col("qual")).alias("qual"),
    )


def finish(aligned: DataFrame, contigs: DataFrame, min_mapq: int = 20) -> DataFrame:
    """Mapping-quality filter (per record), all lanes of a sample together,
    duplicate marking and coordinate rank."""
    kept = al.filter_mapq(aligned, min_mapq)
    return al.coordinate_rank(al.mark_duplicates(kept), contigs)


def call(finished: DataFrame, chunks: DataFrame, contigs: DataFrame, window_kb: int = 100,
         max_reads: int = 0, heterozygosity: float = 0.01, resolution: str = "bp") -> DataFrame:
    """gVCF records per sample and window from finished alignments."""
    reads = finished.filter(~F.col("is_dup"))
    if max_reads:
        reads = al.downsample_start(reads, max_reads)
    calls = calling.genotype_likelihoods(reads, chunks, heterozygosity)
    windows = intervals.tile_windows(contigs, window_kb)
    return calling.reference_confidence(calls, windows, window_kb, resolution)


def genotype(records: DataFrame, contigs: DataFrame, heterozygosity: float = 0.01) -> DataFrame:
    """Joint records per cohort variant site: merged alleles, AC/AN/AF, depth,
    QUAL and every sample's genotype."""
    recs = on_genome(records.drop("contig_idx"), contigs)
    samples = records.select("sample").distinct()
    # Most records are one base long, so they are found by their very position
    variants = stored(joint.variant_sites(recs), "variant-sites")
    sites = stored(joint.site_join(recs, samples, bin_size=1, sites=variants), "cohort-sites")
    # A site of few bytes takes long to call, so partitions are not to be merged by their size
    tasks = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = joint.joint_calls(sites.repartition(tasks, "contig", "pos"), heterozygosity)
    return rows.filter(F.exists("ac", lambda x: x > 0))


def trimmed_or_raw(pairs: DataFrame, skip_trimming: bool) -> DataFrame:
    """Pairs that go on to alignment: trimmed and filtered, or raw ok pairs."""
    if skip_trimming:
        return pairs.filter(F.col("status") == "ok")
    return rd.trim_pairs(pairs).filter(F.col("keep"))
