"""gVCF and cohort jobs: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.jobs.common import alignments, contigs, genome_records, gvcf_records
from varloom.operators import alignments as al
from varloom.operators import gvcf as gv
from varloom.operators import consensus, diversity, homozygosity, intervals, joint, ledger
from varloom.session import scratch_dir, stored
from varloom.sinks import files
from varloom.sources import fasta, vcf
from varloom.sources.cohort import read_cohort
from varloom.jobs import common
from varloom.jobs.ledger import cohort_completeness
from varloom.tables import Tables


def gvcf_samples(spark: SparkSession, root: str) -> DataFrame:
    """Every sample named by a gVCF file."""
    return vcf.file_samples(Tables(spark, root).gvcf_lines).select("sample").distinct()


def site_join(spark: SparkSession, root: str) -> DataFrame:
    return joint.site_join(genome_records(spark, root), gvcf_samples(spark, root))


def gvcf_read(spark: SparkSession, root: str) -> DataFrame:
    """gVCF text as site and block records with FORMAT values by name."""
    return gvcf_records(spark, root)


def contig_semi(spark: SparkSession, root: str) -> DataFrame:
    """Records on reference-dictionary contigs only."""
    return genome_records(spark, root).select("sample", "contig", "pos")


def output_mode(spark: SparkSession, root: str, mode: str = "all_active") -> DataFrame:
    """Records selected by emit mode: 'variants_only', 'all_confident' or 'all_active'."""
    return gv.output_mode(genome_records(spark, root), mode).select("sample", "contig", "pos", "gt")


def gvcf_rebanding(spark: SparkSession, root: str) -> DataFrame:
    """Adjacent hom-ref records of one GQ band merged into blocks."""
    return gv.reband(genome_records(spark, root))


def callable_regions(spark: SparkSession, root: str, min_gq: int = 20) -> DataFrame:
    """Maximal confidently called intervals per sample and contig."""
    return gv.callable_regions(genome_records(spark, root), min_gq)


def split_multiallelic(spark: SparkSession, root: str) -> DataFrame:
    """One row per sample, variant site and alternate allele."""
    return gv.split_multiallelic(genome_records(spark, root))


def variant_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-sample variant summary with Ts/Tv."""
    return gv.variant_stats(genome_records(spark, root), gvcf_samples(spark, root))


def variant_density_by_window(spark: SparkSession, root: str, window_kb: int = 100) -> DataFrame:
    """Variant and het calls per sample and window, zeros included."""
    windows = intervals.tile_windows(contigs(spark, root), window_kb)
    return gv.variant_density(genome_records(spark, root), windows, gvcf_samples(spark, root), window_kb)


def shard_fixed(spark: SparkSession, root: str, n: int = 500) -> DataFrame:
    """Consecutive shards of n variant records per sample."""
    return gv.shard_fixed(genome_records(spark, root), n)


def shard_balanced(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """k balanced consecutive shards of variant records per sample."""
    return gv.shard_balanced(genome_records(spark, root), k)


def dict_order(spark: SparkSession, root: str) -> DataFrame:
    """Global rank of all samples' records in dictionary order."""
    return gv.dict_order(genome_records(spark, root))


def gvcf_coverage_check(spark: SparkSession, root: str) -> DataFrame:
    """Overlaps and uncovered non-N bases per sample and contig."""
    chunks = common.chunks(spark, root)
    return gv.coverage_check(genome_records(spark, root), contigs(spark, root), gvcf_samples(spark, root), chunks)


def vcf_export(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Clean gVCF text, written to `path` with a folder per sample, in line order."""
    t = Tables(spark, root)
    lines = t.gvcf_lines
    recs = gv.on_genome(vcf.read_gvcf(lines, keep_text=True), contigs(spark, root))
    text = gv.export_lines(lines.filter(F.col("line").startswith("#")), recs, contigs(spark, root), vcf.file_samples(lines))
    return files.written_text(text, path, "gvcf-text", file_col="sample")


def gvcf_unknown_contigs(spark: SparkSession, root: str) -> DataFrame:
    """Per sample and contig the records that the import drops, as the genome lacks the contig."""
    return gv.off_genome_counts(gvcf_records(spark, root), contigs(spark, root))


def cohort_rows(spark: SparkSession, root: str) -> DataFrame:
    """Genome-contig records of all samples, one per (sample, contig, pos)."""
    recs = genome_records(spark, root)
    key = ["sample", "contig", "pos"]
    cols = [c for c in vcf.GVCF_COLUMNS if c not in key and c != "qual"] + ["contig_idx"]
    one = recs.groupBy(*key).agg(F.min_by(F.struct(*cols), F.struct("end", "gt")).alias("_r"))
    return one.select("sample", "contig", F.col("_r.contig_idx").alias("contig_idx"), "pos",
                      *[F.col(f"_r.{c}").alias(c) for c in cols if c != "contig_idx"])


def cohort_import(spark: SparkSession, root: str, path: str | None = None, batch_size: int = 50) -> DataFrame:
    """The cohort store at `path` (a new shared folder by default) after importing the
    samples that it lacks. `path`-unknown gets the numbers of records left out, as the genome lacks their contig."""
    path = cohort_store(spark, root, path, batch_size)
    gvcf_unknown_contigs(spark, root).write.mode("overwrite").parquet(f"{path}-unknown")
    return read_cohort(spark, path)


def gvcf_site_join(spark: SparkSession, root: str) -> DataFrame:
    """Each sample's covering record at every cohort variant site."""
    return site_join(spark, root).select("contig", "pos", "sample", "source", "gt", "gq", "dp")


def _written_vcf(rows: DataFrame, samples: DataFrame, contigs: DataFrame, path: str | None, name: str) -> None:
    """Joint records as ordered VCF text at `path` or in a new shared folder, unless it is complete."""
    path = path or scratch_dir(rows.sparkSession, name)
    if not files.finished(rows.sparkSession, path):
        files.write_text(joint.vcf_lines(rows, samples, contigs), path, ["sec", "k1", "k2"])


def joint_allele_counts(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Merged alleles, AC, AN, AF and depth per cohort variant site, also written as VCF text without samples."""
    counts = stored(joint.allele_counts(site_join(spark, root)), "allele-counts")
    _written_vcf(joint.count_rows(counts), gvcf_samples(spark, root).limit(0), contigs(spark, root), path, "allele-counts-vcf")
    return counts


def genotype_matrix(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every sample's genotype per cohort variant site, also written as multi-sample VCF text."""
    matrix = stored(joint.genotype_matrix(site_join(spark, root)), "genotype-matrix")
    _written_vcf(joint.matrix_rows(matrix), gvcf_samples(spark, root), contigs(spark, root), path, "genotype-matrix-vcf")
    return matrix


def joint_all_sites(spark: SparkSession, root: str) -> DataFrame:
    """Called samples and alternate copies at every covered position."""
    return joint.all_sites(genome_records(spark, root))


def sample_concordance(spark: SparkSession, root: str) -> DataFrame:
    """Genotype concordance of every pair of samples."""
    return joint.concordance(site_join(spark, root))


def cohort_af_em(spark: SparkSession, root: str) -> DataFrame:
    """Maximum-likelihood alternate allele frequency per cohort site."""
    return joint.af_em(site_join(spark, root))


def joint_genotype(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort site the joint QUAL, allele counts and every sample's call made anew."""
    return joint.joint_calls(site_join(spark, root))


def regenotype_samples(spark: SparkSession, root: str) -> DataFrame:
    """Every sample's call at every cohort variant site, made anew from its likelihoods on the merged alleles."""
    return joint.sample_calls(site_join(spark, root))


def cohort_store(spark: SparkSession, root: str, path: str | None = None, batch_size: int = 50) -> str:
    """Import every sample's genome-contig gVCF records into a cohort store; its path."""
    path = path or scratch_dir(spark, "cohort")
    files.import_cohort(spark, cohort_rows(spark, root), path, batch_size)
    return path


def genotype_cohort(spark: SparkSession, root: str, all_sites: bool = False) -> DataFrame:
    """Import all samples into a cohort store and call its sites jointly: those
    where a new call has an alternate allele, or with `all_sites` every covered
    position. Fails if a sample of the sheet has no gVCF."""
    ledger.require_gvcfs(cohort_completeness(spark, root)).agg(F.max("sample")).collect()
    recs = read_cohort(spark, cohort_store(spark, root))
    rows = joint.joint_calls(joint.site_join(recs, gvcf_samples(spark, root)))
    if all_sites:
        return rows.unionByName(joint.reference_sites(recs, common.chunks(spark, root)))
    return rows.filter(F.exists("ac", lambda x: x > 0))


def genotype_cohort_all_sites(spark: SparkSession, root: str) -> DataFrame:
    """Joint records of every covered position, variant or not."""
    return genotype_cohort(spark, root, all_sites=True)


def nucleotide_diversity(spark: SparkSession, root: str, window_kb: int = 100) -> DataFrame:
    """Pairwise differences of the cohort's chromosome copies per window, over called positions only."""
    windows = intervals.tile_windows(contigs(spark, root), window_kb)
    return diversity.nucleotide_diversity(genome_records(spark, root), windows, window_kb)


def consensus_fasta(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every sample's own genome as FASTA lines, written to `path` with a folder per sample."""
    pieces = common.stage_output(spark, root, "line-chunks", lambda: fasta.reference_chunks(
        Tables(spark, root).genome_fasta, chunk=consensus.CHUNK))
    text = consensus.consensus_lines(genome_records(spark, root), pieces, contigs(spark, root), gvcf_samples(spark, root))
    return files.written_text(text, path, "consensus", file_col="sample")


def sex_check_metrics(spark: SparkSession, root: str) -> DataFrame:
    """chrX heterozygosity and chrY read share per sample."""
    recs = genome_records(spark, root)
    x = gv.variants(recs).filter(F.col("contig") == "chrX").groupBy("sample").agg(
        F.count(F.lit(1)).alias("x_variants"),
        F.avg(vcf.is_het(F.col("gt")).cast("double")).alias("x_het_rate"),
    )
    kept = al.filter_mapq(alignments(spark, root), 20).filter(~al.bit("flag", 4) & F.col("sample").isNotNull())
    y = kept.groupBy("sample").agg(
        F.sum((F.col("contig") == "chrY").cast("bigint")).alias("y_reads"), F.count(F.lit(1)).alias("_all")
    )
    samples = gvcf_samples(spark, root).unionByName(
        alignments(spark, root).filter(F.col("sample").isNotNull()).select("sample")
    ).distinct()
    out = samples.join(x, "sample", "left").join(y, "sample", "left")
    return out.select(
        "sample",
        F.coalesce(F.col("x_variants"), F.lit(0)).cast("bigint").alias("x_variants"),
        "x_het_rate",
        F.coalesce(F.col("y_reads"), F.lit(0)).cast("bigint").alias("y_reads"),
        F.when(F.col("_all") > 0, F.col("y_reads") * 1e6 / F.col("_all")).alias("y_per_million"),
    )


def homozygous_runs(spark: SparkSession, root: str, scale: float = 100_000.0) -> DataFrame:
    """Stretches of each sample's genome whose two copies are the same."""
    sites = stored(site_join(spark, root), "cohort-sites")
    return homozygosity.homozygous_runs(sites, joint.allele_counts(sites), scale)
