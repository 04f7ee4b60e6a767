"""Text jobs: (spark, tables_dir) -> DataFrame over the tables of a folder."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.llm import (commonlines, decontaminate, langid, manifest, mixing, neardup, quality, ranking, repeats, tokencount,
                         tokenfiles, urlfilter)
from varloom.session import stored


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measurements of every document and whether the learned rules keep it."""
    documents = table(spark, root, "documents")
    rules = quality.fit_rules(documents, table(spark, root, "labels"))
    return quality.judged(documents.select("doc_id", "text"), rules).select(
        "doc.doc_id", *(f"counts.{c}" for c in quality.COUNTS[:5]), "base_failed", "kept", "rule")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the benchmark items whose passages it holds."""
    found = decontaminate.contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes, summed over the mix in its order."""
    queued = mixing.fair_queue(table(spark, root, "documents").select("doc_id", "source", "text"))
    queued = stored(queued.select(F.struct("doc.doc_id", "doc.source").alias("doc"), "mix"), "mix-queue")
    order = stored(mixing.served(queued), "mix-order")
    # Within a source, no two documents with words have the same number of words before them.
    taken = order.where("mix.size > 0").groupBy(F.col("doc.source").alias("name"), F.col("mix.before").alias("at")).agg(
        F.sum("mix.size").alias("taken"))
    found = F.col("doc.source").eqNullSafe(F.col("name")) & (F.col("mix.before") == F.col("at")) & (F.col("mix.size") > 0)
    return queued.join(taken, found, "left").select(
        "doc.doc_id", "mix.size", "mix.source_size", "mix.target", F.coalesce("taken", F.lit(0)).alias("taken"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document in freshly written token files."""
    return tokenfiles.encoded(table(spark, root, "documents"), tokenizer("word_bpe_49k.json"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near copies; the first of each group is kept."""
    return neardup.near_duplicates(table(spark, root, "documents")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


#: Host and start of a path, and what to do with such pages.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to allow or block each page, by rule or by the standing of its host."""
    return urlfilter.judged_urls(table(spark, root, "pages"), URL_RULES)


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a third of them is never learned from."""
    documents = table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    network = langid.fit_network(documents.where(~held_out))
    return langid.with_language(documents, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_counts(spark: SparkSession, root: str, most: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than `most`."""
    return tokencount.token_counts(table(spark, root, "documents"), tokenizer("word_bpe_49k.json")).withColumn(
        "over_limit", F.col("n_tokens") > most)


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without byte strings that occur earlier in the corpus."""
    return repeats.without_repeats(table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def common_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without lines that many documents share."""
    return commonlines.without_common_lines(table(spark, root, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Leaf, roots and proof of every document. To show that proofs tell altered rows, one document in three is
    folded with its text in lower case."""
    documents = table(spark, root, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaf = lambda text: manifest.leaf([*(F.col(c) for c in fields), text])
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaves = documents.select("doc_id", "lang", leaf(F.col("text")).alias("leaf"), F.when(altered, leaf(lower)).alias("altered"))
    proven = manifest.with_proofs(leaves, "lang", "doc_id")
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    return proven.select(
        "row.doc_id", "row.leaf", "subroot", "root", manifest.digest(siblings).alias("proof_sha256"),
        manifest.folded(F.coalesce("row.altered", "row.leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def lexical_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranking.ranked_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))
