"""From raw documents to token files, in stages that can each be run again alone.

run(spark, folder) applies STAGES in order to the folder's `documents` table.
What a stage keeps is written to the session's shared folder and read from
there by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varloom.llm import decontaminate, jobs, mixing, neardup, quality, tokenfiles
from varloom.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base test and the rules learned from the labelled ones."""
    rules = quality.fit_rules(docs, jobs.table(spark, sf_dir, "labels"))
    return quality.judged(docs, rules).where("kept").select("doc.*")


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    copies = stored(neardup.near_duplicates(docs).where("doc_id != component_id").select("doc_id"), "near-copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = decontaminate.contamination(docs, jobs.table(spark, sf_dir, "benchmark"))
    leaks = stored(found.where("n_hit > 0").select("doc_id"), "benchmark-leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, some of them twice, so that sources have their weights."""
    return mixing.mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place, length and checksum of each document in the token files."""
    return tokenfiles.encoded(docs, jobs.tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_first_copies),
    ("benchmark passages", keep_unseen),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns what the last one does."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
