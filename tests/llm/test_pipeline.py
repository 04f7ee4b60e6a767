"""Each pipeline stage on small made-up documents: what it drops, and what it leaves as it is."""

import random

import pytest

import corpus_pipeline as pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n=90):
    r = random.Random(seed)
    return ["".join(r.choice("abcdefghij") for _ in range(6)) for _ in range(n)]


PASSAGE = words(99, 14)
ROWS = [
    (0, " ".join(words(0)), "en", "a", 1), (1, " ".join([*words(0)[:-1], "other"]), None, "b", None),
    (2, "too few words", "en", "a", 1), (3, None, "en", "a", 1), (7, "", None, None, 0), (8, "again and again " * 40, "en", "b", 1),
    (4, " ".join([*words(4), *PASSAGE]), "en", "b", 1), (5, " ".join(words(5)), "en", "a", 1), (5, " ".join(words(5)), "en", "a", 1),
    (None, " ".join(words(6)), "en", None, 1)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pipeline"))
    spark.createDataFrame(ROWS, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, " ".join(PASSAGE)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def ids(frame):
    return sorted((r.doc_id for r in frame.collect()), key=lambda i: (i is None, i))


def test_stages_drop_what_they_should_and_keep_rows_whole(spark, root):
    documents = spark.createDataFrame(ROWS, DOCUMENTS)
    without = {pipeline.keep_good: {2, 3, 7, 8}, pipeline.keep_first_copies: {1}, pipeline.keep_unseen: {4}}
    for stage, dropped in without.items():
        got = stage(spark, documents, root)
        assert got.columns == documents.columns
        assert sorted(map(repr, map(tuple, got.collect()))) == sorted(repr(r) for r in ROWS if r[0] not in dropped), stage.__name__
    mixed = pipeline.mix_sources(spark, documents, root)
    assert mixed.columns == documents.columns
    assert {repr(tuple(r)) for r in mixed.collect()} <= set(map(repr, ROWS))


def test_all_stages_end_in_token_files(spark, root):
    got = pipeline.run(spark, root).collect()
    assert {r.doc_id for r in got} <= {0, 5, None} and got
    at = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == at and r.n_tokens > 90
        at += r.n_tokens


def test_stages_take_empty_tables(spark, root):
    nothing = spark.createDataFrame([], DOCUMENTS)
    for _, stage in pipeline.STAGES:
        assert stage(spark, nothing, root).count() == 0
