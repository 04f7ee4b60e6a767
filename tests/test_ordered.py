"""Block-wise scans equal their single-pass definitions for any block size."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from varloom.operators.ordered import dense_index, ranked, running_max, running_totals, with_previous


def _data(spark, n=300, seed=7):
    rnd = random.Random(seed)
    rows = [(rnd.choice(["a", "b", "c"]), i * 3 + rnd.randint(0, 2), rnd.randint(-5, 9)) for i in range(n)]
    # one hot group holding most rows
    rows += [("hot", 10_000 + i, rnd.randint(0, 4)) for i in range(n)]
    return spark.createDataFrame(rows, "g string, pos long, v long"), rows


@pytest.mark.parametrize("block", [1, 7, 64, 1 << 20])
def test_running_totals_match_prefix_sums(spark, block):
    df, rows = _data(spark)
    out = running_totals(df, "pos", {"s": F.col("v")}, group_cols=["g"], block_size=block).collect()
    expected = {}
    acc = {}
    for g, pos, v in sorted(rows, key=lambda r: (r[0], r[1])):
        expected[(g, pos)] = acc.get(g, 0)
        acc[g] = acc.get(g, 0) + v
    assert {(r.g, r.pos): r.s for r in out} == expected


@pytest.mark.parametrize("block", [1, 5, 1 << 20])
def test_running_max_and_previous(spark, block):
    df, rows = _data(spark, n=120)
    mx = {(r.g, r.pos): r.m for r in running_max(df, "pos", {"m": F.col("v")}, ["g"], block_size=block).collect()}
    prev = {(r.g, r.pos): (r.prev.v if r.prev else None)
            for r in with_previous(df, "pos", ["v"], ["g"], block_size=block).collect()}
    best, last = {}, {}
    for g, pos, v in sorted(rows, key=lambda r: (r[0], r[1])):
        assert mx[(g, pos)] == best.get(g)
        assert prev[(g, pos)] == last.get(g)
        best[g] = v if g not in best else max(best[g], v)
        last[g] = v


def test_dense_index_is_global_rank(spark):
    df, rows = _data(spark, n=50)
    out = dense_index(df, ["pos"], block_size=3, out_col="i").collect()
    order = sorted(rows, key=lambda r: r[1])
    assert {r.pos: r.i for r in out} == {r[1]: i for i, r in enumerate(order)}


def test_ranks_span_partitions(spark):
    df, rows = _data(spark, n=200)
    df = df.unionByName(spark.createDataFrame([(None, None, 1), (None, 4, 1)], df.schema)).repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = ranked(df, ["pos"], ["g"], total_col="total").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for g in {r.g for r in out}:
        group = sorted((r.pos is not None, r.pos or 0, r.rank) for r in out if r.g == g)
        assert [r[2] for r in group] == list(range(len(group)))
        assert {r.total for r in out if r.g == g} == {len(group)}
    assert ranked(df.limit(0), ["pos"]).count() == 0
