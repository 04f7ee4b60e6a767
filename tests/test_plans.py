"""Physical plan shapes: binned range joins, row-limit windows and filter pushdown."""

from __future__ import annotations

import os
import tempfile

from varloom.jobs import alignments as AJ
from varloom.jobs import common
from varloom.jobs import gvcf as GJ
from varloom.operators import alignments as al
from varloom.plans import stages
from varloom.sinks import files


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_joins_are_equi_joins(spark, sf0001):
    for df in (AJ.interval_overlap(spark, sf0001), GJ.gvcf_site_join(spark, sf0001)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan
        # the only nested loop allowed is the unconditioned site x sample grid
        # against the broadcast sample list; overlap tests never run as one
        loops = [x.strip() for x in plan.splitlines() if "NestedLoopJoin" in x]
        assert all(x.endswith("BuildRight, Cross") for x in loops), loops


def test_depth_cap_uses_group_limit(spark, sf0001):
    plan = _plan(AJ.downsample_start(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_mapq_filter_reaches_stored_alignments(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="varloom-plan-"), "aln")
    files.write_alignments(common.marked_alignments(spark, sf0001), common.contigs(spark, sf0001), out)
    plan = _plan(al.filter_mapq(spark.read.parquet(out), 20).select("name", "mapq"))
    assert "PushedFilters: [IsNotNull(mapq), GreaterThanOrEqual(mapq,20)]" in plan
    assert "ReadSchema: struct<name:string,mapq:int>" in plan


def test_mates_are_taken_from_trimmed_pairs_in_one_pass(spark):
    pairs = spark.createDataFrame([("s", "l", 1, 7, "n", "AC", "II", "GT", "JJ")], "sample string, library string, lane int, ordinal long, "
                                  "r1_name string, r1_seq string, r1_qual string, r2_seq string, r2_qual string")
    mates = stages.pair_reads_for_alignment(pairs)
    assert [tuple(r)[3:8] for r in mates.orderBy("mate").collect()] == [(7, 1, "n", "AC", "II"), (7, 2, "n", "GT", "JJ")]
    assert "Union" not in _plan(mates)
