"""Runs of homozygosity against a search through every series of states."""

import itertools
import math
import random

import numpy as np

from varloom.operators import homozygosity

COUNTS = "contig string, pos long, alts array<string>, af array<double>"


def test_likeliest_states_equal_an_exhaustive_search():
    r = random.Random(4)
    for n in (1, 2, 9, 9, 9, 9):
        pos, chances = np.array(sorted(r.sample(range(400), n))), np.array([[r.random(), r.random()] for _ in range(n)])

        def chance(states):
            total = 0.5 * chances[0][states[0]]
            for i in range(1, n):
                turn = (1 - math.exp(-(pos[i] - pos[i - 1]) / 100)) / 2
                total *= chances[i][states[i]] * (turn if states[i] != states[i - 1] else 1 - turn)
            return total

        assert tuple(homozygosity.likeliest_states(pos, chances, 100)) == max(itertools.product((0, 1), repeat=n), key=chance)


def test_runs_of_made_up_samples(spark):
    hom, het, unsure = ("0/0", [0, 60, 90]), ("0/1", [60, 0, 60]), ("0/1", [1, 0, 1])
    calls = [hom] * 6 + [unsure] + [hom] * 6 + [het] * 8 + [hom] * 9
    rows = [("s", c, i * 10, "variant", gt, pl) for c in ("c", "d") for i, (gt, pl) in enumerate(calls) if c == "c" or i > 20]
    rows += [("s", "c", 5, "variant", *het), ("s", "c", 15, "variant", *het), ("s", "c", 25, "nocall", "./.", [60, 0, 60]), ("t", "c", 0, "block", "0/0", [0, 1])]
    counts = [(c, i * 10, ["A"], [0.5]) for c in ("c", "d") for i in range(30)] + [("c", 5, ["A", "C"], [0.5, 0.1]), ("c", 15, ["A"], [1.0]), ("c", 25, ["A"], [0.5])]
    sites = spark.createDataFrame(rows, "sample string, contig string, pos long, source string, gt string, rec_pl array<int>")
    got = homozygosity.homozygous_runs(sites, spark.createDataFrame(counts, COUNTS), scale=1000.0).collect()
    assert sorted(map(tuple, got)) == [("s", "c", 0, 121, 13, 1), ("s", "c", 210, 291, 9, 0), ("s", "d", 210, 291, 9, 0)]
    assert homozygosity.homozygous_runs(sites.limit(0), spark.createDataFrame(counts, COUNTS)).count() == 0
