"""Near-duplicate components against a comparison of all pairs."""

import random
import re

import pytest

from varloom.llm import neardup
from varloom.llm.components import components


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def plain(rows):
    sets = {i: shingles(t) for i, t in rows}
    top = {i: i for i in sets}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    ids = sorted(sets)
    for i in ids:
        for j in ids:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                top[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def case():
    r = random.Random(8)
    draw = lambda n: [r.choice("abcdefgh") + str(r.randrange(400)) for _ in range(n)]
    rows = [(0, None), (1, ""), (2, "One two"), (3, "one TWO"), (4, "one"), (5, " \n"), (900, "one two three four five")]
    rows += [(i, " ".join(draw(r.randrange(1, 200)))) for i in range(6, 60)]
    common = draw(40)
    for k in range(60, 260):  # one hub, its edited copies, and texts that only share a passage with it
        words = rows[20 + k % 7][1].split() if k % 3 else common + draw(200)
        for _ in range(r.randrange(0, 3 + len(words) // 40)):
            words[r.randrange(len(words))] = r.choice(draw(1))
        rows.append((k, " ".join(words)))
    return rows + [(1000 + k, rows[30][1].upper()) for k in range(40)]


@pytest.mark.parametrize("node_rows, group_bytes", [(500, 8 << 20), (8, 6000)])
def test_matches_comparison_of_all_pairs(spark, monkeypatch, node_rows, group_bytes):
    monkeypatch.setattr(neardup, "NODE_ROWS", node_rows)
    monkeypatch.setattr(neardup, "GROUP_BYTES", group_bytes)
    rows = case()
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.near_duplicates(documents).collect()}
    assert got == plain(rows)


def test_no_documents(spark):
    assert neardup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    order = list(range(60))
    random.Random(2).shuffle(order)
    links = list(zip(order, order[1:])) + [(100, k) for k in range(101, 160)] + [(7, 7)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(60)} | {k: 100 for k in range(100, 160)}


def test_pair_at_the_limit_with_unlike_sketches(spark):
    r = random.Random(7970)  # drawn so that the two sketches agree in 34 of 64 tokens only
    draw = lambda n: [str(r.randrange(10**6)) for _ in range(n)]
    common = draw(64)
    rows = [(i, " ".join(common + draw(10))) for i in range(2)]
    assert 100 * len(shingles(rows[0][1]) & shingles(rows[1][1])) == 75 * len(shingles(rows[0][1]) | shingles(rows[1][1]))
    got = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id: x.component_id for x in got} == {0: 0, 1: 0}
