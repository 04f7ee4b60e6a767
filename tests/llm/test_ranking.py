"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from varloom.llm import ranking


def terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain(documents, items, k):
    docs = [(i, Counter(terms(t))) for i, t in documents if i is not None]
    docs = [(i, c, sum(c.values())) for i, c in docs if c]
    n, total = len(docs), sum(d[2] for d in docs)
    df = Counter(t for _, c, _ in docs for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c, size in docs:
            m = 100 - 75 + 75 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text))
            scored.append((-score, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(x for x in scored if x[0] < 0)[:k], 1)]
    return sorted(out, key=repr)


def case():
    r = random.Random(9)
    words = [f"w{i}" for i in range(300)] + ["Ünder", "LOUD", "a_b", "x-y", "7", "naïve"]
    text = lambda n: " ".join(words[min(int(r.expovariate(0.02)), len(words) - 1)] + r.choice(["", ".", "\n"]) for _ in range(n))
    documents = [(i, text(r.randrange(1, 60))) for i in range(900)]
    documents += [(1000 + i, documents[5][1]) for i in range(40)] + [documents[8]] * 3
    documents += [(2000, None), (2001, ""), (2002, "?!"), (2003, text(30_000)), (None, "w1 w2")]
    items = [(f"q{i}", text(r.randrange(1, 40))) for i in range(25)]
    return documents, items + [("copy", documents[5][1]), ("none", "unheard"), ("null", None), ("twice", "w3 w3 W3"), ("q1", "loud")]


@pytest.mark.parametrize("limits", [{}, {"SEEDS": 30, "BUCKET": 16, "FOCUS": 2, "PASS_TERMS": 60}])
def test_equals_scoring_everything(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ranking, name, value)
    documents, items = case()
    docs = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 as terms", "'x' as item_id").repartition(3)
    got = ranking.ranked_documents(docs, spark.createDataFrame(items, "item_id string, text string").selectExpr("*", "5 as doc_id"))
    assert sorted(map(tuple, got.collect()), key=repr) == plain(documents, items, 10)


def test_empty_tables(spark):
    documents, items = (spark.createDataFrame([], f"{c}_id long, text string") for c in ("doc", "item"))
    one = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert ranking.ranked_documents(documents, one.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert ranking.ranked_documents(one, items).count() == 0
