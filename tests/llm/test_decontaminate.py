"""Benchmark overlap against a search of every window."""

import random
import re

from varloom.llm.decontaminate import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(documents, items):
    out = []
    for doc_id, text in documents:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            v = words(item)
            size = min(10, len(v))
            windows = {tuple(v[i : i + size]) for i in range(len(v) - size + 1)} if v else set()
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit |= {*range(i, i + size)}
                    found.add(str(item_id))
        out.append((doc_id, len(w), len(hit), sorted(found)))
    return sorted(out)


def case():
    r = random.Random(3)
    draw = lambda n: [r.choice("ab cd éf gh 12 ij".split()) + r.choice("xyzuvw") for _ in range(n)]
    items = [(i, " ".join(draw(n))) for i, n in enumerate([40, 25, 10, 9, 3, 1, 12])]
    items += [(7, None), (8, "!? .."), (9, items[0][1]), (10, items[0][1][:60])]
    documents = [(0, None), (1, ""), (2, "-- !"), (3, " ".join(draw(400)))]
    for k in range(40):
        cut = items[k % 7][1].split()
        lo = r.randrange(len(cut))
        inner = ", ".join(cut[lo : lo + r.randrange(1, 30)]).upper().replace("É", "é")
        documents.append((k + 4, " ".join(draw(r.randrange(30))) + "\n" + inner + ". " + " ".join(draw(r.randrange(30)))))
    documents += [(50, items[0][1]), (50, items[0][1]), (51, " ".join(draw(30_000)))]
    return documents, items


def found(spark, documents, items, **options):
    docs = spark.createDataFrame([(*d, 1, 2) for d in documents], "doc_id long, text string, row int, hits int")
    rows = contamination(docs, spark.createDataFrame(items, "item_id int, text string"), **options).collect()
    return sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in rows)


def test_matches_search_of_every_window(spark):
    documents, items = case()
    assert found(spark, documents, items) == plain(documents, items)


def test_several_blocks_of_fingerprints_change_nothing(spark):
    documents, items = case()
    assert found(spark, documents, items, block=20) == plain(documents, items)


def test_empty_tables(spark):
    documents, items = case()
    assert found(spark, documents[:5], []) == plain(documents[:5], [])
    assert found(spark, [], items) == []
