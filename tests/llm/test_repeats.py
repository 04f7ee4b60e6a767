"""Removal of repeated byte strings against a look-up of every string."""

import random

import pytest

from varloom.llm import repeats


def plain(rows, length):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            s = data[i : i + length]
            if s in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(s)
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out[doc_id] = (bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), runs)
    return out


def case():
    r = random.Random(6)
    draw = lambda n: "".join(r.choice(["th", "e ", "an", "é", "or", "xq ", "\n", "z"]) for _ in range(n))
    common = [draw(n) for n in (60, 90, 200)]
    rows = [(0, None), (1, ""), (2, "a" * 99), (3, "a" * 100), (4, "a" * 350), (5, "ab" * 300), (6, common[2] * 3)]
    for k in range(7, 120):
        text = draw(r.randrange(200))
        for _ in range(r.randrange(4)):
            piece = r.choice(common)
            lo = r.randrange(len(piece) // 2)
            text += piece[lo : lo + r.randrange(20, 400)] + draw(r.randrange(3))
        rows.append((k, text))
    return rows + [(k, rows[6 + k % 9][1]) for k in range(200, 240)]


@pytest.mark.parametrize("rows_in_batch, crowd", [(10_000, 10_000), (7, 10_000), (10_000, 3), (7, 0)])
def test_matches_look_up_of_every_string(spark, monkeypatch, rows_in_batch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rows = case()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_in_batch)
    try:
        documents = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, place int").repartition(5)
        got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in repeats.without_repeats(documents).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == plain(rows, repeats.LENGTH)


def test_no_documents(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_no_group_holds_all_phrases_of_a_common_line(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", 50)
    monkeypatch.setattr(repeats, "compared", lambda contested, *rest, f=repeats.compared: seen.append(contested) or f(contested, *rest))
    r, seen = random.Random(3), []
    draw = lambda n: "".join(r.choice("abcdefghijklmnop ") for _ in range(n))
    line = draw(90)  # shorter than a string that counts, so each text around it makes a phrase of its own
    rows = [(k, draw(150) + line + draw(150)) for k in range(400)]
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {x.doc_id: (bytes(x.kept), x.n_bytes, x.n_removed, x.n_spans) for x in got.collect()} == plain(rows, repeats.LENGTH)
    sizes = [x["count"] for x in seen[0].groupBy("key").count().collect()]
    assert len(sizes) > 400 and max(sizes) <= 50


def test_repeated_rows_keep_one_text(spark):
    r = random.Random(8)
    text, other = ("".join(r.choice("abcdefgh ") for _ in range(300)) for _ in range(2))
    rows = [(1, text), (1, text), (2, text), (None, "n" * 50), (None, other), (3, None), (3, other)]
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted(((r.doc_id, bytes(r.kept).decode(), r.n_bytes, r.n_removed) for r in got), key=repr)
    assert kept == sorted([(None, other, 300, 0), (None, "n" * 50, 50, 0), (1, "", 300, 300), (1, text, 300, 0), (2, "", 300, 300),
                           (3, "", 0, 0), (3, "", 300, 300)], key=repr)
