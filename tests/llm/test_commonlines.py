"""Lines shared by many documents, against a plain version."""

import random

from varloom.llm import commonlines

BLANKS = " \t\n\v\f\r"


def plain(documents, min_chars=40, min_documents=5):
    fold = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))
    holders = {}
    for i, text in documents:
        for line in (text or "").split("\n"):
            if i is not None and len(fold(line)) >= min_chars:
                holders.setdefault(fold(line), set()).add(i)
    gone = {key: max(ids) for key, ids in holders.items() if len(ids) >= min_documents}
    out = []
    for i, text in documents:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or gone.get(fold(x), i) == i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def case():
    r = random.Random(4)
    shared = [f"{c * 30} notice number {i} " + "é" * r.randrange(12) for i, c in enumerate("abcÄ")]
    rows = []
    for i in range(120):
        lines = [r.choice(["", " ", "short", f"a line of its own that is long enough {i}", *shared, shared[0].upper(),
                           "\t" + shared[1] + " \r", " " + shared[2]]) for _ in range(r.randrange(6))]
        rows.append((i, "\n".join(lines)))
    x = "y" * 40  # exactly long enough, in exactly five documents
    rows += [(200 + i, f"{x}\n{x}\nend") for i in range(5)] + [(300 + i, x[:39]) for i in range(9)]
    rows += [(400 + i, "four documents are not enough for this line") for i in range(4)]
    return rows + [(500, None), (501, ""), (502, (shared[0] + "\n") * 20_000), (None, shared[0]), (7, shared[0]), rows[3], rows[3]]


def test_equals_plain_version(spark, monkeypatch):
    documents = spark.createDataFrame(case(), "doc_id long, text string").selectExpr("*", "1 as keys", "2 as n")
    for hot in (10_000, 2):  # all common lines broadcast, or next to none
        monkeypatch.setattr(commonlines, "HOT", hot)
        got = commonlines.without_common_lines(documents.repartition(5)).collect()
        assert sorted(map(tuple, got), key=repr) == plain(case())


def test_no_documents(spark):
    assert commonlines.without_common_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
