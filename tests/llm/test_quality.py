"""Text measurements against a plain count, and rules on labelled documents."""

from collections import Counter

import numpy as np
import pandas as pd
import re

from varloom.llm import quality

TEXTS = [
    None, "", " \n\t", "a a a a", "one two three one two three four", "x\nx\n\nx \n  \nx", "É#ü* $ö%&|<>",
    "no break is one", "a b c\na b c\na b c", "tail\n", "w " * 5000, "Ab!\r\nAb!\r\n", "a b a b a",
]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = list(zip(words, words[1:], words[2:]))
    often = Counter(triples)
    inside = {i + j for i, t in enumerate(triples) if often[t] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside), len(lines), len(re.findall("[A-Z]", text)), text.count("!")]


def test_counts_match_plain_count(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r[0]: list(r[1:]) for r in rows.select("doc_id", quality.text_counts("text").alias("c")).select("doc_id", "c.*").collect()}
    assert got == {i: plain(t) for i, t in enumerate(TEXTS)}


def test_list_finds_planted_rule_and_leaves_the_rest():
    random = np.random.default_rng(5)
    x = pd.DataFrame({"a": random.random(3000), "b": random.random(3000)})
    poor = ((x.a > 0.8) & (x.b < 0.5)).to_numpy() | (x.b > 0.95).to_numpy()
    rules = quality.learn_rules(x, poor)
    found = np.any([quality.meets(r, x) for r in rules], axis=0)
    assert (found == poor).mean() > 0.98


def test_no_labels_give_no_rules(spark):
    documents = spark.createDataFrame([(1, "word " * 60, 5)], "doc_id long, text string, counts int")
    labels = spark.createDataFrame([(1, None), (None, 0)], "doc_id long, quality int")
    rules = quality.fit_rules(documents, labels)
    row = quality.judged(documents, rules).first()
    assert rules == [] and row.doc.counts == 5 and row.base_failed and not row.kept


def test_labelled_documents_are_told_apart(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    even, odd = labels.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 1 and quality is not null")
    rules = quality.fit_rules(documents, even)
    got = (quality.judged(documents, rules).selectExpr("doc.doc_id", "rule is null as fine", "base_failed")
           .join(odd, "doc_id").toPandas())
    assert rules and got.fine[got.quality == 1].mean() > 0.98
    assert (~got.fine | got.base_failed)[got.quality == 0].mean() > 0.8
