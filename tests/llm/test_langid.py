"""Held-out accuracy of the language network, its gradient, and odd texts."""

import numpy as np

from varloom.llm import langid


def test_held_out_accuracy_and_odd_texts(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").where("text is not null")
    network = langid.fit_network(documents.where("doc_id % 3 != 1"), texts=300)
    got = langid.with_language(documents.where("doc_id % 3 = 1"), network).join(documents, "doc_id").toPandas()
    assert (got.lang_pred == got.lang).mean() > 0.97 and got.score.between(0, 1).all()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "the " * 50_000), (4, "é")], "doc_id int, text string")
    rows = [(r.doc_id, r.lang_pred, r.score) for r in langid.with_language(odd, network).collect()]
    assert sorted(rows)[:3] == [(k, "und", 0.0) for k in (1, 2, 3)] and len(rows) == 5


def test_windows_cover_whole_texts():
    windows, owner = langid.windows_of([b"", b"a" * langid.WINDOW, b"b" * (langid.WINDOW + 1)])
    assert owner.tolist() == [0, 1, 2, 2] and (windows != 0).sum() == 2 * langid.WINDOW + 1


def test_training_lowers_the_loss():
    random = np.random.default_rng(0)
    x = random.integers(97, 123, (300, langid.WINDOW)).astype(np.uint8)
    y = random.integers(0, 2, 300)
    x[y == 1, 40:44] = list(b"qzqz")
    network = langid.ByteNetwork.new(["a", "b"])
    network.train(x, y, epochs=20)
    assert (network.predict(x).argmax(1) == y).mean() > 0.95


def test_nothing_labelled(spark):
    rows = spark.createDataFrame([(1, "text", None), (2, None, "en")], "doc_id int, text string, lang string")
    network = langid.fit_network(rows)
    assert [r.lang_pred for r in langid.with_language(rows, network).collect()] == ["und", "und"]
