"""URL parts, rules, and scores on a small made-up link graph."""

import numpy as np
from pyspark.sql import functions as F

from varloom.llm import urlfilter
from varloom.llm.jobs import URL_RULES

PAGES = [
    ("http://A.Example.NET/en/x?y#z", "a.example.net", "/en/x", "example.net/en/", "allow"),
    ("https://example.net/de", "example.net", "/de", "net/", "block"),
    ("x://badexample.com/de/?", "badexample.com", "/de/", None, None),
    ("x://m.example.com/de/1", "m.example.com", "/de/1", "example.com/de/", "block"),
    ("ftp://q.org/fr/", "q.org", "/fr/", "org/fr/", "allow"), ("ftp://q.org/fr", "q.org", "/fr", None, None),
    ("a?b://h.net#/c", "h.net", "", None, None), ("no host", "", "", None, "allow"), (None, "", "", None, "allow"),
    ("://net/", "net", "/", "net/", "block"), ("x://\u00c9.net/\n", "\u00c9.net", "/\n", "net/", "block"),
]


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, p[0], None, "x") for i, p in enumerate(PAGES)], "page_id long, url string, html string, host string")
    got = {r.page_id: r for r in urlfilter.judged_urls(pages, URL_RULES).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(PAGES):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict in ([verdict] if verdict else ["allow", "block"])


def test_scores_follow_and_oppose_links(spark):
    links = [("good", "a", 3.0), ("good", "b", 1.0), ("a", "b", 1.0), ("c", "bad", 1.0), ("d", "c", 1.0), ("bad", "a", 1.0)]
    seeds = [("good", "trust", 1.0), ("bad", "distrust", 1.0)]
    got = urlfilter.host_scores(spark.createDataFrame(links, "source string, target string, weight double"),
                                spark.createDataFrame(seeds, "host string, flow string, seed double"), settled=1e-11)
    names = sorted({x for s, t, _ in links for x in (s, t)})
    at = {n: k for k, n in enumerate(names)}
    matrix = np.zeros((len(names),) * 2)
    for s, t, w in links:
        matrix[at[s], at[t]] = w
    expected = {}
    for flow, m, seed in (("trust", matrix, "good"), ("distrust", matrix.T, "bad")):
        share = m / np.maximum(m.sum(1, keepdims=True), 1e-300)
        start = np.eye(len(names))[at[seed]]
        x = start
        for _ in range(300):
            x = 0.15 * start + 0.85 * x @ share
        expected[flow] = x
    rows = {r.host: r for r in got.collect()}
    for n in names:
        for flow in expected:
            assert abs((rows[n][flow] if n in rows else 0.0) - expected[flow][at[n]]) < 1e-9


def test_hosts_without_rule_take_the_side_of_their_links(spark):
    link = '<a class=x HREF="https://{}/p">'.format
    pages = [(1, "x://good.org/fr/", link("friend.io")), (2, "x://friend.io/", ""), (3, "x://spam.io/", link("evil.net")),
             (4, "x://evil.net/", ""), (5, "x://alone.io/", "<a href='/own'>"), (None, "x://evil.net/", None)]
    got = urlfilter.judged_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), URL_RULES)
    assert {r.page_id: r.verdict for r in got.collect()} == {1: "allow", 2: "allow", 3: "block", 4: "block", 5: "allow", None: "block"}
    assert urlfilter.judged_urls(got.select("page_id", F.lit("").alias("url"), F.lit("").alias("html")).limit(0), URL_RULES).count() == 0


def test_scores_reach_the_end_of_long_chains(spark):
    pages = [(0, "x://h0.io/", '<a href="//evil.net/">')] + [(i, f"x://h{i}.io/", f'<a href="//h{i - 1}.io/">') for i in range(1, 24)]
    pages += [(99, "x://evil.net/", ""), (99, "x://evil.net/", ""), (100, "x://h100.io/", "long " * 200_000)]
    got = urlfilter.judged_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), URL_RULES).collect()
    assert len(got) == len(pages)  # repeated rows each get a verdict
    assert {r.page_id for r in got if r.verdict == "allow"} == {100}
