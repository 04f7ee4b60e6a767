"""URL filters: rules for hosts and paths, and link-graph scores for the rest.

Pages that a rule decides make their hosts seeds. Trust flows from allowed
seeds along the links between hosts (personalised PageRank); distrust flows
from blocked seeds against the links, to those that point at them. A host and
its parent domain count as linked both ways. A host with more distrust than
trust is blocked where no rule decides.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varloom.session import stored

DAMPING, DISTRUST = 0.85, 0.5
#: Scores are settled once a few more rounds move less than this share of them and reach no new host.
SETTLED = 0.01
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""


def lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_part(url: Column, part: int) -> Column:
    """Host (1) or path (2) of a URL; empty for null and for text without ://."""
    return F.coalesce(F.regexp_extract(url.cast("string"), r"^(?s:.*?)://([^/?#]*)([^?#]*)", part), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else null. A rule is a host, which stands for
    its subdomains too, and the start of a path."""
    chain = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        chain = F.when(fits, F.lit(rule)).otherwise(chain)
    return chain


def verdict_of(rule: Column, rules: dict[str, str]) -> Column:
    return F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))[rule] if rules else F.lit(None).cast("string")


def host_links(pages: DataFrame) -> DataFrame:
    """source, target, weight: links between different hosts. pages: host, html."""
    found = F.regexp_extract_all(lower(F.col("html").cast("string")), F.lit(LINK), F.lit(1))
    pointed = pages.select(F.col("host").alias("source"), F.explode(found).alias("target"))
    hosts = pages.select("host").union(pointed.select("target")).distinct()
    parent = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    up = hosts.select(F.col("host").alias("source"), parent.alias("target"))
    both = up.union(up.select("target", "source"))
    return (pointed.union(both).where("source != '' and target != '' and source != target")
            .groupBy("source", "target").agg(F.count("*").cast("double").alias("weight")))


def host_scores(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, settled: float = SETTLED) -> DataFrame:
    """host, trust, distrust. seeds: host, flow (trust or distrust), seed (sums to 1 per flow).

    Every host that links lead to from a seed gets a score, however far it is."""
    ways = links.select(F.lit("trust").alias("flow"), F.col("source").alias("host"), F.col("target").alias("next"), "weight").union(
        links.select(F.lit("distrust"), "target", "source", "weight"))
    total = ways.groupBy("flow", "host").agg(F.sum("weight").alias("total"))
    ways = stored(ways.join(total, ["flow", "host"]).select("flow", "host", "next", (F.col("weight") / F.col("total")).alias("share")),
                  "host-links")
    start = seeds.select("flow", "host", (F.col("seed") * (1 - damping)).alias("score"))
    scores = stored(seeds.select("flow", "host", F.col("seed").alias("score")), "host-scores")
    while True:
        before = scores
        for _ in range(5):
            moved = scores.join(ways, ["flow", "host"]).select("flow", F.col("next").alias("host"),
                                                               (F.col("score") * F.col("share") * damping).alias("score"))
            scores = moved.union(start).groupBy("flow", "host").agg(F.sum("score").alias("score"))
        scores = stored(scores, "host-scores")
        both = scores.join(before.withColumnRenamed("score", "old"), ["flow", "host"], "left")
        new, change = both.agg(F.count_if(F.col("old").isNull()), F.sum(F.abs(F.col("score") - F.coalesce("old", F.lit(0.0))))).first()
        if not new and (change or 0.0) <= settled:
            break
    return scores.groupBy("host").agg(*(F.sum(F.when(F.col("flow") == f, F.col("score")).otherwise(0.0)).alias(f)
                                        for f in ("trust", "distrust")))


def judged_urls(pages: DataFrame, rules: dict[str, str], distrust: float = DISTRUST) -> DataFrame:
    """page_id, host, path, rule, verdict, trust and distrust of every page.

    rules: rule to `allow` or `block`. Without a rule, a page is blocked if
    distrust is more than that share of its host's score; hosts that no score
    reaches are allowed, and so are pages without a host. Null html has no links;
    repeated rows each get a verdict and count as often in links and seeds.
    """
    parts = pages.select("page_id", url_part(F.col("url"), 1).alias("host"), url_part(F.col("url"), 2).alias("path"), "html")
    parts = parts.withColumn("host", lower(F.col("host")))
    rule = rule_for(F.col("host"), F.col("path"), rules)
    judged = parts.withColumn("rule", rule).withColumn("said", verdict_of(F.col("rule"), rules))
    counts = stored(judged.where("said is not null and host != ''").groupBy("host", "said").count(), "host-seeds")
    sums = counts.groupBy("said").agg(F.sum("count").alias("all"))
    seeds = counts.join(sums, "said").select(
        "host", F.when(F.col("said") == "allow", "trust").otherwise("distrust").alias("flow"), (F.col("count") / F.col("all")).alias("seed"))
    scores = host_scores(host_links(parts), seeds)
    blocked = F.col("distrust") > distrust * (F.col("trust") + F.col("distrust"))
    return judged.drop("html").join(scores, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("said", F.when(blocked, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")
