"""Quality rules: a decision list learned from labelled documents.

Every text is measured once. Sequential covering then learns from the
measurements of labelled documents which ones are poor: a rule grows by the
threshold that gains most, is pruned on rows held back, and its documents are
taken out before the next rule is learned. The list becomes one Spark
conditional expression that names the first rule a document meets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from varloom.llm.textscan import BLANKS, Scan, mix, ngrams, pieces

#: Labelled documents that the rules are learned from, chosen by a hash of their id.
SAMPLE_ROWS = 20_000
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def measure(texts: list[bytes]) -> np.ndarray:
    """The COUNTS of each text, one row per text."""
    at = Scan(texts)
    blank = at.blank()
    starts, ends = at.runs(~blank)
    text = at.text_of(starts)
    salt = mix(np.arange(len(texts), dtype=np.uint64))

    triples = np.flatnonzero(text[: max(0, len(text) - 2)] == text[2:])
    again = triples[repeated(ngrams(at.hashes(starts, ends), 3)[triples] ^ salt[text[triples]])]
    inside = np.zeros(len(starts), bool)
    for j in range(3):
        inside[again + j] = True

    feeds = np.flatnonzero(at.data == 10)
    line_starts, line_ends = feeds[:-1] + 1, feeds[1:]
    worded = np.concatenate(([0], np.cumsum(~blank)))
    full = worded[line_ends] > worded[line_starts]
    line_starts, line_ends = line_starts[full], line_ends[full]
    line_text = at.text_of(line_starts)
    _, first = np.unique(at.hashes(line_starts, line_ends) ^ salt[line_text], return_index=True)
    copy = np.ones(len(line_starts), bool)
    copy[first] = False

    per_text = lambda index, mask=None: np.bincount(index if mask is None else index[mask], minlength=len(texts))
    lead = (at.data & 0xC0) != 0x80
    return np.stack([
        per_text(text), at.per_text(lead & ~blank), at.per_text(np.isin(at.data, list(SYMBOLS))),
        per_text(line_text, copy), per_text(text, inside), per_text(line_text),
        at.per_text((at.data >= 65) & (at.data <= 90)), at.per_text(at.data == 33)], axis=1)


@F.pandas_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def text_counts(texts: pd.Series) -> pd.DataFrame:
    """Measurements of whole texts; a null or empty text has zeros.

    n_words: runs of characters other than ASCII blanks; word_chars: code points
    in them; n_symbols: characters of #*$%&|<>; n_dup_lines: lines with a word
    that equal an earlier line; n_repeat_words: words in 3-word windows that the
    text has twice or more; n_lines: lines with a word; n_capitals: A to Z;
    n_marks: exclamation marks.
    """
    rows = [measure(run) for _, run in pieces(texts.tolist())]
    return pd.DataFrame(np.concatenate(rows) if rows else np.zeros((0, len(COUNTS)), np.int64), columns=COUNTS)


def shares(counts) -> dict:
    """The measures that rules may test, as columns of Spark or pandas alike."""
    words, chars = counts["n_words"] + 1.0, counts["word_chars"] + 1.0
    return {
        "words": counts["n_words"] * 1.0, "chars_per_word": counts["word_chars"] / words,
        "symbols_per_word": counts["n_symbols"] / words, "repeat_share": counts["n_repeat_words"] / words,
        "dup_line_share": counts["n_dup_lines"] / (counts["n_lines"] + 1.0),
        "capital_share": counts["n_capitals"] / chars, "marks_per_word": counts["n_marks"] / words,
    }


Rule = list[tuple[str, str, float]]


def meets(rule: Rule, x: pd.DataFrame) -> np.ndarray:
    hit = np.ones(len(x), bool)
    for name, side, bound in rule:
        hit &= (x[name] >= bound if side == ">=" else x[name] <= bound).to_numpy()
    return hit


def grow(x: pd.DataFrame, poor: np.ndarray, depth: int) -> Rule:
    """Add the threshold with the highest information gain until no good document is left."""
    rule: Rule = []
    inside = np.ones(len(x), bool)
    while len(rule) < depth and (~poor[inside]).any():
        p, n = poor[inside].sum(), (~poor[inside]).sum()
        best = (0.0, None)
        for name in x:
            values = x[name].to_numpy()[inside]
            order = np.argsort(values)
            v, y = values[order], poor[inside][order]
            cuts = np.flatnonzero(v[1:] > v[:-1])
            if not len(cuts):
                continue
            below = np.cumsum(y)[cuts]
            for side, tp, all_in, bound in (
                ("<=", below, cuts + 1, (v[cuts] + v[cuts + 1]) / 2),
                (">=", p - below, len(v) - cuts - 1, (v[cuts] + v[cuts + 1]) / 2),
            ):
                gain = tp * (np.log2(np.maximum(tp, 1e-9) / all_in) - np.log2(p / (p + n)))
                k = int(np.argmax(gain))
                if gain[k] > best[0]:
                    best = (float(gain[k]), (name, side, float(f"{bound[k]:.4g}")))
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= meets(rule[-1:], x)
        if not poor[inside].any():
            return rule[:-1]
    return rule


def learn_rules(x: pd.DataFrame, poor: np.ndarray, purity: float = 0.95, most: int = 12, depth: int = 4) -> list[Rule]:
    """Ordered rules for poor documents, each right on at least `purity` of the rows held back.

    Every third row is held back for pruning: conditions are dropped from the
    end while that improves the rule there.
    """
    rules: list[Rule] = []
    held = np.arange(len(x)) % 3 == 2
    left = np.ones(len(x), bool)
    while len(rules) < most and (poor & left & ~held).any():
        rule = grow(x[left & ~held], poor[left & ~held], depth)

        def worth(r: Rule) -> float:
            hit = meets(r, x) & held & left
            good = int((hit & ~poor).sum())
            return (int((hit & poor).sum()) - good / (1 - purity)) / max(1, (held & left).sum())

        if not rule:
            break
        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth)
        if worth(rule) <= 0:
            break
        rules.append(rule)
        left &= ~meets(rule, x)
    return rules


def first_rule_met(rules: list[Rule], counts: Column) -> Column:
    """The text of the first rule that a document meets, else null."""
    measures = shares({c: counts[c] for c in COUNTS})
    chain = None
    for rule in rules:
        test = F.lit(True)
        for name, side, bound in rule:
            test &= measures[name] >= bound if side == ">=" else measures[name] <= bound
        said = F.lit(" and ".join(f"{name} {side} {bound:g}" for name, side, bound in rule))
        chain = F.when(test, said) if chain is None else chain.when(test, said)
    return F.lit(None).cast("string") if chain is None else chain


def fit_rules(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules learned from up to `rows` documents with a quality label of 0 (poor) or 1.

    Labels without document or quality are left out; of repeated labels the
    lowest counts. Without labels of both kinds there are no rules.
    """
    known = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = (documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")
              .select("doc_id", "quality", text_counts(F.col("text").cast("string")).alias("counts"))
              .select("doc_id", "quality", "counts.*").toPandas())
    sample = sample.sort_values(["doc_id", *COUNTS], ignore_index=True)
    return learn_rules(pd.DataFrame(shares(sample)), (sample["quality"] == 0).to_numpy())


def judged(documents: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """Each document as struct `doc`, with `counts`, `base_failed`, `rule` (the one met) and `kept`.

    The base test fails texts under 50 words and those with more than half of
    their words in repeated windows; so null and empty texts fail.
    """
    measured = documents.select(F.struct("*").alias("doc"),
                                text_counts(F.col(text_col).cast("string")).alias("counts"))
    failed = (F.col("counts.n_words") < 50) | (100 * F.col("counts.n_repeat_words") > 50 * F.col("counts.n_words"))
    return (measured.withColumn("base_failed", failed).withColumn("rule", first_rule_met(rules, F.col("counts")))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
