"""Sequence and base-quality expressions (built-in functions only)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType


def revcomp(seq: Column) -> Column:
    """Reverse complement; A/T and C/G swap in either case, other characters stay."""
    return F.reverse(F.translate(seq, "ACGTacgt", "TGCAtgca"))


def phred_array(qual: Column) -> Column:
    """Phred+33 quality string as an array of ints."""
    return F.transform(F.split(qual, ""), lambda ch: F.ascii(ch) - 33)


@F.pandas_udf(LongType())
def _quality_sum(qual: pd.Series, min_q: pd.Series) -> pd.Series:
    texts = qual.fillna("")
    ends = texts.str.len().cumsum().to_numpy(np.int64)
    phred = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64) - 33
    sums = np.concatenate(([0], np.cumsum(np.where(phred >= min_q.iloc[0], phred, 0))))
    return pd.Series(np.diff(sums[ends], prepend=0)).astype("Int64").mask(qual.isna().to_numpy())


def quality_sum(qual: Column, min_q: int = 15) -> Column:
    """Sum of Phred qualities >= min_q."""
    return _quality_sum(qual, F.lit(min_q))


def _phred_class(lo: int, hi: int) -> str:
    """Regex character class of the Phred+33 characters for qualities lo..hi."""
    return f"[\\x{lo + 33:02x}-\\x{hi + 33:02x}]"


def count_quality_at_least(qual: Column, min_q: int) -> Column:
    """Number of bases whose Phred+33 quality is >= min_q (0..93)."""
    return count_chars(qual, _phred_class(int(min_q), 93))


def count_quality_below(qual: Column, max_q: int) -> Column:
    """Number of bases whose Phred+33 quality is < max_q (1..94)."""
    return count_chars(qual, _phred_class(0, int(max_q) - 1))


def count_chars(seq: Column, pattern: str) -> Column:
    """Number of characters of `seq` matching the character class `pattern`."""
    return F.length(seq) - F.length(F.regexp_replace(seq, pattern, ""))


def stripped(text: Column | str) -> Column:
    """Text without white space at either end: blanks, tabs and line ends."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
