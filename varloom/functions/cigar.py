"""CIGAR expressions (built-in higher-order functions, evaluated in the JVM).

Operations: M, =, X align a read base to a reference position; I and S consume
read bases only; D and N consume reference positions only; H and P consume
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

READ_OPS = "MIS=X"
REF_OPS = "MDN=X"
ALIGNED_OPS = "M=X"


def ops(cigar: Column) -> Column:
    """Array of 'len+op' strings of a CIGAR ('*' gives an empty array)."""
    return F.regexp_extract_all(cigar, F.lit(r"(\d+[MIDNSHP=X])"), 1)


def reference_span(cigar: Column) -> Column:
    """Sum of the lengths of reference-consuming operations."""
    lens = F.regexp_extract_all(cigar, F.lit(r"(\d+)[MDN=X]"), 1)
    return F.aggregate(lens, F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint"))


def read_span(cigar: Column) -> Column:
    """Sum of the lengths of read-consuming operations."""
    lens = F.regexp_extract_all(cigar, F.lit(r"(\d+)[MIS=X]"), 1)
    return F.aggregate(lens, F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint"))


def leading_soft_clip(cigar: Column) -> Column:
    return F.coalesce(F.nullif(F.regexp_extract(cigar, r"^(\d+)S", 1), F.lit("")).cast("int"), F.lit(0))


def trailing_soft_clip(cigar: Column) -> Column:
    return F.coalesce(F.nullif(F.regexp_extract(cigar, r"(\d+)S$", 1), F.lit("")).cast("int"), F.lit(0))


def aligned_blocks(cigar: Column, pos: Column) -> Column:
    """Array of struct(ref_start, read_off, len) for every M/=/X operation, with
    the reference start (0-based) and the offset of its first read base.

    Most reads have one operation, an M, and need no walk."""
    steps = F.transform(
        ops(cigar),
        lambda o: F.struct(
            F.regexp_extract(o, r"^(\d+)", 1).cast("int").alias("l"),
            F.regexp_extract(o, r"([MIDNSHP=X])$", 1).alias("c"),
        ),
    )

    def offsets_before(allowed: str) -> Column:
        # running length of the earlier operations that consume `allowed`
        return F.transform(
            steps,
            lambda s, i: F.aggregate(
                F.slice(steps, 1, i),
                F.lit(0).cast("bigint"),
                lambda acc, t: acc + F.when(F.lit(allowed).contains(t["c"]), t["l"]).otherwise(0),
            ),
        )

    zipped = F.arrays_zip(
        steps.alias("s"), offsets_before(READ_OPS).alias("q"), offsets_before(REF_OPS).alias("r")
    )
    kept = F.filter(zipped, lambda z: F.lit(ALIGNED_OPS).contains(z["s"]["c"]) & (z["s"]["l"] > 0))
    walked = F.transform(
        kept,
        lambda z: F.struct(
            (pos + z["r"]).alias("ref_start"), z["q"].cast("int").alias("read_off"), z["s"]["l"].alias("len")
        ),
    )
    whole = F.struct((pos + F.lit(0).cast("bigint")).alias("ref_start"), F.lit(0).alias("read_off"),
                     F.rtrim(cigar, F.lit("M")).try_cast("int").alias("len"))
    return F.when(cigar.rlike(r"^0*[1-9]\d{0,8}M$"), F.array(whole)).otherwise(walked)
