"""Order-dependent scans expressed as two-level (block, then row) computations.

Text files come as one row per line with a global ordinal. Questions such as
"which header does this line belong to" or "how many bases precede this line in
its contig" are prefix computations over file order. A single window ordered over
all lines would pull the whole file into one task, so both helpers here cut the
order into blocks of `block_size` ordinals:

1. aggregate each block to one row (a table of n_rows / block_size rows),
2. scan that small table to get what every block carries in from earlier ones,
3. finish inside each block with a window partitioned by block.

The same scheme serves positions along a contig (block = pos div size), so a
hot contig or sample is spread over many tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varloom.session import stored

DEFAULT_BLOCK = 1 << 20


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def running_totals(
    df: DataFrame,
    order_cols: Sequence[str] | str,
    values: Mapping[str, Column],
    group_cols: Sequence[str] = (),
    block: Column | None = None,
    block_size: int = DEFAULT_BLOCK,
    inclusive: bool = False,
) -> DataFrame:
    """Add, for each name in `values`, the sum of that value over the earlier rows
    of the row's group in `order_cols` order (or including the row itself when
    `inclusive`). `block` defaults to `first order column div block_size`; it
    must be non-decreasing in the order.
    """
    order_cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    groups = list(group_cols)
    blk = block if block is not None else F.expr(f"`{order_cols[0]}` div {int(block_size)}")
    work = df.withColumn("_blk", blk)
    for name, expr in values.items():
        work = work.withColumn(f"_v_{name}", expr.cast("bigint"))

    totals = work.groupBy(*groups, "_blk").agg(
        *[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values]
    )
    earlier_blocks = (Window.partitionBy(*groups) if groups else Window).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = totals.select(
        *[F.col(g).alias(f"_g_{g}") for g in groups],
        F.col("_blk").alias("_g_blk"),
        *[F.coalesce(F.sum(f"_t_{n}").over(earlier_blocks), F.lit(0)).alias(f"_c_{n}") for n in values],
    )
    cond = F.lit(True)
    for g in groups:
        cond = cond & work[g].eqNullSafe(carry[f"_g_{g}"])
    cond = cond & (work["_blk"] == carry["_g_blk"])
    joined = work.join(carry, cond, "left")

    within = Window.partitionBy(*groups, "_blk").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    for n in values:
        joined = joined.withColumn(
            n, F.coalesce(F.col(f"_c_{n}"), F.lit(0)) + F.coalesce(F.sum(f"_v_{n}").over(within), F.lit(0))
        )
    drop = ["_blk", "_g_blk"] + [f"_g_{g}" for g in groups]
    drop += [f"_v_{n}" for n in values] + [f"_c_{n}" for n in values]
    return joined.drop(*drop)


def dense_index(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    block: Column | None = None,
    block_size: int = DEFAULT_BLOCK,
    out_col: str = "idx",
) -> DataFrame:
    """0-based row index in `order_cols` order within each group, computed by
    blocks (see module docstring). `order_cols` must be unique within a group."""
    return running_totals(
        df, order_cols, {out_col: F.lit(1)}, group_cols=group_cols, block=block, block_size=block_size
    )


def running_max(
    df: DataFrame,
    order_cols: Sequence[str] | str,
    values: Mapping[str, Column],
    group_cols: Sequence[str] = (),
    block: Column | None = None,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add, for each name in `values`, the maximum of that value over the earlier
    rows of the row's group (null for the first row), computed by blocks."""
    order_cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    groups = list(group_cols)
    blk = block if block is not None else F.expr(f"`{order_cols[0]}` div {int(block_size)}")
    work = df.withColumn("_blk", blk)
    for name, expr in values.items():
        work = work.withColumn(f"_v_{name}", expr)
    tops = work.groupBy(*groups, "_blk").agg(*[F.max(f"_v_{n}").alias(f"_t_{n}") for n in values])
    earlier_blocks = (Window.partitionBy(*groups) if groups else Window).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = tops.select(
        *[F.col(g).alias(f"_g_{g}") for g in groups],
        F.col("_blk").alias("_g_blk"),
        *[F.max(f"_t_{n}").over(earlier_blocks).alias(f"_c_{n}") for n in values],
    )
    cond = work["_blk"] == carry["_g_blk"]
    for g in groups:
        cond = cond & work[g].eqNullSafe(carry[f"_g_{g}"])
    joined = work.join(carry, cond, "left")
    within = Window.partitionBy(*groups, "_blk").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    for n in values:
        joined = joined.withColumn(n, F.greatest(F.col(f"_c_{n}"), F.max(f"_v_{n}").over(within)))
    drop = ["_blk", "_g_blk"] + [f"_g_{g}" for g in groups]
    drop += [f"_v_{n}" for n in values] + [f"_c_{n}" for n in values]
    return joined.drop(*drop)


def with_previous(
    df: DataFrame,
    order_cols: Sequence[str] | str,
    cols: Sequence[str],
    group_cols: Sequence[str] = (),
    block: Column | None = None,
    block_size: int = DEFAULT_BLOCK,
    out_col: str = "prev",
) -> DataFrame:
    """Add `out_col`, a struct of `cols` from the previous row of the same group
    in order (null for the first row). Inside a block this is a lag; the first
    row of a block takes the last row of the nearest earlier non-empty block."""
    order_cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    groups = list(group_cols)
    blk = block if block is not None else F.expr(f"`{order_cols[0]}` div {int(block_size)}")
    work = df.withColumn("_blk", blk).withColumn("_row", F.struct(*[F.col(c) for c in cols]))
    order_key = F.struct(*[F.col(c) for c in order_cols])
    lasts = work.groupBy(*groups, "_blk").agg(F.max_by("_row", order_key).alias("_last"))
    by_block = (Window.partitionBy(*groups) if groups else Window).orderBy("_blk")
    carry = lasts.select(
        *[F.col(g).alias(f"_g_{g}") for g in groups],
        F.col("_blk").alias("_g_blk"),
        F.lag("_last", 1).over(by_block).alias("_carry"),
    )
    cond = work["_blk"] == carry["_g_blk"]
    for g in groups:
        cond = cond & work[g].eqNullSafe(carry[f"_g_{g}"])
    joined = work.join(carry, cond, "left")
    within = Window.partitionBy(*groups, "_blk").orderBy(*order_cols)
    joined = joined.withColumn(out_col, F.coalesce(F.lag("_row", 1).over(within), F.col("_carry")))
    return joined.drop("_blk", "_row", "_g_blk", "_carry", *[f"_g_{g}" for g in groups])


def nsjoin(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on columns with null-safe equality, keeping one copy of the keys."""
    renamed = right
    for c in on:
        renamed = renamed.withColumnRenamed(c, f"_r_{c}")
    cond = F.lit(True)
    for c in on:
        cond = cond & left[c].eqNullSafe(renamed[f"_r_{c}"])
    out = left.join(renamed, cond, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        for c in on:
            out = out.withColumn(c, F.coalesce(left[c], renamed[f"_r_{c}"]))
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return out
    return out.drop(*[f"_r_{c}" for c in on])


def ranked(df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = (), out_col: str = "rank",
           total_col: str | None = None, few_groups: bool = False) -> DataFrame:
    """Add each row's 0-based rank in `order_cols` order within its group and, with
    `total_col`, the number of rows of the group.

    Rows are range-partitioned on (group, order), so one group may span any
    number of tasks, and written to the shared folder. A rank is the number of
    the group's rows in earlier partitions plus the row's place in its own.
    Rows that tie on all columns get ranks in some order, fixed once written.
    With `few_groups`, such as samples, the row counts are sent to every task and
    the rows stay where they are.
    """
    groups = list(group_cols)
    keys = [F.col(c).asc_nulls_first() for c in (*groups, *order_cols)]
    rows = stored(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(
        "_at", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("_at", 33)
    held = rows.groupBy(part.alias("_p"), *[F.col(g).alias(f"_g_{g}") for g in groups]).agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*[f"_g_{g}" for g in groups])
    earlier = group.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    held = held.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    held = held.withColumn("_total", F.sum("_n").over(group))
    cond = part == held["_p"]
    for g in groups:
        cond = cond & rows[g].eqNullSafe(held[f"_g_{g}"])
    out = rows.join(F.broadcast(held) if few_groups else held, cond).withColumn(out_col, F.col("_before") + F.col("_at") - F.col("_first"))
    if total_col:
        out = out.withColumn(total_col, F.col("_total"))
    return out.drop("_at", "_p", "_first", "_n", "_before", "_total", *[f"_g_{g}" for g in groups])
