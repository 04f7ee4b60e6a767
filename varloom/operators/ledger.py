"""Work-unit ledger: current state per unit, pending units, the bounded
fan-in merge plan and cohort completeness.

A unit is (sample, stage, contig, start, end). The ledger is append-only;
every rule here is an aggregation over it (latest by a total order, earliest
commit), so replaying rows never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varloom.functions.seq import stripped
from varloom.operators.ordered import running_totals

UNIT = ["sample", "stage", "contig", "start", "end"]


def latest_key() -> Column:
    """Order of ledger rows within a unit: committed rows first by time, then
    attempt, then entry id."""
    return F.struct(
        F.col("committed_at").isNotNull().alias("c"), F.col("committed_at").alias("t"),
        F.col("attempt").alias("a"), F.col("entry_id").alias("e"),
    )


def latest(ledger: DataFrame) -> DataFrame:
    """One current row per unit with status 'committed' or 'started'."""
    cols = ["window_kb", "output", "committed_at", "attempt"]
    per = ledger.groupBy(*UNIT).agg(F.max_by(F.struct(*cols), latest_key()).alias("_r"))
    return per.select(
        *UNIT, *[F.col(f"_r.{c}").alias(c) for c in cols],
        F.when(F.col("_r.committed_at").isNotNull(), "committed").otherwise("started").alias("status"),
    )


def first_commits(ledger: DataFrame) -> DataFrame:
    """Earliest commit time per unit (units never committed are left out)."""
    return ledger.filter(F.col("committed_at").isNotNull()).groupBy(*UNIT).agg(
        F.min("committed_at").alias("first_commit")
    )


def daily_commits(firsts: DataFrame) -> DataFrame:
    """Units first committed per (stage, calendar day)."""
    return firsts.groupBy("stage", F.to_date("first_commit").alias("day")).agg(
        F.count(F.lit(1)).alias("units")
    )


def done_units(ledger: DataFrame, stage: str) -> DataFrame:
    """Distinct committed units of a stage: sample, contig, start, end."""
    return ledger.filter((F.col("stage") == stage) & F.col("committed_at").isNotNull()).select(
        "sample", "contig", "start", "end"
    ).distinct()


def call_window_kb(ledger: DataFrame, default_kb: int = 100) -> DataFrame:
    """One row: the window size of the calling stage, the largest window_kb of
    its ledger rows (default when there are none)."""
    return ledger.filter(F.col("stage") == "call").agg(
        F.coalesce(F.max("window_kb"), F.lit(default_kb)).alias("window_kb")
    )


def windows_sized(contigs: DataFrame, size_row: DataFrame) -> DataFrame:
    """tile_windows with the window size taken from a one-row table
    (window_kb), so a size read from data needs no driver round trip."""
    c = contigs.crossJoin(F.broadcast(size_row)).withColumn("_size", F.col("window_kb").cast("bigint") * 1000)
    c = c.withColumn("_nw", F.greatest(F.ceil(F.col("length") / F.col("_size")), F.lit(1)).cast("bigint"))
    first = running_totals(c, "contig_idx", {"_first": F.col("_nw")})
    w = first.select("contig", "contig_idx", "length", "_size", "_first",
                     F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_nw") - 1)).alias("_i"))
    return w.select(
        (F.col("_first") + F.col("_i")).alias("tile_id"), "contig", F.col("contig_idx").cast("int"),
        (F.col("_i") * F.col("_size")).alias("start"),
        F.least((F.col("_i") + 1) * F.col("_size"), F.col("length")).cast("bigint").alias("end"),
    )


def pending_call_units(samples: DataFrame, windows: DataFrame, ledger: DataFrame) -> DataFrame:
    """(sample, window) units without a committed call output: sample,
    contig, start, end, tile_id. Ledger rows outside this grid are ignored."""
    grid = samples.crossJoin(F.broadcast(windows.select("tile_id", "contig", "start", "end")))
    return grid.join(done_units(ledger, "call"), ["sample", "contig", "start", "end"], "left_anti").select(
        "sample", "contig", "start", "end", "tile_id"
    )


def pending_genotype_units(contigs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Whole-contig genotyping units (sample '*') without a committed output."""
    units = contigs.select(F.lit("*").alias("sample"), "contig", F.lit(0).cast("bigint").alias("start"),
                           F.col("length").cast("bigint").alias("end"))
    return units.join(done_units(ledger, "genotype"), ["sample", "contig", "start", "end"], "left_anti")


def merge_plan(inputs: DataFrame, n: int = 500) -> DataFrame:
    """Bounded fan-in merge plan per sample from its input count m: while a
    round has more than n inputs it is cut into consecutive chunks of n (the
    last short) whose outputs feed the next round; the first round with at
    most n inputs is final, one chunk. n below 2 counts as 2. Returns sample,
    round, chunk_no, n_inputs, final; computed from the counts alone."""
    n = max(int(n), 2)
    m = inputs.groupBy("sample").agg(F.count(F.lit(1)).alias("_m"))
    # sizes of successive rounds: m, ceil(m/n), ceil(ceil(m/n)/n), ... until <= n
    sizes = F.aggregate(
        F.sequence(F.lit(1), F.lit(64)),
        F.array(F.col("_m")),
        lambda acc, _: F.when(
            F.element_at(acc, -1) > n, F.concat(acc, F.array(F.ceil(F.element_at(acc, -1) / n).cast("bigint")))
        ).otherwise(acc),
    )
    rounds = m.select("sample", F.posexplode(sizes).alias("round", "_size")).withColumn(
        "final", F.col("_size") <= n
    )
    chunks = rounds.select(
        "sample", "round", "_size", "final",
        F.explode(F.when(F.col("final"), F.array(F.lit(0).cast("bigint"))).otherwise(
            F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col("_size") / n).cast("bigint") - 1))).alias("chunk_no"),
    )
    n_inputs = F.when(F.col("final"), F.col("_size")).otherwise(
        F.least(F.lit(n).cast("bigint"), F.col("_size") - F.col("chunk_no") * n)
    )
    return chunks.select(
        "sample", F.col("round").cast("int"), F.col("chunk_no").cast("int"), n_inputs.cast("bigint").alias("n_inputs"),
        "final",
    )


def merge_inputs(ledger: DataFrame, contigs: DataFrame) -> DataFrame:
    """Committed calling outputs on genome contigs, numbered per sample in
    coordinate order: sample, contig, contig_idx, unit_start, unit_end, input_no."""
    done = latest(ledger).where("stage = 'call' and status = 'committed'").join(
        F.broadcast(contigs.select("contig", "contig_idx")), "contig")
    order = Window.partitionBy("sample").orderBy("contig_idx", "start", "end")
    return done.select("sample", "contig", "contig_idx", F.col("start").alias("unit_start"), F.col("end").alias("unit_end"),
                       (F.row_number().over(order) - 1).alias("input_no"))


def input_records(inputs: DataFrame, records: DataFrame, bin_size: int = 100_000) -> DataFrame:
    """Each input's gVCF records: those of its sample that start inside it."""
    last = F.expr(f"greatest(unit_start, unit_end - 1) div {int(bin_size)}")
    binned = inputs.withColumn("_bin", F.explode(F.sequence(F.expr(f"unit_start div {int(bin_size)}"), last)))
    found = records.drop("contig_idx").withColumn("_bin", F.expr(f"pos div {int(bin_size)}"))
    return found.join(binned, ["sample", "contig", "_bin"]).where("unit_start <= pos and pos < unit_end").drop("_bin")


def merge_counts(inputs: DataFrame, merged: DataFrame, n: int = 500) -> DataFrame:
    """`merge_plan` of the inputs with n_records, the records that each chunk puts out."""
    n = max(int(n), 2)
    plan = merge_plan(inputs, n)
    sizes = merged.groupBy("sample", "input_no").agg(F.count(F.lit(1)).alias("_n"))
    chunk = F.when(F.col("final"), 0).otherwise(F.floor(F.col("input_no") / F.pow(F.lit(float(n)), F.col("round") + 1)))
    held = sizes.join(plan.select("sample", "round", "final").distinct(), "sample").groupBy(
        "sample", "round", chunk.cast("int").alias("chunk_no")).agg(F.sum("_n").alias("n_records"))
    return plan.join(held, ["sample", "round", "chunk_no"], "left").select(
        "sample", "round", "chunk_no", "n_inputs", F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"), "final")


def commits(units: DataFrame, ledger: DataFrame, window_kb: int, output: str) -> DataFrame:
    """Ledger rows that state that the calling units are done, each one attempt
    after the unit's last. `output` is the folder that holds the units' folders."""
    tried = ledger.where("stage = 'call'").groupBy("sample", "contig", "start", "end").agg(F.max("attempt").alias("_last"))
    return units.join(tried, ["sample", "contig", "start", "end"], "left").select(
        F.xxhash64("sample", "contig", "start", "end", F.lit(output)).alias("entry_id"), "sample", F.lit("call").alias("stage"),
        "contig", "start", "end", F.lit(int(window_kb)).alias("window_kb"),
        F.concat(F.lit(f"{output}/sample="), "sample", F.lit("/tile_id="), F.col("tile_id").cast("string")).alias("output"),
        F.current_timestamp().alias("committed_at"), (F.coalesce("_last", F.lit(-1)) + 1).cast("int").alias("attempt"))


def completeness(sheet_samples: DataFrame, aligned_samples: DataFrame, gvcf_samples: DataFrame) -> DataFrame:
    """Per distinct sample name (trimmed): in_sheet, has_alignments, has_gvcf."""
    def tag(df: DataFrame, flag: str) -> DataFrame:
        return df.select(stripped("sample").alias("sample")).filter(F.col("sample").isNotNull()).distinct().withColumn(
            flag, F.lit(True)
        )

    out = tag(sheet_samples, "in_sheet").join(tag(aligned_samples, "has_alignments"), "sample", "full").join(
        tag(gvcf_samples, "has_gvcf"), "sample", "full"
    )
    return out.select("sample", *[F.coalesce(F.col(c), F.lit(False)).alias(c)
                                  for c in ("in_sheet", "has_alignments", "has_gvcf")])


def require_gvcfs(status: DataFrame) -> DataFrame:
    """`status` with a check that fails the job when a sheet sample has no gVCF."""
    return status.withColumn(
        "sample",
        F.when(F.col("in_sheet") & ~F.col("has_gvcf"),
               F.raise_error(F.concat(F.lit("sample without gVCF: "), F.col("sample")))).otherwise(F.col("sample")),
    )
