"""Mixing sources to target weights by weighted fair queueing.

Each source queues its documents in a random but fixed order, up to `passes`
times over. A document's virtual finish time is the words of its source up to
and with it, divided by the source's weight. Served in the order of these
times, the sources get words in proportion to their weights; one that runs dry
leaves its share to the others. The queue is cut where the words served reach
the total budget, which is one and the same virtual time for all sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents of one source that one task puts in order.
BLOCK_ROWS = 10_000


def word_count(text: str) -> Column:
    """Number of words between ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, passes: int) -> DataFrame:
    """mix_source, source_size, weight and target of each source.

    sizes: mix_source, source_size. Sources by code point, null last, take the
    weights in turn. The closing time of the queue rises while sources run dry
    before it, each of which frees budget for the rest.
    """
    by_name = Window.orderBy(F.col("mix_source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    ranked = sizes.withColumn("weight", F.array(*map(F.lit, weights))[turn].cast("double"))
    full = F.col("source_size") * F.lit(float(passes))
    close = 0.0
    while True:
        dry = full <= F.col("weight") * F.lit(close)
        left = ranked.agg(F.sum(F.col("source_size") * F.lit(float(share))), F.sum(F.when(dry, full)),
                          F.sum(F.when(~dry, F.col("weight")))).first()
        later = (left[0] - (left[1] or 0.0)) / left[2] if left[2] else close
        if later <= close:
            return ranked.withColumn("target", F.least(full, F.col("weight") * F.lit(close)))
        close = later


def fair_queue(documents: DataFrame, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
               weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, passes: int = 2,
               seed: int = 17) -> DataFrame:
    """Each document as struct `doc`, with struct `mix`: its size, source_size, weight, target, before and copies.

    share: total budget as a share of all words. copies says how often the mix
    takes the document, `before` how many words of its source come first. The
    last document of a source is taken if that brings the source nearer to its
    target. Null texts have size 0; null is a source of its own; equal rows
    each count; without any word all targets are 0.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_col))
    marked = documents.select(F.struct("*").alias("doc"), F.struct(
        F.col(source_col).cast("string").alias("source"), key.alias("key"), word_count(text_col).alias("size")).alias("mix"))
    slim = marked.select("mix.*")
    blocks = max(1, -(-slim.count() // BLOCK_ROWS))
    block = F.pmod(F.shiftrightunsigned("mix.key", 20), F.lit(blocks))
    totals = (slim.select(F.struct("*").alias("mix")).groupBy(F.col("mix.source").alias("mix_source"), block.alias("mix_block"))
              .agg(F.sum("mix.size").alias("block_size")))
    totals = totals.checkpoint()
    targets = source_targets(totals.groupBy("mix_source").agg(F.sum("block_size").alias("source_size")),
                             weights, share, passes)
    earlier = Window.partitionBy("mix_source").orderBy("mix_block").rowsBetween(Window.unboundedPreceding, -1)
    plan = (totals.withColumn("block_before", F.coalesce(F.sum("block_size").over(earlier), F.lit(0)))
            .join(targets.withColumnRenamed("mix_source", "name"), F.col("mix_source").eqNullSafe(F.col("name")))
            .select(F.struct("mix_source", "mix_block", "block_before", "source_size", "weight", "target").alias("plan")))
    inside = (Window.partitionBy("mix.source", block).orderBy("mix.key", f"doc.`{id_col}`", "mix.size")
              .rowsBetween(Window.unboundedPreceding, -1))
    queued = marked.withColumn("queue", F.struct(
        block.alias("block"), F.coalesce(F.sum("mix.size").over(inside), F.lit(0)).alias("before")))
    joined = queued.join(plan, F.col("mix.source").eqNullSafe(F.col("plan.mix_source"))
                         & (F.col("queue.block") == F.col("plan.mix_block")))
    before = F.col("queue.before") + F.col("plan.block_before")
    middle = before + F.col("mix.size") / 2
    copies = sum((F.when(middle + F.col("plan.source_size") * k <= F.col("plan.target"), 1).otherwise(0)
                  for k in range(passes)), F.lit(0))
    return joined.select("doc", F.struct(
        "mix.size", "plan.source_size", "plan.weight", "plan.target", before.alias("before"),
        copies.alias("copies")).alias("mix"))


def served(queued: DataFrame) -> DataFrame:
    """Rows of `fair_queue` as often as they are taken, in the order of their finish times."""
    taken = queued.where("mix.copies > 0").withColumn("mix_pass", F.explode(F.sequence(F.lit(0), F.col("mix.copies") - 1)))
    finish = (F.col("mix.before") + F.col("mix.size") + F.col("mix_pass") * F.col("mix.source_size")) / F.col("mix.weight")
    return taken.orderBy(finish, "mix.source_size", "mix.before").select("doc", "mix")


def mixed(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, in the order it is served."""
    return served(fair_queue(documents, **options)).select("doc.*")
