"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.session import stored


def components(links: DataFrame) -> DataFrame:
    """id, component: the smallest id reachable, for every id that has a link.

    links: a, b. Links are moved to ever smaller ids until each id points at the
    smallest of its component: first the larger neighbours of each id, then the
    smaller ones, take its least neighbour. The number of links never grows, and
    least neighbours are combined before each shuffle.
    """
    points = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(),
                    "links")
    before = None
    while True:
        state = points.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or state[0] == 0:
            return points.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                points.select("b", "b").distinct())
        before = state
        both = points.union(points.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(least, "a")
        points = stored(down.select("a", F.col("low").alias("b")).union(
            down.where("b != low").select("b", "low")).distinct(), "links")
