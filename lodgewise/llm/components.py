"""Connected components of a distributed edge table.

Large-star and small-star steps in turn: each vertex tells its greater (then
its smaller) neighbours about the smallest vertex it knows, until every vertex
hangs on the smallest of its component.  Each step is a grouping and a join on
the vertex, so no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgewise.llm.store import materialise


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    told = down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return told.union(least.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest vertex) of every vertex in an edge.

    ``edges`` has the columns ``u`` and ``v``.  Smallest vertices are included.
    """
    def tidy(step: DataFrame) -> DataFrame:
        return step.filter("u <> v").distinct()

    def mark(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    now = materialise(tidy(edges.select("u", "v")), "edges")
    state = mark(now)
    while True:
        now = materialise(tidy(_small_star(tidy(_large_star(now)))), "edges")
        before, state = state, mark(now)
        if state == before:
            break
    return (now.select(F.col("u").alias("id"), F.col("v").alias("component"))
               .union(now.select(F.col("v").alias("id"), F.col("v").alias("component"))).distinct())
