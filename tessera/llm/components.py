"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.context import write_and_reload


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """One row (node, root) for each node with an edge, root being the least node it reaches.

    edges has the long columns a and b; loops, repeats and either direction are fine. Rounds of
    large-star and small-star steps hang every node under ever lower neighbours until only
    stars are left. Each round is a few grouped minima and joins and is written to folder, so a
    lost executor costs one round at most.
    """
    current = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = write_and_reload(current.distinct(), f"{folder}/round-0")
    state, rounds = _state(current), 0
    while True:
        rounds += 1
        current = write_and_reload(_small_star(_large_star(current)), f"{folder}/round-{rounds}")
        before, state = state, _state(current)
        if state == before:
            roots = current.select(F.col("b").alias("node")).distinct()
            return current.toDF("node", "root").union(roots.select("node", F.col("node").alias("root")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
