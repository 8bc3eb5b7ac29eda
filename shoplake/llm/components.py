"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.scratch import Scratch


def _follow(scratch: Scratch, name: str, steps: DataFrame) -> DataFrame:
    """``node, up`` with every ``up`` replaced by the end of its chain; each turn
    doubles the length that has been followed."""
    turn = 0
    while True:
        onward = steps.select(F.col("node").alias("up"), F.col("up").alias("next"))
        turn += 1
        moved = scratch.store(f"{name}-{turn}", steps.join(onward, "up"))
        steps = moved.select("node", F.col("next").alias("up"))
        if moved.where("next != up").isEmpty():
            return steps


def connected_components(scratch: Scratch, name: str, edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``, stored).

    The component is its smallest node.  In each round every node steps to its
    smallest neighbour and on to where that one leads.  Then both ends of each
    link are replaced by the places reached, and links that have become loops or
    repeats are dropped.  At least half of the nodes left fall away in a round,
    and a star, however large, in the first.  Nothing leaves the executors.
    """
    levels = []
    while not levels or not edges.isEmpty():
        level = f"{name}-{len(levels)}"
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        steps = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("up"))
        steps = scratch.store(f"{level}-steps", steps.select("node", F.least("node", "up").alias("up")))
        levels.append(_follow(scratch, f"{level}-follow", steps))
        left = levels[-1].select(F.col("node").alias("a"), F.col("up").alias("left"))
        right = levels[-1].select(F.col("node").alias("b"), F.col("up").alias("right"))
        ends = edges.join(left, "a").join(right, "b").where("left != right")
        edges = scratch.store(
            f"{level}-links", ends.select(F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b")).distinct()
        )
    components = levels.pop()
    while levels:
        later = components.select(F.col("node").alias("up"), F.col("up").alias("last"))
        components = levels.pop().join(later, "up", "left").select("node", F.coalesce("last", "up").alias("up"))
    return components.select("node", F.col("up").alias("component"))
