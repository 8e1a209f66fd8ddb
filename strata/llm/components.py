"""Connected components of graphs of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of a graph: ``node`` and ``component``, one of its nodes.

    ``links`` has two columns of 64-bit node numbers in random order, such as
    hashes. In each round every node moves to its smallest neighbour, links are
    drawn between the nodes moved to, and about half of the nodes or more drop
    out. A node with very many links is one row for each task after partial
    aggregation.
    """
    a, b = links.columns
    links = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct(), "links")
    moved = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        moves = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("to")), "moves")
        first = moves.select(F.col("node").alias("a"), F.col("to").alias("to_a"))
        second = moves.select(F.col("node").alias("b"), F.col("to").alias("to_b"))
        drawn = links.join(first, "a").join(second, "b").where("to_a != to_b")
        ends = drawn.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
        links = stored(ends.distinct(), "links")
        if moved is None:
            moved = moves
        else:
            later = moves.select(F.col("node").alias("to"), F.col("to").alias("then"))
            moved = stored(moved.join(later, "to", "left").select("node", F.coalesce("then", "to").alias("to")), "moved")
    if moved is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return moved.select("node", F.col("to").alias("component"))


def roots_of_links(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes held in memory, the smallest number of a node that links (a, b) connect it with."""
    roots = np.arange(count)
    while True:
        low = np.minimum(roots[a], roots[b])
        moved = roots.copy()
        np.minimum.at(moved, roots[a], low)
        np.minimum.at(moved, roots[b], low)
        while (moved[moved] != moved).any():
            moved = moved[moved]
        if (moved == roots).all():
            return roots
        roots = moved
