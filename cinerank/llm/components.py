"""Connected components of a table of links, without gathering the graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.words import settle


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``(a, b)`` links; the smallest node names it.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours to the
    smallest.  The number of rounds grows with the logarithm of the longest
    chain, and the table never grows.  Each round is written to the shared
    folder, so a lost executor repeats one round at most.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("m"))

    edges = settle(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(smallest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("m", "a").alias("b")).distinct())
        small = (large.join(smallest(large), "a")
                 .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
                         .alias("e")).select("e.*").where("a > b").distinct())
        edges = settle(small, "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def local_groups(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Component number of every row and column of a block of links."""
    rows, columns = linked.shape
    by_row, by_column = np.arange(rows), np.full(columns, rows)
    while True:
        by_column = np.minimum(by_column, np.where(linked, by_row[:, None], rows).min(axis=0))
        lower = np.minimum(by_row, np.where(linked, by_column[None, :], rows).min(axis=1))
        if (lower == by_row).all():
            return by_row, by_column
        by_row = lower
