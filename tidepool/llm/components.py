"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each node with an edge.

    edges: two columns of whole numbers; loops and repeats do no harm.  Each
    step hangs every node's larger, then its smaller neighbours on the smallest
    one, which at least halves the longest path every other step.  Minima are
    aggregated before they are joined back, so a node with very many edges is
    never gathered in one place.
    """
    a, b = edges.columns
    now = saved(edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "edges")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = saved(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "edges")


def groups_of(close: np.ndarray) -> np.ndarray:
    """Components of a small graph given as a symmetric boolean matrix: for
    each node the first node of its group, or -1 without a link."""
    group = np.full(len(close), -1)
    for first in np.flatnonzero(close.any(axis=1)):
        if group[first] < 0:
            edge = np.array([first])
            group[first] = first
            while len(edge):
                edge = np.flatnonzero(close[edge].any(axis=0) & (group < 0))
                group[edge] = first
    return group
