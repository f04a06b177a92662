"""Near-duplicate vectors by an exact range join in metric space.

Unit vectors with a cosine of at least c lie within r = sqrt(2 - 2c) of each
other.  Pivots split the space into cells of nearest vectors.  By the triangle
inequality two close vectors of different cells both lie within r of the border
between them, so each vector is also sent to those later cells whose border is
that near.  Then every cell is joined on its own, and no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import comparable, map_arrow, matrix, parts, saved, usable_vectors, usual_size
from tidepool.llm.components import connected_components, groups_of

ROWS_EACH, MOST_PIVOTS, STRIP = 4096, 1024, 2048


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # else tiny ones underflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cells_of(vectors: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and whether it is within ``radius`` of the
    border to each cell."""
    apart = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))
    cosines = vectors @ pivots.T
    own = cosines.argmax(axis=1)
    # (|x-q|^2 - |x-p|^2) / 2|p-q| is the distance to the border of p and q.
    behind = cosines[np.arange(len(vectors)), own][:, None] - cosines
    return own, behind <= (radius + 1e-9) * apart[own] + 1e-9


class Cell:
    """Joins the rows that live in one cell with each other and with visitors."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray, vectors: np.ndarray, least: float) -> None:
        self.nodes, self.copies, self.vectors, self.least = nodes, copies, vectors, least
        close = np.empty((len(nodes), len(nodes)), bool)
        for at in range(0, len(nodes), STRIP):
            close[at : at + STRIP] = vectors[at : at + STRIP] @ vectors.T >= least
        np.fill_diagonal(close, False)
        self.links = close @ copies.astype(np.float64)
        self.group = groups_of(close)

    def visit(self, nodes: np.ndarray, copies: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Compare visitors; their nodes, links, and one linked node of each."""
        for at in range(0, len(nodes), STRIP):
            close = vectors[at : at + STRIP] @ self.vectors.T >= self.least
            hit = np.flatnonzero(close.any(axis=1))
            if len(hit):
                close = close[hit]
                self.links += copies[at + hit].astype(np.float64) @ close
                for linked in map(np.flatnonzero, close):
                    groups = np.unique(self.group[linked])
                    if len(groups) > 1 or groups[0] < 0:
                        groups = groups[groups >= 0]
                        root = groups[0] if len(groups) else linked[0]
                        self.group[np.isin(self.group, groups)] = root
                        self.group[linked] = root
                yield nodes[at + hit], close @ self.copies.astype(np.float64), self.nodes[close.argmax(axis=1)]

    def own(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        linked = np.flatnonzero(self.group >= 0)
        return self.nodes[linked], self.links[linked], self.nodes[self.group[linked]]


def near_duplicates(table: DataFrame, least: float = 0.9, *, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row for each row of ``table``: its key, ``n_links`` (other rows with
    a cosine of at least ``least``), ``component_id`` (the smallest key that
    links lead to) and ``kept`` (whether that is its own).

    Vectors that cannot be compared (null, zero, non-finite, of unusual length)
    link with nothing.  Equal vectors are joined once and counted as often as
    they occur.  Rows with one and the same key share its component.
    """
    spark = table.sparkSession
    size = usual_size(table, vector)
    rows = usable_vectors(table, key, vector, size)
    distinct = saved(
        rows.groupBy("vector").agg(F.min("row").alias("node"), F.min("key").alias("key"), F.count("*").alias("copies")), "distinct-vectors"
    )
    count = distinct.count()
    if count == 0:
        return table.select(F.col(key), F.lit(0).cast("long").alias("n_links"), F.col(key).alias("component_id"), F.lit(True).alias("kept"))
    n_pivots = min(MOST_PIVOTS, -(-count // ROWS_EACH))
    drawn = distinct.orderBy(F.xxhash64("node"), "node").limit(n_pivots).select("vector").collect()
    pivots = unit(np.array([r[0] for r in drawn], np.float32))
    radius = float(np.sqrt(2 - 2 * least))

    def home(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            own, _ = cells_of(unit(matrix(batch.column(2))), pivots, radius)
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), *batch.columns], ["cell", *batch.schema.names])

    placed = saved(map_arrow(distinct.select("node", "copies", "vector"), home, "cell int, node long, copies long, vector array<float>"), "cells")
    sizes = {r[0]: r[1] for r in placed.groupBy("cell").count().collect()}
    # A crowded cell is dealt over several shards, which visit each other.
    blocks = np.array([-(-sizes.get(i, 0) // (2 * ROWS_EACH)) for i in range(n_pivots)])
    first = np.concatenate(([0], np.cumsum(blocks)))
    cell_of_shard = np.repeat(np.arange(n_pivots), blocks)

    def send(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in source:
            for at in range(0, whole.num_rows, STRIP):
                batch = whole.slice(at, STRIP)
                nodes = batch.column(1).to_numpy()
                own, near = cells_of(unit(matrix(batch.column(3))), pivots, radius)
                shard = first[own] + (nodes * 2654435761 % 2**32 >> 7) % blocks[own]
                goes = near[:, cell_of_shard] | (cell_of_shard == own[:, None])
                goes &= np.arange(len(cell_of_shard)) >= shard[:, None]
                row, to = np.nonzero(goes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(to, pa.int32()), pa.array(to != shard[row]), *batch.select(["node", "copies", "vector"]).take(pa.array(row)).columns],
                    ["shard", "visits", "node", "copies", "vector"],
                )

    def join(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A shard's own rows come before its visitors."""
        names = ["node", "links", "other"]
        shard, cell, held = None, None, []

        def built() -> Cell:
            return Cell(*(np.concatenate(x) for x in zip(*held)), least)

        def told(found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(np.rint(found[1]).astype(np.int64)), pa.array(found[2])], names)

        for batch in source:
            shards, visits = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            nodes, copies, vectors = batch.column(2).to_numpy(), batch.column(3).to_numpy(), unit(matrix(batch.column(4)))
            cuts = np.flatnonzero((np.diff(shards) != 0) | (np.diff(visits.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(nodes)]):
                if shards[a] != shard:
                    if shard is not None:
                        yield told((cell or built()).own())
                    shard, cell, held = shards[a], None, []
                piece = nodes[a:b], copies[a:b], vectors[a:b]
                if not visits[a]:
                    held.append(piece)
                else:
                    cell = cell or built()
                    yield from map(told, cell.visit(*piece))
        if shard is not None:
            yield told((cell or built()).own())

    sent = map_arrow(placed, send, "shard int, visits boolean, node long, copies long, vector array<float>")
    dealt = sent.repartition(parts(spark, len(cell_of_shard), 1), "shard").sortWithinPartitions("shard", "visits")
    found = saved(map_arrow(dealt, join, "node long, links long, other long"), "links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    member = connected_components(found.select("node", "other"))
    nodes = distinct.select("node", "key", "copies", "vector").join(links, "node", "left").join(member, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = nodes.groupBy("component").agg(F.min("key").alias("component_id"))
    nodes = nodes.join(names, "component").select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    judged = rows.join(nodes, "vector").select("key", "n_links", "component_id")
    rest = table.where(~comparable(vector, size)).select(F.col(key).alias("key"), F.lit(0).cast("long").alias("n_links"), F.col(key).alias("component_id"))
    return judged.union(rest).select(F.col("key").alias(key), "n_links", "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))
