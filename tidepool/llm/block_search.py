"""Nearest neighbours by inner product, as a block matrix join.

Queries and candidates are cut into blocks, and every pair of blocks is one
tile of the product matrix.  A tile is first computed on vectors quantised to
int8, with a bound on the error of each product; only pairs that can still be
among a query's nearest are computed again from the original vectors.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.common import usable_vectors, usual_size
from tidepool.session import ship_python_code

QUERIES_EACH, CANDIDATES_EACH, STRIP = 4096, 16384, 256


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, the scale of each row, and the length of each row's error."""
    scale = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(vectors - codes * scale[:, None], axis=1)


def tile_nearest(queries: np.ndarray, query_rows: np.ndarray, candidates: np.ndarray, rows: np.ndarray, keys: np.ndarray, k: int) -> list[tuple[int, int, float, int]]:
    """(query's position, candidate's key, exact product, candidate's row) of
    the k nearest candidates of each query in double precision; ties go to the
    smaller key."""
    queries, candidates = queries.astype(np.float64), candidates.astype(np.float64)
    codes, scales, errors = quantised(candidates)
    # int8 products summed in float32 are exact up to 2**24, which 1,040
    # components reach at most; longer vectors are summed in float64.
    exact = np.float32 if candidates.shape[1] <= 1040 else np.float64
    columns = codes.astype(exact).T
    lengths = np.linalg.norm(candidates, axis=1)
    found = []
    for at in range(0, len(queries), STRIP):
        part = queries[at : at + STRIP]
        own, scale, error = quantised(part)
        near = (own.astype(exact) @ columns) * scale[:, None] * scales
        # |xy - x'y'| <= |x - x'| |y| + |x'| |y - y'|, with room for rounding.
        slack = error[:, None] * lengths + (np.linalg.norm(part, axis=1) + error)[:, None] * errors
        slack = slack * (1 + 1e-9) + 1e-6 * (1e-30 + np.abs(near))
        near[query_rows[at : at + STRIP, None] == rows] = -np.inf
        some = min(k, near.shape[1])
        sure = np.partition(near - slack, -some, axis=1)[:, -some]
        for i, alive in enumerate(near + slack >= sure[:, None]):
            alive = np.flatnonzero(alive & (near[i] > -np.inf))
            products = candidates[alive] @ part[i]
            best = heapq.nsmallest(k, zip((-products).tolist(), keys[alive].tolist(), rows[alive].tolist()))
            found += [(at + i, key, -score, row) for score, key, row in best]
    return found


def nearest(table: DataFrame, is_query: Column, k: int = 20, *, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the k rows
    with the largest inner product with each query, the query's own row apart.

    is_query: a condition on the key.  Null, zero and non-finite vectors, and
    those of an unusual length, take no part.  Repeated keys are searched and
    found as rows of their own; with fewer than k candidates all are returned.
    """
    rows = usable_vectors(table, key, vector, usual_size(table, vector))
    asked = rows.withColumnRenamed("key", key).where(is_query).withColumnRenamed(key, "key")
    many = {"q": asked.count(), "c": rows.count()}
    q_blocks, c_blocks = -(-many["q"] // QUERIES_EACH) or 1, -(-many["c"] // CANDIDATES_EACH) or 1
    block = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.select(block(q_blocks).alias("q"), every(c_blocks).alias("c"), F.lit(True).alias("asks"), "row", "key", "vector")
    right = rows.select(every(q_blocks).alias("q"), block(c_blocks).alias("c"), F.lit(False).alias("asks"), "row", "key", "vector")

    def tile(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["asks"].to_numpy(bool)
        names = ["query_row", "query_id", "vec_id", "score", "row"]
        if asks.all() or not asks.any():
            return pd.DataFrame({n: pd.Series(dtype="float64" if n == "score" else "int64") for n in names})
        vectors, keys, numbers = np.stack(rows["vector"].to_numpy()), rows["key"].to_numpy(), rows["row"].to_numpy()
        found = tile_nearest(vectors[asks], numbers[asks], vectors[~asks], numbers[~asks], keys[~asks], k)
        at = np.fromiter((f[0] for f in found), np.int64, len(found))
        return pd.DataFrame({"query_row": numbers[asks][at], "query_id": keys[asks][at], "vec_id": [f[1] for f in found], "score": [f[2] for f in found], "row": [f[3] for f in found]}, columns=names)

    ship_python_code()
    tiles = left.union(right).where("key is not null").groupBy("q", "c").applyInPandas(tile, "query_row long, query_id long, vec_id long, score double, row long")
    # Each tile sends k rows a query at most; Spark keeps the best k of them
    # before and after they are shuffled.
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    ranked = tiles.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
