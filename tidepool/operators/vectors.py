"""Vector analytics: k-means clusters and exact cosine nearest neighbours."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import materialize, scratch_path, ship_python_code


def valid_vectors(df: DataFrame, col: str, dim: int) -> DataFrame:
    """Rows whose vector is present, has ``dim`` values and no NULL."""
    v = F.col(col)
    return df.where(v.isNotNull() & (F.size(v) == dim) & F.forall(v, lambda x: x.isNotNull()))


def kmeans_clusters(df: DataFrame, id_col: str, col: str, dim: int, k: int = 10, seeds=(1, 2, 3), max_iter: int = 300) -> DataFrame:
    """Cluster label per row: k-means on standardised positions (mean 0,
    standard deviation 1; a constant position becomes 0).  Several seeded
    runs are iterated to convergence and the lowest within-cluster sum of
    squares wins."""
    rows = valid_vectors(df, col, dim).select(id_col, array_to_vector(F.col(col).cast("array<double>")).alias("raw"))
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(rows).transform(rows)
    scaled = scaled.select(id_col, "features").cache()
    best = None
    for s in seeds:
        model = KMeans(k=k, seed=s, maxIter=max_iter, tol=0.0, initMode="k-means||", featuresCol="features").fit(scaled)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    out = best[1].transform(scaled).select(id_col, F.col("prediction").cast("int").alias("cluster"))
    return out


# Vectors compared at once inside a task; their similarities fit a core's cache.
QUERY_ROWS, TILE_ROWS = 512, 2048


def _nearest(queries: np.ndarray, candidates: np.ndarray, lead: np.ndarray, k: int, same: bool):
    """Row, candidate and similarity of the ``k`` best candidates of every unit
    vector (ties: smaller ``lead``).  Only candidates that reach a row's k-th best
    value so far are sorted."""
    for i in range(0, len(queries), QUERY_ROWS):
        tile = queries[i:i + QUERY_ROWS]
        row, cand, value, bar = np.empty(0, int), np.empty(0, int), np.empty(0), None
        for j in range(0, len(candidates), TILE_ROWS):
            sim = tile @ candidates[j:j + TILE_ROWS].T
            if same and j <= i < j + TILE_ROWS:
                np.fill_diagonal(sim[:, i - j:], -np.inf)
            width = sim.shape[1]
            if bar is None:
                bar = np.partition(sim, -k, axis=1)[:, -k] if width > k else np.full(len(tile), -np.inf)
            hits = np.flatnonzero(sim >= bar[:, None])
            found = sim.ravel()[hits]
            hits, found = hits[found > -np.inf], found[found > -np.inf]
            if not len(hits):
                continue
            row, cand, value = np.append(row, hits // width), np.append(cand, hits % width + j), np.append(value, found)
            order = np.lexsort((lead[cand], -value, row))
            row, cand, value = row[order], cand[order], value[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            bar[row[place == k - 1]] = value[place == k - 1]
            row, cand, value = row[place < k], cand[place < k], value[place < k]
        yield row + i, cand, value


def _nearest_in_blocks(k: int):
    """Top ``k`` of every vector of two blocks among the other block's vectors."""

    def run(both: pa.Table) -> pa.Table:
        gid, lead, block = (both[c].to_numpy() for c in ("gid", "lead", "block"))
        units = both["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(gid), -1).astype(float)
        units /= np.sqrt(np.einsum("ij,ij->i", units, units))[:, None]
        one, two = both["one"][0].as_py(), both["two"][0].as_py()
        parts = [(np.empty(0, int), np.empty(0, int), np.empty(0, int), np.empty(0))]
        for mine, theirs in {(one, two), (two, one)}:
            a, b = np.flatnonzero(block == mine), np.flatnonzero(block == theirs)
            for row, cand, value in _nearest(units[a], units[b], lead[b], k, mine == theirs):
                parts.append((gid[a[row]], gid[b[cand]], lead[b[cand]], value))
        return pa.table(dict(zip(("gid", "other", "other_lead", "similarity"), map(np.concatenate, zip(*parts)))))

    return run


def cosine_top_k(df: DataFrame, id_col: str, col: str, dim: int, k: int = 5, block_rows: int = 32768) -> DataFrame:
    """For every valid vector, its ``k`` most similar other rows by cosine
    similarity (ties: smaller id).  Exact: copies of a vector are compared once,
    the different vectors are cut into blocks, and every pair of blocks is one
    task that keeps only the top ``k`` of each vector.  No task holds more than two
    blocks, and a vector is sent once per block, so the work grows with the square
    of the vectors but memory does not grow.
    """
    ship_python_code()
    spark = df.sparkSession
    root = scratch_path(spark, "cosine_top_k")
    norm = F.sqrt(F.aggregate(F.col(col), F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    v = valid_vectors(df, col, dim).where((norm > 0) & (norm < float("inf")))
    # Row ids must agree wherever they are used: fix them once.
    v = materialize(v.select(F.monotonically_increasing_id().alias("rid"), F.col(id_col).alias("vec_id"), F.col(col).alias("vector")), f"{root}/vectors")

    # A different vector each, with its first k + 1 rows: no answer needs more.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id", "rid"))
    copies = v.withColumn("place", place).where(F.col("place") <= k + 1)
    copies = copies.groupBy("vector").agg(F.sort_array(F.collect_list(F.struct("vec_id", "rid"))).alias("members"))
    first = F.col("members")[0]
    copies = materialize(copies.select("vector", "members", first["rid"].alias("gid"), F.coalesce(first["vec_id"], F.lit(-(2**63))).alias("lead")), f"{root}/copies")

    n = copies.count()
    # Few vectors are cut finer, so that every core has a pair of blocks.
    cores = spark.sparkContext.defaultParallelism
    blocks = max(1, math.ceil(n / block_rows), min(math.ceil(n / TILE_ROWS), math.ceil(math.sqrt(6 * cores))))
    block, other = F.pmod(F.xxhash64("gid"), F.lit(blocks)).cast("int"), F.col("partner")
    sent = copies.select("gid", "lead", "vector", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("partner"))
    sent = sent.select("gid", "lead", "vector", "block", F.least("block", other).alias("one"), F.greatest("block", other).alias("two"))
    near = sent.repartition(blocks * (blocks + 1), "one", "two").groupBy("one", "two").applyInArrow(
        _nearest_in_blocks(k), "gid BIGINT, other BIGINT, other_lead BIGINT, similarity DOUBLE")
    best = Window.partitionBy("gid").orderBy(F.col("similarity").desc(), "other_lead", "other")
    near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)

    # Back from different vectors to rows: a vector's own copies come first.
    rows = lambda sim: F.transform("members", lambda m: F.struct((-sim).alias("far"), m["vec_id"].alias("neighbor_id"), m["rid"].alias("rid")))
    others = near.select("gid", F.col("other"), "similarity").join(copies.select(F.col("gid").alias("other"), "members"), "other")
    lists = copies.select("gid", rows(F.lit(1.0)).alias("rows")).unionByName(others.select("gid", rows(F.col("similarity")).alias("rows")))
    lists = lists.groupBy("gid").agg(F.slice(F.sort_array(F.flatten(F.collect_list("rows"))), 1, k + 1).alias("nearest"))
    ranked = v.join(copies.select("vector", "gid"), "vector").join(lists, "gid")
    ranked = ranked.select("vec_id", F.posexplode(F.slice(F.filter("nearest", lambda x: x["rid"] != F.col("rid")), 1, k)).alias("place", "near"))
    return ranked.select("vec_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("near.neighbor_id").alias("neighbor_id"), (-F.col("near.far")).alias("similarity"))
