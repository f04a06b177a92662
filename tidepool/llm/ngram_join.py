"""Near-duplicate texts by a Jaccard join of word n-grams.

MinHash signatures are cut into bands; texts that agree in a whole band are
candidates.  How many bands of how many rows are used follows from the wanted
recall at the threshold.  Candidates are then compared on their full n-gram
sets, so that no pair below the threshold is linked.

Texts with equal n-gram sets are one class from the start, however many there
are.  Each class is sent to be compared once, with all the classes that bands
connect it with; large families are cut into tiles that many tasks share.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import map_arrow, saved
from tidepool.llm.components import connected_components, groups_of
from tidepool.session import ship_python_code

WORD = re.compile(r"\w+")
TILE, TILE_NGRAMS = 1024, 2_000_000  # most classes, and about most n-grams, on one side of a tile
COLUMNS = 8192  # n-grams compared at a time


def banding(threshold: float, recall: float, most_rows: int = 8) -> tuple[int, int]:
    """(bands, rows): the fewest bands of ``most_rows`` rows that find a pair at
    the threshold with at least this probability.  More rows mean fewer false
    candidates, and more bands."""
    missed = 1 - threshold**most_rows
    return int(np.ceil(np.log(1 - recall) / np.log(missed))), most_rows


def ngrams(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the n-grams of a text's lower-case
    words; a shorter text that has words is one n-gram."""
    words = WORD.findall(text.lower()) if text else []
    if not words:
        return np.empty(0, np.uint64)
    if len(words) <= n:
        return np.array([xxhash.xxh3_64_intdigest(" ".join(words))], np.uint64)
    index: dict[str, int] = {}
    codes = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, index), np.uint64, len(index))[codes]
    whole = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):  # a polynomial of the words' hashes, mixed at the end
        whole = whole * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(whole)]
    whole ^= whole >> np.uint64(32)
    whole *= np.uint64(0xD6E8FEB86659FD93)
    whole ^= whole >> np.uint64(32)
    return np.unique(whole)


def signature(grams: np.ndarray, factors: np.ndarray, bands: int) -> np.ndarray:
    """A hash of each band of MinHash values."""
    low = grams.astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 512):
        np.minimum(least, np.multiply.outer(factors, low[at : at + 512]).min(axis=1), out=least)
    rows = least.reshape(bands, -1)
    return np.fromiter((xxhash.xxh3_64_intdigest(r.tobytes(), seed=i) for i, r in enumerate(rows)), np.uint64, bands).view(np.int64)


def links_of(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which of the n-gram sets reach the threshold with each other, as a
    symmetric boolean matrix without its diagonal."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, held_by = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = held_by > 1  # an n-gram of one set only adds to no pair
    keep = several[column]
    owner, column = owner[keep], (np.cumsum(several) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(several.sum()), COLUMNS):
        a, b = np.searchsorted(column, (first, first + COLUMNS))
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        common += held @ held.T
    close = common >= threshold * (sizes[:, None] + sizes - common) - 1e-6
    np.fill_diagonal(close, False)
    return close


def near_duplicates(documents: DataFrame, *, text: str = "text", key: str = "doc_id", n: int = 5, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row for each row of ``documents``: the key, ``text_hash`` (xxhash64,
    to find the row again where keys repeat), ``n_links`` (other rows with a Jaccard similarity of at least ``threshold``),
    ``class_id`` (the smallest key that links lead to) and ``kept``, true for
    one row of each class.

    Texts without a word, null ones among them, link with nothing and are kept.
    Repeated rows link with each other like any equal texts.
    """
    bands, rows = banding(threshold, recall)
    factors = np.random.default_rng(1).integers(0, 2**31, bands * rows).astype(np.uint32) * np.uint32(2) + np.uint32(1)

    def sign(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            sets = [ngrams(t, n) for t in batch.column(2).to_pylist()]
            digests = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            signed = [signature(s, factors, bands) if len(s) else None for s in sets]
            columns = [*batch.columns[:2], pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary()), pa.array(signed, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "text_hash", "size", "digest", "bands"])

    kind = documents.schema[key].dataType.simpleString()
    rows_in = documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    signed = map_arrow(rows_in, sign, f"key {kind}, text_hash long, size long, digest binary, bands array<long>")
    signed = saved(signed.withColumn("row", F.monotonically_increasing_id()), "signatures")
    first = F.min(F.struct(F.col("key").isNull().alias("nameless"), "key", "row")).alias("first")
    classes = saved(signed.where("digest is not null").groupBy("digest").agg(F.min("row").alias("node"), F.count("*").alias("copies"), first), "classes")
    heads = signed.join(classes.select("node", "copies"), F.col("row") == F.col("node"))
    banded = heads.select("node", F.posexplode("bands").alias("band", "hash"))
    leaders = banded.groupBy("band", "hash").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1")
    families = connected_components(banded.join(leaders, ["band", "hash"]).select("node", "leader"))

    linked = _verified(rows_in, heads, families, n, threshold)
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    member = connected_components(linked.select("node", "other"))
    found = classes.join(links, "node", "left").join(member, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = found.groupBy("component").agg(F.min("first").alias("head"))
    found = found.join(names, "component").select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "head")
    whole = signed.select("key", "text_hash", "row", "digest").join(found, "digest", "left")
    return whole.select(
        F.col("key").alias(key),
        "text_hash",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("head").isNull(), F.col("key")).otherwise(F.col("head.key")).alias("class_id"),
        F.coalesce(F.col("row") == F.col("head.row"), F.lit(True)).alias("kept"),
    )


def _verified(documents: DataFrame, heads: DataFrame, families: DataFrame, n: int, threshold: float) -> DataFrame:
    """``node``, ``links`` and ``other`` (a node that it is connected with) from
    comparing the full n-gram sets of all classes of each family."""
    members = families.join(heads.select("node", "copies", "key", "text_hash", "digest", "size"), "node")
    sizes = members.groupBy("component").agg(F.greatest(F.ceil(F.count("*") / TILE), F.ceil(F.sum("size") / TILE_NGRAMS)).cast("int").alias("sides"))
    asked = members.join(sizes, "component").select(F.col("key").alias("its_key"), F.col("text_hash").alias("its_hash"), "node", "copies", "digest", "component", "sides", F.pmod(F.xxhash64("node"), "sides").cast("int").alias("side"))
    with_text = documents.join(asked, (F.col("text_hash") == F.col("its_hash")) & F.col("key").eqNullSafe(F.col("its_key")))

    def to_sets(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Repeated keys can bring a class another row's text; the digest tells."""
        names = ["node", "copies", "component", "sides", "side"]
        for batch in source:
            sets = [ngrams(t, n) for t in batch.column("text").to_pylist()]
            own = pa.array([xxhash.xxh3_128_digest(s.tobytes()) == d for s, d in zip(sets, batch.column("digest").to_pylist())], pa.bool_())
            grams = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), grams], [*names, "grams"]).filter(own)

    sets = map_arrow(with_text.select("text", "digest", "node", "copies", "component", "sides", "side"), to_sets, "node long, copies long, component long, sides int, side int, grams array<long>")
    every = F.explode(F.sequence(F.lit(0), F.col("sides") - 1)).alias("facing")
    tiles = sets.select("node", "copies", "component", "side", "grams", every).select("*", F.least("side", "facing").alias("a"), F.greatest("side", "facing").alias("b"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node").sort_values("side", kind="stable")
        nodes, copies, side = rows["node"].to_numpy(), rows["copies"].to_numpy(np.float64), rows["side"].to_numpy()
        close = links_of(list(rows["grams"]), threshold)
        if side[0] != side[-1]:  # pairs of one side belong to its own tile
            close &= side[:, None] != side
        elif rows["a"].iloc[0] != rows["b"].iloc[0]:
            close[:] = False
        group = groups_of(close)
        hit = np.flatnonzero(group >= 0)
        return pd.DataFrame({"node": nodes[hit], "links": np.rint(close[hit] @ copies).astype(np.int64), "other": nodes[group[hit]]})

    ship_python_code()
    return saved(tiles.drop("facing").groupBy("component", "a", "b").applyInPandas(compare, "node long, links long, other long"), "links")
