"""Packing tokenised texts into sequences of a fixed length, best fit first.

Documents and gaps are kept in order of size.  One sweep from the largest
documents down matches each with its successor among the gaps, the smallest
one that still holds it; where several documents of a size meet several equal
gaps, the document of rank i takes gap i.  The gaps shrink, and the next sweep
goes on with what is left.

Sizes are whole numbers up to the sequence length, so the sweeps only need to
know how many documents and gaps there are of each size.  Spark counts, ranks
and places the documents; what the sweeps work on does not grow with them.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.common import map_arrow, parts, saved
from tidepool.llm.tokens import byte_encoder
from tidepool.session import ship_python_code

ROWS_EACH = 100_000


def cut(documents: DataFrame, tokenizer: str, *, text: str = "text", keep: tuple[str, ...] = ("doc_id",), length: int = 1024, end: int = 2) -> DataFrame:
    """``keep``, ``piece``, ``start``, ``length`` and ``ids`` of every piece.

    A text (null counts as empty) is tokenised whole and closed by the id
    ``end``.  Only if it is longer than ``length`` is it cut: into pieces of that
    length, except for the first one, which takes what is over.  ``ids`` holds
    unsigned little-endian 32-bit numbers.
    """
    rows = documents.select(*keep, F.coalesce(text, F.lit("")).alias("__text"))

    def pieces(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(tokenizer)
        for whole in source:
            for at in range(0, whole.num_rows, 1_000):
                batch = whole.slice(at, 1_000)
                row, number, starts, lengths, ids = [], [], [], [], []
                for i, t in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                    found = np.append(encode(t), end).astype("<u4")
                    edges = [0, *range(len(found) % length or length, len(found) + 1, length)] if len(found) > length else [0, len(found)]
                    for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                        row.append(i), number.append(k), starts.append(a), lengths.append(b - a), ids.append(found[a:b].tobytes())
                kept = batch.select(list(keep)).take(pa.array(row, pa.int64())).columns
                made = [pa.array(number, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays([*kept, *made], [*keep, "piece", "start", "length", "ids"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return map_arrow(rows, pieces, f"{types}, piece int, start long, length long, ids binary")


def sweeps(counts: Mapping[int, int], length: int) -> list[tuple[int, int, int, int]]:
    """(size, first rank, first sequence, offset): from that rank on, documents
    of the size go, one each, to the sequences from that number on."""
    moves, opened = [], 0
    sizes: list[int] = []  # of the gaps, in order
    gaps: dict[int, list[tuple[int, int]]] = {}  # size -> (first sequence, how many)

    def add(size: int, first: int, n: int) -> None:
        if size and n:
            if size not in gaps:
                insort(sizes, size)
            gaps.setdefault(size, []).append((first, n))

    for size in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[size]:
            left = counts[size] - rank
            at = bisect_left(sizes, size)
            if at == len(sizes):  # nothing holds it: open as many as will do
                n = -(-left // (length // size))
                add(length, opened, n)
                opened += n
                continue
            gap = sizes[at]
            first, n = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            taken = min(n, left)
            moves.append((size, rank, first, length - gap))
            rank += taken
            add(gap, first + taken, n - taken)
            add(gap - size, first, taken)
    return moves


def pack(pieces: DataFrame, length: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` in place of columns of
    these names.  The column ``length`` gives their sizes, from 1 to
    ``length``; other sizes fail.  Sequences are filled from 0 without gaps."""
    pieces = pieces.drop("sequence_id", "offset")
    spark = pieces.sparkSession
    # Ranks within a size come from counts by bin, so that a common size is
    # never sorted in one task.
    rows = saved(pieces.withColumn("__tie", F.monotonically_increasing_id()), "pieces")
    bins = parts(spark, rows.count(), ROWS_EACH)
    binned = rows.withColumn("__bin", F.pmod("__tie", F.lit(bins)).cast("int"))
    sizes = binned.groupBy("length", "__bin").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("__bin")) - F.col("n")
    begins = sizes.select("length", "__bin", before.alias("__before"))
    counts = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("n")).collect()}
    if counts and not (1 <= min(counts) and max(counts) <= length):
        raise ValueError(f"pieces must have 1 to {length} tokens, not {min(counts)} to {max(counts)}")
    moves = np.array(sorted(sweeps(counts, length)), np.int64).reshape(-1, 4)
    base = max(counts.values(), default=0) + 1
    starts = moves[:, 0] * base + moves[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        move = moves[np.searchsorted(starts, size.to_numpy() * base + rank.to_numpy(), side="right") - 1]
        return pd.DataFrame({"sequence_id": move[:, 2] + rank.to_numpy() - move[:, 1], "offset": move[:, 3]})

    ship_python_code()
    inside = F.row_number().over(Window.partitionBy("length", "__bin").orderBy("__tie")) - 1
    ranked = binned.withColumn("__inside", inside).join(begins, ["length", "__bin"])
    placed = ranked.withColumn("__place", place(F.col("length"), F.col("__before") + F.col("__inside")))
    return placed.select(*pieces.columns, "__place.sequence_id", "__place.offset")
