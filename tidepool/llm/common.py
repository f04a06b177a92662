"""Pieces that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.session import materialize, scratch_path, ship_python_code


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back."""
    return materialize(df, scratch_path(df.sparkSession, name))


def id_remainder(key: str, modulus: int) -> Column:
    """crc32 of the key's text, modulo ``modulus``; a null key counts as ''."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % modulus


def map_arrow(df: DataFrame, function, schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package's code sent along with the tasks."""
    ship_python_code()
    return df.mapInArrow(function, schema)


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long, non-null number lists as the rows of a float32 matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float32, copy=False).reshape(len(column), -1)


def comparable(vector: str, size: int) -> Column:
    """Is the vector of this size, not zero, and free of null and non-finite components?"""
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    return F.coalesce((F.size(vector) == size) & fits, F.lit(False))


def usual_size(table: DataFrame, vector: str) -> int:
    """The length that most vectors have; 0 if there are none."""
    sizes = table.groupBy(F.size(vector).alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").limit(1)
    return (sizes.collect() or [[0]])[0][0]


def usable_vectors(table: DataFrame, key: str, vector: str, size: int) -> DataFrame:
    """The comparable vectors of this size with a unique ``row`` number, saved
    so that every later read sees the same numbers."""
    rows = table.where(comparable(vector, size))
    return saved(rows.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(vector).alias("vector")), "vectors")


def slices(batch: pa.RecordBatch, text: str, rows: int, size: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most so many rows and about so many bytes of
    text; a longer text makes up a slice of its own."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        full = int(np.searchsorted(upto, (upto[start - 1] if start else 0) + size))
        end = min(start + rows, max(start + 1, full))
        yield batch.slice(start, end - start)
        start = end


def parts(spark: SparkSession, rows: int, each: int) -> int:
    """Partitions for ``rows`` rows of about ``each`` a partition, no fewer than the session shuffles into."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // each))


def batches(table: dict[str, object], schema: pa.Schema, rows: int = 200_000) -> Iterator[pa.RecordBatch]:
    """Columns cut into record batches."""
    whole = pa.table(table, schema=schema)
    yield from whole.to_batches(max_chunksize=rows)
