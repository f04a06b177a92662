"""Numbering rows in order within large groups without one giant task.

A plain ``row_number()`` over a group sorts the whole group in one task; a
single document or session holding a third of all rows would then run on
one core.  Here rows are cut into buckets of the last ordering column,
bucket sizes are counted with partial aggregation, a running offset is
computed over the (few) buckets of each group, and rows are numbered inside
their bucket only.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = 4096


def number_rows(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "seq", bucket: int = BUCKET) -> DataFrame:
    """Add ``name``: 1-based position of each row within ``group`` ordered
    by ``order`` (which must identify a row within its group)."""
    group, order = list(group), list(order)
    last = order[-1]
    b = df.withColumn("_b", F.floor(F.col(last) / F.lit(bucket)))
    bkey = order[:-1] + ["_b"]
    sizes = b.groupBy(*group, *bkey).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy(*bkey).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    j = b.join(offsets, group + bkey)
    inner = Window.partitionBy(*group, *bkey).orderBy(last)
    return j.withColumn(name, (F.col("_off") + F.row_number().over(inner)).cast("int")).drop("_b", "_off")


def running_max_before(df: DataFrame, group: Sequence[str], order: str, value: str, name: str, bucket: int = BUCKET) -> DataFrame:
    """Add ``name``: the greatest ``value`` among earlier rows of the group
    (by ``order``), NULL for the first row.

    Computed as a prefix maximum over per-bucket maxima (a small window over
    buckets) plus a running maximum inside each bucket, so a group holding
    a large share of all rows is still spread over many tasks.
    """
    group = list(group)
    b = df.withColumn("_b", F.floor(F.col(order) / F.lit(bucket)))
    bmax = b.groupBy(*group, "_b").agg(F.max(value).alias("_bm"))
    w = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = bmax.withColumn("_pm", F.max("_bm").over(w)).drop("_bm")
    j = b.join(prefix, group + ["_b"])
    inner = Window.partitionBy(*group, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return j.withColumn(name, F.greatest(F.col("_pm"), F.max(value).over(inner))).drop("_b", "_pm")
