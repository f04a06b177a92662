"""Landed files: matching them to imports and picking the newest.

A landed-file listing is a DataFrame with at least ``drop_id`` (arrival
order), ``path``, ``modified_at`` and, when the bytes are needed,
``content``.  Matching joins the listing with the (small, configuration-
sized) import table on the folder, then applies each import's glob to the
file name.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.spec import ImportSpec

LOCK_PREFIX = "~$"


def folder_of(path):
    return F.regexp_extract(path, "^(.*)/[^/]*$", 1)


def file_name_of(path):
    return F.regexp_extract(path, "[^/]*$", 0)


def with_file_parts(drops: DataFrame) -> DataFrame:
    return drops.withColumn("folder", folder_of(F.col("path"))).withColumn(
        "file_name", file_name_of(F.col("path"))
    )


def watch_table(spark: SparkSession, specs: Iterable[ImportSpec]) -> DataFrame:
    """One row per import that watches a folder: name, folder, name regex.

    Built from configuration on the driver, so its size is bounded by the
    number of configured imports and it is safe to broadcast.
    """
    rows = [
        (s.import_name, s.monitored_directory.rstrip("/"), s.name_regex)
        for s in specs
        if s.monitored_directory
    ]
    return spark.createDataFrame(
        rows, "import_name STRING, watch_folder STRING, name_regex STRING"
    )


def match_drops(drops: DataFrame, watches: DataFrame, keep_locks: bool = False) -> DataFrame:
    """Drops joined to every import whose folder and glob they match.

    Lock files (``~$`` names) never match unless ``keep_locks``.  A drop may
    match several imports and then appears once per import.
    """
    d = with_file_parts(drops)
    joined = d.join(
        F.broadcast(watches), d["folder"] == watches["watch_folder"], "inner"
    ).where(F.expr("file_name RLIKE name_regex"))
    if not keep_locks:
        joined = joined.where(~F.col("file_name").startswith(LOCK_PREFIX))
    return joined.drop("watch_folder", "name_regex")


def newest_per_import(matched: DataFrame) -> DataFrame:
    """The matching drop with the greatest modified_at (tie: greatest drop_id).

    One partial aggregation over the listing; no sort of all drops.
    """
    best = matched.groupBy("import_name").agg(
        F.max(F.struct("modified_at", "drop_id", "path")).alias("b")
    )
    return best.select(
        "import_name",
        F.col("b.drop_id").alias("drop_id"),
        F.col("b.path").alias("path"),
        F.col("b.modified_at").alias("modified_at"),
    )


def newest_drop(matched: DataFrame, import_name: str) -> DataFrame:
    return newest_per_import(matched.where(F.col("import_name") == import_name))
