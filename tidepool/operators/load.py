"""Loading staged runs into destinations.

A destination is a Parquet folder partitioned by ``run_id``, optionally on
top of a read-only seed table (rows loaded before this library took over).
Appending overwrites only the run's own partition, so a retried run replaces
its rows instead of doubling them; replacing overwrites the folder and
retires the seed.  Parquet folders have no transactions: one writer per
destination, and the staged run is kept until the publish succeeds so that
it can be replayed.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEED_RETIRED = "_SEED_RETIRED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created (never user input)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


class Destination:
    """A loaded table: optional read-only ``seed`` plus a written folder."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, seed: Optional[DataFrame] = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.seed = seed
        if not path_exists(spark, self.path):
            empty = spark.createDataFrame([], self._stored_schema())
            empty.write.mode("overwrite").partitionBy("run_id").parquet(self.path)

    def _stored_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField("run_id", T.StringType())])

    @property
    def seed_active(self) -> bool:
        return self.seed is not None and not path_exists(self.spark, f"{self.path}/{SEED_RETIRED}")

    def read(self, with_run_id: bool = False) -> DataFrame:
        written = self.spark.read.schema(self._stored_schema()).parquet(self.path)
        cols = [f.name for f in self.schema.fields] + (["run_id"] if with_run_id else [])
        out = written.select(*cols)
        if self.seed_active:
            seed = self.seed.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
            if with_run_id:
                seed = seed.withColumn("run_id", F.lit(None).cast("string"))
            out = seed.unionByName(out)
        return out

    def _conform(self, df: DataFrame, run_id: str) -> DataFrame:
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        return df.select(*cols, F.lit(run_id).alias("run_id"))

    def append(self, df: DataFrame, run_id: str) -> None:
        """Write ``df`` as run ``run_id``; a repeat of the same run replaces it."""
        (
            self._conform(df, run_id)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id")
            .parquet(self.path)
        )

    def append_runs(self, df: DataFrame) -> None:
        """Write rows that carry their own ``run_id``, each run replacing itself."""
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        df.select(*cols, "run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(self.path)

    def replace_runs(self, df: DataFrame) -> None:
        """Truncate and insert rows that carry their own ``run_id``."""
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        df.select(*cols, "run_id").write.mode("overwrite").partitionBy("run_id").parquet(self.path)
        if self.seed is not None:
            touch(self.spark, f"{self.path}/{SEED_RETIRED}")

    def replace(self, df: DataFrame, run_id: str) -> None:
        """Truncate and insert: the destination then holds exactly ``df``."""
        self._conform(df, run_id).write.mode("overwrite").partitionBy("run_id").parquet(self.path)
        if self.seed is not None:
            touch(self.spark, f"{self.path}/{SEED_RETIRED}")


def drop_existing_keys(batch: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose composite key is not already held by ``existing``.

    Equality is exact and a NULL key part never matches, so NULL keys and
    repeats inside the batch all survive.  The batch's keys first pick the
    matching keys out of ``existing``, so that neither join carries more keys
    than the batch has; Spark broadcasts them where their bytes are few.
    """
    keys = list(keys)
    known = existing.select(*keys).join(batch.select(*keys), keys, "left_semi").distinct()
    return batch.join(known, keys, "left_anti")


def upsert_by_key(target: DataFrame, edits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``target`` whose key no edit carries, plus every edit row.

    Rows with a NULL key part always stay (NULL never equals an edit key).
    """
    return target.join(edits.select(*keys).distinct(), list(keys), "left_anti").unionByName(edits)


def stamp_load_time(df: DataFrame, load_time) -> DataFrame:
    """One load time for every row of a load, supplied once by the caller."""
    return df.withColumn("load_timestamp", F.lit(load_time).cast("timestamp_ntz"))


def load_freshness(dest: DataFrame, now, column: str = "load_timestamp") -> DataFrame:
    """Latest load time and its age in whole seconds (floor); NULLs if none."""
    last = dest.agg(F.max(column).alias("last_load"))
    age = F.floor(
        (F.unix_micros(F.lit(now).cast("timestamp_ntz").cast("timestamp")) - F.unix_micros(F.col("last_load").cast("timestamp"))) / 1_000_000
    ).cast("bigint")
    return last.select(F.col("last_load").cast("timestamp_ntz").alias("last_load"), age.alias("age_seconds"))


def choose_replace_mode(age_seconds: Optional[float], window: float = 120.0, skew: float = 5.0) -> str:
    """Under ``replace``, a load soon after the previous one appends.

    ``-skew <= age < window`` appends (several files of one burst fill the
    destination together); anything else, including an empty destination,
    truncates.
    """
    if age_seconds is not None and -skew <= age_seconds < window:
        return "append"
    return "truncate"
