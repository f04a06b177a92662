"""Operations overview of every file import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.sequence import running_max_before
from tidepool.plans.landing import Landing
from tidepool.tables import read_table


def import_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per configured import: matching files, files a modification-time
    cursor loads and skips as late, the newest file time, and from the run
    log the latest run outcome and time, so stuck or silent feeds show up.

    One row per import (imports without a watched folder included)."""
    landing = Landing(spark, base_dir)
    m = landing.matched().select("import_name", "drop_id", "modified_at", F.length("content").alias("n"))
    m = running_max_before(m, ["import_name"], "drop_id", "modified_at", "cursor_at")
    loads = F.col("cursor_at").isNull() | (F.col("modified_at") > F.col("cursor_at"))
    files = m.groupBy("import_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.count_if(loads).cast("bigint").alias("files_loaded"),
        F.count_if(~loads).cast("bigint").alias("files_late"),
        F.count_if(F.coalesce(F.col("n"), F.lit(0)) == 0).cast("bigint").alias("files_empty"),
        F.max("modified_at").alias("newest_file_at"),
    )
    log = read_table(spark, base_dir, "run_log")
    last = log.groupBy("import_name").agg(
        F.max(F.struct("end_time", "run_id", "status")).alias("l"),
        F.count_if(F.col("status") == "FAILURE").cast("bigint").alias("failed_steps"),
    ).select("import_name", F.col("l.end_time").alias("last_run_at"), F.col("l.status").alias("last_status"), "failed_steps")
    specs = spark.createDataFrame(
        [(s.import_name, s.is_active, s.load_method) for s in landing.specs.values()],
        "import_name STRING, is_active BOOLEAN, load_method STRING",
    )
    out = specs.join(files, "import_name", "left").join(last, "import_name", "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return out.select(
        "import_name", "is_active", "load_method", zero("files"), zero("files_loaded"), zero("files_late"),
        zero("files_empty"), "newest_file_at", "last_run_at", "last_status", zero("failed_steps"),
    )
