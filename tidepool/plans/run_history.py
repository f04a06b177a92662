"""Jobs over the run log: durations, daily audit, load sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators.audit import duration_seconds as crossed_seconds
from tidepool.tables import read_table

# Loads closer together than this (seconds) form one batch-window session.
SESSION_GAP_SECONDS = 120


def run_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The run log table of a deployment."""
    return read_table(spark, base_dir, "run_log")


def duration_seconds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each logged step with its duration in second boundaries crossed."""
    r = run_log(spark, base_dir)
    return r.select(
        "run_id", "asset_name", "start_time", "end_time",
        crossed_seconds(F.col("start_time"), F.col("end_time")).alias("duration_seconds"),
    )


def run_duration_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per import: extraction steps, max and mean duration, rows per second."""
    r = run_log(spark, base_dir).where(F.col("asset_name").startswith("extract_and_load_"))
    d = r.withColumn("duration", crossed_seconds(F.col("start_time"), F.col("end_time")))
    rated = F.col("rows_processed").isNotNull() & (F.col("duration") > 0)
    agg = d.groupBy("import_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("steps"),
        F.max("duration").cast("bigint").alias("max_duration"),
        F.avg("duration").cast("double").alias("mean_duration"),
        F.sum(F.when(rated, F.col("rows_processed"))).alias("_rows"),
        F.sum(F.when(rated, F.col("duration"))).alias("_secs"),
    )
    return agg.select(
        "import_name", "steps", "max_duration", "mean_duration",
        F.when(F.col("_secs") > 0, F.col("_rows") / F.col("_secs")).cast("double").alias("rows_per_second"),
    )


def run_log_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs per import and day by outcome, with rows loaded.  An exact
    repeat of a log row counts once."""
    r = run_log(spark, base_dir).distinct()
    extract = F.col("asset_name").startswith("extract_and_load_")
    runs = r.groupBy("run_id", "import_name").agg(
        F.to_date(F.min("start_time")).alias("run_date"),
        F.count_if(F.col("status") == "FAILURE").alias("_f"),
        F.count_if(F.col("status") != "SKIPPED").alias("_ns"),
        F.sum(F.when(extract, F.col("rows_processed"))).alias("_rows"),
    )
    outcome = F.when(F.col("_f") > 0, "FAILURE").when(F.col("_ns") == 0, "SKIPPED").otherwise("SUCCESS")
    runs = runs.withColumn("outcome", outcome)
    return runs.groupBy("import_name", "run_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.count_if(F.col("outcome") == "SUCCESS").cast("bigint").alias("succeeded"),
        F.count_if(F.col("outcome") == "FAILURE").cast("bigint").alias("failed"),
        F.count_if(F.col("outcome") == "SKIPPED").cast("bigint").alias("skipped"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows_loaded"),
    )


def sessionize(loads: DataFrame, key: str, time_col: str, tie: str, gap_seconds: float) -> DataFrame:
    """Number sessions per ``key``: a load opens a new session when it comes
    ``gap_seconds`` or more after the previous load (exactly the gap opens a
    new one, unlike ``session_window``); ``is_last`` marks the last session.

    One sort per key; the window state is a running sum.
    """
    w = Window.partitionBy(key).orderBy(time_col, tie)
    prev = F.lag(time_col).over(w)
    gap = (F.unix_micros(F.col(time_col).cast("timestamp")) - F.unix_micros(prev.cast("timestamp"))) / 1e6
    new = F.when(prev.isNull() | (gap >= gap_seconds), 1).otherwise(0)
    s = loads.withColumn("_new", new).withColumn(
        "session_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    last = F.max("session_no").over(Window.partitionBy(key))
    return s.withColumn("is_last", F.col("session_no") == last).drop("_new")


def load_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay logged loads into batch-window sessions."""
    r = run_log(spark, base_dir)
    loads = (
        r.where((F.col("status") == "SUCCESS") & F.col("asset_name").startswith("transform_"))
        .select("import_name", "run_id", F.col("end_time").alias("loaded_at"))
        .distinct()
    )
    return sessionize(loads, "import_name", "loaded_at", "run_id", SESSION_GAP_SECONDS).select(
        "import_name", "run_id", "loaded_at", "session_no", "is_last"
    )


# Reference SQL (DuckDB, input tables as views) stating what the jobs above return.

DURATION_SECONDS_SQL = """
SELECT run_id, asset_name, start_time, end_time,
       (floor(epoch_us(end_time) / 1000000) - floor(epoch_us(start_time) / 1000000))::BIGINT AS duration_seconds
FROM run_log
"""

RUN_DURATION_REPORT_SQL = """
WITH s AS (
  SELECT import_name, rows_processed,
         (floor(epoch_us(end_time) / 1000000) - floor(epoch_us(start_time) / 1000000))::BIGINT AS d
  FROM run_log WHERE starts_with(asset_name, 'extract_and_load_'))
SELECT import_name, count(*)::BIGINT AS steps, max(d)::BIGINT AS max_duration, avg(d)::DOUBLE AS mean_duration,
       (sum(rows_processed) FILTER (WHERE rows_processed IS NOT NULL AND d > 0))
         / nullif(sum(d) FILTER (WHERE rows_processed IS NOT NULL AND d > 0), 0) AS rows_per_second
FROM s GROUP BY import_name
"""

RUN_LOG_AUDIT_SQL = """
WITH r AS (
  SELECT run_id, import_name, min(start_time)::DATE AS run_date,
         CASE WHEN bool_or(status = 'FAILURE') THEN 'FAILURE'
              WHEN bool_and(status = 'SKIPPED') THEN 'SKIPPED' ELSE 'SUCCESS' END AS outcome,
         sum(rows_processed) FILTER (WHERE starts_with(asset_name, 'extract_and_load_')) AS rows_loaded
  FROM (SELECT DISTINCT * FROM run_log) GROUP BY run_id, import_name)
SELECT import_name, run_date, count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE outcome = 'SUCCESS')::BIGINT AS succeeded,
       count(*) FILTER (WHERE outcome = 'FAILURE')::BIGINT AS failed,
       count(*) FILTER (WHERE outcome = 'SKIPPED')::BIGINT AS skipped,
       coalesce(sum(rows_loaded), 0)::BIGINT AS rows_loaded
FROM r GROUP BY import_name, run_date
"""

LOAD_SESSIONS_SQL = """
WITH l AS (
  SELECT DISTINCT import_name, run_id, end_time AS loaded_at FROM run_log
  WHERE status = 'SUCCESS' AND starts_with(asset_name, 'transform_')),
g AS (
  SELECT *, CASE WHEN lag(loaded_at) OVER w IS NULL
                   OR epoch_us(loaded_at) - epoch_us(lag(loaded_at) OVER w) >= 120000000 THEN 1 ELSE 0 END AS new
  FROM l WINDOW w AS (PARTITION BY import_name ORDER BY loaded_at, run_id)),
s AS (
  SELECT *, sum(new) OVER (PARTITION BY import_name ORDER BY loaded_at, run_id ROWS UNBOUNDED PRECEDING)::INT AS session_no FROM g)
SELECT import_name, run_id, loaded_at, session_no,
       session_no = max(session_no) OVER (PARTITION BY import_name) AS is_last
FROM s
"""
