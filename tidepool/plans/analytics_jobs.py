"""Analytics jobs on the loaded ledger and on stored vectors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators import analytics as A
from tidepool.operators.vectors import cosine_top_k, kmeans_clusters
from tidepool.session import scratch_path
from tidepool.tables import read_table

EMBEDDING_DIM = 64
# Day explained by the root-cause report and the day it is compared with.
ROOT_CAUSE_DAY = date(2026, 3, 31)
ROOT_CAUSE_PREVIOUS = date(2026, 3, 30)
ROOT_CAUSE_DIMENSIONS = ("business_unit", "account", "dept_id", "currency")

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("target_table", T.StringType()),
    T.StructField("model_type", T.StringType()), T.StructField("prediction_date", T.TimestampNTZType()),
    T.StructField("actual_value", T.DoubleType()), T.StructField("predicted_value", T.DoubleType()),
    T.StructField("anomaly_score", T.DoubleType()), T.StructField("is_anomaly", T.BooleanType()),
])


def _spec(spark: SparkSession, base_dir: str, model: str):
    specs = read_table(spark, base_dir, "analytics_specs").where(
        (F.col("target_table") == "gl_postings") & F.col("is_active")
        & (F.coalesce(F.col("model_type"), F.lit("anomaly_detection")) == model)
    ).collect()
    return specs[0] if specs else None


def _series(spark: SparkSession, base_dir: str, model: str) -> DataFrame:
    s = _spec(spark, base_dir, model)
    date_col, value_col = (s.date_column, s.value_column) if s else ("posting_date", "amount")
    return A.daily_series(read_table(spark, base_dir, "gl_postings"), date_col, value_col)


def _append_predictions(spark: SparkSession, preds: DataFrame, model: str, run_id: str) -> None:
    out = preds.select(
        F.lit(run_id).alias("run_id"), F.lit("gl_postings").alias("target_table"), F.lit(model).alias("model_type"),
        F.col("prediction_date").cast("timestamp_ntz").alias("prediction_date"),
        F.col("actual_value").cast("double").alias("actual_value"),
        (F.col("predicted_value") if "predicted_value" in preds.columns else F.lit(None)).cast("double").alias("predicted_value"),
        (F.col("anomaly_score") if "anomaly_score" in preds.columns else F.lit(None)).cast("double").alias("anomaly_score"),
        (F.col("is_anomaly") if "is_anomaly" in preds.columns else F.lit(None)).cast("boolean").alias("is_anomaly"),
    )
    out.write.mode("append").parquet(scratch_path(spark, "predictions"))


def detect_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Isolation-forest score and flag per day of the ledger's daily amount."""
    scored = A.detect_anomalies(_series(spark, base_dir, "anomaly_detection")).cache()
    _append_predictions(spark, scored, "anomaly_detection", "detect_anomalies")
    return scored.select("prediction_date", "actual_value", "anomaly_score", "is_anomaly")


def forecast_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Additive Holt-Winters fits and a 28-day forecast of the daily amount."""
    return A.forecast_series(_series(spark, base_dir, "forecast")).select("prediction_date", "actual_value", "predicted_value")


def run_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every active analytics configuration run and appended to one
    predictions table; anomalous rows form the alert feed."""
    specs = read_table(spark, base_dir, "analytics_specs").where(F.col("is_active")).collect()
    path = scratch_path(spark, "predictions")
    spark.createDataFrame([], PREDICTIONS_SCHEMA).write.mode("overwrite").parquet(path)
    for i, s in enumerate(specs):
        table = read_table(spark, base_dir, s.target_table)
        series = A.daily_series(table, s.date_column, s.value_column)
        model = s.model_type or "anomaly_detection"
        preds = A.forecast_series(series) if model == "forecast" else A.detect_anomalies(series)
        out = preds.select(
            F.lit(f"{s.target_table}-{model}-{i}").alias("run_id"), F.lit(s.target_table).alias("target_table"),
            F.lit(model).alias("model_type"), F.col("prediction_date").cast("timestamp_ntz").alias("prediction_date"),
            F.col("actual_value").cast("double").alias("actual_value"),
            (F.col("predicted_value") if "predicted_value" in preds.columns else F.lit(None)).cast("double").alias("predicted_value"),
            (F.col("anomaly_score") if "anomaly_score" in preds.columns else F.lit(None)).cast("double").alias("anomaly_score"),
            (F.col("is_anomaly") if "is_anomaly" in preds.columns else F.lit(None)).cast("boolean").alias("is_anomaly"),
        )
        out.write.mode("append").parquet(path)
    return spark.read.schema(PREDICTIONS_SCHEMA).parquet(path)


def root_cause(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segments of each ledger dimension ranked by their change in amount between a day and the day before."""
    return A.root_cause(read_table(spark, base_dir, "gl_postings"), "posting_date", "amount",
                        ROOT_CAUSE_DIMENSIONS, ROOT_CAUSE_DAY, ROOT_CAUSE_PREVIOUS).select(
        "dimension", "segment", "current", "previous", "change", "rank")


def cluster_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster label (0-9) per stored vector: k-means on standardised positions."""
    return kmeans_clusters(read_table(spark, base_dir, "embeddings"), "vec_id", "embedding", EMBEDDING_DIM)


def semantic_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most cosine-similar other vectors of every stored vector."""
    return cosine_top_k(read_table(spark, base_dir, "embeddings"), "vec_id", "embedding", EMBEDDING_DIM)


# Reference SQL (DuckDB, input tables as views) stating what the jobs above return.

ROOT_CAUSE_SQL = """
WITH d AS (
  SELECT posting_date::DATE AS day, amount, business_unit, account, dept_id, currency FROM gl_postings
  WHERE posting_date::DATE IN (DATE '2026-03-31', DATE '2026-03-30')),
u AS (
  SELECT 'business_unit' AS dimension, business_unit AS segment, day, amount FROM d
  UNION ALL SELECT 'account', account, day, amount FROM d
  UNION ALL SELECT 'dept_id', dept_id, day, amount FROM d
  UNION ALL SELECT 'currency', currency, day, amount FROM d),
a AS (
  SELECT dimension, segment,
         coalesce(sum(amount) FILTER (WHERE day = DATE '2026-03-31'), 0)::DOUBLE AS current,
         coalesce(sum(amount) FILTER (WHERE day = DATE '2026-03-30'), 0)::DOUBLE AS previous
  FROM u GROUP BY dimension, segment)
SELECT dimension, segment, current, previous, current - previous AS change,
       row_number() OVER (PARTITION BY dimension ORDER BY abs(current - previous) DESC, segment ASC NULLS FIRST)::INT AS rank
FROM a
"""
