"""Analytics on loaded tables: daily series, isolation-forest anomaly
scores, Holt-Winters forecasts, root-cause ranking, k-means clusters and
exact cosine nearest neighbours.

Series are aggregated by Spark (one row per series and day, bounded by the
calendar span); the per-series recursions (tree growing, smoothing) run in
``applyInPandas`` with one task per series, so many series run in parallel.
"""

from __future__ import annotations

import math
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.session import ship_python_code

EULER = 0.5772156649015329


def daily_series(df: DataFrame, date_col: str, value_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Per series: every calendar day from the first to the last day
    present, with the sum of non-NULL values (0 for a day without any)."""
    keys = list(keys)
    d = df.select(*keys, F.to_date(F.col(date_col)).alias("day"), F.col(value_col).cast("double").alias("v")).where(
        F.col("day").isNotNull()
    )
    sums = d.groupBy(*keys, "day").agg(F.coalesce(F.sum("v"), F.lit(0.0)).alias("y"))
    span = sums.groupBy(*keys).agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(*keys, F.explode(F.sequence("lo", "hi")).alias("day"))
    return days.join(sums, keys + ["day"], "left").select(*keys, "day", F.coalesce("y", F.lit(0.0)).alias("y"))


def c_factor(n: float) -> float:
    """Average path length of an unsuccessful search in a binary tree of n."""
    if n > 2:
        return 2.0 * (math.log(n - 1) + EULER) - 2.0 * (n - 1) / n
    if n == 2:
        return 1.0
    return 0.0


def _grow(values: np.ndarray, rng: np.random.Generator, limit: int, depth: int = 0):
    n = len(values)
    lo, hi = (values.min(), values.max()) if n else (0.0, 0.0)
    if depth >= limit or n <= 1 or lo == hi:
        return ("leaf", n)
    split = rng.uniform(lo, hi)
    return ("node", split, _grow(values[values < split], rng, limit, depth + 1), _grow(values[values >= split], rng, limit, depth + 1))


def _path(tree, x: float, depth: int = 0) -> float:
    while tree[0] == "node":
        tree = tree[2] if x < tree[1] else tree[3]
        depth += 1
    return depth + c_factor(tree[1])


def isolation_scores(values: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 7) -> np.ndarray:
    """Isolation-forest anomaly scores 2^(-E[h(x)] / c(psi)) (Liu, Ting and
    Zhou, 2008) for one-dimensional values."""
    n = len(values)
    if n == 0:
        return np.array([])
    rng = np.random.default_rng(seed)
    psi = min(sample, n)
    limit = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    forest = [_grow(values[rng.choice(n, psi, replace=False)], rng, limit) for _ in range(trees)]
    mean_h = np.array([np.mean([_path(t, float(x)) for t in forest]) for x in values])
    c = c_factor(psi)
    return np.power(2.0, -mean_h / c) if c > 0 else np.full(n, 0.5)


def detect_anomalies(series: DataFrame, keys: Sequence[str] = (), trees: int = 100, sample: int = 256, seed: int = 7) -> DataFrame:
    """Anomaly score and flag (score > 0.5) for every day of every series."""
    ship_python_code()
    keys = list(keys)
    schema = series.select(*keys).schema.add("prediction_date", T.DateType()).add("actual_value", T.DoubleType()) \
        .add("anomaly_score", T.DoubleType()).add("is_anomaly", T.BooleanType())

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        s = isolation_scores(pdf["y"].to_numpy(dtype=float), trees, sample, seed)
        out = pdf[keys].copy() if keys else pd.DataFrame(index=pdf.index)
        out["prediction_date"] = pdf["day"].values
        out["actual_value"] = pdf["y"].values
        out["anomaly_score"] = s
        out["is_anomaly"] = s > 0.5
        return out

    g = series.groupBy(*keys) if keys else series.groupBy(F.lit(0).alias("_series"))
    return g.applyInPandas(score, schema)


def holt_winters(y: np.ndarray, period: int = 7, alpha: float = 0.3, beta: float = 0.1, gamma: float = 0.1, horizon: int = 28):
    """Additive Holt-Winters: one-step fits from t = period on, then
    ``horizon`` forecasts.  Returns (fitted for t >= period, forecasts)."""
    T_ = len(y) - 1
    m = period
    level = float(np.mean(y[0:m]))
    trend = (float(np.mean(y[m : 2 * m])) - level) / m
    season = [float(y[i] - level) for i in range(m)]
    fitted = []
    for t in range(m, T_ + 1):
        s_prev = season[t - m]
        fitted.append(level + trend + s_prev)
        new_level = alpha * (y[t] - s_prev) + (1 - alpha) * (level + trend)
        trend = beta * (new_level - level) + (1 - beta) * trend
        season.append(gamma * (y[t] - new_level) + (1 - gamma) * s_prev)
        level = new_level
    forecasts = [level + h * trend + season[T_ - m + 1 + ((h - 1) % m)] for h in range(1, horizon + 1)]
    return fitted, forecasts


def forecast_series(series: DataFrame, keys: Sequence[str] = (), period: int = 7, alpha: float = 0.3, beta: float = 0.1,
                    gamma: float = 0.1, horizon: int = 28) -> DataFrame:
    """One-step fits and forecasts per series; series shorter than two
    periods give no rows."""
    ship_python_code()
    keys = list(keys)
    schema = series.select(*keys).schema.add("prediction_date", T.DateType()).add("actual_value", T.DoubleType()) \
        .add("predicted_value", T.DoubleType())

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        y = pdf["y"].to_numpy(dtype=float)
        cols = ["prediction_date", "actual_value", "predicted_value"]
        if len(y) < 2 * period:
            return pd.DataFrame(columns=keys + cols)
        fitted, fc = holt_winters(y, period, alpha, beta, gamma, horizon)
        days = list(pdf["day"])
        last = pd.Timestamp(days[-1])
        dates = days[period:] + [(last + pd.Timedelta(days=h)).date() for h in range(1, horizon + 1)]
        actual = list(y[period:]) + [None] * horizon
        out = pd.DataFrame({"prediction_date": dates, "actual_value": actual, "predicted_value": fitted + fc})
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[keys + cols]

    g = series.groupBy(*keys) if keys else series.groupBy(F.lit(0).alias("_series"))
    return g.applyInPandas(fit, schema)


def root_cause(df: DataFrame, date_col: str, value_col: str, dims: Sequence[str], target, previous) -> DataFrame:
    """Change of the summed value between two days per segment of every
    dimension, ranked by absolute change (ties: segment, NULL first)."""
    day = F.to_date(F.col(date_col))
    wanted = day.isin(F.lit(target), F.lit(previous))
    if dict(df.dtypes)[date_col].startswith("timestamp"):
        # The same days as ranges of the column itself, which reach the scan.
        within = [(F.col(date_col) >= F.to_date(F.lit(d))) & (F.col(date_col) < F.date_add(F.to_date(F.lit(d)), 1)) for d in (target, previous)]
        wanted = within[0] | within[1]
    d = df.where(wanted).select(
        day.alias("_d"), F.col(value_col).cast("double").alias("_v"), *dims
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).cast("string").alias("segment")) for c in dims])
    long = d.select("_d", "_v", F.inline(pairs))
    agg = long.groupBy("dimension", "segment").agg(
        F.coalesce(F.sum(F.when(F.col("_d") == F.lit(target), F.col("_v"))), F.lit(0.0)).alias("current"),
        F.coalesce(F.sum(F.when(F.col("_d") == F.lit(previous), F.col("_v"))), F.lit(0.0)).alias("previous"),
    ).withColumn("change", F.col("current") - F.col("previous"))
    w = Window.partitionBy("dimension").orderBy(F.abs("change").desc(), F.col("segment").asc_nulls_first())
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))
