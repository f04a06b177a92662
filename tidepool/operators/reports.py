"""Ledger measures: rule measures over a loaded table, profiles, summaries.

All of these are single scans with partial (map-side) aggregation; hot keys
(one journal can hold a large share of the rows) are absorbed by the
partial aggregates before any shuffle.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.quality import in_set_violation, pattern_violation, q

# Small counts must be exact: those estimated below this are counted again.
EXACT_BELOW = 200
SKETCHES_EACH = 3  # columns in one aggregation


def unpivot_counts(df: DataFrame, exprs: dict[str, Column], name: str, value: str) -> DataFrame:
    """One aggregation, then one row per named measure."""
    aggs = [e.alias(f"_m{i}") for i, e in enumerate(exprs.values())]
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(k).alias(name), F.col(f"_m{i}").cast("bigint").alias(value)) for i, k in enumerate(exprs)]
    return row.select(F.inline(F.array(*structs)))


def null_counts(df: DataFrame) -> DataFrame:
    """NULL rows per column (the NOT_NULL measure), one scan."""
    return unpivot_counts(df, {c: F.count_if(q(c).isNull()) for c in df.columns}, "column_name", "rows_failed")


def duplicated_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values occurring in more than one row, per column (the
    UNIQUE measure; NULLs together count as one value).  All columns share
    one shuffle of (column, value) pairs after map-side counting."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), q(c).cast("string").alias("v")) for c in columns])
    dup = (
        df.select(F.inline(pairs)).groupBy("column_name", "v").count().where("count > 1")
        .groupBy("column_name").agg(F.count(F.lit(1)).alias("rows_failed"))
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name STRING")
    return names.join(dup, "column_name", "left").select(
        "column_name", F.coalesce("rows_failed", F.lit(0)).cast("bigint").alias("rows_failed")
    )


def in_set_counts(df: DataFrame, column: str, variants: dict[str, tuple[str, bool]]) -> DataFrame:
    """Rows outside a literal list, per named variant (list text, ignore case)."""
    exprs = {k: F.count_if(in_set_violation(q(column), lst, ic)) for k, (lst, ic) in variants.items()}
    return unpivot_counts(df, exprs, "variant", "rows_failed")


def predicate_counts(df: DataFrame, expressions: Sequence[str]) -> DataFrame:
    """Rows where each violation expression is true (NULL does not count)."""
    return unpivot_counts(df, {e: F.count_if(F.expr(e)) for e in expressions}, "expression", "rows_failed")


def pattern_counts(df: DataFrame, checks: Sequence[tuple[str, str]]) -> DataFrame:
    """Non-NULL values not matching a LIKE pattern with classes, per check."""
    aggs = [F.count_if(pattern_violation(q(c), p)).alias(f"_m{i}") for i, (c, p) in enumerate(checks)]
    row = df.agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("pattern"), F.col(f"_m{i}").cast("bigint").alias("rows_failed"))
        for i, (c, p) in enumerate(checks)
    ]
    return row.select(F.inline(F.array(*structs)))


def _exact_distinct(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    return (
        df.where(q(column).isNotNull()).select(*keys, column).distinct()
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("_exact"))
    )


def profile_columns(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Row count, NULL count and distinct estimate per column.

    Each scan takes a few columns, as many fine sketches in one aggregation
    take long to compile.  Columns estimated under EXACT_BELOW distinct values (cheap by
    definition) are recounted exactly, so small counts are exact.
    """
    r = {}
    for at in range(0, len(df.columns), SKETCHES_EACH):
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(df.columns[at : at + SKETCHES_EACH], at):
            aggs += [F.count_if(q(c).isNull()).alias(f"_n{i}"), F.approx_count_distinct(q(c), rsd).alias(f"_d{i}")]
        r |= df.agg(*aggs).collect()[0].asDict()
    small = [c for i, c in enumerate(df.columns) if r[f"_d{i}"] < EXACT_BELOW]
    exact = {}
    if small:
        e = df.agg(*[F.count_distinct(q(c)).alias(f"_e{j}") for j, c in enumerate(small)]).collect()[0]
        exact = {c: e[f"_e{j}"] for j, c in enumerate(small)}
    rows = [(c, r["_rows"], r[f"_n{i}"], exact.get(c, r[f"_d{i}"])) for i, c in enumerate(df.columns)]
    return df.sparkSession.createDataFrame(rows, "column_name STRING, rows BIGINT, nulls BIGINT, approx_distinct BIGINT")


def distinct_per_group(df: DataFrame, keys: Sequence[str], column: str, name: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values of ``column`` per group (a sketch
    per group, one pass), recounted exactly for groups estimated under
    EXACT_BELOW so that small counts are exact.  NULL keys are groups."""
    keys = list(keys)
    est = df.groupBy(*keys).agg(F.approx_count_distinct(q(column), rsd).alias("_est"))
    small = est.where(F.col("_est") < EXACT_BELOW).select(*keys)
    sub = df.join(small, [df[k].eqNullSafe(small[k]) for k in keys], "left_semi")
    exact = _exact_distinct(sub, keys, column)
    joined = est.join(exact, [est[k].eqNullSafe(exact[k]) for k in keys], "left")
    return joined.select(
        *[est[k] for k in keys],
        F.when(est["_est"] < EXACT_BELOW, F.coalesce(exact["_exact"], F.lit(0))).otherwise(est["_est"]).cast("bigint").alias(name),
    )


def month_start(c: Column) -> Column:
    return F.trunc(c, "month")


def quantiles_per_group(df: DataFrame, key: str, column: str, probs: Sequence[float], names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy) and the exact
    count of non-NULL values, per group."""
    pct = F.percentile_approx(q(column), list(probs), accuracy)
    agg = df.groupBy(key).agg(F.count(q(column)).alias("rows"), pct.alias("_p"))
    return agg.select(key, "rows", *[F.col("_p")[i].cast("double").alias(n) for i, n in enumerate(names)])


def ordered_head(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with their 1-based rank.

    Spark computes this as a top-k per partition merged on one task, so at
    most ``n`` rows per partition move; the rank is assigned over those n.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def newest_days(df: DataFrame, column: str, n: int) -> DataFrame:
    """The rows of the newest days that together hold at least ``n`` rows.

    Rows are counted per day first, so the later sort handles little more than
    ``n`` rows, and the scan can skip everything older.  All rows come back
    where fewer than ``n`` have a day.
    """
    days = df.where(F.col(column).isNotNull()).groupBy(F.to_date(column).alias("day")).count()
    newer = Window.orderBy(F.col("day").desc())
    reached = days.withColumn("rows", F.sum("count").over(newer)).where(F.col("rows") >= n)
    first = reached.agg(F.max("day")).collect()[0][0]
    return df if first is None else df.where(F.col(column) >= F.lit(first).cast(df.schema[column].dataType))
