"""As-of joins: the value that was valid on a given day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def valid_on_day(left: DataFrame, right: DataFrame, by: str, day: str, value: str) -> DataFrame:
    """``left`` with ``value`` from the latest row of ``right`` on or before its day.

    Both sides hold the key ``by`` and a date ``day``; ``right`` has one row for
    each pair of them and no NULL ``value``.  Rows without a key, a day or an
    earlier value get NULL.  Only the distinct keys and days of ``left`` are put
    in order, at most one row a day for each key, so that a key which most rows
    share costs no more than any other.
    """
    asked = left.select(by, day).where(F.col(by).isNotNull() & F.col(day).isNotNull()).distinct()
    events = asked.withColumn("_value", F.lit(None).cast(right.schema[value].dataType)).withColumn("_asks", F.lit(True))
    events = events.unionByName(right.select(by, day, F.col(value).alias("_value"), F.lit(False).alias("_asks")))
    order = Window.partitionBy(by).orderBy(day, "_asks")
    answers = events.withColumn(value, F.last("_value", ignorenulls=True).over(order)).where("_asks").select(by, day, value)
    return left.join(answers, [by, day], "left")


def number(text: Column) -> Column:
    """The number that a text holds, NULL if it holds anything else."""
    return F.when(text.rlike("^ *[-+]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][-+]?[0-9]+)? *\\z"), text.try_cast("double"))
