"""Canonical text of typed values, as used in exported scripts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def double_text(c: Column) -> Column:
    """Shortest round-trip text of a double in plain notation for ordinary
    magnitudes ('-173.31', '10000000.0'); Spark's own rendering is kept for
    exponents outside that range, NaN and infinities."""
    s = c.cast("string")
    sci = s.contains("E")
    plain = F.regexp_replace(
        F.regexp_replace(c.try_cast("decimal(38,22)").cast("string"), "0+$", ""), "\\.$", ".0"
    )
    small_enough = F.abs(c) < F.lit(1e16)
    return F.when(sci & small_enough & (F.abs(c) >= F.lit(1e-4)), plain).otherwise(s)


def timestamp_text(c: Column) -> Column:
    """yyyy-MM-dd HH:mm:ss, plus .ffffff only when microseconds are set."""
    base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    micros = F.pmod(F.unix_micros(c.cast("timestamp")), F.lit(1_000_000))
    return F.when(micros != 0, F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(base)


def value_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return double_text(c.cast("double"))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_text(c)
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("1")).when(~c, F.lit("0"))
    return c.cast("string")


def sql_literal(c: Column, dtype: T.DataType) -> Column:
    """NULL, or N'text' with single quotes doubled and nothing else changed."""
    text = value_text(c, dtype)
    return F.when(c.isNull(), F.lit("NULL")).otherwise(
        F.concat(F.lit("N'"), F.replace(text, F.lit("'"), F.lit("''")), F.lit("'"))
    )
