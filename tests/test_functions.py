"""Scalar column functions."""

import datetime as dt

from pyspark.sql import functions as F

from tidepool.functions.patterns import glob_regex, like_regex
from tidepool.functions.render import sql_literal
from tidepool.functions.text import clean_cell, coerce_latin1


def test_coerce_latin1_keeps_length(spark):
    df = spark.createDataFrame([("é€x",), ("Å😀b",), (None,)], "s STRING")
    out = [r[0] for r in df.select(coerce_latin1(F.col("s"))).collect()]
    assert out == ["é?x", "Å?b", None]


def test_clean_cell(spark):
    df = spark.createDataFrame([("a\r\nb",), ("  x  y  ",), ("   ",), (None,), ("\nz\n",)], "s STRING")
    assert [r[0] for r in df.select(clean_cell(F.col("s"))).collect()] == ["a b", "x  y", "", None, "z"]


def test_glob_and_like(spark):
    df = spark.createDataFrame([("gl_journal_daily.csv",), ("gl_journal_daily.CSV",), ("D1001 ",), ("D1001",)], "s STRING")
    g = [r[0] for r in df.select(F.col("s").rlike(glob_regex("gl_journal_daily*.csv"))).collect()]
    assert g == [True, False, False, False]
    like = [r[0] for r in df.select(F.col("s").rlike(like_regex("D____"))).collect()]
    assert like == [False, False, False, True]


def test_sql_literal(spark):
    df = spark.createDataFrame([("O'Neil", None, "a\\b", 1.0e7, 12.5)], "a STRING, b STRING, c STRING, d DOUBLE, e DOUBLE")
    out = df.select(*[sql_literal(F.col(f.name), f.dataType) for f in df.schema.fields]).collect()[0]
    assert list(out) == ["N'O''Neil'", "NULL", "N'a\\b'", "N'10000000.0'", "N'12.5'"]
