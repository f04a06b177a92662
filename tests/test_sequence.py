"""Skew-safe numbering and running maxima equal their plain window forms."""

from hypothesis import given, settings, strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidepool.operators.sequence import number_rows, running_max_before

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 50), st.integers(0, 9)), max_size=40, unique_by=lambda t: (t[0], t[1]))


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_number_rows_equals_row_number(spark, rows):
    df = spark.createDataFrame(rows, "g STRING, o INT, v INT")
    got = {(r.g, r.o): r.seq for r in number_rows(df, ["g"], ["o"], "seq", bucket=4).collect()}
    w = Window.partitionBy("g").orderBy("o")
    exp = {(r.g, r.o): r.n for r in df.withColumn("n", F.row_number().over(w)).collect()}
    assert got == exp


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_running_max_equals_window_max(spark, rows):
    df = spark.createDataFrame(rows, "g STRING, o INT, v INT")
    got = {(r.g, r.o): r.m for r in running_max_before(df, ["g"], "o", "v", "m", bucket=4).collect()}
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    exp = {(r.g, r.o): r.m for r in df.withColumn("m", F.max("v").over(w)).collect()}
    assert got == exp
