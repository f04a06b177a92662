"""Load operators: known keys, upserts, lookups, destinations, staging."""

import pytest
from pyspark.sql import Row
from pyspark.sql import types as T

from tidepool.operators.load import Destination, choose_replace_mode, drop_existing_keys, upsert_by_key
from tidepool.operators.quality import GateClosed, require_open
from tidepool.operators.reports import distinct_per_group, profile_columns
from tidepool.session import scratch_path


def test_drop_existing_keys_keeps_null_and_repeats(spark):
    dest = spark.createDataFrame([(1,), (None,)], "k INT")
    batch = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "k INT, v STRING")
    out = sorted(r.v for r in drop_existing_keys(batch, dest, ["k"]).collect())
    assert out == ["b", "c", "d"]


def test_upsert_replaces_edited_keys(spark):
    target = spark.createDataFrame([(1, "old"), (1, "old2"), (2, "keep"), (None, "nullkey")], "k INT, v STRING")
    edits = spark.createDataFrame([(1, "new"), (3, "ins")], "k INT, v STRING")
    out = sorted((r.k if r.k is not None else -1, r.v) for r in upsert_by_key(target, edits, ["k"]).collect())
    assert out == [(-1, "nullkey"), (1, "new"), (2, "keep"), (3, "ins")]


def test_destination_append_is_idempotent_and_replace_retires_seed(spark):
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())])
    seed = spark.createDataFrame([(0, "seed")], schema)
    d = Destination(spark, scratch_path(spark, "dest"), schema, seed=seed)
    batch = spark.createDataFrame([(1, "a"), (2, "b")], schema)
    d.append(batch, "run-1")
    d.append(batch, "run-1")
    assert d.read().count() == 3
    d.replace(spark.createDataFrame([(9, "z")], schema), "run-2")
    assert [tuple(r) for r in d.read().collect()] == [(9, "z")]
    d.replace(spark.createDataFrame([], schema), "run-3")
    assert d.read().count() == 0


def test_replace_window_sequence():
    times = [0, 119, 238, 358, 400]
    modes, prev = [], None
    for t in times:
        modes.append(choose_replace_mode(None if prev is None else t - prev))
        prev = t
    assert modes == ["truncate", "append", "append", "truncate", "append"]


def test_closed_gate_raises():
    require_open(Row(gate_open=True, failed_critical=0, total_failing_rows=0))
    with pytest.raises(GateClosed, match="2 critical"):
        require_open(Row(gate_open=False, failed_critical=2, total_failing_rows=7))


def test_distinct_counts_are_exact_when_small_and_close_when_large(spark):
    rows = spark.range(60_000).selectExpr("id % 3 AS g", "IF(id % 3 = 0, id % 99, id) AS v")
    got = {r.g: r.n for r in distinct_per_group(rows, ["g"], "v", "n").collect()}
    assert got[0] == 33 and all(abs(got[g] - 20_000) <= 1_000 for g in (1, 2))
    counts = {r.column_name: r.approx_distinct for r in profile_columns(rows).collect()}
    assert counts["g"] == 3 and abs(counts["v"] - 40_000) <= 2_000
    # A coarser sketch is off by more than 3% here.
    hard = spark.range(780_000, 800_000)
    assert abs(profile_columns(hard).first().approx_distinct - 20_000) <= 600
