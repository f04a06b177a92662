"""Quality rules on a small staged batch with awkward rows."""

from tidepool.operators import quality as Q
from tidepool.spec import QualityRule

# Made-up staged rows: repeated ids, NULLs, a lower-case status, bad email.
ROWS = [
    ("r1", "1", "P1", "A", "10.0", "a@x.org"),
    ("r1", "2", None, "I", "-5.0", "bad"),
    ("r1", "2", "P3", "X", None, None),
    ("r1", None, "P4", None, "0.0", "c@y.net"),
    ("r1", None, None, "a", "-1.0", "d@z"),
    ("r1", "2", "P6", "A", "7.0", "e@w.io"),
    ("r2", None, None, "Z", "-100.0", "zz"),  # another run: never counted for r1
]
COLS = ["id", "position", "status", "amount", "email"]


def rule(i, kind, col, expr=None, sev="FAIL", active=True):
    return QualityRule(i, f"r{i}", None, "stg", col, kind, expr, sev, active)


RULES = [
    rule(1, "NOT_NULL", "position"),
    rule(2, "UNIQUE", "id"),
    rule(3, "IS_IN_SET", "status", "'A','I'", "WARN"),
    rule(4, "CUSTOM_SQL", "amount", "try_cast(amount AS DOUBLE) < 0", "WARN"),
    rule(5, "REGEX_MATCH", "email", "%@%.%", "WARN"),
    rule(6, "CUSTOM_SQL", "amount", "try_cast(amount AS DOUBLE) > 100"),
    rule(7, "NOT_NULL", "no_such_column"),
    rule(8, "NOT_NULL", "id", active=False),
    rule(9, "RANGE", "amount", "0,10"),
    rule(10, "CUSTOM_SQL", None, "amount IS NOT NULL AND (", "WARN"),
]


def evaluate(spark, rules, ignore_case=False):
    rows = spark.createDataFrame(ROWS, "run_id STRING, " + ", ".join(f"{c} STRING" for c in COLS))
    runs = spark.createDataFrame([("r1", COLS), ("r2", COLS)], "run_id STRING, names ARRAY<STRING>")
    probe = Q.probe_frame(spark, COLS)
    compiled = [Q.compile_rule(r, probe, ignore_case) for r in Q.active_rules_for(rules, "stg")]
    res = Q.evaluate(runs, rows, ["run_id"], compiled)
    return {r.rule_id: (r.status, r.rows_failed) for r in res.where("run_id = 'r1'").collect()}, res


def test_rule_counts_and_statuses(spark):
    got, _ = evaluate(spark, RULES)
    assert got == {
        1: ("FAIL", 2), 2: ("FAIL", 2), 3: ("FAIL", 2), 4: ("FAIL", 2), 5: ("FAIL", 2),
        6: ("PASS", 0), 7: ("ERROR", 0), 9: ("ERROR", 0), 10: ("ERROR", 0),
    }


def test_in_set_ignoring_case(spark):
    got, _ = evaluate(spark, [rule(3, "IS_IN_SET", "status", "'A','I'", "WARN")], ignore_case=True)
    assert got == {3: ("FAIL", 1)}


def test_null_in_list_passes_every_row(spark):
    got, _ = evaluate(spark, [rule(3, "IS_IN_SET", "status", "'A',NULL", "WARN")])
    assert got == {3: ("PASS", 0)}


def test_gate_and_total_failing_rows(spark):
    _, res = evaluate(spark, RULES)
    g = {r.run_id: r for r in Q.gate(res, RULES, ["run_id"]).collect()}
    assert g["r1"].failed_critical == 2 and not g["r1"].gate_open
    assert g["r1"].total_failing_rows == 4
    relaxed = [r for r in RULES if r.rule_id not in (1, 2)]
    _, res2 = evaluate(spark, relaxed)
    g2 = {r.run_id: r for r in Q.gate(res2, relaxed, ["run_id"]).collect()}
    assert g2["r1"].gate_open


def test_missing_column_in_one_run_is_an_error_for_that_run(spark):
    rows = spark.createDataFrame([("a", "1"), ("b", None)], "run_id STRING, x STRING")
    runs = spark.createDataFrame([("a", ["x"]), ("b", ["y"])], "run_id STRING, names ARRAY<STRING>")
    compiled = [Q.compile_rule(rule(1, "NOT_NULL", "x"), Q.probe_frame(spark, ["x"]))]
    res = {r.run_id: r.status for r in Q.evaluate(runs, rows, ["run_id"], compiled).collect()}
    assert res == {"a": "PASS", "b": "ERROR"}


def test_runtime_failure_of_one_rule_leaves_the_others(spark, tmp_path):
    """An expression that fails while running (ANSI cast of text) becomes
    ERROR for its runs; other rules keep their counts."""
    from tidepool.plans.rules import materialized_results

    class FakeLanding:
        def __init__(self, spark, rules):
            from tidepool.spec import ImportSpec

            self.spark = spark
            self.rules = rules
            spec = ImportSpec("imp", "p", "*", "csv", "stg", "dest", "t", "append", None, None, None, None, None, None, None, True)
            self.specs = {"imp": spec}

    rows = spark.createDataFrame([(1, "imp", ["x"], ["abc"]), (1, "imp", ["x"], ["5"])],
                                 "drop_id BIGINT, import_name STRING, names ARRAY<STRING>, fields ARRAY<STRING>")
    runs = spark.createDataFrame([(1, "imp", ["x"])], "drop_id BIGINT, import_name STRING, names ARRAY<STRING>")
    rules = [rule(1, "CUSTOM_SQL", "x", "CAST(x AS INT) > 1"), rule(2, "NOT_NULL", "x")]
    out = materialized_results(FakeLanding(spark, rules), runs, rows, ["drop_id", "import_name"], str(tmp_path / "res"))
    got = {r.rule_id: (r.status, r.rows_failed) for r in out.collect()}
    assert got == {1: ("ERROR", 0), 2: ("PASS", 0)}
