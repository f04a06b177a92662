"""Ledger and labour valued at the rates of the day, and rejected records."""

import os
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import duck
from tests.landing_folder import folder
from tidepool.operators.asof import valid_on_day
from tidepool.plans import rules, value_jobs
from tidepool.plans.ledger_jobs import run_import


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_ledger_in_dollars_equals_sql(spark, data):
    base = os.path.join(os.environ["TEST_DATA_DIR"], data)
    found = {(r.month, r.business_unit): (r.rows, r.unconverted, r.amount_usd) for r in value_jobs.ledger_in_usd(spark, base).collect()}
    expected = {(m, u): tuple(rest) for m, u, *rest in duck(base).execute(value_jobs.LEDGER_IN_USD_SQL).fetchall()}
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        assert found[key] == pytest.approx(row, rel=1e-9, abs=1e-6)
    actual = value_jobs.budget_vs_actual(spark, base).agg(F.sum("actual_usd")).first()[0]
    assert actual == pytest.approx(sum(a for _, _, a in found.values() if a is not None), rel=1e-9)


def test_value_of_the_latest_day_counts(spark):
    day = lambda n: date(2026, 1, n) if n else None
    asked = [("a", 1), ("a", 2), ("a", 5), ("a", 5), ("b", 3), (None, 3), ("a", None), ("c", 9)]
    known = [("a", 2, 2.0), ("a", 4, 4.0), ("b", 4, 9.0), ("c", 9, 7.0)]
    left = spark.createDataFrame([(i, k, day(d)) for i, (k, d) in enumerate(asked)], "id int, k string, day date")
    right = spark.createDataFrame([(k, day(d), v) for k, d, v in known], "k string, day date, v double")
    assert [r.v for r in valid_on_day(left, right, "k", "day", "v").orderBy("id").collect()] == [None, 2.0, 4.0, 4.0, None, None, None, 7.0]


def test_hours_cost_the_rate_of_their_day(spark, tmp_path):
    # Made-up employees and rates.
    sheet = "UniqueId\tEmplID\tSubmitDate\tHours\tCanBeCompleted\r\n"
    drops = [
        (1, "/data/inbound/hr/time/timesheets_a.txt", 0, sheet + "u1\t1\t2026-02-03 10:00:00\t2\t1\r\nu1\t1\t2026-02-03 10:00:00\t9\t1\r\n\t1\t2026-02-10 00:00:00\t3\t\r\n\t1\t2026-01-01 00:00:00\t5\t\r\n\t2\tsoon\tmany\t\r\n"),
        (2, "/data/inbound/hr/pay/comp_rates_a.csv", 0, "ID,Empl Record,Eff Date,Comp Rate\r\n1,0,2026-02-01,10\r\n1,0,02/05/2026,20\r\n1,0,2026-02-05,30\r\n2,0,never,5\r\n"),
    ]
    base = folder(tmp_path, drops)
    specs = {r.import_name: r for r in spark.read.parquet(f"{base}/import_specs.parquet").collect()}
    placed = [(i, f"{specs[name].monitored_directory}/{specs[name].file_pattern.replace('*', 'x')}", at, text) for (i, _, at, text), name in zip(drops, ("timesheets", "comp_rates"))]
    found = {(r.EmplID, r.month): (r.hours, r.cost, r.unpriced) for r in value_jobs.labor_cost(spark, folder(tmp_path, placed, "placed")).collect()}
    assert found == {("1", date(2026, 2, 1)): (5.0, 110.0, 0), ("1", date(2026, 1, 1)): (5.0, None, 1), ("2", None): (None, None, 0)}


def test_nothing_loads_when_rules_cannot_be_checked(spark, sf0001, monkeypatch):
    def lost(*_, **__):
        raise PySparkException("made up for the test: an executor was lost")

    monkeypatch.setattr(rules, "rule_results", lost)
    with pytest.raises(PySparkException, match="lost"):
        run_import(spark, sf0001)
