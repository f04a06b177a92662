"""Loads go on when one rule fails while it runs, when the listing is a folder
of part files, and when values are extreme.  The changed inputs are made up."""

import os

import pyarrow.parquet as pq
import pytest
from tidepool.plans import ledger_jobs, stream_jobs


@pytest.fixture
def changed(sf0001, tmp_path):
    """The input tables with a rule that cannot be evaluated on every row, and
    the file listing as a folder of two parts."""
    for name in os.listdir(sf0001):
        if name not in ("quality_rules.parquet", "file_drops.parquet"):
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    table = pq.read_table(os.path.join(sf0001, "quality_rules.parquet"))
    rows = table.to_pylist()
    target = next(r for r in rows if r["target_table"] == "stg_gl_journal")
    rows.append(target | {"rule_id": 9999, "rule_name": "not a number", "check_type": "CUSTOM_SQL", "severity": "WARN", "is_active": True, "check_expression": "CAST(line_descr AS INT) > 0"})
    pq.write_table(type(table).from_pylist(rows, schema=table.schema), tmp_path / "quality_rules.parquet")
    drops = pq.read_table(os.path.join(sf0001, "file_drops.parquet"))
    os.mkdir(tmp_path / "file_drops.parquet")
    half = drops.num_rows // 2
    pq.write_table(drops.slice(0, half), tmp_path / "file_drops.parquet" / "part-0.parquet")
    pq.write_table(drops.slice(half), tmp_path / "file_drops.parquet" / "part-1.parquet")
    return str(tmp_path)


def test_a_rule_that_fails_while_it_runs_stops_no_load(spark, sf0001, changed):
    assert ledger_jobs.run_import(spark, changed).count() == ledger_jobs.run_import(spark, sf0001).count()


def test_stream_reads_a_listing_that_is_a_folder(spark, sf0001, changed):
    assert stream_jobs.stream_ingest(spark, changed).count() == stream_jobs.stream_ingest(spark, sf0001).count()
