"""Folders that hold damaged and binary files."""

import os

from tests.landing_folder import folder
from tidepool.plans.file_jobs import scan_delimited_typed, union_files
from tidepool.spec import load_specs


def _path(specs, name, number):
    spec = specs[name]
    return f"{spec.monitored_directory.rstrip('/')}/{spec.file_pattern.replace('*', str(number))}"


def _specs(spark):
    return load_specs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def test_binary_file_with_a_text_name_stops_no_other_file(spark, tmp_path):
    # Made up: a lock file and a damaged file whose bytes are no UTF-8.
    drops = [
        (1, _path(_specs(spark), "bank_statements", 1), 0, "Reference,Txn Date,Amount\nR\xe9,2026-01-01,5\n"),
        (2, "/data/inbound/hr/time/~$timesheet_1.txt", 1, "\x05\xff\xfe\x80"),
        (3, "/data/inbound/hr/time/timesheet_2.txt", 2, "a,b\n1,x\xff\n"),
    ]
    base = folder(tmp_path, drops)
    assert [tuple(r) for r in union_files(spark, base).collect()] == [(1, 1, "2026-01-01", "5", "R\xe9", None, None)]
    assert {(r.drop_id, r.column_name, r.value) for r in scan_delimited_typed(spark, base).collect()} == {(3, "a", "1"), (3, "b", "x�")}
