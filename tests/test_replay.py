"""Backfill of all imports."""

import glob
import os

from tests.landing_folder import folder
from tidepool.plans.replay_jobs import replay_all_imports
from tidepool.session import checkpoint_root
from tidepool.spec import load_specs


def _path(specs, name, number):
    spec = specs[name]
    return f"{spec.monitored_directory.rstrip('/')}/{spec.file_pattern.replace('*', str(number))}"


def _specs(spark):
    return load_specs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def test_backfill_writes_no_file_per_run(spark, tmp_path):
    specs = _specs(spark)
    # Made-up statements, one record each.
    drops = [(i, _path(specs, "bank_statements", i), i * 1000, f"Txn Date,Amount,Reference\n2026-01-01,{i},R{i}\n") for i in range(1, 41)]
    before = set(glob.glob(f"{checkpoint_root(spark)}/replay_all_imports-*"))
    got = replay_all_imports(spark, folder(tmp_path, drops)).collect()
    assert sorted((r.drop_id, r.status, r.rows_retained) for r in got) == [(i, "SUCCESS", 1) for i in range(1, 41)]
    (root,) = set(glob.glob(f"{checkpoint_root(spark)}/replay_all_imports-*")) - before
    assert len(glob.glob(f"{root}/destinations_*/**/*.parquet", recursive=True)) < 10
