"""Small deployment folders, with files that the tests make up."""

import os
import shutil
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2026, 1, 1)


def folder(tmp_path, drops, name="landing", **tables):
    """A folder with the control tables of the test data, ``drops`` as landed
    files (path, seconds after the start, text) and other ``tables`` given."""
    out = tmp_path / name
    out.mkdir()
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for table in ("import_specs", "quality_rules", "lookup_rules", "account_codes", "gl_postings", "api_payloads"):
        if table not in tables:
            shutil.copyfile(f"{source}/{table}.parquet", out / f"{table}.parquet")
    for table, rows in tables.items():
        pq.write_table(rows, out / f"{table}.parquet")
    landed = [(i, path, START + timedelta(seconds=at), len(text.encode("latin-1")), text.encode("latin-1")) for i, path, at, text in drops]
    schema = pa.schema([("drop_id", pa.int64()), ("path", pa.string()), ("modified_at", pa.timestamp("us")), ("size_bytes", pa.int64()), ("content", pa.binary())])
    pq.write_table(pa.table([list(c) for c in zip(*landed)] or [[]] * 5, schema=schema), out / "file_drops.parquet")
    return str(out)
