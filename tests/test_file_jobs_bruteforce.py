"""Header, staging, union and load jobs compared with plain Python versions
over the same landed files."""

import fnmatch
import json
import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.test_bruteforce import NULLS, _drops, _name, _records, _sep, _text, _unique
from tidepool.operators.reports import newest_days
from tidepool.plans import file_jobs, ledger_reports
from tidepool.tables import read_table

BOTH = pytest.mark.parametrize("which", ["sf0.01", "odd"])


def _base(which):
    return os.path.join(data_root(), which)


def _spec(spark, which, name):
    return next(r for r in read_table(spark, _base(which), "import_specs").collect() if r.import_name == name)


def _matching(spark, which, name, empty=False):
    spec = _spec(spark, which, name)
    found = []
    for d in _drops(spark, which):
        folder, file = d.path.rsplit("/", 1)
        if folder == spec.monitored_directory and fnmatch.fnmatchcase(file, spec.file_pattern) and not file.startswith("~$"):
            if d.content or empty:
                found.append(d)
    return found


def _newest_first(drops):
    return sorted(drops, key=lambda d: (d.modified_at, d.drop_id), reverse=True)


def _table(d):
    """Header names (repeats numbered with dots) and records of one file."""
    text = _text(d)
    recs = _records(text, _sep(d, text))
    head = _unique(recs[0], ".", lambda n: n) if recs else []
    return head, [[r[i] if i < len(r) else None for i in range(len(head))] for r in recs[1:]]


def _null(v):
    return None if v in NULLS else v


def _renamed(spark, which, name, d):
    """Records as dictionaries under the import's mapped names."""
    mapping = _spec(spark, which, name).column_mapping or ""
    if mapping.startswith("{"):
        pairs = json.loads(mapping).items()
    else:
        pairs = [p.split(">") for p in mapping.split(",") if p]
    targets = {}
    for a, b in pairs:
        targets.setdefault(a.strip(), []).append(b.strip())
    head, rows = _table(d)
    names = []
    for h in head:
        source = h if h in targets else h.rsplit(".", 1)[0]
        names.append(targets[source].pop(0) if targets.get(source) else h)
    return [dict(zip(names, r)) for r in rows]


def _csv(spark, which):
    return [d for d in _drops(spark, which) if d.path.endswith(".csv") and d.content and not _name(d.path).startswith("~$")]


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@BOTH
def test_csv_text_and_missing_values(spark, which):
    cells = Counter()
    for d in _csv(spark, which):
        head, rows = _table(d)
        cells.update((d.drop_id, n, h, v) for n, r in enumerate(rows, 1) for h, v in zip(head, r))
    assert _rows(file_jobs.scan_csv_text(spark, _base(which)).select("drop_id", "record_no", "column_name", "value")) == cells
    nulls = Counter()
    for (drop, n, h, v), k in cells.items():
        nulls[(drop, n, h, _null(v))] += k
    assert _rows(file_jobs.normalize_nulls(spark, _base(which)).select("drop_id", "record_no", "column_name", "value")) == nulls


@BOTH
def test_blank_rows(spark, which):
    want = Counter()
    for d in _csv(spark, which):
        rows = _table(d)[1]
        want[(d.drop_id, len(rows), sum(any(_null(v) is not None for v in r) for r in rows))] += 1
    assert _rows(file_jobs.drop_blank_rows(spark, _base(which))) == want


@BOTH
def test_runs_are_tagged_staged_and_purged(spark, which):
    drops = _matching(spark, which, "gl_journal_daily")
    sizes = {d.drop_id: len(_table(d)[1]) for d in drops}
    tagged = file_jobs.tag_run(spark, _base(which)).collect()
    assert Counter(r.drop_id for r in tagged) == Counter(sizes)
    assert len({(r.drop_id, r.run_id) for r in tagged}) == len({r.run_id for r in tagged}) == sum(n > 0 for n in sizes.values())
    assert all(r.run_id for r in tagged)
    staged = {(k, n) for k, n in sizes.items() if n}
    assert set(_rows(file_jobs.stage_batch(spark, _base(which)))) == staged
    newest = _newest_first(_matching(spark, which, "gl_journal_daily", empty=True))[0].drop_id
    assert set(_rows(file_jobs.purge_staged_run(spark, _base(which)))) == {(k, n) for k, n in staged if k != newest}


@BOTH
def test_newest_ledger_file(spark, which):
    newest = _newest_first(_matching(spark, which, "gl_journal_daily", empty=True))[0]
    head, rows = _table(newest) if newest.content else ([], [])
    got = file_jobs.stamp_load_time(spark, _base(which))
    assert _rows(got) == Counter((n, datetime(2026, 7, 1)) for n in range(1, len(rows) + 1))
    target = read_table(spark, _base(which), "gl_postings").columns
    assert _rows(file_jobs.map_by_position(spark, _base(which))) == Counter(
        (i, a, b) for i, (a, b) in enumerate(zip(head, target), 1))


@BOTH
def test_repeated_columns_and_flags(spark, which):
    want = Counter()
    for d in _matching(spark, which, "po_lines"):
        for n, r in enumerate(_renamed(spark, which, "po_lines", d), 1):
            want[(d.drop_id, n, r.get("PONo"), r.get("UnitPrice"), r.get("UnitPrice_1"))] += 1
    assert _rows(file_jobs.rename_repeated_columns(spark, _base(which))) == want
    want = Counter()
    for d in _matching(spark, which, "timesheets"):
        for n, r in enumerate(_renamed(spark, which, "timesheets", d), 1):
            want[(d.drop_id, n, _null(r.get("UniqueId")), _null(r.get("CanBeCompleted")) or "0")] += 1
    assert _rows(file_jobs.fill_flag_columns(spark, _base(which))) == want


@BOTH
def test_union_files(spark, which):
    names = ["Txn Date", "Amount", "Reference", "Memo", "Balance"]
    want = Counter()
    for d in _matching(spark, which, "bank_statements"):
        head, rows = _table(d)
        for n, r in enumerate(rows, 1):
            row = dict(zip(head, r))
            want[(d.drop_id, n, *[_null(row.get(c)) for c in names])] += 1
    got = file_jobs.union_files(spark, _base(which))
    assert _rows(got.select("drop_id", "record_no", *[c.replace(" ", "_") for c in names])) == want


@BOTH
def test_latest_rows(spark, which):
    ledger = read_table(spark, _base(which), "gl_postings")
    columns = ledger.columns
    rows = [tuple(r) for r in ledger.collect()]
    at = columns.index
    for c in reversed([c for c in columns if c not in ("posting_date", "journal_id", "journal_line", "load_timestamp")]):
        rows.sort(key=lambda r: (r[at(c)] is not None, r[at(c)] if r[at(c)] is not None else 0))
    for c in ("load_timestamp", "journal_line", "journal_id", "posting_date"):
        rows.sort(key=lambda r: (r[at(c)] is not None, r[at(c)] if r[at(c)] is not None else 0), reverse=True)
    want = [(i, *map(repr, r)) for i, r in enumerate(rows[:50_000], 1)]
    got = ledger_reports.latest_rows(spark, _base(which)).select("rank", *columns).collect()
    assert sorted((r[0], *map(repr, r[1:])) for r in got) == want


def test_newest_days_hold_enough_rows_and_no_more_days(spark):
    times = ["2024-01-01 10:00:00", "2024-01-02 00:00:00", "2024-01-02 23:59:59", "2024-01-03 00:00:00", None]
    df = spark.createDataFrame([(t,) for t in times], "t STRING").select(F.col("t").cast("timestamp_ntz"))
    assert [newest_days(df, "t", n).count() for n in (1, 2, 3, 4, 5)] == [1, 3, 3, 4, 5]
