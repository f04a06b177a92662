"""Reconciled ledger lines and version histories against plain Python."""

from datetime import datetime, timedelta
from itertools import groupby

import pyarrow as pa

from tests.landing_folder import START, folder
from tidepool.plans.version_jobs import cost_center_history, ledger_reconciliation

LEDGER = "/data/inbound/finance/gl/gl_journal_daily.csv"
HEADER = "Journal ID,Journal Line,Business Unit,Account,Dept ID,Vendor ID,Posting Date,Amount,Currency,Line Descr\r\n"


def test_reconciliation_compares_the_newest_version(spark, tmp_path):
    line = lambda key, amount, descr="x": f"{key},U,A,,V,2026-01-05,{amount},USD,{descr}\r\n"
    drops = [
        (1, LEDGER, 50, HEADER + line("J1,1", "1.5") + line("J2,1", "9") + line("J2,1", "2") + line(",1", "3") + line("J9,x", "3")),
        (2, LEDGER, 10, HEADER + line("J1,1", "7") + line("J3,1", "3") + line("J4,1", "4,00") + line("J6,1", "1")),  # arrived late
        (3, LEDGER, 50, HEADER + line("J3,1", "3", " x") + line("J5,2", "5")),
        (4, LEDGER, 60, ""),
    ]
    posted = lambda key, n, amount, descr="x": dict(journal_id=key, journal_line=n, business_unit="U", account="A", dept_id=None, vendor_id="V", posting_date=datetime(2026, 1, 5), amount=amount, currency="USD", line_descr=descr, load_timestamp=START)
    rows = [posted("J1", 1, 1.5), posted("J1", 1, 1.5), posted("J2", 1, 9.0), posted("J3", 1, 3.0), posted("J3", 1, 3.0, " x"), posted("J6", 1, None), posted("J7", 1, 1.0)]
    schema = pa.schema([(k, {int: pa.int32(), str: pa.string(), float: pa.float64(), datetime: pa.timestamp("us"), type(None): pa.string()}[type(v)]) for k, v in rows[0].items()])
    # "4,00" falls apart into two fields, so that the text after it moves on.
    found = {(r.journal_id, r.journal_line): (r.drop_id, r.status, r.loaded_rows) for r in ledger_reconciliation(spark, folder(tmp_path, drops, gl_postings=pa.Table.from_pylist(rows, schema))).collect()}
    assert found == {
        ("J1", 1): (1, "matched", 2), ("J2", 1): (1, "different", 1), ("J3", 1): (3, "matched", 2),
        ("J4", 1): (2, "missing", 0), ("J5", 2): (3, "missing", 0), ("J6", 1): (2, "different", 1),
    }


def test_returning_to_earlier_values_opens_a_version(spark, tmp_path):
    files = [(0, "A,x,M1 A,y,M1 B,,M1"), (20, "A,y,M1 B,,M1"), (10, "A,z,M1"), (30, "C,c,"), (40, "A,x,M1 B,b,M2 ,q,M"), (40, "A,x,m1 B,,M1")]
    drops = [(i + 1, f"/data/inbound/finance/cc/cost_centers_{i}.csv", at, "Cost Center,Descr,Manager\r\n" + "".join(r + "\r\n" for r in text.split(" "))) for i, (at, text) in enumerate(files)]
    said = {}
    for i, _, at, text in sorted(drops, key=lambda d: (d[2], d[0])):
        last = {r.split(",")[0]: tuple(v or None for v in r.split(",")[1:]) for r in text.split("\r\n")[1:-1]}
        for center, values in last.items():
            if center:
                said.setdefault(center, []).append((values, START + timedelta(seconds=at)))
    expected = []
    for center, held in said.items():
        begun = [(values, next(group)[1]) for values, group in groupby(held, key=lambda h: h[0])]
        ends = [at for _, at in begun[1:]] + [None]
        expected += [(center, n + 1, *values, at, end) for n, ((values, at), end) in enumerate(zip(begun, ends))]
    assert len(expected) > 8
    assert sorted(map(tuple, cost_center_history(spark, folder(tmp_path, drops)).collect()), key=str) == sorted(expected, key=str)
