"""Workbooks loaded end to end, against a plain reading of what the tests put in."""

import io
import zipfile
from datetime import date, timedelta

import pyarrow as pa

from tests.landing_folder import START
from tests.test_workbooks import WORKBOOK
from tidepool.plans.workbook_jobs import  workbook_import
from tidepool.sources.workbooks import workbook_rows

NAMESPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
STYLES = (
    f'<styleSheet {NAMESPACE}><numFmts><numFmt numFmtId="164" formatCode="[Red]dd/mm/yy"/><numFmt numFmtId="165" formatCode="0 &quot;days&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
)
COLUMNS = ["Project", "Asset_Class", "Acquired", "Cost", "Life_yrs", "Notes", "load_timestamp"]


def text(value):
    return f'<c t="inlineStr"><is><t>{value}</t></is></c>'


def workbook(*rows, from_1904=False, tail=""):
    """A made-up workbook whose active sheet has these rows of cells."""
    sheet = "".join(f"<row>{''.join(r)}</row>" for r in rows)
    parts = WORKBOOK | {
        "xl/worksheets/sheet2.xml": f"<worksheet {NAMESPACE}><sheetData>{sheet}{tail}</sheetData></worksheet>",
        "xl/styles.xml": STYLES,
        "xl/workbook.xml": WORKBOOK["xl/workbook.xml"].replace("<bookViews>", f'<workbookPr date1904="{int(from_1904)}"/><bookViews>'),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        for name, part in parts.items():
            z.writestr(name, part)
    return buffer.getvalue()


def office_files(*contents):
    """Listed in this order, each a minute older than the one before."""
    return pa.table({
        "file_id": pa.array(range(1, len(contents) + 1), pa.int64()),
        "path": [f"/data/inbound/finance/capex/{name}" for name, _ in contents],
        "modified_at": pa.array([START - timedelta(minutes=i) for i in range(len(contents))], pa.timestamp("us")),
        "content": pa.array([c for _, c in contents], pa.binary()),
    })


HEADER = [text(h) for h in ("Project", "Asset Class", "Acquired", "Cost", "Life (yrs)", "Notes")]
FULL = workbook(
    HEADER,
    [text("P1"), text("IT"), '<c s="1"><v>45658.75</v></c>', "<c><f>1+1</f><v>2</v></c>", text("7"), text("東京 café")],
    [text("P1"), text("n/a"), text("02/28/2025"), '<c t="e"><v>#DIV/0!</v></c>', "<c><v>7.5</v></c>", text("")],
    [text(""), "<c/>"],
    [text("P2"), text("IT"), "<c><v>45658</v></c>", text("5d"), '<c s="3"><v>3</v></c>', text("tbd")],
    [text("P2"), text("IT"), text("2025-02-30"), text("1e3"), text("3.0")],
)
MOVED = workbook([text("Cost"), text("Acquired"), text("More")], ["<c><v>9.5</v></c>", '<c s="2"><v>1</v></c>', text("x")], from_1904=True)
BROKEN = workbook(HEADER, *[[text(f"lost {i}")] for i in range(6000)], tail="<row><c></row>")


def rows_of(df):
    return sorted((tuple(r[c] for c in COLUMNS) for r in df.collect()), key=repr)


def test_days_of_both_date_systems():
    serials = (0, 1, 59, 60, 61, 45658, 2958465, 2958466)
    cells = [f'<c s="1"><v>{n}</v></c>' for n in serials]
    assert next(workbook_rows(workbook(cells), dated=True))[1] == [None, "1900-01-01", "1900-02-28", None, "1900-03-01", "2025-01-01", "9999-12-31", None]
    assert next(workbook_rows(workbook(cells[:2], from_1904=True), dated=True))[1] == ["1904-01-01", "1904-01-02"]
