"""Workbook decoding on executors, checked on a workbook built here."""

import io
import zipfile

from tidepool.sources.workbooks import decode_workbooks, workbook_rows

# A made-up two-sheet workbook; the second sheet is the active one.
WORKBOOK = {
    "xl/workbook.xml": '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><bookViews><workbookView activeTab="1"/></bookViews>'
    '<sheets><sheet name="a" sheetId="1" r:id="rId1"/><sheet name="b" sheetId="2" r:id="rId2"/></sheets></workbook>',
    "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>',
    "xl/sharedStrings.xml": '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
    '<si><t>Claim ID</t></si><si><t>Amount</t></si><si><r><t>caf</t></r><r><t>é</t></r></si></sst>',
    "xl/worksheets/sheet1.xml": '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
    '<row r="1"><c r="A1"><v>wrong sheet</v></c></row></sheetData></worksheet>',
    "xl/worksheets/sheet2.xml": '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
    '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="C2"><f>1+1</f><v>45123</v></c></row>'
    '<row r="3"><c r="B3" t="inlineStr"><is><t>x</t></is></c></row></sheetData></worksheet>',
}


def _xlsx() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in WORKBOOK.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_active_sheet_cached_values_and_sparse_cells():
    rows = list(workbook_rows(_xlsx()))
    assert rows == [(0, ["Claim ID", "Amount"]), (1, ["café", None, "45123"]), (2, [None, "x"])]


def test_decoding_runs_on_executors(spark):
    df = spark.createDataFrame([(1, bytearray(_xlsx())), (2, bytearray(b"not a zip"))], "drop_id BIGINT, content BINARY")
    got = sorted((r.drop_id, r.row_no) for r in decode_workbooks(df).collect())
    assert got == [(1, 0), (1, 1), (1, 2)]


def test_workbook_records_header_blank_rows_and_latin1(spark):
    from tidepool.sources.workbooks import workbook_records

    df = spark.createDataFrame([(7, bytearray(_xlsx()))], "drop_id BIGINT, content BINARY")
    rows = [(list(r.names), r.record_no, list(r.fields)) for r in workbook_records(df).orderBy("record_no").collect()]
    assert rows == [(["Claim ID", "Amount"], 1, ["café", None, "45123"]), (["Claim ID", "Amount"], 2, [None, "x"])]
