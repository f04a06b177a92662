"""Word-processing tables decoded on executors, checked on a document
built here."""

import io
import zipfile

from tidepool.sources.wordprocessing import decode_documents, document_tables

NS = 'xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main"'


def _tc(*paras):
    return "<w:tc>" + "".join(f"<w:p><w:r><w:t>{p}</w:t></w:r></w:p>" for p in paras) + "</w:tc>"


# A made-up policy document with two tables, one of them nested.
BODY = (
    f'<w:document {NS}><w:body><w:p><w:r><w:t>Intro</w:t></w:r></w:p>'
    f'<w:tbl><w:tr>{_tc("Plan")}{_tc("Tier")}</w:tr><w:tr>{_tc("A", "b")}<w:tc><w:p/></w:tc></w:tr></w:tbl>'
    f'<w:tbl><w:tr>{_tc("x")}<w:tc><w:tbl><w:tr>{_tc("inner")}</w:tr></w:tbl></w:tc></w:tr></w:tbl>'
    "</w:body></w:document>"
)


def _docx() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("word/document.xml", BODY)
    return buf.getvalue()


def test_tables_in_order_with_empty_cells():
    rows = list(document_tables(_docx()))
    assert rows[:2] == [(0, 0, ["Plan", "Tier"]), (0, 1, ["A\nb", ""])]
    assert rows[2][0:2] == (1, 0) and rows[2][2][0] == "x"


def test_decoding_runs_on_executors(spark):
    df = spark.createDataFrame([(3, bytearray(_docx()))], "doc_id BIGINT, content BINARY")
    assert decode_documents(df).count() == 3
