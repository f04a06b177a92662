"""Delimited text, headers, reports and JSON parsed on executors."""

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tidepool.sources import delimited as D
from tidepool.sources.reports import parse_report


def _drops(spark, items):
    rows = [(i + 1, p, bytearray(c)) for i, (p, c) in enumerate(items)]
    return spark.createDataFrame(rows, "drop_id BIGINT, path STRING, content BINARY")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_csv_records_match_python_csv(spark, which):
    d = spark.read.parquet(os.path.join(data_root(), which, "file_drops.parquet")).where(
        F.col("path").endswith(".csv") & (F.length("content") > 0)
    )
    got = {}
    for r in D.parse_delimited(d).select("drop_id", "record_no", "fields").collect():
        got.setdefault(r.drop_id, []).append((r.record_no, list(r.fields)))
    for r in d.select("drop_id", "content").collect():
        recs = [x for x in csv.reader(io.StringIO(bytes(r.content).decode("latin-1"), newline="")) if x]
        assert sorted(got.get(r.drop_id, [])) == list(enumerate(recs[1:], 1)), r.drop_id


def test_csv_edge_cases(spark):
    # Made-up file: Latin-1 byte, zero-padded code, quoted comma, doubled
    # quote and line break, a short record, a blank line and CR LF endings.
    raw = b'id,name,note\r\n007,caf\xe9,"a, ""b""\nc"\r\n\r\n8,x\r\n9,,\r\n'
    rows = D.parse_delimited(_drops(spark, [("/x/a.csv", raw)])).collect()
    assert [list(r.fields) for r in rows] == [["007", "café", 'a, "b"\nc'], ["8", "x"], ["9", "", ""]]
    long = D.to_long(D.parse_delimited(_drops(spark, [("/x/a.csv", raw)])), ["record_no"]).collect()
    short = {(r.record_no, r.column_name): r.value for r in long}
    assert short[(2, "note")] is None


def test_header_only_and_empty_files_give_no_rows(spark):
    d = _drops(spark, [("/x/h.csv", b"a,b\r\n"), ("/x/e.csv", b"")])
    assert D.parse_delimited(d).count() == 0


def test_header_dedupe_styles(spark):
    d = _drops(spark, [("/x/a.csv", b"a,a,b,a\n1,2,3,4\n"), ("/x/b.csv", b"a,a,a_1\n"), ("/x/c.csv", b" x ,,x\n")])
    h = {r.drop_id: r for r in D.parse_headers(d).collect()}
    assert list(h[1].dot_names) == ["a", "a.1", "b", "a.2"]
    assert list(h[1].underscore_names) == ["a", "a_1", "b", "a_2"]
    assert list(h[2].underscore_names) == ["a", "a_1", "a_1_1"]
    assert list(h[3].dot_names) == [" x ", "", "x"]
    assert list(h[3].underscore_names) == ["x", "Column", "x_1"]


def test_pipe_and_tab_by_extension(spark):
    d = _drops(spark, [("/x/v.psv", b"\xef\xbb\xbfA|B\n1|2\n"), ("/x/t.txt", b"A\tB\n3\t4\n"), ("/x/c.txt", b"A,B\tX\n5,6\n")])
    rows = {r.drop_id: (list(r.names), list(r.fields)) for r in D.parse_by_extension(d).collect()}
    assert rows[1] == (["A", "B"], ["1", "2"])
    assert rows[2] == (["A", "B"], ["3", "4"])
    assert rows[3] == (["A", "B\tX"], ["5", "6"])


def test_null_tokens(spark):
    from tidepool.functions.nulls import NULL_TOKENS, normalize_null

    vals = list(NULL_TOKENS) + ["none", " NULL", "0"]
    df = spark.createDataFrame([(v,) for v in vals], "v STRING")
    out = [r[0] for r in df.select(normalize_null(F.col("v"))).collect()]
    assert out[: len(NULL_TOKENS)] == [None] * len(NULL_TOKENS)
    assert out[len(NULL_TOKENS):] == ["none", " NULL", "0"]


def test_framed_report(spark):
    # Made-up report: three preamble lines, a marker mentioned early, footer.
    raw = (b"Report\r\nGenerated\r\nCo;;;\r\nDept;Headcount;FTE;As Of\r\nD1;5;4.5;2025-01-01\r\n"
           b"see END OF DATA note;1;1;NA\r\n\r\nD2;\"7;8\";2;x\r\nEND OF DATA\r\ntrailer\r\n")
    recs = parse_report(_drops(spark, [("/r/hc.csv", raw)]), 3, ";", "latin1", "END OF DATA").collect()
    assert list(recs[0].names) == ["Dept", "Headcount", "FTE", "As Of"]
    assert [list(r.fields) for r in recs] == [
        ["D1", "5", "4.5", "2025-01-01"], ["see END OF DATA note", "1", "1", None], ["D2", "7;8", "2", "x"]
    ]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("header_row", [False, True])
def test_large_files_parsed_in_byte_ranges_match(spark, which, header_row, monkeypatch):
    """Forcing every file through the byte-range parser with tiny chunks
    gives exactly the single-task result."""
    import tidepool.sources.large_files as LF
    from tidepool.plans.landing import Landing, parse_import_files

    landing = Landing(spark, os.path.join(data_root(), which))
    m = landing.matched().where((F.length("content") > 0) & D.extension_of(F.col("path")).isin("csv", "psv", "txt"))
    key = lambda r: (r.import_name, r.drop_id, r.record_no)
    ref = {key(r): (list(r.names), list(r.fields) if r.fields is not None else None)
           for r in parse_import_files(landing, m, with_header_row=header_row).collect()}
    monkeypatch.setattr(D, "LARGE_FILE_BYTES", 1500)
    monkeypatch.setattr(LF, "CHUNK_BYTES", 97)
    got = {key(r): (list(r.names), list(r.fields) if r.fields is not None else None)
           for r in parse_import_files(landing, m, with_header_row=header_row).collect()}
    assert got == ref


def test_large_csv_text_in_byte_ranges(spark, monkeypatch):
    import tidepool.sources.large_files as LF

    d = spark.read.parquet(os.path.join(data_root(), "odd", "file_drops.parquet")).where(
        F.col("path").endswith(".csv") & (F.length("content") > 0))
    ref = sorted((r.drop_id, r.record_no, tuple(r.fields)) for r in D.parse_delimited(d).collect())
    monkeypatch.setattr(D, "LARGE_FILE_BYTES", 1000)
    monkeypatch.setattr(LF, "CHUNK_BYTES", 61)
    assert sorted((r.drop_id, r.record_no, tuple(r.fields)) for r in D.parse_delimited(d).collect()) == ref
