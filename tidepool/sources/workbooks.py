"""Spreadsheet workbooks (.xlsx) decoded on executors.

A workbook is a ZIP of XML parts; it cannot be split, so each file is one
unit of work.  ``mapInArrow`` runs the standard library's ``zipfile`` and
streaming ``iterparse`` over each file's bytes and emits one row per sheet
row (the active sheet; cached values, not formulas; shared strings and
inline strings resolved; sparse cells filled with NULL by column letter;
date serial numbers kept as their digits).  The rows then go through the
same header, blank-row and Latin-1 steps as decoded document cells.

Imports that need true dates use :func:`dated_records`: there a date cell reads
as yyyy-MM-dd, and a file that cannot be read says so in a row of its own.
"""

from __future__ import annotations

import io
import re
import struct
import zipfile
import zlib
from datetime import date, timedelta
from itertools import batched
from typing import Iterator, Optional, Sequence
from xml.etree.ElementTree import ParseError, iterparse

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidepool.functions.headers import unique_names
from tidepool.session import ship_python_code

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
ROW_SCHEMA = "drop_id BIGINT, row_no INT, cells ARRAY<STRING>"
# What damaged, encrypted or incomplete workbooks raise.
UNREADABLE = (zipfile.BadZipFile, zlib.error, struct.error, ParseError, EOFError, LookupError, RuntimeError, ValueError)
DATE_FORMATS = {14, 15, 16, 17, 22, *range(27, 37), *range(50, 59)}  # built-in number formats that show a day
ROWS_AT_ONCE = 5_000  # sheet rows in one record batch


def _column_index(ref: str) -> Optional[int]:
    m = re.match(r"([A-Z]+)", ref or "")
    if not m:
        return None
    n = 0
    for ch in m.group(1):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    with z.open("xl/sharedStrings.xml") as f:
        for _, el in iterparse(f):
            if el.tag == MAIN + "si":
                out.append("".join(t.text or "" for t in el.iter(MAIN + "t")))
                el.clear()
    return out


def _active_sheet_path(z: zipfile.ZipFile) -> Optional[str]:
    from xml.etree.ElementTree import fromstring

    wb = fromstring(z.read("xl/workbook.xml"))
    view = wb.find(f"{MAIN}bookViews/{MAIN}workbookView")
    active = int(view.get("activeTab", "0")) if view is not None else 0
    sheets = wb.findall(f"{MAIN}sheets/{MAIN}sheet")
    if not sheets:
        return None
    rid = sheets[min(active, len(sheets) - 1)].get(REL + "id")
    rels = fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for r in rels.iter(PKG_REL + "Relationship"):
        if r.get("Id") == rid:
            target = r.get("Target", "")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    return None


class DateCells:
    """Which cells of a workbook are dates, and the days that they stand for."""

    def __init__(self, z: zipfile.ZipFile):
        from xml.etree.ElementTree import fromstring

        settings = fromstring(z.read("xl/workbook.xml")).find(MAIN + "workbookPr")
        self.from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        self.styles: set[str] = set()
        if "xl/styles.xml" in z.namelist():
            styles = fromstring(z.read("xl/styles.xml"))
            own = {int(f.get("numFmtId", "0")): f.get("formatCode", "") for f in styles.iter(MAIN + "numFmt")}
            # Quoted and escaped text, colours and conditions show no part of a date.
            plain = {i: re.sub(r'"[^"]*"|\\.|_.|\[[^]]*\]', "", code).lower() for i, code in own.items()}
            days = {i for i in DATE_FORMATS if i not in own} | {i for i, code in plain.items() if re.search("[dy]", code)}
            formats = styles.find(MAIN + "cellXfs")
            self.styles = {str(i) for i, f in enumerate(formats if formats is not None else ()) if int(f.get("numFmtId", "0")) in days}

    def day(self, serial: str) -> Optional[str]:
        """The day of a serial number as yyyy-MM-dd; None for one out of range.
        Day 60 of the 1900 system, 29 February 1900, never was."""
        days = int(float(serial) // 1)
        if self.from_1904:
            first = date(1904, 1, 1)
        else:
            first = date(1899, 12, 31) if days < 60 else date(1899, 12, 30)
        known = 0 <= days < 2_958_466 and (self.from_1904 or days not in (0, 60))
        return (first + timedelta(days)).isoformat() if known and days <= (date.max - first).days else None

    def text(self, cell, value: Optional[str]) -> Optional[str]:
        """The text of a cell that is neither a string nor a truth value."""
        kind = cell.get("t", "n")
        if kind == "e":
            return "#N/A"  # any error is a missing value
        if kind == "d":
            return value and value[:10]
        return self.day(value) if value and kind == "n" and cell.get("s", "0") in self.styles else value


def workbook_rows(content: bytes, dated: bool = False) -> Iterator[tuple[int, list[Optional[str]]]]:
    """(row number from 0, cell texts) of the active sheet, streamed.  With
    ``dated``, date cells read as yyyy-MM-dd and errors as ``#N/A``."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = _shared_strings(z)
    dates = DateCells(z) if dated else None
    path = _active_sheet_path(z)
    if not path or path not in z.namelist():
        return
    with z.open(path) as f:
        row_no = 0
        for _, el in iterparse(f):
            if el.tag != MAIN + "row":
                continue
            cells: dict[int, Optional[str]] = {}
            for c in el.iter(MAIN + "c"):
                idx = _column_index(c.get("r", ""))
                if idx is None:
                    idx = len(cells)
                kind = c.get("t")
                v = c.find(MAIN + "v")
                if kind == "s" and v is not None and v.text is not None:
                    val = shared[int(v.text)] if int(v.text) < len(shared) else None
                elif kind == "inlineStr":
                    val = "".join(t.text or "" for t in c.iter(MAIN + "t"))
                elif kind == "b" and v is not None:
                    val = "TRUE" if v.text == "1" else "FALSE"
                else:
                    val = v.text if v is not None else None
                    val = dates.text(c, val) if dates else val
                cells[idx] = val
            width = max(cells) + 1 if cells else 0
            yield row_no, [cells.get(i) for i in range(width)]
            row_no += 1
            el.clear()


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        ids, rows, cells = [], [], []
        for did, content in zip(b.column("drop_id").to_pylist(), b.column("content").to_pylist()):
            try:
                for r, c in workbook_rows(content):
                    ids.append(did)
                    rows.append(r)
                    cells.append(c)
            except (zipfile.BadZipFile, ParseError, KeyError, ValueError):
                continue
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(rows, pa.int32()), pa.array(cells, pa.list_(pa.string()))],
            names=["drop_id", "row_no", "cells"],
        )


def decode_workbooks(drops: DataFrame) -> DataFrame:
    """``drops`` (drop_id, content of .xlsx files) -> sheet rows."""
    ship_python_code()
    return drops.select("drop_id", "content").mapInArrow(_decode, ROW_SCHEMA)


def workbook_records(drops: DataFrame, keep=("drop_id",)) -> DataFrame:
    """Records of workbooks: the first sheet row is the header (repeats
    suffixed .1, .2), blank rows are dropped, text is coerced to Latin-1.

    Returns ``keep`` + ``names``, ``record_no`` and ``fields``, the shape of
    delimited records, so rules and loads treat both alike.
    """
    from pyspark.sql import functions as F

    from tidepool.functions.headers import dot_names
    from tidepool.functions.text import coerce_latin1
    from tidepool.operators.sequence import number_rows

    keep = list(keep)
    rows = decode_workbooks(drops).join(drops.select(*keep), "drop_id") if keep != ["drop_id"] else decode_workbooks(drops)
    head = rows.groupBy("drop_id").agg(F.min_by("cells", "row_no").alias("_h"), F.min("row_no").alias("_h_no"))
    body = rows.join(head, "drop_id").where(
        (F.col("row_no") > F.col("_h_no")) & F.exists("cells", lambda v: v.isNotNull() & (v != ""))
    )
    numbered = number_rows(body, ["drop_id"], ["row_no"], "record_no")
    return numbered.select(
        *keep, dot_names(F.col("_h")).alias("names"), "record_no",
        F.transform("cells", coerce_latin1).alias("fields"),
    )


def _decode_dated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = {"names": pa.list_(pa.string()), "row_no": pa.int32(), "cells": pa.list_(pa.string()), "error": pa.string()}
    for batch in batches:
        kept = [c for c in batch.schema.names if c != "content"]

        def rows_of(file: int, *columns: Sequence) -> pa.RecordBatch:
            same = batch.select(kept).take(pa.array([file] * len(columns[0]), pa.int64()))
            made = [pa.array(c, kind) for c, kind in zip(columns, schema.values())]
            return pa.RecordBatch.from_arrays([*same.columns, *made], names=[*kept, *schema])

        for file, content in enumerate(batch.column("content")):
            try:
                rows = workbook_rows(content.as_py() or b"", dated=True)
                header = unique_names(next(rows, (0, []))[1])
                for part in batched(rows, ROWS_AT_ONCE):
                    numbers, cells = zip(*part)
                    yield rows_of(file, [header] * len(part), numbers, cells, [None] * len(part))
                yield rows_of(file, [header], [0], [None], [None])
            except UNREADABLE as error:
                yield rows_of(file, [None], [None], [None], [f"{type(error).__name__}: {error}"])


def dated_records(files: DataFrame) -> DataFrame:
    """Rows of the workbooks in ``content``, next to the other columns of ``files``.

    ``names`` is the sheet's first row, ``cells`` a later one with at least one
    filled cell, ``row_no`` its number from 1.  Row 0, without cells, ends a file
    that was read whole.  A file that cannot be read has a row with an ``error``,
    perhaps after some of its rows.
    """
    from pyspark.sql import functions as F

    from tidepool.functions.text import coerce_latin1

    ship_python_code()
    schema = T.StructType([f for f in files.schema if f.name != "content"])
    for name, kind in (("names", T.ArrayType(T.StringType())), ("row_no", T.IntegerType()), ("cells", T.ArrayType(T.StringType())), ("error", T.StringType())):
        schema = schema.add(name, kind)
    rows = files.mapInArrow(_decode_dated, schema)
    filled = F.col("cells").isNull() | F.exists("cells", lambda v: v.isNotNull() & (v != ""))
    return rows.where(filled).withColumn("cells", F.transform("cells", coerce_latin1))
