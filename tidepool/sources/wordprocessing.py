"""Tables of word-processing documents (.docx) decoded on executors.

Each document is a ZIP holding ``word/document.xml``; the standard
library's ``zipfile`` and streaming ``iterparse`` run inside
``mapInArrow`` and emit one row per table row in document order
(``table_no``, ``row_no``, cell texts).  Paragraphs inside a cell are joined
by line breaks and empty cells stay ''.  The rows feed the same header and
cleaning steps as other decoded document cells.
"""

from __future__ import annotations

import io
import zipfile
from typing import Iterator
from xml.etree.ElementTree import ParseError, iterparse

import pyarrow as pa
from pyspark.sql import DataFrame

from tidepool.session import ship_python_code

W = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
ROW_SCHEMA = "doc_id BIGINT, page INT, table_no INT, row_no INT, cells ARRAY<STRING>"


def _cell_text(tc) -> str:
    paras = []
    for p in tc.iter(W + "p"):
        parts = []
        for node in p.iter():
            if node.tag == W + "t":
                parts.append(node.text or "")
            elif node.tag in (W + "br", W + "cr"):
                parts.append("\n")
            elif node.tag == W + "tab":
                parts.append("\t")
        paras.append("".join(parts))
    return "\n".join(paras)


def document_tables(content: bytes) -> Iterator[tuple[int, int, list[str]]]:
    """(table number, row number, cell texts) of top-level tables in order."""
    z = zipfile.ZipFile(io.BytesIO(content))
    with z.open("word/document.xml") as f:
        depth, table_no = 0, -1
        row_no = 0
        for event, el in iterparse(f, events=("start", "end")):
            if el.tag != W + "tbl" and el.tag != W + "tr":
                continue
            if el.tag == W + "tbl":
                if event == "start":
                    depth += 1
                    if depth == 1:
                        table_no += 1
                        row_no = 0
                else:
                    depth -= 1
                    if depth == 0:
                        el.clear()
            elif event == "end" and depth == 1:
                cells = [_cell_text(tc) for tc in el.findall(W + "tc")]
                yield table_no, row_no, cells
                row_no += 1


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        out = {"doc_id": [], "page": [], "table_no": [], "row_no": [], "cells": []}
        for did, content in zip(b.column("doc_id").to_pylist(), b.column("content").to_pylist()):
            try:
                for t, r, cells in document_tables(content):
                    for k, v in (("doc_id", did), ("page", 1), ("table_no", t), ("row_no", r), ("cells", cells)):
                        out[k].append(v)
            except (zipfile.BadZipFile, ParseError, KeyError, ValueError):
                continue
        yield pa.RecordBatch.from_arrays(
            [pa.array(out["doc_id"], pa.int64()), pa.array(out["page"], pa.int32()), pa.array(out["table_no"], pa.int32()),
             pa.array(out["row_no"], pa.int32()), pa.array(out["cells"], pa.list_(pa.string()))],
            names=list(out),
        )


def decode_documents(files: DataFrame) -> DataFrame:
    """``files`` (doc_id, content of .docx files) -> table rows in the
    decoded-cells layout (page is 1: the format has no fixed pages)."""
    ship_python_code()
    return files.select("doc_id", "content").mapInArrow(_decode, ROW_SCHEMA)
