"""Tables extracted from stored web pages.

HTML has no splittable structure Spark can parse with expressions, so each
page is parsed on an executor with the standard library's ``html.parser``
inside ``mapInArrow`` (Arrow batches in and out, one page at a time); the
rest of the work (headers, numbering, alignment) is Spark expressions.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import Iterator, Optional

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import ship_python_code

_WS = re.compile(r"[\s ]+")
CELL_TAGS = ("td", "th")


class _TableCollector(HTMLParser):
    """Collects every <table> in document order (nested ones included) as a
    list of rows of cell text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[list[list[str]]] = []
        self._stack: list[dict] = []  # open tables: rows, current row, open cell

    def handle_starttag(self, tag, attrs):
        tag = tag.lower()
        if tag == "table":
            self.tables.append([])
            self._stack.append({"index": len(self.tables) - 1, "row": None, "cell": None})
        elif not self._stack:
            return
        elif tag == "tr":
            t = self._stack[-1]
            self._close_row(t)
            t["row"] = []
        elif tag in CELL_TAGS:
            t = self._stack[-1]
            if t["row"] is None:
                t["row"] = []
            self._close_cell(t)
            t["cell"] = []
        elif tag == "br":
            self._text(" ")

    def handle_startendtag(self, tag, attrs):
        if tag.lower() == "br":
            self._text(" ")
        else:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        tag = tag.lower()
        if not self._stack:
            return
        t = self._stack[-1]
        if tag in CELL_TAGS:
            self._close_cell(t)
        elif tag == "tr":
            self._close_row(t)
        elif tag == "table":
            self._close_row(t)
            self._stack.pop()

    def handle_data(self, data):
        self._text(data)

    def _text(self, s: str) -> None:
        for t in self._stack:
            if t["cell"] is not None:
                t["cell"].append(s)

    def _close_cell(self, t: dict) -> None:
        if t["cell"] is not None:
            t["row"].append(_WS.sub(" ", "".join(t["cell"])).strip())
            t["cell"] = None

    def _close_row(self, t: dict) -> None:
        self._close_cell(t)
        if t["row"] is not None:
            if t["row"]:
                self.tables[t["index"]].append(t["row"])
            t["row"] = None

    def close(self) -> None:
        super().close()
        while self._stack:
            self._close_row(self._stack.pop())


def page_table(html: Optional[str], table_index: int) -> list[list[str]]:
    """Rows of the ``table_index``-th table (0-based, document order)."""
    if not html:
        return []
    p = _TableCollector()
    p.feed(html)
    p.close()
    return p.tables[table_index] if 0 <= table_index < len(p.tables) else []


ROW_SCHEMA = "page_id BIGINT, row_no INT, cells ARRAY<STRING>"


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        ids, rows, cells = [], [], []
        d = b.to_pydict()
        for pid, html, idx in zip(d["page_id"], d["html"], d["table_index"]):
            for i, r in enumerate(page_table(html, int(idx if idx is not None else 0))):
                ids.append(pid)
                rows.append(i)
                cells.append(r)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(rows, pa.int32()), pa.array(cells, pa.list_(pa.string()))],
            names=["page_id", "row_no", "cells"],
        )


def table_rows(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, html, table_index) -> one row per table row of
    the chosen table: page_id, row_no (0 = header), cells."""
    ship_python_code()
    return pages.select("page_id", "html", F.col("table_index").cast("int")).mapInArrow(_extract, ROW_SCHEMA)
