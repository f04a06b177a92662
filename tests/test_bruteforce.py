"""File jobs compared with straightforward single-machine versions written
in plain Python over the same landed files."""

import csv
import io
import json
import os
import re

import pytest

from tests.conftest import data_root
from tidepool.plans import file_jobs
from tidepool.tables import read_table

NULLS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
         "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}


def _drops(spark, which):
    return read_table(spark, os.path.join(data_root(), which), "file_drops").collect()


def _name(path):
    return path.rsplit("/", 1)[-1]


def _unique(names, sep, tidy):
    out = []
    for n in names:
        n = tidy(n)
        if n in out:
            k = 1
            while f"{n}{sep}{k}" in out:
                k += 1
            n = f"{n}{sep}{k}"
        out.append(n)
    return out


def _underscore(names):
    return _unique(names, "_", lambda n: (n.strip() or "Column"))


def _text(d):
    ext = d.path.rsplit(".", 1)[-1].lower()
    raw = bytes(d.content)
    if ext in ("psv", "txt"):
        t = raw.decode("utf-8", errors="replace")
        return t[1:] if t.startswith("﻿") else t
    return raw.decode("latin-1")


def _sep(d, text):
    ext = d.path.rsplit(".", 1)[-1].lower()
    first = text.split("\n", 1)[0]
    if ext == "psv":
        return "|"
    if ext == "txt" and "\t" in first and "," not in first:
        return "\t"
    return ","


def _records(text, sep):
    return [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=sep) if r]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_dedupe_headers(spark, which):
    exp = {}
    for d in _drops(spark, which):
        ext = d.path.rsplit(".", 1)[-1].lower()
        if ext not in ("csv", "psv", "txt", "xlsx") or not d.content or _name(d.path).startswith("~$"):
            continue
        if bytes(d.content[:4]) == b"PK\x03\x04":
            continue
        text = _text(d)
        recs = _records(text, _sep(d, text))
        head = recs[0] if recs else [""]
        dots = _unique(head, ".", lambda n: n)
        unders = _underscore(head)
        for i, (r, a, b) in enumerate(zip(head, dots, unders), 1):
            exp[(d.drop_id, i)] = (r, a, b)
    got = {(r.drop_id, r.position): (r.raw_name, r.dot_name, r.underscore_name)
           for r in file_jobs.dedupe_headers(spark, os.path.join(data_root(), which)).collect()}
    assert got == exp


def _ptype(vals):
    vals = [v for v in vals if v is not None]
    if not vals:
        return "STRING"
    if all(re.fullmatch(r"-?(0|[1-9][0-9]*)", v) for v in vals):
        return "BIGINT"
    if all(re.fullmatch(r"[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v) for v in vals):
        return "DOUBLE"
    if all(v.lower() in ("true", "false") for v in vals):
        return "BOOLEAN"
    pats = [r"\d{4}-\d{2}-\d{2}", r"\d{2}/\d{2}/\d{4}", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"]
    if all(any(re.fullmatch(p, v) for p in pats) for v in vals):
        return "TIMESTAMP_NTZ"
    return "STRING"


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_scan_delimited_typed_types(spark, which):
    exp = {}
    for d in _drops(spark, which):
        ext = d.path.rsplit(".", 1)[-1].lower()
        if ext not in ("psv", "txt") or not d.content or _name(d.path).startswith("~$"):
            continue
        text = _text(d)
        recs = _records(text, _sep(d, text))
        if not recs:
            continue
        names = _underscore(recs[0])
        for i, n in enumerate(names):
            col = [(r[i] if i < len(r) else None) for r in recs[1:]]
            col = [None if v == "" else v for v in col]
            if recs[1:]:
                exp[(d.drop_id, n)] = _ptype(col)
    got = {(r.drop_id, r.column_name): r.data_type
           for r in file_jobs.scan_delimited_typed(spark, os.path.join(data_root(), which)).select("drop_id", "column_name", "data_type").distinct().collect()}
    assert got == exp
