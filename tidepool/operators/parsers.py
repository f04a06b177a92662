"""User functions that turn one landed file into tables.

The registry is the allow-list: an import names its function in
``parser_function``, and a name that is not registered is an error.  A function
takes the file's bytes and the import's settings.  It returns a table, whose
first row is the header, or several tables keyed by the import that each belongs
to.  It runs on executors, once for each file, and needs only what can be pickled
or imported there::

    @file_function("two_sections")
    def two_sections(content, settings):
        upper, lower = content.decode().split("---")
        return {"invoices": csv.reader(upper.splitlines()), "payments": csv.reader(lower.splitlines())}

The records have the shape that the delimited reader gives them, so every later
step (rules, gate, load) is shared.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched
from typing import Any, Optional

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.headers import unique_names
from tidepool.session import ship_python_code
from tidepool.sources import delimited as D

KEEP = ["import_name", "drop_id", "modified_at"]
ROWS_AT_ONCE = 5_000  # records in one record batch

Rows = Iterable[Sequence[Optional[str]]]
FileFunction = Callable[[bytes, dict[str, Any]], Rows | Mapping[str, Rows]]
FILE_FUNCTIONS: dict[str, FileFunction] = {}


class UnknownParser(KeyError):
    """A configured parser name that is not registered."""


def file_function(name: str) -> Callable[[FileFunction], FileFunction]:
    """Allow imports to name the decorated function as their parser."""

    def register(function: FileFunction) -> FileFunction:
        FILE_FUNCTIONS[name] = function
        return function

    return register


@file_function("generic_configurable_parser")
def framed_report(content: bytes, settings: dict[str, Any]) -> Rows:
    """A table between a preamble of fixed length and the last line with a marker."""
    reading, marker = settings.get("read_options", {}), settings.get("pre_processing", {}).get("skip_footer_until_string")
    lines = content.decode(reading.get("encoding", "utf-8"), "replace").replace("\r\n", "\n").split("\n")[int(reading.get("skiprows", 0)) :]
    ends = [i for i, line in enumerate(lines) if marker and marker in line]
    return csv.reader([line for line in lines[: ends[-1] if ends else None] if line], delimiter=reading.get("delimiter", ","))


@file_function("generic_sftp_downloader")
def fetched_file(content: bytes, settings: dict[str, Any]) -> Rows:
    """A fetched comma-separated file in Latin-1; its empty lines are no records."""
    return filter(None, csv.reader(io.StringIO(content.decode("latin-1"), newline="")))


def parse_with(name: str, landing, spec, drops: DataFrame) -> DataFrame:
    """Apply a registered function to each of an import's files.

    Returns ``import_name``, ``drop_id``, ``modified_at``, ``names``,
    ``record_no``, ``fields`` and ``error``.  A file on which the function fails,
    or that gives a table to an import that is not configured, has one row with
    the ``error`` and no records.
    """
    if name not in FILE_FUNCTIONS:
        raise UnknownParser(f"parser {name!r} is not registered")
    function, settings, known = FILE_FUNCTIONS[name], spec.scraper, set(landing.specs)

    def tables_of(import_name: str, content: Optional[bytes]) -> dict[str, list]:
        made = function(content or b"", settings)
        tables = {k: list(rows) for k, rows in (made if isinstance(made, Mapping) else {import_name: made}).items()}
        if not known.issuperset(tables):
            raise LookupError(f"no such import: {', '.join(sorted(set(tables) - known))}")
        if not all(tables.values()):
            raise IndexError("no header")
        return tables

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (import_name, content) in enumerate(zip(batch.column("import_name").to_pylist(), batch.column("content"))):

                def records(owner: str, names: Optional[list], numbers: Sequence, fields: Sequence, error: Optional[str] = None) -> pa.RecordBatch:
                    n = len(numbers)
                    same = batch.select(["drop_id", "modified_at"]).take(pa.array([i] * n, pa.int64()))
                    texts = pa.list_(pa.string())
                    made = [pa.array([names] * n, texts), pa.array(numbers, pa.int32()), pa.array(fields, texts), pa.array([error] * n, pa.string())]
                    return pa.RecordBatch.from_arrays([pa.array([owner] * n), *same.columns, *made], names=[*KEEP, "names", "record_no", "fields", "error"])

                try:
                    found = [
                        records(owner, unique_names(rows[0]), *zip(*part))
                        for owner, rows in tables_of(import_name, content.as_py()).items() for part in batched(enumerate(rows[1:], 1), ROWS_AT_ONCE)
                    ]
                except MemoryError:  # says nothing about the file
                    raise
                except Exception as error:  # a user's function may raise anything
                    found = [records(import_name, None, [None], [None], f"{type(error).__name__}: {error}")]
                yield from found

    ship_python_code()
    texts = T.ArrayType(T.StringType())
    schema = T.StructType([drops.schema[c] for c in KEEP])
    for column, kind in (("names", texts), ("record_no", T.IntegerType()), ("fields", texts), ("error", T.StringType())):
        schema = schema.add(column, kind)
    return drops.select(*KEEP, "content").mapInArrow(parse, schema).withColumn("fields", D.normalize_fields(F.col("fields")))
