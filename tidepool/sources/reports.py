"""Framed text reports: a preamble, a delimited body and a footer marker."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.headers import dot_names
from tidepool.sources.delimited import decode_text, field_pattern, normalize_fields, split_fields

# Encoding names as report settings spell them, and Spark's names for them.
ENCODINGS = {"latin1": "ISO-8859-1", "latin-1": "ISO-8859-1", "iso-8859-1": "ISO-8859-1", "utf-8": "UTF-8", "utf8": "UTF-8"}


def report_body(text: Column, skiprows: int, marker: str) -> Column:
    """Lines after the first ``skiprows`` lines and before the last line
    containing ``marker`` (an earlier line containing it stays)."""
    lines = F.split(text, "\\r?\\n")
    body = F.slice(lines, skiprows + 1, F.greatest(F.size(lines) - skiprows, F.lit(0)))
    if not marker:
        return body
    hit = F.array_max(F.transform(body, lambda l, i: F.when(F.instr(l, marker) > 0, i).otherwise(F.lit(-1))))
    return F.when(hit >= 0, F.slice(body, 1, hit)).otherwise(body)


def parse_report(
    drops: DataFrame,
    skiprows: int,
    delimiter: str,
    encoding: str,
    marker: str,
    keep: Sequence[str] = ("drop_id",),
) -> DataFrame:
    """Records of framed reports: ``keep`` + ``names`` (header, repeats
    suffixed .1, .2), ``record_no`` and ``fields`` (missing-value tokens
    as NULL).  Empty lines are skipped."""
    enc = ENCODINGS.get(encoding.lower(), encoding)
    body = report_body(decode_text(F.col("content"), enc), skiprows, marker)
    pat = F.lit(field_pattern(delimiter))
    df = drops.select(*keep, body.alias("_body"))
    df = df.select(*keep, "_body", dot_names(split_fields(F.get(F.col("_body"), 0), pat)).alias("names"))
    rest = F.filter(F.slice(F.col("_body"), 2, F.greatest(F.size("_body") - 1, F.lit(0))), lambda l: l != "")
    ex = df.select(*keep, "names", F.posexplode(rest).alias("_p", "_l"))
    return ex.select(
        *keep, "names", (F.col("_p") + 1).cast("int").alias("record_no"),
        normalize_fields(split_fields(F.col("_l"), pat)).alias("fields"),
    )
