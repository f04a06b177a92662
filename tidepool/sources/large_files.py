"""Delimited files too large for one task, parsed in byte ranges.

A landed file is one value in one row, so ordinarily one task cuts it into
records.  For files above a size threshold the bytes are cut into chunks
that are spread over the cluster; each chunk finds its first record
boundary (a line feed outside quotes) from the quote parity at its start,
which is a running count over the much smaller table of per-chunk quote
counts.  The file is then cut at those boundaries into segments that hold
whole records, segments are parsed in parallel, and records are numbered
through per-segment counts.  Line feeds and quotes are single bytes in
Latin-1 and UTF-8 alike, so boundaries are found on bytes and every segment
decodes on its own.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.headers import dot_names, underscore_names
from tidepool.sources.delimited import RECORD_PATTERN, split_fields, split_records

CHUNK_BYTES = 32 << 20
# From a record boundary: anything but quotes and line feeds, or whole quoted
# runs, up to the first line feed outside quotes.
_EVEN = '(?:[^"\\n]|"[^"]*+")*+\\n'
_ODD = '[^"]*+"' + _EVEN


def _quotes(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))


def parse_large(
    files: DataFrame,
    text_of,
    pattern: Column,
    plain: Column,
    keep: Sequence[str],
    header_style: str = "dot",
    chunk_bytes: "int | None" = None,
    with_header_row: bool = False,
) -> DataFrame:
    """Records of large delimited files, in the shape the single-task
    parser returns (``keep`` + names, source_names, record_no, fields).

    ``text_of(bytes_column, is_first_segment)`` decodes a segment; the
    field ``pattern`` and ``plain`` split pattern are per-file columns.
    """
    keep = list(keep)
    chunk_bytes = chunk_bytes or CHUNK_BYTES
    spark = files.sparkSession
    cores = spark.sparkContext.defaultParallelism
    f = files.select(*keep, "content", pattern.alias("_fre"), plain.alias("_spl"), F.length("content").alias("_size"))
    offs = F.sequence(F.lit(0), F.greatest(F.col("_size") - 1, F.lit(0)), F.lit(chunk_bytes))
    chunks = f.select(*keep, "_size", F.posexplode(offs).alias("_ci", "_off"), "content")
    # One byte of overlap tells whether the chunk starts right after a line feed.
    start = F.greatest(F.col("_off") - 1, F.lit(0))
    chunks = chunks.select(
        *keep, "_size", "_ci", "_off",
        F.decode(F.substring(F.col("content"), start + 1, chunk_bytes + F.when(F.col("_ci") > 0, 1).otherwise(0)), "ISO-8859-1").alias("_t"),
    ).repartition(cores, *[F.col(k) for k in keep], F.col("_ci"))
    body = F.when(F.col("_ci") > 0, F.substring(F.col("_t"), 2, chunk_bytes)).otherwise(F.col("_t"))
    counts = chunks.select(*keep, "_ci", _quotes(body).alias("_q"))
    w = Window.partitionBy(*keep).orderBy("_ci").rowsBetween(Window.unboundedPreceding, -1)
    parity = counts.withColumn("_p", F.pmod(F.coalesce(F.sum("_q").over(w), F.lit(0)), F.lit(2))).drop("_q")
    c = chunks.join(parity, keep + ["_ci"])
    # Parity before the overlap byte, then the first line feed outside quotes.
    first_is_quote = (F.substring(F.col("_t"), 1, 1) == '"').cast("int")
    p0 = F.pmod(F.col("_p") - first_is_quote, F.lit(2))
    even = F.regexp_extract(F.col("_t"), "^(" + _EVEN + ")", 1)
    odd = F.regexp_extract(F.col("_t"), "^(" + _ODD + ")", 1)
    hit = F.when(p0 == 0, even).otherwise(odd)
    seg = c.select(
        *keep, "_size", "_ci",
        F.when(F.col("_ci") == 0, F.lit(0))
        .when(F.length(hit) > 0, F.col("_off") + F.length(hit) - 1)
        .alias("_start"),
    ).where(F.col("_start").isNotNull())
    nxt = Window.partitionBy(*keep).orderBy("_start")
    seg = seg.withColumn("_end", F.coalesce(F.lead("_start").over(nxt), F.col("_size"))).where(F.col("_end") > F.col("_start"))
    seg = seg.withColumn("_seg", F.row_number().over(nxt) - 1)
    # Cut the segments out of the file and spread them before parsing.
    cut = f.join(seg.select(*keep, "_seg", "_start", "_end"), keep).select(
        *keep, "_seg", "_fre", "_spl",
        F.substring(F.col("content"), F.col("_start") + 1, F.col("_end") - F.col("_start")).alias("_bytes"),
    ).repartition(cores, *[F.col(k) for k in keep], F.col("_seg"))
    recs = cut.select(*keep, "_seg", "_fre", "_spl", split_records(text_of(F.col("_bytes"), F.col("_seg") == 0)).alias("_r"))
    sizes = recs.select(*keep, "_seg", F.size("_r").alias("_n"))
    ws = Window.partitionBy(*keep).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_o", F.coalesce(F.sum("_n").over(ws), F.lit(0))).drop("_n")
    rows = recs.join(offsets, keep + ["_seg"]).select(
        *keep, "_fre", "_spl", "_o", F.posexplode("_r").alias("_i", "_rec")
    ).withColumn("_idx", (F.col("_o") + F.col("_i")).cast("int"))
    fields = lambda col: split_fields(col, F.col("_fre"), F.col("_spl"))
    header = rows.where(F.col("_idx") == 0).select(*keep, fields(F.col("_rec")).alias("_h"))
    names = dot_names(F.col("_h")) if header_style == "dot" else underscore_names(F.col("_h"))
    header = header.select(*keep, names.alias("source_names"))
    data = rows.where(F.col("_idx") >= (0 if with_header_row else 1))
    joined = data.join(header, keep)
    return joined.select(
        *keep, F.col("source_names").alias("names"), "source_names", F.col("_idx").alias("record_no"),
        fields(F.col("_rec")).alias("fields"),
    )
