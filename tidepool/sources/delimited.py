"""Delimited text parsed on executors with JVM regular expressions.

Files arrive as bytes in a ``content`` column.  One regular expression cuts
the decoded text into records per RFC 4180 (a quoted field may hold the
separator, doubled quotes and line breaks; records end in CR LF or LF;
wholly empty lines are skipped), a second cuts a record into fields.  No
Python runs per row, so parsing stays inside Spark's generated code and
scales with the number of files and executors.

Parsed rows carry the file's header (its first record) next to each data
record, so selecting a column by name needs no join.
"""

from __future__ import annotations

import re
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.headers import dot_names, underscore_names
from tidepool.functions.nulls import normalize_null

LATIN1 = "ISO-8859-1"
UTF8 = "UTF-8"

# A record: quoted runs (which may span lines), other characters except line
# ends, or a stray quote taken literally.  Possessive quantifiers keep the
# matcher linear on large files.
RECORD_PATTERN = '(?:"(?:[^"]|"")*+"|[^"\\r\\n]++|")++'


def field_pattern(sep: str) -> str:
    s = re.escape(sep)
    return f'(?<=^|{s})(?:"(?:[^"]|"")*+"|[^{s}]*+)'


def decode_bytes(content: Column, encoding: str) -> Column:
    """Bytes as text.  Bytes that are no UTF-8 become U+FFFD, so one damaged or
    binary file never stops a job that reads many."""
    if encoding == UTF8:
        return F.make_valid_utf8(content.cast("string"))
    return F.decode(content, encoding)


def decode_text(content: Column, encoding: str = LATIN1, strip_bom: bool = False) -> Column:
    text = decode_bytes(content, encoding)
    if strip_bom:
        text = F.regexp_replace(text, "^\\x{FEFF}", "")
    return text


def split_records(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), F.lit(0))


def unquote(f: Column) -> Column:
    """Strip the enclosing quotes of a quoted field and undouble inner quotes."""
    quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
    body = F.regexp_replace(f, '^"|"$', "")
    return F.when(quoted, F.replace(body, F.lit('""'), F.lit('"'))).otherwise(f)


def split_pattern(sep: str) -> str:
    return re.escape(sep)


def split_fields(record: Column, sep: "str | Column" = ",", plain: "Column | None" = None) -> Column:
    """Fields of one record.  Records without a quote character (the usual
    case) are cut with a plain split; only quoted records go through the
    RFC 4180 field expression."""
    pattern = F.lit(field_pattern(sep)) if isinstance(sep, str) else sep
    if plain is None and isinstance(sep, str):
        plain = F.lit(split_pattern(sep))
    quoted = F.transform(F.regexp_extract_all(record, pattern, F.lit(0)), unquote)
    if plain is None:
        return quoted
    return F.when(F.instr(record, '"') == 0, F.split(record, plain, -1)).otherwise(quoted)


def parse_records(
    df: DataFrame,
    text: Column,
    pattern: Column,
    keep: Sequence[str] = ("drop_id",),
    header_style: str = "dot",
    plain: "Column | None" = None,
    with_header_row: bool = False,
    rename: "Callable[[Column], Column] | None" = None,
) -> DataFrame:
    """Data records of decoded text; see :func:`parse_delimited`.
    ``pattern`` is the field expression, ``plain`` the separator as a split
    pattern for records without quotes.  With ``with_header_row`` the
    header itself is also returned, as record 0, so header-only files are
    still represented.  ``rename`` maps the unique header names once per
    file (the originals stay in ``source_names``)."""
    plain = plain if plain is not None else F.lit(None).cast("string")
    recs = df.select(*keep, split_records(text).alias("_recs"), pattern.alias("_fre"), plain.alias("_spl"))
    fields = lambda c: split_fields(c, F.col("_fre"), F.col("_spl"))
    with_header = recs.select(
        *keep, "_recs", "_fre", "_spl",
        fields(F.get(F.col("_recs"), 0)).alias("raw_header"),
    )
    names = dot_names(F.col("raw_header")) if header_style == "dot" else underscore_names(F.col("raw_header"))
    with_names = with_header.select(*keep, "_recs", "_fre", "_spl", names.alias("source_names"))
    mapped = rename(F.col("source_names")) if rename is not None else F.col("source_names")
    exploded = with_names.select(
        *keep, "_fre", "_spl", "source_names",
        mapped.alias("names"),
        F.posexplode(
            F.col("_recs") if with_header_row else F.slice(F.col("_recs"), 2, F.greatest(F.size("_recs") - 1, F.lit(0)))
        ).alias("_pos", "_rec"),
    )
    exploded = spread_records(df, exploded, list(keep))
    return exploded.select(
        *keep, "names", "source_names",
        (F.col("_pos") + (0 if with_header_row else 1)).cast("int").alias("record_no"),
        fields(F.col("_rec")).alias("fields"),
    )


def spread_records(source: DataFrame, records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cutting a file into records happens where the file is read; when the
    file listing arrives in fewer partitions than the cluster has cores
    (one big listing file, a few large files), the records are spread by
    hash before the per-field work so every core takes part."""
    cores = source.sparkSession.sparkContext.defaultParallelism
    if source.rdd.getNumPartitions() >= cores:
        return records
    return records.repartition(cores, *[F.col(k) for k in keys], F.col("_pos"))


# Files above this size are cut into byte ranges and parsed by many tasks.
LARGE_FILE_BYTES = 256 << 20


def _large_mask(drops: DataFrame) -> Column:
    size = F.col("size_bytes") if "size_bytes" in drops.columns else F.length("content")
    return size > LARGE_FILE_BYTES


def has_large_files(drops: DataFrame) -> bool:
    """Whether any file needs the byte-range parser (a metadata-only query
    when the listing carries ``size_bytes``)."""
    return drops.where(_large_mask(drops)).limit(1).count() > 0


def parse_delimited(
    drops: DataFrame,
    sep: str = ",",
    encoding: str = LATIN1,
    strip_bom: bool = False,
    keep: Sequence[str] = ("drop_id",),
    header_style: str = "dot",
) -> DataFrame:
    """Data records of delimited files.

    Returns ``keep`` columns plus ``names`` (unique header names in
    ``header_style``: ``dot`` or
    ``underscore``), ``record_no`` (1-based) and ``fields`` (field text,
    unchanged).  Header-only and empty files give no rows.
    """
    large = has_large_files(drops)
    small = drops.where(~_large_mask(drops)) if large else drops
    text = decode_text(F.col("content"), encoding, strip_bom)
    out = parse_records(small, text, F.lit(field_pattern(sep)), keep, header_style, F.lit(split_pattern(sep)))
    if not large:
        return out
    from tidepool.sources.large_files import parse_large

    text_of = lambda b, first: F.when(first, decode_text(b, encoding, strip_bom)).otherwise(decode_bytes(b, encoding))
    recs = parse_large(drops.where(_large_mask(drops)), text_of, F.lit(field_pattern(sep)), F.lit(split_pattern(sep)),
                       list(keep), header_style)
    return out.unionByName(recs)


def extension_of(path: Column) -> Column:
    return F.lower(F.regexp_extract(path, "\\.([^./]*)$", 1))


def text_by_extension(content: Column, path: Column) -> Column:
    """``.psv`` and ``.txt`` are UTF-8 (a BOM is dropped); others Latin-1."""
    utf8 = extension_of(path).isin("psv", "txt")
    return F.when(utf8, decode_text(content, UTF8, True)).otherwise(decode_text(content, LATIN1))


def separator_by_extension(text: Column, path: Column) -> Column:
    """Pipe for ``.psv``; for ``.txt`` tab when the header line has a tab and
    no comma; otherwise comma."""
    ext = extension_of(path)
    first = F.regexp_extract(text, "^[^\\r\\n]*", 0)
    tab = (ext == "txt") & first.contains("\t") & ~first.contains(",")
    return F.when(ext == "psv", F.lit("|")).when(tab, F.lit("\t")).otherwise(F.lit(","))


def split_pattern_for(sep: Column) -> Column:
    return (
        F.when(sep == "|", F.lit(split_pattern("|")))
        .when(sep == "\t", F.lit(split_pattern("\t")))
        .otherwise(F.lit(split_pattern(",")))
    )


def pattern_for(sep: Column) -> Column:
    return (
        F.when(sep == "|", F.lit(field_pattern("|")))
        .when(sep == "\t", F.lit(field_pattern("\t")))
        .otherwise(F.lit(field_pattern(",")))
    )


def parse_by_extension(
    drops: DataFrame, keep: Sequence[str] = ("drop_id",), header_style: str = "dot", with_header_row: bool = False,
    rename: "Callable[[Column], Column] | None" = None,
) -> DataFrame:
    """Delimited files whose layout follows their extension (see
    :func:`text_by_extension` and :func:`separator_by_extension`).  Files
    above LARGE_FILE_BYTES are parsed in byte ranges by many tasks."""
    large = has_large_files(drops)
    small = drops.where(~_large_mask(drops)) if large else drops
    with_text = small.withColumn("_text", text_by_extension(F.col("content"), F.col("path")))
    with_text = with_text.withColumn("_sep", separator_by_extension(F.col("_text"), F.col("path")))
    out = parse_records(
        with_text, F.col("_text"), pattern_for(F.col("_sep")), keep, header_style, split_pattern_for(F.col("_sep")),
        with_header_row, rename,
    )
    if not large:
        return out
    from tidepool.sources.large_files import parse_large

    big = drops.where(_large_mask(drops))
    head = F.substring_index(F.col("content").cast("string"), "\n", 1)
    big = big.withColumn("_sep", separator_by_extension(head, F.col("path"))).withColumn("_ext", extension_of(F.col("path")))
    utf8 = F.col("_ext").isin("psv", "txt")
    text_of = lambda b, first: F.when(
        utf8, F.when(first, decode_text(b, UTF8, True)).otherwise(decode_bytes(b, UTF8))
    ).otherwise(F.decode(b, LATIN1))
    keep_all = list(dict.fromkeys(list(keep) + ["_ext"]))
    recs = parse_large(
        big, text_of, pattern_for(F.col("_sep")), split_pattern_for(F.col("_sep")), keep_all, header_style,
        with_header_row=with_header_row,
    )
    if rename is not None:
        recs = recs.withColumn("names", rename(F.col("source_names")))
    return out.unionByName(recs.drop("_ext"))


def parse_headers(
    drops: DataFrame,
    keep: Sequence[str] = ("drop_id",),
    text: "Column | None" = None,
    pattern: "Column | None" = None,
) -> DataFrame:
    """The first record of each file: ``raw_header`` plus both unique styles
    (``dot_names``, ``underscore_names``).  Layout follows the extension
    unless ``text`` and ``pattern`` are given.  Only the header line is cut
    out of the text, so large files cost one short match.
    """
    if text is None:
        text = text_by_extension(F.col("content"), F.col("path"))
    df = drops.withColumn("_text", text)
    plain = None
    if pattern is None:
        sep = separator_by_extension(F.col("_text"), F.col("path"))
        pattern, plain = pattern_for(sep), split_pattern_for(sep)
    first = F.regexp_extract(F.col("_text"), "^(?:[\\r\\n])*(" + RECORD_PATTERN + ")", 1)
    h = df.select(*keep, split_fields(first, pattern, plain).alias("raw_header"))
    return h.select(
        *keep,
        "raw_header",
        dot_names(F.col("raw_header")).alias("dot_names"),
        underscore_names(F.col("raw_header")).alias("underscore_names"),
    )


def normalize_fields(fields: Column) -> Column:
    """Apply the missing-value tokens to every field."""
    return F.transform(fields, normalize_null)


def pick(names: Column, fields: Column, name: str) -> Column:
    """The field under header ``name`` (first occurrence); NULL when absent
    or when the record is shorter than the header."""
    idx = F.array_position(names, F.lit(name)).cast("int") - 1
    return F.get(fields, idx)


def rename_names(names: Column, renames: dict[str, str]) -> Column:
    """Apply a header rename map to every name at once (so swaps work)."""
    if not renames:
        return names
    m = F.create_map(*[F.lit(x) for kv in renames.items() for x in kv])
    return F.transform(names, lambda h: F.coalesce(F.try_element_at(m, h), h))


def to_long(df: DataFrame, keep: Sequence[str], names: str = "names", fields: str = "fields") -> DataFrame:
    """One row per record and header column: ``column_name``, ``value``.

    Missing trailing fields give NULL; fields beyond the header are dropped.
    """
    cells = F.transform(
        F.col(names),
        lambda h, i: F.struct(h.alias("column_name"), F.get(F.col(fields), i).alias("value"), (i + 1).alias("position")),
    )
    return df.select(*keep, F.inline(cells))
