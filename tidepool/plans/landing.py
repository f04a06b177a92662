"""Landed files of a deployment, matched to imports and parsed.

A deployment folder holds the control tables (``import_specs``,
``quality_rules``, ``lookup_rules``, ...) and the landed-file listing
``file_drops`` (``drop_id``, ``path``, ``modified_at``, ``size_bytes``,
``content``).
"""

from __future__ import annotations

from functools import cached_property
from typing import Iterable, Optional, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.staging import run_id_for
from tidepool.sources import delimited as D
from tidepool.sources.drops import match_drops, newest_per_import, watch_table
from tidepool.spec import ImportSpec, QualityRule, load_lookups, load_rules, load_specs
from tidepool.tables import read_table

ZIP_MAGIC = b"PK\x03\x04"


def is_zip(content: Column) -> Column:
    """True for bytes that start with the ZIP signature (real workbooks and documents)."""
    return F.substring(content, 1, 4) == F.lit(bytearray(ZIP_MAGIC))


class Landing:
    """Configuration plus landed files of one deployment folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    @cached_property
    def specs(self) -> dict[str, ImportSpec]:
        return load_specs(self.spark, self.base_dir)

    @cached_property
    def rules(self) -> list[QualityRule]:
        return load_rules(self.spark, self.base_dir)

    @cached_property
    def lookups(self):
        return load_lookups(self.spark, self.base_dir)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def drops(self) -> DataFrame:
        return self.table("file_drops")

    def matched(self, import_names: Optional[Iterable[str]] = None) -> DataFrame:
        """Drops with the import(s) they belong to (lock files excluded)."""
        specs = self.specs.values()
        if import_names is not None:
            wanted = set(import_names)
            specs = [s for s in specs if s.import_name in wanted]
        return match_drops(self.drops, watch_table(self.spark, specs))

    def newest(self, import_names: Optional[Iterable[str]] = None) -> DataFrame:
        """Newest matching drop per import, with its content.

        The chosen ids are at most one per import (configuration-sized), so
        they are broadcast to pick the bytes out of the listing.
        """
        matched = self.matched(import_names)
        best = newest_per_import(matched.select("import_name", "drop_id", "path", "modified_at"))
        return matched.join(F.broadcast(best.select("import_name", "drop_id")), ["import_name", "drop_id"], "left_semi")

    def renames_map(self, import_names: Iterable[str]) -> dict[str, dict[str, str]]:
        return {n: self.specs[n].mapping.header_renames() for n in import_names}


def mapped_names(names: Column, import_name: Column, renames: dict[str, dict[str, str]]) -> Column:
    """Rename header names by each import's column mapping, all at once."""
    pairs = [(imp, m) for imp, m in renames.items() if m]
    if not pairs:
        return names
    per_import = F.create_map(
        *[x for imp, m in pairs for x in (F.lit(imp), F.create_map(*[F.lit(v) for kv in m.items() for v in kv]))]
    )
    m = F.try_element_at(per_import, import_name)
    return F.transform(names, lambda h: F.coalesce(F.try_element_at(m, h), h))


def parse_import_files(
    landing: Landing,
    matched: DataFrame,
    keep: Sequence[str] = ("import_name", "drop_id", "path", "modified_at"),
    header_style: str = "dot",
    with_header_row: bool = False,
) -> DataFrame:
    """Records of delimited imports: ``keep`` + ``names`` (renamed by the
    import's mapping), ``source_names``, ``record_no`` and ``fields`` (missing-
    value tokens turned into NULL).  Layout follows the file extension.
    With ``with_header_row`` each file's header is record 0."""
    renames = landing.renames_map(landing.specs)
    recs = D.parse_by_extension(
        matched, keep=list(keep), header_style=header_style, with_header_row=with_header_row,
        rename=lambda names: mapped_names(names, F.col("import_name"), renames),
    )
    return recs.select(
        *keep,
        "source_names",
        "names",
        "record_no",
        D.normalize_fields(F.col("fields")).alias("fields"),
    )


def parse_once(
    landing: Landing,
    matched: DataFrame,
    path: str,
    keep: Sequence[str] = ("import_name", "drop_id", "modified_at"),
) -> tuple[DataFrame, DataFrame]:
    """Parse matched files once and keep the result at ``path``.

    Returns (runs, records): one row per file with its mapped header
    ``names`` (header-only files included), and the data records.  Every
    later step reads the kept copy instead of the file bytes.
    """
    from tidepool.session import materialize

    staged = materialize(parse_import_files(landing, matched, keep, with_header_row=True), path)
    runs = staged.where(F.col("record_no") == 0).select(*keep, "names")
    return runs, staged.where(F.col("record_no") > 0)


def import_headers(landing: Landing, matched: DataFrame, keep=("import_name", "drop_id")) -> DataFrame:
    """One row per matched drop: raw and mapped header names (dot style)."""
    h = D.parse_headers(matched, keep=list(keep))
    renames = landing.renames_map(landing.specs)
    return h.withColumn("names", mapped_names(F.col("dot_names"), F.col("import_name"), renames))


def wide(records: DataFrame, keep: Sequence[str], columns: Sequence[str], rename: Optional[dict[str, str]] = None) -> DataFrame:
    """Project named columns out of parsed records as STRING columns."""
    rename = rename or {}
    return records.select(
        *keep, *[D.pick(F.col("names"), F.col("fields"), c).alias(rename.get(c, c)) for c in columns]
    )


def with_run_id(df: DataFrame) -> DataFrame:
    """Add the run id derived from import and drop."""
    return df.withColumn("run_id", run_id_for(F.col("import_name"), F.col("drop_id")))
