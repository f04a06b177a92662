"""Import configuration: one row of the import control table per import.

Control tables are small, fixed-size configuration (tens of rows), so they
are read onto the driver as plain Python objects; the data they describe
never is.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Optional

from pyspark.sql import DataFrame, SparkSession

from tidepool.functions.patterns import glob_regex
from tidepool.tables import read_table


class MappingError(ValueError):
    """A column mapping that cannot be parsed."""


@dataclass(frozen=True)
class ColumnMapping:
    """Source-to-target renames, in configured order; a source may repeat."""

    pairs: tuple[tuple[str, str], ...] = ()
    invalid: bool = False

    @staticmethod
    def parse(text: Optional[str]) -> "ColumnMapping":
        """Parse ``'Src > Dst, ...'`` text or a JSON object of source -> target.

        A text pair without ``>`` makes the whole mapping invalid (no column
        is renamed); callers that need a hard failure use :meth:`require`.
        """
        if text is None or not text.strip():
            return ColumnMapping()
        stripped = text.strip()
        if stripped.startswith("{"):
            try:
                obj = json.loads(stripped)
            except json.JSONDecodeError:
                return ColumnMapping(invalid=True)
            if not isinstance(obj, dict):
                return ColumnMapping(invalid=True)
            return ColumnMapping(tuple((str(k).strip(), str(v).strip()) for k, v in obj.items()))
        pairs = []
        for part in stripped.split(","):
            if ">" not in part:
                return ColumnMapping(invalid=True)
            src, _, dst = part.partition(">")
            pairs.append((src.strip(), dst.strip()))
        return ColumnMapping(tuple(pairs))

    def require(self) -> "ColumnMapping":
        if self.invalid:
            raise MappingError("column mapping has a pair without '>'")
        return self

    def header_renames(self) -> dict[str, str]:
        """Header name -> target, with repeated sources expanded.

        A source listed several times sends its first column (the name
        itself) to the first target, its ``name.1`` column to the second
        target, and so on, matching how repeated headers are suffixed.
        """
        if self.invalid:
            return {}
        seen: dict[str, int] = {}
        out: dict[str, str] = {}
        for src, dst in self.pairs:
            k = seen.get(src, 0)
            seen[src] = k + 1
            out[src if k == 0 else f"{src}.{k}"] = dst
        return out


@dataclass(frozen=True)
class ImportSpec:
    import_name: str
    pipeline_name: str
    file_pattern: str
    file_type: str
    staging_table: str
    destination_table: str
    transform_procedure: str
    load_method: str
    monitored_directory: Optional[str]
    column_mapping: Optional[str]
    parser_function: Optional[str]
    scraper_config: Optional[str]
    deduplication_key: Optional[str]
    depends_on: Optional[str]
    switch_to: Optional[str]
    is_active: bool

    @property
    def mapping(self) -> ColumnMapping:
        return ColumnMapping.parse(self.column_mapping)

    @property
    def destinations(self) -> list[str]:
        return [d.strip() for d in self.destination_table.split(",") if d.strip()]

    @property
    def dedup_keys(self) -> list[str]:
        if not self.deduplication_key:
            return []
        return [k.strip() for k in self.deduplication_key.split(",") if k.strip()]

    @property
    def scraper(self) -> dict:
        if not self.scraper_config:
            return {}
        try:
            cfg = json.loads(self.scraper_config)
        except json.JSONDecodeError:
            return {}
        return cfg if isinstance(cfg, dict) else {}

    @property
    def name_regex(self) -> str:
        return glob_regex(self.file_pattern)

    @property
    def pipeline_key(self) -> str:
        return self.pipeline_name.strip().lower()


@dataclass(frozen=True)
class QualityRule:
    rule_id: int
    rule_name: str
    description: Optional[str]
    target_table: str
    target_column: Optional[str]
    check_type: str
    check_expression: Optional[str]
    severity: str
    is_active: bool


@dataclass(frozen=True)
class LookupRule:
    rule_name: Optional[str]
    description: Optional[str]
    target_staging_table: Optional[str]
    target_column_to_enrich: Optional[str]
    lookup_table: Optional[str]
    lookup_key_column_staging: Optional[str]
    lookup_key_column_lookup: Optional[str]
    lookup_value_column: Optional[str]


def specs_from_df(df: DataFrame) -> list[ImportSpec]:
    out = []
    for r in df.collect():
        d = r.asDict()
        out.append(
            ImportSpec(
                import_name=d["import_name"],
                pipeline_name=d["pipeline_name"],
                file_pattern=d["file_pattern"],
                file_type=d["file_type"],
                staging_table=d["staging_table"],
                destination_table=d["destination_table"],
                transform_procedure=d["transform_procedure"],
                load_method=d["load_method"],
                monitored_directory=d.get("monitored_directory"),
                column_mapping=d.get("column_mapping"),
                parser_function=d.get("parser_function"),
                scraper_config=d.get("scraper_config"),
                deduplication_key=d.get("deduplication_key"),
                depends_on=d.get("depends_on"),
                switch_to=d.get("on_success_deactivate_self_and_activate_import"),
                is_active=bool(d["is_active"]),
            )
        )
    return out


def rules_from_df(df: DataFrame) -> list[QualityRule]:
    return [QualityRule(**r.asDict()) for r in df.collect()]


def lookups_from_df(df: DataFrame) -> list[LookupRule]:
    return [LookupRule(**r.asDict()) for r in df.collect()]


def load_specs(spark: SparkSession, base_dir: str) -> dict[str, ImportSpec]:
    return {s.import_name: s for s in specs_from_df(read_table(spark, base_dir, "import_specs"))}


def load_rules(spark: SparkSession, base_dir: str) -> list[QualityRule]:
    return rules_from_df(read_table(spark, base_dir, "quality_rules"))


def load_lookups(spark: SparkSession, base_dir: str) -> list[LookupRule]:
    return lookups_from_df(read_table(spark, base_dir, "lookup_rules"))
