"""Jobs that compare versions of records sent in several files."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators.columns import convert_text
from tidepool.plans.landing import Landing, parse_import_files
from tidepool.plans.ledger import LEDGER_KEYS, LEDGER_SCHEMA
from tidepool.sources import delimited as D

ORDER = ["modified_at", "drop_id"]  # of files, whenever they arrived


def all_records(landing: Landing, import_name: str) -> DataFrame:
    """Records of all files of an import with content, late ones included."""
    return parse_import_files(landing, landing.matched([import_name]).where(F.length("content") > 0))


def ledger_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every journal line ever sent, and whether the ledger holds its newest version.

    ``missing``: no row with its key was loaded; ``matched``: one of them equals
    it in all columns, NULLs included; ``different``: none does.
    """
    landing = Landing(spark, base_dir)
    fields = [f for f in LEDGER_SCHEMA.fields if f.name != "load_timestamp"]
    sent = all_records(landing, "gl_journal_daily").select(*ORDER, "record_no", *[convert_text(D.pick(F.col("names"), F.col("fields"), f.name), f.dataType).alias(f.name) for f in fields])
    others = [f.name for f in fields if f.name not in LEDGER_KEYS]
    newest = sent.dropna(subset=LEDGER_KEYS).groupBy(*LEDGER_KEYS).agg(F.max(F.struct(*ORDER, "record_no", *others)).alias("sent"))
    loaded = landing.table("gl_postings").select(*LEDGER_KEYS, F.struct(*others).alias("loaded"))
    same = reduce(and_, [F.col(f"sent.{c}").eqNullSafe(F.col(f"loaded.{c}")) for c in others])
    compared = newest.join(loaded, LEDGER_KEYS, "left").groupBy(*LEDGER_KEYS).agg(
        F.first("sent.drop_id").alias("drop_id"), F.count("loaded").alias("loaded_rows"), F.max(F.col("loaded").isNotNull() & same).alias("equal")
    )
    status = F.when(F.col("loaded_rows") == 0, "missing").when(F.col("equal"), "matched").otherwise("different")
    return compared.select(*LEDGER_KEYS, "drop_id", status.alias("status"), "loaded_rows")


def versions(snapshots: DataFrame, key: str, values: list[str], order: list[str]) -> DataFrame:
    """Validity intervals of what ordered snapshots say about each key.

    ``snapshots`` has one row per key and snapshot.  A version begins where a value
    differs from the snapshot before it (NULL equals NULL), also if it returns to
    an earlier one; it ends where the next begins, the last one never (NULL).
    """
    by_key = Window.partitionBy(key).orderBy(*order)
    held = F.struct(*values)
    changes = snapshots.withColumn("_before", F.lag(held).over(by_key)).where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(held))
    return changes.select(
        key, F.row_number().over(by_key).alias("version_no"), *values,
        F.col(order[0]).alias("valid_from"), F.lead(order[0]).over(by_key).alias("valid_to"),
    )


def cost_center_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which description and manager each cost center had from when until when."""
    names = {"CostCenter": "Cost Center", "Descr": "Descr", "Manager": "Manager"}
    sent = all_records(Landing(spark, base_dir), "cost_centers").select(*ORDER, "record_no", *[D.pick(F.col("source_names"), F.col("fields"), n).alias(c) for c, n in names.items()])
    last = F.max(F.struct("record_no", "Descr", "Manager")).alias("last")
    snapshots = sent.where("CostCenter is not null").groupBy("CostCenter", *ORDER).agg(last).select("CostCenter", *ORDER, "last.Descr", "last.Manager")
    return versions(snapshots, "CostCenter", ["Descr", "Manager"], ORDER)
