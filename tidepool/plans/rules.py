"""Quality rules over parsed runs of one or more imports.

All runs of all imports are evaluated together: one scan of the staged
rows counts every row-level rule of every staging table (each count is
guarded by the run's import), and one more aggregation serves all
``UNIQUE`` rules.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import Optional, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators import quality as Q
from tidepool.plans.landing import Landing, wide
from tidepool.sources import delimited as D
from tidepool.spec import QualityRule


def rule_results(
    landing: Landing,
    runs: DataFrame,
    records: "DataFrame | None" = None,
    keys: Sequence[str] = ("drop_id", "import_name"),
    rules: "Sequence[QualityRule] | None" = None,
    ignore_case: bool = False,
    staged: "DataFrame | None" = None,
) -> DataFrame:
    """Results of every active rule of each run's staging table.

    ``runs``: ``keys`` + ``names`` (one row per run, import_name among the
    keys).  Rows come either from ``records`` (``keys`` + ``names`` +
    ``fields``, parsed rows) or from ``staged`` (``keys`` + one STRING
    column per staged column, e.g. read back from the staging table).
    Returns ``keys`` + rule_id, status, rows_failed, error_message.
    """
    keys = list(keys)
    schema = runs.select(*keys).schema
    for name, typ in (("rule_id", T.IntegerType()), ("status", T.StringType()), ("rows_failed", T.LongType()), ("error_message", T.StringType())):
        schema = schema.add(name, typ)
    groups = compiled_rules(landing, runs, rules, ignore_case)
    parts = [_evaluate(runs, records, staged, keys, members) for members in groups]
    return reduce(DataFrame.unionByName, parts) if parts else landing.spark.createDataFrame([], schema)


def compiled_rules(
    landing: Landing, runs: DataFrame, rules: "Sequence[QualityRule] | None" = None, ignore_case: bool = False
) -> list[list[tuple[list[str], Q.CompiledRule]]]:
    """The active rules of the runs' staging tables, each with its imports.

    Spark resolves names without regard to case, so tables whose columns
    differ only in case come in separate groups.
    """
    rules = landing.rules if rules is None else rules
    cols_by_import: dict[str, set[str]] = {}
    for r in runs.select("import_name", F.explode_outer("names").alias("n")).distinct().collect():
        cols_by_import.setdefault(r.import_name, set())
        if r.n is not None:
            cols_by_import[r.import_name].add(r.n)
    by_table: dict[str, list[str]] = {}
    for imp in sorted(cols_by_import):
        by_table.setdefault(landing.specs[imp].staging_table, []).append(imp)
    groups: list[tuple[dict[str, str], list]] = []
    for table, imps in sorted(by_table.items()):
        probe = Q.probe_frame(landing.spark, sorted(set().union(*[cols_by_import[i] for i in imps])))
        mine = [(imps, Q.compile_rule(r, probe, ignore_case)) for r in Q.active_rules_for(rules, table)]
        cols = {c for _, cr in mine if cr.error is None for c in cr.columns}
        for seen, members in groups:
            if all(seen.get(c.lower(), c) == c for c in cols):
                seen.update({c.lower(): c for c in cols})
                members.extend(mine)
                break
        else:
            groups.append(({c.lower(): c for c in cols}, list(mine)))
    return [members for _, members in groups if members]


def broken_records(landing: Landing, runs: DataFrame, records: DataFrame, failed: DataFrame, keys: Sequence[str] = ("drop_id", "import_name")) -> DataFrame:
    """The records behind every FAIL: ``keys``, rule_id, record_no and
    ``value``, the record's text in the rule's target column.

    ``failed`` holds ``keys`` + rule_id of the failed rules.  For ``UNIQUE`` all
    records with a repeated value are listed.  Repeated values are found by one
    aggregation, so a value that most records share moves only once.
    """
    keys, parts = list(keys), []
    value = lambda c: D.pick(F.col("names"), F.col("fields"), c.rule.target_column) if c.rule.target_column else F.lit(None).cast("string")
    for members in compiled_rules(landing, runs):
        usable = [(imps, c) for imps, c in members if c.error is None]
        needed = sorted({name for _, c in usable for name in c.columns})
        rows = records.select(*keys, "record_no", "names", "fields", *[D.pick(F.col("names"), F.col("fields"), c).alias(c) for c in needed])
        mine = lambda imps: F.col("import_name").isin(imps)
        for unique in (False, True):
            found = [F.when(mine(imps) & (F.lit(True) if unique else c.condition), F.struct(F.lit(c.rule_id).alias("rule_id"), value(c).alias("value")))
                     for imps, c in usable if (c.unique_column is not None) == unique]
            if found:
                hits = rows.select(*keys, "record_no", F.inline(F.filter(F.array(*found), lambda x: x.isNotNull())))
                hits = hits.join(failed.select(*keys, "rule_id"), [*keys, "rule_id"], "left_semi")
                if unique:
                    # A null is one value; flag and text make up a key that can be compared.
                    hits = hits.withColumns({"_null": F.col("value").isNull(), "_text": F.coalesce("value", F.lit(""))})
                    same = [*keys, "rule_id", "_null", "_text"]
                    hits = hits.join(hits.groupBy(*same).count().where("count > 1"), same, "left_semi")
                parts.append(hits.select(*keys, "rule_id", "record_no", "value"))
    schema = runs.select(*keys).schema.add("rule_id", T.IntegerType()).add("record_no", T.IntegerType()).add("value", T.StringType())
    return reduce(DataFrame.unionByName, parts) if parts else landing.spark.createDataFrame([], schema)


def _evaluate(runs, records, staged, keys, compiled) -> DataFrame:
    needed = sorted({c for _, cr in compiled if cr.error is None for c in cr.columns})
    if staged is not None:
        have = set(staged.columns)
        rows = staged.select(*keys, *[(Q.q(c) if c in have else F.lit(None).cast("string")).alias(c) for c in needed])
    else:
        rows = wide(records, keys, needed)
    imp_col = F.col("import_name")

    per_run = runs.select(*keys, "names")
    row_rules = [(imps, c) for imps, c in compiled if c.condition is not None]
    if row_rules:
        aggs = [F.count_if(imp_col.isin(imps) & c.condition).alias(f"_n{c.rule_id}") for imps, c in row_rules]
        per_run = per_run.join(rows.groupBy(*keys).agg(*aggs), keys, "left")
    uniq = [(imps, c) for imps, c in compiled if c.unique_column is not None]
    if uniq:
        pairs = F.filter(
            F.array(*[
                F.when(imp_col.isin(imps), F.struct(F.lit(c.rule_id).alias("rid"), Q.q(c.unique_column).alias("v")))
                for imps, c in uniq
            ]),
            lambda x: x.isNotNull(),
        )
        dup = (
            rows.select(*keys, F.inline(pairs)).groupBy(*keys, "rid", "v").count().where("count > 1")
            .groupBy(*keys).pivot("rid", [c.rule_id for _, c in uniq]).count()
        )
        dup = dup.select(*keys, *[F.col(str(c.rule_id)).alias(f"_n{c.rule_id}") for _, c in uniq])
        per_run = per_run.join(dup, keys, "left")

    structs = []
    for imps, c in compiled:
        if c.error is not None:
            status, n, msg = F.lit("ERROR"), F.lit(0).cast("bigint"), F.lit(c.error)
        else:
            present = F.lit(True)
            for col in c.columns:
                present = present & F.array_contains(F.col("names"), col)
            cnt = F.coalesce(F.col(f"_n{c.rule_id}"), F.lit(0)).cast("bigint")
            status = F.when(~present, "ERROR").when(cnt > 0, "FAIL").otherwise("PASS")
            n = F.when(present, cnt).otherwise(F.lit(0).cast("bigint"))
            msg = F.when(~present, F.lit("column not found: " + ", ".join(c.columns))).otherwise(F.lit(None).cast("string"))
        structs.append(
            F.when(
                imp_col.isin(imps),
                F.struct(
                    F.lit(c.rule_id).cast("int").alias("rule_id"), status.alias("status"),
                    n.alias("rows_failed"), msg.alias("error_message"),
                ),
            )
        )
    out = per_run.select(*keys, F.explode(F.filter(F.array(*structs), lambda x: x.isNotNull())).alias("r"))
    return out.select(*keys, "r.*")


def gate_for_runs(landing: Landing, runs: DataFrame, results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Gate per run; runs without active rules are open with count 0."""
    g = Q.gate(results, landing.rules, keys)
    return (
        runs.select(*keys)
        .join(g, list(keys), "left")
        .select(
            *keys,
            F.coalesce("failed_critical", F.lit(0)).cast("int").alias("failed_critical"),
            F.coalesce("total_failing_rows", F.lit(0)).cast("bigint").alias("total_failing_rows"),
            F.coalesce("gate_open", F.lit(True)).alias("gate_open"),
        )
    )


def is_expression_error(error: Exception) -> bool:
    """Does the error come from a rule's text or from values it cannot take?
    Spark marks these with an SQL state of class 22 or 42."""
    return re.search(r"SQLSTATE: (22|42)", str(error)) is not None


def materialized_results(
    landing: Landing,
    runs: DataFrame,
    records: Optional[DataFrame],
    keys: Sequence[str],
    path: str,
    staged: Optional[DataFrame] = None,
) -> DataFrame:
    """Rule results written at ``path`` and read back.

    All rules are counted in one shared job.  A rule whose expression fails
    while running (for instance a cast that ANSI mode rejects) would fail
    that job, so then every rule is evaluated on its own and the ones
    that fail get status ERROR with the error text; the others keep their
    counts.  Any other failure, such as a lost executor or a full disk, says
    nothing about the data and is raised, so that nothing loads unchecked.
    """
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    spark = landing.spark
    try:
        results = rule_results(landing, runs, records, keys=keys, staged=staged)
        results.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    except (PySparkException, Py4JJavaError) as exc:
        if not is_expression_error(exc):
            raise
    parts = []
    for i, rule in enumerate(r for r in landing.rules if r.is_active):
        one = f"{path}_rule_{i}"
        try:
            rule_results(landing, runs, records, keys=keys, rules=[rule], staged=staged).write.mode("overwrite").parquet(one)
            parts.append(spark.read.parquet(one))
        except (PySparkException, Py4JJavaError) as exc:
            if not is_expression_error(exc):
                raise
            tables = [s.import_name for s in landing.specs.values() if s.staging_table == rule.target_table]
            err = runs.where(F.col("import_name").isin(tables)).select(
                *keys, F.lit(int(rule.rule_id)).alias("rule_id"), F.lit("ERROR").alias("status"),
                F.lit(0).cast("bigint").alias("rows_failed"), F.lit(str(exc).splitlines()[0]).alias("error_message"),
            )
            parts.append(err)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
