"""Data-quality rules evaluated per staged run.

Rules are configuration rows (``NOT_NULL``, ``UNIQUE``, ``IS_IN_SET``,
``CUSTOM_SQL``, ``REGEX_MATCH``).  Every row-level rule of every run is
counted in one aggregation over the staged rows; all ``UNIQUE`` rules share
one further aggregation.  A rule that cannot be evaluated for a run (unknown
type, a column the run does not have, an expression that does not parse or
is not a predicate) gets status ``ERROR`` with 0 failing rows and does not
stop the other rules.

Results feed the gate: a run may load only when none of its rules with
severity ``FAIL`` has status ``FAIL``.
"""

from __future__ import annotations

import contextlib
import logging
import re
from dataclasses import dataclass
from typing import Optional, Sequence

from pyspark.errors import AnalysisException, ParseException, PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.patterns import like_regex
from tidepool.spec import QualityRule

ROW_RULES = ("NOT_NULL", "IS_IN_SET", "CUSTOM_SQL", "REGEX_MATCH")
RESULT_SCHEMA = "rule_id INT, status STRING, rows_failed BIGINT, error_message STRING"


def q(name: str) -> Column:
    """A column by exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


@contextlib.contextmanager
def _quiet_analysis():
    """Rule text is user input: an expression that does not analyse is an
    expected outcome (status ERROR), not something to log as a failure."""
    from pyspark.logger import PySparkLogger

    loggers = [PySparkLogger.getLogger(n) for n in ("SQLQueryContextLogger", "DataFrameQueryContextLogger")]
    old = [lg.level for lg in loggers]
    for lg in loggers:
        lg.setLevel(logging.CRITICAL)
    try:
        yield
    finally:
        for lg, level in zip(loggers, old):
            lg.setLevel(level)


@dataclass
class CompiledRule:
    rule: QualityRule
    columns: tuple[str, ...] = ()
    condition: Optional[Column] = None  # true for a failing row
    unique_column: Optional[str] = None
    error: Optional[str] = None

    @property
    def rule_id(self) -> int:
        return int(self.rule.rule_id)


def _split_sql_list(text: str) -> list[str]:
    """Split a SQL literal list on top-level commas (quotes respected)."""
    out, cur, inq = [], [], False
    i = 0
    while i < len(text):
        ch = text[i]
        if ch == "'":
            if inq and i + 1 < len(text) and text[i + 1] == "'":
                cur.append("''")
                i += 2
                continue
            inq = not inq
        if ch == "," and not inq:
            out.append("".join(cur).strip())
            cur = []
        else:
            cur.append(ch)
        i += 1
    if cur or out:
        out.append("".join(cur).strip())
    return out


def in_set_violation(c: Column, list_text: str, ignore_case: bool = False) -> Column:
    """True where the value is outside the list, with SQL three-valued logic:
    a NULL value passes and a NULL in the list lets every row pass."""
    items = _split_sql_list(list_text)
    lits = [F.expr(i) for i in items]
    if ignore_case:
        norm = lambda x: F.lower(F.rtrim(x))
        return ~norm(c).isin(*[norm(x) for x in lits])
    return ~c.isin(*lits)


def pattern_violation(c: Column, like_pattern: str) -> Column:
    """True where a non-NULL value does not match the LIKE pattern
    (``%``, ``_`` and ``[..]`` classes, case-sensitive, whole value)."""
    return c.isNotNull() & ~c.rlike(like_regex(like_pattern))


def compile_rule(rule: QualityRule, probe: DataFrame, ignore_case: bool = False) -> CompiledRule:
    """Validate a rule against a schema holding every staged column."""
    kind = (rule.check_type or "").upper()
    cols = set(probe.columns)
    target = rule.target_column
    if kind not in ROW_RULES + ("UNIQUE",):
        return CompiledRule(rule, error=f"unknown check type {rule.check_type!r}")
    if kind == "CUSTOM_SQL":
        text = rule.check_expression or ""
        try:
            with _quiet_analysis():
                cond = F.expr(text)
                dtype = probe.select(cond.alias("v")).schema["v"].dataType
        except (AnalysisException, ParseException, PySparkException) as exc:
            return CompiledRule(rule, error=str(exc).splitlines()[0])
        if not isinstance(dtype, T.BooleanType):
            return CompiledRule(rule, error="expression is not a predicate")
        used = _referenced(probe, cond, text)
        return CompiledRule(rule, columns=tuple(used), condition=cond)
    if not target or target not in cols:
        return CompiledRule(rule, columns=(target or "",), error=f"column {target!r} not found")
    c = q(target)
    if kind == "NOT_NULL":
        return CompiledRule(rule, (target,), c.isNull())
    if kind == "UNIQUE":
        return CompiledRule(rule, (target,), unique_column=target)
    if kind == "IS_IN_SET":
        try:
            cond = in_set_violation(c, rule.check_expression or "", ignore_case)
            probe.select(cond)
        except (AnalysisException, ParseException, PySparkException) as exc:
            return CompiledRule(rule, error=str(exc).splitlines()[0])
        return CompiledRule(rule, (target,), cond)
    return CompiledRule(rule, (target,), pattern_violation(c, rule.check_expression or ""))


def _referenced(probe: DataFrame, cond: Column, text: str) -> list[str]:
    """Staged columns an expression names (identifiers outside string
    literals, matched without regard to case as Spark resolves them)."""
    del cond
    bare = re.sub(r"'(?:[^']|'')*'", " ", text)
    tokens = {t.strip("`").lower() for t in re.findall(r"`(?:[^`]|``)+`|[A-Za-z_][A-Za-z0-9_]*", bare)}
    return [c for c in probe.columns if c.lower() in tokens]


def probe_frame(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """An empty frame with every staged column as STRING, for analysis only."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in dict.fromkeys(columns)])
    return spark.createDataFrame([], schema)


def active_rules_for(rules: Sequence[QualityRule], table: str) -> list[QualityRule]:
    return sorted(
        (r for r in rules if r.is_active and r.target_table == table), key=lambda r: r.rule_id
    )


def evaluate(
    runs: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    compiled: Sequence[CompiledRule],
    names_col: str = "names",
) -> DataFrame:
    """Rule results for every run.

    ``runs`` has one row per run: ``keys`` plus ``names_col``, the staged
    column names of that run (a run without data rows still gets results).
    ``rows`` has ``keys`` plus a STRING column per staged column.  Returns
    ``keys`` + rule_id, status, rows_failed, error_message.
    """
    keys = list(keys)
    row_rules = [c for c in compiled if c.condition is not None]
    uniq = [c for c in compiled if c.unique_column is not None]
    per_run = runs.select(*keys, names_col)
    if row_rules:
        aggs = [F.count_if(c.condition).alias(f"_n{c.rule_id}") for c in row_rules]
        counts = rows.groupBy(*keys).agg(*aggs)
        per_run = per_run.join(counts, keys, "left")
    if uniq:
        pairs = F.array(*[F.struct(F.lit(c.rule_id).alias("rid"), q(c.unique_column).alias("v")) for c in uniq])
        dup = (
            rows.select(*keys, F.inline(pairs))
            .groupBy(*keys, "rid", "v").count()
            .where("count > 1")
            .groupBy(*keys).pivot("rid", [c.rule_id for c in uniq]).count()
        )
        dup = dup.select(*keys, *[F.col(str(c.rule_id)).alias(f"_n{c.rule_id}") for c in uniq])
        per_run = per_run.join(dup, keys, "left")
    structs = []
    for c in compiled:
        if c.error is not None:
            status, n, msg = F.lit("ERROR"), F.lit(0).cast("bigint"), F.lit(c.error)
        else:
            present = F.lit(True)
            for col in c.columns:
                present = present & F.array_contains(F.col(names_col), col)
            cnt = F.coalesce(F.col(f"_n{c.rule_id}"), F.lit(0)).cast("bigint")
            status = F.when(~present, "ERROR").when(cnt > 0, "FAIL").otherwise("PASS")
            n = F.when(present, cnt).otherwise(F.lit(0).cast("bigint"))
            missing = ", ".join(c.columns)
            msg = F.when(~present, F.lit(f"column not found: {missing}")).otherwise(F.lit(None).cast("string"))
        structs.append(
            F.struct(
                F.lit(c.rule_id).cast("int").alias("rule_id"),
                status.alias("status"),
                n.alias("rows_failed"),
                msg.alias("error_message"),
            )
        )
    if not structs:
        return runs.sparkSession.createDataFrame([], runs.select(*keys).schema.add("rule_id", "int").add("status", "string").add("rows_failed", "bigint").add("error_message", "string"))
    return per_run.select(*keys, F.inline(F.array(*structs)))


def with_severity(results: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Attach each rule's severity (rules are configuration: broadcast)."""
    spark = results.sparkSession
    sev = spark.createDataFrame(
        [(int(r.rule_id), r.severity) for r in rules], "rule_id INT, severity STRING"
    )
    return results.join(F.broadcast(sev), "rule_id", "left")


def gate(results: DataFrame, rules: Sequence[QualityRule], keys: Sequence[str]) -> DataFrame:
    """Per run: failed_critical (FAIL-severity rules with status FAIL),
    total_failing_rows (their failing-row sum) and gate_open."""
    r = with_severity(results, rules)
    crit = (F.col("severity") == "FAIL") & (F.col("status") == "FAIL")
    out = r.groupBy(*keys).agg(
        F.count_if(crit).cast("int").alias("failed_critical"),
        F.coalesce(F.sum(F.when(crit, F.col("rows_failed"))), F.lit(0)).cast("bigint").alias("total_failing_rows"),
    )
    return out.withColumn("gate_open", F.col("failed_critical") == 0)


class GateClosed(RuntimeError):
    """Raised before any destination write when a run fails its gate."""


def require_open(run: Row) -> None:
    """Raise GateClosed unless the run's row of :func:`gate` lets it load."""
    if not run.gate_open:
        raise GateClosed(f"quality gate closed: {run.failed_critical} critical rule(s), {run.total_failing_rows} failing row(s)")
