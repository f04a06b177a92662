"""Jobs that measure, profile and summarise the loaded ledger."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.render import sql_literal
from tidepool.functions.text import coerce_latin1
from tidepool.operators import reports as R
from tidepool.operators.load import load_freshness as freshness
from tidepool.operators.lookup import unique_lookup
from tidepool.operators.quality import q
from tidepool.session import scratch_path
from tidepool.tables import read_table

# Currencies the ledger accepts.
ALLOWED_CURRENCIES = "'USD','EUR','GBP','CAD','MXN','AUD','JPY'"
# Violation expressions monitored on the ledger (each true for a bad row).
LEDGER_VIOLATIONS = (
    "amount < 0",
    "abs(amount) > 100000",
    "load_timestamp < posting_date",
    "currency IS NULL AND amount IS NOT NULL",
)
# LIKE checks on ledger codes.
LEDGER_PATTERNS = (("dept_id", "D____"), ("vendor_id", "%[0-9]"), ("account", "0[1-4]%"))
# Key-like columns whose values should not repeat.
UNIQUE_CANDIDATES = ("journal_id", "vendor_id", "dept_id")
# Freshness is reported against this reference time.
FRESHNESS_NOW = datetime(2026, 7, 1)


def ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loaded ledger table of a deployment."""
    return read_table(spark, base_dir, "gl_postings")


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL count of every ledger column."""
    return R.null_counts(ledger(spark, base_dir))


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplicated values of key-like ledger columns."""
    return R.duplicated_values(ledger(spark, base_dir), UNIQUE_CANDIDATES)


def check_in_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with a currency outside the allowed list: exact, ignoring case
    and trailing spaces, and with a NULL in the list."""
    return R.in_set_counts(
        ledger(spark, base_dir),
        "currency",
        {
            "exact": (ALLOWED_CURRENCIES, False),
            "ignore_case": (ALLOWED_CURRENCIES, True),
            "with_null": (ALLOWED_CURRENCIES + ",NULL", False),
        },
    )


def check_predicate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows where each monitored violation expression is true."""
    return R.predicate_counts(ledger(spark, base_dir), LEDGER_VIOLATIONS)


def check_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-NULL ledger codes that do not match their LIKE pattern (classes included)."""
    return R.pattern_counts(ledger(spark, base_dir), LEDGER_PATTERNS)


def load_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """When the ledger was last loaded and how many whole seconds ago."""
    return freshness(ledger(spark, base_dir), FRESHNESS_NOW)


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count, NULL count and distinct estimate of every ledger column."""
    return R.profile_columns(ledger(spark, base_dir))


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five most recently loaded rows, repeatable."""
    g = ledger(spark, base_dir)
    first = ["journal_id", "journal_line", "amount"]
    order = [F.col("load_timestamp").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in first]
    order += [F.col(c).asc_nulls_first() for c in g.columns if c not in first and c != "load_timestamp"]
    out = R.ordered_head(g, order, 5)
    return out.select("rank", *g.columns)


def latest_rows(spark: SparkSession, base_dir: str, n: int = 50_000) -> DataFrame:
    """The last ``n`` rows by posting date, as model input."""
    g = ledger(spark, base_dir)
    lead = ["posting_date", "journal_id", "journal_line", "load_timestamp"]
    order = [F.col(c).desc_nulls_last() for c in lead]
    order += [F.col(c).asc_nulls_first() for c in g.columns if c not in lead]
    return R.ordered_head(R.newest_days(g, "posting_date", n), order, n).select("rank", *g.columns)


def coerce_latin1_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger descriptions made to fit a Latin-1 target (characters above U+00FF become '?')."""
    g = ledger(spark, base_dir)
    return g.select("journal_id", "journal_line", "line_descr", coerce_latin1(F.col("line_descr")).alias("coerced"))


def insert_lines(df: DataFrame, table: str) -> DataFrame:
    """One INSERT statement per row, values quoted as N'...' or NULL."""
    cols = ", ".join(f"[{c}]" for c in df.columns)
    vals = F.concat_ws(", ", *[sql_literal(q(f.name), f.dataType) for f in df.schema.fields])
    return df.select(F.concat(F.lit(f"INSERT INTO [{table}] ({cols}) VALUES ("), vals, F.lit(");")).alias("line"))


def export_insert_script(spark: SparkSession, base_dir: str) -> DataFrame:
    """Back up the ledger as INSERT statements, written as a text file."""
    lines = insert_lines(ledger(spark, base_dir), "gl_postings")
    lines.write.mode("overwrite").text(scratch_path(spark, "export_insert_script") + "/gl_postings.sql")
    return lines


def destination_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys held by several rows: row count and distinct row versions."""
    g = ledger(spark, base_dir).where(F.col("journal_id").isNotNull() & F.col("journal_line").isNotNull())
    versions = g.groupBy(*g.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy("journal_id", "journal_line").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("versions")
    )
    return per_key.where("rows > 1")


def amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of amounts per business unit."""
    return R.quantiles_per_group(ledger(spark, base_dir), "business_unit", "amount", [0.5, 0.95], ["p50", "p95"])


def distinct_vendors_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct vendors posted to per month and business unit (estimated, exact when small)."""
    g = ledger(spark, base_dir).withColumn("month", R.month_start(F.col("posting_date")))
    return R.distinct_per_group(g, ["month", "business_unit"], "vendor_id", "vendors")


def gl_period_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and amount per month, business unit and account category."""
    g = ledger(spark, base_dir)
    codes = unique_lookup(read_table(spark, base_dir, "account_codes"), "account", ["category"])
    j = g.join(codes, g["account"] == codes["account"], "left").drop(codes["account"])
    return j.groupBy(R.month_start(F.col("posting_date")).alias("month"), "business_unit", "category").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.sum("amount").cast("double").alias("amount_total")
    )


def scan_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """A SQL query over a catalog view of the ledger as a batch source."""
    ledger(spark, base_dir).createOrReplaceTempView("gl_postings")
    return spark.sql(
        "SELECT journal_id, journal_line, amount, load_timestamp FROM gl_postings WHERE currency = 'USD'"
    )


# Reference SQL (DuckDB, input tables as views) stating what the jobs above return.

CHECK_NOT_NULL_SQL = """
SELECT column_name, rows_failed FROM (
  SELECT count(*) FILTER (WHERE journal_id IS NULL) AS journal_id,
         count(*) FILTER (WHERE journal_line IS NULL) AS journal_line,
         count(*) FILTER (WHERE business_unit IS NULL) AS business_unit,
         count(*) FILTER (WHERE account IS NULL) AS account,
         count(*) FILTER (WHERE dept_id IS NULL) AS dept_id,
         count(*) FILTER (WHERE vendor_id IS NULL) AS vendor_id,
         count(*) FILTER (WHERE posting_date IS NULL) AS posting_date,
         count(*) FILTER (WHERE amount IS NULL) AS amount,
         count(*) FILTER (WHERE currency IS NULL) AS currency,
         count(*) FILTER (WHERE line_descr IS NULL) AS line_descr,
         count(*) FILTER (WHERE load_timestamp IS NULL) AS load_timestamp
  FROM gl_postings) UNPIVOT (rows_failed FOR column_name IN (*))
"""

CHECK_UNIQUE_SQL = """
WITH v AS (
  SELECT 'journal_id' AS column_name, journal_id AS v FROM gl_postings
  UNION ALL SELECT 'vendor_id', vendor_id FROM gl_postings
  UNION ALL SELECT 'dept_id', dept_id FROM gl_postings),
d AS (SELECT column_name, v FROM v GROUP BY column_name, v HAVING count(*) > 1)
SELECT c.column_name, count(d.column_name) AS rows_failed
FROM (VALUES ('journal_id'), ('vendor_id'), ('dept_id')) c(column_name)
LEFT JOIN d ON d.column_name = c.column_name GROUP BY c.column_name
"""

CHECK_IN_SET_SQL = """
SELECT 'exact' AS variant, count(*) FILTER (WHERE currency NOT IN ('USD','EUR','GBP','CAD','MXN','AUD','JPY')) AS rows_failed FROM gl_postings
UNION ALL
SELECT 'ignore_case', count(*) FILTER (WHERE lower(rtrim(currency)) NOT IN ('usd','eur','gbp','cad','mxn','aud','jpy')) FROM gl_postings
UNION ALL
SELECT 'with_null', 0
"""

CHECK_PREDICATE_SQL = """
SELECT 'amount < 0' AS expression, count(*) FILTER (WHERE amount < 0) AS rows_failed FROM gl_postings
UNION ALL SELECT 'abs(amount) > 100000', count(*) FILTER (WHERE abs(amount) > 100000) FROM gl_postings
UNION ALL SELECT 'load_timestamp < posting_date', count(*) FILTER (WHERE load_timestamp < posting_date) FROM gl_postings
UNION ALL SELECT 'currency IS NULL AND amount IS NOT NULL', count(*) FILTER (WHERE currency IS NULL AND amount IS NOT NULL) FROM gl_postings
"""

CHECK_PATTERN_SQL = """
SELECT 'dept_id' AS column_name, 'D____' AS pattern,
       count(*) FILTER (WHERE dept_id IS NOT NULL AND NOT regexp_full_match(dept_id, 'D....', 's')) AS rows_failed FROM gl_postings
UNION ALL SELECT 'vendor_id', '%[0-9]',
       count(*) FILTER (WHERE vendor_id IS NOT NULL AND NOT regexp_full_match(vendor_id, '.*[0-9]', 's')) FROM gl_postings
UNION ALL SELECT 'account', '0[1-4]%',
       count(*) FILTER (WHERE account IS NOT NULL AND NOT regexp_full_match(account, '0[1-4].*', 's')) FROM gl_postings
"""

LOAD_FRESHNESS_SQL = """
SELECT max(load_timestamp) AS last_load,
       CAST(floor(epoch_us(TIMESTAMP '2026-07-01 00:00:00' - max(load_timestamp)) / 1000000) AS BIGINT) AS age_seconds
FROM gl_postings
"""

SCAN_TABLE_SQL = """
SELECT journal_id, journal_line, amount, load_timestamp FROM gl_postings WHERE currency = 'USD'
"""

DESTINATION_DUPLICATES_SQL = """
WITH v AS (
  SELECT journal_id, journal_line, count(*) AS n FROM gl_postings
  WHERE journal_id IS NOT NULL AND journal_line IS NOT NULL
  GROUP BY ALL)
SELECT journal_id, journal_line, sum(n)::BIGINT AS rows, count(*)::BIGINT AS versions
FROM (SELECT journal_id, journal_line, business_unit, account, dept_id, vendor_id, posting_date, amount,
             currency, line_descr, load_timestamp, count(*) AS n
      FROM gl_postings WHERE journal_id IS NOT NULL AND journal_line IS NOT NULL GROUP BY ALL)
GROUP BY journal_id, journal_line HAVING sum(n) > 1
"""

GL_PERIOD_SUMMARY_SQL = """
SELECT date_trunc('month', g.posting_date)::DATE AS month, g.business_unit, a.category,
       count(*)::BIGINT AS rows, sum(g.amount) AS amount_total
FROM gl_postings g LEFT JOIN account_codes a ON g.account = a.account
GROUP BY ALL
"""

PREVIEW_ROWS_SQL = """
SELECT row_number() OVER w::INT AS rank, journal_id, journal_line, business_unit, account, dept_id, vendor_id,
       posting_date, amount, currency, line_descr, load_timestamp
FROM gl_postings
WINDOW w AS (ORDER BY load_timestamp DESC NULLS LAST, journal_id ASC NULLS FIRST, journal_line ASC NULLS FIRST,
             amount ASC NULLS FIRST, business_unit ASC NULLS FIRST, account ASC NULLS FIRST, dept_id ASC NULLS FIRST,
             vendor_id ASC NULLS FIRST, posting_date ASC NULLS FIRST, currency ASC NULLS FIRST, line_descr ASC NULLS FIRST)
QUALIFY rank <= 5
"""

COERCE_LATIN1_SQL = """
SELECT journal_id, journal_line, line_descr, regexp_replace(line_descr, '[^\\x{00}-\\x{FF}]', '?', 'g') AS coerced
FROM gl_postings
"""
