"""Jobs that value records at the rates valid on their day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.typing import parse_ts
from tidepool.operators.asof import number, valid_on_day
from tidepool.plans.budget_jobs import budget_import
from tidepool.plans.landing import Landing, parse_import_files, wide
from tidepool.sources import jsondocs as J


def exchange_rates(landing: Landing, import_name: str = "fx_rates_api") -> DataFrame:
    """Units of each currency per US dollar by ``day``: the rate fetched last
    counts, of equals the last record of the greatest payload."""
    path = landing.specs[import_name].scraper.get("json_path", "")
    answers = landing.table("api_payloads").where((F.col("source_name") == import_name) & (F.col("status_code") == 200))
    records = answers.select("payload_id", "fetched_at", F.posexplode(J.records_at_path(F.col("body"), path)).alias("no", "v"))
    date, rate = J.field(F.col("v"), "rate_date", "string"), J.field(F.col("v"), "rate", "variant")
    rates = records.select(
        "fetched_at", "payload_id", "no", currency_code(J.field(F.col("v"), "currency", "string")).alias("currency"),
        F.when(date.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"), parse_ts(date)).cast("date").alias("day"),
        F.when(F.schema_of_variant(rate) != "BOOLEAN", number(J.field(F.col("v"), "rate", "string"))).alias("rate"),
    )
    rates = rates.where(F.col("currency").isNotNull() & F.col("day").isNotNull() & (F.col("rate") > 0))
    last = F.max(F.struct("fetched_at", "payload_id", "no", "rate")).alias("last")
    return rates.groupBy("currency", "day").agg(last).select("currency", "day", "last.rate")


def currency_code(currency: Column) -> Column:
    return F.upper(F.trim(currency))


def ledger_dollars(landing: Landing, **groups: Column) -> DataFrame:
    """The ledger by ``groups``: its ``rows``, those ``unconverted`` for want of a
    currency or a rate, and ``amount_usd``, NULL where nothing was converted.

    Amounts are added up by currency and day first, so that the rates meet a few
    sums and not the ledger's rows.
    """
    ledger = landing.table("gl_postings").select(
        *[c.alias(name) for name, c in groups.items()], "amount",
        currency_code(F.col("currency")).alias("currency"), F.to_date("posting_date").alias("day"),
    )
    sums = ledger.groupBy(*groups, "currency", "day").agg(F.count("*").alias("rows"), F.count("amount").alias("amounts"), F.sum("amount").alias("amount"))
    valued = valid_on_day(sums, exchange_rates(landing), "currency", "day", "rate")
    rate = F.when(F.col("currency") == "USD", F.lit(1.0)).otherwise(F.col("rate"))
    return valued.groupBy(*groups).agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(rate.isNull(), F.col("amounts")).otherwise(0)).alias("unconverted"),
        F.sum(F.col("amount") / rate).alias("amount_usd"),
    )


def ledger_in_usd(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger in US dollars by month and business unit."""
    return ledger_dollars(Landing(spark, base_dir), month=F.trunc("posting_date", "month"), business_unit=F.col("business_unit"))


def budget_vs_actual(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded budget against the ledger in US dollars, by fiscal period (July is
    period 1), business unit and account."""
    fiscal = F.add_months(F.trunc("posting_date", "month"), 6)
    ledger = ledger_dollars(Landing(spark, base_dir), fiscal_year=F.year(fiscal), period=F.month(fiscal), business_unit=F.col("business_unit"), account=F.col("account"))
    keys = ["fiscal_year", "period", "business_unit", "account"]
    actual = ledger.where("amount_usd is not null").select(*keys, F.lit(None).cast("double").alias("budget_usd"), F.col("amount_usd").alias("actual_usd"))
    whole = lambda name: number(F.col(name)).cast("int")
    budget = budget_import(spark, base_dir).select(
        whole("FiscalYear").alias("fiscal_year"), whole("Period").alias("period"), F.col("BusinessUnit").alias("business_unit"), F.col("Account").alias("account"),
        number(F.col("BudgetAmt")).alias("budget_usd"), F.lit(None).cast("double").alias("actual_usd"),
    )
    both = budget.unionByName(actual).groupBy(*keys).agg(F.sum("budget_usd").alias("budget_usd"), F.sum("actual_usd").alias("actual_usd"))
    return both.withColumn("variance_usd", F.coalesce("actual_usd", F.lit(0.0)) - F.coalesce("budget_usd", F.lit(0.0)))


def labor_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Timesheet hours at the pay rate valid when they were submitted, by
    employee and month.  A timesheet entry sent again counts once."""
    landing = Landing(spark, base_dir)
    read = lambda name, columns: wide(parse_import_files(landing, landing.matched([name]).where(F.length("content") > 0)), ["drop_id", "record_no"], columns)
    entries = read("timesheets", ["UniqueId", "EmplID", "SubmitDate", "Hours"])
    first = entries.where("UniqueId is not null").groupBy("UniqueId").agg(F.min(F.struct("drop_id", "record_no", "EmplID", "SubmitDate", "Hours")).alias("e"))
    columns = ["EmplID", "SubmitDate", "Hours"]
    entries = first.select(*[f"e.{c}" for c in columns]).union(entries.where("UniqueId is null").select(*columns))
    submitted = F.when(F.length("SubmitDate") == 19, parse_ts(F.col("SubmitDate"))).cast("date")
    entries = entries.select("EmplID", submitted.alias("day"), number(F.col("Hours")).alias("hours"))

    rates = read("comp_rates", ["ID", "EffDate", "CompRate"])
    effective = F.when(F.length("EffDate") == 10, parse_ts(F.col("EffDate"))).cast("date")
    rates = rates.select("drop_id", "record_no", F.col("ID").alias("EmplID"), effective.alias("day"), number(F.col("CompRate")).alias("rate")).dropna()
    rates = rates.groupBy("EmplID", "day").agg(F.max(F.struct("drop_id", "record_no", "rate")).alias("last")).select("EmplID", "day", "last.rate")
    priced = valid_on_day(entries, rates, "EmplID", "day", "rate")
    return priced.groupBy("EmplID", F.trunc("day", "month").alias("month")).agg(
        F.sum("hours").alias("hours"), F.sum(F.col("hours") * F.col("rate")).alias("cost"),
        F.count_if(F.col("hours").isNotNull() & F.col("rate").isNull()).alias("unpriced"),
    )


# Reference SQL (DuckDB, input tables as views) stating what a job above returns.

LEDGER_IN_USD_SQL = """
WITH answers AS (
  SELECT payload_id, fetched_at, json_extract(body, '$.data.results') AS found FROM api_payloads
  WHERE source_name = 'fx_rates_api' AND status_code = 200 AND json_valid(body)),
records AS (
  SELECT payload_id, fetched_at, unnest(CASE WHEN json_type(found) = 'ARRAY' THEN json_extract(found, '$[*]') ELSE [found] END) AS r,
         generate_subscripts(CASE WHEN json_type(found) = 'ARRAY' THEN json_extract(found, '$[*]') ELSE [found] END, 1) AS no FROM answers),
rates AS (
  SELECT upper(trim(r->>'currency')) AS currency, try_cast(r->>'rate_date' AS DATE) AS day, try_cast(r->>'rate' AS DOUBLE) AS rate
  FROM records WHERE regexp_full_match(r->>'rate_date', '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(r->>'rate' AS DOUBLE) > 0
  QUALIFY row_number() OVER (PARTITION BY currency, day ORDER BY fetched_at DESC, payload_id DESC, no DESC) = 1),
ledger AS (SELECT *, upper(trim(currency)) AS code, posting_date::DATE AS day FROM gl_postings),
valued AS (
  SELECT l.*, CASE WHEN l.code = 'USD' THEN 1 ELSE r.rate END AS valid
  FROM ledger l ASOF LEFT JOIN rates r ON l.code = r.currency AND l.day >= r.day)
SELECT date_trunc('month', day)::DATE AS month, business_unit, count(*) AS rows,
       count(*) FILTER (WHERE amount IS NOT NULL AND valid IS NULL) AS unconverted, sum(amount / valid) AS amount_usd
FROM valued GROUP BY ALL
"""
