"""Missing-value tokens of exported files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The tokens a pandas CSV reader treats as missing by default; matched exactly
# (case-sensitive, no trimming).  'none' is deliberately not among them.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def normalize_null(c: Column) -> Column:
    """NULL when the value is one of NULL_TOKENS, else the value unchanged."""
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def normalize_null_sql(name: str) -> str:
    """The same rule as a SQL lambda body over variable ``name``."""
    toks = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    return f"CASE WHEN {name} IN ({toks}) THEN CAST(NULL AS STRING) ELSE {name} END"
