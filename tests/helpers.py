"""Comparing Spark results with DuckDB reference SQL."""

import math
import os

import duckdb

TABLES = (
    "import_specs quality_rules lookup_rules analytics_specs account_codes file_drops gl_postings run_log "
    "fetched_pages api_payloads document_cells embeddings"
).split()


def duck(base_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df_rows, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df_rows), key=repr)


def assert_same(spark_df, con, sql, columns=None):
    columns = columns or spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    exp = rows_of([dict(zip(names, r)) for r in res.fetchall()], columns)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for a, b in zip(got, exp):
        assert a == b, f"{a} != {b}"
