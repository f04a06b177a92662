"""Backfill of every configured import, and custom parsers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators.parsers import FILE_FUNCTIONS, parse_with
from tidepool.operators.quality import q
from tidepool.operators.staging import run_id_for
from tidepool.plans.landing import Landing, is_zip, mapped_names, parse_import_files
from tidepool.plans.rules import gate_for_runs, materialized_results
from tidepool.session import materialize, scratch_path
from tidepool.sources import delimited as D
from tidepool.sources.workbooks import workbook_records
from tidepool.functions.headers import spaces_to_underscores

RUN_KEYS = ["drop_id", "import_name"]
BATCH_WINDOW_SECONDS = 120
CLOCK_SKEW_SECONDS = 5


def _non_empty():
    return F.col("content").isNotNull() & (F.length("content") > 0)


def import_records(landing: Landing, names) -> DataFrame:
    """Records of every matching non-empty file of the given file imports,
    through the import's parser (registered name) or the delimited reader,
    renamed by its mapping."""
    parts = []
    plain = []
    for n in names:
        spec = landing.specs[n]
        if spec.parser_function:
            drops = landing.matched([n]).where(_non_empty())
            recs = parse_with(spec.parser_function, landing, spec, drops).where("error IS NULL")
            recs = recs.withColumn("names", mapped_names(F.col("names"), F.col("import_name"), landing.renames_map(landing.specs)))
            parts.append(recs.select("import_name", "drop_id", "modified_at", "names", "record_no", "fields"))
        else:
            plain.append(n)
    if plain:
        matched = landing.matched(plain).where(_non_empty())
        drops = matched.where(D.extension_of(F.col("path")).isin("csv", "xlsx", "psv", "txt") & ~is_zip(F.col("content")))
        recs = parse_import_files(landing, drops, keep=("import_name", "drop_id", "modified_at"))
        parts.append(recs.select("import_name", "drop_id", "modified_at", "names", "record_no", "fields"))
        books = matched.where((D.extension_of(F.col("path")) == "xlsx") & is_zip(F.col("content")))
        wb = workbook_records(books, keep=("drop_id", "import_name", "modified_at"))
        renames = {n: landing.specs[n].mapping.header_renames() for n in plain}
        wb = wb.withColumn("names", mapped_names(F.col("names"), F.col("import_name"), renames))
        parts.append(wb.select("import_name", "drop_id", "modified_at", "names", "record_no", "fields"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def custom_parser(spark: SparkSession, base_dir: str) -> DataFrame:
    """The files of every import that names a parser, as that function reads
    them: one row per record and column, and one with the ``error`` for each file
    on which the function failed."""
    landing = Landing(spark, base_dir)
    specs = [s for s in landing.specs.values() if s.parser_function and s.monitored_directory]
    parsed = [parse_with(s.parser_function, landing, s, landing.matched([s.import_name]).where(_non_empty())) for s in specs]
    if not parsed:
        return spark.createDataFrame([], "import_name STRING, drop_id BIGINT, record_no INT, column_name STRING, value STRING, error STRING")
    records = reduce(DataFrame.unionByName, parsed)
    names = mapped_names(F.col("names"), F.col("import_name"), landing.renames_map(landing.specs))
    cells = F.transform(names, lambda name, i: F.struct(name.alias("column_name"), F.get("fields", i).alias("value")))
    return records.select("import_name", "drop_id", "record_no", "error", F.inline_outer(cells)).select("import_name", "drop_id", "record_no", "column_name", "value", "error")


def load_modes(landing: Landing, runs: DataFrame) -> DataFrame:
    """Mode of every run by the load-mode rules (first match wins): a
    dependent import appends; an inactive import with a switch target
    appends, other inactive imports are skipped; ``append`` appends;
    ``replace`` truncates unless the destination was loaded less than 120 s
    (and not more than 5 s in the future) before; unknown methods append.
    A feed switch deactivates its source after the source's first
    successful load and activates the target from then on."""
    specs = landing.specs
    first_ok = {
        r.import_name: r.first for r in
        runs.where("gate_open").groupBy("import_name").agg(F.min("drop_id").alias("first")).collect()
    }
    switch_at = {}
    for s in specs.values():
        if s.switch_to and s.import_name in first_ok:
            switch_at[s.import_name] = ("off_after", first_ok[s.import_name])
            switch_at[s.switch_to] = ("on_after", first_ok[s.import_name])
    cases = []
    for s in specs.values():
        active = F.lit(s.is_active)
        if s.import_name in switch_at:
            kind, at = switch_at[s.import_name]
            active = (F.col("drop_id") <= F.lit(at)) if kind == "off_after" else (F.col("drop_id") > F.lit(at))
        method = s.load_method
        if s.depends_on:
            mode = F.lit("append")
        elif s.switch_to:
            mode = F.when(active, F.lit("replace" if method == "replace" else "append")).otherwise(F.lit("skip"))
        else:
            base = "replace" if method == "replace" else "append"
            mode = F.when(active, F.lit(base)).otherwise(F.lit("skip"))
        cases.append((s.import_name, mode))
    expr = F.lit("append")
    for name, mode in reversed(cases):
        expr = F.when(F.col("import_name") == name, mode).otherwise(expr)
    return runs.withColumn("method_mode", expr)


def _write_destinations(rows: DataFrame, dests, cols_of, keys_of, path: str) -> DataFrame:
    """Final rows of several destinations in one write, keyed appends
    deduplicated (the rows of the first load carrying a key win; a
    truncating load keeps all its rows).  Returns retained rows per run."""
    cols = sorted(set().union(*[cols_of[d] for d in dests]))
    wide_rows = rows.select(
        "destination", "import_name", "drop_id", "record_no", "mode",
        *[D.pick(F.col("names"), F.col("fields"), c).alias(c) for c in cols],
        F.col("modified_at").cast("timestamp_ntz").alias("load_timestamp"),
    )
    key = F.lit(None).cast("string")
    key_null = F.lit(True)
    for dest in dests:
        ks = [k for k in keys_of.get(dest, []) if k in cols_of[dest]]
        if not ks:
            continue
        here = F.col("destination") == dest
        key = F.when(here, F.to_json(F.array(*[q(k) for k in ks]))).otherwise(key)
        key_null = F.when(here, reduce(lambda a, b: a | b, [q(k).isNull() for k in ks])).otherwise(key_null)
    # Rows without a whole key match nothing; a text of their own spreads them over the tasks of the join.
    alone = F.concat_ws("-", "drop_id", "record_no")
    wide_rows = wide_rows.withColumn("_key", F.when(key_null, alone).otherwise(key)).withColumn("_knull", key_null)
    first = wide_rows.where(~F.col("_knull")).groupBy("destination", "_key").agg(F.min("drop_id").alias("_first"))
    kept = wide_rows.join(first, ["destination", "_key"], "left").where(
        (F.col("mode") == "truncate") | F.col("_knull") | (F.col("drop_id") == F.col("_first"))
    )
    out = kept.select(
        "destination", *[q(c).alias(spaces_to_underscores(c)) for c in cols], "load_timestamp", "import_name", "drop_id",
        run_id_for(F.col("import_name"), F.col("drop_id")).alias("run_id"),
    )
    # One folder per destination, in files of even size: a folder per run would
    # mean as many files as runs times tasks.
    out.hint("rebalance", "destination").write.mode("overwrite").partitionBy("destination").parquet(path)
    written = rows.sparkSession.read.parquet(path)
    return written.groupBy("import_name", "drop_id").agg(F.count(F.lit(1)).alias("rows_retained"))


def replay_all_imports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill: every matching file of every file import is one run, in
    arrival order, through its gate, load mode, switch and deduplication.
    Final destinations are written once each; returns one row per run."""
    landing = Landing(spark, base_dir)
    names = sorted(
        s.import_name for s in landing.specs.values()
        if s.monitored_directory and (not s.parser_function or s.parser_function in FILE_FUNCTIONS)
    )
    # Parsed once and kept: every later pass reads the materialised runs.
    root = scratch_path(spark, "replay_all_imports")
    recs = materialize(import_records(landing, names), f"{root}/_work/records")
    runs_meta = recs.groupBy("import_name", "drop_id").agg(F.first("modified_at").alias("modified_at"), F.first("names").alias("names"))
    runs_meta = materialize(runs_meta, f"{root}/_work/runs")
    results = materialized_results(landing, runs_meta, recs, RUN_KEYS, scratch_path(spark, "replay") + "/rules")
    gate = gate_for_runs(landing, runs_meta, results, RUN_KEYS)
    runs = materialize(runs_meta.join(gate, RUN_KEYS, "left"), f"{root}/_work/gated_runs")
    runs = load_modes(landing, runs)
    dest_of = {s.import_name: s.destinations[0] for s in landing.specs.values()}
    dmap = F.create_map(*[F.lit(x) for kv in dest_of.items() for x in kv])
    runs = runs.withColumn("destination", F.element_at(dmap, F.col("import_name")))
    loads = runs.where(F.col("gate_open") & (F.col("method_mode") != "skip"))
    w = Window.partitionBy("destination").orderBy("drop_id")
    prev = F.lag("modified_at").over(w)
    age = (F.unix_micros(F.col("modified_at").cast("timestamp")) - F.unix_micros(prev.cast("timestamp"))) / 1e6
    within = prev.isNotNull() & (age < BATCH_WINDOW_SECONDS) & (age >= -CLOCK_SKEW_SECONDS)
    loads = loads.withColumn(
        "mode", F.when((F.col("method_mode") == "replace") & ~within, "truncate").otherwise("append")
    )
    last_trunc = F.max(F.when(F.col("mode") == "truncate", F.col("drop_id"))).over(Window.partitionBy("destination"))
    loads = loads.withColumn("retained", last_trunc.isNull() | (F.col("drop_id") >= last_trunc))
    loads = materialize(loads, f"{root}/_work/loads")
    kept_runs = loads.where("retained").select("import_name", "drop_id", "destination", "mode")
    rows = recs.join(kept_runs, ["import_name", "drop_id"])
    headers = rows.select("destination", "names").distinct()
    names = headers.select("destination", F.explode("names").alias("n")).distinct().collect()
    cols_of: dict[str, set] = {}
    for r in names:
        cols_of.setdefault(r.destination, set()).add(r.n)
    keys_of: dict[str, list] = {}
    for r in kept_runs.select("destination", "import_name").distinct().collect():
        for k in landing.specs[r.import_name].dedup_keys:
            keys_of.setdefault(r.destination, [])
            if k not in keys_of[r.destination]:
                keys_of[r.destination].append(k)
    # Spark resolves names without regard to case: destinations whose
    # columns differ only in case are written in separate jobs.
    groups: list[tuple[dict, list]] = []
    for dest in sorted(cols_of):
        for seen, members in groups:
            if all(seen.get(c.lower(), c) == c for c in cols_of[dest]):
                seen.update({c.lower(): c for c in cols_of[dest]})
                members.append(dest)
                break
        else:
            groups.append(({c.lower(): c for c in cols_of[dest]}, [dest]))
    counts = None
    for i, (_, dests) in enumerate(groups):
        part = _write_destinations(rows.where(F.col("destination").isin(dests)), dests, cols_of, keys_of, f"{root}/destinations_{i}")
        counts = part if counts is None else counts.unionByName(part)
    if counts is None:
        counts = spark.createDataFrame([], "import_name STRING, drop_id BIGINT, rows_retained BIGINT")
    summary = runs.join(loads.select(*RUN_KEYS, "mode", "retained"), RUN_KEYS, "left")
    summary = summary.join(counts, RUN_KEYS, "left")
    status = F.when(F.col("method_mode") == "skip", "SKIPPED").when(F.col("gate_open"), "SUCCESS").otherwise("FAILURE")
    return summary.select(
        "import_name", "drop_id", "destination", status.alias("status"), F.coalesce("mode", F.lit("none")).alias("mode"),
        F.coalesce("retained", F.lit(False)).alias("retained"),
        F.coalesce("rows_retained", F.lit(0)).cast("bigint").alias("rows_retained"),
    )
