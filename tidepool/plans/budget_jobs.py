"""Budget files, loaded over as many sessions as it takes."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.audit import save_results
from tidepool.operators.load import Destination
from tidepool.operators.lookup import apply_lookup_rules
from tidepool.operators.sequence import running_max_before
from tidepool.operators.staging import run_id_for
from tidepool.operators.store import LoadStore
from tidepool.plans.landing import Landing, parse_once, wide, with_run_id
from tidepool.plans.rules import gate_for_runs, materialized_results
from tidepool.session import materialize, scratch_path

RUN_KEYS = ["import_name", "drop_id"]
BURST_SECONDS = 120  # a load so soon after the last one adds to it


def new_files(landing: Landing, store: LoadStore, import_name: str) -> tuple[DataFrame, tuple]:
    """Files listed since the last session that a file-time cursor lets in,
    and how far the listing now goes."""
    last, cursor = store.progress(import_name)
    listed = landing.matched([import_name]).select(*RUN_KEYS, "modified_at").where(F.col("drop_id") > last)
    before = F.greatest(F.col("_before"), F.lit(cursor).cast("timestamp_ntz"))
    listed = running_max_before(listed, ["import_name"], "drop_id", "modified_at", "_before").select("*", (before.isNull() | (F.col("modified_at") > before)).alias("changed"))
    listed = materialize(listed, scratch_path(landing.spark, "listed"))
    return listed.where("changed").select(*RUN_KEYS, "modified_at"), tuple(listed.agg(F.max("drop_id"), F.max("modified_at")).first())


def load_replacing(landing: Landing, store: LoadStore, import_name: str) -> Destination:
    """Load all new files of an import whose files replace what is there.

    Each file is a run at its file time: parsed, renamed, gaps filled by the
    lookup rules, staged, checked and, if its gate is open, loaded.  A run
    replaces the destination, header-only files included, unless the newest rows
    there are less than two minutes older; then it adds to them.  What run after
    run would leave is worked out at once: only the runs from the last replacing
    one on are written.  Runs that loaded leave the staging table; failed ones
    stay there.  A session that dies is repeated by the next one without harm.
    """
    start = datetime.now(timezone.utc).replace(tzinfo=None)
    spec, work = landing.specs[import_name], scratch_path(landing.spark, import_name)
    columns = list(dict.fromkeys(dst for _, dst in spec.mapping.pairs))
    destination = store.destination(spec.destinations[0], columns)
    changed, (last, cursor) = new_files(landing, store, import_name)
    if last is None:
        return destination

    files = landing.matched([import_name]).join(changed, [*RUN_KEYS, "modified_at"], "left_semi")
    headers, records = parse_once(landing, files.where(F.length("content") > 0), f"{work}/parsed", keep=(*RUN_KEYS, "modified_at"))
    batch = wide(records, [*RUN_KEYS, "modified_at", "record_no"], columns)
    batch = with_run_id(apply_lookup_rules(batch, landing.lookups, spec.staging_table, landing.table))
    staging = store.staging(spec.staging_table, batch.schema)
    staging.stage(batch)
    staged = staging.read().join(changed.select(run_id_for(F.col("import_name"), F.col("drop_id")).alias("run_id")), "run_id", "left_semi")

    results = materialized_results(landing, headers, None, RUN_KEYS, f"{work}/rules", staged=staged)
    save_results(with_run_id(results), store.results_path, start)
    sizes = staged.groupBy(*RUN_KEYS).agg(F.count("*").alias("rows"))
    runs = with_run_id(changed.join(gate_for_runs(landing, headers, results, RUN_KEYS), RUN_KEYS, "left").join(sizes, RUN_KEYS, "left"))
    runs = materialize(runs.fillna(0, "rows"), f"{work}/runs")

    passed = runs.where("gate_open")
    others = destination.read(with_run_id=True).join(passed, "run_id", "left_anti")  # without leftovers of a session that died
    newest = others.agg(F.max("load_timestamp")).first()[0]
    filled = passed.withColumn("_filled_at", F.when(F.col("rows") > 0, F.col("modified_at")))
    before = F.greatest(F.col("_before"), F.lit(newest).cast("timestamp_ntz"))
    replaces = before.isNull() | (F.col("modified_at") >= before + F.expr(f"INTERVAL {BURST_SECONDS} SECONDS"))
    replacing = running_max_before(filled, ["import_name"], "drop_id", "_filled_at", "_before").where(replaces)
    first = replacing.agg(F.max("drop_id")).first()[0]
    rows = staged.join(passed.where(F.col("drop_id") >= (first or 0)).select("run_id"), "run_id", "left_semi").withColumnRenamed("modified_at", "load_timestamp")
    if first is None:
        destination.append_runs(rows)
    else:
        destination.replace_runs(rows)

    message = F.when(F.col("gate_open").isNull(), "empty file").when(~F.col("gate_open"), "quality gate closed")
    store.log_runs(spec, runs.withColumn("message", message), start)
    store.advance(import_name, last, cursor)
    for run in passed.select("run_id").toLocalIterator():
        staging.purge(run.run_id)
    return destination


def budget_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loaded budget, its missing account descriptions filled from the chart
    of accounts.  To go on in later sessions, call :func:`load_replacing` with a
    store in a folder of your own."""
    store = LoadStore(spark, scratch_path(spark, "budget"))
    return load_replacing(Landing(spark, base_dir), store, "gl_budget").read()
