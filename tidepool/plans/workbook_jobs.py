"""Workbooks loaded end to end, each as a run of its own."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.nulls import normalize_null
from tidepool.operators.audit import save_results
from tidepool.operators.load import Destination
from tidepool.operators.store import LoadStore
from tidepool.plans.landing import Landing, wide, with_run_id
from tidepool.plans.rules import gate_for_runs, materialized_results
from tidepool.session import materialize, scratch_path
from tidepool.sources.drops import match_drops, watch_table
from tidepool.sources.workbooks import dated_records

RUN_KEYS = ["import_name", "drop_id"]
NUMBER = r"^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*\z"


def day(text: Column) -> Column:
    """The day of yyyy-MM-dd or MM/dd/yyyy; NULL for any other text."""
    layouts = {"yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "MM/dd/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"}
    return F.coalesce(*[F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(layout))) for layout, shape in layouts.items()]).cast("date")


def number(text: Column) -> Column:
    """The number that a text holds; NULL for any other text."""
    return F.when(text.rlike(NUMBER), F.trim(text).try_cast("double"))


def whole_number(text: Column) -> Column:
    """A number without a fraction; NULL for any other text."""
    return F.when(number(text) == F.floor(number(text)), number(text).try_cast("int"))


CONVERSIONS: dict[T.DataType, Callable[[Column], Column]] = {
    T.StringType(): lambda text: text, T.DateType(): day, T.DoubleType(): number, T.IntegerType(): whole_number,
}
# Columns of the capital plan, with the header that each has in the workbooks.
CAPITAL_PLAN = {
    "Project": T.StructField("Project", T.StringType()),
    "Asset Class": T.StructField("Asset_Class", T.StringType()),
    "Acquired": T.StructField("Acquired", T.DateType()),
    "Cost": T.StructField("Cost", T.DoubleType()),
    "Life (yrs)": T.StructField("Life_yrs", T.IntegerType()),
    "Notes": T.StructField("Notes", T.StringType()),
}


def append_workbooks(landing: Landing, store: LoadStore, import_name: str, files: DataFrame, columns: dict[str, T.StructField]) -> Destination:
    """Append the workbooks listed since the last session to the import's destination.

    ``files`` has ``drop_id``, ``path``, ``modified_at`` and ``content``.  The
    active sheet of each is staged as text, checked by the import's rules and
    converted; what doesn't convert, missing columns and errors are NULL.  Files
    that cannot be read and runs whose gate is closed add nothing and are logged
    as failed.  Loaded runs leave the staging table.  A session that dies is
    repeated by the next one without harm, since each run replaces only itself.
    """
    spec = landing.specs[import_name]
    if spec.load_method != "append" or spec.dedup_keys:
        raise ValueError(f"{import_name} does not simply append its files")
    start = datetime.now(timezone.utc).replace(tzinfo=None)
    work = scratch_path(landing.spark, import_name)
    destination = store.destination(spec.destinations[0], list(columns.values()))
    listed = match_drops(files, watch_table(landing.spark, [spec])).where(F.col("drop_id") > store.progress(import_name)[0])
    last, newest = listed.agg(F.max("drop_id"), F.max("modified_at")).first()
    if last is None:
        return destination

    read = materialize(dated_records(listed.select(*RUN_KEYS, "modified_at", "content")), f"{work}/read")
    # One row for each file: the one that says that it was read whole, or the error.
    ends = with_run_id(read.where("row_no = 0 OR error IS NOT NULL").select(*RUN_KEYS, "names", "error"))
    records = read.where("row_no > 0").withColumnRenamed("cells", "fields")
    batch = with_run_id(wide(records, [*RUN_KEYS, "modified_at", F.col("row_no").alias("record_no")], list(columns)))
    batch = batch.join(ends.where("error IS NULL").select("run_id"), "run_id", "left_semi")
    batch = batch.withColumns({name: normalize_null(F.col(f"`{name}`")) for name in columns})
    staging = store.staging(spec.staging_table, batch.schema)
    staging.stage(batch)
    staged = staging.read().join(ends.select("run_id"), "run_id", "left_semi")

    readable = ends.where("error IS NULL").select(*RUN_KEYS, "names")
    results = materialized_results(landing, readable, None, RUN_KEYS, f"{work}/rules", staged=staged)
    save_results(with_run_id(results), store.results_path, start)
    sizes = staged.groupBy("run_id").agg(F.count("*").alias("rows"))
    runs = ends.join(gate_for_runs(landing, readable, results, RUN_KEYS), RUN_KEYS, "left").join(sizes, "run_id", "left").fillna(0, "rows")
    message = F.coalesce("error", F.when(~F.col("gate_open"), "quality gate closed"))
    runs = materialize(runs.select("run_id", "rows", message.alias("message")), f"{work}/runs")

    passed = runs.where("message IS NULL").select("run_id")
    converted = [CONVERSIONS[field.dataType](F.col(f"`{header}`")).alias(field.name) for header, field in columns.items()]
    destination.append_runs(staged.join(passed, "run_id", "left_semi").select("run_id", *converted, F.col("modified_at").alias("load_timestamp")))
    store.log_runs(spec, runs, start)
    store.advance(import_name, last, newest)
    for run in passed.toLocalIterator():
        staging.purge(run.run_id)
    return destination


def workbook_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """The capital plan from all its workbooks.  To go on in later sessions, call
    :func:`append_workbooks` with a store in a folder of your own."""
    landing = Landing(spark, base_dir)
    files = landing.table("office_files").withColumnRenamed("file_id", "drop_id")
    store = LoadStore(spark, scratch_path(spark, "capital-plan"))
    return append_workbooks(landing, store, "capex_workbooks", files, CAPITAL_PLAN).read()
