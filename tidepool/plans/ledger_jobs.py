"""Jobs over the general-ledger feed and its loaded destination.

Each job takes a Spark session and a deployment folder holding the control
tables, the landed files and the loaded ledger, and returns a DataFrame.
Jobs that write (staging, results, run log, destination) do so under a
fresh folder in the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators.audit import RunLog
from tidepool.operators.load import Destination
from tidepool.operators.staging import StagingTable
from tidepool.plans.landing import Landing
from tidepool.plans.ledger import LEDGER_SCHEMA, ImportContext, run_file
from tidepool.session import scratch_path
from tidepool.tables import read_table

LEDGER_IMPORT = "gl_journal_daily"


def ledger_context(landing: Landing, name: str, seed: "DataFrame | None", import_name: str = LEDGER_IMPORT) -> ImportContext:
    """Staging, results, run log and destination folders of one ledger
    import, under a fresh folder of the checkpoint root."""
    spark = landing.spark
    root = scratch_path(spark, name)
    spec = landing.specs[import_name]
    staged = [dst for _, dst in spec.mapping.pairs]
    from pyspark.sql import types as T

    stg_schema = T.StructType(
        [T.StructField("import_name", T.StringType()), T.StructField("drop_id", T.LongType()), T.StructField("record_no", T.IntegerType())]
        + [T.StructField(c, T.StringType()) for c in staged]
    )
    return ImportContext(
        staging=StagingTable(spark, f"{root}/staging/{spec.staging_table}", stg_schema),
        results_path=f"{root}/quality_results",
        run_log=RunLog(spark, f"{root}/run_log"),
        destination=Destination(spark, f"{root}/dest/{spec.destinations[0]}", LEDGER_SCHEMA, seed=seed),
        work=f"{root}/work",
    )


def run_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the newest ledger extract end to end and return the ledger."""
    landing = Landing(spark, base_dir)
    spec = landing.specs[LEDGER_IMPORT]
    ctx = ledger_context(landing, "run_import", read_table(spark, base_dir, "gl_postings"))
    drop = landing.newest([LEDGER_IMPORT])
    staged = [dst for _, dst in spec.mapping.pairs]
    run_file(landing, spec, drop, ctx, staged, schema=LEDGER_SCHEMA, mode="append")
    return ctx.destination.read()
