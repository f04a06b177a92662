"""Jobs that run the ledger import as a stream over the landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators.load import Destination, is_folder
from tidepool.plans.landing import Landing
from tidepool.plans.ledger import LEDGER_SCHEMA
from tidepool.session import scratch_path
from tidepool.streaming.ingest import LedgerStream, StreamTables
from tidepool.tables import read_table

LEDGER_IMPORT = "gl_journal_daily"


def ledger_stream(spark: SparkSession, base_dir: str, root: str) -> LedgerStream:
    """A stream of the ledger import into a destination seeded with the loaded ledger."""
    landing = Landing(spark, base_dir)
    dest = Destination(spark, f"{root}/gl_postings", LEDGER_SCHEMA, seed=read_table(spark, base_dir, "gl_postings"))
    return LedgerStream(landing, LEDGER_IMPORT, dest, StreamTables(root), LEDGER_SCHEMA)


def run_stream(spark: SparkSession, base_dir: str, name: str) -> LedgerStream:
    """Ingest every landed file available now, then stop."""
    s = ledger_stream(spark, base_dir, scratch_path(spark, name))
    listing = f"{base_dir.rstrip('/')}/file_drops.parquet"
    if is_folder(spark, listing):
        q = s.start(listing, glob="*.parquet")
    else:
        q = s.start(base_dir.rstrip("/"), glob="file_drops*.parquet")
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return s


def stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger after streaming every new ledger file into it."""
    return run_stream(spark, base_dir, "stream_ingest").destination.read()


def load_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows read, removed as known keys and loaded per streamed run."""
    m = run_stream(spark, base_dir, "load_metrics").metrics()
    return m.select("drop_id", "status", "rows_read", "rows_removed", "rows_loaded")
