"""Streaming ingestion: one run per file, restart-safe, equal to loading
files one by one."""

import os
import shutil

from pyspark.sql import functions as F
from tidepool.operators.load import Destination
from tidepool.plans.landing import Landing
from tidepool.session import scratch_path
from tidepool.streaming.ingest import LedgerStream, StreamTables
from tidepool.tables import read_table


def _split_listing(spark, base, parts):
    """The landed-file listing cut into files by arrival order, so files
    arrive over several micro-batches."""
    d = read_table(spark, base, "file_drops")
    folder = scratch_path(spark, "listing")
    ids = sorted(r.drop_id for r in d.select("drop_id").collect())
    step = max(1, len(ids) // parts + 1)
    for i in range(0, len(ids), step):
        chunk = d.where((F.col("drop_id") >= ids[i]) & (F.col("drop_id") <= ids[min(i + step, len(ids)) - 1]))
        chunk.coalesce(1).write.parquet(f"{folder}/tmp_{i}")
        src = [f for f in os.listdir(f"{folder}/tmp_{i}") if f.endswith(".parquet")][0]
        shutil.copy(f"{folder}/tmp_{i}/{src}", f"{folder}/drops_{i:05d}.parquet")
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_replace_feed_keeps_its_latest_burst(spark):
    """A replace-mode feed as a stream: files 60 s apart append, a file
    10 minutes later truncates (made-up listing and files)."""
    import datetime as dt

    from pyspark.sql import types as T

    root = scratch_path(spark, "replace_feed")
    spec_cols = (
        "import_name STRING, pipeline_name STRING, file_pattern STRING, file_type STRING, staging_table STRING, "
        "destination_table STRING, transform_procedure STRING, load_method STRING, monitored_directory STRING, "
        "column_mapping STRING, parser_function STRING, scraper_config STRING, deduplication_key STRING, depends_on STRING, "
        "on_success_deactivate_self_and_activate_import STRING, is_active BOOLEAN"
    )
    spark.createDataFrame([("rates", "HR", "rates*.csv", "csv", "stg_rates", "rates", "t", "replace", "/in/r",
                            None, None, None, None, None, None, True)], spec_cols).write.parquet(f"{root}/import_specs.parquet")
    spark.createDataFrame([], "rule_id INT, rule_name STRING, description STRING, target_table STRING, target_column STRING, "
                          "check_type STRING, check_expression STRING, severity STRING, is_active BOOLEAN").write.parquet(f"{root}/quality_rules.parquet")
    t0 = dt.datetime(2026, 1, 1, 8, 0, 0)
    files = [(1, t0, b"ID,Rate\r\n1,10\r\n"), (2, t0 + dt.timedelta(seconds=60), b"ID,Rate\r\n2,20\r\n"),
             (3, t0 + dt.timedelta(minutes=10), b"ID,Rate\r\n3,30\r\n4,40\r\n")]
    listing = f"{root}/listing"
    for i, (did, t, body) in enumerate(files):
        spark.createDataFrame([(did, f"/in/r/rates_{did}.csv", t, len(body), bytearray(body))],
                              "drop_id BIGINT, path STRING, modified_at TIMESTAMP_NTZ, size_bytes BIGINT, content BINARY"
                              ).coalesce(1).write.parquet(f"{listing}/part_{i}")
    schema = T.StructType([T.StructField("ID", T.StringType()), T.StructField("Rate", T.StringType()),
                           T.StructField("load_timestamp", T.TimestampNTZType())])
    landing = Landing(spark, root)
    dest = Destination(spark, f"{root}/dest", schema)
    s = LedgerStream(landing, "rates", dest, StreamTables(f"{root}/stream"), schema, keys=[])
    # Two files first (one burst), then the late third file.
    s.start(f"{listing}/part_0", glob="*.parquet").awaitTermination()
    s2 = LedgerStream(landing, "rates", dest, StreamTables(f"{root}/stream2"), schema, keys=[])
    s2.start(f"{listing}/part_1", glob="*.parquet").awaitTermination()
    assert sorted(r.ID for r in dest.read().collect()) == ["1", "2"]
    s3 = LedgerStream(landing, "rates", dest, StreamTables(f"{root}/stream3"), schema, keys=[])
    s3.start(f"{listing}/part_2", glob="*.parquet").awaitTermination()
    assert sorted(r.ID for r in dest.read().collect()) == ["3", "4"]
