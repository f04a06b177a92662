"""Continuous ingestion: landed files read as a stream, one run per file.

The landed-file listing is read with Structured Streaming; every
micro-batch is handled in ``foreachBatch``:

1. the batch's files matching the import are recorded in a *seen* table
   (one partition per batch id, so a replayed batch overwrites itself);
2. a file loads only if its modification time is later than every earlier
   matching file's (the cursor is the maximum over the seen table and the
   earlier files of the batch), so late files are skipped and rewritten
   files load again;
3. each loading file is one run: parsed, renamed, gated by the import's
   quality rules and converted to the destination schema;
4. rows whose key the destination already holds (or an earlier run of the
   batch brings) are dropped, and each run is appended into its own
   ``run_id`` partition, so a replay overwrites instead of doubling;
5. quality results, the run log and load metrics are appended per batch.

The checkpoint makes the stream resume after a stop without losing or
repeating files.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.audit import duration_seconds
from tidepool.operators.load import Destination, drop_existing_keys, path_exists
from tidepool.operators.sequence import running_max_before
from tidepool.operators.staging import run_id_for
from tidepool.plans.landing import Landing, import_headers, parse_import_files
from tidepool.plans.load_jobs import conform_batches, first_keyed_run
from tidepool.plans.rules import gate_for_runs, materialized_results
from tidepool.session import materialize
from tidepool.sources.drops import match_drops, watch_table

DROPS_SCHEMA = T.StructType([
    T.StructField("drop_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()), T.StructField("size_bytes", T.LongType()),
    T.StructField("content", T.BinaryType()),
])
SEEN_SCHEMA = "import_name STRING, drop_id BIGINT, modified_at TIMESTAMP_NTZ, epoch BIGINT"
METRICS_SCHEMA = "drop_id BIGINT, run_id STRING, status STRING, rows_read BIGINT, rows_removed BIGINT, rows_loaded BIGINT, epoch BIGINT"


@dataclass
class StreamTables:
    """Where a stream keeps its state and outputs (a shared folder)."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def seen(self) -> str:
        return f"{self.root}/seen_files"

    @property
    def results(self) -> str:
        return f"{self.root}/quality_results"

    @property
    def run_log(self) -> str:
        return f"{self.root}/run_log"

    @property
    def metrics(self) -> str:
        return f"{self.root}/load_metrics"


def _overwrite_epoch(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path)


class LedgerStream:
    """Streams landed files of one import into a destination."""

    def __init__(self, landing: Landing, import_name: str, destination: Destination, tables: StreamTables,
                 schema: T.StructType, keys: Optional[list[str]] = None):
        self.landing = landing
        self.spark = landing.spark
        self.spec = landing.specs[import_name]
        self.destination = destination
        self.tables = tables
        self.schema = schema
        self.keys = keys if keys is not None else self.spec.dedup_keys
        self.watch = watch_table(self.spark, [self.spec])

    def _seen_before(self, epoch: int) -> DataFrame:
        if not path_exists(self.spark, self.tables.seen):
            return self.spark.createDataFrame([], SEEN_SCHEMA)
        return self.spark.read.schema(SEEN_SCHEMA).parquet(self.tables.seen).where(F.col("epoch") < epoch)

    def process(self, batch: DataFrame, epoch: int) -> None:
        spark = self.spark
        matched = match_drops(batch, self.watch).drop("folder", "file_name")
        meta = matched.select("import_name", "drop_id", "modified_at")
        _overwrite_epoch(meta.withColumn("epoch", F.lit(epoch).cast("bigint")), self.tables.seen)
        cursor = self._seen_before(epoch).agg(F.max("modified_at")).collect()[0][0]
        prior = F.col("_prior")
        if cursor is not None:
            prior = F.greatest(prior, F.lit(cursor).cast("timestamp_ntz"))
        ordered = running_max_before(meta, ["import_name"], "drop_id", "modified_at", "_prior")
        loads_meta = ordered.withColumn("_prior", prior).where(
            F.col("_prior").isNull() | (F.col("modified_at") > F.col("_prior"))
        ).select("drop_id")
        work = f"{self.tables.root}/work/epoch={epoch}"
        loads_meta = materialize(loads_meta, f"{work}/loading")
        loading = matched.join(loads_meta, "drop_id", "left_semi")
        runs_meta = loading.select(
            "import_name", "drop_id", "modified_at", (F.coalesce(F.length("content"), F.lit(0)) > 0).alias("non_empty"),
            run_id_for(F.col("import_name"), F.col("drop_id")).alias("run_id"),
        )
        non_empty = loading.where(F.length("content") > 0)
        # Parsed once per batch and kept in reliable storage: rules, gate,
        # conversion and counts all read the same materialised runs.
        records = materialize(parse_import_files(self.landing, non_empty), f"{work}/records")
        heads = import_headers(self.landing, non_empty, keep=["drop_id", "import_name"])
        results = materialized_results(self.landing, heads, records, ["drop_id", "import_name"], f"{work}/rules")
        results = materialize(results.withColumn("run_id", run_id_for(F.col("import_name"), F.col("drop_id"))), f"{work}/results")
        gate = gate_for_runs(self.landing, heads, results, ["drop_id", "import_name"])
        passing = gate.where("gate_open").select("drop_id")
        text = T.StructType([f for f in self.schema.fields if f.name != "load_timestamp"])
        rows, _ = conform_batches(records.join(passing, "drop_id", "left_semi"), text, ["drop_id", "record_no", "modified_at"])
        rows = rows.withColumn("load_timestamp", F.col("modified_at").cast("timestamp_ntz"))
        batch_runs = loads_meta.select(run_id_for(F.lit(self.spec.import_name), F.col("drop_id")).alias("run_id"))
        existing = self.destination.read(with_run_id=True).join(batch_runs, "run_id", "left_anti")
        fresh = first_keyed_run(rows, self.keys) if self.keys else rows
        if self.keys:
            fresh = drop_existing_keys(fresh, existing, self.keys)
        fresh = fresh.withColumn("run_id", run_id_for(F.lit(self.spec.import_name), F.col("drop_id")))
        truncate_from = self._last_truncate(rows) if self.spec.load_method == "replace" and not self.spec.depends_on else None
        if truncate_from is not None:
            # A replace load outside the batch window truncates: only its
            # rows and those of the loads after it remain.
            fresh = materialize(fresh.where(F.col("drop_id") >= truncate_from), f"{work}/fresh")
            self.destination.replace_runs(fresh)
        else:
            fresh = materialize(fresh, f"{work}/fresh")
            (
                fresh.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields], "run_id")
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id")
                .parquet(self.destination.path)
            )
        read_n = records.groupBy("drop_id").agg(F.count(F.lit(1)).alias("rows_read"))
        loaded_n = fresh.groupBy("drop_id").agg(F.count(F.lit(1)).alias("rows_loaded"))
        m = runs_meta.join(gate.select("drop_id", "gate_open"), "drop_id", "left").join(read_n, "drop_id", "left").join(loaded_n, "drop_id", "left")
        ok = F.col("non_empty") & F.coalesce(F.col("gate_open"), F.lit(False))
        rr = F.coalesce(F.col("rows_read"), F.lit(0)).cast("bigint")
        rl = F.when(ok, F.coalesce(F.col("rows_loaded"), F.lit(0))).otherwise(0).cast("bigint")
        metrics = m.select(
            "drop_id", "run_id", F.when(ok, "SUCCESS").otherwise("FAILURE").alias("status"), rr.alias("rows_read"),
            F.when(ok, rr - rl).otherwise(0).cast("bigint").alias("rows_removed"), rl.alias("rows_loaded"),
            F.lit(epoch).cast("bigint").alias("epoch"), "modified_at",
        )
        metrics = materialize(metrics, f"{work}/metrics")
        self._log(metrics, results, epoch)

    def _last_truncate(self, rows: DataFrame):
        """Under ``replace``, the drop id of the batch's last truncating load
        (None when every load of the batch appends).  A load appends when it
        comes less than 120 s (and not more than 5 s before) after the
        previous load, the first one compared with the destination's latest
        load time.  Only the batch's load times reach the driver."""
        from tidepool.operators.load import choose_replace_mode

        last = self.destination.read().agg(F.max("load_timestamp")).collect()[0][0]
        loads = rows.groupBy("drop_id").agg(F.first("load_timestamp").alias("t")).orderBy("drop_id").collect()
        prev, cut = last, None
        for r in loads:
            age = None if prev is None else (r.t - prev).total_seconds()
            if choose_replace_mode(age) == "truncate":
                cut = r.drop_id
            prev = r.t
        return cut

    def _log(self, metrics: DataFrame, results: DataFrame, epoch: int) -> None:
        """Metrics, quality results and run log rows; a failing log write
        never fails the load."""
        try:
            _overwrite_epoch(metrics.drop("modified_at"), self.tables.metrics)
            _overwrite_epoch(
                results.select("run_id", "rule_id", "status", "rows_failed", F.current_timestamp().cast("timestamp_ntz").alias("executed_at"),
                               "error_message", F.lit(epoch).cast("bigint").alias("epoch")),
                self.tables.results,
            )
            log = metrics.select(
                "run_id", F.lit(self.spec.pipeline_name).alias("pipeline_name"), F.lit(self.spec.import_name).alias("import_name"),
                F.lit(f"extract_and_load_{self.spec.import_name}").alias("asset_name"), "status",
                F.concat(F.lit("loaded "), F.col("rows_loaded").cast("string"), F.lit(" row(s)")).alias("message"),
                F.lit(None).cast("string").alias("error_details"), F.lit(None).cast("string").alias("resolution_steps"),
                F.col("modified_at").cast("timestamp_ntz").alias("start_time"), F.current_timestamp().cast("timestamp_ntz").alias("end_time"),
                F.lit(None).cast("bigint").alias("duration_seconds"), "rows_read",
            ).withColumnRenamed("rows_read", "rows_processed")
            log = log.withColumn("duration_seconds", duration_seconds(F.col("start_time"), F.col("end_time")))
            _overwrite_epoch(log.withColumn("epoch", F.lit(epoch).cast("bigint")), self.tables.run_log)
        except Exception as exc:  # logging must never fail the load
            import logging

            logging.getLogger(__name__).warning("stream log write failed: %s", exc)

    def start(self, source_dir: str, glob: str = "*.parquet", available_now: bool = True,
              max_files_per_trigger: Optional[int] = None, processing_time: str = "30 seconds"):
        reader = self.spark.readStream.schema(DROPS_SCHEMA).option("pathGlobFilter", glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(source_dir)
        w = stream.writeStream.foreachBatch(lambda df, eid: self.process(df, eid)).option(
            "checkpointLocation", self.tables.checkpoint
        )
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
        return w.start()

    def metrics(self) -> DataFrame:
        return self.spark.read.schema(METRICS_SCHEMA).parquet(self.tables.metrics)
