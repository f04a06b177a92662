"""Jobs over landed files: reading, header handling, watching, staging.

Every job reads the landed-file listing and parses bytes on executors; only
configuration and header names ever reach the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.nulls import normalize_null
from tidepool.functions.headers import spaces_to_underscores
from tidepool.functions import typing as TY
from tidepool.operators.columns import fill_flag_columns as fill_flags
from tidepool.operators.columns import map_by_position as pair_by_position
from tidepool.operators.load import stamp_load_time as stamp
from tidepool.operators.sequence import running_max_before
from tidepool.operators.staging import StagingTable, run_id_for
from tidepool.plans.landing import Landing, is_zip, mapped_names, parse_import_files
from tidepool.session import scratch_path
from tidepool.sources import delimited as D
from tidepool.sources.drops import (
    LOCK_PREFIX, file_name_of, match_drops, newest_per_import, watch_table, with_file_parts,
)
from tidepool.tables import read_table

LEDGER_IMPORT = "gl_journal_daily"
# Reference load time stamped on a ledger load.
LOAD_TIME = datetime(2026, 7, 1)


def _not_lock() -> "F.Column":
    return ~file_name_of(F.col("path")).startswith(LOCK_PREFIX)


def _non_empty() -> "F.Column":
    return F.col("content").isNotNull() & (F.length("content") > 0)


def csv_drops(landing: Landing) -> DataFrame:
    """Non-empty ``.csv`` drops that are not lock files."""
    return landing.drops.where(F.col("path").endswith(".csv") & _non_empty() & _not_lock())


def scan_csv_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every CSV drop as Latin-1 text, one row per record and column."""
    recs = D.parse_delimited(csv_drops(Landing(spark, base_dir)))
    return D.to_long(recs, ["drop_id", "record_no"]).drop("position")


def normalize_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every CSV drop's values with the missing-value tokens turned into NULL."""
    long = scan_csv_text(spark, base_dir)
    return long.withColumn("value", normalize_null(F.col("value")))


def drop_blank_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per CSV drop: data records and those kept after dropping blank ones."""
    drops = csv_drops(Landing(spark, base_dir))
    recs = D.parse_delimited(drops)
    values = F.transform(F.col("names"), lambda h, i: normalize_null(F.get(F.col("fields"), i)))
    per = recs.groupBy("drop_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.exists(values, lambda v: v.isNotNull())).alias("kept"),
    )
    return drops.select("drop_id").join(per, "drop_id", "left").select(
        "drop_id", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"),
    )


def header_drops(landing: Landing) -> DataFrame:
    """Drops whose first record is a header: delimited text, not workbooks."""
    ext = D.extension_of(F.col("path"))
    return landing.drops.where(ext.isin("csv", "psv", "txt", "xlsx") & _non_empty() & _not_lock() & ~is_zip(F.col("content")))


def dedupe_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header names made unique in dot and underscore styles."""
    h = D.parse_headers(header_drops(Landing(spark, base_dir)))
    z = F.arrays_zip(F.col("raw_header"), F.col("dot_names"), F.col("underscore_names"))
    return h.select("drop_id", F.posexplode(z).alias("p", "z")).select(
        "drop_id", (F.col("p") + 1).cast("int").alias("position"),
        F.col("z.raw_header").alias("raw_name"), F.col("z.dot_names").alias("dot_name"),
        F.col("z.underscore_names").alias("underscore_name"),
    )


def scan_latest_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest matching landed file of every watching import (lock files skipped)."""
    landing = Landing(spark, base_dir)
    return newest_per_import(landing.matched().select("import_name", "drop_id", "path", "modified_at"))


def file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which imports claim each landed file, or lock file / unmatched."""
    landing = Landing(spark, base_dir)
    meta = landing.drops.select("drop_id", "path")
    hits = match_drops(meta, watch_table(spark, landing.specs.values()), keep_locks=True)
    per = hits.groupBy("drop_id").agg(F.sort_array(F.collect_list("import_name")).alias("m"))
    j = with_file_parts(meta).join(per, "drop_id", "left")
    lock = F.col("file_name").startswith(LOCK_PREFIX)
    empty = F.array().cast("array<string>")
    matched = F.when(lock, empty).otherwise(F.coalesce("m", empty))
    status = F.when(lock, "lock_file").when(F.size(matched) > 0, "matched").otherwise("unmatched")
    return j.select("drop_id", matched.alias("matched"), status.alias("status"))


def watched(landing: Landing) -> DataFrame:
    """Matching drops of every import with a cursor: the greatest file time
    among earlier-arriving matching drops of the same import."""
    m = landing.matched().select("import_name", "drop_id", "path", "modified_at")
    return running_max_before(m, ["import_name"], "drop_id", "modified_at", "cursor_at")


def ingest_changed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drops a modification-time cursor loads, per import."""
    w = watched(Landing(spark, base_dir))
    loads = F.col("cursor_at").isNull() | (F.col("modified_at") > F.col("cursor_at"))
    return w.where(loads).select("import_name", "drop_id", "path", "modified_at")


def late_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matching drops the cursor silently skips (arrived with an old time)."""
    w = watched(Landing(spark, base_dir))
    return w.where(F.col("cursor_at") >= F.col("modified_at")).select(
        "import_name", "drop_id", "path", "modified_at", "cursor_at"
    )


def manual_run_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """With the cursor cleared, every matching drop of each active import is
    a request; an import without one yields a forced request (NULL drop)."""
    landing = Landing(spark, base_dir)
    active = [s for s in landing.specs.values() if s.is_active and s.monitored_directory]
    m = match_drops(landing.drops.select("drop_id", "path"), watch_table(spark, active))
    names = spark.createDataFrame([(s.import_name,) for s in active], "import_name STRING")
    return names.join(m.select("import_name", "drop_id"), "import_name", "left")


def duplicate_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drops whose bytes repeat an earlier drop, with the first such drop.

    Contents are compared through their SHA-256 digest and length, so only
    digests are shuffled, never the bytes.
    """
    d = Landing(spark, base_dir).drops.where(_non_empty())
    d = d.select("drop_id", "path", F.sha2(F.col("content"), 256).alias("h"), F.length("content").alias("n"))
    first = d.groupBy("h", "n").agg(F.min("drop_id").alias("first_drop_id"))
    return d.join(first, ["h", "n"]).where(F.col("drop_id") != F.col("first_drop_id")).select(
        "drop_id", "path", "first_drop_id"
    )


def ledger_drops(landing: Landing) -> DataFrame:
    """Non-empty matching drops of the ledger import."""
    return landing.matched([LEDGER_IMPORT]).where(_non_empty())


def tag_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ledger record tagged with its drop's run id."""
    recs = D.parse_delimited(ledger_drops(Landing(spark, base_dir)), keep=["import_name", "drop_id"])
    return recs.select("drop_id", "record_no", run_id_for(F.col("import_name"), F.col("drop_id")).alias("run_id"))


STAGE_SCHEMA = T.StructType(
    [T.StructField("drop_id", T.LongType()), T.StructField("record_no", T.IntegerType()),
     T.StructField("journal_id", T.StringType()), T.StructField("journal_line", T.StringType()),
     T.StructField("run_id", T.StringType())]
)


def _stage_ledger_runs(landing: Landing, name: str) -> tuple[StagingTable, DataFrame, str]:
    """Stage every ledger drop as one run; returns the table, the tagged
    rows and the run id of the newest drop."""
    drops = ledger_drops(landing)
    recs = D.parse_delimited(drops, keep=["import_name", "drop_id"])
    tagged = recs.select(
        "drop_id", "record_no",
        D.pick(F.col("names"), F.col("fields"), "Journal ID").alias("journal_id"),
        D.pick(F.col("names"), F.col("fields"), "Journal Line").alias("journal_line"),
        run_id_for(F.col("import_name"), F.col("drop_id")).alias("run_id"),
    )
    staging = StagingTable(landing.spark, scratch_path(landing.spark, name) + "/stg_gl_journal", STAGE_SCHEMA)
    staging.stage(tagged)
    newest = newest_per_import(drops.select("import_name", "drop_id", "path", "modified_at")).collect()
    newest_run = f"{LEDGER_IMPORT}-{newest[0].drop_id}" if newest else ""
    return staging, tagged, newest_run


def select_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the newest run's rows out of a staging table shared by all runs."""
    staging, _, run = _stage_ledger_runs(Landing(spark, base_dir), "select_run")
    return staging.select_run(run).select("record_no", "journal_id", "journal_line")


def _run_counts(staging: StagingTable) -> DataFrame:
    return staging.read().groupBy("run_id").agg(F.first("drop_id").alias("drop_id"), F.count(F.lit(1)).cast("bigint").alias("rows")).select("drop_id", "rows")


def stage_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage every run, retry the newest, and count rows per run."""
    staging, tagged, run = _stage_ledger_runs(Landing(spark, base_dir), "stage_batch")
    staging.stage(tagged.where(F.col("run_id") == run))
    return _run_counts(staging)


def purge_staged_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage every ledger run, purge the newest one, and count rows per remaining run."""
    staging, _, run = _stage_ledger_runs(Landing(spark, base_dir), "purge_staged_run")
    staging.purge(run)
    return _run_counts(staging)


def stamp_load_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of the newest ledger file stamped with one load time for the whole load."""
    landing = Landing(spark, base_dir)
    recs = D.parse_delimited(landing.newest([LEDGER_IMPORT]).where(_non_empty()))
    return stamp(recs.select("record_no"), LOAD_TIME)


def map_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair the newest ledger file's columns with the ledger's by position."""
    landing = Landing(spark, base_dir)
    h = D.parse_headers(landing.newest([LEDGER_IMPORT]).where(_non_empty())).collect()
    target = read_table(spark, base_dir, "gl_postings").columns
    source = list(h[0].dot_names) if h else []
    pairs, _unmapped = pair_by_position(source, target)
    return spark.createDataFrame(pairs, "position INT, source_column STRING, target_column STRING")


def rename_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each import's mapping applied to its newest file's header."""
    landing = Landing(spark, base_dir)
    with_map = [s for s in landing.specs.values() if s.column_mapping]
    newest = landing.newest([s.import_name for s in with_map])
    ext = D.extension_of(F.col("path"))
    newest = newest.where(ext.isin("csv", "psv", "txt", "xlsx") & _non_empty() & ~is_zip(F.col("content")))
    h = D.parse_headers(newest, keep=["import_name"])
    renames = {s.import_name: s.mapping.header_renames() for s in with_map}
    invalid = [s.import_name for s in with_map if s.mapping.invalid]
    h = h.withColumn("mapped", mapped_names(F.col("dot_names"), F.col("import_name"), renames))
    z = F.arrays_zip(F.col("dot_names"), F.col("mapped"))
    return h.select("import_name", F.posexplode(z).alias("p", "z")).select(
        "import_name", (F.col("p") + 1).cast("int").alias("position"),
        F.col("z.dot_names").alias("source_name"), F.col("z.mapped").alias("column_name"),
        F.col("import_name").isin(invalid).alias("invalid"),
    )


def rename_repeated_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase-order files whose 'Unit Price' repeats: both copies mapped."""
    landing = Landing(spark, base_dir)
    drops = landing.matched(["po_lines"]).where(_non_empty())
    recs = D.parse_delimited(drops, keep=["import_name", "drop_id"])
    renames = {"po_lines": landing.specs["po_lines"].mapping.header_renames()}
    recs = recs.withColumn("names", mapped_names(F.col("names"), F.col("import_name"), renames))
    pick = lambda n: D.pick(F.col("names"), F.col("fields"), n).alias(n)
    return recs.select("drop_id", "record_no", pick("PONo"), pick("UnitPrice"), pick("UnitPrice_1"))


def fill_flag_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Timesheet flags: missing values become 0."""
    landing = Landing(spark, base_dir)
    recs = parse_import_files(landing, landing.matched(["timesheets"]).where(_non_empty()))
    pick = lambda n: D.pick(F.col("names"), F.col("fields"), n).alias(n)
    wide = recs.select("drop_id", "record_no", pick("UniqueId"), pick("CanBeCompleted"))
    return fill_flags(wide)


# Known layout of bank statement files; files may omit or reorder columns.
BANK_COLUMNS = ("Txn Date", "Amount", "Reference", "Memo", "Balance")


def union_by_name(records: DataFrame, headers: DataFrame, keep: list[str], known: tuple = ()) -> DataFrame:
    """Records of files with different headers aligned by exact name.

    Output columns are the ``known`` layout followed by any other name in
    order of first appearance (file, position) in ``headers``, which holds one
    row per file; only header names reach the driver.  A name absent from a
    file is NULL.  Spaces become '_'.
    """
    first = headers.select("drop_id", F.posexplode("dot_names").alias("p", "n")).groupBy("n").agg(
        F.min(F.struct("drop_id", "p")).alias("o")
    )
    seen = [r.n for r in first.orderBy("o").collect()]
    order = list(known) + [n for n in seen if n not in known]
    return records.select(
        *keep, *[D.pick(F.col("names"), F.col("fields"), n).alias(spaces_to_underscores(n)) for n in order]
    )


def union_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """All bank statement files concatenated by column name."""
    landing = Landing(spark, base_dir)
    drops = landing.matched(["bank_statements"]).where(_non_empty())
    recs = D.parse_delimited(drops).withColumn("fields", D.normalize_fields(F.col("fields")))
    headers = D.parse_headers(drops, text=D.decode_text(F.col("content")), pattern=F.lit(D.field_pattern(",")))
    return union_by_name(recs, headers, ["drop_id", "record_no"], BANK_COLUMNS)


def typed_long(long: DataFrame, group: list[str]) -> DataFrame:
    """Infer a type per ``group`` from all values, then rewrite every value
    canonically.  The per-group types are tiny and joined back."""
    types = long.groupBy(*group).agg(*TY.type_flags(F.col("value"))).select(*group, TY.type_from_flags().alias("data_type"))
    j = long.join(types, group)
    return j.withColumn("value", TY.canonical_text(F.col("value"), F.col("data_type")))


def scan_delimited_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """UTF-8 pipe/tab/comma files read with types inferred per file."""
    landing = Landing(spark, base_dir)
    ext = D.extension_of(F.col("path"))
    drops = landing.drops.where(ext.isin("psv", "txt") & _non_empty() & _not_lock())
    recs = D.parse_by_extension(drops, header_style="underscore")
    long = D.to_long(recs, ["drop_id", "record_no"]).drop("position")
    long = long.withColumn("value", F.when(F.col("value") == "", F.lit(None).cast("string")).otherwise(F.col("value")))
    return typed_long(long, ["drop_id", "column_name"]).select("drop_id", "record_no", "column_name", "data_type", "value")


# Reference SQL (DuckDB, input tables as views) stating what the jobs above return.

SCAN_LATEST_FILE_SQL = """
WITH specs AS (SELECT * FROM import_specs WHERE monitored_directory IS NOT NULL),
f AS (SELECT drop_id, path, modified_at, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
             regexp_extract(path, '[^/]*$', 0) AS file_name FROM file_drops),
m AS (SELECT s.import_name, f.drop_id, f.path, f.modified_at FROM f JOIN specs s
      ON f.folder = rtrim(s.monitored_directory, '/') AND f.file_name GLOB s.file_pattern
      AND NOT starts_with(f.file_name, '~$'))

SELECT import_name, arg_max(drop_id, (modified_at, drop_id)) AS drop_id,
       arg_max(path, (modified_at, drop_id)) AS path, max(modified_at) AS modified_at
FROM m GROUP BY import_name
"""

INGEST_CHANGED_FILES_SQL = """
WITH specs AS (SELECT * FROM import_specs WHERE monitored_directory IS NOT NULL),
f AS (SELECT drop_id, path, modified_at, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
             regexp_extract(path, '[^/]*$', 0) AS file_name FROM file_drops),
m AS (SELECT s.import_name, f.drop_id, f.path, f.modified_at FROM f JOIN specs s
      ON f.folder = rtrim(s.monitored_directory, '/') AND f.file_name GLOB s.file_pattern
      AND NOT starts_with(f.file_name, '~$'))

SELECT import_name, drop_id, path, modified_at FROM (
  SELECT *, max(modified_at) OVER (PARTITION BY import_name ORDER BY drop_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor_at FROM m)
WHERE cursor_at IS NULL OR modified_at > cursor_at
"""

LATE_FILES_SQL = """
WITH specs AS (SELECT * FROM import_specs WHERE monitored_directory IS NOT NULL),
f AS (SELECT drop_id, path, modified_at, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
             regexp_extract(path, '[^/]*$', 0) AS file_name FROM file_drops),
m AS (SELECT s.import_name, f.drop_id, f.path, f.modified_at FROM f JOIN specs s
      ON f.folder = rtrim(s.monitored_directory, '/') AND f.file_name GLOB s.file_pattern
      AND NOT starts_with(f.file_name, '~$'))

SELECT import_name, drop_id, path, modified_at, cursor_at FROM (
  SELECT *, max(modified_at) OVER (PARTITION BY import_name ORDER BY drop_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor_at FROM m)
WHERE cursor_at >= modified_at
"""

DUPLICATE_FILES_SQL = """
WITH d AS (SELECT drop_id, path, content FROM file_drops WHERE content IS NOT NULL AND octet_length(content) > 0)
SELECT d.drop_id, d.path, f.first_drop_id
FROM d JOIN (SELECT content, min(drop_id) AS first_drop_id FROM d GROUP BY content) f ON d.content = f.content
WHERE d.drop_id <> f.first_drop_id
"""

MANUAL_RUN_REQUESTS_SQL = """
WITH s AS (SELECT import_name, rtrim(monitored_directory, '/') AS dir, file_pattern FROM import_specs
           WHERE is_active AND monitored_directory IS NOT NULL),
f AS (SELECT drop_id, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '[^/]*$', 0) AS file_name
      FROM file_drops)
SELECT s.import_name, f.drop_id
FROM s LEFT JOIN f ON f.folder = s.dir AND f.file_name GLOB s.file_pattern AND NOT starts_with(f.file_name, '~$')
"""

FILE_INVENTORY_SQL = """
WITH s AS (SELECT import_name, rtrim(monitored_directory, '/') AS dir, file_pattern FROM import_specs
           WHERE monitored_directory IS NOT NULL),
f AS (SELECT drop_id, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '[^/]*$', 0) AS file_name
      FROM file_drops),
m AS (SELECT f.drop_id, list_sort(list(s.import_name)) AS matched
      FROM f JOIN s ON f.folder = s.dir AND f.file_name GLOB s.file_pattern GROUP BY f.drop_id)
SELECT f.drop_id,
       CASE WHEN starts_with(f.file_name, '~$') THEN []::VARCHAR[] ELSE coalesce(m.matched, []::VARCHAR[]) END AS matched,
       CASE WHEN starts_with(f.file_name, '~$') THEN 'lock_file' WHEN m.matched IS NOT NULL THEN 'matched'
            ELSE 'unmatched' END AS status
FROM f LEFT JOIN m USING (drop_id)
"""
