"""Loading landed CSV files into the raw tables, with a ledger and a manifest.

The load of a batch is idempotent: accepted rows are written into the raw
table partition of the batch id (a dynamic partition overwrite), and the ledger
entries are appended only after the data write. A replay after a crash between
the two writes reuses the batch id, so it rewrites the same partition and adds
no row twice; a rerun after success finds no pending file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar import schemas
from carestar.operators.dedup import latest_per_key
from carestar.operators.scd2 import ts_literal
from carestar.sources import csv_lines, landing
from carestar.runtime import materialize, scratch_path
from carestar.sources.feeds import read_feed, read_table
from carestar.sources.warehouse import Warehouse

LEDGER_COLUMNS = ["feed", "batch_id", "path", "loaded_time", "status", "row_count"]


# -- bookkeeping over the listing and ledger tables ------------------------


def discover_feed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.feed_files(read_table(spark, source_dir, "landed_files"))


def pending_feed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    files = landing.feed_files(read_table(spark, source_dir, "landed_files"))
    return landing.pending_files(files, read_table(spark, source_dir, "load_ledger"))


def ledger_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.ledger_summary(read_table(spark, source_dir, "load_ledger"))


def feed_load_lag(spark: SparkSession, source_dir: str, as_of="2026-07-03 06:00:00") -> DataFrame:
    files = landing.feed_files(read_table(spark, source_dir, "landed_files"))
    return landing.feed_load_lag(files, read_table(spark, source_dir, "load_ledger"), as_of)


def landing_manifest_refresh(spark: SparkSession, source_dir: str,
                             as_of="2026-07-03 06:00:00",
                             warehouse_root: str | None = None) -> DataFrame:
    """Bring the stored manifest up to date with the listing; a rerun changes nothing."""
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"))
    files = landing.feed_files(read_table(spark, source_dir, "landed_files"))
    stored = wh.exists("landing", "manifest")
    manifest = wh.read("landing", "manifest") if stored else landing.empty_manifest(spark)
    wh.replace(landing.refresh_manifest(files, manifest, as_of), "landing", "manifest")
    return wh.read("landing", "manifest")


# Before this day the loader entered 0 as the row count of every file.
LEDGER_COUNTS_FROM = "2024-04-01 00:00:00"


def raw_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of every feed file in the raw tables against the ledger, and files appended twice.

    A file counts as appended twice if each of its distinct rows occurs at least twice. Rows are
    compared by a digest of all their columns, so only digests are shuffled.
    """
    copies = None
    for table in schemas.FEED_KEYS:
        rows = read_feed(spark, source_dir, table)
        part = rows.select(F.col("_source_file").alias("path"), F.sha2(F.to_json(F.struct(*rows.columns)), 256).alias("_row"))
        copies = part if copies is None else copies.unionByName(part)
    files = copies.groupBy("path", "_row").agg(F.count(F.lit(1)).alias("_n")).groupBy("path").agg(
        F.sum("_n").alias("_rows"), (F.min("_n") >= 2).alias("_twice"))
    loaded = F.when(F.col("status") == "success", F.struct("loaded_time", "row_count"))
    ledger = read_table(spark, source_dir, "load_ledger").groupBy("path").agg(F.max(loaded).alias("_last"))
    uncounted = F.col("_last.loaded_time") < ts_literal(LEDGER_COUNTS_FROM)
    zero = F.lit(0).cast("bigint")
    return files.join(ledger, "path", "full").select(
        "path",
        F.coalesce("_rows", zero).alias("raw_rows"),
        F.when(F.col("_last").isNull(), zero).when(~uncounted, F.col("_last.row_count")).alias("ledger_rows"),
        F.coalesce("_twice", F.lit(False)).alias("appended_twice"),
    ).select("path", "raw_rows", "ledger_rows", (F.col("raw_rows") == F.col("ledger_rows")).alias("agrees"), "appended_twice")


# -- parsing landed files --------------------------------------------------


def good_rows(lines: DataFrame, feed: str) -> DataFrame:
    """Typed rows of the well-formed data lines of one feed, with ``_source_file``."""
    parsed = csv_lines.parse_feed(lines, feed).filter(F.col("_reason").isNull())
    names = schemas.names(schemas.FILE_COLUMNS[feed])
    return parsed.select(*names, F.col("path").alias("_source_file"), "line_no")


def load_csv_feed(spark: SparkSession, landing_root: str, feed: str) -> DataFrame:
    """Rows of every well-formed data line of a feed's files under ``landing_root``."""
    return good_rows(_feed_lines(spark, landing_root, feed), feed).drop("line_no")


def bad_files(spark: SparkSession, landing_root: str) -> DataFrame:
    """Feed files with malformed lines: path, bad_lines, first_bad_line."""
    verdicts = csv_lines.file_verdicts(materialize(csv_lines.read_lines(spark, landing_root)))
    return verdicts.filter(F.col("bad_lines") > 0).select("path", "bad_lines", "first_bad_line")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """The malformed data lines of ``lines`` (path, line_no, line) with the reason."""
    verdicts = csv_lines.line_verdicts(lines).filter(F.col("_reason").isNotNull())
    return verdicts.select(
        "path", "line_no",
        F.regexp_replace("line", "\r$", "").alias("line"),
        F.col("_reason").alias("reason"),
    )


# -- loading a batch ---------------------------------------------------------


def _feed_lines(spark: SparkSession, landing_root: str, feed: str) -> DataFrame:
    """Lines of one feed's files; an absent feed folder gives no lines."""
    try:
        return csv_lines.read_lines(spark, landing_root, feed)
    except Exception as exc:  # the feed has no folder in this landing area
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], "path string, line_no int, line string")
        raise


def _write_raw(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's partition of a raw table, in place of an earlier try of the same batch."""
    (
        rows.withColumn("_batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_batch_id")
        .parquet(path)
    )


def append_csv_feed(spark: SparkSession, landing_root: str, feed: str, raw_root: str, batch_id: int) -> DataFrame:
    """Load the well-formed lines of a feed's files as one batch of its raw table and return its rows."""
    path, rows = f"{raw_root}/{schemas.FEED_TABLES[feed]}", load_csv_feed(spark, landing_root, feed)
    _write_raw(rows, path, batch_id)
    return spark.read.schema(rows.schema).parquet(f"{path}/_batch_id={batch_id}")


def load_batch(spark: SparkSession, landing_root: str, ledger: DataFrame, raw_root: str,
               batch_id: int, as_of, policy: str = "file") -> DataFrame:
    """Load every pending feed file into its raw table and return the new ledger rows.

    ``policy="file"`` rejects a file whole when any data line is malformed;
    ``policy="row"`` loads the good lines of every file, counts only those and sets the others
    aside in ``raw_root/malformed_lines``.
    Raw tables live under ``raw_root/<table>`` partitioned by ``_batch_id``.
    """
    # Lines are read and numbered once and staged; every later step reads the stage.
    done = landing.loaded_paths(ledger)
    staged = materialize(csv_lines.read_lines(spark, landing_root).join(done, "path", "left_anti"))
    # An empty file has no lines, but is loaded like one with a header alone.
    empty = landing.feed_files(landing.list_landing(spark, landing_root)).filter("size_bytes = 0")
    empty = empty.join(done, "path", "left_anti").select(
        "feed", "path", *[F.lit(0).cast("bigint").alias(c) for c in ("data_lines", "bad_lines")], F.lit(None).cast("int").alias("first_bad_line"))
    verdicts = materialize(csv_lines.file_verdicts(staged).unionByName(empty))
    if policy == "file":
        accepted = verdicts.filter(F.col("bad_lines") == 0).select("path")
    else:
        accepted = verdicts.select("path")
    for feed, table in schemas.FEED_TABLES.items():
        rows = good_rows(staged, feed).join(accepted, F.col("_source_file") == F.col("path"), "left_semi")
        names = schemas.names(schemas.TABLE_COLUMNS[table])
        _write_raw(rows.select(*names, "_source_file"), f"{raw_root}/{table}", batch_id)
    if policy == "row":
        _write_raw(malformed_lines(staged), f"{raw_root}/malformed_lines", batch_id)
    ok = F.col("bad_lines") == 0 if policy == "file" else F.lit(True)
    loaded = F.col("data_lines") - (F.lit(0) if policy == "file" else F.col("bad_lines"))
    return verdicts.select(
        "feed",
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        "path",
        ts_literal(as_of).alias("loaded_time"),
        F.when(ok, F.lit("success")).otherwise(F.lit("failed")).alias("status"),
        F.when(ok, loaded).otherwise(F.lit(0)).cast("bigint").alias("row_count"),
    )


def record_ledger(entries: DataFrame, ledger_path: str) -> None:
    """Append ledger entries (after the data write of their batch)."""
    entries.select(*LEDGER_COLUMNS).write.mode("append").parquet(ledger_path)


# -- merging landed records ------------------------------------------------


def upsert(target: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Replace target rows whose key is in ``delta`` and insert the rest.

    ``delta`` must hold one row per key. Applying the same delta again gives
    the same table.
    """
    kept = target.join(delta.select(key), key, "left_anti")
    return kept.unionByName(delta.select(*target.columns))


# A table that takes upserts is stored in this many slices by a hash of its key.
UPSERT_SLICES = 64


def upsert_stored(wh: Warehouse, namespace: str, name: str, delta: DataFrame, key: str, slices: int = UPSERT_SLICES) -> None:
    """Merge ``delta``, one row per key, into a stored table or make it.

    Only slices with a new or changed row are written again, so a replay writes nothing.
    """
    slice = F.pmod(F.xxhash64(key), F.lit(slices)).cast("int")
    dealt = F.col(key)
    if not wh.exists(namespace, name):
        wh.replace(delta.repartition(dealt), namespace, name, slice)
        return
    delta = materialize(delta)
    numbers = [r[0] for r in delta.select(slice).distinct().collect()]
    stored = wh.read(namespace, name, F.col("slice").isin(numbers))
    changed = [r[0] for r in delta.select(*stored.columns).exceptAll(stored).select(slice).distinct().collect()]
    if changed:
        touched = slice.isin(changed)
        merged = upsert(wh.read(namespace, name, F.col("slice").isin(changed)), delta.where(touched), key)
        wh.put(merged.repartition(dealt), namespace, name, slice)


def landed_records(spark: SparkSession, landing_root: str, feed: str) -> DataFrame:
    """Well-formed landed records of a feed with a key (``_source_file``, ``line_no`` kept)."""
    rows = good_rows(_feed_lines(spark, landing_root, feed), feed)
    key = schemas.FEED_KEYS[schemas.FEED_TABLES[feed]]
    return rows.filter(F.col(key).isNotNull())


def landed_patients(spark: SparkSession, landing_root: str) -> DataFrame:
    """One landed patient record per key: greatest path, then greatest line number."""
    rows = landed_records(spark, landing_root, "patients")
    return latest_per_key(rows, ["patient_id"], order=("_source_file", "line_no")).drop("line_no")


def upsert_patients(spark: SparkSession, source_dir: str, landing_root: str, warehouse_root: str | None = None) -> DataFrame:
    """Merge the landed patient files into the stored table of each patient's latest row.

    A warehouse without that table gets it from the raw table first.
    """
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"))
    data = schemas.names(schemas.PATIENT_COLUMNS)
    if not wh.exists("raw", "latest_patients"):
        target = latest_per_key(read_table(spark, source_dir, "patient_feed"), ["patient_id"]).select(*data)
        upsert_stored(wh, "raw", "latest_patients", target, "patient_id")
    upsert_stored(wh, "raw", "latest_patients", landed_patients(spark, landing_root).select(*data), "patient_id")
    return wh.read("raw", "latest_patients")


# -- reference SQL ------------------------------------------------------------

_FEED_FILES_SQL = (
    "SELECT regexp_extract(path, '^landing/([^/]+)/data/', 1) AS feed, path, size_bytes, modified_at "
    "FROM landed_files WHERE regexp_full_match(path, 'landing/([^/]+)/data/(.*/)?[^/]+\\.csv')"
)

DISCOVER_FEED_FILES_SQL = _FEED_FILES_SQL

PENDING_FEED_FILES_SQL = f"""
SELECT f.feed, f.path,
  EXISTS (SELECT 1 FROM load_ledger l WHERE l.path = f.path AND l.status = 'failed') AS failed_before
FROM ({_FEED_FILES_SQL}) f
WHERE NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.path = f.path AND l.status = 'success')
"""

LEDGER_SUMMARY_SQL = """
SELECT feed, status, count(*) AS attempts, count(DISTINCT path) AS files,
  CAST(sum(row_count) AS BIGINT) AS rows, max(loaded_time) AS last_loaded
FROM (SELECT DISTINCT * FROM load_ledger) d GROUP BY 1, 2
"""

FEED_LOAD_LAG_SQL = f"""
WITH files AS ({_FEED_FILES_SQL}),
feeds AS (SELECT feed FROM files UNION SELECT feed FROM load_ledger),
last AS (SELECT feed, max(loaded_time) FILTER (WHERE status = 'success') AS last_success
         FROM load_ledger GROUP BY 1),
pend AS (SELECT feed, count(*) AS pending_files FROM ({PENDING_FEED_FILES_SQL}) p GROUP BY 1),
never AS (SELECT feed, count(*) AS never_loaded_failed FROM (
            SELECT feed, path FROM load_ledger GROUP BY 1, 2
            HAVING count(*) FILTER (WHERE status = 'success') = 0) x GROUP BY 1)
SELECT feeds.feed, last.last_success,
  CAST(floor(date_diff('second', last.last_success, TIMESTAMP '2026-07-03 06:00:00') / 3600) AS BIGINT)
    AS hours_behind,
  coalesce(pend.pending_files, 0) AS pending_files,
  coalesce(never.never_loaded_failed, 0) AS never_loaded_failed
FROM feeds LEFT JOIN last USING (feed) LEFT JOIN pend USING (feed) LEFT JOIN never USING (feed)
"""

LANDING_MANIFEST_REFRESH_SQL = f"""
SELECT feed, file_name, 'processed' AS status, last_modified,
  TIMESTAMP '2026-07-03 06:00:00' AS processed_time
FROM (SELECT feed, regexp_extract(path, '([^/]+)$', 1) AS file_name, modified_at AS last_modified,
        row_number() OVER (PARTITION BY feed, regexp_extract(path, '([^/]+)$', 1)
                           ORDER BY modified_at DESC) AS r
      FROM ({_FEED_FILES_SQL}) f) x
WHERE r = 1
"""


def _copies_sql(table: str) -> str:
    columns = ", ".join(schemas.raw_columns(table))
    return f"SELECT _source_file AS path, count(*) AS n FROM {table} GROUP BY {columns}"


RAW_LOAD_AUDIT_SQL = f"""
WITH copies AS ({" UNION ALL ".join(_copies_sql(t) for t in schemas.FEED_KEYS)}),
files AS (SELECT path, CAST(sum(n) AS BIGINT) AS raw_rows, min(n) >= 2 AS twice FROM copies GROUP BY 1),
last AS (SELECT path, loaded_time, row_count FROM load_ledger WHERE status = 'success'
         QUALIFY row_number() OVER (PARTITION BY path ORDER BY loaded_time DESC, row_count DESC) = 1),
paths AS (SELECT path FROM load_ledger UNION SELECT path FROM files),
c AS (SELECT p.path, coalesce(f.raw_rows, 0) AS raw_rows,
        CASE WHEN l.path IS NULL THEN 0 WHEN l.loaded_time >= TIMESTAMP '2024-04-01 00:00:00' THEN l.row_count END AS ledger_rows,
        coalesce(f.twice, FALSE) AS appended_twice
      FROM paths p LEFT JOIN files f ON f.path = p.path LEFT JOIN last l ON l.path = p.path)
SELECT path, raw_rows, ledger_rows, raw_rows = ledger_rows AS agrees, appended_twice FROM c
"""
