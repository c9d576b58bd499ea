"""Ingest newly arrived feed files as a stream, each file exactly once.

Each micro-batch only numbers and stores its lines, so that many small ones stay cheap. Once the
stream is drained, the lines that arrived since the last run are loaded together: malformed files are
rejected whole and the rows of the others go to the raw tables. The outcome of every file
goes to a record, which later runs consult: a path in it is not loaded
again, even if the file is rewritten. How old a file is does not matter, so one that
arrives late with an old timestamp is loaded too. Record, raw tables and
checkpoint belong together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar import schemas
from carestar.plans.ingest import good_rows
from carestar.runtime import materialize
from carestar.sources import csv_lines, landing
from carestar.streaming.sinks import BATCH_COLUMN, read_sink, write_batch

LINE_SCHEMA = "path string, line_no int, line string"
RECORD_SCHEMA = "feed string, path string, row_count bigint, loaded boolean"

# The file source ignores files that are older than the newest one by more than this, by default a week.
ANY_AGE = "36500d"


def load_arrivals(arrivals: DataFrame, done: DataFrame, raw_root: str, record_path: str) -> None:
    """Load the files among the ``arrivals`` since the last run, without paths that are ``done`` or in the record.

    The rows are stored under the first micro-batch they come from and the record, written last, under the last one. So a
    run that follows a broken one writes over what that left.
    """
    record = read_sink(arrivals.sparkSession, record_path, RECORD_SCHEMA)
    covered = record.agg(F.max(BATCH_COLUMN)).first()[0]
    first = 0 if covered is None else covered + 1
    arrivals = arrivals.where(F.col(BATCH_COLUMN) >= first)
    last = arrivals.agg(F.max(BATCH_COLUMN)).first()[0]
    if last is None:
        return
    # Of a file that was rewritten in the meantime, what arrived first counts.
    versions = arrivals.groupBy("path").agg(F.min(BATCH_COLUMN).alias(BATCH_COLUMN))
    versions = versions.join(done, "path", "left_anti").join(record.select("path"), "path", "left_anti")
    staged = materialize(arrivals.join(versions, ["path", BATCH_COLUMN], "left_semi").drop(BATCH_COLUMN))
    verdicts = materialize(csv_lines.file_verdicts(staged))
    loaded = F.col("bad_lines") == 0
    accepted = verdicts.filter(loaded).select("path")
    for feed, table in schemas.FEED_TABLES.items():
        rows = good_rows(staged, feed).join(accepted, F.col("_source_file") == F.col("path"), "left_semi")
        names = schemas.names(schemas.TABLE_COLUMNS[table])
        write_batch(rows.select(*names, "_source_file"), f"{raw_root}/{table}", first)
    rows_loaded = F.when(loaded, F.col("data_lines")).otherwise(0).cast("bigint")
    write_batch(verdicts.select("feed", "path", rows_loaded.alias("row_count"), loaded.alias("loaded")), record_path, last)


def ingest_available(spark: SparkSession, landing_root: str, ledger: DataFrame,
                     raw_root: str, record_path: str, checkpoint: str,
                     files_per_trigger: int = 1000) -> DataFrame:
    """Load every file that arrived since the last run, then stop.

    Returns one row per file loaded by this or an earlier run (feed, path, row_count).
    """
    stream = (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", ANY_AGE)
        .load(landing_root)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_start"),
        )
    )
    arrived = f"{raw_root}/arrived_lines"

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(csv_lines.number_lines(batch, landing_root), arrived, batch_id)

    query = (
        stream.writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    load_arrivals(read_sink(spark, arrived, LINE_SCHEMA), landing.loaded_paths(ledger), raw_root, record_path)
    return read_sink(spark, record_path, RECORD_SCHEMA).filter("loaded").select("feed", "path", "row_count")
