"""Orchestrated runs: full bronze/silver refresh, the daily medallion run and
incremental gold runs.

Tables live under a warehouse root as ``<root>/<namespace>/<table>`` (Parquet).
Bronze and silver are replaced whole on every run. Gold is created on the first
run and then only grows: type-2 dimensions version changed keys, lookups append
unseen members and facts append unseen ids, so a rerun with the same inputs
changes nothing.

Every write makes new files beside the old ones, so a run that breaks off loses nothing
and the next one goes on from the complete tables.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar import config
from carestar.operators.dedup import latest_per_key
from carestar.operators.facts import new_rows_only
from carestar.operators.keys import lookups_new_members, max_key
from carestar.plans import bronze, gold, history, ingest
from carestar.plans import silver as S
from carestar.runtime import materialize, scratch_path
from carestar.sources import landing
from carestar.sources.feeds import read_table
from carestar.sources.warehouse import Warehouse

BRONZE = {
    "bronze_appointments": bronze.bronze_appointments,
    "bronze_branches": bronze.bronze_branches,
    "bronze_assessments": bronze.bronze_assessments,
    "bronze_treatments": bronze.bronze_treatments,
    "bronze_patients": bronze.bronze_patients,
    "bronze_practitioners": bronze.bronze_practitioners,
}
QUARANTINE = {
    "quarantine_patients": bronze.quarantine_patients,
    "quarantine_practitioners": bronze.quarantine_practitioners,
}
SILVER = {
    "silver_appointments": S.silver_appointments,
    "silver_branches": S.silver_branches,
    "silver_assessments": S.silver_assessments,
    "silver_treatments": S.silver_treatments,
    "silver_patients": S.silver_patients,
    "silver_practitioners": S.silver_practitioners,
}
SCD2 = {
    "dim_patient": gold.PATIENT,
    "dim_practitioner": gold.PRACTITIONER,
    "dim_branch": gold.BRANCH,
    "dim_location": gold.LOCATION,
}
SCD2_SOURCE = {
    "dim_patient": "patients",
    "dim_practitioner": "practitioners",
    "dim_branch": "branches",
    "dim_location": "branches",
}
FACTS = {
    "fact_appointments": "appointment_id",
    "fact_assessments": "assessment_id",
    "fact_treatments": "treatment_id",
}


def _counts(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def refresh_bronze_silver(spark: SparkSession, source_dir: str, wh: Warehouse,
                          as_of=config.DEFAULT_AS_OF) -> list[tuple[str, int]]:
    """Replace the bronze, quarantine, silver and reject tables; return row counts."""
    counts = []
    for name, job in BRONZE.items():
        counts.append((name, wh.replace(job(spark, source_dir), "bronze", name)))
    for name, job in QUARANTINE.items():
        counts.append((name, wh.replace(job(spark, source_dir), "quarantine", name)))
    for name, job in SILVER.items():
        counts.append((name, wh.replace(job(spark, source_dir, as_of), "silver", name)))
    counts.append(("rejected_patients",
                   wh.replace(S.rejected_patients(spark, source_dir, as_of), "rejects", "rejected_patients")))
    return counts


def bronze_silver_refresh(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                          as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Replace the fifteen bronze, quarantine, silver and reject tables in one refresh."""
    root = warehouse_root or scratch_path(spark, "warehouse")
    return _counts(spark, refresh_bronze_silver(spark, source_dir, Warehouse(spark, root), as_of))


class _SilverFromWarehouse(gold.GoldBuild):
    """A gold build whose silver inputs are the warehouse's silver tables."""

    def __init__(self, spark, source_dir, wh: Warehouse, as_of):
        super().__init__(spark, source_dir, as_of)
        for feed in ("appointments", "assessments", "treatments", "patients", "practitioners", "branches"):
            self.__dict__[f"silver_{feed}"] = wh.read("silver", f"silver_{feed}")


def _apply_gold(g: gold.GoldBuild, wh: Warehouse, run_ts) -> list[tuple[str, int]]:
    """Apply the current silver state to the gold tables.

    Tables that exist get new versions, members and fact rows only; one that is missing, because
    it is the first run or an earlier one broke off, is built alone. A table is complete
    before the next one, which may refer to it, is begun.

    Lookups and facts keep the greatest load that they cover, and read later ones only.
    Loads must therefore have ascending batch ids.
    """
    counts = []
    for name, spec in SCD2.items():
        if wh.exists("gold", name):
            latest = latest_per_key(g.silver(SCD2_SOURCE[name]), [spec.key])
            counts.append((name, gold.store_changes(wh, name, latest, spec, run_ts, g.epoch)))
        else:
            counts.append((name, wh.replace(getattr(g, name), "gold", name, gold.version_slice())))
        g.__dict__[name] = wh.read("gold", name)
    newest = {feed: g.silver(feed).agg(F.max("_batch_id")).first()[0] or 0 for feed in gold.EVENT_KEYS}

    def later_rows(feed: str, name: str) -> DataFrame | None:
        """Silver rows of loads that a stored table doesn't cover; None if there are none."""
        mark = wh.mark("gold", name) or 0
        return g.silver(feed).where(F.col("_batch_id") > mark) if newest[feed] > mark else None

    missing = [name for name in gold.LOOKUPS if not wh.exists("gold", name)]
    g.build_lookups(missing)
    for name in missing:
        wh.replace(g.lookup(name), "gold", name, mark=newest[gold.LOOKUPS[name][0]])
    for feed in gold.EVENT_KEYS:
        stored = {name: (columns, sk) for name, (source, columns, sk) in gold.LOOKUPS.items() if source == feed and name not in missing}
        behind = min(stored, key=lambda name: wh.mark("gold", name) or 0, default=None)
        if stored and (rows := later_rows(feed, behind)) is not None:
            unseen = lookups_new_members({name: wh.read("gold", name) for name in stored}, rows, stored)
            for name, members in unseen.items():
                wh.append(members, "gold", name, mark=newest[feed])
    for name in gold.LOOKUPS:
        g._lookups[name] = wh.read("gold", name)
        counts.append((name, g._lookups[name].count()))
    for name, key in FACTS.items():
        feed = name.removeprefix("fact_")
        if not wh.exists("gold", name):
            rows, month = gold.by_month(getattr(g, name), name, g.silver(feed))
            wh.replace(rows, "gold", name, month, newest[feed])
        elif (later := later_rows(feed, name)) is not None:
            loaded = wh.read("gold", name)
            new = new_rows_only(latest_per_key(later, [key]), loaded, key)
            rows, month = gold.by_month(g.fact_rows(name, new, loaded), name, later)
            wh.append(rows, "gold", name, month, newest[feed])
        g.__dict__[name] = wh.read("gold", name)
        counts.append((name, g.__dict__[name].count()))
    return counts


def medallion_run(spark: SparkSession, source_dir: str | tuple[str, str], warehouse_root: str | None = None,
                  as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Build all thirty tables for one run date, in dependency order.

    The first run creates gold; later runs apply the refreshed silver tables to
    it incrementally. Returns one row per table with the rows written.
    """
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"))
    counts = refresh_bronze_silver(spark, source_dir, wh, as_of)
    counts = [c for c in counts if c[0] != "rejected_patients"]
    g = _SilverFromWarehouse(spark, source_dir, wh, as_of)
    counts += _apply_gold(g, wh, _dt.datetime.combine(config.to_date(as_of), _dt.time()))
    return _counts(spark, counts)


def landing_to_gold_run(spark: SparkSession, source_dir: str, landing_root: str, batch_id: int, as_of,
                        warehouse_root: str | None = None, first_run_as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """The whole daily job: load newly landed files as batch ``batch_id`` and bring every layer up to date.

    Enters the feed files in the manifest, appends the rows of accepted files to the raw tables and an
    entry for each pending file to the ledger, rebuilds bronze and silver and applies them to gold. A warehouse without
    gold tables gets them from the raw tables in ``source_dir`` first. Returns a row for each row that was inserted into
    or closed in the ledger and the gold tables. Each run needs a greater batch id than all before.
    """
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"))
    if not wh.exists("gold", "fact_treatments"):
        # Bronze and silver are rebuilt below, with the new files, so gold alone is built here.
        first_ts = _dt.datetime.combine(config.to_date(first_run_as_of), _dt.time())
        _apply_gold(gold.GoldBuild(spark, source_dir, first_run_as_of), wh, first_ts)
    if not wh.exists("landing", "ledger"):
        wh.replace(read_table(spark, source_dir, "load_ledger").select(*ingest.LEDGER_COLUMNS), "landing", "ledger")
    files = landing.feed_files(landing.list_landing(spark, landing_root))
    manifest = wh.read("landing", "manifest") if wh.exists("landing", "manifest") else landing.empty_manifest(spark)
    wh.replace(landing.refresh_manifest(files, manifest, as_of), "landing", "manifest")

    raw = f"{wh.root}/raw_batches"
    entries = materialize(ingest.load_batch(spark, landing_root, wh.read("landing", "ledger"), raw, batch_id, as_of))
    wh.append(entries.select(*ingest.LEDGER_COLUMNS), "landing", "ledger")
    # What is stored is never changed, so these still show the state before the run after it.
    before = {name: wh.read("gold", name) for name in [*SCD2, *gold.LOOKUPS, *FACTS]}
    parts = {name: wh.parts("gold", name) for name in FACTS}
    medallion_run(spark, (source_dir, raw), wh.root, as_of)
    changes = [entries.select(F.lit("load_ledger").alias("table_name"), F.col("path").alias("natural_key"), F.lit(None).cast("bigint").alias("surrogate_key"), F.lit("inserted").alias("change"))]
    for name, old in before.items():
        # Facts only grow, so what they gained is what the run appended.
        new = wh.read_since("gold", name, parts[name]) if name in FACTS else wh.read("gold", name)
        changes += _changes(name, old, new)
    return reduce(DataFrame.unionByName, changes)


def _changes(name: str, old: DataFrame, new: DataFrame) -> list[DataFrame]:
    """Rows inserted into a gold table, and versions closed in it. Of a fact, ``new`` has the inserted rows alone."""
    if name in SCD2:
        key, sk = SCD2[name].key, SCD2[name].sk
    elif name in gold.LOOKUPS:
        _, (key, *_), sk = gold.LOOKUPS[name]
    else:
        key, sk = FACTS[name], "assessment_sk" if name == "fact_assessments" else None

    def rows(df: DataFrame, change: str) -> DataFrame:
        number = F.lit(None) if sk is None else F.col(sk)
        return df.select(F.lit(name).alias("table_name"), F.col(key).alias("natural_key"), number.cast("bigint").alias("surrogate_key"), F.lit(change).alias("change"))

    found = [rows(new if name in FACTS else new.where(F.col(sk) > max_key(old, sk)), "inserted")]
    if name in SCD2:
        found.append(rows(new.where("NOT is_current").join(old.where("is_current").select(sk), sk, "left_semi"), "closed"))
    return found


HISTORIES = {
    "dim_patient": history.patient_history_replay,
    "dim_practitioner": history.practitioner_history_replay,
    "dim_branch": history.branch_history_replay,
    "dim_location": history.location_history_replay,
}
EVENT_DATES = {
    "appointments": "appointment_date",
    "assessments": "assessment_date",
    "treatments": "treatment_start_date",
}


def gold_history_rebuild(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                         as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Rebuild all gold tables from every raw load, with full dimension histories.

    Unlike a first run, which knows only the newest version of each key, every fact points to
    the versions that were valid on its own date. Replaces the four dimensions, nine lookups and
    three facts of the warehouse, so a second rebuild gives the same tables. Returns for
    each fact row its id, date and dimension keys.
    """
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"))
    g = gold.GoldBuild(spark, source_dir, as_of)
    newest = {feed: g.silver(feed).agg(F.max("_batch_id")).first()[0] or 0 for feed in gold.EVENT_KEYS}
    for name, replay in HISTORIES.items():
        g.__dict__[name] = replay(spark, source_dir, wh.root)
    g.build_lookups(gold.LOOKUPS)
    for name in gold.LOOKUPS:
        wh.replace(g.lookup(name), "gold", name, mark=newest[gold.LOOKUPS[name][0]])
        g._lookups[name] = wh.read("gold", name)
    parts = []
    for name, key in FACTS.items():
        feed = name.removeprefix("fact_")
        rows, month = gold.by_month(getattr(g, name), name, g.silver(feed))
        wh.replace(rows, "gold", name, month, newest[feed])
        g.__dict__[name] = wh.read("gold", name)
        links = g.__dict__[name].withColumn("fact_id", F.col(key))
        if name in gold.FACT_DATES:
            links = links.withColumn("event_date", F.col(gold.FACT_DATES[name]))
        else:
            links = links.join(g.latest(feed, key, EVENT_DATES[feed]).toDF("fact_id", "event_date"), "fact_id")
        parts.append(links.select(
            F.lit(feed).alias("fact"), "fact_id", "event_date", "patient_fk", "practitioner_fk", "branch_fk"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def gold_incremental_run(spark: SparkSession, source_dir: str, warehouse_root: str,
                         new_rows: dict[str, DataFrame], run_date,
                         first_run_as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """First gold run over the raw tables, then one new batch applied to it.

    ``new_rows`` maps each raw table name to the rows of the new batch (same
    columns as the raw table). Returns per gold table the rows before and after.
    """
    wh = Warehouse(spark, warehouse_root)
    # Parsed once, as every table reads the batch.
    new_rows = {table: materialize(rows) for table, rows in new_rows.items()}
    first_ts = _dt.datetime.combine(config.to_date(first_run_as_of), _dt.time())
    before = dict(_apply_gold(gold.GoldBuild(spark, source_dir, first_run_as_of), wh, first_ts))

    class _WithBatch(gold.GoldBuild):
        def raw(self, table: str) -> DataFrame:
            base = super().raw(table)
            extra = new_rows.get(table)
            return base if extra is None else base.unionByName(extra.select(*base.columns))

    g = _WithBatch(spark, source_dir, run_date)
    run_ts = _dt.datetime.combine(config.to_date(run_date), _dt.time())
    after = _apply_gold(g, wh, run_ts)
    rows = [(name, before[name], n) for name, n in after]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")
