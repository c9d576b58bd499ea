"""Dimension history: replays, snapshots, change sets and multi-run loads.

A replay rebuilds the version history a dimension would have if every load had
been applied in order, each with its own run date (its load day at 00:00:00,
also the ``as_of`` of its silver rules). It is computed in one pass by
:func:`carestar.operators.scd2.scd2_replay`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar import config
from carestar.functions.cleanse import batch_day
from carestar.operators.dedup import latest_per_key
from carestar.operators.facts import new_rows_only
from carestar.operators.keys import lookup_build, lookup_new_members
from carestar.operators.scd2 import scd2_replay, scd2_versions, ts_literal, with_hash
from carestar.plans import gold
from carestar.plans import silver as S
from carestar.plans import sqltext
from carestar.runtime import materialize, scratch_path
from carestar.sources.feeds import read_feed
from carestar.sources.warehouse import Warehouse


def patient_versions(raw_patients: DataFrame, epoch=config.EPOCH) -> DataFrame:
    """Full patient history from raw rows of many loads."""
    rows = S.cleanse_patients(raw_patients, batch_day("_batch_id"))
    return scd2_replay(rows, gold.PATIENT, epoch)


def patient_insurers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each patient's insurer over time, from the versions of :func:`patient_history_replay`."""
    rows = S.cleanse_patients(read_feed(spark, source_dir, "patient_feed"), batch_day("_batch_id"))
    return materialize(scd2_versions(rows, gold.PATIENT).select("patient_id", "effective_from", "effective_to", "insurance_provider"))


def _stored_history(spark: SparkSession, name: str, versions: DataFrame, warehouse_root: str | None) -> DataFrame:
    """Write a dimension's full history in place of what the warehouse has of it."""
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"))
    wh.replace(versions, "gold", name, gold.version_slice())
    return wh.read("gold", name)


def patient_history_replay(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """All versions of every patient over all loads."""
    return _stored_history(spark, "dim_patient", patient_versions(read_feed(spark, source_dir, "patient_feed")), warehouse_root)


def branch_history_replay(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """All versions of every branch over all loads."""
    rows = S.cleanse_branches(read_feed(spark, source_dir, "branch_feed"), batch_day("_batch_id"))
    return _stored_history(spark, "dim_branch", scd2_replay(rows, gold.BRANCH), warehouse_root)


def location_history_replay(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Address and contact versions of every branch over all loads."""
    rows = S.cleanse_branches(read_feed(spark, source_dir, "branch_feed"), batch_day("_batch_id"))
    return _stored_history(spark, "dim_location", scd2_replay(rows, gold.LOCATION), warehouse_root)


def practitioner_history_replay(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """All versions of every practitioner over all loads."""
    rows = S.cleanse_practitioners(read_feed(spark, source_dir, "practitioner_feed"), batch_day("_batch_id"))
    return _stored_history(spark, "dim_practitioner", scd2_replay(rows, gold.PRACTITIONER), warehouse_root)


def versions_valid_at(versions: DataFrame, at) -> DataFrame:
    """The version of each key valid at instant ``at`` (NULL end counts as open)."""
    t = ts_literal(at)
    return versions.filter(
        (F.col("effective_from") <= t)
        & (F.col("effective_to").isNull() | (t < F.col("effective_to")))
    )


def patient_snapshot_as_of(spark: SparkSession, source_dir: str,
                           at="2025-07-01 00:00:00") -> DataFrame:
    versions = patient_versions(read_feed(spark, source_dir, "patient_feed"))
    return versions_valid_at(versions, at).select(
        "patient_id", "patient_sk", "insurance_provider", "city", "hash_value"
    )


def insurer_switches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients whose insurer changed between consecutive versions (NULL-safe)."""
    versions = patient_versions(read_feed(spark, source_dir, "patient_feed"))
    w = Window.partitionBy("patient_id").orderBy("effective_from", "patient_sk")
    prev = F.lag("insurance_provider").over(w)
    first = F.row_number().over(w) == 1
    marked = versions.select(
        "patient_id", "insurance_provider", "is_current", "effective_from", "patient_sk",
        (~first & ~prev.eqNullSafe(F.col("insurance_provider"))).alias("_switch"),
    )
    return (
        marked.groupBy("patient_id")
        .agg(
            F.sum(F.col("_switch").cast("long")).alias("switches"),
            F.min_by("insurance_provider", F.struct("effective_from", "patient_sk")).alias("first_insurer"),
            F.max_by("insurance_provider", F.when(F.col("is_current"), F.col("patient_sk"))).alias("current_insurer"),
        )
        .filter(F.col("switches") > 0)
    )


END_TEXT = "9999-12-31 00:00:00"


def integrity_violations(versions: DataFrame, key: str, sk: str) -> DataFrame:
    """Per key, the type-2 laws a version history breaks (one row per law)."""
    w = Window.partitionBy(key).orderBy("effective_from", sk)
    prev_to = F.lag("effective_to").over(w)
    end = ts_literal(END_TEXT)
    sk_count = F.count(F.lit(1)).over(Window.partitionBy(sk))
    checked = versions.select(
        key,
        F.col("is_current"),
        (F.col("effective_from") < prev_to).alias("overlap"),
        (F.col("effective_from") > prev_to).alias("gap"),
        (
            (F.col("is_current") & ~F.col("effective_to").eqNullSafe(end))
            | (~F.col("is_current") & F.col("effective_to").eqNullSafe(end))
        ).alias("open_closed"),
        (sk_count > 1).alias("duplicate_sk"),
    )
    per_key = checked.groupBy(key).agg(
        F.sum(F.col("is_current").cast("int")).alias("_current"),
        F.max(F.coalesce(F.col("overlap"), F.lit(False))).alias("overlap"),
        F.max(F.coalesce(F.col("gap"), F.lit(False))).alias("gap"),
        F.max("open_closed").alias("open_closed"),
        F.max("duplicate_sk").alias("duplicate_sk"),
    )
    laws = F.array(
        F.when(F.col("_current") == 0, F.lit("no_current")),
        F.when(F.col("_current") > 1, F.lit("many_current")),
        F.when(F.col("overlap"), F.lit("overlap")),
        F.when(F.col("gap"), F.lit("gap")),
        F.when(F.col("open_closed"), F.lit("open_closed")),
        F.when(F.col("duplicate_sk"), F.lit("duplicate_sk")),
    )
    return (
        per_key.select(key, F.explode(F.array_compact(laws)).alias("violation"))
    )


def scd2_integrity_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    versions = patient_versions(read_feed(spark, source_dir, "patient_feed"))
    return integrity_violations(versions, "patient_id", "patient_sk")


CUTOFF_BATCH = 20260101000


def patient_change_set(spark: SparkSession, source_dir: str, cutoff_batch: int = CUTOFF_BATCH,
                       old_as_of="2026-01-01", new_as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Patients new or changed in loads at or after ``cutoff_batch`` against the
    dimension built from the loads before it."""
    raw = read_feed(spark, source_dir, "patient_feed")
    before = raw.filter(F.col("_batch_id") < cutoff_batch)
    after = raw.filter(F.col("_batch_id") >= cutoff_batch)
    old = gold.scd2_first_run(S.cleanse_patients(before, old_as_of), gold.PATIENT)
    new = with_hash(
        latest_per_key(S.cleanse_patients(after, new_as_of), ["patient_id"]), gold.PATIENT
    ).select("patient_id", F.col("hash_value").alias("new_hash"))
    cur = old.filter("is_current").select(
        F.col("patient_id").alias("_old_id"), F.col("hash_value").alias("old_hash")
    )
    joined = new.join(cur, F.col("patient_id") == F.col("_old_id"), "left")
    return joined.filter(
        F.col("_old_id").isNull() | (F.col("old_hash") != F.col("new_hash"))
    ).select(
        "patient_id",
        F.when(F.col("_old_id").isNull(), F.lit("new")).otherwise(F.lit("changed")).alias("change"),
        "old_hash",
        "new_hash",
    )


def therapy_type_lookup_extend(spark: SparkSession, source_dir: str,
                               first_run_before_batch: int = 20240401000,
                               warehouse_root: str | None = None) -> DataFrame:
    """A lookup built from early loads, then extended by a later run over all rows.

    The second run only appends to the stored table.
    """
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"))
    rows = S.cleanse_treatments(read_feed(spark, source_dir, "treatment_feed"))
    run1 = lookup_build(rows.filter(F.col("_batch_id") < first_run_before_batch),
                        ["therapy_type"], "therapy_type_sk")
    wh.replace(run1.select("therapy_type_sk", "therapy_type"), "gold", "dim_therapy_type")
    unseen = lookup_new_members(wh.read("gold", "dim_therapy_type"), rows, ["therapy_type"], "therapy_type_sk")
    wh.append(unseen, "gold", "dim_therapy_type")
    return wh.read("gold", "dim_therapy_type")


def fact_appointments_insert_only(spark: SparkSession, source_dir: str,
                                  run1_before_batch: int = 20260101000,
                                  run1_as_of="2026-01-01",
                                  run2_as_of=config.DEFAULT_AS_OF,
                                  warehouse_root: str | None = None) -> DataFrame:
    """Two runs into a stored fact: the second appends unseen appointment ids and revises none."""
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"))
    raw = read_feed(spark, source_dir, "appointment_feed")

    def run(rows, as_of, tag):
        latest = latest_per_key(S.cleanse_appointments(rows, as_of), ["appointment_id"])
        return latest.select(
            "appointment_id", "appointment_date", "appointment_status", "payment_amount",
            F.lit(tag).alias("first_run"),
        )

    first = run(raw.filter(F.col("_batch_id") < run1_before_batch), run1_as_of, 1)
    wh.replace(first, "gold", "fact_appointments")
    second = run(raw, run2_as_of, 2)
    wh.append(new_rows_only(second, wh.read("gold", "fact_appointments"), "appointment_id"), "gold", "fact_appointments")
    return wh.read("gold", "fact_appointments")


def apply_landed_patients(spark: SparkSession, source_dir: str, landed: DataFrame,
                          run_date="2026-07-03", first_run_as_of=config.DEFAULT_AS_OF,
                          warehouse_root: str | None = None) -> DataFrame:
    """Apply landed patient records as one later load to the stored patient dimension.

    A warehouse without that dimension gets its first run from the raw table. Applying the
    same records again changes nothing.

    ``landed`` holds parsed patient records with ``_source_file`` and ``line_no``;
    silver rules run at ``run_date``, then one record per key is kept (greatest
    file, then greatest line) and applied at ``run_date`` 00:00:00.
    """
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"))
    if not wh.exists("gold", "dim_patient"):
        first = gold.GoldBuild(spark, source_dir, first_run_as_of).dim_patient
        wh.replace(first, "gold", "dim_patient", gold.version_slice())
    rows = S.cleanse_patients(landed, run_date)
    latest = latest_per_key(rows, ["patient_id"], order=("_source_file", "line_no"))
    gold.store_changes(wh, "dim_patient", latest, gold.PATIENT, config.to_date(run_date))
    return wh.read("gold", "dim_patient")


# -- reference SQL ------------------------------------------------------------

_LOAD_DAY_SQL = "CAST(strptime(CAST(_batch_id // 1000 AS VARCHAR), '%Y%m%d') AS DATE)"


def replay_sql(silver_sql: str, spec, silver_cols: list[str]) -> str:
    """Version history of a type-2 dimension replayed from every load (SQL)."""
    tie = ", ".join(f"CAST({c} AS VARCHAR) DESC NULLS LAST" for c in silver_cols)
    h = sqltext.row_hash(spec.tracked, spec.null_token)
    k = spec.key
    return f"""
WITH per_load AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {k}, _batch_id
                 ORDER BY _source_file DESC, {tie}) AS _rn FROM ({silver_sql}) s
                 WHERE {k} IS NOT NULL) x WHERE _rn = 1),
hashed AS (SELECT *, {h} AS hash_value, CAST({_LOAD_DAY_SQL} AS TIMESTAMP) AS _run FROM per_load),
marked AS (SELECT *, lag(hash_value) OVER (PARTITION BY {k} ORDER BY _batch_id) AS _prev FROM hashed),
starts AS (SELECT * FROM marked WHERE _prev IS NULL OR _prev <> hash_value)
SELECT row_number() OVER (ORDER BY _batch_id, {k}) AS {spec.sk}, {k}, {sqltext.cols(spec.attributes)},
  CASE WHEN _prev IS NULL THEN TIMESTAMP '2024-01-01 00:00:00' ELSE _run END AS effective_from,
  coalesce(lead(_run) OVER (PARTITION BY {k} ORDER BY _batch_id), TIMESTAMP '9999-12-31 00:00:00')
    AS effective_to,
  lead(_run) OVER (PARTITION BY {k} ORDER BY _batch_id) IS NULL AS is_current,
  hash_value
FROM starts
"""


PATIENT_HISTORY_REPLAY_SQL = replay_sql(
    sqltext.silver("patients_by_load"), gold.PATIENT,
    ["patient_id", *gold.PATIENT.attributes, "_batch_id", "_source_file"])
_BRANCH_COLUMNS = (
    ["branch_id", "branch_name", "branch_type", "address", "city", "state", "zip_code", "phone",
     "email", "manager_name", "opening_date", "total_beds", "emergency_services",
     "mental_health_unit", "operating_hours", "working_hours", "accreditation", "region",
     "latitude", "longitude", "status", "_batch_id", "_source_file"])
BRANCH_HISTORY_REPLAY_SQL = replay_sql(sqltext.silver("branches_by_load"), gold.BRANCH, _BRANCH_COLUMNS)
LOCATION_HISTORY_REPLAY_SQL = replay_sql(sqltext.silver("branches_by_load"), gold.LOCATION, _BRANCH_COLUMNS)

PATIENT_SNAPSHOT_AS_OF_SQL = f"""
SELECT patient_id, patient_sk, insurance_provider, city, hash_value FROM ({PATIENT_HISTORY_REPLAY_SQL}) v
WHERE effective_from <= TIMESTAMP '2025-07-01 00:00:00'
  AND (effective_to IS NULL OR TIMESTAMP '2025-07-01 00:00:00' < effective_to)
"""

INSURER_SWITCHES_SQL = f"""
WITH v AS (SELECT *, lag(insurance_provider) OVER (PARTITION BY patient_id ORDER BY effective_from, patient_sk)
                  AS _prev,
                  row_number() OVER (PARTITION BY patient_id ORDER BY effective_from, patient_sk) AS _n
           FROM ({PATIENT_HISTORY_REPLAY_SQL}) r)
SELECT patient_id,
  count(*) FILTER (WHERE _n > 1 AND _prev IS DISTINCT FROM insurance_provider) AS switches,
  max(CASE WHEN _n = 1 THEN insurance_provider END) AS first_insurer,
  max(CASE WHEN is_current THEN insurance_provider END) AS current_insurer
FROM v GROUP BY patient_id
HAVING count(*) FILTER (WHERE _n > 1 AND _prev IS DISTINCT FROM insurance_provider) > 0
"""

THERAPY_TYPE_LOOKUP_EXTEND_SQL = f"""
WITH s AS ({sqltext.silver('treatments')}),
run1 AS (SELECT row_number() OVER (ORDER BY therapy_type) AS therapy_type_sk, therapy_type
         FROM (SELECT DISTINCT therapy_type FROM s WHERE therapy_type IS NOT NULL
               AND _batch_id < 20240401000) d),
top AS (SELECT coalesce(max(therapy_type_sk), 0) AS m FROM run1),
unseen AS (SELECT DISTINCT therapy_type FROM s WHERE therapy_type IS NOT NULL
           AND therapy_type NOT IN (SELECT therapy_type FROM run1))
SELECT therapy_type_sk, therapy_type FROM run1
UNION ALL
SELECT (SELECT m FROM top) + row_number() OVER (ORDER BY therapy_type), therapy_type FROM unseen
"""
