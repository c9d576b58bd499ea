"""Operational and clinical reports over the warehouse.

Event reports start from the same rows as the facts: silver rows reduced to the
latest delivery per event id. Every report is a grouped aggregation (partial
aggregation before the shuffle absorbs hot groups such as the telehealth pool
practitioner) or a bounded window; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar import config, schemas
from carestar.functions.cleanse import batch_day
from carestar.operators.dedup import earliest_per_key, latest_per_key, split_repeated
from carestar.operators.joins import point_in_time_join
from carestar.plans import bronze, gold
from carestar.plans import silver as S
from carestar.plans import sqltext
from carestar.plans.history import PATIENT_HISTORY_REPLAY_SQL, patient_insurers
from carestar.runtime import broadcast_if_small, stored
from carestar.sources.feeds import read_feed


def _month(c: str):
    return F.trunc(F.col(c), "month").alias("month")


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def _status():
    return F.col("appointment_status")


def monthly_visits_by_branch(spark: SparkSession, source_dir: str,
                             as_of=config.DEFAULT_AS_OF) -> DataFrame:
    rows = gold.GoldBuild(spark, source_dir, as_of).latest(
        "appointments", "branch_id", "appointment_date", "appointment_status")
    return (
        rows.filter(F.col("appointment_date").isNotNull())
        .groupBy("branch_id", _month("appointment_date"))
        .agg(
            _count_if(_status() == "Completed").alias("completed"),
            _count_if(_status() == "Cancelled").alias("cancelled"),
            _count_if(_status() == "No-Show").alias("no_show"),
            _count_if(_status() == "Scheduled").alias("scheduled"),
            F.count(F.lit(1)).alias("total"),
        )
    )


def practitioner_monthly_load(spark: SparkSession, source_dir: str,
                              as_of=config.DEFAULT_AS_OF) -> DataFrame:
    rows = gold.GoldBuild(spark, source_dir, as_of).latest(
        "appointments", "patient_id", "doctor_id", "appointment_date", "appointment_status", "consultation_duration_minutes")
    done = rows.filter(
        F.col("doctor_id").isNotNull() & F.col("appointment_date").isNotNull()
        & (_status() == "Completed")
    )
    return done.groupBy("doctor_id", _month("appointment_date")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.coalesce(F.sum("consultation_duration_minutes"), F.lit(0)).cast("bigint").alias("minutes"),
        F.countDistinct("patient_id").alias("patients"),
    )


def _completed_waits(spark, source_dir, as_of):
    rows = gold.GoldBuild(spark, source_dir, as_of).latest(
        "appointments", "branch_id", "appointment_status", "wait_time_minutes")
    wait = F.col("wait_time_minutes")
    return rows.filter((_status() == "Completed") & wait.isNotNull() & (wait >= 0))


def wait_time_by_branch(spark: SparkSession, source_dir: str,
                        as_of=config.DEFAULT_AS_OF) -> DataFrame:
    return _completed_waits(spark, source_dir, as_of).groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg("wait_time_minutes").alias("avg_wait"),
        F.max("wait_time_minutes").alias("max_wait"),
    )


def approx_wait_time_quantiles(spark: SparkSession, source_dir: str,
                               as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Median and 90th percentile per branch from a mergeable quantile sketch."""
    q = F.percentile_approx("wait_time_minutes", [0.5, 0.9], 10000)
    return (
        _completed_waits(spark, source_dir, as_of)
        .groupBy("branch_id")
        .agg(F.count(F.lit(1)).alias("visits"), q.alias("_q"))
        .select("branch_id", "visits", F.col("_q")[0].cast("int").alias("p50"),
                F.col("_q")[1].cast("int").alias("p90"))
    )


def approx_distinct_patients_by_branch_month(spark: SparkSession, source_dir: str,
                                             as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Distinct patients per branch and month from a HyperLogLog++ sketch."""
    rows = gold.GoldBuild(spark, source_dir, as_of).latest(
        "appointments", "patient_id", "branch_id", "appointment_date")
    return (
        rows.filter(F.col("appointment_date").isNotNull() & F.col("patient_id").isNotNull())
        .groupBy("branch_id", _month("appointment_date"))
        .agg(F.approx_count_distinct("patient_id", 0.01).alias("approx_patients"))
    )


PAST_OUTCOMES = ["Completed", "No-Show", "Cancelled"]


def no_show_rate_by_type_weekday(spark: SparkSession, source_dir: str,
                                 as_of=config.DEFAULT_AS_OF) -> DataFrame:
    rows = gold.GoldBuild(spark, source_dir, as_of).latest(
        "appointments", "appointment_date", "appointment_type", "appointment_status")
    past = rows.filter(F.col("appointment_date").isNotNull() & _status().isin(*PAST_OUTCOMES))
    return (
        past.groupBy("appointment_type", (F.weekday("appointment_date") + 1).alias("weekday"))
        .agg(F.count(F.lit(1)).alias("appointments"), _count_if(_status() == "No-Show").alias("no_shows"))
        .withColumn("no_show_rate", F.col("no_shows") / F.col("appointments"))
    )


def _assessment_score_change(rows: DataFrame) -> DataFrame:
    rows = rows.filter(F.col("patient_id").isNotNull() & F.col("assessment_date").isNotNull())
    order = F.struct("assessment_date", "assessment_id")
    scores = F.struct("depression_score", "anxiety_score")
    per = rows.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_assessments"),
        F.min_by(scores, order).alias("_first"),
        F.max_by(scores, order).alias("_last"),
    ).filter(F.col("n_assessments") >= 2)
    fd, ld = F.col("_first.depression_score"), F.col("_last.depression_score")
    fa, la = F.col("_first.anxiety_score"), F.col("_last.anxiety_score")
    return per.select(
        "patient_id", "n_assessments",
        fd.alias("first_depression"), ld.alias("last_depression"), (ld - fd).alias("depression_change"),
        fa.alias("first_anxiety"), la.alias("last_anxiety"), (la - fa).alias("anxiety_change"),
    )


def assessment_score_change(spark: SparkSession, source_dir: str,
                            as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Score change between each patient's first and most recent assessment.

    Assessments are ordered by date, then by id; the change is last minus first.
    """
    return _assessment_score_change(gold.GoldBuild(spark, source_dir, as_of).latest(
        "assessments", "assessment_id", "patient_id", "assessment_date", "depression_score", "anxiety_score"))


def treatment_cost_by_therapy(spark: SparkSession, source_dir: str,
                              as_of=config.DEFAULT_AS_OF) -> DataFrame:
    rows = gold.GoldBuild(spark, source_dir, as_of).latest(
        "treatments", "therapy_type", "cost_usd", "patient_payment", "effectiveness_rating")
    zero = F.lit(0).cast("decimal(22,2)")
    return rows.groupBy("therapy_type").agg(
        F.count(F.lit(1)).alias("plans"),
        F.coalesce(F.sum("cost_usd"), zero).cast("decimal(22,2)").alias("total_cost"),
        F.coalesce(F.sum("patient_payment"), zero).cast("decimal(22,2)").alias("total_patient_payment"),
        F.avg("effectiveness_rating").alias("avg_effectiveness"),
    )


def diagnosis_severity_monthly(spark: SparkSession, source_dir: str,
                               as_of=config.DEFAULT_AS_OF) -> DataFrame:
    rows = gold.GoldBuild(spark, source_dir, as_of).latest(
        "assessments", "assessment_date", "depression_score", "diagnosis_code", "severity_level")
    return (
        rows.filter(F.col("assessment_date").isNotNull() & F.col("diagnosis_code").isNotNull())
        .groupBy(_month("assessment_date"), "diagnosis_code", "severity_level")
        .agg(F.count(F.lit(1)).alias("assessments"), F.avg("depression_score").alias("avg_depression"))
    )


# Follow-up adherence: a due visit is kept when the same patient has another
# completed visit within +-WINDOW days of the planned date. Visits are binned
# by date so the join compares a patient's visits only within neighbouring
# bins instead of pairing all of a patient's visits.
FOLLOW_UP_WINDOW = 7
_BIN_DAYS = 2 * FOLLOW_UP_WINDOW + 1


def follow_up_kept(rows: DataFrame, window_days: int = FOLLOW_UP_WINDOW) -> DataFrame:
    """Due follow-ups with a ``kept`` flag."""
    width = 2 * window_days + 1
    completed = rows.filter(_status() == "Completed")
    due = completed.filter(
        (F.col("follow_up_required") == "Yes") & F.col("patient_id").isNotNull()
        & F.col("next_appointment_date").isNotNull()
    )
    epoch_days = F.datediff(F.col("next_appointment_date"), F.lit("1970-01-01").cast("date"))
    due_b = due.select(
        "appointment_id", "patient_id", "branch_id", "next_appointment_date",
        F.floor((epoch_days - window_days) / width).alias("_bin"),
    )
    visit_days = F.datediff(F.col("appointment_date"), F.lit("1970-01-01").cast("date"))
    own_bin = F.floor(visit_days / width)
    visits = completed.filter(F.col("appointment_date").isNotNull() & F.col("patient_id").isNotNull()).select(
        F.col("appointment_id").alias("_v_id"), F.col("patient_id").alias("_v_patient"),
        F.col("appointment_date").alias("_v_date"),
        F.explode(F.array(own_bin, own_bin - 1)).alias("_v_bin"),
    )
    cond = (
        (F.col("patient_id") == F.col("_v_patient")) & (F.col("_bin") == F.col("_v_bin"))
        & (F.col("_v_id") != F.col("appointment_id"))
        & (F.abs(F.datediff(F.col("_v_date"), F.col("next_appointment_date"))) <= window_days)
    )
    kept = due_b.join(visits, cond, "left_semi").select("appointment_id", F.lit(True).alias("kept"))
    return due_b.join(kept, "appointment_id", "left").select(
        "appointment_id", "branch_id", F.coalesce(F.col("kept"), F.lit(False)).alias("kept")
    )


def follow_up_adherence(spark: SparkSession, source_dir: str,
                        as_of=config.DEFAULT_AS_OF) -> DataFrame:
    rows = gold.GoldBuild(spark, source_dir, as_of).latest(
        "appointments", "appointment_id", "patient_id", "branch_id", "appointment_date", "appointment_status",
        "follow_up_required", "next_appointment_date")
    # Visits are compared with each other, so they are reduced to the latest once.
    return (
        follow_up_kept(stored(rows.where(_status() == "Completed")))
        .groupBy("branch_id")
        .agg(F.count(F.lit(1)).alias("due"), _count_if(F.col("kept")).alias("kept"))
        .withColumn("rate", F.col("kept") / F.col("due"))
    )


def top_practitioners_per_branch(spark: SparkSession, source_dir: str,
                                 as_of=config.DEFAULT_AS_OF, top: int = 3) -> DataFrame:
    dim = gold.GoldBuild(spark, source_dir, as_of).dim_practitioner
    ok = dim.filter(
        F.col("is_current") & (F.col("employment_status") == "Active")
        & F.col("rating").isNotNull() & F.col("primary_branch_id").isNotNull()
    )
    w = Window.partitionBy("primary_branch_id").orderBy(F.col("rating").desc(), F.col("doctor_id").asc())
    return (
        ok.select("primary_branch_id", "doctor_id", "rating", F.row_number().over(w).alias("rank"))
        .filter(F.col("rank") <= top)
        .select("primary_branch_id", "rank", "doctor_id", "rating")
    )


def patient_360(spark: SparkSession, source_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    g = gold.GoldBuild(spark, source_dir, as_of)
    patients = latest_per_key(g.silver_patients, ["patient_id"], columns=["patient_id", "insurance_provider"])
    visits = g.latest("appointments", "patient_id", "appointment_date", "appointment_status").filter(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        _count_if(_status() == "Completed").alias("completed_visits"),
        F.max(F.when(_status() == "Completed", F.col("appointment_date"))).alias("last_visit"),
        _count_if(_status() == "No-Show").alias("no_shows"),
    )
    dated = F.col("assessment_date").isNotNull()
    assess = g.latest("assessments", "assessment_id", "patient_id", "assessment_date", "depression_score").filter(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("assessments"),
        F.max_by(
            F.when(dated, F.col("depression_score")),
            F.when(dated, F.struct("assessment_date", "assessment_id")),
        ).alias("latest_depression"),
    )
    treat = g.latest("treatments", "patient_id", "treatment_status").filter(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        _count_if(F.col("treatment_status") == "Active").alias("active_treatments")
    )
    out = patients.join(visits, "patient_id", "left").join(assess, "patient_id", "left").join(
        treat, "patient_id", "left"
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        "patient_id", "insurance_provider",
        F.coalesce("completed_visits", zero).alias("completed_visits"), "last_visit",
        F.coalesce("no_shows", zero).alias("no_shows"),
        F.coalesce("assessments", zero).alias("assessments"), "latest_depression",
        F.coalesce("active_treatments", zero).alias("active_treatments"),
    )


def revenue_by_insurer_at_visit(spark: SparkSession, source_dir: str,
                                as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Completed-visit revenue by the insurer the patient had on the visit day.

    The insurer comes from the patient's replayed version history, matched by a
    point-in-time join on the visit date.
    """
    visits = gold.GoldBuild(spark, source_dir, as_of).latest(
        "appointments", "patient_id", "appointment_date", "appointment_status", "payment_amount"
    ).filter((_status() == "Completed") & F.col("appointment_date").isNotNull()).drop("appointment_status")
    matched = point_in_time_join(visits, patient_insurers(spark, source_dir), "patient_id", "appointment_date",
                                 "insurance_provider", "insurance_provider")
    zero = F.lit(0).cast("decimal(22,2)")
    return matched.groupBy("insurance_provider").agg(
        F.count(F.lit(1)).alias("visits"),
        F.coalesce(F.sum("payment_amount"), zero).cast("decimal(22,2)").alias("revenue"),
    )


# -- data quality ------------------------------------------------------------


def _fk_causes(fact_name: str, rows: DataFrame, g: "gold.GoldBuild", at: str) -> DataFrame:
    """A row for each missing dimension key of a fact, with its cause."""
    linked, causes = gold.temporal_keys(rows, g, at), []
    for fk, key, dim in [
        ("patient_fk", "patient_id", g.dim_patient),
        ("practitioner_fk", "doctor_id", g.dim_practitioner),
        ("branch_fk", "branch_id", g.dim_branch),
    ]:
        known = dim.select(F.col(key).alias(f"_known_{key}")).distinct()
        linked = linked.join(broadcast_if_small(known), F.col(key) == F.col(f"_known_{key}"), "left")
        cause = (
            F.when(F.col(key).isNull(), F.lit("null_id"))
            .when(F.col(f"_known_{key}").isNull(), F.lit("unknown_id"))
            .otherwise(F.lit("no_version"))
        )
        causes.append(F.when(F.col(fk).isNull(), F.struct(F.lit(fk).alias("fk_column"), cause.alias("cause"))))
    missing = linked.select(F.explode(F.array_compact(F.array(*causes))).alias("_c"))
    return missing.select(F.lit(fact_name).alias("fact"), "_c.fk_column", "_c.cause")


def orphan_fact_keys(spark: SparkSession, source_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    g = gold.GoldBuild(spark, source_dir, as_of)
    dates = {"appointments": "appointment_date", "assessments": "assessment_date", "treatments": "treatment_start_date"}
    parts = [_fk_causes(feed, g.latest(feed, "patient_id", "doctor_id", "branch_id", at), g, at) for feed, at in dates.items()]
    causes = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return causes.groupBy("fact", "fk_column", "cause").agg(F.count(F.lit(1)).alias("row_count"))


def late_arrivals_by_month(spark: SparkSession, source_dir: str, late_days: int = 30) -> DataFrame:
    raw = read_feed(spark, source_dir, "appointment_feed")
    first = earliest_per_key(raw, ["appointment_id"]).filter(F.col("appointment_date").isNotNull())
    lag = F.datediff(batch_day("_batch_id"), F.col("appointment_date"))
    return (
        first.select(_month("appointment_date"), lag.alias("lag_days"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("appointments"),
            _count_if(F.col("lag_days") > late_days).alias("late"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
    )


def key_profile(raw: DataFrame, table: str, key: str) -> DataFrame:
    """NULL keys, repeated rows and keys delivered in more than one version."""
    data_cols = [c for c in raw.columns if c not in ("_batch_id", "_source_file")]
    single, repeated = split_repeated(raw, [key])
    no_key = _count_if(F.col(key).isNull()).alias("null_keys")
    # Rows that share their key with no other need no comparison.
    parts = single.agg(F.count(F.lit(1)).alias("rows"), no_key, F.count(key).alias("distinct_keys"))
    totals = repeated.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("_n"))).alias("null_keys"),
        F.sum(F.col("_n") - 1).alias("repeated_rows"),
    )
    per_key = (
        repeated.filter(F.col(key).isNotNull()).select(*data_cols).distinct()
        .groupBy(key).agg(F.count(F.lit(1)).alias("_versions"))
        .agg(F.count(F.lit(1)).alias("distinct_keys"), _count_if(F.col("_versions") >= 2).alias("versioned_keys"))
    )
    for part in (totals, per_key):
        parts = parts.unionByName(part, allowMissingColumns=True)
    names = ["rows", "null_keys", "distinct_keys", "repeated_rows", "versioned_keys"]
    return parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in names]).select(F.lit(table).alias("table_name"), *names)


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    out = None
    for table, key in schemas.FEED_KEYS.items():
        part = key_profile(read_feed(spark, source_dir, table), table, key)
        out = part if out is None else out.unionByName(part)
    return out


FEED_NAMES = {
    "patients": "patient_feed", "practitioners": "practitioner_feed", "branches": "branch_feed",
    "appointments": "appointment_feed", "assessments": "assessment_feed",
    "treatments": "treatment_feed",
}

_CLEANSERS = {
    "patients": S.cleanse_patients, "practitioners": S.cleanse_practitioners,
    "branches": S.cleanse_branches, "appointments": S.cleanse_appointments,
    "assessments": S.cleanse_assessments, "treatments": S.cleanse_treatments,
}


def layer_reconciliation(spark: SparkSession, source_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Per feed: raw rows = silver rows + quarantined rows + rejected rows.

    Each layer's own table is counted, so a row that a layer loses or repeats shows.
    """
    layers = [(feed, "raw_rows", read_feed(spark, source_dir, table)) for feed, table in FEED_NAMES.items()]
    layers += [(feed, "silver_rows", _CLEANSERS[feed](rows, as_of)) for feed, _, rows in layers]
    layers += [
        ("patients", "quarantine_rows", bronze.quarantine_patients(spark, source_dir)),
        ("practitioners", "quarantine_rows", bronze.quarantine_practitioners(spark, source_dir)),
        ("patients", "rejected_rows", S.rejected_patients(spark, source_dir, as_of)),
    ]
    counts = None
    for feed, layer, rows in layers:
        part = rows.agg(F.lit(feed).alias("feed"), F.lit(layer).alias("layer"), F.count(F.lit(1)).alias("n"))
        counts = part if counts is None else counts.unionByName(part)
    names = ["raw_rows", "silver_rows", "quarantine_rows", "rejected_rows"]
    return counts.groupBy("feed").agg(*[
        F.coalesce(F.sum(F.when(F.col("layer") == name, F.col("n"))), F.lit(0)).cast("bigint").alias(name) for name in names
    ]).withColumn(
        "balanced",
        F.col("raw_rows") == F.col("silver_rows") + F.col("quarantine_rows") + F.col("rejected_rows"),
    )


def cleansing_change_counts(spark: SparkSession, source_dir: str,
                            as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Per silver table and column, rows whose value differs from the raw value.

    Cleansing is a row-wise projection, so each silver row is paired with its
    raw row inside the same projection: the raw values ride along as extra
    columns, and no join is needed.
    """
    parts = []
    for feed, table in FEED_NAMES.items():
        raw = read_feed(spark, source_dir, table)
        raw_cols = list(raw.columns)
        carried = raw.select("*", *[F.col(c).alias(f"_raw_{c}") for c in raw_cols])
        cleaned = _CLEANSERS[feed](carried, as_of)
        shared = [c for c in cleaned.columns if c in raw_cols]
        diffs = [
            F.count(F.when(~F.col(c).cast("string").eqNullSafe(F.col(f"_raw_{c}").cast("string")), 1)).alias(c)
            for c in shared
        ]
        agg = cleaned.agg(F.count(F.lit(1)).alias("_rows"), *diffs)
        stacked = agg.select(
            F.lit(f"silver_{feed}").alias("table_name"),
            F.col("_rows").alias("rows"),
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("rows_changed")) for c in shared
            ])).alias("_c"),
        ).select("table_name", "_c.column_name", "rows", "_c.rows_changed")
        parts.append(stacked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("rows_changed") > 0)


# -- reference SQL ------------------------------------------------------------

_APPTS = gold.LATEST_SILVER_APPOINTMENTS_SQL
_ASSESS = gold.LATEST_SILVER_ASSESSMENTS_SQL
_TREATS = gold.LATEST_SILVER_TREATMENTS_SQL
_MONTH = "CAST(date_trunc('month', {c}) AS DATE)"

MONTHLY_VISITS_BY_BRANCH_SQL = f"""
SELECT branch_id, {_MONTH.format(c='appointment_date')} AS month,
  count(*) FILTER (WHERE appointment_status = 'Completed') AS completed,
  count(*) FILTER (WHERE appointment_status = 'Cancelled') AS cancelled,
  count(*) FILTER (WHERE appointment_status = 'No-Show') AS no_show,
  count(*) FILTER (WHERE appointment_status = 'Scheduled') AS scheduled,
  count(*) AS total
FROM {_APPTS} WHERE appointment_date IS NOT NULL GROUP BY 1, 2
"""

PRACTITIONER_MONTHLY_LOAD_SQL = f"""
SELECT doctor_id, {_MONTH.format(c='appointment_date')} AS month, count(*) AS visits,
  CAST(coalesce(sum(consultation_duration_minutes), 0) AS BIGINT) AS minutes,
  count(DISTINCT patient_id) AS patients
FROM {_APPTS}
WHERE doctor_id IS NOT NULL AND appointment_date IS NOT NULL AND appointment_status = 'Completed'
GROUP BY 1, 2
"""

WAIT_TIME_BY_BRANCH_SQL = f"""
SELECT branch_id, count(*) AS visits, CAST(avg(wait_time_minutes) AS DOUBLE) AS avg_wait,
  max(wait_time_minutes) AS max_wait
FROM {_APPTS}
WHERE appointment_status = 'Completed' AND wait_time_minutes IS NOT NULL AND wait_time_minutes >= 0
GROUP BY 1
"""

NO_SHOW_RATE_BY_TYPE_WEEKDAY_SQL = f"""
SELECT appointment_type, CAST(isodow(appointment_date) AS INTEGER) AS weekday, count(*) AS appointments,
  count(*) FILTER (WHERE appointment_status = 'No-Show') AS no_shows,
  count(*) FILTER (WHERE appointment_status = 'No-Show') / count(*) AS no_show_rate
FROM {_APPTS}
WHERE appointment_date IS NOT NULL AND appointment_status IN ('Completed', 'No-Show', 'Cancelled')
GROUP BY 1, 2
"""

TREATMENT_COST_BY_THERAPY_SQL = f"""
SELECT therapy_type, count(*) AS plans,
  CAST(coalesce(sum(cost_usd), 0) AS DECIMAL(22,2)) AS total_cost,
  CAST(coalesce(sum(patient_payment), 0) AS DECIMAL(22,2)) AS total_patient_payment,
  avg(effectiveness_rating) AS avg_effectiveness
FROM {_TREATS} GROUP BY 1
"""

DIAGNOSIS_SEVERITY_MONTHLY_SQL = f"""
SELECT {_MONTH.format(c='assessment_date')} AS month, diagnosis_code, severity_level,
  count(*) AS assessments, avg(depression_score) AS avg_depression
FROM {_ASSESS} WHERE assessment_date IS NOT NULL AND diagnosis_code IS NOT NULL GROUP BY 1, 2, 3
"""

ASSESSMENT_SCORE_CHANGE_SQL = f"""
WITH a AS (SELECT * FROM {_ASSESS} WHERE patient_id IS NOT NULL AND assessment_date IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY assessment_date, assessment_id) AS rf,
             row_number() OVER (PARTITION BY patient_id ORDER BY assessment_date DESC, assessment_id DESC) AS rl,
             count(*) OVER (PARTITION BY patient_id) AS n FROM a)
SELECT f.patient_id, f.n AS n_assessments, f.depression_score AS first_depression,
  l.depression_score AS last_depression, l.depression_score - f.depression_score AS depression_change,
  f.anxiety_score AS first_anxiety, l.anxiety_score AS last_anxiety,
  l.anxiety_score - f.anxiety_score AS anxiety_change
FROM r f JOIN r l ON f.patient_id = l.patient_id AND f.rf = 1 AND l.rl = 1
WHERE f.n >= 2
"""

FOLLOW_UP_ADHERENCE_SQL = f"""
WITH a AS (SELECT * FROM {_APPTS}),
c AS (SELECT * FROM a WHERE appointment_status = 'Completed'),
due AS (SELECT * FROM c WHERE follow_up_required = 'Yes' AND patient_id IS NOT NULL
        AND next_appointment_date IS NOT NULL),
k AS (SELECT d.branch_id, EXISTS (SELECT 1 FROM c v WHERE v.patient_id = d.patient_id
        AND v.appointment_id <> d.appointment_id
        AND v.appointment_date BETWEEN d.next_appointment_date - 7 AND d.next_appointment_date + 7) AS kept
      FROM due d)
SELECT branch_id, count(*) AS due, count(*) FILTER (WHERE kept) AS kept,
  count(*) FILTER (WHERE kept) / count(*) AS rate
FROM k GROUP BY 1
"""

TOP_PRACTITIONERS_PER_BRANCH_SQL = f"""
SELECT primary_branch_id, rank, doctor_id, rating FROM (
  SELECT primary_branch_id, doctor_id, rating,
    CAST(row_number() OVER (PARTITION BY primary_branch_id ORDER BY rating DESC, doctor_id) AS INTEGER) AS rank
  FROM ({gold.DIM_PRACTITIONER_SQL}) d
  WHERE is_current AND employment_status = 'Active' AND rating IS NOT NULL
    AND primary_branch_id IS NOT NULL) r
WHERE rank <= 3
"""

PATIENT_360_SQL = f"""
WITH p AS (SELECT patient_id, insurance_provider FROM ({gold.DIM_PATIENT_SQL}) d WHERE is_current),
v AS (SELECT patient_id,
        count(*) FILTER (WHERE appointment_status = 'Completed') AS completed_visits,
        max(appointment_date) FILTER (WHERE appointment_status = 'Completed') AS last_visit,
        count(*) FILTER (WHERE appointment_status = 'No-Show') AS no_shows
      FROM {_APPTS} WHERE patient_id IS NOT NULL GROUP BY 1),
s AS (SELECT patient_id, count(*) AS assessments FROM {_ASSESS} WHERE patient_id IS NOT NULL GROUP BY 1),
ld AS (SELECT patient_id, depression_score AS latest_depression FROM (
        SELECT patient_id, depression_score, row_number() OVER (PARTITION BY patient_id
          ORDER BY assessment_date DESC, assessment_id DESC) AS r
        FROM {_ASSESS} WHERE patient_id IS NOT NULL AND assessment_date IS NOT NULL) x WHERE r = 1),
t AS (SELECT patient_id, count(*) FILTER (WHERE treatment_status = 'Active') AS active_treatments
      FROM {_TREATS} WHERE patient_id IS NOT NULL GROUP BY 1)
SELECT p.patient_id, p.insurance_provider, coalesce(v.completed_visits, 0) AS completed_visits,
  v.last_visit, coalesce(v.no_shows, 0) AS no_shows, coalesce(s.assessments, 0) AS assessments,
  ld.latest_depression, coalesce(t.active_treatments, 0) AS active_treatments
FROM p LEFT JOIN v USING (patient_id) LEFT JOIN s USING (patient_id) LEFT JOIN ld USING (patient_id)
LEFT JOIN t USING (patient_id)
"""

REVENUE_BY_INSURER_AT_VISIT_SQL = f"""
WITH f AS (SELECT * FROM {_APPTS} WHERE appointment_status = 'Completed' AND appointment_date IS NOT NULL),
v AS ({PATIENT_HISTORY_REPLAY_SQL})
SELECT v.insurance_provider, count(*) AS visits,
  CAST(coalesce(sum(f.payment_amount), 0) AS DECIMAL(22,2)) AS revenue
FROM f LEFT JOIN v ON v.patient_id = f.patient_id
  AND v.effective_from <= CAST(f.appointment_date AS TIMESTAMP)
  AND (v.effective_to IS NULL OR CAST(f.appointment_date AS TIMESTAMP) < v.effective_to)
GROUP BY 1
"""

LATE_ARRIVALS_BY_MONTH_SQL = f"""
WITH firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY appointment_id ORDER BY _batch_id ASC,
      _source_file DESC, {", ".join(f"CAST({c} AS VARCHAR) DESC NULLS LAST" for c in schemas.raw_columns("appointment_feed"))}) AS _rn
    FROM appointment_feed WHERE appointment_id IS NOT NULL) x WHERE _rn = 1 AND appointment_date IS NOT NULL),
lags AS (SELECT {_MONTH.format(c='appointment_date')} AS month,
  date_diff('day', appointment_date, CAST(strptime(CAST(_batch_id // 1000 AS VARCHAR), '%Y%m%d') AS DATE)) AS lag_days
  FROM firsts)
SELECT month, count(*) AS appointments, count(*) FILTER (WHERE lag_days > 30) AS late,
  CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM lags GROUP BY 1
"""


def _key_profile_sql(table: str, key: str) -> str:
    data = [c for c in schemas.raw_columns(table) if c not in ("_batch_id", "_source_file")]
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows,
  (SELECT count(*) FROM {table} WHERE {key} IS NULL) AS null_keys,
  (SELECT count(DISTINCT {key}) FROM {table}) AS distinct_keys,
  (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d) AS repeated_rows,
  (SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT {sqltext.cols(data)} FROM {table}
     WHERE {key} IS NOT NULL) x GROUP BY {key} HAVING count(*) >= 2) y) AS versioned_keys
"""


DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    _key_profile_sql(t, k) for t, k in schemas.FEED_KEYS.items()
)

LAYER_RECONCILIATION_SQL = f"""
WITH c AS (
  SELECT 'patients' AS feed, (SELECT count(*) FROM patient_feed) AS raw_rows,
    (SELECT count(*) FROM ({sqltext.silver('patients')}) s) AS silver_rows,
    (SELECT count(*) FROM patient_feed WHERE patient_id IS NULL) AS quarantine_rows,
    (SELECT count(*) FROM rejected_patients) AS rejected_rows
  UNION ALL SELECT 'practitioners', (SELECT count(*) FROM practitioner_feed),
    (SELECT count(*) FROM practitioner_feed WHERE doctor_id IS NOT NULL),
    (SELECT count(*) FROM practitioner_feed WHERE doctor_id IS NULL), 0
  UNION ALL SELECT 'branches', (SELECT count(*) FROM branch_feed), (SELECT count(*) FROM branch_feed), 0, 0
  UNION ALL SELECT 'appointments', (SELECT count(*) FROM appointment_feed),
    (SELECT count(*) FROM appointment_feed), 0, 0
  UNION ALL SELECT 'assessments', (SELECT count(*) FROM assessment_feed),
    (SELECT count(*) FROM assessment_feed), 0, 0
  UNION ALL SELECT 'treatments', (SELECT count(*) FROM treatment_feed),
    (SELECT count(*) FROM treatment_feed), 0, 0)
SELECT feed, raw_rows, silver_rows, quarantine_rows, rejected_rows,
  raw_rows = silver_rows + quarantine_rows + rejected_rows AS balanced
FROM c
"""
