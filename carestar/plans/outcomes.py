"""Clinical outcomes and research: follow-up after risk, treatment effect, retention, extracts.

All reports start from the latest silver row per event, as the facts do. What is gathered
for one patient is a list of days, so it is bounded by the length of the calendar.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar import config
from carestar.operators.dedup import latest_per_key
from carestar.plans import gold
from carestar.runtime import scratch_path

FOLLOW_UP_DAYS = 7
OLDEST_AGE = 90


def _visits(g: gold.GoldBuild) -> DataFrame:
    """Patient and date of attended appointments."""
    rows = g.latest("appointments", "patient_id", "appointment_date", "appointment_status")
    return rows.where("appointment_status = 'Completed' AND patient_id IS NOT NULL AND appointment_date IS NOT NULL")


def suicide_risk_follow_up_gaps(spark: SparkSession, source_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Assessments with suicidal thoughts that no attended visit followed within a week.

    Only assessments whose week has passed at ``as_of`` count. A visit on the day of the
    assessment is no follow-up; ``next_visit`` is the first one after it, however late.
    """
    g = gold.GoldBuild(spark, source_dir, as_of)
    risky = g.latest(
        "assessments", "assessment_id", "patient_id", "branch_id", "assessment_date", "suicidal_thoughts"
    ).where((F.col("suicidal_thoughts") == "True")
            & (F.col("assessment_date") <= F.date_sub(F.lit(config.to_date(as_of)), FOLLOW_UP_DAYS)))
    days = _visits(g).groupBy(F.col("patient_id").alias("_patient")).agg(F.collect_set("appointment_date").alias("_days"))
    after = F.filter("_days", lambda day: day > F.col("assessment_date"))
    listed = risky.join(days, F.col("patient_id") == F.col("_patient"), "left").select(
        "assessment_id", "patient_id", "branch_id", "assessment_date", F.array_min(after).alias("next_visit"))
    late = F.col("next_visit") > F.date_add("assessment_date", FOLLOW_UP_DAYS)
    return listed.where(F.col("next_visit").isNull() | late)


def treatment_outcomes_by_therapy(spark: SparkSession, source_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Change of depression and anxiety scores over treatment plans, per therapy type.

    A plan is measured from the assessment that it refers to up to the patient's first other
    assessment on or after the plan's end; negative changes are improvements.
    """
    g = gold.GoldBuild(spark, source_dir, as_of)
    plans = g.latest("treatments", "patient_id", "assessment_id", "treatment_end_date", "therapy_type")
    scored = g.latest("assessments", "assessment_id", "patient_id", "assessment_date", "depression_score", "anxiety_score")
    score = F.struct("assessment_id", "depression_score", "anxiety_score")
    baselines = scored.select(F.col("assessment_id").alias("_id"), score.alias("_before"))
    # The baseline itself is no follow-up, so two assessments a day are enough to choose from.
    rank = F.row_number().over(Window.partitionBy("patient_id", "assessment_date").orderBy(F.desc("assessment_id")))
    later = (
        scored.where("patient_id IS NOT NULL AND assessment_date IS NOT NULL").withColumn("_rank", rank).where("_rank <= 2")
        .groupBy(F.col("patient_id").alias("_patient"))
        .agg(F.array_sort(F.collect_list(F.struct(F.col("assessment_date").alias("day"), "_rank", score.alias("score")))).alias("_later"))
    )
    eligible = F.filter("_later", lambda x: (x["day"] >= F.col("treatment_end_date")) & (x["score"]["assessment_id"] != F.col("assessment_id")))
    measured = (
        plans.join(baselines, F.col("assessment_id") == F.col("_id"), "left")
        .join(later, F.col("patient_id") == F.col("_patient"), "left")
        .select("therapy_type", "_before", F.when(F.col("_before").isNotNull(), F.get(eligible, F.lit(0))["score"]).alias("_after"))
    )
    return measured.groupBy("therapy_type").agg(
        F.count(F.lit(1)).alias("plans"),
        F.count("_after").alias("measured"),
        F.avg(F.col("_after.depression_score") - F.col("_before.depression_score")).alias("depression_change"),
        F.avg(F.col("_after.anxiety_score") - F.col("_before.anxiety_score")).alias("anxiety_change"),
    )


def patient_retention_cohorts(spark: SparkSession, source_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Patients of each starting month who attend again, by months since their first visit."""
    visits = _visits(gold.GoldBuild(spark, source_dir, as_of))
    months = visits.groupBy("patient_id").agg(F.collect_set(F.trunc("appointment_date", "month")).alias("_months"))
    seen = months.select(F.array_min("_months").alias("cohort"), F.explode("_months").alias("_month"))
    since = F.months_between("_month", "cohort").cast("int")
    counts = seen.groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("patients"))
    size = F.max("patients").over(Window.partitionBy("cohort"))  # all of them attend in month 0
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("patients") / F.col("cohort_size"))


def keyed_code(value: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a text as hex digits; NULL for NULL."""
    key = secret.ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def deidentified_assessment_extract(spark: SparkSession, source_dir: str, target: str | None = None,
                                    secret: bytes | None = None, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Assessments with patient attributes for research, without what identifies a patient.

    Patients are told apart by a code that only the holder of ``secret`` (64 bytes at most) can
    link to them. Each run draws a new secret and forgets it unless one is given, so extracts of
    different runs cannot be linked. Ages above 89 become 90. The extract is written to
    ``target`` and read back, so neither its files nor the result's plan hold the secret.
    """
    secret = secrets.token_bytes(32) if secret is None else secret
    if not 16 <= len(secret) <= 64:
        raise ValueError("the secret must have 16 to 64 bytes")
    g = gold.GoldBuild(spark, source_dir, as_of)
    rows = g.latest("assessments", "patient_id", "assessment_date", "assessment_type", "diagnosis_code", "severity_level",
                    "depression_score", "anxiety_score", "medication_prescribed")
    people = latest_per_key(g.silver_patients, ["patient_id"], columns=["patient_id", "date_of_birth", "gender", "state"])
    people = people.withColumnRenamed("patient_id", "_patient")
    year = F.year("assessment_date")
    extract = rows.join(people, F.col("patient_id") == F.col("_patient"), "left").select(
        keyed_code(F.col("patient_id"), secret).alias("patient_code"),
        year.alias("assessment_year"),
        F.when((year - F.year("date_of_birth")) >= OLDEST_AGE, OLDEST_AGE).otherwise(year - F.year("date_of_birth")).alias("age"),
        "gender", "state", "assessment_type", "diagnosis_code", "severity_level", "depression_score", "anxiety_score",
        "medication_prescribed",
    )
    target = target or scratch_path(spark, "assessment-extract")
    extract.write.parquet(target)
    return spark.read.parquet(target)


# -- reference SQL ------------------------------------------------------------

_APPOINTMENTS = gold.LATEST_SILVER_APPOINTMENTS_SQL
_ASSESSMENTS = gold.LATEST_SILVER_ASSESSMENTS_SQL
_TREATMENTS = gold.LATEST_SILVER_TREATMENTS_SQL

SUICIDE_RISK_FOLLOW_UP_GAPS_SQL = f"""
WITH v AS (SELECT patient_id, appointment_date FROM {_APPOINTMENTS} WHERE appointment_status = 'Completed'),
r AS (SELECT assessment_id, patient_id, branch_id, assessment_date,
        (SELECT min(appointment_date) FROM v WHERE v.patient_id = f.patient_id
           AND v.appointment_date > f.assessment_date) AS next_visit
      FROM {_ASSESSMENTS} WHERE suicidal_thoughts = 'True' AND assessment_date <= DATE '2026-06-24')
SELECT * FROM r WHERE next_visit IS NULL OR next_visit > assessment_date + 7
"""

TREATMENT_OUTCOMES_BY_THERAPY_SQL = f"""
WITH a AS (SELECT * FROM {_ASSESSMENTS}),
pairs AS (
  SELECT t.treatment_id, n.depression_score - b.depression_score AS depression, n.anxiety_score - b.anxiety_score AS anxiety,
    row_number() OVER (PARTITION BY t.treatment_id ORDER BY n.assessment_date, n.assessment_id DESC) AS place
  FROM {_TREATMENTS.removesuffix(" f")} t JOIN a b ON b.assessment_id = t.assessment_id
  JOIN a n ON n.patient_id = t.patient_id AND n.assessment_date >= t.treatment_end_date AND n.assessment_id <> b.assessment_id)
SELECT f.therapy_type, count(*) AS plans, count(p.treatment_id) AS measured,
  avg(p.depression) AS depression_change, avg(p.anxiety) AS anxiety_change
FROM {_TREATMENTS} LEFT JOIN pairs p ON p.treatment_id = f.treatment_id AND p.place = 1
GROUP BY 1
"""

PATIENT_RETENTION_COHORTS_SQL = f"""
WITH v AS (SELECT DISTINCT patient_id, CAST(date_trunc('month', appointment_date) AS DATE) AS month FROM {_APPOINTMENTS}
           WHERE appointment_status = 'Completed' AND patient_id IS NOT NULL AND appointment_date IS NOT NULL),
c AS (SELECT patient_id, min(month) AS cohort FROM v GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, count(*) AS patients, cohort_size,
  count(*) / cohort_size AS retention
FROM v JOIN c USING (patient_id) JOIN s USING (cohort) GROUP BY cohort, month, cohort_size
"""
