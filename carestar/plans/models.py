"""Patient analytics: identity clusters, risk segments and the no-show model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar import config
from carestar.operators.dedup import latest_per_key
from carestar.plans import gold
from carestar.runtime import scratch_path
from carestar.sources.feeds import read_feed


def patient_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients that probably are one person, as they share an e-mail address (case
    and outer spaces ignored).

    A patient's latest row has one address, so patients linked by others share it too.
    """
    latest = latest_per_key(read_feed(spark, source_dir, "patient_feed"), ["patient_id"], columns=["patient_id", "email"])
    people = latest.select("patient_id", F.lower(F.trim("email")).alias("_email")).filter("_email <> ''")
    clusters = people.groupBy("_email").agg(
        F.min("patient_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size")
    ).filter("cluster_size >= 2")
    return people.join(clusters, "_email").select("patient_id", "cluster_id", "cluster_size")


# Risk tiers for outreach, from the latest assessment and visit behaviour.
HIGH_DEPRESSION = 20
ELEVATED_DEPRESSION = 15
MODERATE_DEPRESSION = 10
NO_SHOW_ALERT_RATE = 0.3
NO_SHOW_MIN_VISITS = 3


def patient_risk_segments(spark: SparkSession, source_dir: str,
                          as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """One row per current patient with a risk segment for outreach.

    ``high``: latest depression score at least 20 or suicidal thoughts reported
    in the latest assessment; ``elevated``: score at least 15, or a no-show rate
    of 30% or more over at least three past visits; ``moderate``: score at least
    10 or an active treatment; ``low`` otherwise.
    """
    g = gold.GoldBuild(spark, source_dir, as_of)
    patients = g.dim_patient.filter("is_current").select("patient_id", "insurance_provider")
    status = F.col("appointment_status")
    visits = g.latest("appointments", "patient_id", "appointment_status").filter(
        F.col("patient_id").isNotNull() & status.isin("Completed", "No-Show", "Cancelled")
    ).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("past_visits"),
        F.count(F.when(status == "No-Show", 1)).alias("no_shows"),
    )
    dated = F.col("assessment_date").isNotNull()
    order = F.when(dated, F.struct("assessment_date", "assessment_id"))
    assess = g.latest(
        "assessments", "assessment_id", "patient_id", "assessment_date", "depression_score", "suicidal_thoughts"
    ).filter(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.max_by(F.when(dated, F.col("depression_score")), order).alias("latest_depression"),
        F.max_by(F.when(dated, F.col("suicidal_thoughts")), order).alias("latest_suicidal_thoughts"),
    )
    treat = g.latest("treatments", "patient_id", "treatment_status").filter(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count(F.when(F.col("treatment_status") == "Active", 1)).alias("active_treatments")
    )
    out = patients.join(visits, "patient_id", "left").join(assess, "patient_id", "left").join(
        treat, "patient_id", "left"
    )
    zero = F.lit(0).cast("bigint")
    past = F.coalesce("past_visits", zero)
    rate = F.when(past > 0, F.coalesce("no_shows", zero) / past)
    dep = F.col("latest_depression")
    segment = (
        F.when((dep >= HIGH_DEPRESSION) | (F.col("latest_suicidal_thoughts") == "True"), "high")
        .when((dep >= ELEVATED_DEPRESSION)
              | ((past >= NO_SHOW_MIN_VISITS) & (rate >= NO_SHOW_ALERT_RATE)), "elevated")
        .when((dep >= MODERATE_DEPRESSION) | (F.coalesce("active_treatments", zero) > 0), "moderate")
        .otherwise("low")
    )
    return out.select(
        "patient_id", "insurance_provider", past.alias("past_visits"), rate.alias("no_show_rate"),
        "latest_depression", "latest_suicidal_thoughts",
        F.coalesce("active_treatments", zero).alias("active_treatments"),
        segment.alias("risk_segment"),
    )


# -- no-show model -------------------------------------------------------------

TRAIN_BEFORE = "2026-01-01"
SCORE_FROM = "2026-01-01"
SCORE_TO = "2026-06-30"


def no_show_features(rows: DataFrame) -> DataFrame:
    """Features of past appointments: type, weekday, hour and the patient's
    outcomes on strictly earlier dates (a per-patient window whose size is the
    patient's number of visits)."""
    day = F.datediff(F.col("appointment_date"), F.lit("1970-01-01").cast("date"))
    hour = F.regexp_extract(F.col("appointment_time"), r"^([0-9]{1,2}):", 1)
    label = (F.col("appointment_status") == "No-Show").cast("double")
    base = rows.select(
        "appointment_id", "patient_id", "appointment_date",
        F.coalesce(F.col("appointment_type"), F.lit("unknown")).alias("type"),
        F.weekday("appointment_date").cast("string").alias("weekday"),
        F.when(hour != "", hour).otherwise(F.lit("unknown")).alias("hour"),
        day.alias("_day"), label.alias("label"),
    )
    # Visits without a patient have no history; their own ids keep them out of one task.
    alone = F.when(F.col("patient_id").isNull(), F.col("appointment_id"))
    earlier = Window.partitionBy("patient_id", alone).orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    prior_n = F.when(F.col("patient_id").isNotNull(), F.count(F.lit(1)).over(earlier)).otherwise(0)
    prior_ns = F.when(F.col("patient_id").isNotNull(), F.sum("label").over(earlier)).otherwise(0.0)
    with_history = base.select(
        "*", prior_n.cast("double").alias("prior_visits"),
        F.coalesce(prior_ns, F.lit(0.0)).alias("prior_no_shows"),
    )
    return with_history.withColumn(
        "prior_rate", (F.col("prior_no_shows") + F.lit(0.5)) / (F.col("prior_visits") + F.lit(3.0))
    ).withColumn("log_prior_visits", F.log1p("prior_visits"))


def no_show_risk_scores(spark: SparkSession, source_dir: str, as_of=config.DEFAULT_AS_OF,
                        model_path: str | None = None) -> DataFrame:
    """Train a logistic regression on appointments before 2026 and score the
    first half of 2026. The fitted pipeline is saved to ``model_path``."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    rows = gold.GoldBuild(spark, source_dir, as_of).latest(
        "appointments", "appointment_id", "patient_id", "appointment_date", "appointment_time", "appointment_type",
        "appointment_status",
    ).filter(
        F.col("appointment_date").isNotNull()
        & F.col("appointment_status").isin("Completed", "No-Show", "Cancelled")
    )
    # Stored, as each step of the training reads them.
    stored = scratch_path(spark, "no-show-features")
    no_show_features(rows).write.parquet(stored)
    feats = spark.read.parquet(stored)
    date = F.col("appointment_date")
    train = feats.filter(date < F.lit(TRAIN_BEFORE).cast("date"))
    score = feats.filter((date >= F.lit(SCORE_FROM).cast("date")) & (date <= F.lit(SCORE_TO).cast("date")))
    cats = ["type", "weekday", "hour"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(
        inputCols=[f"{c}_oh" for c in cats] + ["prior_rate", "log_prior_visits"], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001))
    model = Pipeline(stages=stages).fit(train)
    model.write().overwrite().save(model_path or scratch_path(spark, "no-show-model"))
    scored = model.transform(score)
    return scored.select(
        "appointment_id", vector_to_array("probability")[1].alias("no_show_probability")
    )
