"""Daily operations: rooms and staff, open debts, medication checks, and records that contradict others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar import config
from carestar.operators.dedup import latest_per_key
from carestar.operators.joins import point_in_time_join
from carestar.plans import gold
from carestar.plans.history import patient_insurers
from carestar.runtime import broadcast_if_small, materialize, scratch_path
from carestar.sources.feeds import read_feed
from carestar.sources.warehouse import Warehouse


def peak_concurrent_visits(spark: SparkSession, source_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """The most visits in progress at once in each branch and day, and when that is first reached.

    Arrivals and departures are summed for each moment before a branch's day is put in order.
    """
    visits = gold.GoldBuild(spark, source_dir, as_of).latest("appointments", "branch_id", "appointment_date", "check_in_time", "check_out_time")
    visits = visits.where("branch_id IS NOT NULL AND appointment_date IS NOT NULL AND check_out_time > check_in_time")
    moves = F.explode(F.array(F.struct(F.col("check_in_time").alias("at"), F.lit(1).alias("step")), F.struct(F.col("check_out_time").alias("at"), F.lit(-1).alias("step"))))
    moments = visits.select("branch_id", F.col("appointment_date").alias("day"), moves.alias("m")).groupBy("branch_id", "day", "m.at").agg(
        F.sum("m.step").alias("change"), F.count(F.when(F.col("m.step") > 0, 1)).alias("begun"))
    present = F.sum("change").over(Window.partitionBy("branch_id", "day").orderBy("at"))
    peak = F.min(F.struct((-F.col("present")).alias("less"), "at"))
    days = moments.withColumn("present", present).groupBy("branch_id", "day").agg(F.sum("begun").alias("visits"), peak.alias("peak"))
    return days.select("branch_id", "day", "visits", (-F.col("peak.less")).alias("peak"), F.col("peak.at").alias("peak_time"))


OPEN_STATUSES = ["Pending", "Insurance Billed"]


def receivables_aging(spark: SparkSession, source_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Unpaid amounts by the insurer on the day of the visit and by the age of the debt in days."""
    visits = gold.GoldBuild(spark, source_dir, as_of).latest("appointments", "patient_id", "appointment_date", "payment_status", "payment_amount")
    owed = point_in_time_join(visits.where(F.col("payment_status").isin(OPEN_STATUSES)), patient_insurers(spark, source_dir),
                              "patient_id", "appointment_date", "insurance_provider", "insurance_provider")
    age = F.datediff(F.lit(config.to_date(as_of)), F.col("appointment_date"))

    def amount(name: str, condition=F.lit(True)):
        return F.coalesce(F.sum(F.when(condition, F.col("payment_amount"))), F.lit(0)).cast("decimal(22,2)").alias(name)

    return owed.groupBy("insurance_provider", "payment_status").agg(
        F.count(F.lit(1)).alias("visits"), amount("open_amount"), amount("days_0_30", age <= 30), amount("days_31_60", age.between(31, 60)),
        amount("days_61_90", age.between(61, 90)), amount("over_90", age > 90))


def concurrent_medications(spark: SparkSession, source_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Pairs of medications that a patient takes on the same days, with the first of these days and their number.

    A patient's treatments with one medication are merged into periods first, so that no day counts twice.
    """
    taken = gold.GoldBuild(spark, source_dir, as_of).latest("treatments", "patient_id", "medication_name", "treatment_start_date", "treatment_end_date")
    taken = taken.toDF("patient_id", "medication", "start", "stop").where("patient_id IS NOT NULL AND medication <> 'None' AND start < stop")
    before = Window.partitionBy("patient_id", "medication").orderBy("start", "stop")
    begins = F.coalesce(F.col("start") > F.max("stop").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    numbered = taken.withColumn("begins", begins.cast("int")).withColumn("period", F.sum("begins").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    periods = materialize(numbered.groupBy("patient_id", "medication", "period").agg(F.min("start").alias("start"), F.max("stop").alias("stop")))
    a, b = periods.alias("a"), periods.alias("b")
    both = a.join(b, (F.col("a.patient_id") == F.col("b.patient_id")) & (F.col("a.medication") < F.col("b.medication"))
                  & (F.col("a.start") < F.col("b.stop")) & (F.col("b.start") < F.col("a.stop")))
    first, last = F.greatest("a.start", "b.start"), F.least("a.stop", "b.stop")
    return both.groupBy(F.col("a.patient_id").alias("patient_id"), F.col("a.medication").alias("medication_a"), F.col("b.medication").alias("medication_b")).agg(
        F.min(first).alias("first_day"), F.sum(F.datediff(last, first)).alias("days"))


def contradictory_records(spark: SparkSession, source_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Facts that contradict the patient, practitioner or assessment they belong to, with a row for each conflict."""
    g = gold.GoldBuild(spark, source_dir, as_of)
    assessments = g.latest("assessments", "assessment_id", "patient_id", "assessment_date")
    tested = assessments.toDF("_test", "_test_patient", "_test_date")
    treated = g.latest("treatments", "treatment_id", "patient_id", "doctor_id", "treatment_start_date", "assessment_id")
    treated = treated.join(tested, F.col("assessment_id") == F.col("_test"), "left").select(
        F.lit("treatments").alias("fact"), F.col("treatment_id").alias("fact_id"), "patient_id", "doctor_id",
        F.col("treatment_start_date").alias("event_date"), "_test_patient", "_test_date")
    events = treated
    for feed, date in (("appointments", "appointment_date"), ("assessments", "assessment_date")):
        key = gold.EVENT_KEYS[feed]
        rows = g.latest(feed, key, "patient_id", "doctor_id", date)
        events = events.unionByName(rows.select(F.lit(feed).alias("fact"), F.col(key).alias("fact_id"), "patient_id", "doctor_id", F.col(date).alias("event_date")), allowMissingColumns=True)
    people = latest_per_key(read_feed(spark, source_dir, "patient_feed"), ["patient_id"], columns=["patient_id", "date_of_birth", "registration_date"])
    staff = latest_per_key(g.silver_practitioners, ["doctor_id"], columns=["doctor_id", "hire_date"])
    known = events.join(broadcast_if_small(materialize(people)), "patient_id", "left").join(broadcast_if_small(materialize(staff)), "doctor_id", "left")
    conflicts = {
        "before_birth": F.col("event_date") < F.col("date_of_birth"),
        "before_registration": F.col("event_date") < F.col("registration_date"),
        "before_hire": F.col("event_date") < F.col("hire_date"),
        "before_assessment": F.col("event_date") < F.col("_test_date"),
        "other_patient": F.col("patient_id") != F.col("_test_patient"),
    }
    found = F.array_compact(F.array(*[F.when(condition, name) for name, condition in conflicts.items()]))
    return known.select("fact", "fact_id", F.explode(found).alias("conflict"))


def quarantine_recovery(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """The patient that each quarantined row without a key belongs to, by name and date of birth.

    Rows with exactly one match are written, with their key, to ``recovered/patients`` for the next refresh;
    the others stay in quarantine. Returns all of them with the number of patients that match.
    """
    rows = read_feed(spark, source_dir, "patient_feed").withColumn("_name", F.lower(F.trim("full_name")))
    known = rows.where("patient_id IS NOT NULL AND _name <> '' AND date_of_birth IS NOT NULL").groupBy("_name", "date_of_birth").agg(
        F.count_distinct("patient_id").alias("matches"), F.min("patient_id").alias("_found"))
    lost = rows.where("patient_id IS NULL").drop("patient_id").join(known, ["_name", "date_of_birth"], "left")
    lost = materialize(lost.withColumn("matches", F.coalesce("matches", F.lit(0))).withColumn("patient_id", F.when(F.col("matches") == 1, F.col("_found"))))
    wh, columns = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse")), [c for c in rows.columns if c != "_name"]
    wh.replace(lost.where("matches = 1").select(*columns), "recovered", "patients")
    wh.replace(lost.where("matches <> 1").select(*columns), "quarantine", "quarantine_patients")
    return lost.select("full_name", "date_of_birth", "_batch_id", "_source_file", "matches", "patient_id")


WEEKS, USUAL_WEEKS = 52, 10


def visit_demand_forecast(spark: SparkSession, source_dir: str, start="2026-04-01", end="2026-07-01",
                          as_of=config.DEFAULT_AS_OF, model_path: str | None = None) -> DataFrame:
    """Expected completed visits of every branch for each day from ``start`` up to ``end``, learned from what was before.

    The model has a branch's visits a day on each weekday over the last year, drawn towards what all
    branches' weekdays suggest where a branch has few visits. It is saved under ``model_path``.
    """
    first, last = config.to_date(start), config.to_date(end)
    visits = gold.GoldBuild(spark, source_dir, as_of).latest("appointments", "branch_id", "appointment_date", "appointment_status").where(
        (F.col("appointment_status") == "Completed") & F.col("branch_id").isNotNull() & (F.col("appointment_date") < F.lit(first)))
    recent = (F.col("appointment_date") >= F.date_sub(F.lit(first), 7 * WEEKS)).cast("int")
    counts = materialize(visits.groupBy("branch_id", F.weekday("appointment_date").alias("weekday")).agg(F.sum(recent).alias("n")))
    branches = counts.groupBy("branch_id").agg(F.sum("n").alias("branch"))
    weekdays = counts.groupBy("weekday").agg(F.sum("n").alias("share")).withColumn("share", F.col("share") / F.sum("share").over(Window.partitionBy()))
    grid = branches.select("*", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday"))
    # As if the branch had some more weeks in which its visits fall on weekdays as in all branches.
    usual = F.col("branch") * F.coalesce("share", F.lit(0.0)) / WEEKS
    expected = (F.coalesce("n", F.lit(0)) + USUAL_WEEKS * usual) / (WEEKS + USUAL_WEEKS)
    model = grid.join(F.broadcast(weekdays), "weekday", "left").join(counts, ["branch_id", "weekday"], "left").select("branch_id", "weekday", expected.alias("forecast"))
    path = model_path or scratch_path(spark, "visit-demand")
    model.write.parquet(path)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.date_sub(F.lit(last), 1))).alias("day")).withColumn("weekday", F.weekday("day"))
    return spark.read.parquet(path).join(F.broadcast(days), "weekday").select("branch_id", "day", "forecast")
