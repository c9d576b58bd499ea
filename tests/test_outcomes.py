"""The research extract, the history rebuild, and violations of the type-2 laws, on small and whole tables."""

import datetime as dt
import hashlib
import hmac

from pyspark.sql import functions as F

import helpers
from carestar.operators.dedup import latest_per_key
from carestar.operators.joins import point_in_time_join
from carestar.plans import gold, history, outcomes, reports, runs


def test_extract_identifies_no_patient(spark):
    folder = helpers.data_dir("sf0.001")
    secret = b"a secret made up for this test"
    extract = outcomes.deidentified_assessment_extract(spark, folder, secret=secret)
    con = helpers.duck(folder)
    con.create_function("code", lambda p: hmac.new(secret, p.encode(), hashlib.sha256).hexdigest(), ["VARCHAR"], "VARCHAR")
    age = "year(f.assessment_date) - year(p.date_of_birth)"
    ok, message = helpers.compare(extract, con, f"""
        SELECT code(f.patient_id), year(f.assessment_date), CASE WHEN {age} > 89 THEN 90 ELSE {age} END, p.gender, p.state,
          f.assessment_type, f.diagnosis_code, f.severity_level, f.depression_score, f.anxiety_score, f.medication_prescribed
        FROM {gold.LATEST_SILVER_ASSESSMENTS_SQL} LEFT JOIN ({gold.DIM_PATIENT_SQL}) p ON p.patient_id = f.patient_id""")
    assert ok, message
    codes = {r[0] for r in extract.select("patient_code").distinct().collect()}
    other = outcomes.deidentified_assessment_extract(spark, folder)
    assert codes & {r[0] for r in other.select("patient_code").distinct().collect()} <= {None}


def test_history_rebuild_links_versions_of_the_day(spark, tmp_path):
    folder, root = helpers.data_dir("sf0.001"), str(tmp_path / "warehouse")
    first = runs.gold_history_rebuild(spark, folder, root).collect()
    con = helpers.duck(folder)
    ids = con.execute("SELECT count(DISTINCT appointment_id) FROM appointment_feed").fetchone()[0]
    assert sum(r.fact == "appointments" for r in first) == ids
    assert len({(r.fact, r.fact_id) for r in first}) == len(first)
    linked = {(r.fact_id, r.event_date, r.patient_fk) for r in first if r.fact == "appointments"}
    expected = con.execute(f"""
        SELECT f.appointment_id, f.appointment_date, v.patient_sk FROM {gold.LATEST_SILVER_APPOINTMENTS_SQL}
        LEFT JOIN ({history.PATIENT_HISTORY_REPLAY_SQL}) v ON v.patient_id = f.patient_id
          AND v.effective_from <= f.appointment_date AND f.appointment_date < v.effective_to""").fetchall()
    assert linked == set(expected)
    assert helpers.bag(runs.gold_history_rebuild(spark, folder, root).collect()) == helpers.bag(first)


def test_broken_history_is_reported(spark):
    def day(n):
        return dt.datetime(2025, 1, n)

    end = dt.datetime(9999, 12, 31)
    rows = [
        ("fine", 1, day(1), day(5), False), ("fine", 2, day(5), end, True),
        ("gap", 3, day(1), day(4), False), ("gap", 4, day(5), end, True),
        ("overlap", 5, day(1), day(6), False), ("overlap", 6, day(5), end, True),
        ("closed", 7, day(1), day(5), False),
        ("twice", 8, day(1), day(5), False), ("twice", 8, day(5), end, True),
        ("open", 9, day(1), day(5), True),
    ]
    versions = spark.createDataFrame(
        rows, "id string, sk long, effective_from timestamp_ntz, effective_to timestamp_ntz, is_current boolean")
    found = {tuple(r) for r in history.integrity_violations(versions, "id", "sk").collect()}
    assert found == {("gap", "gap"), ("overlap", "overlap"), ("closed", "no_current"), ("twice", "duplicate_sk"), ("open", "open_closed")}


def test_pruned_latest_row_is_that_of_all_columns(spark):
    rows = spark.createDataFrame(
        [("a", 1, "x", "p"), ("a", 1, "x", "q"), ("a", 1, None, "z"), ("b", 2, "y", None), (None, 3, "y", "r")],
        "id string, n int, c string, notes string").withColumn("_batch_id", F.lit(1)).withColumn("_source_file", F.lit("f"))
    whole, pruned = latest_per_key(rows, ["id"]), latest_per_key(rows, ["id"], columns=["id", "c"])
    assert helpers.bag(pruned.collect()) == helpers.bag(whole.select("id", "c").collect())
    visits = reports.monthly_visits_by_branch(spark, helpers.data_dir("sf0.001"))
    assert "notes" not in visits._jdf.queryExecution().executedPlan().toString()


def test_shuffled_interval_join_keeps_rows_without_a_key(spark):
    facts = spark.range(300).select(
        F.when(F.col("id") % 3 == 0, F.concat(F.lit("k"), F.col("id") % 2)).alias("k"), F.lit(dt.date(2025, 1, 3)).alias("day"), "id")
    versions = spark.createDataFrame(
        [("k0", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 3), 1), ("k0", dt.datetime(2025, 1, 3), None, 2), ("k1", dt.datetime(2025, 1, 4), None, 3)],
        "k string, effective_from timestamp_ntz, effective_to timestamp_ntz, sk int")
    spark.conf.set("carestar.broadcast.maxRows", "1")
    try:
        found = point_in_time_join(facts, versions, "k", "day", "sk", "fk").groupBy("k", "fk").count().collect()
    finally:
        spark.conf.unset("carestar.broadcast.maxRows")
    assert {tuple(r) for r in found} == {(None, None, 200), ("k0", 2, 50), ("k1", None, 50)}
