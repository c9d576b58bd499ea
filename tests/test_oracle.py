"""Each query against its reference SQL over the same raw tables (DuckDB)."""

import os

import pytest

import helpers
from carestar.plans import bronze, gold, history, ingest, outcomes, reports

CASES = {
    "bronze_appointments": (bronze.bronze_appointments, bronze.BRONZE_APPOINTMENTS_SQL),
    "bronze_patients": (bronze.bronze_patients, bronze.BRONZE_PATIENTS_SQL),
    "quarantine_patients": (bronze.quarantine_patients, bronze.QUARANTINE_PATIENTS_SQL),
    "quarantine_practitioners": (bronze.quarantine_practitioners, bronze.QUARANTINE_PRACTITIONERS_SQL),
    "dim_patient": (gold.dim_patient, gold.DIM_PATIENT_SQL),
    "dim_practitioner": (gold.dim_practitioner, gold.DIM_PRACTITIONER_SQL),
    "dim_branch": (gold.dim_branch, gold.DIM_BRANCH_SQL),
    "dim_location": (gold.dim_location, gold.DIM_LOCATION_SQL),
    "bronze_branches": (bronze.bronze_branches, bronze.BRONZE_BRANCHES_SQL),
    "bronze_assessments": (bronze.bronze_assessments, bronze.BRONZE_ASSESSMENTS_SQL),
    "bronze_treatments": (bronze.bronze_treatments, bronze.BRONZE_TREATMENTS_SQL),
    "bronze_practitioners": (bronze.bronze_practitioners, bronze.BRONZE_PRACTITIONERS_SQL),
    "dim_appointment_type": (gold.dim_appointment_type, gold.DIM_APPOINTMENT_TYPE_SQL),
    "dim_assessment_type": (gold.dim_assessment_type, gold.DIM_ASSESSMENT_TYPE_SQL),
    "dim_medication_name": (gold.dim_medication_name, gold.DIM_MEDICATION_NAME_SQL),
    "dim_treatment_status": (gold.dim_treatment_status, gold.DIM_TREATMENT_STATUS_SQL),
    "dim_treatment_type": (gold.dim_treatment_type, gold.DIM_TREATMENT_TYPE_SQL),
    "patient_snapshot_as_of": (history.patient_snapshot_as_of, history.PATIENT_SNAPSHOT_AS_OF_SQL),
    "discover_feed_files": (ingest.discover_feed_files, ingest.DISCOVER_FEED_FILES_SQL),
    "ledger_summary": (ingest.ledger_summary, ingest.LEDGER_SUMMARY_SQL),
    "dim_payment": (gold.dim_payment, gold.DIM_PAYMENT_SQL),
    "dim_diagnosis": (gold.dim_diagnosis, gold.DIM_DIAGNOSIS_SQL),
    "dim_medication": (gold.dim_medication, gold.DIM_MEDICATION_SQL),
    "fact_appointments": (gold.fact_appointments, gold.FACT_APPOINTMENTS_SQL),
    "fact_assessments": (gold.fact_assessments, gold.FACT_ASSESSMENTS_SQL),
    "fact_treatments": (gold.fact_treatments, gold.FACT_TREATMENTS_SQL),
    "latest_patients": (gold.latest_patients, gold.LATEST_PATIENTS_SQL),
    "patient_history_replay": (history.patient_history_replay, history.PATIENT_HISTORY_REPLAY_SQL),
    "location_history_replay": (history.location_history_replay, history.LOCATION_HISTORY_REPLAY_SQL),
    "branch_history_replay": (history.branch_history_replay, history.BRANCH_HISTORY_REPLAY_SQL),
    "insurer_switches": (history.insurer_switches, history.INSURER_SWITCHES_SQL),
    "therapy_type_lookup_extend": (history.therapy_type_lookup_extend, history.THERAPY_TYPE_LOOKUP_EXTEND_SQL),
    "revenue_by_insurer_at_visit": (reports.revenue_by_insurer_at_visit, reports.REVENUE_BY_INSURER_AT_VISIT_SQL),
    "follow_up_adherence": (reports.follow_up_adherence, reports.FOLLOW_UP_ADHERENCE_SQL),
    "assessment_score_change": (reports.assessment_score_change, reports.ASSESSMENT_SCORE_CHANGE_SQL),
    "patient_360": (reports.patient_360, reports.PATIENT_360_SQL),
    "duplicate_key_report": (reports.duplicate_key_report, reports.DUPLICATE_KEY_REPORT_SQL),
    "late_arrivals_by_month": (reports.late_arrivals_by_month, reports.LATE_ARRIVALS_BY_MONTH_SQL),
    "layer_reconciliation": (reports.layer_reconciliation, reports.LAYER_RECONCILIATION_SQL),
    "monthly_visits_by_branch": (reports.monthly_visits_by_branch, reports.MONTHLY_VISITS_BY_BRANCH_SQL),
    "practitioner_monthly_load": (reports.practitioner_monthly_load, reports.PRACTITIONER_MONTHLY_LOAD_SQL),
    "wait_time_by_branch": (reports.wait_time_by_branch, reports.WAIT_TIME_BY_BRANCH_SQL),
    "no_show_rate_by_type_weekday": (reports.no_show_rate_by_type_weekday, reports.NO_SHOW_RATE_BY_TYPE_WEEKDAY_SQL),
    "treatment_cost_by_therapy": (reports.treatment_cost_by_therapy, reports.TREATMENT_COST_BY_THERAPY_SQL),
    "diagnosis_severity_monthly": (reports.diagnosis_severity_monthly, reports.DIAGNOSIS_SEVERITY_MONTHLY_SQL),
    "top_practitioners_per_branch": (reports.top_practitioners_per_branch, reports.TOP_PRACTITIONERS_PER_BRANCH_SQL),
    "fact_backfill_range": (gold.fact_backfill_range, gold.FACT_BACKFILL_RANGE_SQL),
    "suicide_risk_follow_up_gaps": (outcomes.suicide_risk_follow_up_gaps, outcomes.SUICIDE_RISK_FOLLOW_UP_GAPS_SQL),
    "treatment_outcomes_by_therapy": (outcomes.treatment_outcomes_by_therapy, outcomes.TREATMENT_OUTCOMES_BY_THERAPY_SQL),
    "patient_retention_cohorts": (outcomes.patient_retention_cohorts, outcomes.PATIENT_RETENTION_COHORTS_SQL),
    "raw_load_audit": (ingest.raw_load_audit, ingest.RAW_LOAD_AUDIT_SQL),
    "pending_feed_files": (ingest.pending_feed_files, ingest.PENDING_FEED_FILES_SQL),
    "feed_load_lag": (ingest.feed_load_lag, ingest.FEED_LOAD_LAG_SQL),
}

SETS = [s for s in ("sf0.001", "odd") if os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], s))]


@pytest.fixture(scope="module", params=SETS)
def tables(request, spark):
    d = helpers.data_dir(request.param)
    return d, helpers.duck(d)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, tables, name):
    d, con = tables
    job, sql = CASES[name]
    ok, msg = helpers.compare(job(spark, d), con, sql)
    assert ok, f"{name}: {msg}"
