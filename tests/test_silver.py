"""Silver tables: one made-up raw row with every kind of dirt, and what cleansing makes of it."""

import datetime as dt
from decimal import Decimal

import pytest

from carestar import schemas
from carestar.plans import silver

AS_OF, FUTURE, PAST = dt.date(2025, 6, 1), dt.date(2025, 6, 2), dt.date(2025, 6, 1)
# Feed: (cleansing, dirty values, clean values, columns that go).
CASES = {
    "appointments": (silver.cleanse_appointments,
                     {"appointment_date": FUTURE, "next_appointment_date": PAST, "check_in_time": "8:55", "check_out_time": "noon", "wait_time_minutes": -3, "no_show_reason": "x"},
                     {"appointment_date": None, "next_appointment_date": PAST, "check_in_time": "08:55:00", "check_out_time": None, "wait_time_minutes": -3},
                     {"no_show_reason", "cancellation_reason"}),
    "branches": (silver.cleanse_branches,
                 {"branch_type": "main hospital", "phone": "555-0101", "opening_date": FUTURE, "emergency_services": "YES", "mental_health_unit": "maybe", "operating_hours": "Mon-Fri 8AM-6PM"},
                 {"branch_type": "Main Hospital", "phone": None, "opening_date": None, "emergency_services": "True", "mental_health_unit": None, "operating_hours": "8AM-6PM",
                  "working_hours": "Mon-Fri", "manager_name": "Unknown"}, set()),
    "assessments": (silver.cleanse_assessments,
                    {"assessment_date": FUTURE, "depression_score": -12, "anxiety_score": 4, "appetite_changes": "t", "social_withdrawal": "No", "concentration_issues": "null"},
                    {"assessment_date": None, "depression_score": 12, "anxiety_score": 4, "appetite_changes": "True", "social_withdrawal": "False", "concentration_issues": "null",
                     "suicidal_thoughts": "null", "medication_prescribed": "Not Prescribed"}, set()),
    "treatments": (silver.cleanse_treatments,
                   {"treatment_start_date": PAST, "treatment_end_date": PAST, "duration_weeks": 2, "cost_usd": Decimal("-5.00"), "patient_payment": Decimal("7.50"), "effectiveness_rating": -1,
                    "insurance_covered": "Yes", "medication_name": "None"},
                   {"treatment_end_date": dt.date(2025, 6, 15), "cost_usd": Decimal("0.00"), "patient_payment": Decimal("7.50"), "effectiveness_rating": 0, "insurance_covered": "True",
                    "medication_status": "Provided", "side_effects_reported": "No Medications"}, set()),
    "patients": (silver.cleanse_patients,
                 {"patient_id": "P1", "date_of_birth": dt.date(1980, 12, 1), "marital_status": "M", "email": " A@B.c ", "blood_group": "ab-", "height_cm": 251, "weight_kg": 300, "bmi": Decimal("24.9"),
                  "smoking_status": "non-smoker"},
                 {"age": 45, "marital_status": "Married", "email": "a@b.c", "blood_group": "unknown", "height_cm": None, "weight_kg": 300, "bmi_status": "Healthy", "smoking_status": "Non-Smoker"}, set()),
    "practitioners": (silver.cleanse_practitioners,
                      {"doctor_id": "D1", "full_name": " Ann ", "phone": "555-555-0101", "hire_date": FUTURE, "employment_status": "a", "emergency_availability": "FALSE", "total_patients_treated": 9},
                      {"full_name": "Ann", "phone": "555-555-0101", "hire_date": None, "employment_status": "Active", "emergency_availability": "False"}, {"total_patients_treated"}),
}


def raw_rows(spark, feed, *rows):
    columns = schemas.TABLE_COLUMNS[schemas.FEED_TABLES[feed]]
    schema = ", ".join(f"{n} {t}" for n, t in columns) + ", _batch_id bigint, _source_file string"
    return spark.createDataFrame([tuple(r.get(n) for n, _ in columns) + (1, "f") for r in rows], schema)


@pytest.mark.parametrize("feed", CASES)
def test_each_rule_and_nothing_else(spark, feed):
    clean, dirty, expected, gone = CASES[feed]
    raw = raw_rows(spark, feed, dirty)
    (row,) = clean(raw, AS_OF).collect()
    before = {c: v for c, v in raw.first().asDict().items() if c not in gone}
    assert row.asDict() == before | expected


def test_patients_without_key_or_plausible_birth(spark):
    births = {"P1": dt.date(1925, 12, 31), "P2": dt.date(1924, 12, 31), "P3": FUTURE, "P4": None, None: dt.date(1980, 1, 1)}
    raw = raw_rows(spark, "patients", *({"patient_id": i, "date_of_birth": b} for i, b in births.items()))
    assert [r.patient_id for r in silver.cleanse_patients(raw, AS_OF).collect()] == ["P1"]
    assert {r.patient_id: r.reason for r in silver.reject_patients(raw, AS_OF).collect()} == {"P2": "too_old", "P3": "future_birth_date", "P4": "missing_birth_date"}
