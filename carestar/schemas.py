"""Declared column layouts of the six clinic feeds.

CSV files are bound to these layouts by position (the header line is skipped,
never matched by name). The raw tables add ``_batch_id`` and ``_source_file``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I = "string", "date", "int"
MONEY = "decimal(12,2)"

# Feed name (the folder under the landing root) -> raw table name.
FEED_TABLES = {
    "patients": "patient_feed",
    "practitioners": "practitioner_feed",
    "branches": "branch_feed",
    "appointments": "appointment_feed",
    "assessments": "assessment_feed",
    "treatments": "treatment_feed",
}

# Natural key of each raw table: its first column.
FEED_KEYS = {
    "patient_feed": "patient_id",
    "practitioner_feed": "doctor_id",
    "branch_feed": "branch_id",
    "appointment_feed": "appointment_id",
    "assessment_feed": "assessment_id",
    "treatment_feed": "treatment_id",
}

PATIENT_COLUMNS = [
    ("patient_id", S), ("full_name", S), ("date_of_birth", D), ("gender", S),
    ("marital_status", S), ("education_level", S), ("occupation", S),
    ("income_annual", MONEY), ("phone_number", S), ("email", S),
    ("address_line1", S), ("city", S), ("state", S), ("zip_code", S),
    ("country", S), ("emergency_contact_name", S), ("emergency_contact_phone", S),
    ("insurance_provider", S), ("insurance_policy_number", S),
    ("registration_date", D), ("branch_id", S), ("primary_doctor_id", S),
    ("blood_group", S), ("height_cm", I), ("weight_kg", I), ("bmi", "decimal(4,1)"),
    ("smoking_status", S), ("alcohol_consumption", S), ("last_updated", D),
]

PRACTITIONER_COLUMNS = [
    ("doctor_id", S), ("full_name", S), ("specialization", S), ("qualification", S),
    ("license_number", S), ("years_of_experience", I), ("primary_branch_id", S),
    ("secondary_branch_id", S), ("phone", S), ("email", S), ("hire_date", D), ("employment_status", S),
    ("consultation_fee", MONEY), ("rating", "decimal(2,1)"),
    ("total_patients_treated", I), ("languages_spoken", S), ("working_hours", S),
    ("emergency_availability", S),
]

BRANCH_COLUMNS = [
    ("branch_id", S), ("branch_name", S), ("branch_type", S), ("address", S),
    ("city", S), ("state", S), ("zip_code", S), ("phone", S), ("email", S),
    ("manager_name", S), ("opening_date", D), ("total_beds", I),
    ("emergency_services", S), ("mental_health_unit", S), ("operating_hours", S),
    ("accreditation", S), ("region", S), ("latitude", "decimal(9,4)"),
    ("longitude", "decimal(9,4)"), ("status", S),
]

APPOINTMENT_COLUMNS = [
    ("appointment_id", S), ("patient_id", S), ("doctor_id", S), ("branch_id", S),
    ("appointment_date", D), ("appointment_time", S), ("appointment_type", S),
    ("appointment_status", S), ("check_in_time", S), ("check_out_time", S),
    ("wait_time_minutes", I), ("consultation_duration_minutes", I),
    ("reason_for_visit", S), ("notes", S), ("follow_up_required", S),
    ("next_appointment_date", D), ("cancellation_reason", S), ("no_show_reason", S),
    ("payment_status", S), ("payment_amount", MONEY),
]

ASSESSMENT_COLUMNS = [
    ("assessment_id", S), ("patient_id", S), ("assessment_date", D), ("doctor_id", S),
    ("branch_id", S), ("depression_score", I), ("anxiety_score", I),
    ("stress_level", S), ("sleep_quality", S), ("appetite_changes", S),
    ("social_withdrawal", S), ("concentration_issues", S), ("suicidal_thoughts", S),
    ("medication_prescribed", S), ("therapy_sessions_recommended", I),
    ("diagnosis_code", S), ("severity_level", S), ("notes", S),
    ("follow_up_date", D), ("assessment_type", S),
]

TREATMENT_COLUMNS = [
    ("treatment_id", S), ("patient_id", S), ("assessment_id", S), ("doctor_id", S),
    ("branch_id", S), ("treatment_start_date", D), ("treatment_end_date", D),
    ("treatment_type", S), ("therapy_type", S), ("medication_name", S),
    ("dosage_mg", I), ("frequency", S), ("duration_weeks", I), ("cost_usd", MONEY),
    ("insurance_covered", S), ("patient_payment", MONEY), ("treatment_status", S),
    ("side_effects_reported", S), ("effectiveness_rating", I), ("notes", S),
]

# Column layout of the data in each raw table (without load columns).
TABLE_COLUMNS = {
    "patient_feed": PATIENT_COLUMNS,
    "practitioner_feed": PRACTITIONER_COLUMNS,
    "branch_feed": BRANCH_COLUMNS,
    "appointment_feed": APPOINTMENT_COLUMNS,
    "assessment_feed": ASSESSMENT_COLUMNS,
    "treatment_feed": TREATMENT_COLUMNS,
}

# Positional layout of the landed CSV files of each feed.
FILE_COLUMNS = {
    "patients": PATIENT_COLUMNS,
    "practitioners": PRACTITIONER_COLUMNS,
    "branches": BRANCH_COLUMNS,
    "appointments": APPOINTMENT_COLUMNS,
    "assessments": ASSESSMENT_COLUMNS,
    "treatments": TREATMENT_COLUMNS,
}

LOAD_COLUMNS = [("_batch_id", "bigint"), ("_source_file", S)]


def names(columns) -> list[str]:
    return [c for c, _ in columns]


def struct_type(columns) -> T.StructType:
    return T.StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in columns))


def raw_columns(table: str) -> list[str]:
    return names(TABLE_COLUMNS[table] + LOAD_COLUMNS)
