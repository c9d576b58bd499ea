"""Silver layer: row-wise cleansing of each raw table.

Every cleanse function is one projection (and, for patients and practitioners,
one filter) over the raw rows -- no shuffle. ``as_of`` is the run date the
date rules compare with; it may be a date or a date Column (a replay passes the
load day of each row). Repeated rows are kept: deduplication belongs to gold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar import config
from carestar.functions import cleanse as R
from carestar.sources.feeds import read_feed

MARITAL_CODES = {
    "Single": ["single", "s"],
    "Married": ["married", "m"],
    "Divorced": ["divorced", "d"],
}
EMPLOYMENT_CODES = {"Active": ["active", "a"], "Inactive": ["inactive", "i"]}
# The eight ABO/Rh blood groups.
BLOOD_GROUPS = ["O+", "O-", "A+", "A-", "B+", "B-", "AB+", "AB-"]
MONEY = "decimal(12,2)"


def _passthrough(df: DataFrame, replaced: dict, order: list[str]) -> DataFrame:
    return df.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in order])


# -- appointments ----------------------------------------------------------


def cleanse_appointments(raw: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Future visit and next-visit dates become NULL; clock times are normalized;
    the free-text cancellation and no-show reasons are dropped."""
    order = [c for c in raw.columns if c not in ("cancellation_reason", "no_show_reason")]
    return _passthrough(
        raw,
        {
            "appointment_date": R.null_if_future("appointment_date", as_of),
            "next_appointment_date": R.null_if_future("next_appointment_date", as_of),
            "check_in_time": R.time_of_day("check_in_time"),
            "check_out_time": R.time_of_day("check_out_time"),
        },
        order,
    )


# -- branches --------------------------------------------------------------


def cleanse_branches(raw: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Type label, phone, manager, opening date and flags; the original
    schedule is split into days (``working_hours``) and hours (``operating_hours``)."""
    days, hours = R.split_schedule("operating_hours")
    folded = dict(true_tokens=R.FOLDED_TRUE, false_tokens=R.FOLDED_FALSE, fold_case=True, default=None)
    replaced = {
        "branch_type": R.relabel("branch_type", {"main hospital": "Main Hospital"}),
        "phone": R.validate_phone("phone"),
        "manager_name": R.fill_default("manager_name", "Unknown"),
        "opening_date": R.null_if_future("opening_date", as_of),
        "emergency_services": R.normalize_flag("emergency_services", **folded),
        "mental_health_unit": R.normalize_flag("mental_health_unit", **folded),
        "operating_hours": hours,
        "working_hours": days,
    }
    order = []
    for c in raw.columns:
        order.append(c)
        if c == "operating_hours":
            order.append("working_hours")
    return _passthrough(raw, replaced, order)


# -- assessments -----------------------------------------------------------

ASSESSMENT_FLAGS = ["appetite_changes", "social_withdrawal", "concentration_issues", "suicidal_thoughts"]


def cleanse_assessments(raw: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Future dates become NULL, negative scores their magnitude, symptom flags
    ``True``/``False``/``null`` and a missing medication ``Not Prescribed``."""
    replaced = {
        "assessment_date": R.null_if_future("assessment_date", as_of),
        "depression_score": R.repair_sign("depression_score"),
        "anxiety_score": R.repair_sign("anxiety_score"),
        "medication_prescribed": R.fill_default("medication_prescribed", "Not Prescribed"),
    }
    for c in ASSESSMENT_FLAGS:
        replaced[c] = R.normalize_flag(c, R.FOLDED_TRUE, R.FOLDED_FALSE, True, "null")
    return _passthrough(raw, replaced, raw.columns)


# -- treatments ------------------------------------------------------------

TREATMENT_LEAD = [
    "treatment_id", "patient_id", "assessment_id", "doctor_id", "branch_id",
    "treatment_start_date", "treatment_end_date", "duration_weeks", "treatment_status",
    "treatment_type", "therapy_type", "medication_status",
]


def cleanse_treatments(raw: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Derived end date, medication presence label, floored amounts and rating,
    normalized coverage flag and a default side-effect label."""
    replaced = {
        "treatment_end_date": R.derive_end_date("treatment_start_date", "duration_weeks"),
        "medication_status": R.presence_label("medication_name", "Provided", "Not Provided"),
        "cost_usd": R.floor_at_zero("cost_usd").cast(MONEY),
        "patient_payment": R.floor_at_zero("patient_payment").cast(MONEY),
        "effectiveness_rating": R.floor_at_zero("effectiveness_rating").cast("int"),
        "insurance_covered": R.normalize_flag(
            "insurance_covered", R.EXACT_TRUE, R.EXACT_FALSE, False, "null"
        ),
        "side_effects_reported": R.fill_default("side_effects_reported", "No Medications"),
    }
    order = TREATMENT_LEAD + [c for c in raw.columns if c not in TREATMENT_LEAD]
    return _passthrough(raw, replaced, order)


# -- patients --------------------------------------------------------------

MAX_AGE = 100


def _birth_checks(as_of):
    dob = F.col("date_of_birth")
    age = R.calendar_age("date_of_birth", as_of)
    reason = (
        F.when(dob.isNull(), F.lit("missing_birth_date"))
        .when(dob > R.as_date(as_of), F.lit("future_birth_date"))
        .when(age > MAX_AGE, F.lit("too_old"))
    )
    return age, reason


def cleanse_patients(raw: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Valid keys with a plausible birth date; adds ``age`` and ``bmi_status``
    and normalizes marital status, email, blood group, measurements and smoking."""
    age, reason = _birth_checks(as_of)
    kept = raw.filter(F.col("patient_id").isNotNull() & reason.isNull())
    replaced = {
        "age": age,
        "marital_status": R.map_codes("marital_status", MARITAL_CODES),
        "email": F.lower(F.trim(F.col("email"))),
        "blood_group": R.allow_list("blood_group", BLOOD_GROUPS, "unknown"),
        "height_cm": R.null_outside_range("height_cm", 50, 250),
        "weight_kg": R.null_outside_range("weight_kg", 30, 300),
        "bmi_status": R.bmi_band("bmi"),
        "smoking_status": R.relabel(
            "smoking_status", {"Non-smoker": "Non-Smoker", "non-smoker": "Non-Smoker"}
        ),
    }
    order = []
    for c in raw.columns:
        if c == "id_validation":
            continue
        order.append(c)
        if c == "date_of_birth":
            order.append("age")
        if c == "bmi":
            order.append("bmi_status")
    return _passthrough(kept, replaced, order)


def reject_patients(raw: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Rows with a key that silver drops for a missing, future or too-old birth date."""
    _, reason = _birth_checks(as_of)
    cols = [c for c in raw.columns if c != "id_validation"]
    return (
        raw.select(*cols, reason.alias("reason"))
        .filter(F.col("patient_id").isNotNull() & F.col("reason").isNotNull())
    )


# -- practitioners -----------------------------------------------------------


def cleanse_practitioners(raw: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Valid keys; trimmed or defaulted names, validated phones, no future hire
    dates, normalized status and availability; the patient count is dropped."""
    kept = raw.filter(F.col("doctor_id").isNotNull())
    replaced = {
        "full_name": F.coalesce(F.trim(F.col("full_name")), F.lit("Unknown")),
        "phone": R.validate_phone("phone"),
        "hire_date": R.null_if_future("hire_date", as_of),
        "employment_status": R.map_codes("employment_status", EMPLOYMENT_CODES),
        "emergency_availability": R.normalize_flag(
            "emergency_availability", R.EXACT_TRUE, R.EXACT_FALSE, False, "null"
        ),
    }
    order = [c for c in raw.columns if c not in ("total_patients_treated", "id_validation")]
    return _passthrough(kept, replaced, order)


# -- jobs ------------------------------------------------------------------


def silver_appointments(spark: SparkSession, source_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    return cleanse_appointments(read_feed(spark, source_dir, "appointment_feed"), as_of)


def silver_branches(spark: SparkSession, source_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    return cleanse_branches(read_feed(spark, source_dir, "branch_feed"), as_of)


def silver_assessments(spark: SparkSession, source_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    return cleanse_assessments(read_feed(spark, source_dir, "assessment_feed"), as_of)


def silver_treatments(spark: SparkSession, source_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    return cleanse_treatments(read_feed(spark, source_dir, "treatment_feed"), as_of)


def silver_patients(spark: SparkSession, source_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    return cleanse_patients(read_feed(spark, source_dir, "patient_feed"), as_of)


def silver_practitioners(spark: SparkSession, source_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    return cleanse_practitioners(read_feed(spark, source_dir, "practitioner_feed"), as_of)


def rejected_patients(spark: SparkSession, source_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    return reject_patients(read_feed(spark, source_dir, "patient_feed"), as_of)
