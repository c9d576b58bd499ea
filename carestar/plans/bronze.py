"""Bronze layer: full copies of the raw tables, plus key validation.

Bronze keeps every raw row and column unchanged. Patients and practitioners add
``id_validation``; their rows with a NULL key also go to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestar.operators.quality import flag_validity, quarantine
from carestar.plans.sqltext import cols as _cols
from carestar.plans.sqltext import raw_cols as _raw
from carestar.sources.feeds import read_feed


def bronze_copy(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return read_feed(spark, source_dir, table)


def bronze_appointments(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_copy(spark, source_dir, "appointment_feed")


def bronze_branches(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_copy(spark, source_dir, "branch_feed")


def bronze_assessments(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_copy(spark, source_dir, "assessment_feed")


def bronze_treatments(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_copy(spark, source_dir, "treatment_feed")


def bronze_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return flag_validity(read_feed(spark, source_dir, "patient_feed"), "patient_id")


def bronze_practitioners(spark: SparkSession, source_dir: str) -> DataFrame:
    return flag_validity(read_feed(spark, source_dir, "practitioner_feed"), "doctor_id")


def quarantine_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarantine(bronze_patients(spark, source_dir))


def quarantine_practitioners(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarantine(bronze_practitioners(spark, source_dir))


# -- reference SQL ------------------------------------------------------------

BRONZE_APPOINTMENTS_SQL = f"SELECT {_cols(_raw('appointment_feed'))} FROM appointment_feed"
BRONZE_BRANCHES_SQL = f"SELECT {_cols(_raw('branch_feed'))} FROM branch_feed"
BRONZE_ASSESSMENTS_SQL = f"SELECT {_cols(_raw('assessment_feed'))} FROM assessment_feed"
BRONZE_TREATMENTS_SQL = f"SELECT {_cols(_raw('treatment_feed'))} FROM treatment_feed"
BRONZE_PATIENTS_SQL = (
    f"SELECT {_cols(_raw('patient_feed'))}, CASE WHEN patient_id IS NULL THEN 'invalid' "
    f"ELSE 'valid' END AS id_validation FROM patient_feed"
)
BRONZE_PRACTITIONERS_SQL = (
    f"SELECT {_cols(_raw('practitioner_feed'))}, CASE WHEN doctor_id IS NULL THEN 'invalid' "
    f"ELSE 'valid' END AS id_validation FROM practitioner_feed"
)
QUARANTINE_PATIENTS_SQL = f"SELECT * FROM ({BRONZE_PATIENTS_SQL}) b WHERE id_validation = 'invalid'"
QUARANTINE_PRACTITIONERS_SQL = (
    f"SELECT * FROM ({BRONZE_PRACTITIONERS_SQL}) b WHERE id_validation = 'invalid'"
)
