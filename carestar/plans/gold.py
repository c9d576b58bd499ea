"""Gold layer: the star schema.

* Four type-2 dimensions (patient, practitioner, branch, branch location), each
  built from the latest silver row per natural key.
* Nine lookup dimensions: the distinct non-NULL labels of a silver column with
  dense surrogate keys in ascending binary order.
* Three insert-only facts, one row per event id (its latest delivery), whose
  natural keys are replaced by the surrogate key of the dimension version valid
  on the event date and whose labels are replaced by lookup keys.

:class:`GoldBuild` memoizes the silver inputs and dimensions of one run so a
fact reuses the dimensions built (and checkpointed) for it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar import config, schemas
from carestar.operators.dedup import latest_per_key
from carestar.operators.facts import daily_slice, new_rows_only
from carestar.operators.joins import key_link, lookup_join, point_in_time_join
from carestar.operators.keys import dense_keys, lookups_build, max_key
from carestar.operators.scd2 import Scd2Spec, scd2_changes, scd2_initial
from carestar.plans import silver as S
from carestar.plans import sqltext
from carestar.runtime import row_count, scratch_path
from carestar.sources.feeds import read_feed
from carestar.sources.warehouse import Warehouse

PATIENT = Scd2Spec(
    key="patient_id",
    sk="patient_sk",
    attributes=(
        "full_name", "date_of_birth", "age", "gender", "marital_status", "education_level",
        "occupation", "income_annual", "phone_number", "email", "address_line1", "city",
        "state", "zip_code", "country", "emergency_contact_name", "emergency_contact_phone",
        "insurance_provider", "insurance_policy_number", "registration_date", "branch_id",
        "primary_doctor_id", "blood_group", "height_cm", "weight_kg", "bmi", "bmi_status",
        "smoking_status", "alcohol_consumption", "last_updated",
    ),
    tracked=(
        "marital_status", "education_level", "occupation", "income_annual", "phone_number",
        "email", "address_line1", "city", "state", "zip_code", "country",
        "emergency_contact_name", "emergency_contact_phone", "insurance_provider",
        "insurance_policy_number", "branch_id", "primary_doctor_id", "height_cm",
        "weight_kg", "bmi_status", "smoking_status", "alcohol_consumption", "last_updated",
    ),
    null_token="",
)

PRACTITIONER = Scd2Spec(
    key="doctor_id",
    sk="practitioner_sk",
    attributes=(
        "full_name", "specialization", "qualification", "license_number",
        "years_of_experience", "primary_branch_id", "secondary_branch_id", "phone", "email", "hire_date",
        "employment_status", "consultation_fee", "rating", "languages_spoken",
        "working_hours", "emergency_availability",
    ),
    tracked=(
        "qualification", "years_of_experience", "primary_branch_id", "secondary_branch_id",
        "employment_status", "consultation_fee", "rating", "working_hours", "emergency_availability",
    ),
    null_token="null",
)

BRANCH = Scd2Spec(
    key="branch_id",
    sk="branch_sk",
    attributes=(
        "branch_name", "branch_type", "manager_name", "total_beds", "emergency_services",
        "mental_health_unit", "operating_hours", "accreditation", "status",
    ),
    tracked=(
        "manager_name", "total_beds", "accreditation", "operating_hours",
        "mental_health_unit", "status",
    ),
    null_token="null",
)

LOCATION = Scd2Spec(
    key="branch_id",
    sk="location_sk",
    attributes=(
        "address", "city", "state", "zip_code", "phone", "email", "region", "latitude",
        "longitude",
    ),
    tracked=("address", "city", "state", "zip_code", "phone", "email"),
    null_token="null",
)

# Lookup dimension -> (silver table, member columns, surrogate key).
LOOKUPS = {
    "dim_appointment_type": ("appointments", ["appointment_type"], "appointment_type_sk"),
    "dim_payment": ("appointments", ["payment_status"], "payment_status_sk"),
    "dim_assessment_type": ("assessments", ["assessment_type"], "assessment_type_sk"),
    "dim_diagnosis": ("assessments", ["diagnosis_code", "severity_level"], "diagnosis_code_sk"),
    "dim_medication": ("assessments", ["medication_prescribed"], "medication_prescribed_sk"),
    "dim_medication_name": ("treatments", ["medication_name"], "medication_name_sk"),
    "dim_therapy_type": ("treatments", ["therapy_type"], "therapy_type_sk"),
    "dim_treatment_status": ("treatments", ["treatment_status"], "treatment_status_sk"),
    "dim_treatment_type": ("treatments", ["treatment_type"], "treatment_type_sk"),
}

# Event feed -> key of an event.
EVENT_KEYS = {"appointments": "appointment_id", "assessments": "assessment_id", "treatments": "treatment_id"}

FACT_APPOINTMENT_COLUMNS = [
    "appointment_id", "patient_fk", "practitioner_fk", "branch_fk", "appointment_date",
    "appointment_type_fk", "appointment_status", "check_in_time", "check_out_time",
    "wait_time_minutes", "consultation_duration_minutes", "reason_for_visit", "notes",
    "follow_up_required", "next_appointment_date", "payment_status_fk", "payment_amount",
]
FACT_ASSESSMENT_COLUMNS = [
    "assessment_sk", "assessment_id", "patient_fk", "practitioner_fk", "branch_fk",
    "depression_score", "anxiety_score", "stress_level", "sleep_quality", "appetite_changes",
    "social_withdrawal", "concentration_issues", "suicidal_thoughts", "medication_prescribed",
    "therapy_sessions_recommended", "diagnosis_code_fk", "notes", "follow_up_date",
    "assessment_type_fk",
]
FACT_TREATMENT_COLUMNS = [
    "treatment_id", "patient_fk", "assessment_fk", "practitioner_fk", "branch_fk",
    "treatment_start_date", "treatment_end_date", "duration_weeks", "treatment_status_fk",
    "treatment_type_fk", "therapy_type_fk", "medication_name_fk", "dosage_mg", "frequency",
    "cost_usd", "insurance_covered", "patient_payment", "side_effects_reported",
    "effectiveness_rating", "notes",
]


# Date of an event, where the fact keeps it. These facts are stored by month.
FACT_DATES = {"fact_appointments": "appointment_date", "fact_treatments": "treatment_start_date"}


def month_of(date) -> Column:
    """The month of a date as a number, such as 202501."""
    return F.year(date) * 100 + F.month(date)


# Facts from more event rows than this are not dealt by month before they are written.
DEALT_ROWS = 2_000_000


def by_month(fact: DataFrame, name: str, events: DataFrame) -> tuple[DataFrame, Column | None]:
    """A fact's rows and the slice that they go to.

    Rows made from few ``events`` are dealt so that few files hold each month. Of many, each task writes
    its own file for a month: these are large enough, and no row is shuffled for it.
    """
    if name not in FACT_DATES:
        return fact, None
    month = month_of(FACT_DATES[name])
    if row_count(events) > DEALT_ROWS:
        return fact, month
    return fact.withColumn("_month", month).hint("rebalance", "_month").drop("_month"), month


def version_slice() -> Column:
    """Slice of a dimension's version: current ones are replaced by later runs, closed ones stay."""
    return F.when(F.col("is_current"), "current")


def store_changes(wh: Warehouse, name: str, latest: DataFrame, spec: Scd2Spec, run_ts, epoch=config.EPOCH) -> int:
    """Apply one load (one row per key) to a stored dimension; return its row count.

    Reads and replaces the current versions only. A load that changes nothing writes nothing.
    """
    stored = wh.read("gold", name, F.col("slice") == "current")
    current, closed = scd2_changes(stored, latest, spec, run_ts, epoch)
    if closed is None:
        return wh.read("gold", name).count()
    return wh.put(current.unionByName(closed), "gold", name, version_slice())


def scd2_first_run(silver_rows: DataFrame, spec: Scd2Spec, epoch=config.EPOCH) -> DataFrame:
    """First build of a type-2 dimension from all silver rows: latest row per key."""
    return scd2_initial(latest_per_key(silver_rows, [spec.key]), spec, epoch)


def temporal_keys(fact: DataFrame, dims: "GoldBuild", at: str, columns: list[str]) -> DataFrame:
    """The ``columns`` of a fact, with patient, practitioner and branch keys valid at the date column ``at``.

    Patients are many, so that rows may be stored and shuffled to join them. They come last, when
    the rows have only what the fact keeps.
    """
    out = point_in_time_join(
        fact, dims.dim_practitioner, "doctor_id", at, "practitioner_sk", "practitioner_fk"
    )
    out = point_in_time_join(out, dims.dim_branch, "branch_id", at, "branch_sk", "branch_fk")
    out = out.select(*dict.fromkeys(["patient_id", at, *[c for c in columns if c != "patient_fk"]]))
    return point_in_time_join(out, dims.dim_patient, "patient_id", at, "patient_sk", "patient_fk").select(*columns)


def appointment_fact_rows(silver_rows: DataFrame, dims: "GoldBuild") -> DataFrame:
    """Fact rows for a set of silver appointments that are already one per id."""
    dims.build_lookups(["dim_appointment_type", "dim_payment"])
    out = lookup_join(silver_rows, dims.lookup("dim_appointment_type"), ["appointment_type"],
                      "appointment_type_sk", "appointment_type_fk")
    out = lookup_join(out, dims.lookup("dim_payment"), ["payment_status"],
                      "payment_status_sk", "payment_status_fk")
    return temporal_keys(out, dims, "appointment_date", FACT_APPOINTMENT_COLUMNS)


class GoldBuild:
    """The gold tables of one first run over the raw feeds in ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of=config.DEFAULT_AS_OF,
                 epoch=config.EPOCH):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self.epoch = epoch
        self._lookups: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        return read_feed(self.spark, self.source_dir, table)

    # silver inputs
    @cached_property
    def silver_appointments(self) -> DataFrame:
        return S.cleanse_appointments(self.raw("appointment_feed"), self.as_of)

    @cached_property
    def silver_assessments(self) -> DataFrame:
        return S.cleanse_assessments(self.raw("assessment_feed"), self.as_of)

    @cached_property
    def silver_treatments(self) -> DataFrame:
        return S.cleanse_treatments(self.raw("treatment_feed"), self.as_of)

    @cached_property
    def silver_patients(self) -> DataFrame:
        return S.cleanse_patients(self.raw("patient_feed"), self.as_of)

    @cached_property
    def silver_practitioners(self) -> DataFrame:
        return S.cleanse_practitioners(self.raw("practitioner_feed"), self.as_of)

    @cached_property
    def silver_branches(self) -> DataFrame:
        return S.cleanse_branches(self.raw("branch_feed"), self.as_of)

    def silver(self, name: str) -> DataFrame:
        return getattr(self, f"silver_{name}")

    # type-2 dimensions
    @cached_property
    def dim_patient(self) -> DataFrame:
        return scd2_first_run(self.silver_patients, PATIENT, self.epoch)

    @cached_property
    def dim_practitioner(self) -> DataFrame:
        return scd2_first_run(self.silver_practitioners, PRACTITIONER, self.epoch)

    @cached_property
    def dim_branch(self) -> DataFrame:
        return scd2_first_run(self.silver_branches, BRANCH, self.epoch)

    @cached_property
    def dim_location(self) -> DataFrame:
        return scd2_first_run(self.silver_branches, LOCATION, self.epoch)

    # lookup dimensions
    def lookup(self, name: str) -> DataFrame:
        self.build_lookups([name])
        return self._lookups[name]

    def build_lookups(self, names) -> None:
        """Build those of ``names`` that are missing, with one scan of each silver table."""
        missing = {name: LOOKUPS[name] for name in names if name not in self._lookups}
        for table in {source: None for source, _, _ in missing.values()}:
            wanted = {name: (columns, sk) for name, (source, columns, sk) in missing.items() if source == table}
            self._lookups.update(lookups_build(self.silver(table), wanted))

    # facts
    def latest(self, feed: str, *columns: str) -> DataFrame:
        """``columns`` of the latest silver row per event of ``feed``."""
        return latest_per_key(self.silver(feed), [EVENT_KEYS[feed]], columns=columns)

    @cached_property
    def latest_appointments(self) -> DataFrame:
        return latest_per_key(self.silver_appointments, ["appointment_id"])

    @cached_property
    def latest_assessments(self) -> DataFrame:
        return latest_per_key(self.silver_assessments, ["assessment_id"])

    @cached_property
    def latest_treatments(self) -> DataFrame:
        return latest_per_key(self.silver_treatments, ["treatment_id"])

    def fact_rows(self, name: str, rows: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
        """Rows of a fact for silver ``rows`` that are one per id; keys go on from those ``loaded``."""
        if name == "fact_appointments":
            return appointment_fact_rows(rows, self)
        if name == "fact_assessments":
            offset = 0 if loaded is None else max_key(loaded, "assessment_sk")
            # Only the ids are sorted and stored to number them.
            keys = dense_keys(rows.select(F.col("assessment_id").alias("_id")), ["_id"], "assessment_sk", offset=offset)
            out = rows.join(keys, rows["assessment_id"] == keys["_id"]).drop("_id")
            self.build_lookups(["dim_diagnosis", "dim_assessment_type"])
            out = lookup_join(out, self.lookup("dim_diagnosis"), ["diagnosis_code", "severity_level"],
                              "diagnosis_code_sk", "diagnosis_code_fk", null_safe=["severity_level"])
            out = lookup_join(out, self.lookup("dim_assessment_type"), ["assessment_type"],
                              "assessment_type_sk", "assessment_type_fk")
            return temporal_keys(out, self, "assessment_date", FACT_ASSESSMENT_COLUMNS)
        labels = {
            "dim_treatment_status": "treatment_status",
            "dim_treatment_type": "treatment_type",
            "dim_therapy_type": "therapy_type",
            "dim_medication_name": "medication_name",
        }
        self.build_lookups(labels)
        out = rows
        for dim, label in labels.items():
            out = lookup_join(out, self.lookup(dim), [label], f"{label}_sk", f"{label}_fk")
        out = key_link(out, self.assessment_keys, "assessment_id", "assessment_sk", "assessment_fk")
        return temporal_keys(out, self, "treatment_start_date", FACT_TREATMENT_COLUMNS)

    @property
    def assessment_keys(self) -> DataFrame:
        """Keys of the assessment fact: from the stored fact if there is one, else numbered anew."""
        if "fact_assessments" in self.__dict__:
            return self.fact_assessments.select("assessment_id", "assessment_sk")
        ids = self.silver_assessments.select("assessment_id").where("assessment_id IS NOT NULL").distinct()
        return dense_keys(ids, ["assessment_id"], "assessment_sk")

    @cached_property
    def fact_appointments(self) -> DataFrame:
        return self.fact_rows("fact_appointments", self.latest_appointments)

    @cached_property
    def fact_assessments(self) -> DataFrame:
        return self.fact_rows("fact_assessments", self.latest_assessments)

    @cached_property
    def fact_treatments(self) -> DataFrame:
        return self.fact_rows("fact_treatments", self.latest_treatments)


# -- jobs ------------------------------------------------------------------


def _dim_job(attr):
    def job(spark: SparkSession, source_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
        return getattr(GoldBuild(spark, source_dir, as_of), attr)

    job.__name__ = attr
    job.__doc__ = f"First-run ``{attr}`` over the raw feeds in ``source_dir``."
    return job


def _lookup_job(name):
    def job(spark: SparkSession, source_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
        return GoldBuild(spark, source_dir, as_of).lookup(name)

    job.__name__ = name
    job.__doc__ = f"First-run lookup dimension ``{name}`` over the raw feeds in ``source_dir``."
    return job


dim_patient = _dim_job("dim_patient")
dim_practitioner = _dim_job("dim_practitioner")
dim_branch = _dim_job("dim_branch")
dim_location = _dim_job("dim_location")
fact_appointments = _dim_job("fact_appointments")
fact_assessments = _dim_job("fact_assessments")
fact_treatments = _dim_job("fact_treatments")

dim_appointment_type = _lookup_job("dim_appointment_type")
dim_payment = _lookup_job("dim_payment")
dim_assessment_type = _lookup_job("dim_assessment_type")
dim_diagnosis = _lookup_job("dim_diagnosis")
dim_medication = _lookup_job("dim_medication")
dim_medication_name = _lookup_job("dim_medication_name")
dim_therapy_type = _lookup_job("dim_therapy_type")
dim_treatment_status = _lookup_job("dim_treatment_status")
dim_treatment_type = _lookup_job("dim_treatment_type")


def latest_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """The append-only patient feed reduced to its latest row per patient (no cleansing)."""
    return latest_per_key(read_feed(spark, source_dir, "patient_feed"), ["patient_id"])


def stored_range(wh: Warehouse, name: str, start, end) -> DataFrame:
    """Rows of a stored fact with ``start <= date < end``; other months are not read."""
    first, last = (month_of(F.lit(config.to_date(day))) for day in (start, end))
    return daily_slice(wh.read("gold", name, F.col("slice").between(first, last)), FACT_DATES[name], start, end)


def fact_backfill_range(spark: SparkSession, source_dir: str, start="2025-01-01",
                        end="2025-02-01", as_of=config.DEFAULT_AS_OF,
                        warehouse_root: str | None = None) -> DataFrame:
    """Load one date range into the stored appointment fact, as a daily partition or backfill does.

    Appends the appointments that the fact does not hold yet and returns its rows of the range.

    The range filter runs on the deduplicated silver rows before any dimension
    join, so a bounded run only joins the rows it loads. The fact is stored by month, and of
    what is stored only ids and the months of the range are read.
    """
    g = GoldBuild(spark, source_dir, as_of)
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"))
    rows = daily_slice(g.latest_appointments, "appointment_date", start, end)
    write = wh.replace
    if wh.exists("gold", "fact_appointments"):
        rows, write = new_rows_only(rows, wh.read("gold", "fact_appointments"), "appointment_id"), wh.append
    events = daily_slice(g.silver_appointments, "appointment_date", start, end)
    rows, month = by_month(appointment_fact_rows(rows, g), "fact_appointments", events)
    write(rows, "gold", "fact_appointments", month)
    return stored_range(wh, "fact_appointments", start, end).select(
        "appointment_id", "patient_fk", "practitioner_fk", "branch_fk", "appointment_date",
        "appointment_type_fk", "appointment_status", "payment_status_fk", "payment_amount",
    )


# -- reference SQL ------------------------------------------------------------

_SILVER_PATIENT_COLS = ["patient_id", *PATIENT.attributes, "_batch_id", "_source_file"]
_SILVER_PRACTITIONER_COLS = ["doctor_id", *PRACTITIONER.attributes, "_batch_id", "_source_file"]
_SILVER_BRANCH_COLS = [
    "branch_id", "branch_name", "branch_type", "address", "city", "state", "zip_code", "phone",
    "email", "manager_name", "opening_date", "total_beds", "emergency_services",
    "mental_health_unit", "operating_hours", "working_hours", "accreditation", "region",
    "latitude", "longitude", "status", "_batch_id", "_source_file",
]
_SILVER_APPOINTMENT_COLS = [
    "appointment_id", "patient_id", "doctor_id", "branch_id", "appointment_date",
    "appointment_time", "appointment_type", "appointment_status", "check_in_time",
    "check_out_time", "wait_time_minutes", "consultation_duration_minutes", "reason_for_visit",
    "notes", "follow_up_required", "next_appointment_date", "payment_status", "payment_amount",
    "_batch_id", "_source_file",
]
_SILVER_ASSESSMENT_COLS = schemas.raw_columns("assessment_feed")
_SILVER_TREATMENT_COLS = S.TREATMENT_LEAD + [
    "medication_name", "dosage_mg", "frequency", "cost_usd", "insurance_covered",
    "patient_payment", "side_effects_reported", "effectiveness_rating", "notes", "_batch_id",
    "_source_file",
]

LATEST_SILVER_PATIENTS_SQL = sqltext.latest(sqltext.silver("patients"), "patient_id", _SILVER_PATIENT_COLS)
LATEST_SILVER_PRACTITIONERS_SQL = sqltext.latest(
    sqltext.silver("practitioners"), "doctor_id", _SILVER_PRACTITIONER_COLS)
LATEST_SILVER_BRANCHES_SQL = sqltext.latest(sqltext.silver("branches"), "branch_id", _SILVER_BRANCH_COLS)
LATEST_SILVER_APPOINTMENTS_SQL = sqltext.latest(
    sqltext.silver("appointments"), "appointment_id", _SILVER_APPOINTMENT_COLS, "f")
LATEST_SILVER_ASSESSMENTS_SQL = sqltext.latest(
    sqltext.silver("assessments"), "assessment_id", _SILVER_ASSESSMENT_COLS, "f")
LATEST_SILVER_TREATMENTS_SQL = sqltext.latest(
    sqltext.silver("treatments"), "treatment_id", _SILVER_TREATMENT_COLS, "f")

DIM_PATIENT_SQL = sqltext.scd2_first_run(LATEST_SILVER_PATIENTS_SQL, PATIENT)
DIM_PRACTITIONER_SQL = sqltext.scd2_first_run(LATEST_SILVER_PRACTITIONERS_SQL, PRACTITIONER)
DIM_BRANCH_SQL = sqltext.scd2_first_run(LATEST_SILVER_BRANCHES_SQL, BRANCH)
DIM_LOCATION_SQL = sqltext.scd2_first_run(LATEST_SILVER_BRANCHES_SQL, LOCATION)

DIM_APPOINTMENT_TYPE_SQL = sqltext.lookup(sqltext.silver("appointments"), "appointment_type", "appointment_type_sk")
DIM_PAYMENT_SQL = sqltext.lookup(sqltext.silver("appointments"), "payment_status", "payment_status_sk")
DIM_ASSESSMENT_TYPE_SQL = sqltext.lookup(sqltext.silver("assessments"), "assessment_type", "assessment_type_sk")
DIM_MEDICATION_SQL = sqltext.lookup(
    sqltext.silver("assessments"), "medication_prescribed", "medication_prescribed_sk")
DIM_MEDICATION_NAME_SQL = sqltext.lookup(sqltext.silver("treatments"), "medication_name", "medication_name_sk")
DIM_THERAPY_TYPE_SQL = sqltext.lookup(sqltext.silver("treatments"), "therapy_type", "therapy_type_sk")
DIM_TREATMENT_STATUS_SQL = sqltext.lookup(sqltext.silver("treatments"), "treatment_status", "treatment_status_sk")
DIM_TREATMENT_TYPE_SQL = sqltext.lookup(sqltext.silver("treatments"), "treatment_type", "treatment_type_sk")
DIM_DIAGNOSIS_SQL = f"""
SELECT row_number() OVER (ORDER BY diagnosis_code NULLS LAST, severity_level NULLS LAST)
    AS diagnosis_code_sk, diagnosis_code, severity_level
FROM (SELECT DISTINCT diagnosis_code, severity_level FROM ({sqltext.silver('assessments')}) s
      WHERE diagnosis_code IS NOT NULL) d
"""


def _pit_sql(alias: str, dim_sql: str, key: str, at: str) -> str:
    t = f"CAST(f.{at} AS TIMESTAMP)"
    return (
        f"LEFT JOIN ({dim_sql}) {alias} ON {alias}.{key} = f.{key} AND {alias}.effective_from <= {t} "
        f"AND ({alias}.effective_to IS NULL OR {t} < {alias}.effective_to)"
    )


def _temporal_sql(at: str) -> str:
    return "\n".join([
        _pit_sql("dp", DIM_PATIENT_SQL, "patient_id", at),
        _pit_sql("dd", DIM_PRACTITIONER_SQL, "doctor_id", at),
        _pit_sql("db", DIM_BRANCH_SQL, "branch_id", at),
    ])


FACT_APPOINTMENTS_SQL = f"""
SELECT f.appointment_id, dp.patient_sk AS patient_fk, dd.practitioner_sk AS practitioner_fk,
  db.branch_sk AS branch_fk, f.appointment_date, lt.appointment_type_sk AS appointment_type_fk,
  f.appointment_status, f.check_in_time, f.check_out_time, f.wait_time_minutes,
  f.consultation_duration_minutes, f.reason_for_visit, f.notes, f.follow_up_required,
  f.next_appointment_date, lp.payment_status_sk AS payment_status_fk, f.payment_amount
FROM {LATEST_SILVER_APPOINTMENTS_SQL}
{_temporal_sql('appointment_date')}
LEFT JOIN ({DIM_APPOINTMENT_TYPE_SQL}) lt ON lt.appointment_type = f.appointment_type
LEFT JOIN ({DIM_PAYMENT_SQL}) lp ON lp.payment_status = f.payment_status
"""

FACT_ASSESSMENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY f.assessment_id) AS assessment_sk, f.assessment_id,
  dp.patient_sk AS patient_fk, dd.practitioner_sk AS practitioner_fk, db.branch_sk AS branch_fk,
  f.depression_score, f.anxiety_score, f.stress_level, f.sleep_quality, f.appetite_changes,
  f.social_withdrawal, f.concentration_issues, f.suicidal_thoughts, f.medication_prescribed,
  f.therapy_sessions_recommended, ld.diagnosis_code_sk AS diagnosis_code_fk, f.notes,
  f.follow_up_date, la.assessment_type_sk AS assessment_type_fk
FROM {LATEST_SILVER_ASSESSMENTS_SQL}
{_temporal_sql('assessment_date')}
LEFT JOIN ({DIM_DIAGNOSIS_SQL}) ld ON ld.diagnosis_code = f.diagnosis_code
  AND ld.severity_level IS NOT DISTINCT FROM f.severity_level
LEFT JOIN ({DIM_ASSESSMENT_TYPE_SQL}) la ON la.assessment_type = f.assessment_type
"""

FACT_TREATMENTS_SQL = f"""
SELECT f.treatment_id, dp.patient_sk AS patient_fk, fa.assessment_sk AS assessment_fk,
  dd.practitioner_sk AS practitioner_fk, db.branch_sk AS branch_fk, f.treatment_start_date,
  f.treatment_end_date, f.duration_weeks, ls.treatment_status_sk AS treatment_status_fk,
  lt.treatment_type_sk AS treatment_type_fk, lh.therapy_type_sk AS therapy_type_fk,
  lm.medication_name_sk AS medication_name_fk, f.dosage_mg, f.frequency, f.cost_usd,
  f.insurance_covered, f.patient_payment, f.side_effects_reported, f.effectiveness_rating, f.notes
FROM {LATEST_SILVER_TREATMENTS_SQL}
{_temporal_sql('treatment_start_date')}
LEFT JOIN (SELECT assessment_id, assessment_sk FROM ({FACT_ASSESSMENTS_SQL}) x) fa
  ON fa.assessment_id = f.assessment_id
LEFT JOIN ({DIM_TREATMENT_STATUS_SQL}) ls ON ls.treatment_status = f.treatment_status
LEFT JOIN ({DIM_TREATMENT_TYPE_SQL}) lt ON lt.treatment_type = f.treatment_type
LEFT JOIN ({DIM_THERAPY_TYPE_SQL}) lh ON lh.therapy_type = f.therapy_type
LEFT JOIN ({DIM_MEDICATION_NAME_SQL}) lm ON lm.medication_name = f.medication_name
"""

FACT_BACKFILL_RANGE_SQL = f"""
SELECT appointment_id, patient_fk, practitioner_fk, branch_fk, appointment_date,
  appointment_type_fk, appointment_status, payment_status_fk, payment_amount
FROM ({FACT_APPOINTMENTS_SQL}) x
WHERE appointment_date >= DATE '2025-01-01' AND appointment_date < DATE '2025-02-01'
"""

LATEST_PATIENTS_SQL = "SELECT * FROM " + sqltext.latest(
    "SELECT * FROM patient_feed", "patient_id", schemas.raw_columns("patient_feed"))
