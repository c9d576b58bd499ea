"""Operations reports on feed rows made up for the tests."""

import datetime as dt
import decimal
import os

import pytest

from carestar import schemas
from carestar.plans import operations

DAY = dt.date(2025, 3, 3)


@pytest.fixture
def feeds(spark, tmp_path):
    """A function that writes raw tables with the given rows and returns their folder. Each row comes a second time, as after a repeated load."""

    def write(**tables):
        for table in schemas.FEED_KEYS:
            columns = schemas.TABLE_COLUMNS[table]
            names = schemas.names(columns)
            rows = [tuple(r.get(n) for n in names) + (r.get("batch", 20250303000), "f") for r in tables.get(table, []) for _ in range(2)]
            schema = ", ".join(f"{n} {t}" for n, t in columns) + ", _batch_id bigint, _source_file string"
            spark.createDataFrame(rows, schema).write.parquet(os.path.join(tmp_path, f"{table}.parquet"))
        return str(tmp_path)

    return write


def visit(number, **values):
    return {"appointment_id": f"A{number}", "branch_id": "B1", "appointment_date": DAY, "patient_id": "P1", **values}


def test_peak_of_a_day(spark, feeds):
    times = [("09:00", "10:00"), ("09:30", "10:30"), ("10:00", "11:00"), ("10:15", "10:20"), ("12:00", "12:00"), ("13:00", None)]
    rows = [visit(k, check_in_time=a, check_out_time=b) for k, (a, b) in enumerate(times)]
    rows += [visit(10, branch_id=None, check_in_time="09:00", check_out_time="10:00"), visit(11, appointment_date=dt.date(2025, 3, 4), check_in_time="9:05", check_out_time="9:10")]
    found = operations.peak_concurrent_visits(spark, feeds(appointment_feed=rows))
    assert sorted(map(tuple, found.collect())) == [("B1", DAY, 4, 3, "10:15:00"), ("B1", dt.date(2025, 3, 4), 1, 1, "09:05:00")]


def test_debts_by_age_and_insurer(spark, feeds):
    def patient(insurer, batch):
        return {"patient_id": "P1", "date_of_birth": dt.date(1980, 1, 1), "insurance_provider": insurer, "batch": batch}

    as_of = dt.date(2025, 7, 1)
    rows = [visit(k, payment_status=s, payment_amount=a and decimal.Decimal(a), appointment_date=None if d is None else as_of - dt.timedelta(d)) for k, (s, a, d) in enumerate(
        [("Pending", 10, 0), ("Pending", 5, 30), ("Pending", 3, 31), ("Pending", None, 61), ("Pending", 7, None), ("Paid", 99, 5), ("Pending", 2, 91), ("Insurance Billed", None, 90)])]
    found = operations.receivables_aging(spark, feeds(appointment_feed=rows, patient_feed=[patient("Old", 20240102000), patient("New", 20250531000)]), as_of)
    # The debt of day 31 belongs to the new insurer, whose version begins on that day.
    assert {(r[0], r[1]): tuple(map(float, r[2:])) for r in found.collect()} == {
        ("New", "Pending"): (3, 18, 15, 3, 0, 0), ("Old", "Pending"): (2, 2, 0, 0, 0, 2), (None, "Pending"): (1, 7, 0, 0, 0, 0), ("Old", "Insurance Billed"): (1, 0, 0, 0, 0, 0)}


def test_medications_taken_on_the_same_days(spark, feeds):
    def treatment(number, medication, start, weeks, patient="P1"):
        return {"treatment_id": f"T{number}", "patient_id": patient, "medication_name": medication, "treatment_start_date": DAY + dt.timedelta(start), "duration_weeks": weeks}

    rows = [treatment(1, "B", 0, 2), treatment(2, "B", 7, 2), treatment(3, "B", 21, 1), treatment(4, "A", 10, 2), treatment(5, "None", 0, 9), treatment(6, "C", 24, 1),
            treatment(7, "D", 28, 1), treatment(8, "A", 0, 9, None), treatment(9, "E", 3, 0), treatment(10, "A", 0, 1, "P2")]
    found = operations.concurrent_medications(spark, feeds(treatment_feed=rows))
    day = lambda n: DAY + dt.timedelta(n)
    assert sorted(map(tuple, found.collect())) == [("P1", "A", "B", day(10), 14), ("P1", "B", "C", day(24), 4), ("P1", "C", "D", day(28), 3)]


def test_records_that_contradict_others(spark, feeds):
    folder = feeds(
        patient_feed=[{"patient_id": "P1", "date_of_birth": dt.date(2025, 3, 4), "registration_date": DAY}],
        practitioner_feed=[{"doctor_id": "D1", "hire_date": dt.date(2025, 3, 5)}],
        appointment_feed=[visit(1, doctor_id="D1"), visit(2, doctor_id="D9", patient_id="P9"), visit(3, appointment_date=None, doctor_id="D1")],
        assessment_feed=[{"assessment_id": "S1", "patient_id": "P1", "assessment_date": dt.date(2025, 3, 10)}],
        treatment_feed=[{"treatment_id": "T1", "assessment_id": "S1", "patient_id": "P2", "treatment_start_date": dt.date(2025, 3, 9)},
                        {"treatment_id": "T2", "assessment_id": "S1", "treatment_start_date": dt.date(2025, 3, 10)}])
    found = operations.contradictory_records(spark, folder)
    assert sorted(map(tuple, found.collect())) == [
        ("appointments", "A1", "before_birth"), ("appointments", "A1", "before_hire"), ("treatments", "T1", "before_assessment"), ("treatments", "T1", "other_patient")]


def test_rows_without_a_key_find_their_patient(spark, feeds, tmp_path):
    born = dt.date(1980, 1, 1)
    rows = [("P1", " Ann Lee", born), ("P1", "ANN LEE ", born), ("P2", "Bo", born), ("P3", "bo", born), (None, "ann lee", born), (None, "Bo ", born), (None, "Ann Lee", None), (None, " ", born)]
    folder = feeds(patient_feed=[{"patient_id": i, "full_name": n, "date_of_birth": b} for i, n, b in rows])
    found = operations.quarantine_recovery(spark, folder, str(tmp_path / "warehouse"))
    assert sorted((r.full_name, r.matches, r.patient_id) for r in found.collect()) == sorted(
        2 * [("ann lee", 1, "P1"), ("Bo ", 2, None), ("Ann Lee", 0, None), (" ", 0, None)], key=lambda r: (r[0], r[1]))
    assert {r.patient_id for r in operations.Warehouse(spark, str(tmp_path / "warehouse")).read("recovered", "patients").collect()} == {"P1"}


def test_forecast_follows_the_weekdays(spark, feeds):
    rows = [visit(k, appointment_status="Completed", appointment_date=dt.date(2026, 3, 30) - dt.timedelta(7 * (k // 2))) for k in range(104)]
    rows += [visit(900, appointment_status="Completed", appointment_date=dt.date(2026, 4, 6)), visit(901, branch_id="B2", appointment_status="Cancelled")]
    found = operations.visit_demand_forecast(spark, feeds(appointment_feed=rows), end="2026-04-15")
    by_day = {r.day: r.forecast for r in found.collect()}
    assert len(by_day) == found.count() == 14
    assert all(abs(f - (2 if day.weekday() == 0 else 0)) < 1e-9 for day, f in by_day.items())
