"""Warehouse runs: first run, rerun, new batch and a broken run. Feed rows are made up for the tests."""

import datetime as dt
import hashlib
import os
import pathlib
import re

import pytest
from pyspark.sql import functions as F

from carestar import schemas
from carestar.operators.joins import point_in_time_join
from carestar.plans import gold, history, reports, runs


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    """Two folders of raw tables: the first load, and the same with a second load."""
    day = dt.date(2025, 3, 3)
    loads = {
        1: {
            "patient_feed": [{"patient_id": "P1", "full_name": "Ann", "date_of_birth": dt.date(1980, 1, 1), "city": "A"}],
            "practitioner_feed": [{"doctor_id": "D1", "primary_branch_id": "BR1", "secondary_branch_id": "BR2", "years_of_experience": 7}],
            "branch_feed": [{"branch_id": "BR1", "branch_name": "North"}],
            "appointment_feed": [{"appointment_id": "A1", "patient_id": "P1", "appointment_date": day, "appointment_type": "Therapy"}],
            "assessment_feed": [{"assessment_id": "S1", "patient_id": "P1", "assessment_date": day, "assessment_type": "Initial"}],
            "treatment_feed": [{"treatment_id": "T1", "assessment_id": "S1", "treatment_start_date": day, "therapy_type": "CBT"}],
        },
        2: {
            "patient_feed": [{"patient_id": "P1", "full_name": "Ann", "date_of_birth": dt.date(1980, 1, 1), "city": "B"}],
            "practitioner_feed": [{"doctor_id": "D1", "primary_branch_id": "BR1", "secondary_branch_id": "BR3", "years_of_experience": 7}],
            "branch_feed": [],
            "appointment_feed": [{"appointment_id": "A1", "patient_id": "P1", "appointment_date": day, "appointment_type": "Changed"},
                                 {"appointment_id": "A2", "patient_id": "P1", "appointment_date": day, "appointment_type": "Intake"}],
            "assessment_feed": [{"assessment_id": "S0", "patient_id": "P1", "assessment_date": day}],
            "treatment_feed": [{"treatment_id": "T2", "assessment_id": "S0", "treatment_start_date": day, "therapy_type": "Art"}],
        },
    }
    folders = []
    for last in (1, 2):
        folder = str(tmp_path_factory.mktemp(f"load{last}"))
        for table, columns in schemas.TABLE_COLUMNS.items():
            if table not in loads[1]:
                continue
            names = schemas.names(columns)
            schema = ", ".join(f"{n} {t}" for n, t in columns) + ", _batch_id bigint, _source_file string"
            rows = [tuple(r.get(n) for n in names) + (20250303000 + k, f"{table}_{k}") for k in range(1, last + 1) for r in loads[k][table]]
            spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{table}.parquet"))
        folders.append(folder)
    return folders


def test_practitioner_history_opens_a_version_for_a_new_secondary_branch(spark, feeds):
    found = sorted((r.practitioner_sk, r.secondary_branch_id, r.effective_from, r.is_current) for r in history.practitioner_history_replay(spark, feeds[1]).collect())
    assert found == [(1, "BR2", dt.datetime(2024, 1, 1), False), (2, "BR3", dt.datetime(2025, 3, 3), True)]


def state(wh):
    return {name: sorted(map(str, wh.read("gold", name).collect())) for name in [*runs.SCD2, *gold.LOOKUPS, *runs.FACTS]}


def test_practitioner_keeps_the_secondary_branch(spark, feeds):
    (row,) = gold.dim_practitioner(spark, feeds[0]).collect()
    assert row.secondary_branch_id == "BR2"
    tracked = [row.qualification, row.years_of_experience, row.primary_branch_id, row.secondary_branch_id, row.employment_status,
               row.consultation_fee, row.rating, row.working_hours, row.emergency_availability]
    text = "|".join("null" if v is None else str(v) for v in tracked)
    assert row.hash_value == hashlib.md5(text.encode()).hexdigest() and "|BR1|BR2|" in text


def test_medallion_runs_grow_gold_and_survive_a_break(spark, feeds, tmp_path, monkeypatch):
    root = str(tmp_path / "warehouse")
    wh = runs.Warehouse(spark, root)
    write = runs.Warehouse._write

    def breaks(self, df, namespace, name, *rest):
        if name == "fact_assessments":
            raise RuntimeError("executor lost")
        return write(self, df, namespace, name, *rest)

    # The first run breaks off before the last facts; the next one completes it.
    monkeypatch.setattr(runs.Warehouse, "_write", breaks)
    with pytest.raises(RuntimeError):
        runs.medallion_run(spark, feeds[0], root, "2025-03-04")
    monkeypatch.setattr(runs.Warehouse, "_write", write)
    runs.medallion_run(spark, feeds[0], root, "2025-03-04")
    first = state(wh)
    assert len(first["fact_treatments"]) == len(first["fact_assessments"]) == 1

    # A rerun changes nothing.
    runs.medallion_run(spark, feeds[0], root, "2025-03-04")
    assert state(wh) == first

    # A new load closes a version, adds members and ids, and revises no loaded fact row.
    counts = {r.table_name: r.row_count for r in runs.medallion_run(spark, feeds[1], root, "2025-03-05").collect()}
    second = state(wh)
    assert counts["dim_patient"] == 2 and counts["fact_appointments"] == 2 and counts["dim_therapy_type"] == 2
    for name in [*gold.LOOKUPS, *runs.FACTS]:
        assert set(first[name]) <= set(second[name])
    keys = {r.assessment_id: r.assessment_sk for r in wh.read("gold", "fact_assessments").collect()}
    assert keys == {"S1": 1, "S0": 2}
    assert {r.treatment_id: r.assessment_fk for r in wh.read("gold", "fact_treatments").collect()} == {"T1": 1, "T2": 2}

    # Without one table, the others keep their history.
    os.rename(wh.path("gold", "dim_payment"), str(tmp_path / "lost"))
    runs.medallion_run(spark, feeds[1], root, "2025-03-05")
    assert state(wh) == second


def data_files(wh, name):
    """Data files of a gold table and the times of their last change."""
    return {str(f): f.stat().st_mtime_ns for f in pathlib.Path(wh.path("gold", name)).rglob("*.parquet")}


def test_a_later_run_reads_and_writes_only_what_is_new(spark, feeds, tmp_path, monkeypatch):
    root = str(tmp_path / "warehouse")
    wh = runs.Warehouse(spark, root)
    runs.medallion_run(spark, feeds[0], root, "2025-03-04")
    before = {name: data_files(wh, name) for name in [*runs.SCD2, *gold.LOOKUPS, *runs.FACTS]}
    runs.medallion_run(spark, feeds[0], root, "2025-03-04")
    assert before == {name: data_files(wh, name) for name in before}

    seen, reduce = [], runs.latest_per_key

    def watched(rows, keys, *rest):
        if "_batch_id" in rows.columns and keys != ["branch_id"]:
            seen.append((keys[0], {r[0] for r in rows.select("_batch_id").distinct().collect()}))
        return reduce(rows, keys, *rest)

    monkeypatch.setattr(runs, "latest_per_key", watched)
    runs.medallion_run(spark, feeds[1], root, "2025-03-05")
    loads = dict(seen)
    assert loads["appointment_id"] == loads["assessment_id"] == loads["treatment_id"] == {20250303002}
    closed = {f: t for f, t in data_files(wh, "dim_patient").items() if "slice=__" in f}
    assert len(closed) == 1 and wh.mark("gold", "fact_treatments") == 20250303002
    # Files of closed versions stay as they are when more versions are closed.
    patients = spark.createDataFrame(wh.read("gold", "dim_patient").where("is_current").collect(), wh.read("gold", "dim_patient").schema)
    assert gold.store_changes(wh, "dim_patient", patients.withColumn("city", F.lit("C")), gold.PATIENT, dt.date(2025, 3, 6)) == 3
    later = data_files(wh, "dim_patient")
    assert closed.items() < later.items()
    assert sorted((r.city, r.is_current) for r in wh.read("gold", "dim_patient").collect()) == [("A", False), ("B", False), ("C", True)]
    assert len(wh.superseded("gold", "dim_patient")) == 2


def test_the_daily_job_loads_landed_files_into_every_layer(spark, feeds, tmp_path):
    columns = schemas.names(schemas.FILE_COLUMNS["treatments"])
    folder = tmp_path / "in" / "landing" / "treatments" / "data"
    folder.mkdir(parents=True)

    def land(name, *rows):
        lines = [",".join(columns), *(",".join(str(r.get(c, "")) for c in columns) for r in rows)]
        (folder / name).write_text("\n".join(lines))

    old = f"{feeds[0]}/load_ledger.parquet"
    if not os.path.exists(old):
        spark.createDataFrame([], "feed string, batch_id bigint, path string, loaded_time timestamp_ntz, status string, row_count bigint").write.parquet(old)

    def run(batch_id):
        found = runs.landing_to_gold_run(spark, feeds[0], str(tmp_path / "in"), batch_id, "2025-03-06 06:00:00", str(tmp_path / "warehouse"), "2025-03-04")
        return sorted(tuple(r) for r in found.collect())

    land("a.csv", {"treatment_id": "T1", "therapy_type": "Late"}, {"treatment_id": "T9", "assessment_id": "S1", "therapy_type": "Music"})
    (folder / "empty.csv").touch()
    path = "landing/treatments/data/"
    assert run(20250306000) == [("dim_therapy_type", "Late", 2, "inserted"), ("dim_therapy_type", "Music", 3, "inserted"), ("fact_treatments", "T9", None, "inserted"),
                                ("load_ledger", f"{path}a.csv", None, "inserted"), ("load_ledger", f"{path}empty.csv", None, "inserted")]
    assert run(20250307000) == []
    wh = runs.Warehouse(spark, str(tmp_path / "warehouse"))
    assert {r.file_name for r in wh.read("landing", "manifest").collect()} == {"a.csv", "empty.csv"} and wh.read("silver", "silver_treatments").count() == 3
    # Each of the two runs writes bronze and silver once.
    assert len(wh.parts("bronze", "bronze_treatments")) == len(wh.parts("silver", "silver_treatments")) == 2


def test_follow_ups_reduce_the_visits_once(spark, feeds):
    plan = reports.follow_up_adherence(spark, feeds[0])._jdf.queryExecution().executedPlan().toString()
    assert "appointment_feed" not in plan


def test_a_month_is_read_alone(spark, feeds, tmp_path):
    root = str(tmp_path)
    rows = gold.fact_backfill_range(spark, feeds[1], "2025-03-01", "2025-04-01", warehouse_root=root)
    assert {r.appointment_id for r in rows.collect()} == {"A1", "A2"}
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*slice[^\]]*202503", plan)


def test_large_facts_are_not_shuffled_by_month(spark, monkeypatch):
    visits = spark.range(3).selectExpr("id", "date'2025-03-03' AS appointment_date")

    def dealt():
        rows, month = gold.by_month(visits, "fact_appointments", visits)
        assert [r[0] for r in rows.select(month).collect()] == [202503] * 3
        return "Rebalance" in rows._jdf.queryExecution().analyzed().toString()

    assert dealt()
    monkeypatch.setattr(gold, "DEALT_ROWS", 2)
    assert not dealt()


def test_patients_are_joined_to_what_a_fact_keeps(spark, feeds, monkeypatch):
    joined = {}

    def join(fact, dim, key, *args):
        joined[key] = fact.columns
        return point_in_time_join(fact, dim, key, *args)

    monkeypatch.setattr(gold, "point_in_time_join", join)
    gold.fact_appointments(spark, feeds[1])
    assert {*joined["patient_id"]} == {*gold.FACT_APPOINTMENT_COLUMNS, "patient_id"} - {"patient_fk"}


def test_slices_are_replaced_one_by_one(spark, tmp_path):
    wh = runs.Warehouse(spark, str(tmp_path))
    rows = spark.range(8).withColumn("v", F.lit("old"))
    state = F.when(F.col("id") > 1, F.col("id") % 3)
    assert wh.replace(rows, "n", "t", state, 4) == 8
    assert wh.put(rows.where("id % 3 = 1").withColumn("v", F.lit("new")), "n", "t", state, 7) == 9
    found = sorted(map(tuple, wh.read("n", "t").collect()))
    assert found == [(0, "old"), (1, "new"), (1, "old"), (2, "old"), (3, "old"), (4, "new"), (5, "old"), (6, "old"), (7, "new")]
    assert wh.mark("n", "t") == 7 and [f.rsplit("/", 1)[1] for f in wh.superseded("n", "t")] == ["slice=1"]
    assert sorted(r.id for r in wh.read("n", "t", F.col("slice") == 1).collect()) == [4, 7]
    assert wh.replace(rows.limit(0), "n", "t", state) == 0 and wh.read("n", "t").columns == ["id", "v"]
    assert wh.append(rows, "n", "t", state) == 8


def test_incomplete_writes_do_not_count(spark, tmp_path):
    wh = runs.Warehouse(spark, str(tmp_path))
    assert not wh.exists("n", "t")
    assert wh.replace(spark.range(3), "n", "t") == 3 and wh.append(spark.range(2), "n", "t") == 5
    os.makedirs(tmp_path / "n" / "t" / "part=00000003-whole")
    assert wh.read("n", "t").count() == 5
    assert wh.replace(wh.read("n", "t").where(F.col("id") > 1), "n", "t") == 1
