"""Sketches, identity clusters, change sets and insert-only facts against plain queries."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import helpers
from carestar.plans import gold, history, models, reports


@pytest.fixture(scope="module")
def folder(spark):
    return helpers.data_dir("sf0.001")


@pytest.fixture(scope="module")
def con(spark, folder):
    return helpers.duck(folder)


def test_sketches_are_close_to_exact_figures(spark, folder, con):
    waits = defaultdict(list)
    for branch, wait in con.execute(f"""SELECT branch_id, wait_time_minutes FROM {gold.LATEST_SILVER_APPOINTMENTS_SQL}
            WHERE appointment_status = 'Completed' AND wait_time_minutes >= 0""").fetchall():
        waits[branch].append(wait)
    found = reports.approx_wait_time_quantiles(spark, folder).collect()
    assert {r.branch_id: r.visits for r in found} == {b: len(w) for b, w in waits.items()}
    for r in found:
        for value, share in ((r.p50, 0.5), (r.p90, 0.9)):
            below, upto = (sum(keep(w) for w in waits[r.branch_id]) / r.visits for keep in (lambda w: w < value, lambda w: w <= value))
            assert below <= share <= upto
    exact = {r[:2]: r[2] for r in con.execute(f"""SELECT branch_id, CAST(date_trunc('month', appointment_date) AS DATE), count(DISTINCT patient_id)
        FROM {gold.LATEST_SILVER_APPOINTMENTS_SQL} WHERE appointment_date IS NOT NULL AND patient_id IS NOT NULL GROUP BY 1, 2""").fetchall()}
    found = {(r.branch_id, r.month): r.approx_patients for r in reports.approx_distinct_patients_by_branch_month(spark, folder).collect()}
    assert found.keys() == exact.keys() and all(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())


def test_patients_with_one_address_are_one_cluster(spark, folder, tmp_path):
    # The addresses are made up.
    feed = spark.read.parquet(f"{folder}/patient_feed.parquet")
    ids = [r[0] for r in feed.where("patient_id IS NOT NULL").select("patient_id").distinct().orderBy("patient_id").limit(6).collect()]
    mails = dict(zip(ids, ["a@example.org", " A@Example.org ", "b@example.org", "b@example.org", "", "  "]))
    own = F.create_map(*[F.lit(x) for pair in mails.items() for x in pair])
    feed.where(F.col("patient_id").isin(ids)).withColumn("email", own[F.col("patient_id")]).write.parquet(f"{tmp_path}/patient_feed.parquet")
    found = {tuple(r) for r in models.patient_identity_clusters(spark, str(tmp_path)).collect()}
    assert found == {(ids[0], ids[0], 2), (ids[1], ids[0], 2), (ids[2], ids[2], 2), (ids[3], ids[2], 2)}


def test_later_deliveries_revise_no_loaded_fact(spark, folder, con, tmp_path):
    found = history.fact_appointments_insert_only(spark, folder, warehouse_root=str(tmp_path / "warehouse")).collect()
    want = dict(con.execute("""SELECT appointment_id, CASE WHEN min(_batch_id) < 20260101000 THEN 1 ELSE 2 END
        FROM appointment_feed WHERE appointment_id IS NOT NULL GROUP BY 1""").fetchall())
    assert {r.appointment_id: r.first_run for r in found} == want and len(found) == len(want) and {1, 2} == {*want.values()}
    status = dict(con.execute("""SELECT appointment_id, arg_max(appointment_status, (_batch_id, _source_file)) FROM appointment_feed
        WHERE _batch_id < 20260101000 GROUP BY 1 HAVING count(DISTINCT (_batch_id, _source_file)) = count(*)""").fetchall())
    assert all(r.appointment_status == status[r.appointment_id] for r in found if r.first_run == 1 and r.appointment_id in status)


def test_change_set_has_new_and_changed_patients_only(spark, folder, con):
    found = {r.patient_id: r for r in history.patient_change_set(spark, folder).collect()}
    before, after = ({r[0] for r in con.execute(f"SELECT patient_id FROM silver_patients WHERE _batch_id {side} {history.CUTOFF_BATCH}").fetchall()} for side in ("<", ">="))
    assert found and {k for k, r in found.items() if r.change == "new"} == after - before
    changed = {k: r for k, r in found.items() if r.change == "changed"}
    assert changed.keys() <= after & before and all(r.old_hash != r.new_hash for r in changed.values())
