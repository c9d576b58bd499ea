"""Queries that write a table: a second run on the same warehouse changes nothing."""

import pytest
from pyspark.sql import functions as F

import helpers
from carestar.plans import gold, history, ingest
from carestar.sources.warehouse import Warehouse

JOBS = {
    "backfill": lambda spark, folder, root: gold.fact_backfill_range(spark, folder, warehouse_root=root),
    "manifest": lambda spark, folder, root: ingest.landing_manifest_refresh(spark, folder, warehouse_root=root),
    "landed patients": lambda spark, folder, root: history.apply_landed_patients(
        spark, folder, spark.read.parquet(f"{folder}/patient_feed.parquet").where("patient_id IS NOT NULL").selectExpr(
            "* EXCEPT (_batch_id, city)", "'Newtown' AS city", "1 AS line_no"), warehouse_root=root),
}


@pytest.mark.parametrize("name", JOBS)
def test_second_run_changes_nothing(spark, tmp_path, name):
    folder = helpers.data_dir("sf0.001")
    first = helpers.bag(JOBS[name](spark, folder, str(tmp_path)).collect())
    assert first and helpers.bag(JOBS[name](spark, folder, str(tmp_path)).collect()) == first


def test_backfill_leaves_loaded_ranges_alone(spark, tmp_path):
    folder, root = helpers.data_dir("sf0.001"), str(tmp_path)
    january = gold.fact_backfill_range(spark, folder, "2025-01-01", "2025-02-01", warehouse_root=root).count()
    both = gold.fact_backfill_range(spark, folder, "2025-01-15", "2025-03-01", warehouse_root=root)
    february = both.where("appointment_date >= '2025-02-01'").count()
    stored = Warehouse(spark, root).read("gold", "fact_appointments")
    assert stored.count() == stored.select("appointment_id").distinct().count() == january + february


def test_upsert_writes_only_the_slices_it_changes(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    rows = spark.range(500).selectExpr("cast(id AS string) AS k", "id AS v")
    ingest.upsert_stored(wh, "n", "t", rows, "k", slices=8)

    def files():
        return {f for f in tmp_path.rglob("*.parquet")}

    first = files()
    ingest.upsert_stored(wh, "n", "t", rows.where("v = 7"), "k", slices=8)
    assert files() == first
    ingest.upsert_stored(wh, "n", "t", spark.createDataFrame([("7", -7), ("8", 8)], "k string, v long"), "k", slices=8)
    assert len({f.parent.name for f in files() - first}) == 1
    assert {r.k: r.v for r in wh.read("n", "t").collect()} == {str(i): i for i in range(500)} | {"7": -7}


def test_rows_since_known_parts(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.replace(spark.range(3), "gold", "t", F.col("id") % 2)
    seen = wh.parts("gold", "t")
    assert wh.read_since("gold", "t", seen).count() == 0
    wh.append(spark.range(3, 5), "gold", "t", F.col("id") % 2)
    assert sorted(r.id for r in wh.read_since("gold", "t", seen).collect()) == [3, 4]
