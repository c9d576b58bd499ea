"""Listing, loading and streaming of landed files. The files are made up for the tests."""

import os

import pytest

from carestar import schemas
from carestar.plans import ingest
from carestar.streaming import ingest_stream

HEADER = ",".join(schemas.names(schemas.BRANCH_COLUMNS))
DAY = 86_400


def put(root, name, ids, days_old=0, text=None):
    """A branch file with one row for each id."""
    path = os.path.join(root, "landing/branches/data", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write("\n".join([HEADER, *(i + "," * (len(schemas.BRANCH_COLUMNS) - 1) for i in ids)]) if text is None else text)
    os.utime(path, (1_700_000_000 - days_old * DAY,) * 2)


@pytest.fixture
def ledger(spark):
    return spark.createDataFrame([("branches", 1, "landing/branches/data/known.csv", "success")], "feed string, batch_id long, path string, status string")


def test_stream_loads_each_file_once(spark, tmp_path, ledger):
    root = str(tmp_path / "in")

    def run():
        found = ingest_stream.ingest_available(spark, root, ledger, *(str(tmp_path / n) for n in ("raw", "record", "checkpoint")), files_per_trigger=1)
        branches = sorted(r.branch_id for r in spark.read.parquet(str(tmp_path / "raw/branch_feed")).collect())
        return {r.path.rsplit("/", 1)[1]: r.row_count for r in found.collect()}, branches

    put(root, "old.csv", ["B1"], days_old=30)
    put(root, "new.csv", ["B2", "B3"])
    put(root, "known.csv", ["B4"])
    put(root, "bad.csv", [], text=f"{HEADER}\nB5,x")
    assert run() == ({"old.csv": 1, "new.csv": 2}, ["B1", "B2", "B3"])
    assert run() == ({"old.csv": 1, "new.csv": 2}, ["B1", "B2", "B3"])

    # A loaded file is rewritten; another arrives late with an old timestamp.
    put(root, "old.csv", ["B1", "B6"], days_old=-1)
    put(root, "late.csv", ["B7"], days_old=20)
    assert run() == ({"old.csv": 1, "new.csv": 2, "late.csv": 1}, ["B1", "B2", "B3", "B7"])


def test_load_that_broke_off_leaves_no_row_twice(spark, tmp_path, ledger, monkeypatch):
    root, (raw, record, checkpoint) = str(tmp_path / "in"), (str(tmp_path / n) for n in ("raw", "record", "checkpoint"))
    write = ingest_stream.write_batch

    def break_at_record(rows, path, number):
        if path == record:
            raise OSError("broken off")
        write(rows, path, number)

    put(root, "a.csv", ["B1"])
    put(root, "b.csv", ["B2"])
    monkeypatch.setattr(ingest_stream, "write_batch", break_at_record)
    with pytest.raises(OSError):
        ingest_stream.ingest_available(spark, root, ledger, raw, record, checkpoint, files_per_trigger=1)
    monkeypatch.setattr(ingest_stream, "write_batch", write)
    put(root, "c.csv", ["B3"])
    found = ingest_stream.ingest_available(spark, root, ledger, raw, record, checkpoint, files_per_trigger=1)
    assert found.count() == 3
    assert sorted(r.branch_id for r in spark.read.parquet(f"{raw}/branch_feed").collect()) == ["B1", "B2", "B3"]
    # Both loads wrote the same part, however many triggers there were.
    assert len([n for n in os.listdir(f"{raw}/branch_feed") if n.startswith("_micro_batch")]) == 1


@pytest.mark.parametrize("policy", ["file", "row"])
def test_batch_load_and_rerun(spark, tmp_path, ledger, policy):
    root, raw = str(tmp_path / "in"), str(tmp_path / "raw")
    put(root, "good.csv", ["B1", "B2"])
    put(root, "known.csv", ["B3"])
    put(root, "mixed.csv", [], text=f"{HEADER}\nB4{',' * (len(schemas.BRANCH_COLUMNS) - 1)}\nB5,x")
    put(root, "header.csv", [])
    put(root, "empty.csv", [], text="")
    entries = ingest.load_batch(spark, root, ledger, raw, 7, "2026-07-03 06:00:00", policy)
    found = {r.path.rsplit("/", 1)[1]: (r.status, r.row_count) for r in entries.collect()}
    mixed = ("failed", 0) if policy == "file" else ("success", 1)
    assert found == {"good.csv": ("success", 2), "mixed.csv": mixed, "header.csv": ("success", 0), "empty.csv": ("success", 0)}
    stored = sorted(r.branch_id for r in spark.read.parquet(f"{raw}/branch_feed").collect())
    assert stored == (["B1", "B2"] if policy == "file" else ["B1", "B2", "B4"])
    # The same batch again, as after a break before the ledger was written, and then the next one.
    ingest.load_batch(spark, root, ledger, raw, 7, "2026-07-03 06:00:00", policy)
    assert spark.read.parquet(f"{raw}/branch_feed").count() == len(stored)
    ingest.record_ledger(entries, str(tmp_path / "ledger"))
    later = ingest.load_batch(spark, root, ledger.select("path", "status").unionByName(spark.read.parquet(str(tmp_path / "ledger")).select("path", "status")), raw, 8, "2026-07-04 06:00:00", policy)
    assert {r.path.rsplit("/", 1)[1] for r in later.collect()} == ({"mixed.csv"} if policy == "file" else set())
