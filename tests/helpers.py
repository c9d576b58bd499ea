"""Shared test helpers: DuckDB views over the raw tables and bag comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile
from collections import Counter

import duckdb
from pyspark.sql import SparkSession

from carestar import schemas
from carestar.functions.cleanse import batch_day
from carestar.plans import silver
from carestar.sources.feeds import read_feed

TABLES = [
    "patient_feed", "practitioner_feed", "branch_feed", "appointment_feed", "assessment_feed",
    "treatment_feed", "landed_files", "load_ledger", "landed_lines",
]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with views of the raw tables and of the silver tables that the session makes of them."""
    spark, folder, con = SparkSession.active(), tempfile.mkdtemp(prefix="silver-"), duckdb.connect()
    made = {f"silver_{feed}": getattr(silver, f"silver_{feed}")(spark, sf_dir) for feed in schemas.FEED_TABLES}
    made["rejected_patients"] = silver.rejected_patients(spark, sf_dir)
    for feed, clean in (("patients", silver.cleanse_patients), ("branches", silver.cleanse_branches)):
        made[f"silver_{feed}_by_load"] = clean(read_feed(spark, sf_dir, schemas.FEED_TABLES[feed]), batch_day("_batch_id"))
    for name, rows in made.items():
        rows.write.parquet(f"{folder}/{name}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}/*.parquet')")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, con, sql: str):
    """Return (ok, message) comparing a Spark result with a DuckDB query as bags."""
    got = bag(spark_df.collect())
    want = bag(con.execute(sql).fetchall())
    if got == want:
        return True, f"{sum(got.values())} rows"
    extra = list((got - want).elements())[:3]
    missing = list((want - got).elements())[:3]
    return False, (f"spark {sum(got.values())} rows vs sql {sum(want.values())}; "
                   f"only in spark: {extra}; only in sql: {missing}")
