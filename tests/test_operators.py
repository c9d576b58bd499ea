"""Operators on small rows built here: dedup, dense keys, SCD2 runs, lookups, facts, graph."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from carestar.operators import dedup, joins
from carestar.operators.dedup import earliest_per_key, latest_per_key
from carestar.operators.graph import connected_components
from carestar.operators.joins import point_in_time_join
from carestar.operators.keys import dense_keys
from carestar.operators.scd2 import Scd2Spec, scd2_apply, scd2_initial, scd2_replay

SPEC = Scd2Spec(key="k", sk="sk", attributes=("a", "u"), tracked=("a",), null_token="null")


def test_latest_per_key_order(spark):
    rows = [
        ("B", "x", 1, "f1"), ("B", "y", 2, "f1"), ("B", "z", 2, "f0"),  # batch 2 wins, then file f1
        ("C", "p", 1, "f1"), ("C", "q", 1, "f1"),  # tie on load: greater text wins
        ("D", None, 1, "f1"), ("D", "n", 1, "f1"),  # NULL is lowest
        (None, "w", 9, "f9"),
    ]
    df = spark.createDataFrame(rows, "k string, a string, _batch_id bigint, _source_file string")
    got = {r.k: r.a for r in latest_per_key(df, ["k"]).collect()}
    assert got == {"B": "y", "C": "q", "D": "n"}
    first = {r.k: r.a for r in earliest_per_key(df, ["k"]).collect()}
    assert first == {"B": "x", "C": "q", "D": "n"}


def test_dense_keys_distributed_matches_small_path(spark):
    keys = [f"K{random.Random(i).randint(0, 10**9):010d}-{i}" for i in range(3000)]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(13)
    big = {r.k: r.sk for r in dense_keys(df, ["k"], "sk").collect()}
    small = {r.k: r.sk for r in dense_keys(df.coalesce(1), ["k"], "sk").collect()}
    expected = {k: i + 1 for i, k in enumerate(sorted(keys))}
    assert big == expected and small == expected
    offset = {r.k: r.sk for r in dense_keys(df, ["k"], "sk", offset=100).collect()}
    assert min(offset.values()) == 101 and max(offset.values()) == 3100


def _dim_rows(dim):
    return sorted((r.sk, r.k, r.a, r.u, r.effective_from, r.effective_to, r.is_current) for r in dim.collect())


def test_scd2_multi_run_scenario(spark):
    epoch = dt.datetime(2024, 1, 1)
    run1 = spark.createDataFrame([("B", "b1", "u"), ("C", "c1", "u"), ("D", "d1", "u")], "k string, a string, u string")
    dim1 = scd2_initial(run1, SPEC, epoch)
    assert [(r[0], r[1], r[6]) for r in _dim_rows(dim1)] == [(1, "B", True), (2, "C", True), (3, "D", True)]

    t2 = dt.datetime(2025, 1, 1)
    run2 = spark.createDataFrame([("B", "b2", "u"), ("C", "c1", "changed"), ("A", "a1", "u")],
                                 "k string, a string, u string")
    dim2 = scd2_apply(dim1, run2, SPEC, t2, epoch)
    rows2 = _dim_rows(dim2)
    assert (4, "A", "a1", "u", epoch, dt.datetime(9999, 12, 31), True) in rows2
    assert (1, "B", "b1", "u", epoch, t2, False) in rows2
    assert (5, "B", "b2", "u", t2, dt.datetime(9999, 12, 31), True) in rows2
    assert (2, "C", "c1", "u", epoch, dt.datetime(9999, 12, 31), True) in rows2  # untracked change ignored
    assert (3, "D", "d1", "u", epoch, dt.datetime(9999, 12, 31), True) in rows2  # absent stays current

    dim3 = scd2_apply(dim2, run2, SPEC, dt.datetime(2025, 2, 1), epoch)
    assert _dim_rows(dim3) == rows2  # rerun changes nothing

    t4 = dt.datetime(2025, 3, 1)
    run4 = spark.createDataFrame([("B", "b1", "u")], "k string, a string, u string")
    rows4 = _dim_rows(scd2_apply(dim3, run4, SPEC, t4, epoch))
    assert (5, "B", "b2", "u", t2, t4, False) in rows4
    assert (6, "B", "b1", "u", t4, dt.datetime(9999, 12, 31), True) in rows4


def test_replay_equals_sequential_apply(spark):
    rng = random.Random(7)
    loads = [20240102000, 20240301000, 20240501000, 20240701000]
    rows = []
    for b in loads:
        for k in ["K1", "K2", "K3", "K4", "K5"]:
            if rng.random() < 0.7:
                rows.append((k, rng.choice(["x", "y"]), rng.choice(["u", "v"]), b, "f"))
    df = spark.createDataFrame(rows, "k string, a string, u string, _batch_id bigint, _source_file string")
    replayed = _dim_rows(scd2_replay(df, SPEC))
    dim = None
    for b in loads:
        batch = df.filter(F.col("_batch_id") == b).drop("_batch_id", "_source_file")
        day = dt.datetime.strptime(str(b // 1000), "%Y%m%d")
        dim = scd2_initial(batch, SPEC) if dim is None else scd2_apply(dim, batch, SPEC, day)
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    assert replayed == _dim_rows(dim)


def test_point_in_time_edges(spark):
    dim = spark.createDataFrame(
        [(1, "B", dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)),
         (2, "B", dt.datetime(2025, 1, 1), None)],
        "sk bigint, k string, effective_from timestamp_ntz, effective_to timestamp_ntz")
    facts = spark.createDataFrame(
        [("f1", "B", dt.date(2024, 1, 1)), ("f2", "B", dt.date(2025, 1, 1)), ("f3", "B", dt.date(2023, 12, 31)),
         ("f4", "B", None), ("f5", "Z", dt.date(2024, 6, 1)), ("f6", None, dt.date(2024, 6, 1))],
        "id string, k string, d date")
    got = {r.id: r.fk for r in point_in_time_join(facts, dim, "k", "d", "sk", "fk").collect()}
    assert got == {"f1": 1, "f2": 2, "f3": None, "f4": None, "f5": None, "f6": None}


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_many_versions_of_one_key(spark, monkeypatch, broadcast_rows):
    rng, start = random.Random(11), dt.datetime(2024, 1, 1)
    days = sorted(rng.choices(range(900), k=1000))
    versions = [(i, "hot", start + dt.timedelta(a), start + dt.timedelta(b) if i < 999 else None) for i, (a, b) in enumerate(zip(days, [*days[1:], 0]))]
    versions += [(5000 + i, f"k{i}", start, start + dt.timedelta(i)) for i in range(40)]
    dim = spark.createDataFrame(versions, "sk long, k string, effective_from timestamp_ntz, effective_to timestamp_ntz")
    facts = [(i, rng.choice([*["hot"] * 40, None, "none", *[f"k{j}" for j in range(40)]]), rng.choice([None, *[dt.date(2023, 12, 20) + dt.timedelta(d) for d in range(950)]])) for i in range(4000)]
    fact = spark.createDataFrame(facts, "id int, k string, d date")
    spark.conf.set("carestar.broadcast.maxRows", broadcast_rows)
    found = [joins.point_in_time_join(fact, dim, "k", "d", "sk", "fk").collect()]
    assert len(found[0]) == len(facts)
    monkeypatch.setattr(joins, "MANY_VERSIONS", 10_000)
    found.append(joins.point_in_time_join(fact, dim, "k", "d", "sk", "fk").collect())
    spark.conf.unset("carestar.broadcast.maxRows")
    assert sorted(map(tuple, found[0])) == sorted(map(tuple, found[1])) and sum(r.fk is not None for r in found[0]) > 1000


def test_rows_without_a_key_link_to_nothing(spark):
    other = spark.createDataFrame([("a", 1), (None, 2)], "k string, sk long")
    fact = spark.createDataFrame([("a", "x"), (None, "y"), (None, "y"), ("b", "z")], "k string, v string")
    found = joins.key_link(fact, other, "k", "sk", "fk")
    assert found.columns == ["k", "v", "fk"] and sorted((r.v, r.fk) for r in found.collect()) == [("x", 1), ("y", None), ("y", None), ("z", None)]


def test_connected_components_against_brute_force(spark):
    rng = random.Random(3)
    edges = [(f"P{i:03d}", f"e{rng.randint(0, 25)}") for i in range(60)]
    edges += [(f"P{i:03d}", f"e{rng.randint(0, 25)}") for i in range(0, 60, 3)]  # second addresses chain groups
    df = spark.createDataFrame(edges, "node string, grp string")
    got = {r.node: r.label for r in connected_components(df, "node", "grp").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for n, g in edges:
        a, b = find(n), find("#" + g)
        parent[max(a, b)] = min(a, b)
    groups = {}
    for n, _ in edges:
        groups.setdefault(find(n), set()).add(n)
    expected = {n: min(members) for members in groups.values() for n in members}
    assert got == expected
    assert len(list(itertools.islice(got, 1))) == 1


def test_point_in_time_shuffle_path_salts_hot_keys(spark):
    dim = spark.createDataFrame(
        [(1, "H", dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)),
         (2, "H", dt.datetime(2025, 1, 1), None),
         (3, "C", dt.datetime(2024, 1, 1), None)],
        "sk bigint, k string, effective_from timestamp_ntz, effective_to timestamp_ntz")
    rows = [(f"h{i}", "H", dt.date(2024, 6, 1) if i % 2 else dt.date(2025, 6, 1)) for i in range(400)]
    rows += [("c1", "C", dt.date(2024, 6, 1)), ("z1", "Z", dt.date(2024, 6, 1)), ("n1", None, dt.date(2024, 6, 1))]
    facts = spark.createDataFrame(rows, "id string, k string, d date")
    small = sorted(map(tuple, point_in_time_join(facts, dim, "k", "d", "sk", "fk").collect()))
    spark.conf.set("carestar.broadcast.maxRows", "0")
    try:
        shuffled = point_in_time_join(facts, dim, "k", "d", "sk", "fk")
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
        got = sorted(map(tuple, shuffled.collect()))
    finally:
        spark.conf.unset("carestar.broadcast.maxRows")
    assert got == small and len(got) == 403
    assert "explode" in plan.lower() or "generate" in plan.lower()
    assert "ShuffledHashJoin" in plan  # the wide fact rows are not sorted


def _counted_keys(spark, df):
    """``df`` whose column ``k`` counts how often it is computed."""
    calls = spark.sparkContext.accumulator(0)

    def seen(k):
        calls.add(1)
        return k

    return df.withColumn("k", F.udf(seen, "string").asNondeterministic()("k")), calls


def test_facts_are_computed_once_for_a_large_dimension(spark):
    dim = spark.createDataFrame([(7, "A", dt.datetime(2024, 1, 1), None)], "sk bigint, k string, effective_from timestamp_ntz, effective_to timestamp_ntz")
    facts, calls = _counted_keys(spark, spark.createDataFrame([(k, dt.date(2024, 6, 1)) for k in ("A", "A", "B", None)], "k string, d date"))
    spark.conf.set("carestar.broadcast.maxRows", "0")
    try:
        got = [r.fk for r in point_in_time_join(facts, dim, "k", "d", "sk", "fk").collect()]
    finally:
        spark.conf.unset("carestar.broadcast.maxRows")
    assert sorted(got, key=str) == [7, 7, None, None] and calls.value == 4


@pytest.mark.parametrize("group_hashes", [0, 512])
def test_only_rows_of_repeated_keys_are_compared(spark, monkeypatch, group_hashes):
    monkeypatch.setattr(dedup, "GROUP_HASHES", group_hashes)
    rows = [(f"K{i}", n, i) for i in range(300) for n in range(2 if i % 10 == 0 else 1)] + [(None, 0, 0), (None, 1, 0)]
    df = spark.createDataFrame(rows, "k string, _batch_id bigint, v int")
    single, repeated = dedup.split_repeated(df, ["k"])
    assert single.count() == 270 and repeated.count() == 62
    assert sorted((r.k, r._batch_id) for r in latest_per_key(df, ["k"]).collect()) == sorted((f"K{i}", int(i % 10 == 0)) for i in range(300))
