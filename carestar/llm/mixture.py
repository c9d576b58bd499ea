"""Mixing sources to target weights over the course of a training run.

Every source has a schedule of weights over training time. The integral of the schedule
gives the source's share of all words, its running integral the demand up to each moment.
Inverting that demand places each pass over a document at a moment of the training,
and sorting by range on it gives the training order.

Decisions need one number for each source and size class; documents are never gathered.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carestar import runtime

Schedule = Sequence[tuple[float, float]]

# Moments between which demand is taken to grow evenly.
STEPS = 64


def word_count(text: Column) -> Column:
    """Number of words, split at spaces, tabs, line ends, vertical tabs and form feeds."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def demand(schedule: Schedule) -> tuple[float, list[float]]:
    """Integral of a piecewise linear weight over [0, 1], and its running share at each step."""
    at = np.linspace(0, 1, STEPS + 1)
    weight = np.interp(at, *zip(*sorted(schedule)))
    running = np.concatenate([[0.0], np.cumsum((weight[1:] + weight[:-1]) / 2 / STEPS)])
    total = float(running[-1])
    return total, (running / total if total else at).tolist()


def targets(sizes: Mapping, weights: Mapping, max_passes: float) -> dict:
    """Words wanted from each source.

    All sizes together are shared by weight. A source gives ``max_passes`` times its size at
    most; what it can't give is shared by weight among the others, until none is above.
    """
    out: dict = {}
    left, open_ = float(sum(sizes.values())), {s for s in sizes if weights.get(s, 0) > 0 and sizes[s]}
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total > max_passes * sizes[s]}
        if not full:
            return {s: left * weights[s] / total if s in open_ else out.get(s, 0.0) for s in sizes}
        out |= {s: float(max_passes * sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        open_ -= full
    return {s: out.get(s, 0.0) for s in sizes}


def plan_mix(docs: DataFrame, schedules: Mapping[str | None, Schedule] | Callable[[list], Mapping], max_passes: float = 3, seed: int = 7, key: str = "doc_id") -> DataFrame:
    """Passes of the mix over each document of ``docs`` (doc_id, source, text).

    ``schedules`` maps a source (None: documents without one) to (moment, weight) pairs, or is
    a function from the list of sources to such a map. There must be few enough
    sources for the driver to hold a few numbers for each. Sources without a schedule, with
    weight 0 or without words are left out.

    Returns (doc_id, source, size, source_size, target, passes, taken, running): all documents
    get the whole passes that fit the target; for the rest, documents are picked by a hash of
    ``seed`` and doc_id, evenly over sizes, so that the source's total comes near its target.
    Null and empty texts have size 0 and no pass. Other columns are ignored, repeated rows count each.
    Where doc_id may be null or repeated, ``key`` names a column of numbers that tells rows apart; it is returned too.
    """
    spark, ids = docs.sparkSession, _ids(key)
    sized = runtime.materialize(docs.select(*ids, "source", word_count(F.col("text")).alias("size")))
    rows = sized.groupBy("source", _size_class().alias("klass")).agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes: dict = {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
    if callable(schedules):
        schedules = schedules(sorted(sizes, key=lambda s: (s is None, s or "")))
    shapes = {s: demand(schedules.get(s, [(0, 0)])) for s in sizes}
    wanted = targets(sizes, {s: shapes[s][0] for s in sizes}, max_passes)
    ratio = {s: wanted[s] / sizes[s] if sizes[s] else 0.0 for s in sizes}
    quota = {(r.source, r.klass): (ratio[r.source] % 1) * r["size"] for r in rows}
    placed = runtime.materialize(_placed(sized, round(sum(r.n for r in rows) ** 0.5) + 1, seed, ids))

    def chosen(quota: dict) -> DataFrame:
        """Documents with their class's numbers; ``extra``: whether it gets one more pass."""
        table = spark.createDataFrame(
            [(s, k, float(q), int(ratio[s]), sizes[s], wanted[s], shapes[s][1]) for (s, k), q in quota.items()],
            "of string, in int, quota double, whole int, source_size long, target double, running array<double>",
        )
        return placed.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("of")) & (F.col("klass") == F.col("in"))).withColumn(
            "extra", (F.col("size") > 0) & (F.col("upto") - F.col("size") / 2 < F.col("quota")))

    # Long documents can't meet their class's share closely; short ones make up for it.
    got = chosen(quota).where("extra").groupBy("source", "klass").agg(F.sum("size").alias("size")).collect()
    got = {(r.source, r.klass): r["size"] for r in got}
    held = {(r.source, r.klass): r["size"] for r in rows}
    for s in sizes:
        short = sum(q - got.get(k, 0) for k, q in quota.items() if k[0] == s)
        for key in sorted(k for k in quota if k[0] == s and k[1] >= 0) if ratio[s] % 1 else []:
            now = got.get(key, 0)
            after = min(max(now + short, 0), held[key])
            quota[key], short = after, short - (after - now)
            if abs(short) < 1:
                break
    passes = F.when(F.col("size") > 0, F.col("whole") + F.col("extra").cast("int")).otherwise(0)
    return chosen(quota).withColumn("passes", passes).select(
        *ids, "source", "size", "source_size", "target", "passes", (F.col("size") * F.col("passes")).alias("taken"), "running")


def _ids(key: str) -> list[str]:
    """Columns that identify a row. The first that isn't null decides where the row goes."""
    return list(dict.fromkeys(["doc_id", key]))


def _size_class() -> Column:
    """Number of binary digits of the size, less one; -1 for nothing."""
    return F.when(F.col("size") > 0, F.length(F.bin("size")) - 1).otherwise(-1)


def _placed(sized: DataFrame, buckets: int, seed: int, ids: list[str]) -> DataFrame:
    """Adds ``upto``: words of the same source and size class up to each document, in hash order.

    Running sums are taken within buckets of hashes, then over the buckets' totals.
    """
    order = F.xxhash64(F.lit(seed), F.coalesce(*ids))
    tagged = sized.withColumn("klass", _size_class()).withColumn("at", order).withColumn("bucket", F.floor((F.col("at") / 2.0**64 + 0.5) * buckets))
    group = ["source", "klass", "bucket"]
    inner = Window.partitionBy(*group).orderBy("at", *ids).rowsBetween(Window.unboundedPreceding, 0)
    outer = Window.partitionBy("source", "klass").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = tagged.groupBy(*group).agg(F.sum("size").alias("words")).select(
        F.col("source").alias("s"), F.col("klass").alias("k"), F.col("bucket").alias("b"), F.coalesce(F.sum("words").over(outer), F.lit(0)).alias("before"))
    same = F.col("source").eqNullSafe(F.col("s")) & (F.col("klass") == F.col("k")) & (F.col("bucket") == F.col("b"))
    return tagged.withColumn("within", F.sum("size").over(inner)).join(before, same).select(
        *ids, "source", "size", "klass", (F.col("before") + F.col("within")).alias("upto"))


def _position(at: Column, seed: int, ids: list[str]) -> Column:
    """Moment of the training, from 0 to 1, at which pass ``at`` over a document of the plan lies."""
    ratio = F.col("target") / F.col("source_size")
    share = F.xxhash64(F.lit(seed), F.coalesce(*ids), at) / 2.0**64 + 0.5
    used = (at + share * F.least(F.lit(1.0), ratio - at)) / ratio
    steps = F.least(F.lit(STEPS), F.greatest(F.lit(1), F.size(F.filter("running", lambda x: x <= used))))
    low, high = F.element_at("running", steps), F.element_at("running", steps + 1)
    return (steps - 1 + F.when(high > low, (used - low) / (high - low)).otherwise(0.0)) / STEPS


def training_order(docs: DataFrame, plan: DataFrame, seed: int = 7, key: str = "doc_id") -> DataFrame:
    """The documents in training order: a row for each pass, sorted by ``position`` from 0 to 1.

    ``plan`` comes from ``plan_mix``. A pass over a document lies where its source's demand
    has used up the passes and documents before it. Columns of ``docs`` named ``pass`` or
    ``position`` are replaced. Rows find their passes by ``key``, the one given to ``plan_mix``. If it
    is repeated, each of its rows gets the most passes.
    """
    ids = _ids(key)
    passes = (
        plan.where("passes > 0").groupBy(*ids)
        .agg(F.max(F.struct("passes", (F.col("target") / F.col("source_size")).alias("ratio"), "target", "source_size", "running")).alias("p"))
        .select(*ids, "p.*").withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("passes") - 1)))
        .select(F.col(key).alias("mixed"), "pass", _position(F.col("pass"), seed, ids).alias("position"))
    )
    kept = [docs[c] for c in docs.columns if c.lower() not in ("pass", "position")]
    rows = docs.select(F.struct(*kept).alias("doc"), docs[key].alias("key"))
    return rows.join(passes, F.col("key") == F.col("mixed")).select("doc.*", "pass", "position").orderBy("position", "doc_id")


def cycling_weights(sources: list) -> dict:
    """Constant weights 1, 2, 3, 1, 2, 3, ... over the sources in order."""
    return {s: [(0, 1 + k % 3), (1, 1 + k % 3)] for k, s in enumerate(sources)}


def source_mixture(spark: SparkSession, source_dir: str, seed: int = 7) -> DataFrame:
    """Words that a mix of all documents takes from each, at weights 1, 2, 3 over the sources.

    ``positions`` are the moments of the training, from 0 to 1, at which the passes over a document lie. The
    documents come in the order of their first pass; those that the mix leaves out come last.
    """
    plan = plan_mix(spark.read.parquet(f"{source_dir}/documents.parquet"), cycling_weights, max_passes=3, seed=seed)
    passes = F.when(F.col("passes") > 0, F.sequence(F.lit(0), F.col("passes") - 1)).otherwise(F.array().cast("array<int>"))
    positions = F.array_sort(F.transform(passes, lambda at: _position(at, seed, ["doc_id"])))
    return plan.select("doc_id", "size", "source_size", "target", "taken", positions.alias("positions")).orderBy(
        F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
