"""Dimension joins of the fact builders.

Both joins are left joins, so every fact row survives; a missing or unknown
label gives a NULL foreign key. The dimension side is broadcast only after its
row count is checked against a bound (``runtime.fits_broadcast``). A larger
dimension in a point-in-time join is joined with a shuffle on the natural key,
and fact rows without a key or with one that holds more than 1% of the rows are
salted over several tasks. Where a key has many versions, facts and versions are put in order
of time instead, so that a fact is not compared with every version of its key.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.runtime import fits_broadcast, materialize, row_count, stored

# A dimension with a key that has more versions than this is joined in order of time.
MANY_VERSIONS = 50
_VERSIONS: weakref.WeakKeyDictionary[DataFrame, int] = weakref.WeakKeyDictionary()


def most_versions(dim: DataFrame, key: str) -> int:
    """Versions of the key that has most of them, counted once per DataFrame object."""
    if dim not in _VERSIONS:
        _VERSIONS[dim] = dim.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    return _VERSIONS[dim]


def point_in_time_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    at: str,
    sk: str,
    out: str,
    dim_key: str | None = None,
) -> DataFrame:
    """Attach the surrogate key of the version valid at ``at`` (a date, as midnight).

    Match: equal natural key and ``effective_from <= at < effective_to``, a NULL
    ``effective_to`` counting as open. Versions of a key are disjoint, so a fact
    row matches at most one version.
    """
    side = dim.select(
        F.col(dim_key or fact_key).alias("_pit_key"),
        F.col("effective_from").alias("_pit_from"),
        F.col("effective_to").alias("_pit_to"),
        F.col(sk).alias(out),
    )
    at_ts = F.col(at).cast("timestamp_ntz")
    in_interval = (at_ts >= F.col("_pit_from")) & (F.col("_pit_to").isNull() | (at_ts < F.col("_pit_to")))
    if most_versions(dim, dim_key or fact_key) > MANY_VERSIONS:
        return _ordered_join(*_salted(fact, side, fact_key), fact_key, at_ts, out)
    if fits_broadcast(dim):
        cond = (F.col(fact_key) == F.col("_pit_key")) & in_interval
        return fact.join(F.broadcast(side), cond, "left").drop("_pit_key", "_pit_from", "_pit_to")
    salted_fact, salted_side = _salted(fact, side, fact_key)
    cond = (F.col(fact_key) == F.col("_pit_key")) & (F.col("_salt") == F.col("_side_salt")) & in_interval
    # The narrow side is hashed, so that the wide fact rows need no sort.
    return salted_fact.join(salted_side.hint("shuffle_hash"), cond, "left").drop("_pit_key", "_pit_from", "_pit_to", "_salt", "_side_salt")


# A fact key holding more than this share of the fact rows is spread over
# SALT_BUCKETS join partitions; its dimension versions are copied to each.
HOT_KEY_SHARE = 0.01
SALT_BUCKETS = 32


def _salted(fact: DataFrame, side: DataFrame, fact_key: str) -> tuple[DataFrame, DataFrame]:
    """Both sides with a salt that splits hot and NULL fact keys over several tasks.

    Hot keys are found with a partially aggregated count; there are at most
    1 / HOT_KEY_SHARE of them, so that list is safe to broadcast.
    """
    # The fact may be costly to compute, and is read for the counts and for the join.
    fact = stored(fact)
    counts = fact.groupBy(F.col(fact_key).alias("_hot_key")).agg(F.count(F.lit(1)).alias("_n"))
    hot = F.broadcast(materialize(
        counts.filter(F.col("_hot_key").isNotNull() & (F.col("_n") > F.lit(row_count(fact) * HOT_KEY_SHARE)))
        .select("_hot_key")
    ))
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(SALT_BUCKETS))
    salted_fact = fact.join(hot, F.col(fact_key) == F.col("_hot_key"), "left").select(
        *fact.columns,
        F.when(F.col("_hot_key").isNotNull() | F.col(fact_key).isNull(), spread).otherwise(F.lit(0)).alias("_salt"),
    )
    copies = F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))
    salted_side = side.join(hot, F.col("_pit_key") == F.col("_hot_key"), "left").select(
        *side.columns,
        F.explode(F.when(F.col("_hot_key").isNotNull(), copies).otherwise(F.array(F.lit(0)))).alias("_side_salt"),
    )
    return salted_fact, salted_side


def _ordered_join(fact: DataFrame, side: DataFrame, fact_key: str, at_ts, out: str) -> DataFrame:
    """Left join in which each fact takes the last version that starts before it, if that has not ended.

    One pass over facts and versions of a key in order of time; what it keeps does not grow with the versions.
    """
    version = F.struct(F.col("_pit_to").alias("to"), F.col(out).alias("sk"))
    columns = [c for c in fact.columns if c != "_salt"]
    facts = fact.select(F.col(fact_key).alias("_key"), "_salt", at_ts.alias("_at"), F.struct(*columns).alias("_fact"))
    starts = side.select(F.col("_pit_key").alias("_key"), F.col("_side_salt").alias("_salt"), F.col("_pit_from").alias("_at"), version.alias("_version"))
    # Versions come before facts of the same moment, and one that ends at once before the next.
    in_time = Window.partitionBy("_key", "_salt").orderBy("_at", F.col("_fact").isNotNull(), F.col("_version.to").asc_nulls_last())
    both = facts.unionByName(starts, allowMissingColumns=True).withColumn("_last", F.last("_version", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    valid = F.col("_key").isNotNull() & (F.col("_last.to").isNull() | (F.col("_at") < F.col("_last.to")))
    return both.where("_fact IS NOT NULL").select("_fact.*", F.when(valid, F.col("_last.sk")).alias(out))


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    on: list[str],
    sk: str,
    out: str,
    null_safe: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Attach the surrogate key of the exactly equal member (NULL-safe where asked)."""
    side = dim.select(*[F.col(c).alias(f"_lk_{c}") for c in on], F.col(sk).alias(out))
    side = F.broadcast(side) if fits_broadcast(dim) else side
    cond = None
    for c in on:
        e = F.col(c).eqNullSafe(F.col(f"_lk_{c}")) if c in null_safe else F.col(c) == F.col(f"_lk_{c}")
        cond = e if cond is None else cond & e
    return fact.join(side, cond, "left").drop(*[f"_lk_{c}" for c in on])


def key_link(fact: DataFrame, other: DataFrame, key: str, sk: str, out: str) -> DataFrame:
    """Left equi-join from a fact to another fact's surrogate key (both large).

    Rows without a key match nothing; a hash of the row spreads them over all tasks.
    """
    side = other.select(F.col(key).alias("_ln_key"), F.col(sk).alias(out))
    spread = fact.withColumn("_ln_at", F.coalesce(F.col(key), F.xxhash64(*[F.col(c) for c in fact.columns]).cast("string")))
    return spread.join(side, (F.col("_ln_at") == F.col("_ln_key")) & F.col(key).isNotNull(), "left").drop("_ln_key", "_ln_at")
