"""Type-2 slowly changing dimensions.

A dimension row is a version of a natural key: surrogate key, attributes,
half-open validity ``[effective_from, effective_to)``, ``is_current`` and the
change hash of the tracked attributes. A key's first version starts at the
epoch; later versions start at the run date of the load that changed a tracked
attribute. An equal hash changes nothing, even when untracked attributes
differ, and a key missing from a load stays current.

Entry points:

* :func:`scd2_initial` -- first run: one current version per key.
* :func:`scd2_changes` -- what one later load opens and closes among the current versions.
* :func:`scd2_apply`   -- the whole dimension after one later load.
* :func:`scd2_replay`  -- the full history of many loads at once, as if each
  load had been applied in order. It is set-based: per key, the sequence of
  load hashes is compressed to its change points with a window whose size is
  bounded by the number of loads, and surrogate keys follow from one global
  numbering by (load, key). Its cost does not grow with the number of loads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar import config
from carestar.functions.cleanse import batch_day_ts
from carestar.functions.hashing import row_hash
from carestar.operators.dedup import latest_per_key
from carestar.operators.keys import dense_keys, max_key
from carestar.runtime import materialize

VALIDITY = ["effective_from", "effective_to", "is_current", "hash_value"]


@dataclass(frozen=True)
class Scd2Spec:
    """How one dimension is versioned."""

    key: str
    sk: str
    attributes: tuple[str, ...]  # output columns after the key, in order
    tracked: tuple[str, ...]  # hashed columns, in hash order
    null_token: str

    @property
    def columns(self) -> list[str]:
        return [self.sk, self.key, *self.attributes, *VALIDITY]


def ts_literal(value) -> Column:
    """A timestamp-without-zone literal, independent of the session time zone."""
    if isinstance(value, Column):
        return value
    text = config.to_datetime(value).strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(text).cast("timestamp_ntz")


def with_hash(df: DataFrame, spec: Scd2Spec) -> DataFrame:
    return df.withColumn("hash_value", row_hash(list(spec.tracked), spec.null_token))


def current_versions(dim: DataFrame) -> DataFrame:
    return dim.filter(F.col("is_current"))


def scd2_initial(latest: DataFrame, spec: Scd2Spec, epoch=config.EPOCH) -> DataFrame:
    """Every key (one row each) becomes a current version valid from ``epoch``."""
    rows = with_hash(latest, spec).select(
        spec.key,
        *spec.attributes,
        ts_literal(epoch).alias("effective_from"),
        ts_literal(config.END_OF_TIME).alias("effective_to"),
        F.lit(True).alias("is_current"),
        "hash_value",
    )
    return with_keys(rows, spec)


def with_keys(rows: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Number ``rows``, one per key. Only the keys are sorted and stored for that."""
    keys = dense_keys(rows.select(F.col(spec.key).alias("_key")), ["_key"], spec.sk)
    return rows.join(keys, F.col(spec.key) == F.col("_key")).select(*spec.columns)


def scd2_changes(
    current: DataFrame, latest: DataFrame, spec: Scd2Spec, run_ts, epoch=config.EPOCH
) -> tuple[DataFrame, DataFrame | None]:
    """What one load (one row per key) does to the ``current`` versions of a dimension.

    Returns the versions that are current after it, and those that it closes; if it changes
    nothing, the second is None. New keys open a version from ``epoch``; a changed hash closes the current
    version at ``run_ts`` and opens one from ``run_ts``. New versions take
    surrogate keys from ``max(sk) + 1`` in ascending key order; the greatest key always
    belongs to a current version.
    """
    run = ts_literal(run_ts)
    src = with_hash(latest, spec)
    old = current.select(F.col(spec.key).alias("_k"), F.col("hash_value").alias("_old_hash"))
    joined = src.join(old, src[spec.key] == old["_k"], "left")
    opened = joined.filter(
        F.col("_k").isNull() | (F.col("_old_hash") != F.col("hash_value"))
    ).select(
        spec.key,
        *spec.attributes,
        F.when(F.col("_k").isNull(), ts_literal(epoch)).otherwise(run).alias("effective_from"),
        ts_literal(config.END_OF_TIME).alias("effective_to"),
        F.lit(True).alias("is_current"),
        "hash_value",
        F.col("_k").isNotNull().alias("_changed"),
    )
    numbered = dense_keys(opened, [spec.key], spec.sk, offset=max_key(current, spec.sk))
    changed_keys = numbered.filter("_changed").select(F.col(spec.key))
    closed = (
        current.join(changed_keys, spec.key, "left_semi")
        .withColumn("effective_to", run)
        .withColumn("is_current", F.lit(False))
    )
    untouched = current.join(changed_keys, spec.key, "left_anti")
    after = untouched.select(*spec.columns).unionByName(numbered.select(*spec.columns))
    return after, None if numbered.isEmpty() else closed.select(*spec.columns)


def scd2_apply(
    dim: DataFrame, latest: DataFrame, spec: Scd2Spec, run_ts, epoch=config.EPOCH
) -> DataFrame:
    """Apply one load (one row per key) to ``dim`` and return the whole new state."""
    current, closed = scd2_changes(current_versions(dim), latest, spec, run_ts, epoch)
    if closed is None:
        return dim.select(*spec.columns)
    return dim.filter(~F.col("is_current")).select(*spec.columns).unionByName(closed).unionByName(current)


def scd2_replay(
    rows: DataFrame,
    spec: Scd2Spec,
    epoch=config.EPOCH,
    load_col: str = "_batch_id",
    run_ts: Column | None = None,
) -> DataFrame:
    """Full version history from rows of many loads (``load_col`` orders loads).

    The run date of a load defaults to its batch day at 00:00:00. Only loads and keys are
    sorted to number the versions.
    """
    versions = materialize(scd2_versions(rows, spec, epoch, load_col, run_ts))
    keys = dense_keys(versions.select(F.col(load_col).alias("_load"), F.col(spec.key).alias("_key")), ["_load", "_key"], spec.sk)
    return versions.join(keys, (F.col(spec.key) == F.col("_key")) & (F.col(load_col) == F.col("_load"))).select(*spec.columns)


def scd2_versions(
    rows: DataFrame,
    spec: Scd2Spec,
    epoch=config.EPOCH,
    load_col: str = "_batch_id",
    run_ts: Column | None = None,
) -> DataFrame:
    """The versions of :func:`scd2_replay` with the load that opened them, but without surrogate keys."""
    run = run_ts if run_ts is not None else batch_day_ts(load_col)
    per_load = with_hash(latest_per_key(rows, [spec.key, load_col]), spec)
    by_key = Window.partitionBy(spec.key).orderBy(load_col)
    marked = per_load.withColumn("_prev", F.lag("hash_value").over(by_key))
    starts = marked.filter(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("hash_value"))
    ).withColumn("_run", run)
    nxt = F.lead("_run").over(by_key)
    return starts.select(
        load_col,
        spec.key,
        *spec.attributes,
        F.when(F.col("_prev").isNull(), ts_literal(epoch))
        .otherwise(F.col("_run"))
        .alias("effective_from"),
        F.coalesce(nxt, ts_literal(config.END_OF_TIME)).alias("effective_to"),
        nxt.isNull().alias("is_current"),
        "hash_value",
    )
