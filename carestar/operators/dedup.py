"""Reduce an append-only table to one row per key.

Raw tables keep every load, so a corrected record is a second row with an old
key. The surviving row is the latest load (greatest ``_batch_id``), then the
greatest ``_source_file``, then the row that is greatest in column order when
values are compared as text with NULL lowest -- a total order, so the choice
does not depend on file or partition order.

Most keys stand in one row, which survives as it is. So keys are counted first, by
hash, and only rows of repeated keys are compared, sorted and shuffled. For these, the
reduction is a grouped ``max`` over a struct whose leading fields are the
ordering. Spark aggregates it partially before the shuffle, so a key repeated
in many rows (a hot key or a file appended twice) is collapsed map-side instead
of landing in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOAD_ORDER = ("_batch_id", "_source_file")

# The hashes of repeated keys go to every task, in this many groups. All rows of a group with more
# than GROUP_HASHES of them count as repeated, so what a task holds stays below 150 MB.
HASH_GROUPS, GROUP_HASHES = 1 << 16, 512


def split_repeated(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``keys`` stand in no other row, and the others.

    The others may have a few rows too many, as keys are told apart by 47 bits of a hash.
    """
    key = F.xxhash64(*keys)
    repeated = df.select(key.alias("_key")).groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")

    def group(c) -> F.Column:
        return F.pmod(c, F.lit(HASH_GROUPS)).cast("int")

    def rest(c) -> F.Column:
        return F.pmod(F.shiftright(c, 16), F.lit(1 << 31)).cast("int")

    found = F.collect_list(rest(F.col("_key")))
    groups = F.broadcast(repeated.groupBy(group(F.col("_key")).alias("_group")).agg(found.alias("_found")).select(
        "_group", F.when(F.size("_found") <= GROUP_HASHES, F.col("_found")).alias("_found")))
    listed = (group(key) == F.col("_group")) & (F.col("_found").isNull() | F.array_contains("_found", rest(key)))
    return df.join(groups, listed, "left_anti"), df.join(groups, listed, "left_semi")


def _ranked_struct(df: DataFrame, leading: list, columns: list[str]) -> tuple[F.Column, list[str]]:
    """Struct ordering by ``leading``, then by ``columns`` as text, in their order.

    String columns are compared as they are (binary order equals text order), so
    they are carried once; other columns are compared by their text and carried
    typed at the end. Returns the struct and the accessor of each column.
    """
    fields, typed, access, types = list(leading), [], [], dict(df.dtypes)
    for i, name in enumerate(columns):
        if types[name] == "string":
            fields.append(F.col(name).alias(f"_c{i}"))
            access.append(f"_c{i}")
        else:
            fields.append(F.col(name).cast("string").alias(f"_t{i}"))
            typed.append(F.col(name).alias(f"_v{i}"))
            access.append(f"_v{i}")
    return F.struct(*fields, *typed), access


def _pick(df: DataFrame, keys: list[str], leading: list, columns: list[str]) -> DataFrame:
    single, repeated = split_repeated(df, keys)
    best, access = _ranked_struct(df, leading, columns)
    out = repeated.groupBy(*keys).agg(F.max(best).alias("_best"))
    # Keys come from the grouping, so that a reader of keys alone needs no maximum.
    out = out.select(*[F.col(c) if c in keys else F.col(f"_best.{a}").alias(c) for a, c in zip(access, columns)])
    return single.select(*columns).unionByName(out)


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    order: tuple[str, ...] | list[str] = LOAD_ORDER,
    drop_null_keys: bool = True,
    columns: tuple[str, ...] | list[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the greatest by ``order``, then by all columns as text.

    With ``columns``, the row has only those. Rows that are equal up to the last of them, in
    column order, differ in none of them, so the columns behind it are not read.
    """
    if drop_null_keys:
        for k in keys:
            df = df.filter(F.col(k).isNotNull())
    leading = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order) if c in df.columns]
    if columns is None:
        return _pick(df, keys, leading, df.columns)
    last = max(df.columns.index(c) for c in columns)
    return _pick(df, keys, leading, df.columns[: last + 1]).select(*columns)


def earliest_per_key(
    df: DataFrame,
    keys: list[str],
    first: str = "_batch_id",
    then_greatest: tuple[str, ...] = ("_source_file",),
) -> DataFrame:
    """One row per key from its smallest ``first`` value; ties broken as in
    :func:`latest_per_key` (greatest ``then_greatest``, then greatest row as text)."""
    for k in keys:
        df = df.filter(F.col(k).isNotNull())
    leading = [(-F.col(first)).alias("_first")] + [
        F.col(c).alias(f"_o{i}") for i, c in enumerate(then_greatest)
    ]
    return _pick(df, keys, leading, df.columns)
