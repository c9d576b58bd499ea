"""Dense surrogate keys and append-only lookup dimensions.

``dense_keys`` numbers rows 1..n in a total order without funnelling the data
through one partition (which a global ``row_number()`` window would do):

1. a global sort range-partitions the rows and sorts each range;
2. every row is tagged with its partition and position
   (``spark_partition_id``, ``monotonically_increasing_id``) and the tagged
   rows are checkpointed, because range boundaries are sampled and a
   recomputation could otherwise move rows between partitions;
3. a per-partition count -- one row per partition, a proven small table -- is
   turned into running offsets and broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.runtime import materialize


def _order_column(c) -> Column:
    if isinstance(c, Column):
        return c
    return F.col(c).asc_nulls_last()


def dense_keys(
    df: DataFrame,
    order_by: list,
    sk_name: str,
    offset=0,
    first: bool = True,
) -> DataFrame:
    """Add ``sk_name`` = position in ``order_by`` order (ascending, NULL last) + ``offset``.

    ``order_by`` should be a total order (unique per row) so that the numbering
    is reproducible. ``offset`` may be an int or a Column. With ``first`` the key
    column is placed first.
    """
    columns = df.columns
    keep = [sk_name] + [c for c in columns if c != sk_name] if first else columns + [sk_name]
    base = offset if isinstance(offset, Column) else F.lit(int(offset))
    ordered = df.sort(*[_order_column(c) for c in order_by])
    tagged = materialize(
        ordered.select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )
    sizes = tagged.groupBy("_part").agg(
        F.min("_pos").alias("_pos0"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_pos0", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base")
    )
    sk = (base + F.col("_base") + (F.col("_pos") - F.col("_pos0")) + F.lit(1)).cast("bigint")
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(sk_name, sk)
    return out.select(*keep)


def max_key(df: DataFrame, sk_name: str) -> int:
    """Greatest surrogate key of a table, 0 when it is empty (one scalar)."""
    top = df.agg(F.max(sk_name)).first()[0]
    return int(top) if top is not None else 0


def distinct_members(df: DataFrame, columns: list[str], drop_null: str | None = None) -> DataFrame:
    """Distinct values of ``columns`` (NULL members of ``drop_null`` removed)."""
    out = df.select(*columns)
    if drop_null:
        out = out.filter(F.col(drop_null).isNotNull())
    return out.distinct()


def lookup_build(df: DataFrame, columns: list[str], sk_name: str) -> DataFrame:
    """Number the distinct non-NULL members in ascending binary order, 1..n."""
    members = distinct_members(df, columns, drop_null=columns[0])
    return dense_keys(members, columns, sk_name)


def lookups_build(df: DataFrame, lookups: dict[str, tuple[list[str], str]]) -> dict[str, DataFrame]:
    """Several lookups of one table, numbered as in :func:`lookup_build`, from a single scan.

    ``lookups`` maps a name to its text columns and its key column. The members of all are
    numbered together; what is brought to the driver is the first number of each lookup.
    """
    return _numbered(_members(df, lookups), lookups, {})


def lookups_new_members(dims: dict[str, DataFrame], df: DataFrame,
                        lookups: dict[str, tuple[list[str], str]]) -> dict[str, DataFrame]:
    """For several lookups of one table the members unseen in ``dims``, from a single scan.

    They are numbered as in :func:`lookup_new_members`. Lookups without any are left out.
    """
    seen, last = None, {}
    for name, (columns, sk) in lookups.items():
        part = _members(dims[name], {name: (columns, sk)}, _width(lookups))
        seen = part if seen is None else seen.unionByName(part)
        last[name] = max_key(dims[name], sk)
    found = _numbered(null_safe_anti(_members(df, lookups), seen, seen.columns), lookups, last)
    return {name: rows for name, rows in found.items() if not rows.isEmpty()}


def _width(lookups: dict[str, tuple[list[str], str]]) -> int:
    return max(len(columns) for columns, _ in lookups.values())


def _members(df: DataFrame, lookups: dict[str, tuple[list[str], str]], width: int | None = None) -> DataFrame:
    """Distinct members of several lookups: (_lookup, _m0, _m1, ...)."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("_lookup"), *[
            (F.col(columns[i]) if i < len(columns) else F.lit(None).cast("string")).alias(f"_m{i}") for i in range(width or _width(lookups))
        ])
        for name, (columns, _) in lookups.items()
    ])).alias("_m")).select("_m.*").where("_m0 IS NOT NULL").distinct()


def _numbered(members: DataFrame, lookups: dict[str, tuple[list[str], str]], last: dict[str, int]) -> dict[str, DataFrame]:
    """The members of each lookup, numbered in order from its ``last`` key on."""
    numbered = dense_keys(members, members.columns, "_n")
    first = dict(numbered.groupBy("_lookup").agg(F.min("_n")).collect())
    return {
        name: numbered.where(F.col("_lookup") == name).select(
            (F.col("_n") + F.lit(last.get(name, 0) + 1 - first.get(name, 1))).cast("bigint").alias(sk),
            *[F.col(f"_m{i}").alias(c) for i, c in enumerate(columns)],
        )
        for name, (columns, sk) in lookups.items()
    }


def null_safe_anti(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``left`` with no NULL-safe equal row in ``right`` on ``columns``."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in columns])
    cond = None
    for c in columns:
        e = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, "left_anti")


def lookup_new_members(dim: DataFrame, df: DataFrame, columns: list[str], sk_name: str) -> DataFrame:
    """Members of ``df`` unseen in ``dim``, numbered from ``max(sk) + 1``."""
    members = distinct_members(df, columns, drop_null=columns[0])
    unseen = null_safe_anti(members, dim, columns)
    return dense_keys(unseen, columns, sk_name, offset=max_key(dim, sk_name)).select(sk_name, *columns)


def lookup_extend(dim: DataFrame, df: DataFrame, columns: list[str], sk_name: str) -> DataFrame:
    """Append members of ``df`` unseen in ``dim``, numbered from ``max(sk) + 1``.

    Existing rows are returned unchanged; the result is the whole new table.
    """
    return dim.select(sk_name, *columns).unionByName(lookup_new_members(dim, df, columns, sk_name))
