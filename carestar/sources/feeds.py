"""Raw feed tables.

A raw table is stored as Parquet named after the table in a folder; it keeps
every load (corrections are new rows with an old key) plus the load columns
``_batch_id`` and ``_source_file``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestar import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_feed(spark: SparkSession, root: str | tuple[str, str], table: str) -> DataFrame:
    """A raw feed table with its declared columns, in declared order.

    ``root`` is the folder of the raw tables, or that and a folder with batches loaded since.
    """
    base, loaded = (root, None) if isinstance(root, str) else root
    rows = read_table(spark, base, table).select(*schemas.raw_columns(table))
    if loaded is None:
        return rows
    return rows.unionByName(spark.read.schema(rows.schema).parquet(f"{loaded}/{table}"))
