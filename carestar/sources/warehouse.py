"""Stored tables that are replaced or added to without losing what is there."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

WHOLE, ADDED, SLICES = "whole", "added", "slices"
# Folder of the rows whose slice is NULL.
_NO_SLICE = "slice=__HIVE_DEFAULT_PARTITION__"


class Part(NamedTuple):
    folder: str
    kind: str
    mark: int | None


class Warehouse:
    """Tables of one warehouse root.

    A table is a folder of numbered parts. ``replace`` writes a part that stands for the whole
    table, ``append`` one that adds rows, and ``put`` one that stands for the slices it has. A part
    counts once its write is complete, so a broken run leaves every table as it was, and no run
    deletes or rewrites what is there. ``superseded`` lists what no longer counts.

    ``slice`` splits a table into folders, so that readers can skip some and ``put`` can replace
    some. All parts of a table must have slices or none. ``mark`` is the greatest load that a
    part covers; it is kept in the part's name, and so becomes valid together with the rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, namespace: str, name: str) -> str:
        return f"{self.root}/{namespace}/{name}"

    def _list(self, folder: str) -> list[str]:
        """Names in a folder, in order; none if it doesn't exist."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []

    def _parts(self, namespace: str, name: str) -> list[Part]:
        """Complete parts in order."""
        table, parts = self.path(namespace, name), []
        for folder in self._list(table):
            _, kind, *mark = folder.split("-")
            if "_SUCCESS" in self._list(f"{table}/{folder}"):
                parts.append(Part(f"{table}/{folder}", kind, int(mark[0]) if mark else None))
        return parts

    def _folders(self, namespace: str, name: str) -> tuple[list[str], list[str]]:
        """Folders whose rows make up the table, and those that later parts stand for."""
        current, old, replaced, whole = [], [], set(), False
        for part in reversed(self._parts(namespace, name)):
            if whole:
                old.append(part.folder)
            elif part.kind == SLICES or replaced:
                slices = [f for f in self._list(part.folder) if f.startswith("slice=")]
                for folder in slices:
                    (old if folder in replaced else current).append(f"{part.folder}/{folder}")
                if part.kind != ADDED:
                    replaced |= {*slices} - {_NO_SLICE}
            else:
                current.append(part.folder)
            whole = whole or part.kind == WHOLE
        return current, old

    def _write(self, df: DataFrame, namespace: str, name: str, kind: str, slice: Column | None, mark: int | None) -> int:
        table = self.path(namespace, name)
        folders = self._list(table)
        number = int(folders[-1].removeprefix("part=").split("-")[0]) + 1 if folders else 1
        folder = f"{table}/part={number:08d}-{kind}" + ("" if mark is None else f"-{mark}")
        if slice is None:
            df.write.parquet(folder)
        else:
            df.withColumn("slice", slice).write.partitionBy("slice").parquet(folder)
            if self._list(folder) == ["_SUCCESS"]:
                # Without rows there is no file, which would leave a new table without columns.
                df.limit(0).write.parquet(f"{folder}/{_NO_SLICE}")
        return self._rows(namespace, name, df.schema).count()

    def exists(self, namespace: str, name: str) -> bool:
        return bool(self._parts(namespace, name))

    def read(self, namespace: str, name: str, slices: Column | None = None) -> DataFrame:
        """A stored table, or those of its ``slices`` for which a condition holds; others are not read."""
        rows = self._rows(namespace, name)
        return (rows if slices is None else rows.where(slices)).drop("part", "slice")

    def _rows(self, namespace: str, name: str, schema: StructType | None = None) -> DataFrame:
        """The table with its folders as columns; a known ``schema`` saves looking into the files."""
        reader = self.spark.read.option("basePath", self.path(namespace, name))
        return (reader.schema(schema) if schema else reader).parquet(*self._folders(namespace, name)[0])

    def parts(self, namespace: str, name: str) -> list[str]:
        """Folders of all complete parts of a table."""
        return [part.folder for part in self._parts(namespace, name)]

    def read_since(self, namespace: str, name: str, seen: list[str]) -> DataFrame:
        """Rows of the parts that a table has besides those ``seen``."""
        later, table = [folder for folder in self.parts(namespace, name) if folder not in seen], self.read(namespace, name)
        if not later:
            return table.limit(0)
        return self.spark.read.schema(table.schema).option("basePath", self.path(namespace, name)).parquet(*later).select(*table.columns)

    def mark(self, namespace: str, name: str) -> int | None:
        """The greatest load that a table covers, if its parts say so."""
        marks = [part.mark for part in self._parts(namespace, name) if part.mark is not None]
        return max(marks, default=None)

    def superseded(self, namespace: str, name: str) -> list[str]:
        """Folders that are no longer read, and may be removed once no job reads them."""
        return self._folders(namespace, name)[1]

    def replace(self, df: DataFrame, namespace: str, name: str, slice: Column | None = None, mark: int | None = None) -> int:
        """Put ``df`` in place of a table, which it may read; return the row count."""
        return self._write(df, namespace, name, WHOLE, slice, mark)

    def append(self, df: DataFrame, namespace: str, name: str, slice: Column | None = None, mark: int | None = None) -> int:
        """Add the rows of ``df`` to an existing table; return its new row count."""
        return self._write(df, namespace, name, ADDED, slice, mark)

    def put(self, df: DataFrame, namespace: str, name: str, slice: Column, mark: int | None = None) -> int:
        """Put ``df`` in place of the slices that it has rows of; return the table's new row count.

        Rows whose slice is NULL are added, and never replaced. Other slices keep their files.
        """
        return self._write(df, namespace, name, SLICES, slice, mark)
