"""Near-duplicate embeddings by int8 tile products with exact error bounds.

Vectors of one label are dealt into tiles, and each pair of tiles is one task's work. Unit vectors
are rounded to int8 and multiplied tile by tile. The rounding error of each vector is known,
so the product tells for most pairs for certain on which side of the threshold they
are; only the others are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar import runtime
from carestar.llm.components import Forest, components

TILE = 2048
# Rows of a tile that are multiplied at once.
STRIP = 512
# Integer products stay exact in 32-bit floats up to this many dimensions.
EXACT_DIMENSIONS = 1024


def _usable(vector: str) -> Column:
    """Whether a vector has a direction: finite numbers, not all zero."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_tiles(a: np.ndarray, b: np.ndarray | None, threshold: float) -> tuple[np.ndarray, np.ndarray, Forest]:
    """Links within ``a``, or between ``a`` and ``b``: their number for each row, and what hangs together."""
    rows = a if b is None else np.concatenate([a, b])
    unit = rows / np.abs(rows).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    scale = np.abs(unit).max(1) / 127
    ints = np.rint(unit / scale[:, None])
    # |x.y - X.Y| <= |x - X| |y| + |X| |y - Y| for rounded X and Y; the rest covers rounding in doubles.
    error = np.linalg.norm(unit - ints * scale[:, None], axis=1) + 1e-9
    ints = ints.astype(np.float32)
    split = 0 if b is None else len(a)
    counts, forest = np.zeros(len(rows), dtype=np.int64), Forest(len(rows))
    for lo in range(0, len(a), STRIP):
        hi = min(lo + STRIP, len(a))
        product = np.zeros((hi - lo, len(rows) - split))
        for d in range(0, rows.shape[1], EXACT_DIMENSIONS):
            product += ints[lo:hi, d : d + EXACT_DIMENSIONS] @ ints[split:, d : d + EXACT_DIMENSIONS].T
        product *= scale[lo:hi, None] * scale[None, split:]
        bound = error[lo:hi, None] + (1 + error[lo:hi, None]) * error[None, split:]
        linked = product - bound >= threshold
        i, j = np.nonzero((product + bound >= threshold) & ~linked)
        for at in range(0, len(i), 1 << 16):
            x, y = i[at : at + (1 << 16)], j[at : at + (1 << 16)]
            linked[x, y] = np.einsum("ij,ij->i", unit[lo + x], unit[split + y]) >= threshold
        if b is None:
            linked[np.arange(hi - lo), np.arange(lo, hi)] = False
        counts[lo:hi] += linked.sum(1)
        if b is not None:
            counts[split:] += linked.sum(0)
        # Each row's first link and each column's first link keep together what all links do.
        i, j = np.nonzero(linked)
        forest.link(lo + i, split + j)
    return counts[: len(a)], counts[len(a) :], forest


def near_duplicates(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Links and groups of ``vectors`` (vec_id, embedding, label): (vec_id, n_links, component_id).

    Two vectors are linked if their labels and lengths are equal and their cosine is at least
    ``threshold``. Null, empty, zero and non-finite vectors and those without a label link
    with nothing. ``component_id`` is the smallest vec_id that links lead to. All rows are
    returned; ``vec_id`` is expected to be unique. Other columns are ignored.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & _usable("embedding")).select("vec_id", "label", F.size("embedding").alias("dim"), F.col("embedding").cast("array<double>").alias("embedding"))
    tiles = usable.groupBy(F.col("label").alias("l"), F.col("dim").alias("d")).agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    placed = usable.join(tiles, (F.col("label") == F.col("l")) & (F.col("dim") == F.col("d"))).withColumn("tile", F.pmod(F.xxhash64("vec_id"), "tiles").cast("int"))
    pair = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    dealt = placed.withColumn("other", pair).select(
        "vec_id", "label", "dim", "embedding", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))

    def run(group: pa.Table) -> pa.Table:
        vectors = group["embedding"].combine_chunks().values.to_numpy().reshape(len(group), -1)
        ids, tile = group["vec_id"].to_numpy(), group["tile"].to_numpy()
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        first, second = np.flatnonzero(tile == low), np.flatnonzero(tile != low)
        if low != high and not (len(first) and len(second)):
            return pa.table({"vec_id": pa.array([], pa.int64()), "n": pa.array([], pa.int64()), "to": pa.array([], pa.int64())})
        n, m, forest = link_tiles(vectors[first], None if low == high else vectors[second], threshold)
        ids, counts = ids[np.concatenate([first, second])], np.concatenate([n, m])
        linked = counts > 0
        return pa.table({"vec_id": ids[linked], "n": counts[linked], "to": ids[forest.root[linked]]})

    found = runtime.materialize(dealt.groupBy("label", "dim", "low", "high").applyInArrow(run, "vec_id long, n long, to long"))
    counts = found.groupBy(F.col("vec_id").alias("linked")).agg(F.sum("n").alias("n"))
    parts = components(found.select(F.col("vec_id").alias("a"), F.col("to").alias("b")))
    return (
        vectors.select("vec_id").join(counts, F.col("vec_id") == F.col("linked"), "left").join(parts, F.col("vec_id") == F.col("node"), "left")
        .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )


def embedding_near_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.98 or more; the first of each group is kept."""
    found = near_duplicates(spark.read.parquet(f"{source_dir}/embeddings.parquet"), threshold=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
