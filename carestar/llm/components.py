"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar import runtime


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (columns ``a``, ``b``).

    Returns (node, component) for every node that has an edge to another node; rows with
    a null end and loops are ignored. Each round points nodes at smaller neighbours of
    their neighbours and ends when nothing moves, after a number of rounds that grows with
    the logarithm of the longest chain. Minima are taken before the shuffle, so a node with
    very many neighbours is no burden to one task. Every round is checkpointed.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = runtime.materialize(links)
    state = None
    while (now := _digest(links)) != state:
        state = now
        if not now[0]:
            break
        # Each node sends its larger neighbours to the smallest node around it.
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("hub")).agg(F.min(F.least("a", "b")).alias("low"))
        pairs = both.where("b > a").join(least, F.col("a") == F.col("hub")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = pairs.where("a <> b").distinct()
        # Then its smaller neighbours, and itself.
        least = pairs.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
        moved = pairs.join(least, F.col("a") == F.col("hub")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        own = least.select(F.col("hub").alias("a"), F.col("low").alias("b"))
        links = runtime.materialize(moved.where("a <> b").union(own).distinct())
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component"))
    )


def _digest(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1000003)).first()
    return tuple(row)


class Forest:
    """Components of the integers below ``n`` as pairs arrive in batches."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join ``a[i]`` with ``b[i]`` for every i; the smallest member is the root."""
        root = self.root
        while True:
            x, y = root[a], root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while True:
                up = root[root]
                if np.array_equal(up, root):
                    break
                root[:] = up
