"""Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Rows are leaves of a tree for each part of the data; every eight neighbours have a parent, the SHA-256 of
their digests. A parent keeps a copy of the hash state from before each child. To fold a changed
leaf in, the state before it takes the new digest and the siblings to its right; those to its left are
not hashed again.

The leaves are cut into runs that make whole subtrees, so each task builds some levels from digests alone. The
tops of the subtrees are the leaves of the next round, until one is left. Then the way back hands each
subtree the states and siblings above it, and every leaf is folded up to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carestar import runtime

FAN = 8


class Slot(NamedTuple):
    """A child's place below its parent: the hash state before it, and the digests on both sides."""

    before: Any
    left: bytes
    right: bytes

    def fold(self, digest: bytes) -> bytes:
        """The parent's digest with ``digest`` in this place."""
        state = self.before.copy()
        state.update(digest + self.right)
        return state.hexdigest().encode()


def parents(nodes: list[bytes]) -> tuple[list[bytes], list[Slot]]:
    """The digests above ``nodes``, and the slot of each node."""
    above, slots = [], []
    for i in range(0, len(nodes), FAN):
        run, state = nodes[i : i + FAN], hashlib.sha256()
        for k, node in enumerate(run):
            slots.append(Slot(state.copy(), b"".join(run[:k]), b"".join(run[k + 1 :])))
            state.update(node)
        above.append(state.hexdigest().encode())
    return above, slots


def subtree(nodes: list[bytes], height: int, alone: bool) -> tuple[bytes, list[list[Slot]]]:
    """The top of a subtree and its slots, level by level. One that is ``alone`` ends where one node is left."""
    levels = []
    while len(levels) < height and not (alone and len(nodes) == 1):
        nodes, slots = parents(nodes)
        levels.append(slots)
    return nodes[0], levels


def leaf(*columns: Column | str) -> Column:
    """Digest of a row: each value with its length in bytes before it, ``-`` for a null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their place in their tree, ``at``, and the number of nodes there, ``total``.

    The sort splits large trees over tasks; what is numbered has one row for each task and tree.
    """
    rows = runtime.materialize(nodes.sort("tree", *order).select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("id")))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = rows.groupBy("tree", "task").agg(F.min("id").alias("first"), F.count("*").alias("n")).select(
        "tree", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    return rows.join(sizes, ["tree", "task"]).select(*nodes.columns, (F.col("id") + F.col("shift")).alias("at"), "total")


def _subtrees(nodes: DataFrame, height: int):
    return nodes.groupBy("tree", F.floor(F.col("at") / FAN**height).cast("long").alias("run"))


def _levels(group: pa.Table, height: int) -> tuple[str, list[list[Slot]]]:
    """The top of a subtree and its slots, from its nodes in order."""
    top, levels = subtree(group["digest"].cast(pa.binary()).to_pylist(), height, group["total"][0].as_py() <= FAN**height)
    return top.decode(), levels


def _tops(nodes: DataFrame, height: int) -> DataFrame:
    """The top of each subtree, as a node of the next round."""

    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("at")
        at, total = group["at"][0].as_py() // FAN**height, -(-group["total"][0].as_py() // FAN**height)
        return pa.table({"tree": group["tree"][:1], "at": [at], "total": [total], "digest": [_levels(group, height)[0]]})

    return _subtrees(nodes, height).applyInArrow(build, "tree string, at long, total long, digest string")


def _rounds(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes`` and the tops of their subtrees, round by round, up to one node for each tree."""
    rounds = [nodes.select("tree", "at", "total", "digest")]
    while len(rounds) == 1 or not rounds[-1].where("total > 1").isEmpty():
        rounds.append(runtime.materialize(_tops(rounds[-1], height)))
    return rounds


def _slots(group: pa.Table, above: pa.Table, height: int) -> Iterator[list[Slot]]:
    """For each node of a subtree its slots up to the root; ``above`` has the siblings over the subtree."""
    _, levels = _levels(group, height)
    higher = [Slot(hashlib.sha256(a.encode()), a.encode(), b.encode()) for a, b in zip(above["left"][0].as_py(), above["right"][0].as_py())]
    return ([slots[place // FAN**k] for k, slots in enumerate(levels)] + higher for place in range(len(group)))


_PATH = "tree string, at long, subroot string, root string, left array<string>, right array<string>"


def _paths(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """The siblings over each node, from those over the subtrees."""

    def extend(group: pa.Table, top: pa.Table) -> pa.Table:
        group = group.sort_by("at")
        slots = list(_slots(group, top, height))
        sides = {side: pa.array([[getattr(s, side).decode() for s in way] for way in slots], pa.list_(pa.string())) for side in ("left", "right")}
        return pa.table({"tree": group["tree"], "at": group["at"], **{c: top[c].take([0] * len(group)) for c in ("subroot", "root")}, **sides})

    return _subtrees(nodes, height).cogroup(above.groupBy("tree", "at")).applyInArrow(extend, _PATH)


def _descend(rounds: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """The siblings over the tops of the subtrees of the first round."""
    for nodes in rounds[-2:0:-1]:
        above = runtime.materialize(_paths(nodes, above, height))
    return above


def prove(leaves: DataFrame, height: int = 4) -> DataFrame:
    """Manifest of ``leaves`` (part, key, leaf, received), with a check of what was received.

    ``leaf`` and ``received`` are digests of a row as it was and as it arrived, see ``leaf``. Each part has a
    tree over its rows in order of ``key``, and the roots of the parts in order of their names, null first, one more.
    Returns (part, key, leaf, subroot, root, proof_sha256, folded_root, verified): the roots of the part and
    of all data, a digest of the siblings on the way up, the root that the received row gives, and whether it
    is the right one. Rows with equal or null keys are leaves of their own, ordered by digest, nulls first. No leaves
    give no rows. A task builds ``height`` levels at once, over eight to the power of that many rows at most.
    """
    tree = F.coalesce(F.concat(F.lit(":"), "part"), F.lit("-"))
    rows = runtime.materialize(_placed(leaves.select(tree.alias("tree"), "part", "key", F.col("leaf").alias("digest"), "received"), "key", "digest", "received"))
    rounds = _rounds(rows, height)
    parts = runtime.materialize(_placed(rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name"))
    joined = _rounds(parts, height)
    none = F.array().cast("array<string>")
    root = joined[-1].select("tree", "at", F.lit("").alias("subroot"), F.col("digest").alias("root"), none.alias("left"), none.alias("right"))
    over = _paths(joined[0], _descend(joined, root, height), height).drop("tree", "subroot")
    over = parts.join(over, "at").select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), F.col("digest").alias("subroot"), "root", "left", "right")

    def check(group: pa.Table, top: pa.Table) -> pa.Table:
        group = group.sort_by("at")
        proofs, folded = [], []
        for digest, way in zip(group["received"].cast(pa.binary()).to_pylist(), _slots(group, top, height)):
            proofs.append(hashlib.sha256(b"".join(s.left + s.right for s in way)).hexdigest())
            for slot in way:
                digest = slot.fold(digest)
            folded.append(digest.decode())
        same = {c: top[c].take([0] * len(group)) for c in ("subroot", "root")}
        return pa.table({"part": group["part"], "key": group["key"], "leaf": group["digest"], **same, "proof_sha256": proofs, "folded_root": folded})

    key = leaves.schema["key"].dataType.simpleString()
    checked = _subtrees(rows, height).cogroup(_descend(rounds, over, height).groupBy("tree", "at")).applyInArrow(
        check, f"part string, key {key}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
