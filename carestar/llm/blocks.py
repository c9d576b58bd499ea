"""Blocks of texts that look up keys of the whole corpus without a join.

Texts are dealt into blocks of some megabytes. A block sends each of its distinct keys once, in
sorted runs by key range, to the shards, and each shard answers in the order it was asked. So a key
that a third of all texts hold reaches a shard once for each block at most, and rows
are packed arrays rather than single keys. A block sends nothing to shards it has no keys for, so there are
never more messages than keys, however many blocks and shards there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 12 << 20


def with_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``docs`` (doc_id, text, ...) with a column ``block``, and the number of blocks."""
    total = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    # Small inputs get smaller blocks, so that several tasks share them.
    count = max(1, -(-total // block_bytes), min(total >> 20, 64))
    return docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(count)).cast("int")), count


def cuts(shards: int, *keys: np.ndarray, bits: tuple[int, ...] = (64,)) -> tuple[np.ndarray, list[np.ndarray]]:
    """The shards that have any of the sorted ``keys``, and where each array goes over to the next of them.

    ``bits`` is the length of each array's keys. Without any keys, it is the first shard that has none of them.
    """
    of = [((k >> np.uint64(n - 32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int32) for k, n in zip(keys, bits)]
    ids = np.unique(np.concatenate(of))
    ids = ids if len(ids) else np.zeros(1, np.int32)
    return ids, [np.searchsorted(o, ids[1:]) for o in of]


def packed(keys: np.ndarray, at: np.ndarray) -> pa.Array:
    """``keys`` as a byte string for each shard."""
    return pa.array([x.tobytes() for x in np.split(keys, at)], pa.binary())


def unpacked(column: pa.ChunkedArray, dtype: str) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype) for x in column.to_pylist()]


def repeated_keys(blocks: DataFrame, shards: int, keys_of) -> DataFrame:
    """For each block, which of its distinct keys occur more than once in all blocks.

    ``keys_of`` gives the keys (unsigned, 64 bits) of a block's table, repeats included. Returns
    (block, shard, repeated): a byte for each distinct key of the block, in sorted order over the shards.
    """

    def ask(group: pa.Table) -> pa.Table:
        keys, counts = np.unique(keys_of(group), return_counts=True)
        ids, (at,) = cuts(shards, keys)
        return pa.table({"block": [group["block"][0].as_py()] * len(ids), "shard": ids, "keys": packed(keys, at), "many": packed(counts > 1, at)},
                        pa.schema([("block", pa.int32()), ("shard", pa.int32()), ("keys", pa.binary()), ("many", pa.binary())]))

    def answer(group: pa.Table) -> pa.Table:
        keys, many = unpacked(group["keys"], "<u8"), np.concatenate(unpacked(group["many"], "?"))
        distinct, place, counts = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        repeated = (counts > 1) | (np.bincount(place, weights=many, minlength=len(distinct)) > 0)
        return pa.table({"block": group["block"], "shard": group["shard"], "repeated": packed(repeated[place], np.cumsum([len(k) for k in keys])[:-1])})

    asked = blocks.groupBy("block").applyInArrow(ask, "block int, shard int, keys binary, many binary")
    return asked.groupBy("shard").applyInArrow(answer, "block int, shard int, repeated binary")


def marked(keys: np.ndarray, answers: pa.Table) -> np.ndarray:
    """For each of a block's keys whether it is repeated, from the answers to it."""
    repeated = np.concatenate(unpacked(answers.sort_by("shard")["repeated"], "?"))
    return repeated[np.unique(keys, return_inverse=True)[1]]


def anchors(first: np.ndarray, grams: np.ndarray, span: int) -> np.ndarray:
    """Places of minimisers: runs whose hash is the least of ``span`` consecutive runs in one text.

    ``grams[i]`` is the hash of the run that begins at word ``i``, 0 where it would leave its text.
    Equal stretches of words have equal minimisers; of equal hashes all are taken.
    """
    if len(grams) < span:
        return np.zeros(0, dtype=np.int64)
    low = _sliding(np.minimum, grams, span)  # 0 where the stretch leaves its text
    high = _sliding(np.maximum, np.concatenate([np.zeros(span - 1, np.uint64), low, np.zeros(span - 1, np.uint64)]), span)
    return np.flatnonzero((high == grams) & (grams > 0))


def _sliding(pick, values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values
