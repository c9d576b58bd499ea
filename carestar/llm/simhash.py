"""Near-duplicate documents by SimHash, searched with a Gray-order hierarchical index.

Fingerprints that differ in few bits must agree on one of ``max_bits + 1`` blocks of bits,
so each distinct fingerprint is sent to one task for each of its blocks. There the
fingerprints are sorted by Gray rank, which puts similar ones side by side. Nodes over runs
of neighbours keep the bits that a run shares; the join walks down pairs of nodes and drops a
pair as soon as its shared bits differ in too many places. Tasks return one link
for each fingerprint at most, to the smallest one that it hangs together with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar import runtime
from carestar.llm import words
from carestar.llm.components import Forest, components

BITS = 64
FANOUT = 8
# Pairs of nodes looked at together; bounds the memory of the join.
PAIRS = 1 << 17


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's word shingles; 0 for a text without words."""
    parts = text.translate(words.LOWER_BYTES).split()
    if not parts:
        return 0
    joined, digest = b" ".join(parts), xxhash.xxh64_intdigest
    ends = np.cumsum([len(p) + 1 for p in parts])
    if len(parts) <= shingle_words:
        return digest(joined, 42)
    stops = (ends[shingle_words - 1 :] - 1).tolist()
    starts = [0, *ends[:-shingle_words].tolist()]
    hashes = np.array([digest(joined[i:j], 42) for i, j in zip(starts, stops)], dtype=np.uint64)
    return _majority(hashes)


def _majority(hashes: np.ndarray) -> int:
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 8192):
        part = np.ascontiguousarray(hashes[at : at + 8192])
        counts += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.uint16)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, code) for every document; ``code`` holds the 64 bits as a signed number.

    A-Z are lower-cased; a text with fewer words than a shingle is one shingle; a null or
    empty text has code 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch["text"].cast(pa.large_binary()), b"")
            codes = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(codes)], ["doc_id", "code"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, code long")


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def _levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """From the codes up to the top: (shared bits' mask, shared bits' values) of each node."""
    levels = [(np.full(len(codes), 2**BITS - 1, dtype=np.uint64), codes)]
    while len(levels[-1][0]) > FANOUT:
        mask, value = levels[-1]
        at = np.arange(0, len(mask), FANOUT)
        ones, anyone = np.bitwise_and.reduceat(value, at), np.bitwise_or.reduceat(value, at)
        mask = np.bitwise_and.reduceat(mask, at) & ~(ones ^ anyone)
        levels.append((mask, ones & mask))
    return levels


def link_close(codes: np.ndarray, max_bits: int) -> np.ndarray:
    """For sorted distinct codes, the place of the first code that each hangs together with.

    Codes hang together through a chain of codes of which each differs from the next in
    ``max_bits`` bits at most. The hierarchy is walked depth first; a pair of nodes is given
    up when the bits fixed in both differ too often, or when all below is linked already.
    """
    forest, levels = Forest(len(codes)), _levels(codes)
    top = len(levels[-1][0])
    stack = [(len(levels) - 1, *np.triu_indices(top))]
    while stack:
        level, a, b = stack.pop()
        if len(a) > PAIRS:
            stack += [(level, a[PAIRS:], b[PAIRS:]), (level, a[:PAIRS], b[:PAIRS])]
            continue
        mask, value = levels[level]
        apart = np.bitwise_count((value[a] ^ value[b]) & mask[a] & mask[b]) <= max_bits
        a, b = a[apart], b[apart]
        if level == 0:
            forest.link(a, b)
            continue
        if len(a) > 64:
            low, high = _root_range(forest.root, FANOUT**level)
            open_ = (low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b])
            a, b = a[open_], b[open_]
        size, steps = len(levels[level - 1][0]), np.arange(FANOUT)
        x = np.broadcast_to((a[:, None] * FANOUT + steps)[:, :, None], (len(a), FANOUT, FANOUT)).reshape(-1)
        y = np.broadcast_to((b[:, None] * FANOUT + steps)[:, None, :], (len(a), FANOUT, FANOUT)).reshape(-1)
        good = (x < size) & (y < size) & ((x < y) if level == 1 else (x <= y))
        if good.any():
            stack.append((level - 1, x[good], y[good]))
    return forest.root


def _root_range(root: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    at = np.arange(0, len(root), width)
    return np.minimum.reduceat(root, at), np.maximum.reduceat(root, at)


def close_links(codes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that join all codes of ``codes.code`` at ``max_bits`` bits or fewer.

    Not every close pair is a link, but each is joined by a chain of links.
    """
    edges = np.linspace(0, BITS, max_bits + 2).astype(int)
    key = F.array(*[
        F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(F.shiftleft("code", int(BITS - hi)), int(BITS - hi + lo)).alias("bits"))
        for k, (lo, hi) in enumerate(zip(edges, edges[1:]))
    ])
    dealt = codes.select("code").distinct().select("code", F.explode(key).alias("key"))

    # The work grows with what a task holds, so tasks are not put together again.
    dealt = dealt.repartition(int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions")), "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [(b["code"].to_numpy(), b["block"].to_numpy()) for b in batches if len(b)]
        if not got:
            return
        every, blocks = (np.concatenate(x) for x in zip(*got))
        for k, hi in enumerate(edges[1:]):
            own = every[blocks == k].view(np.uint64)
            if len(own) < 2:
                continue
            # The block that the task's codes were sent by comes first in the order.
            turned = (own << np.uint64(BITS - hi)) | (own >> np.uint64(hi)) if hi < BITS else own
            own = own[np.argsort(_gray_rank(turned))]
            root = link_close(own, max_bits)
            tied = root != np.arange(len(own))
            yield pa.RecordBatch.from_arrays([pa.array(own[tied].view(np.int64)), pa.array(own[root[tied]].view(np.int64))], ["a", "b"])

    return dealt.select("code", F.col("key.block").alias("block")).mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint and group of every document of ``docs`` (doc_id, text).

    Returns (doc_id, code, component_id): documents belong together if a chain of
    fingerprints, each at ``max_bits`` differing bits or fewer from the next, joins them;
    ``component_id`` is the smallest doc_id of the group. Texts without words share code 0.
    Other columns are ignored. ``doc_id`` is expected to be unique; a repeated one
    gives a row each time.
    """
    codes = runtime.materialize(fingerprints(docs, shingle_words))
    firsts = codes.groupBy("code").agg(F.min("doc_id").alias("first"))
    parts = components(close_links(codes, max_bits))
    named = firsts.join(parts, F.col("code") == F.col("node"), "left").select("code", "first", F.coalesce("component", "code").alias("part"))
    lowest = named.groupBy("part").agg(F.min("first").alias("component_id"))
    named = named.join(lowest, "part").select(F.col("code").alias("named"), "component_id")
    return codes.join(named, F.col("code") == F.col("named")).select("doc_id", "code", "component_id")


def simhash_near_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of near-duplicate documents, over 3-word shingles and at 3 bits or fewer."""
    found = near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
