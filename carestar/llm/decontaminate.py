"""Benchmark decontamination by size-partitioned MinHash containment search.

A short test item hides in a small part of a long document, where the MinHash of the whole
document says nothing about it. So the items are partitioned by size, and for each
partition the documents are cut into overlapping windows of twice its largest item: any run
of words as long as an item lies whole in one window. An item and a window that share
the minimum of any of the hash functions make a candidate, which is then verified by exact
containment of the item's shingles in the whole document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm import words

# Enough that an item contained at 0.8 shares none of the minima with its window once in a million times.
HASHES = 64
# Items that are searched for in one pass over the documents.
ITEMS_PER_PASS = 20_000

_FACTORS = np.random.RandomState(5).randint(1, 2**31, HASHES).astype(np.uint32) * np.uint32(2) + np.uint32(1)


class Partition(NamedTuple):
    """Items of ``size`` / 2 to ``size`` shingles: for each hash function the sorted minima and their items."""

    size: int
    minima: np.ndarray
    items: np.ndarray
    seen: np.ndarray


class Index(NamedTuple):
    """``shingles[i]``: the distinct shingle hashes of item number i."""

    ids: list
    shingles: list[np.ndarray]
    partitions: list[Partition]


def _permuted(hashes: np.ndarray, k: int) -> np.ndarray:
    x = hashes * _FACTORS[k]
    return x ^ (x >> np.uint32(15))


def _short(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def build_index(ids: list, texts: list[str | None], shingle_words: int) -> Index:
    """Index of test items. Items with fewer words than a shingle have none and are never found."""
    shingles = [np.zeros(0, np.uint64)] * len(ids)
    for b in words.blocks(pa.array(texts, pa.string()), lower=True):
        grams, ok = words.ngrams(b.hashes, shingle_words), words.inside(b.first, shingle_words)
        for t, (lo, hi) in enumerate(zip(b.first, b.first[1:])):
            shingles[b.row + t] = np.unique(grams[lo:hi][ok[lo:hi]])
    sizes = np.array([len(s) for s in shingles], dtype=np.int64)
    partitions = []
    low = 1
    while low <= sizes.max(initial=0):
        inside = np.flatnonzero((sizes >= low) & (sizes < 2 * low))
        if len(inside):
            minima = np.array([[_permuted(_short(shingles[i]), k).min() for i in inside] for k in range(HASHES)], dtype=np.uint32)
            order = np.argsort(minima, axis=1)
            minima = np.take_along_axis(minima, order, 1)
            seen = np.zeros((HASHES, 1 << 16), dtype=bool)
            seen[np.arange(HASHES)[:, None], minima & np.uint32(0xFFFF)] = True
            partitions.append(Partition(max(2 * low - 1, 4), minima, inside[order], seen))
        low *= 2
    return Index(ids, shingles, partitions)


def _candidates(index: Index, hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Pairs (text, item) of which a window and the item share a minimum.

    ``hashes`` are shingles of consecutive texts, ``text`` is the number of each one's text.
    """
    pairs = []
    for p in index.partitions:
        # Half windows never cross texts; the second half of a window is the next one of the same text.
        begins = np.flatnonzero(np.diff(text, prepend=-1))
        run = np.arange(len(text)) - np.repeat(begins, np.diff(np.append(begins, len(text))))
        at = np.flatnonzero(run % p.size == 0)
        of = text[at]
        joined = np.append(of[1:] == of[:-1], False)
        for k in range(HASHES):
            half = np.minimum.reduceat(_permuted(hashes, k), at)
            low = np.where(joined, np.minimum(half, np.append(half[1:], np.uint32(0))), half)
            hit = np.flatnonzero(p.seen[k][low & np.uint32(0xFFFF)])
            first, last = (np.searchsorted(p.minima[k], low[hit], side) for side in ("left", "right"))
            for h, i, j in zip(hit[first < last], first[first < last], last[first < last]):
                pairs += [(of[h], item) for item in p.items[k][i:j]]
    return np.unique(np.array(pairs, dtype=np.int64).reshape(-1, 2), axis=0)


def _indexes(items: DataFrame, shingle_words: int) -> Iterator[Broadcast]:
    """Indexes of all items, each over ``ITEMS_PER_PASS`` of them at most."""
    spark, part = items.sparkSession, []
    send = lambda rows: spark.sparkContext.broadcast(build_index([r.item_id for r in rows], [r.text for r in rows], shingle_words))
    for row in items.select(F.col("item_id").cast("long").alias("item_id"), "text").toLocalIterator():
        part.append(row)
        if len(part) == ITEMS_PER_PASS:
            yield send(part)
            part = []
    yield send(part)


def contained_items(docs: DataFrame, items: DataFrame, shingle_words: int = 5, min_containment: float = 0.8) -> DataFrame:
    """Test items found in documents: (doc_id, item_id, n_shingles, n_shared, containment).

    An item of ``items`` (item_id, text) is found in a document of ``docs`` (doc_id, text) that holds
    at least ``min_containment`` of the item's distinct shingles of lower-cased (A-Z) words, close
    together. Null and short texts are never found and hold nothing; repeated
    rows each give theirs. Items are taken in passes of ``ITEMS_PER_PASS``, so their number has no limit.
    """

    def search(index: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for b in words.blocks(batch["text"], lower=True):
                    yield _matches(index.value, b, batch["doc_id"], shingle_words, min_containment)

        return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, item_id long, n_shingles int, n_shared int")

    found = reduce(DataFrame.union, map(search, _indexes(items, shingle_words)))
    return found.withColumn("containment", F.col("n_shared") / F.col("n_shingles"))


def drop_contaminated(docs: DataFrame, items: DataFrame, shingle_words: int = 5, min_containment: float = 0.8) -> DataFrame:
    """``docs`` without the documents in which ``contained_items`` finds an item; nothing is shuffled."""

    def keep(index: Broadcast, docs: DataFrame) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean, rows = np.ones(len(batch), dtype=bool), pa.array(range(len(batch)), pa.int64())
                for b in words.blocks(batch["text"], lower=True):
                    clean[_matches(index.value, b, rows, shingle_words, min_containment)["doc_id"].to_numpy()] = False
                yield batch.filter(pa.array(clean))

        return docs.mapInArrow(run, docs.schema)

    return reduce(lambda left, index: keep(index, left), _indexes(items, shingle_words), docs)


def _matches(index: Index, b: words.Words, doc_ids: pa.Array, shingle_words: int, min_containment: float) -> pa.RecordBatch:
    grams, ok = words.ngrams(b.hashes, shingle_words), words.inside(b.first, shingle_words)
    text = b.text_of_word()[: len(grams)][ok]
    out = []
    pairs = _candidates(index, _short(grams[ok]), text) if len(text) else np.zeros((0, 2), np.int64)
    for t in np.unique(pairs[:, 0]):
        own = np.unique(grams[b.first[t] : b.first[t + 1]][ok[b.first[t] : b.first[t + 1]]])
        for item in pairs[pairs[:, 0] == t, 1]:
            want = index.shingles[item]
            place = np.minimum(np.searchsorted(own, want), len(own) - 1)
            shared = int((own[place] == want).sum())
            if shared >= min_containment * len(want):
                out.append((doc_ids[b.row + int(t)].as_py(), index.ids[item], len(want), shared))
    columns = list(zip(*out)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], ["doc_id", "item_id", "n_shingles", "n_shared"])


def benchmark_decontamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items contained in documents, at 0.8 of their 5-word shingles or more."""
    read = lambda name: spark.read.parquet(f"{source_dir}/{name}.parquet")
    return contained_items(read("documents"), read("benchmark"), shingle_words=5, min_containment=0.8)
