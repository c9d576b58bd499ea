"""Quality classifier: logistic regression over hashed word n-grams.

Features are n-grams of words and of word shapes (case, last character, whether the word
repeats the one before), hashed into a fixed number of buckets. Weights are learned with
follow-the-regularised-leader updates, one document after the other; a text's score is
the sparse dot product of its n-gram frequencies with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.llm import words

BUCKET_BITS = 18
# Documents that the model is fitted on at most (about; a hash picks them).
MAX_TRAINING_DOCUMENTS = 10_000

_KIND = np.zeros(256, dtype=np.uint64)
_KIND[33:127] = np.arange(33, 127)
_KIND[48:58] = 1
_KIND[65:91] = 2
_KIND[97:123] = 3
_KIND[128:] = 4


class Model(NamedTuple):
    """``weights`` by bucket, the last one being the bias."""

    weights: np.ndarray


def _buckets(b: words.Words) -> np.ndarray:
    """Buckets of the n-grams that end in each word, one row for each kind of n-gram."""
    begin = np.zeros(len(b.hashes), dtype=bool)
    begin[b.first[:-1][b.first[:-1] < len(begin)]] = True
    before = np.where(begin, np.uint64(0), np.roll(b.hashes, 1))
    second = np.where(b.ends - b.starts > 1, _KIND[b.data[np.minimum(b.starts + 1, len(b.data) - 1)]], np.uint64(0))
    shape = ((_KIND[b.data[b.starts]] * np.uint64(128) + second) * np.uint64(128) + _KIND[b.data[b.ends - 1]]) * np.uint64(2)
    shape += (before == b.hashes).astype(np.uint64) + np.uint64(1)
    shape_before = np.where(begin, np.uint64(0), np.roll(shape, 1))
    kinds = (b.hashes, before * np.uint64(3) + b.hashes, shape, shape_before * np.uint64(1 << 23) + shape)
    return np.stack([words.mix(x + np.uint64(k << 56)) >> np.uint64(64 - BUCKET_BITS) for k, x in enumerate(kinds)]).astype(np.int32)


def _examples(b: words.Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text its place, buckets and frequencies; the bias comes last."""
    table = _buckets(b)
    for t, (lo, hi) in enumerate(zip(b.first, b.first[1:])):
        at, n = np.unique(table[:, lo:hi], return_counts=True)
        yield b.row + t, np.append(at, 1 << BUCKET_BITS).astype(np.int32), np.append(n / max(hi - lo, 1), 1).astype(np.float32)


def ftrl(examples: list[tuple[int, np.ndarray, np.ndarray]], alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1, epochs: int = 3) -> np.ndarray:
    """Weights after follow-the-regularised-leader updates over (label, buckets, values)."""
    z, n = np.zeros((1 << BUCKET_BITS) + 1), np.zeros((1 << BUCKET_BITS) + 1)
    solve = lambda z, n: np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))
    for _ in range(epochs):
        for label, at, x in examples:
            w = solve(z[at], n[at])
            g = (_logistic(w @ x) - label) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return solve(z, n).astype(np.float32)


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS, seed: int = 3) -> Model:
    """Learn from the documents of ``docs`` (doc_id, text) that ``labels`` (doc_id, label) marks 0 or 1.

    A hash picks about ``max_documents`` labels if there are more; other labels and nulls
    are left out. Only bucketed frequencies of these documents go to the task that learns. Without
    any example all weights are 0 and every score is 0.5.
    """
    labels = labels.where("label IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("label").cast("int").alias("label"))
    share = min(1.0, max_documents / max(labels.count(), 1))
    picked = labels.withColumn("at", F.xxhash64(F.lit(seed), "doc_id")).where(F.col("at") / 2.0**64 + 0.5 < share)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in words.blocks(batch["text"]):
                rows, at, x = zip(*_examples(b))
                part = batch.select(["at", "label"]).slice(b.row, len(rows))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(at, pa.list_(pa.int32())), pa.array(x, pa.list_(pa.float32()))], ["at", "label", "buckets", "values"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [(at, y, i.values.to_numpy(), x.values.to_numpy()) for b in batches for at, y, i, x in zip(b["at"].to_pylist(), b["label"].to_pylist(), b["buckets"], b["values"])]
        weights = ftrl([x[1:] for x in sorted(got, key=lambda x: (x[0], x[1]))])
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], ["weights"])

    known = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("at", "label", "text")
    examples = known.mapInArrow(extract, "at long, label int, buckets array<int>, values array<float>")
    row = examples.repartition(1).mapInArrow(learn, "weights binary").first()
    return Model(np.frombuffer(row.weights, dtype=np.float32) if row else np.zeros((1 << BUCKET_BITS) + 1, np.float32))


def score(docs: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 for each whole ``text``; null counts as empty.

    An input column of the same name is replaced.
    """
    docs = docs.drop(column)
    weights = model.weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for b in words.blocks(batch["text"]):
                sums = np.concatenate([[0.0], np.cumsum(weights[_buckets(b)].sum(0, dtype=np.float64))])
                out.append(_logistic(weights[-1] + (sums[b.first[1:]] - sums[b.first[:-1]]) / np.maximum(np.diff(b.first), 1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *out]))], [*batch.schema.names, column])

    schema = T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())])
    return docs.mapInArrow(run, schema)


def held_out() -> Column:
    """Documents that no label is learned from. Those without a doc_id have no label."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def fit_quality(spark: SparkSession, source_dir: str) -> Model:
    """The model of ``labels.quality`` that the query and the corpus pipeline share."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return fit(spark.read.parquet(f"{source_dir}/documents.parquet"), labels.where(~held_out()))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document and whether it passes at 0.7."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    scored = score(docs, fit_quality(spark, source_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
