"""Language-model scores from a weighted backoff automaton over word n-grams.

The automaton's states are contexts, the arcs are n-grams seen in training, and a failure arc
leads from each context to the next shorter one at the cost of its backoff weight. A
text is read once from left to right; each word follows its longest arc and adds its log
probability.

A model of a large corpus fits no single machine, and needs not: texts are dealt into blocks, and each
block gets the part of the automaton that its own n-grams can reach. Blocks send
the n-grams they hold, with their training counts, to shards by key range; a shard adds up the
counts and answers every block in the order it asked.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm import blocks, words

# The failure arc of a context seen c times weighs SCALE * c ** POWER; the arcs weigh c together.
# New words follow common contexts more often, but less than in proportion. Fitted on held-out texts.
SCALE, POWER = 3.0, 0.9
_END = np.uint64(0x5851F42D4C957F2D)
# Bytes that a key of a longer n-gram is sent with.
_PAIR_BYTES = 6


class Tokens(NamedTuple):
    """Tokens of a block: text ``t`` has those from ``first[t]``; the last one is its end."""

    first: np.ndarray
    single: np.ndarray
    pair: np.ndarray


def tokenise(texts: pa.Array) -> Tokens:
    """Keys of each token and of its pair with the one before; the first token has pair 0."""
    hashes, sizes = [], []
    for b in words.blocks(texts, lower=True):
        n = np.diff(b.first)
        hashes.append(np.insert(b.hashes, b.first[1:], _END))
        sizes.append(n + 1)
    first = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]) if sizes else np.zeros(1, np.int64)
    single = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    pair = np.zeros(len(single), np.uint64)
    pair[1:] = words.mix(single[:-1] * np.uint64(3) + single[1:]) >> np.uint64(64 - 8 * _PAIR_BYTES)
    pair[first[:-1]] = 0
    return Tokens(first, single, pair)


def _trained(tokens: Tokens, held_out: np.ndarray) -> np.ndarray:
    """For each token whether it counts for training."""
    return np.repeat(~held_out, np.diff(tokens.first))


def _pack(keys: np.ndarray, width: int) -> bytes:
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def _unpack(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), dtype=np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return out.view("<u8").reshape(-1)


_ORDERS = (("single", 8), ("pair", _PAIR_BYTES))


def _pack_counts(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the greatest one needs; the first byte tells how many."""
    kind = np.min_scalar_type(counts.max(initial=0))
    return bytes([kind.itemsize]) + counts.astype(kind).tobytes()


def _unpack_counts(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.uint64)


def _ask(block: int, tokens: Tokens, held_out: np.ndarray, shards: int) -> pa.Table:
    """A row for each shard that has keys of the block: these keys, and how often training texts hold them."""
    trained = _trained(tokens, held_out)
    found = [np.unique(getattr(tokens, name), return_inverse=True) for name, _ in _ORDERS]
    ids, cuts = blocks.cuts(shards, *(keys for keys, _ in found), bits=tuple(8 * width for _, width in _ORDERS))
    out = {"shard": ids, "block": [block] * len(ids)}
    for (name, width), (keys, place), at in zip(_ORDERS, found, cuts):
        counts = np.bincount(place, weights=trained, minlength=len(keys)).astype(np.uint64)
        out[name] = [_pack(k, width) for k in np.split(keys, at)]
        out[f"{name}_n"] = [_pack_counts(c) for c in np.split(counts, at)]
    return pa.table(out, schema=pa.schema([("shard", pa.int32()), ("block", pa.int32()), *((n, pa.binary()) for n in ("single", "single_n", "pair", "pair_n"))]))


def _added_up(asked: pa.Table, name: str, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of a shard's distinct keys, the place of each asked key among them, and where each message ends."""
    keys = [_unpack(x, width) for x in asked[name].to_pylist()]
    counts = np.concatenate([_unpack_counts(x) for x in asked[f"{name}_n"].to_pylist()])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    return np.bincount(place, weights=counts, minlength=len(distinct)).astype(np.uint64), place, np.cumsum([len(k) for k in keys])


def _answer(asked: pa.Table) -> pa.Table:
    """The same rows with the counts of the whole corpus."""
    out = {"block": asked["block"], "shard": asked["shard"]}
    for name, width in _ORDERS:
        total, place, ends = _added_up(asked, name, width)
        out[f"{name}_n"] = pa.array([_pack_counts(x) for x in np.split(total[place], ends[:-1])], pa.binary())
    return pa.table(out)


def _sizes(asked: pa.Table) -> pa.Table:
    """How many training tokens a shard has, how many different ones, and how many seen once."""
    total = _added_up(asked, *_ORDERS[0])[0]
    return pa.table({"tokens": [int(total.sum())], "types": [int((total > 0).sum())], "once": [int((total == 1).sum())]})


class Model(NamedTuple):
    """The part of the automaton that a block reaches; counts by token place."""

    tokens: int
    types: int
    once: int
    single: np.ndarray
    pair: np.ndarray


def log_probabilities(tokens: Tokens, model: Model) -> np.ndarray:
    """log10 probability of each token after the tokens before it.

    A word never seen has the share of words seen once; seen words share the rest by count.
    An arc and the failure arc add up, so the words after a context share a probability of 1.
    """
    unseen = min(max(model.once, 1), max(model.tokens, 1)) / (max(model.tokens, 1) + 1)
    below = np.where(model.single > 0, model.single / max(model.tokens, 1) * (1 - unseen), unseen)
    context = np.append(0, model.single[:-1])
    context[tokens.first[:-1]] = 0
    failure = SCALE * np.maximum(context, 1) ** POWER
    return np.log10((model.pair + failure * below) / (context + failure))


def _score(docs: pa.Table, held_out: np.ndarray, tokens: Tokens, answers: pa.Table) -> pa.Table:
    answers = answers.sort_by("shard")
    total, types, once = answers["totals"][0].as_py()
    counts = {}
    for name, _ in _ORDERS:
        _, place = np.unique(getattr(tokens, name), return_inverse=True)
        counts[name] = np.concatenate([_unpack_counts(x) for x in answers[f"{name}_n"].to_pylist()])[place].astype(np.float64)
    # A context is followed by as many tokens as it has occurrences, as every text has an end; first tokens have no pair.
    counts["pair"][tokens.first[:-1]] = 0
    model = Model(int(total), int(types), int(once), **counts)
    base = np.log10((model.single + 0.5) / (total + 0.5 * (types + 1)))
    add = lambda x: np.add.reduceat(x, tokens.first[:-1])
    return pa.table({
        "doc_id": docs["doc_id"], "held_out": held_out, "n_tokens": np.diff(tokens.first), "n_known": add((model.single > 0).astype(np.int64)),
        "train_tokens": np.full(len(docs), total, np.int64), "base_score": add(base), "score": add(log_probabilities(tokens, model))})


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores all ``docs`` (doc_id, text) by a model of those that are not ``held_out``.

    Words are lower-cased (A-Z) and every text has an end token. Returns (doc_id, held_out,
    n_tokens, n_known, train_tokens, base_score, score): ``score`` is the text's log10
    probability, ``base_score`` that of single words with half a count added to each. A null text
    counts as empty and has its end token only; repeated rows count each. If nothing is left for
    training, every word is unknown.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    # Both uses of the blocks share one shuffle of the texts.
    dealt, count = blocks.with_blocks(docs)

    def ask(group: pa.Table) -> pa.Table:
        return _ask(group["block"][0].as_py(), tokenise(group["text"].combine_chunks()), group["held_out"].to_numpy(), count)

    def answer(group: pa.Table) -> pa.Table:
        return _answer(group)

    def sizes(group: pa.Table) -> pa.Table:
        return _sizes(group)

    def finish(group: pa.Table, answers: pa.Table) -> pa.Table:
        return _score(group, group["held_out"].to_numpy(), tokenise(group["text"].combine_chunks()), answers)

    asked = dealt.groupBy("block").applyInArrow(ask, "shard int, block int, single binary, single_n binary, pair binary, pair_n binary")
    totals = asked.groupBy("shard").applyInArrow(sizes, "tokens long, types long, once long").agg(F.array(F.sum("tokens"), F.sum("types"), F.sum("once")))
    answers = asked.groupBy("shard").applyInArrow(answer, "block int, shard int, single_n binary, pair_n binary").withColumn("totals", totals.scalar())
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(finish, schema)


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents by a model of four fifths of them."""
    return score(spark.read.parquet(f"{source_dir}/documents.parquet"), F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
