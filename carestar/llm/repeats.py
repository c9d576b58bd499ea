"""Substring dedup: removes words of long passages that also start earlier in the corpus.

A passage is judged by its windows of a fixed number of words. Every window holds a minimiser,
so only windows around minimisers that occur more than once can repeat. Blocks of texts ask the
shards for those windows' first place in the corpus, and cut every word that a window with an
earlier place covers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm import blocks, words


def _pieces(text: pa.ChunkedArray):
    """Words of a block's texts with the row of each text."""
    return words.blocks(text.combine_chunks())


def _grams(b: words.Words, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each word on; 0 where they leave the text."""
    grams = words.ngrams(b.hashes, n)
    return np.append(np.where(words.inside(b.first, n), grams | np.uint64(1), np.uint64(0)), np.zeros(min(n - 1, len(b.hashes)), np.uint64))


def _anchor_keys(text: pa.ChunkedArray, window: int, run: int) -> np.ndarray:
    found = [np.zeros(0, np.uint64)]
    for b in _pieces(text):
        grams = _grams(b, run)
        found.append(grams[blocks.anchors(b.first, grams, window - run + 1)])
    return np.concatenate(found)


def _candidates(group: pa.Table, answers: pa.Table, window: int, run: int) -> Iterator[tuple[words.Words, np.ndarray, np.ndarray]]:
    """Texts with the windows around repeated minimisers: their first words and hashes."""
    repeated, used = blocks.marked(_anchor_keys(group["text"], window, run), answers), 0
    for b in _pieces(group["text"]):
        at = blocks.anchors(b.first, _grams(b, run), window - run + 1)
        hot, used = at[repeated[used : used + len(at)]], used + len(at)
        # A window can begin up to window - run words before its minimiser.
        edge = np.zeros(len(b.hashes) + 1, dtype=np.int64)
        np.add.at(edge, np.maximum(hot - (window - run), 0), 1)
        np.add.at(edge, hot + 1, -1)
        grams = _grams(b, window)
        start = np.flatnonzero((np.cumsum(edge[:-1]) > 0) & (grams > 0))
        yield b, start, grams[start]


def _windows(group: pa.Table, found: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, doc_id and first word within the text of all candidates."""
    ids, out = pc.fill_null(group["doc_id"], np.iinfo(np.int64).max).to_numpy(), [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for b, start, keys in found:
        text = np.searchsorted(b.first, start, side="right") - 1
        out.append((keys, ids[b.row + text], start - b.first[text]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _firsts(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, each with the least (doc_id, start) that it has."""
    order = np.lexsort((starts, docs, keys))
    keys = keys[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[new], docs[order][new], starts[order][new]


def remove_repeats(docs: DataFrame, window: int = 20, run: int = 8) -> DataFrame:
    """``docs`` (doc_id, text) without repeated passages: (doc_id, n_words, n_removed, kept).

    A word goes if any ``window`` consecutive words around it also start earlier: in a document with a
    smaller doc_id, or further up in the same one. All is judged on the input. ``kept`` has the
    other words joined by single spaces. Null and empty texts have no words; of repeated rows
    with one doc_id, equal places count as the same one, so neither removes the other. Rows without a
    doc_id come last and count as one document. ``run`` is the
    length of the minimisers and changes only the speed.
    """
    return _judged(docs, window, run, 1, _cut, "doc_id long, n_words long, n_removed long, kept string")


def repeated_spans(docs: DataFrame, window: int, run: int = 16) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that have another copy: (doc_id, start, stop, later).

    ``later``: whether a copy starts earlier, in a document with a smaller doc_id or in the same one. Of other
    passages, only those are returned that come again in their own document. Copies in
    one document don't overlap. ``start`` and ``stop`` count words; doc_id must not be null.
    """
    return _judged(docs, window, run, window, _spans, "doc_id long, start int, stop int, later boolean")


def _judged(docs: DataFrame, window: int, run: int, apart: int, finish: Callable[[pa.Table, list, np.ndarray, int], pa.Table], schema: str) -> DataFrame:
    """What ``finish`` makes of each block and its windows, marked where they have an earlier place.

    In the same document, that place is ``apart`` words before at least.
    """
    dealt, count = blocks.with_blocks(docs.select("doc_id", "text"))
    repeated = blocks.repeated_keys(dealt, count, lambda group: _anchor_keys(group["text"], window, run))

    def ask(group: pa.Table, answers: pa.Table) -> pa.Table:
        keys, doc, start = _firsts(*_windows(group, _candidates(group, answers, window, run)))
        ids, (at,) = blocks.cuts(count, keys)
        columns = {n: blocks.packed(x, at) for n, x in (("keys", keys), ("doc", doc), ("start", start.astype("<i4")))}
        # The shards hand the marks of minimisers back in the same order; each carries an equal part.
        marks = np.frombuffer(b"".join(answers.sort_by("shard")["repeated"].to_pylist()), np.uint8)
        marks = pa.array([part.tobytes() for part in np.array_split(marks, len(ids))], pa.binary())
        return pa.table({"block": pa.array([group["block"][0].as_py()] * len(ids), pa.int32()), "shard": ids, "repeated": marks, **columns})

    def answer(group: pa.Table) -> pa.Table:
        keys = blocks.unpacked(group["keys"], "<u8")
        every = np.concatenate(keys)
        distinct, doc, start = _firsts(every, *(np.concatenate(blocks.unpacked(group[n], t)) for n, t in (("doc", "<i8"), ("start", "<i4"))))
        place, at = np.searchsorted(distinct, every), np.cumsum([len(k) for k in keys])[:-1]
        return pa.table({"block": group["block"], "shard": group["shard"], "repeated": group["repeated"],
                         "doc": blocks.packed(doc[place], at), "start": blocks.packed(start[place], at)})

    def cut(group: pa.Table, answers: pa.Table) -> pa.Table:
        answers, found = answers.sort_by("shard"), list(_candidates(group, answers, window, run))
        keys, doc, start = _windows(group, found)
        first_doc, first_start = (np.concatenate(blocks.unpacked(answers[n], t)) for n, t in (("doc", "<i8"), ("start", "<i4")))
        place = np.unique(keys, return_inverse=True)[1]
        later = (first_doc[place] < doc) | (first_doc[place] == doc) & (first_start[place] + apart <= start)
        return finish(group, found, later, window)

    asked = dealt.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(ask, "block int, shard int, repeated binary, keys binary, doc binary, start binary")
    firsts = asked.groupBy("shard").applyInArrow(answer, "block int, shard int, repeated binary, doc binary, start binary")
    return dealt.groupBy("block").cogroup(firsts.groupBy("block")).applyInArrow(cut, schema)


def _cut(group: pa.Table, found: list, later: np.ndarray, window: int) -> pa.Table:
    """The texts without the words under the windows marked ``later``."""
    texts, total, gone, kept, used = group["text"].to_pylist(), [], [], [], 0
    for b, start, _ in found:
        begin, used = start[later[used : used + len(start)]], used + len(start)
        edge = np.zeros(len(b.hashes) + 1, dtype=np.int64)
        np.add.at(edge, begin, 1)
        np.add.at(edge, begin + window, -1)
        stays = np.cumsum(edge[:-1]) == 0
        for t, (lo, hi) in enumerate(zip(b.first, b.first[1:])):
            parts, own = (texts[b.row + t] or "").encode().split(), stays[lo:hi]
            total.append(hi - lo)
            gone.append(int(hi - lo - own.sum()))
            kept.append(b" ".join(compress(parts, own) if gone[-1] else parts).decode())
    return pa.table({"doc_id": group["doc_id"], "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(gone, pa.int64()), "kept": kept})


def _spans(group: pa.Table, found: list, later: np.ndarray, window: int) -> pa.Table:
    """Windows marked ``later``, and those that come again in their text; touching ones as one."""
    ids, used, out = group["doc_id"].to_numpy(), 0, [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, bool),)]
    for b, start, keys in found:
        text = np.searchsorted(b.first, start, side="right") - 1
        for marked, mark in ((later[used : used + len(start)], True), (_come_again(keys, text, start, window), False)):
            at, of = start[marked], text[marked]
            new = np.append(True, (np.diff(at) > window) | (np.diff(of) > 0))[: len(at)]
            low, high = at[new], at[np.append(new[1:], True)[: len(at)]] + window
            base = b.first[of[new]]
            out.append((ids[b.row + of[new]], low - base, high - base, np.full(len(low), mark)))
        used += len(start)
    doc_id, low, high, mark = (np.concatenate(x) for x in zip(*out))
    return pa.table({"doc_id": doc_id, "start": low.astype(np.int32), "stop": high.astype(np.int32), "later": mark})


def _come_again(keys: np.ndarray, text: np.ndarray, start: np.ndarray, window: int) -> np.ndarray:
    """Whether the same window stands elsewhere in the same text without overlap."""
    if not len(keys):
        return np.zeros(0, bool)
    order = np.lexsort((keys, text))
    new = np.append(True, (np.diff(keys[order]) != 0) | (np.diff(text[order]) != 0))
    begin = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    low, high = np.minimum.reduceat(start[order], begin)[group], np.maximum.reduceat(start[order], begin)[group]
    out = np.zeros(len(keys), bool)
    out[order] = (start[order] - low >= window) | (high - start[order] >= window)
    return out


def substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words, removed words and a digest of what is left of every document, for passages of 20 words or more."""
    found = remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"), window=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
