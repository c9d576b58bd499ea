"""Long passages with several copies, found with a sparse suffix array.

Only suffixes at minimisers are kept: positions that the words around them select, so equal
passages keep equal positions. Sorting the suffixes puts those with the longest common beginning side
by side. Neighbours are compared and their match is extended to the right and to the left.

The sort is split by range over all suffixes, with doc_id and position as last keys, so that a
passage that very many documents share is spread over tasks.

Copies within one document, and which copy of a passage comes first, are found by the hashes of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carestar import runtime
from carestar.llm import blocks, repeats, words

RUN = 16
_SUFFIX = "doc_id long, at int, right binary, left binary"


def _grams(b: words.Words) -> np.ndarray:
    grams = words.ngrams(b.hashes, RUN)
    return np.append(np.where(words.inside(b.first, RUN), grams | np.uint64(1), np.uint64(0)), np.zeros(min(RUN - 1, len(b.hashes)), np.uint64))


def _suffixes(text: pa.ChunkedArray, min_words: int) -> Iterator[tuple[words.Words, np.ndarray, np.ndarray]]:
    """Texts with the places of their minimisers and the hashes there."""
    for b in words.blocks(text.combine_chunks()):
        grams = _grams(b)
        at = blocks.anchors(b.first, grams, min_words - RUN + 1)
        # Where one word goes on and on, every place is a minimiser; some of them do.
        same = np.append(False, grams[1:] == grams[:-1])
        at = at[~same[at] | (at % RUN == 0)]
        yield b, at, grams[at]


def _context(b: words.Words, at: np.ndarray, width: int, step: int) -> np.ndarray:
    """Short hashes of ``width`` words from each place on, or before it, 0 beyond the text's ends."""
    text = np.searchsorted(b.first, at, side="right") - 1
    place = at[:, None] + (np.arange(width) if step > 0 else -1 - np.arange(width))
    inside = (place >= b.first[text][:, None]) & (place < b.first[text + 1][:, None])
    short = (b.hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    return np.where(inside, short[np.clip(place, 0, max(len(short) - 1, 0))], np.uint32(0)).astype(">u4")


def _binary(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1] * 4
    return pa.array(np.frombuffer(rows.tobytes(), dtype=f"V{width}").tolist() if len(rows) else [], pa.binary())


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of leading words that are equal, row by row."""
    differ = (a != b) | (a == 0)
    return np.where(differ.any(1), differ.argmax(1), a.shape[1])


def _neighbours(order: np.ndarray, doc: np.ndarray, right: np.ndarray, left: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows with how far they match, after and before, the nearest row of another document on each side in ``order``."""
    own = doc[order]
    begin = np.flatnonzero(np.append(True, own[1:] != own[:-1])[: len(own)])
    run = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(own))))
    for other in (begin[run] - 1, np.append(begin[1:], len(own))[run]):
        i = np.flatnonzero((other >= 0) & (other < len(own)))
        row, near = order[i], order[other[i]]
        yield row, _common(right[row], right[near]), _common(left[row], left[near])


def compare_suffixes(doc: np.ndarray, at: np.ndarray, right: np.ndarray, left: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(doc_id, start, stop) of matches between sorted suffixes of different documents.

    The neighbour with the longest match to the right may have a short one to the left. So among
    suffixes that agree on their next ``n`` words, for every ``n`` that could matter, those with the
    most similar words before them are compared as well.
    """
    found, rows = [(doc[:0], at[:0], at[:0])], np.arange(len(doc))
    most_after, most_before, reached = (np.zeros(len(doc), dtype=np.int64) for _ in range(3))

    def look(order: np.ndarray) -> None:
        for row, after, before in _neighbours(order, doc, right, left):
            long = after + before >= min_words
            found.append((doc[row][long], (at[row] - before)[long], (at[row] + after)[long]))
            most_after[row] = np.maximum(most_after[row], after)
            most_before[row] = np.maximum(most_before[row], before)
            reached[row[long]] = np.maximum(reached[row[long]], before[long])

    if len(doc):
        look(rows)
        equal = np.append(0, _common(right[1:], right[:-1]))
        rank = np.unique(np.frombuffer(left.tobytes(), f"S{left.shape[1] * 4}"), return_inverse=True)[1]
        for n in range(RUN, min_words):
            group = np.cumsum(equal < n)
            want = (reached < most_before) & (most_before + most_after >= min_words) if n > RUN else np.ones(len(doc), bool)
            part = rows[np.isin(group, group[want])]
            if not len(part):
                break
            look(part[np.lexsort((doc[part], rank[part], group[part]))])
    return tuple(np.concatenate(x) for x in zip(*found))


def shared_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that also stand elsewhere: (doc_id, start, stop, stays, cut).

    Elsewhere is in another document, or in the same one without overlap. The first copy by doc_id and place
    stays. ``cut`` lists the parts (start, stop) of a passage that have an earlier copy; ``stays`` is true if there are none.

    ``start`` and ``stop`` count words, split at spaces, tabs and line ends; a passage has ``min_words``
    words or more and is returned for each place that holds it. Touching passages are
    merged. Null, empty and short texts have none. Repeated rows with one doc_id count as one document, rows without one are left out.
    """
    dealt, count = blocks.with_blocks(docs.where("doc_id IS NOT NULL").select("doc_id", "text"))
    repeated = blocks.repeated_keys(dealt, count, lambda g: np.concatenate([np.zeros(0, np.uint64), *(k for _, _, k in _suffixes(g["text"], min_words))]))

    def pick(group: pa.Table, answers: pa.Table) -> pa.Table:
        found, ids = list(_suffixes(group["text"], min_words)), group["doc_id"].to_numpy()
        hot, used, out = blocks.marked(np.concatenate([np.zeros(0, np.uint64), *(k for _, _, k in found)]), answers), 0, []
        for b, at, _ in found:
            at, used = at[hot[used : used + len(at)]], used + len(at)
            text = np.searchsorted(b.first, at, side="right") - 1
            out.append(pa.table([pa.array(ids[b.row + text]), pa.array((at - b.first[text]).astype(np.int32)), _binary(_context(b, at, min_words, 1)), _binary(_context(b, at, min_words, -1))], ["doc_id", "at", "right", "left"]))
        return pa.concat_tables(out)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, schema=pa.schema([("doc_id", pa.int64()), ("at", pa.int32()), ("right", pa.binary()), ("left", pa.binary())]))
        doc, at = rows["doc_id"].to_numpy(), rows["at"].to_numpy()
        right, left = (np.frombuffer(b"".join(rows[n].to_pylist()), ">u4").reshape(-1, min_words) for n in ("right", "left"))
        doc_id, start, stop = compare_suffixes(doc, at, right, left, min_words)
        none = pa.nulls(len(doc_id), pa.binary())
        names = ["doc_id", "start", "stop", "right", "left"]
        yield pa.RecordBatch.from_arrays([pa.array(doc_id), pa.array(start, pa.int32()), pa.array(stop, pa.int32()), none, none], names)
        # The first and the last document's suffixes have neighbours in other tasks.
        edge = rows.filter(pa.array((doc == doc[0]) & (np.cumsum(doc != doc[0]) == 0) | (np.cumsum((doc != doc[-1])[::-1])[::-1] == 0))) if len(doc) else rows
        for part in edge.combine_chunks().to_batches():
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["at"], pa.nulls(len(part), pa.int32()), part["right"], part["left"]], names)

    order, schema = ["right", "doc_id", "at"], "doc_id long, start int, stop int, right binary, left binary"
    # Not stored, as the suffixes are larger than the texts; finding the ranges runs ``pick`` twice.
    suffixes = dealt.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(pick, _SUFFIX)
    matches = runtime.materialize(suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, schema))
    edges = matches.where("right IS NOT NULL").select("doc_id", F.col("start").alias("at"), "right", "left")
    across = edges.repartition(1).sortWithinPartitions(*order).mapInArrow(compare, schema)
    shared = matches.union(across).where("stop IS NOT NULL").select("doc_id", "start", "stop", F.lit(False).alias("later"))
    copies = repeats.repeated_spans(docs.where("doc_id IS NOT NULL"), min_words, RUN)
    return _merged(shared.union(copies).distinct())


def _merged(spans: DataFrame) -> DataFrame:
    """Spans of each document, those that touch as one, with the ``later`` ones among them as ``cut``."""
    before = Window.partitionBy("doc_id").orderBy("start", "stop")
    new = F.coalesce(F.col("start") > F.max("stop").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    numbered = spans.withColumn("new", new.cast("int")).withColumn("part", F.sum("new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    cut = F.sort_array(F.collect_list(F.when(F.col("later"), F.struct("start", "stop")))).alias("cut")
    merged = numbered.groupBy("doc_id", "part").agg(F.min("start").alias("start"), F.max("stop").alias("stop"), cut)
    return merged.select("doc_id", "start", "stop", (F.size("cut") == 0).alias("stays"), "cut")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words or more that stand in more than one place, and which copies stay."""
    return shared_passages(spark.read.parquet(f"{source_dir}/documents.parquet"), min_words=50)
