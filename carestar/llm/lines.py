"""Boilerplate lines, found as recurring templates of a fixed-depth token tree.

A line's leaf in the tree is given by its number of words and its leading words. Words with
digits are variable fields. So that other fields may vary too, a long line also belongs to two
wider templates of its leaf, which leave one half of the remaining words open. Lines whose
template recurs across documents are dropped.

Near copies of a document repeat its lines too. So documents are grouped by what they have beside recurring
lines, and boilerplate must stand in several groups: the rest of a copied text is the same but for some
words. It must also stand there in the same run of recurring lines, as a notice does; where copies
have other lines changed, their runs differ.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar import runtime
from carestar.llm import components, words

LEADING_WORDS = 3
# A template with an open half keeps this many words at least.
FIXED_WORDS = 6
# Near copies are found by runs of this many words, hashed into so many bins, and agree in this share of them.
SHINGLE, BINS, ALIKE = 2, 64, 0.45
SALTS = 16
_NONE = np.uint64(2**64 - 1)
_DIGIT = re.compile(rb"[0-9]")
_LETTER = re.compile(rb"[A-Za-z\x80-\xff]")


def templates(line: bytes) -> list[int]:
    """Keys of the templates that a line belongs to, the narrowest first.

    Blank lines have none. Numbers alone tell nothing, so a template with variable fields also has a word.
    """
    parts = line.split()
    if not parts:
        return []
    n = len(parts)
    half = (n + LEADING_WORDS) // 2
    forms = [b" ".join]
    if half >= FIXED_WORDS:
        forms += [lambda p: b" ".join(p[:half]) + b" \x01", lambda p: b" ".join(p[:LEADING_WORDS]) + b" \x01 " + b" ".join(p[half:])]
    if _DIGIT.search(line):
        parts = [b"\x00" if _DIGIT.search(p) else p for p in parts]
        texts = [t for f in forms if _LETTER.search(t := f(parts)) or b"\x00" not in t]
    else:
        texts = [f(parts) for f in forms]
    return [xxhash.xxh64_intdigest(t, n) - (1 << 63) for t in texts]


def _lines(docs: DataFrame) -> DataFrame:
    """All lines with a template: (doc_id, text_key, line, place, templates). ``place`` counts these lines alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            texts = pc.fill_null(batch["text"].cast(pa.large_binary()), b"")
            for doc_id, text in zip(batch["doc_id"].to_pylist(), texts):
                text = text.as_py()
                of = _text_key(text)
                found = [(k, keys) for k, part in enumerate(text.split(b"\n")) if (keys := templates(part))]
                rows += [(doc_id, of, k, place, keys) for place, (k, keys) in enumerate(found)]
                if len(rows) > 50_000:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "text_key", "line", "place", "templates"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64())]
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, text_key long, line int, place int, templates array<long>")


def _text_key(text: bytes) -> int:
    """The number that Spark's xxhash64 gives for the text."""
    key = xxhash.xxh64_intdigest(text, 42)
    return key - (1 << 64) if key >> 63 else key


def _with(hits: DataFrame, templates: DataFrame) -> DataFrame:
    """Rows of ``hits`` whose template is in ``templates``; the commonest templates are split over several tasks."""
    salted = hits.withColumn("salt", F.pmod("text_key", F.lit(SALTS)).cast("int"))
    return salted.join(templates.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))), ["template", "salt"]).drop("salt")


def _recurring(lines: DataFrame, min_documents: int) -> DataFrame:
    """Lines whose template stands in ``min_documents`` different texts: (doc_id, text_key, line, template, run, whole).

    ``run`` stands for the recurring lines around it, and ``whole`` says that the template leaves no half of the line open.
    """
    texts = lines.select(F.explode("templates").alias("template"), "text_key").distinct()
    often = texts.groupBy("template").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents)
    hits = _with(lines.select("doc_id", "text_key", "line", "place", F.posexplode("templates").alias("width", "template")), often)
    found = hits.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("place", "n", "template", "width", "line")).alias("hits"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, of, own in zip(*(batch[c].to_pylist() for c in ("doc_id", "text_key", "hits"))):
                own = [tuple(h.values()) for h in own]
                run = runs(own)
                rows += [(doc_id, of, line, template, run[place], width == 0) for place, _, template, width, line in own]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "text_key", "line", "template", "run", "whole"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.bool_()]
    return found.mapInArrow(run, "doc_id long, text_key long, line int, template long, run long, whole boolean")


def runs(hits: list[tuple]) -> dict[int, int]:
    """For the place of each recurring line a number for the run that it stands in, from (place, texts with the template, template, ...).

    Lines of a run are told apart by their commonest template.
    """
    commonest: dict[int, tuple] = {}
    for place, *template in hits:
        commonest[place] = max(commonest.get(place, (0, 0)), tuple(template[:2]))
    out, run = {}, []
    for place in sorted(commonest):
        run.append(place)
        if place + 1 not in commonest:
            # Python hashes whole numbers alike in every process.
            out |= dict.fromkeys(run, hash(tuple(commonest[p][1] for p in run)))
            run = []
    return out


def sketches(texts: pa.Array) -> np.ndarray:
    """For each text the least hash of its pairs of words in each of 64 bins, and the line where that pair begins.

    The hash is in the upper half of each number. Bins without a pair have the greatest number.
    """
    out = np.full((len(texts), BINS), _NONE)
    edges = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)))
    for b in words.blocks(texts):
        grams = words.ngrams(b.hashes, SHINGLE)
        at = np.flatnonzero(words.inside(b.first, SHINGLE))
        text = np.searchsorted(b.first, at, side="right") - 1
        # Line breaks before a word, less those before its text.
        breaks = np.append(0, np.cumsum(b.data == 10))
        line = breaks[b.starts[at]] - breaks[edges[b.row + text] - edges[b.row]]
        value = (grams[at] >> np.uint64(32) << np.uint64(32)) | line.astype(np.uint64)
        np.minimum.at(out, (b.row + text, (grams[at] % np.uint64(BINS)).astype(np.int64)), value)
    return out


def own_bins(sketch: np.ndarray, recurring: list[int]) -> bytes:
    """Two bytes for each bin of a text: 0 without a pair of words, 1 where that is in a recurring line, else of its hash."""
    found = np.where(np.isin(sketch & np.uint64(0xFFFFFFFF), np.array(recurring, dtype=np.uint64)), 1, (sketch >> np.uint64(32)).astype(np.uint16) | 2)
    return np.where(sketch == _NONE, 0, found).astype(np.uint16).tobytes()


def alike(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Whether texts agree in so many bins, recurring lines left out, that most of their words must be the same."""
    a, b = (np.frombuffer(b"".join(x), np.uint16).reshape(-1, BINS) for x in (a, b))
    filled = (a != 1) & (b != 1) & ((a | b) > 0)
    return ((a == b) & filled).sum(1) >= ALIKE * np.maximum(filled.sum(1), 1)


def _groups(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Groups of near copies among the texts with recurring lines: (node, component), keys of texts."""
    recurring = hits.groupBy("text_key").agg(F.collect_set(F.when(F.col("whole"), F.col("line"))).alias("lines"))
    texts = docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), "text")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["text_key"], pa.array([row.tobytes() for row in sketches(batch["text"])], pa.binary())], ["text_key", "sketch"])

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = [own_bins(np.frombuffer(s, np.uint64), lines) for s, lines in zip(batch["sketch"].to_pylist(), batch["lines"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["text_key"], pa.array(bins, pa.binary())], ["text_key", "bins"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                same = alike(batch["a_bins"].to_pylist(), batch["b_bins"].to_pylist())
                yield batch.select(["a", "b"]).filter(pa.array(same))

    sketched = texts.mapInArrow(sketch, "text_key long, sketch binary").join(recurring, "text_key")
    bins = runtime.materialize(sketched.mapInArrow(reduce, "text_key long, bins binary").dropDuplicates(["text_key"]))
    # Texts that agree in four neighbouring bins are compared, each with the first of them.
    places = F.sequence(F.lit(0), F.lit(BINS // 4 - 1))
    keys = bins.select("text_key", F.explode(F.transform(places, lambda k: F.struct(k.alias("k"), F.substring(F.col("bins"), k * 8 + 1, F.lit(8)).alias("four")))).alias("key"))
    keys = keys.where(F.col("key.four") != F.lit(bytes(8)))
    first = keys.groupBy("key").agg(F.min("text_key").alias("b"), F.count("*").alias("n")).where("n > 1")
    pairs = keys.join(first, "key").select(F.col("text_key").alias("a"), "b").where("a <> b").distinct()
    for end in ("a", "b"):
        pairs = pairs.join(bins.select(F.col("text_key").alias(end), F.col("bins").alias(f"{end}_bins")), end)
    return components.components(pairs.mapInArrow(verify, "a long, b long"))


def drop_boilerplate(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """``docs`` (doc_id, text, ...) without the lines whose template recurs across documents.

    The other lines, blank ones included, keep their order and text. Adds ``n_lines`` and
    ``n_dropped``, which replace input columns of these names. A null text stays null and has
    no lines; an empty one has one. Repeated rows are treated alike. Near copies of a document count once: a line
    goes only if ``min_documents`` documents have its template in the same run of such lines and are not copies of each other.
    """
    hits = runtime.materialize(_recurring(runtime.materialize(_lines(docs)), min_documents))
    groups = _groups(docs, hits)
    grouped = hits.select("template", "run", "text_key").distinct().join(groups, F.col("text_key") == F.col("node"), "left")
    counts = grouped.select("template", "run", F.coalesce("component", "text_key").alias("origin")).distinct().groupBy("template", "run").agg(F.count("*").alias("n"))
    drops = _with(hits, counts.where(F.col("n") >= min_documents).select("template").distinct()).groupBy(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text")).agg(F.collect_set("line").alias("drops"))
    kept = docs.select(*[docs[c] for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")])
    # A repeated doc_id may stand for different texts.
    joined = kept.join(drops, kept["doc_id"].eqNullSafe(drops["of_doc"]) & (F.xxhash64(kept["text"]) == drops["of_text"]), "left")
    return _without(joined.select(F.struct(*[kept[c] for c in kept.columns]).alias("doc"), drops["drops"]))


def _without(joined: DataFrame) -> DataFrame:
    """The columns of ``doc`` with its text cut by the lines numbered in ``drops``."""
    columns = joined.schema["doc"].dataType.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, total, gone, docs = [], [], [], dict(zip(columns, batch["doc"].flatten()))
            for text, drops in zip(docs["text"].to_pylist(), batch["drops"].to_pylist()):
                parts = [] if text is None else text.split("\n")
                out = set(drops) if drops else ()
                texts.append("\n".join(p for k, p in enumerate(parts) if k not in out) if out else text)
                total.append(len(parts))
                gone.append(len(out))
            docs["text"] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*docs.values(), pa.array(total, pa.int32()), pa.array(gone, pa.int32())], [*columns, "n_lines", "n_dropped"])

    added = [T.StructField("n_lines", T.IntegerType()), T.StructField("n_dropped", T.IntegerType())]
    return joined.mapInArrow(run, T.StructType([*joined.schema["doc"].dataType.fields, *added]))


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, dropped lines and a digest of what stays of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return drop_boilerplate(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
