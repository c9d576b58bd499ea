"""Corpus pipeline: from raw documents to a training order.

Each stage takes (spark, docs, folder of the tables) and returns documents; ``run`` writes
every stage's result as Parquet and hands it to the next. The first stage numbers the rows, as
a doc_id may be missing or repeated; the last one leaves the numbers out.

All stages keep columns that they don't know, take a null text for an empty one, and return an
empty table for an empty one. Rows without a doc_id and repeated rows are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar import runtime
from carestar.llm import decontaminate, lines, mixture, quality, simhash

# Marks the column of row numbers, whatever its name.
NUMBERS = {"row numbers": True}


def _new_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, which holds once the result is stored."""
    return docs.select("*", F.monotonically_increasing_id().alias(_new_name(docs, "row_number"), metadata=NUMBERS))


def _stored_with_numbers(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs``, stored with numbers if its rows have none yet, and the name of their column."""
    for field in docs.schema:
        if field.metadata == NUMBERS:
            return docs, field.name
    path = runtime.scratch_path(spark, "corpus-rows")
    _numbered(docs).write.parquet(path)
    return _stored_with_numbers(spark, spark.read.parquet(path))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier scores below 0.7."""
    column = _new_name(docs, "quality_score")
    scored = quality.score(docs, quality.fit_quality(spark, sf_dir), column)
    return _numbered(scored.where(F.col(column) >= 0.7).drop(column))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines whose template recurs across documents; ``n_chars`` follows the text."""
    cleaned = lines.drop_boilerplate(docs).drop("n_lines", "n_dropped")
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates: the one with the smallest doc_id, rows without one last."""
    docs, row = _stored_with_numbers(spark, docs)
    found = simhash.near_duplicates(docs.select(F.col(row).alias("doc_id"), "text"), shingle_words=3, max_bits=3)
    ids = docs.select("doc_id", F.col(row).alias("row"))
    groups = ids.join(found.select(F.col("doc_id").alias("row"), "component_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    stays = groups.groupBy("component_id").agg(first).select(F.col("first.row").alias("stays"))
    return docs.join(stays, docs[row] == stays["stays"], "left_semi")


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def order_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A row for each pass over a document, mixed by source weights and sorted by position."""
    docs, row = _stored_with_numbers(spark, docs)
    plan = mixture.plan_mix(docs, mixture.cycling_weights, max_passes=3, key=row)
    return mixture.training_order(docs, plan, key=row).drop(row)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_boilerplate_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated_documents),
    ("source mixing", order_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = runtime.scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs.orderBy("position", "doc_id")
