"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept, and is written to the shared folder
before the next begins, so a failure costs one stage at most. The stages: drop toxic
documents, remove repeated lines, keep one document of each group of near copies, cut out
benchmark passages, pack the rest.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.contamination import find_passages
from lotwise.llm.line_dedup import remove_repeated_lines
from lotwise.llm.packing import pack, tokenize_pieces
from lotwise.llm.similar import group_similar
from lotwise.llm.steps import small_batches, written
from lotwise.llm.toxicity import drop_toxic, train_toxicity
from lotwise.session import job_folder


def _with_new_text(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of the documents, with the length of their changed text."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def _by_row(docs: DataFrame, clean: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a step that tells documents apart by their id, also where rows share an id or have none.

    Such tables get an id for each row first, in the order of the given ids. They are written
    with it, so that retries see the same ids.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return clean(docs)
    # The random number lets rows with one id spread over partitions.
    ordered = docs.withColumnRenamed("doc_id", "_given_id").orderBy(F.asc_nulls_last("_given_id"), F.rand(0))
    rows = written(ordered.withColumn("doc_id", F.monotonically_increasing_id()))
    return clean(rows).drop("doc_id").withColumnRenamed("_given_id", "doc_id").select(docs.columns)


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_toxic(docs, train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return _by_row(docs, lambda rows: _with_new_text(remove_repeated_lines(rows), rows))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group, the document with the smallest id stays."""
    def first_of_each(rows: DataFrame) -> DataFrame:
        copies = group_similar(rows).where("component_id != doc_id").select("doc_id")
        return rows.join(copies, "doc_id", "left_anti").select(rows.columns)

    with small_batches(spark):
        return _by_row(docs, first_of_each)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return _with_new_text(find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), cut=True), docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    with small_batches(spark):
        return pack(tokenize_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = job_folder(spark, "corpus", fresh=True)
    with small_batches(spark):
        for number, (_, stage) in enumerate(STAGES):
            stage(spark, docs, folder).write.parquet(f"{written}/{number}")
            docs = spark.read.parquet(f"{written}/{number}")
    return docs
