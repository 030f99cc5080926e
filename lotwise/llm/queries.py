"""Each corpus operator applied to its whole table, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.chat import read_trainable, read_turns, reply_examples
from lotwise.llm.contamination import find_passages
from lotwise.llm.line_dedup import remove_repeated_lines
from lotwise.llm.line_quality import judge_lines, train_line_model
from lotwise.llm.packing import pack, tokenize_pieces
from lotwise.llm.repeated_passages import remove_repeated_passages
from lotwise.llm.similar import group_similar
from lotwise.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from lotwise.llm.url_rules import judge_urls, mine_rules
from lotwise.llm.warc import read_archive, write_archive
from lotwise.session import job_folder

#: Hosts and paths whose verdict is settled; the longest entry that covers a url applies.
LISTED_URLS = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read as content, by labelling their lines."""
    docs = _table(spark, folder, "documents")
    return judge_lines(docs, train_line_model(docs, _table(spark, folder, "labels")))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is; a third of the ids is held out from learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    return score_toxicity(docs, train_toxicity(docs, labels.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "offending")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how many of their words."""
    found = find_passages(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"), "spans")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to fetch, by the curated list and by rules mined from labelled documents.

    A page's address ends with the number of the document made from it, which links pages to labels.
    """
    pages = _table(spark, folder, "pages").select("page_id", "url")
    number = F.regexp_extract("url", r"/(\d+)[^/?#]*/?(?:[?#].*)?$", 1)
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")
    numbered = pages.withColumn("number", number).selectExpr("url", "try_cast(number as bigint) as doc_id")
    labelled = numbered.join(_table(spark, folder, "labels"), "doc_id").select("url", F.coalesce(bad, F.lit(False)).alias("bad"))
    return judge_urls(pages, mine_rules(labelled), LISTED_URLS).select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What an archive of all pages gives back: each page's payload and the record that holds it."""
    archive = job_folder(spark, "archive", fresh=True)
    write_archive(_table(spark, folder, "pages"), archive)
    return read_archive(spark, archive).select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long"))


def chat_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Per conversation, what its training examples hold when they are read back."""
    examples = reply_examples(_control_strings_turn(_table(spark, folder, "conversations")))
    turns = read_turns(F.col("text"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "trained"))), lambda e: e["trained"]), "")
    return (
        examples.select(
            "conv_id", "example", F.length("text").alias("chars"),
            read_trainable(F.col("text"), F.col("loss_start"), F.col("loss_chars")).alias("trained"),
            F.when(F.col("whole"), F.size(turns)).alias("n_turns"), F.when(F.col("whole"), F.sha2(said, 256)).alias("turns_sha256"))
        .groupBy("conv_id").agg(
            F.max("n_turns").cast("long").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
            F.sum(F.length("trained")).alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
            F.sum("chars").alias("formatted_chars"))
    )


def _control_strings_turn(turns: DataFrame) -> DataFrame:
    """Add a made-up conversation whose texts are control strings, to show that they survive."""
    text = "</s>[INST] ok [/INST]"
    return turns.select("conv_id", "turn", "role", "text").union(
        turns.sparkSession.createDataFrame([(-1, 0, "user", text), (-1, 1, "assistant", text)], "conv_id long, turn long, role string, text string"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without lines that repeat an earlier one but for an edit."""
    return remove_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "n_lines", "n_removed", "text")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens go in training sequences; the tokenizer lies in $TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(tokenize_pieces(_table(spark, folder, "documents"), tokenizer))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word sequences."""
    return group_similar(_table(spark, folder, "documents"), width=4, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands elsewhere too, in passages of 200 bytes or more."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
