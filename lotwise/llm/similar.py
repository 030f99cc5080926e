"""Find documents that share most of their word sequences, and the groups they form.

A set similarity join over n-word shingles. Documents that are similar enough must share
a token (shingle) early in any common order, so each indexes only a prefix of its tokens.
Rare tokens come first and are indexed singly. A document without enough rare ones
extends its prefix into the frequent tokens and indexes those as combinations of two
neighbours, which far fewer documents have in common. Every candidate pair is verified on
the whole sets.

Groups are found without comparing all pairs: each index entry first compares each of
its documents with one other. Documents that are still in different groups are then told apart by
small bitmaps of their tokens, which bound how many they can share; only pairs within the
bound are compared in full.

Defined results: a text with fewer words than a shingle is one token; null, empty and
wordless texts have no tokens and form groups of their own. Rows that repeat an id are one
document with the tokens of the row with most. Rows without an id are returned without a
group. Columns other than the id and the text are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.components import connected_components
from lotwise.llm.steps import brief_shuffles, written
from lotwise.llm.words import SPACED, blocks, hash_strings, mix, split_words, text_column, whole_windows, window_hashes

SHINGLE_WORDS = 5
MIN_PERCENT = 80
#: The commonest tokens that count as frequent, at most; 8 bytes each go to every task.
MAX_FREQUENT = 500_000
#: A token is frequent from this many prefixes on.
MIN_FREQUENT = 6
#: Ids of documents with candidates or of copies, and groups of copies, go to every task up to this many, else they are joined by shuffle.
MAX_BROADCAST_ROWS = 1_000_000
#: Documents under one key are compared in blocks of about this many, each two blocks in a group of their own.
BLOCK_DOCUMENTS = 1000
_BITMAP_BYTES = 128
_KEPT_BYTES = 5  # of each token's hash, to verify pairs


def token_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, ascending."""
    words = split_words(texts, SPACED)
    hashes = hash_strings(words.vocabulary)[words.codes]
    begins = whole_windows(words.first, width)
    tokens = window_hashes(hashes, width)[begins]
    bounds = np.searchsorted(begins, words.first)
    out = []
    for a, z, first, end in zip(bounds[:-1], bounds[1:], words.first[:-1], words.first[1:]):
        if first < end < first + width:
            out.append(window_hashes(hashes[first:end], int(end - first)) ^ np.uint64(end - first))
        else:
            out.append(np.unique(tokens[a:z]))
    return out


def max_missing(n: int, percent: int) -> int:
    """How many of n tokens a similar document may lack."""
    return n - -(-percent * n // 100)


def prefix_keys(tokens: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Index keys of a token set, such that similar but different sets share one."""
    missing = max_missing(len(tokens), percent)
    place = np.searchsorted(frequent, tokens)
    common = np.zeros(len(tokens), bool)
    inside = place < len(frequent)
    common[inside] = frequent[place[inside]] == tokens[inside]
    rare = tokens[~common]
    if len(rare) > missing:
        return rare[: missing + 1]
    # No rare token need be shared. Each token that one set lacks parts two neighbours at most,
    # so among this many frequent tokens two neighbours are the same in both sets.
    parted = (100 - percent) * len(tokens) // percent
    often = tokens[common][: parted + 2 + missing - len(rare)]
    return np.concatenate((rare, mix(often[:-1] * np.uint64(3) + often[1:])))


def _id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def summarize(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """One row for each document (its token count and a fingerprint of the set), and counts of prefix tokens."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            sets = token_sets(text_column(batch, "text"), width)
            prefixes = [s[: max_missing(len(s), percent) + 1] for s in sets]
            token, count = np.unique(np.concatenate(prefixes), return_counts=True)
            fold = lambda change: [int(change(s).sum(dtype=np.uint64)) for s in sets]
            low, high = np.array(fold(lambda s: s), np.uint64), np.array(fold(mix), np.uint64)
            none = pa.nulls(len(token), pa.int64())
            column = lambda own, rest: pa.concat_arrays([pa.array(own, pa.int64()), rest])
            yield pa.record_batch(
                [pa.concat_arrays([batch.column(0), pa.nulls(len(token), batch.column(0).type)]), column([len(s) for s in sets], none),
                 column(low.view(np.int64), none), column(high.view(np.int64), none),
                 pa.concat_arrays([pa.nulls(len(sets), pa.int64()), pa.array(token.view(np.int64))]),
                 pa.concat_arrays([pa.nulls(len(sets), pa.int64()), pa.array(count)])],
                names=["doc_id", "n_shingles", "low", "high", "token", "n"])

    return docs.select("doc_id", "text").mapInArrow(
        read, f"doc_id {_id_type(docs)}, n_shingles long, low long, high long, token long, n long")


def index_keys(docs: DataFrame, frequent: np.ndarray, width: int, percent: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            keys = [prefix_keys(s, frequent, percent) for s in token_sets(text_column(batch, "text"), width)]
            row = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            yield pa.record_batch([pa.array(np.concatenate(keys).view(np.int64)), batch.column(0).take(pa.array(row))], names=["key", "doc_id"])

    return docs.select("doc_id", "text").mapInArrow(read, f"key long, doc_id {_id_type(docs)}")


def packed_sets(docs: DataFrame, width: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            sets = token_sets(text_column(batch, "text"), width)
            yield pa.record_batch(
                [batch.column(0), pa.array([_packed(s) for s in sets], pa.binary()), pa.array([_bitmap(s) for s in sets], pa.binary())],
                names=["doc_id", "tokens", "bitmap"])

    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {_id_type(docs)}, tokens binary, bitmap binary")


def _bitmap(tokens: np.ndarray) -> bytes:
    """One bit for each token, by its highest bits; tokens may share a bit."""
    bits = np.zeros(_BITMAP_BYTES * 8, bool)
    bits[(tokens * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 10)] = True
    return np.packbits(bits).tobytes()


def possible_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different groups under one key that sizes and bitmaps don't rule out.

    A token bit that the other document lacks stands for a token that it lacks.
    """
    id_type = entries.schema["doc_id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            table = pa.Table.from_batches([b for b in (held, batch) if b is not None]).combine_chunks() if held or batch else None
            if table is None or not table.num_rows:
                continue
            keys = table.column("key").to_numpy()
            bounds = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
            whole = len(bounds) - 1 if batch is None else len(bounds) - 2  # the last key may go on
            held = None if batch is None else table.slice(bounds[-2]).combine_chunks().to_batches()[0]
            size = table.column("n_tokens").to_numpy()
            group = table.column("component").combine_chunks().dictionary_encode().indices.to_numpy()
            bits = np.frombuffer(b"".join(table.column("bitmap").to_pylist()), np.uint64).reshape(len(keys), -1)
            left, right = [], []
            for a, z in zip(bounds[:whole], bounds[1 : whole + 1]):
                for i in range(a, z - 1):
                    other = np.arange(i + 1, z)
                    other = other[(group[other] != group[i]) & (100 * size[other] >= percent * size[i]) & (100 * size[i] >= percent * size[other])]
                    lacks = lambda x, y: np.bitwise_count(x & ~y).sum(axis=1, dtype=np.int64)
                    most = np.minimum(size[i] - lacks(bits[i], bits[other]), size[other] - lacks(bits[other], bits[i]))
                    other = other[100 * most >= percent * (size[i] + size[other] - most)]
                    left.append(np.full(len(other), i))
                    right.append(other)
            if left:
                ids = table.column("doc_id").combine_chunks()
                yield pa.record_batch([ids.take(pa.array(np.concatenate(x))) for x in (left, right)], names=["a", "b"])

    # A block meets each other block of its key, and itself, in one group.
    n_blocks = F.ceil(F.col("n") / BLOCK_DOCUMENTS).cast("int")
    block = F.pmod(F.xxhash64("doc_id"), n_blocks).cast("int")
    met = F.transform(F.sequence(F.lit(0), n_blocks - 1), lambda other: F.xxhash64("key", F.least(block, other), F.greatest(block, other)))
    met = F.when(n_blocks == 1, F.array("key")).otherwise(met)
    grouped = entries.select(F.explode(met).alias("key"), "doc_id", "component", "n_tokens", "bitmap")
    return grouped.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(
        compare, f"a {id_type}, b {id_type}").distinct()


def _packed(tokens: np.ndarray) -> bytes:
    return tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEPT_BYTES].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // _KEPT_BYTES, 8), np.uint8)
    out[:, :_KEPT_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, _KEPT_BYTES)
    return out.view("<u8").ravel()


def verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole token sets are similar enough."""
    id_type = pairs.schema["a"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = _unpacked(x.as_buffer()), _unpacked(y.as_buffer())
                shared = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    first = sets.select(F.col("doc_id").alias("a"), F.col("tokens").alias("x"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("tokens").alias("y"))
    # Sizes decide many pairs; the larger side of the join is read last.
    likely = pairs.join(other, "b").join(first, "a").where(
        (100 * F.length("x") >= percent * F.length("y")) & (100 * F.length("y") >= percent * F.length("x")))
    return likely.select("a", "b", "x", "y").mapInArrow(compare, f"a {id_type}, b {id_type}")


def _if_few(rows: DataFrame) -> DataFrame:
    """Rows to join with, sent to every task if their number allows it."""
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def _grouped(docs: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Token counts by row, the ``original`` that each document is a copy of, and the groups of originals."""
    spark = docs.sparkSession
    summary = written(summarize(docs, width, percent))
    documents = summary.where("n_shingles is not null")
    frequent = (
        summary.where("token is not null").groupBy("token").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_FREQUENT)
        .orderBy(F.desc("n"), "token").limit(MAX_FREQUENT).select("token").toArrow().column(0).to_numpy()
    )
    frequent = np.sort(frequent.astype(np.int64).view(np.uint64))

    # Documents with equal sets are one from here on, named after the smallest id.
    known = documents.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.struct("n_shingles", "low", "high")).alias("s")).select("doc_id", "s.*")
    same = known.where("n_shingles > 0").groupBy("n_shingles", "low", "high").agg(
        F.min("doc_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    known = known.join(_if_few(same), ["n_shingles", "low", "high"], "left").select("doc_id", "n_shingles", F.coalesce("original", "doc_id").alias("original")).checkpoint()
    copies = _if_few(known.where("doc_id != original").select("doc_id"))

    keys = written(index_keys(docs, frequent, width, percent).where("doc_id is not null").join(copies, "doc_id", "left_anti"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low != high").select("key")
    entries = written(keys.join(shared, "key").select("key", "doc_id"))

    ids = _if_few(entries.select("doc_id").distinct())
    sets = packed_sets(docs.join(ids, "doc_id", "left_semi"), width).groupBy("doc_id").agg(
        F.max(F.struct(F.length("tokens").alias("n"), "tokens", "bitmap")).alias("s")).select("doc_id", "s.tokens", "s.bitmap").checkpoint()
    sketches = sets.select("doc_id", (F.length("tokens") / _KEPT_BYTES).cast("long").alias("n_tokens"), "bitmap")

    links = spark.createDataFrame([], f"a {_id_type(docs)}, b {_id_type(docs)}")
    groups = ids.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("component"))
    for by_one in (True, False):  # compare each document with one other, then all that are still apart
        placed = entries.select("key", "doc_id").join(groups, F.col("doc_id") == F.col("node"), "left").select("key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
        undecided = placed.groupBy("key").agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n"),
            F.min(F.struct("doc_id", "component")).alias("first")).where("low != high").select("key", "n", "first")
        entries = placed.join(undecided, "key").checkpoint()
        if by_one:
            pairs = entries.where("component != first.component").groupBy(F.col("doc_id").alias("b")).agg(F.min("first.doc_id").alias("a"))
        else:
            pairs = possible_pairs(entries.join(sketches, "doc_id"), percent)
        links = links.union(verify(pairs.select("a", "b"), sets, percent)).checkpoint()
        groups = connected_components(links)
    return documents, known, groups


def group_similar(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest id it is linked with over any number of steps."""
    with brief_shuffles(docs.sparkSession):
        documents, known, groups = _grouped(docs, width, percent)
    groups = groups.withColumnRenamed("node", "original")
    grouped = known.join(groups, "original", "left").select("doc_id", F.coalesce("component", "original").alias("component_id"))
    return documents.select("doc_id", "n_shingles").join(grouped, "doc_id", "left")
