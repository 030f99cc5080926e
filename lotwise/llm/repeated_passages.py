"""Remove every passage of a given length that also stands anywhere else in the corpus.

A passage is named by its anchor: of the shorter strings inside it, the one with the least
hash. Equal passages have equal anchors at the same place, so passages only need to be
looked for where an anchor repeats, one anchor for about fifty bytes. Where all
surroundings of an anchor are alike, all passages around it repeat. The same holds for any
surroundings that occur twice. Only where they differ are passages compared one by one, and
there each kind of surroundings is listed once, however often it occurs.

Passages are byte strings of UTF-8 and never cross documents. They are judged on the
input as it is, so every copy goes, the first as well.

Defined results: null texts are empty. Rows with equal texts are copies of each other,
whatever their ids. The remaining bytes may not be valid UTF-8, so they are returned as
binary. All other columns stay; ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``
replace columns of the same names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.steps import brief_shuffles, written
from lotwise.llm.words import blocks, mix, powers, text_bytes, text_column

PASSAGE_BYTES = 200
ANCHOR_BYTES = 100
_BASE = 0x9E3779B97F4A7C15
_PLACE_BITS = 31  # a block of texts stays below 2 GB


class ByteHashes:
    """Hashes of any stretch of a block, from sums over its bytes."""

    def __init__(self, data: np.ndarray) -> None:
        self.back = powers(len(data) + 1, pow(_BASE, -1, 1 << 64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data)), out=self.sums[1:])

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[begin]) * self.back[begin])

    def all(self, length: int) -> np.ndarray:
        return mix((self.sums[length:] - self.sums[:-length]) * self.back[:-length])


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, from running minima in both directions within blocks."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def anchor_runs(data: np.ndarray, first: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of passages with one anchor: its hash, the hash of the surroundings, and the first and last passage's begin."""
    none = np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(data) < length:
        return none
    hashes = ByteHashes(data)
    strings = hashes.all(anchor)
    place = np.arange(len(strings), dtype=np.uint64)
    least = _sliding_least((strings >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | place, length - anchor + 1)
    at = (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    inside = np.zeros(len(at) + 1, np.int64)
    begin, end = first[:-1], np.maximum(first[:-1], first[1:] - length + 1)
    np.add.at(inside, begin[end > begin], 1)
    np.add.at(inside, end[end > begin], -1)
    valid = np.flatnonzero(np.cumsum(inside)[:-1])
    if not len(valid):
        return none
    fresh = np.ones(len(valid), bool)
    fresh[1:] = (at[valid][1:] != at[valid][:-1]) | (np.diff(valid) > 1)
    starts = valid[fresh]
    lasts = valid[np.append(np.flatnonzero(fresh)[1:] - 1, len(valid) - 1)]
    around = hashes.of(starts, lasts + length) ^ mix((at[starts] - starts).astype(np.uint64))
    return strings[at[starts]], around, starts, lasts


def _runs(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            data, first = text_bytes(text_column(batch, "text"))
            name, around, begin, last = anchor_runs(data, first, length, anchor)
            row = np.searchsorted(first, begin, side="right") - 1
            yield pa.record_batch(
                [pa.array(name.view(np.int64)), pa.array(around.view(np.int64)), batch.column(0).take(pa.array(row)),
                 pa.array((begin - first[row]).astype(np.int32)), pa.array((last - first[row]).astype(np.int32))],
                names=["anchor", "around", "key", "begin", "last"])

    return texts.mapInArrow(read, "anchor long, around long, key long, begin int, last int")


def _list_passages(texts: DataFrame, length: int) -> DataFrame:
    """Every passage of the ``runs`` of each text: its hash, its surroundings and its place in the run."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            data, first = text_bytes(text_column(batch, "text"))
            hashes = ByteHashes(data)
            runs = batch.column("runs")
            row = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
            around, begin, last, single = (runs.flatten().field(i) for i in range(4))
            start = first[row] + begin.to_numpy()
            size = last.to_numpy() - begin.to_numpy() + 1
            ends = np.cumsum(size)
            for a in range(0, len(size), 1 << 13):  # a run has at most ``length`` passages
                some = slice(a, a + (1 << 13))
                run = np.repeat(np.arange(len(size))[some], size[some])
                place = np.arange(len(run)) - np.repeat(ends[some] - size[some] - (ends[a] - size[a]), size[some])
                at = start[run] + place
                yield pa.record_batch(
                    [pa.array(hashes.of(at, at + length).view(np.int64)), around.take(pa.array(run)), pa.array(place.astype(np.int32)), single.take(pa.array(run))],
                    names=["passage", "around", "place", "single"])

    return texts.select("key", "text", "runs").mapInArrow(read, "passage long, around long, place int, single boolean")


def _cutter(length: int) -> Callable[..., Column]:
    """A function that removes what the passages of some ranges cover from a text."""

    @F.arrow_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        removed, spans, kept = [], [], []
        for text, found in zip(texts, ranges):
            if not found.is_valid:
                removed.append(None), spans.append(None), kept.append(None)
                continue
            data = np.frombuffer(text.as_buffer(), np.uint8)
            edges = np.zeros(len(data) + 1, np.int32)
            np.add.at(edges, found.values.field("begin").to_numpy(), 1)
            np.add.at(edges, found.values.field("last").to_numpy() + length, -1)
            covered = np.cumsum(edges)[:-1] > 0
            removed.append(int(covered.sum()))
            spans.append(int(covered[0]) + int((covered[1:] & ~covered[:-1]).sum()))
            kept.append(data[~covered].tobytes())
        return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                                          names=["n_removed", "n_spans", "kept"])

    return cut


def repeated_ranges(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    """By hash of the text (``key``), the first and last begins of ``ranges`` of repeated passages."""
    texts = docs.where(F.octet_length("text") >= length).select(F.xxhash64("text").alias("key"), "text")

    # Copies of a text count once here: they put each anchor at the same place.
    runs, place = _runs(texts, length, anchor), F.xxhash64("key", "begin")
    repeated = written(runs.groupBy("anchor").agg(
        F.min("around").alias("low"), F.max("around").alias("high"), F.min(place).alias("first"), F.max(place).alias("last")
    ).where("first != last").select("anchor", F.expr("low != high").alias("unlike")))
    found = written(runs.join(repeated, "anchor").select("key", "begin", "last", F.when(F.col("unlike"), F.col("around")).alias("around")).distinct())

    kinds = written(found.where("around is not null").groupBy("around").agg(
        F.min(F.struct("key", "begin", "last")).alias("at"), (F.count(F.lit(1)) == 1).alias("single")).select("around", "at.*", "single"))
    to_list = kinds.groupBy("key").agg(F.collect_list(F.struct("around", "begin", "last", "single")).alias("runs"))
    passages = written(_list_passages(texts.groupBy("key").agg(F.first("text").alias("text")).join(to_list, "key"), length))
    # One run never holds a passage twice, so a repeated one has two kinds of surroundings.
    twice = written(passages.groupBy("passage").agg(F.min("around").alias("low"), F.max("around").alias("high")).where("low != high").select("passage"))
    places = passages.where("single").join(twice, "passage").select("around", "place")

    begin = F.col("begin") + F.col("place")
    whole = texts.select("key", F.octet_length("text").alias("n")).groupBy("key").agg(F.max("n").alias("n"), F.count(F.lit(1)).alias("copies"))
    ranges = (
        found.where("around is null").select("key", "begin", "last")
        .union(found.join(kinds.where("not single").select("around"), "around").select("key", "begin", "last"))
        .union(places.join(kinds, "around").select("key", begin, begin))
        .union(whole.where("copies > 1").select("key", F.lit(0), F.col("n") - length)))
    return written(ranges.groupBy("key").agg(F.collect_list(F.struct("begin", "last")).alias("ranges")))


def remove_repeated_passages(docs: DataFrame, length: int = PASSAGE_BYTES, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """Documents with what is left of their bytes (``kept``) and how much went."""
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept")
    with brief_shuffles(docs.sparkSession):
        ranges = repeated_ranges(docs, length, anchor)
    text = F.coalesce("doc.text", F.lit(""))
    # Only texts with something to remove leave the JVM.
    cut = _cutter(length)(F.when(F.col("ranges").isNotNull(), F.col("doc.text")), "ranges")
    return docs.select(F.xxhash64("text").alias("key"), F.struct("*").alias("doc")).join(ranges, "key", "left").select("doc", cut.alias("cut")).select(
        "doc.*", F.octet_length(text).cast("long").alias("n_bytes"),
        F.coalesce("cut.n_removed", F.lit(0)).cast("long").alias("n_removed"), F.coalesce("cut.n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("cut.kept", F.encode(text, "UTF-8")).alias("kept"))
