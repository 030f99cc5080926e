"""Find test-set passages in training documents, and cut them out.

Each block of documents becomes a shard with an FM-index of its own over words: the
Burrows-Wheeler transform of the shard in a wavelet matrix. A test passage is found by
backward search (two rank queries a word), its places by walking back to the nearest
sampled suffix position. Words that no test item uses can't be part of a match, so only
runs of test vocabulary as long as the shortest passage enter an index.

Defined results: null and wordless texts match nothing, as documents and as items. Items
without an id are searched but not named. Repeated items count once. Documents keep all
their columns; ``n_words``, ``spans`` and ``items`` replace columns of the same names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotwise.llm.steps import written
from lotwise.llm.words import ALPHANUMERIC, blocks, hash_strings, split_words, text_column

WINDOW = 10
#: Items are searched in blocks of about this many bytes; each block goes to every task.
ITEM_BLOCK_BYTES = 4 << 20
SAMPLE_EVERY = 8

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOUND = "n_words long, spans array<struct<start: long, end: long>>, items array<long>"


class Passages(NamedTuple):
    """Distinct windows of the test items, by length, as numbers of words in ``vocabulary`` (ascending hashes)."""

    vocabulary: np.ndarray
    windows: list[np.ndarray]  # one matrix for each length
    owner_first: np.ndarray  # where each window's items begin in owners; windows are numbered in order
    owners: np.ndarray


class ShardIndex:
    """FM-index of a sequence of words numbered from 2; 1 separates runs and 0 ends the shard."""

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        text = np.append(symbols, 0)
        order = _suffix_order(text)
        self.last = text[order - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=n_symbols))))
        self.bits = max(1, int(n_symbols - 1).bit_length())
        self.zeros, self.ones = [], []
        level = self.last
        for bit in range(self.bits - 1, -1, -1):
            on = (level >> bit) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(on))))
            self.zeros.append(len(on) - int(on.sum()))
            level = np.concatenate((level[on == 0], level[on == 1]))
        self.sampled = order % SAMPLE_EVERY == 0
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each row."""
        begin, end = np.zeros_like(row), row.copy()
        for k, bit in enumerate(range(self.bits - 1, -1, -1)):
            on = (symbol >> bit) & 1 == 1
            first, upto = self.ones[k][begin], self.ones[k][end]
            begin = np.where(on, self.zeros[k] + first, begin - first)
            end = np.where(on, self.zeros[k] + upto, end - upto)
        return end - begin

    def search(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of the suffixes that begin with each passage (a matrix row each)."""
        low = np.zeros(len(passages), np.int64)
        high = np.full(len(passages), len(self.last))
        for symbol in passages.T[::-1]:
            low = self.before[symbol] + self.rank(symbol, low)
            high = self.before[symbol] + self.rank(symbol, high)
        return low, np.maximum(low, high)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """The places in the shard where the suffixes of these rows begin."""
        row, steps = row.copy(), np.zeros_like(row)
        away = np.flatnonzero(~self.sampled[row])
        while len(away):
            symbol = self.last[row[away]]
            row[away] = self.before[symbol] + self.rank(symbol, row[away])
            steps[away] += 1
            away = away[~self.sampled[row[away]]]
        return self.samples[self.sample_rank[row]] + steps


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """All suffixes in order, by doubling the length that they are compared on."""
    rank, length = text.astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[: len(rank) - length] = rank[length:] + 1
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty_like(rank)
        rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        if rank[order[-1]] == len(text) - 1:
            return order
        length *= 2


def read_passages(ids: list[int | None], texts: list[str | None], window: int = WINDOW) -> Passages:
    words = split_words(text_column(pa.record_batch([pa.array(texts, pa.string())], names=["text"]), "text"), ALPHANUMERIC)
    hashes = hash_strings(words.vocabulary)
    vocabulary = np.unique(hashes)
    symbols = np.searchsorted(vocabulary, hashes)[words.codes] + 2
    owned: dict[tuple[int, ...], set[int]] = {}
    for item, a, z in zip(ids, words.first[:-1].tolist(), words.first[1:].tolist()):
        for start in range(a, max(a + (z > a), z - window + 1)):
            owned.setdefault(tuple(symbols[start : min(z, start + window)].tolist()), set()).update([] if item is None else [item])
    ordered = sorted(owned, key=len)
    lengths = sorted({len(x) for x in ordered})
    return Passages(
        vocabulary, [np.array([x for x in ordered if len(x) == n], np.int64) for n in lengths],
        np.cumsum([0, *(len(owned[x]) for x in ordered)]), np.array([i for x in ordered for i in owned[x]], np.int64))


def search_block(texts: pa.Array, passages: Passages) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Word counts of the texts, hit word ranges (first, end; merged) and the items found, for each text."""
    words = split_words(texts, ALPHANUMERIC)
    n_words, nothing = np.diff(words.first), np.zeros(0, np.int64)
    spans, items = [np.zeros((0, 2), np.int64)] * len(texts), [nothing] * len(texts)
    if not passages.windows or not len(words.codes):
        return n_words, spans, items
    hashes = hash_strings(words.vocabulary)
    place = np.minimum(np.searchsorted(passages.vocabulary, hashes), len(passages.vocabulary) - 1)
    known = passages.vocabulary[place] == hashes
    symbols = np.where(known, place + 2, 1)[words.codes]

    # Runs of known words within one text, long enough for the shortest passage.
    breaks = np.flatnonzero(symbols == 1)
    edges = np.unique(np.concatenate((breaks, breaks + 1, words.first)))
    begins, ends = edges[:-1], edges[1:]
    long = (ends - begins >= passages.windows[0].shape[1]) & (symbols[begins] != 1)
    begins, lengths = begins[long], (ends - begins)[long]
    if not len(begins):
        return n_words, spans, items
    run_first = np.concatenate(([0], np.cumsum(lengths + 1)))  # a separator after each run
    at = np.arange(run_first[-1]) - np.repeat(run_first[:-1] - begins, lengths + 1)
    shard = symbols[np.minimum(at, len(symbols) - 1)]
    shard[run_first[1:] - 1] = 1
    index = ShardIndex(shard, len(passages.vocabulary) + 2)

    found, number = [], 0
    for windows in passages.windows:
        low, high = index.search(windows)
        hits = high - low
        rows = np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits - low, hits)
        found.append(np.column_stack((at[index.locate(rows)], np.full(len(rows), windows.shape[1]),
                                      np.repeat(np.arange(len(windows)) + number, hits))))
        number += len(windows)
    start, length, window = np.concatenate(found).T
    order = np.argsort(start, kind="stable")
    start, length, window = start[order], length[order], window[order]
    text = np.searchsorted(words.first, start, side="right") - 1
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    for i in np.unique(text):
        a, z = bounds[i], bounds[i + 1]
        spans[i] = merge_spans(np.column_stack((start[a:z], start[a:z] + length[a:z])) - words.first[i])
        owned = [passages.owners[passages.owner_first[w] : passages.owner_first[w + 1]] for w in np.unique(window[a:z])]
        items[i] = np.unique(np.concatenate(owned))
    return n_words, spans, items


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Join ranges that overlap or touch."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    fresh = np.concatenate(([True], spans[1:, 0] > reach[:-1]))
    return np.column_stack((spans[fresh, 0], reach[np.append(np.flatnonzero(fresh)[1:] - 1, len(spans) - 1)]))


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without these word ranges and what stands between their words."""
    words, kept, end = [m.span() for m in _WORD.finditer(text)], [], 0
    for first, after in spans:
        kept.append(text[end : words[first][0]])
        end = words[after - 1][1]
    return "".join([*kept, text[end:]])


def _item_blocks(items: DataFrame) -> Iterator[tuple[list[int | None], list[str]]]:
    ids, texts, size = [], [], 0
    for row in items.select("item_id", "text").where("text is not null").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1].encode())
        if size >= ITEM_BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, cut: bool = False) -> DataFrame:
    """Search every document for each run of ``window`` words of each item (shorter items whole).

    Adds ``n_words``, ``spans`` (hit word ranges) and ``items`` (ids found). With ``cut``,
    ``text`` comes back without the passages. However many items there are, the driver and
    each task hold one block of them at a time: what one block finds is written before the
    next is read.
    """
    docs = docs.drop("n_words", "spans", "items")
    for number, (ids, texts) in enumerate(_item_blocks(items)):
        docs = _search(written(docs) if number else docs, read_passages(ids, texts, window))
    if cut:  # a Python function for the few documents that have a passage
        shorter = F.udf(cut_words, "string")("text", "spans")
        docs = docs.withColumn("text", F.when(F.size("spans") > 0, shorter).otherwise(F.col("text")))
    return docs


def _search(docs: DataFrame, passages: Passages) -> DataFrame:
    names, again = docs.columns, "spans" in docs.columns

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks((b.rename_columns(names) for b in batches), "text"):
            n_words, spans, items = search_block(text_column(batch, "text"), passages)
            spans, items = [s.tolist() for s in spans], [i.tolist() for i in items]
            if again:
                was = [[(x["start"], x["end"]) for x in s] for s in batch.column("spans").to_pylist()]
                spans = [merge_spans(np.array(s + w)).tolist() if s and w else s or w for s, w in zip(spans, was)]
                items = [sorted({*i, *w}) for i, w in zip(items, batch.column("items").to_pylist())]
                batch = batch.select([c for c in batch.schema.names if c not in ("n_words", "spans", "items")])
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.record_batch(
                [*batch.columns, pa.array(n_words),
                 pa.array([[{"start": a, "end": z} for a, z in s] for s in spans], pa.list_(span)), pa.array(items, pa.list_(pa.int64()))],
                names=[*batch.schema.names, "n_words", "spans", "items"])

    base = docs.drop("n_words", "spans", "items")
    # Spark can't pass columns with a dot in their names, so they go by number.
    numbered = docs.toDF(*(f"c{i}" for i in range(len(names))))
    return numbered.mapInArrow(search, StructType([*base.schema, *StructType.fromDDL(_FOUND)]))
