"""Pack tokenized documents into as few training sequences as possible.

Documents longer than a sequence are cut; the pieces are then packed by linear grouping.
Large pieces, sorted by length, fall into groups of equal size and count as long as the
longest of their group. The few sizes left allow an optimal choice of configurations
(which sizes share a sequence) by linear programming. Actual pieces take the places of
their groups, and the small ones fill the remaining gaps, best fit first.

All of this only needs to know how many pieces there are of each length, at most one
number per possible length. The result is a short list of ranges: "pieces number 7 to
900 of length 812 go to sequences 40 to 933, at offset 1,236". So planning takes the same
memory for any corpus, and Spark looks each piece up by its length and number.

Defined results: a null or empty text has just the end token. Repeated rows are packed
each on their own. Columns other than the id and the text are left out.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.words import SPACED, SPACED_CASED, WHITE_SPACE, blocks, split_words, text_bytes, text_column

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
#: Pieces from a share of a sequence on are planned by groups, shorter ones fill gaps; the best of these shares is used.
LARGE_SHARES = (1 / 8, 1 / 4, 1 / 3, 1 / 2)
GROUPS = 40
#: Rows numbered in one window, about.
_ROWS_PER_WINDOW = 1_000_000
_LEAST_WINDOWS = 16
#: Words whose tokens a worker remembers between blocks.
_REMEMBERED_WORDS = 200_000
#: Words given to the tokenizer at once; what it returns takes much more memory than the tokens.
_ENCODED_AT_ONCE = 2000

_remembered: dict[str, dict[str, bytes]] = {}


def _token_bytes(tokens: list[int]) -> bytes:
    return array("I", tokens).tobytes()


def _word_tokens(vocabulary: pa.Array, tokenizer_file: str, tokenizer: object) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all words in one array, and where each word's begin; the last entry is the end token."""
    known = _remembered.setdefault(tokenizer_file, {})
    words = vocabulary.to_pylist()
    new = [w for w in words if w not in known]
    if len(known) + len(new) > _REMEMBERED_WORDS:
        known.clear()
        new = words
    # Lower-case ASCII letters are one piece as they stand, so the model alone will do.
    simple = {w for w in new if w.isascii() and w.isalpha() and w.islower()}
    known.update((w, _token_bytes([t.id for t in tokenizer.model.tokenize(w)])) for w in simple)
    for others in batched((w for w in new if w not in simple), _ENCODED_AT_ONCE):
        known.update(zip(others, (_token_bytes(e.ids) for e in tokenizer.encode_batch_fast(list(others), add_special_tokens=False))))
    tokens = [known[w] for w in words] + [_token_bytes([END_TOKEN])]
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) // array("I").itemsize
    return np.frombuffer(b"".join(tokens), np.uint32), np.concatenate(([0], np.cumsum(sizes)))


_TRAILING = np.isin(np.arange(256), list(b".,!?*#$%&;:"))
_LETTERS = np.array([b < 128 and chr(b).isalnum() for b in range(256)])


def _fewer_words(texts: pa.Array) -> tuple[pa.Array, bytes]:
    """Texts with a space before punctuation that ends a word, and the table to split them with.

    Neither that space nor lower case changes a token, but both make words recur. Upper
    case stays where it could matter: near control tokens and combining accents.
    """
    data, starts = text_bytes(texts)
    if not len(data):
        return texts, SPACED
    raw = data.tobytes()
    plain = not any(mark in raw for mark in (b"<|", b"\xcc", b"\xcd"))
    trailing = _TRAILING[data]
    begins = np.flatnonzero(trailing[1:] & ~trailing[:-1]) + 1
    begins = begins[_LETTERS[data[begins - 1]]]
    ends = np.append(np.flatnonzero(~trailing), len(data))  # what follows each run of punctuation
    after = ends[np.searchsorted(ends, begins)]
    closes = np.isin(np.append(data, 32)[after], list(WHITE_SPACE))
    at = begins[closes]
    moved = starts + np.searchsorted(at, starts, side="left")
    spaced = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(moved.tobytes()), pa.py_buffer(np.insert(data, at, 32).tobytes()))
    return spaced, SPACED if plain else SPACED_CASED


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokens of every document, cut into pieces of at most ``most``; tokens are returned as a checksum.

    White space always ends a token and never becomes one in the tokenizers this is meant
    for, so each distinct word is tokenized once.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the executor's cores are already shared out
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        for batch in blocks(batches, "text"):
            words = split_words(*_fewer_words(text_column(batch, "text")))
            vocabulary, first = _word_tokens(words.vocabulary, tokenizer_file, tokenizer)
            word = np.insert(words.codes, words.first[1:], len(words.vocabulary))
            begin, length = first[word], np.diff(first)[word]
            end = np.cumsum(length)
            tokens = vocabulary[np.arange(end[-1]) - np.repeat(end - length - begin, length)]
            ends = end[words.first[1:] + np.arange(batch.num_rows)]  # of the texts
            sizes = np.diff(ends, prepend=0)
            n_pieces = -(-sizes // most)
            row = np.repeat(np.arange(batch.num_rows), n_pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
            start = piece * most
            length = np.minimum(most, sizes[row] - start)
            at = (ends - sizes)[row] + start
            checks = [zlib.crc32(tokens[a:z]) for a, z in zip(at.tolist(), (at + length).tolist())]
            yield pa.record_batch(
                [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(checks, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


class _Plan:
    """Sequences by the space left in them, and where the pieces of each length go."""

    def __init__(self, capacity: int, counts: dict[int, int]) -> None:
        self.capacity, self.left = capacity, dict(counts)
        self.taken: dict[int, int] = defaultdict(int)
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: runs of sequences (first, number)
        self.gaps: list[int] = []
        self.sequences = 0
        self.places: list[tuple[int, int, int, int, int]] = []  # length, first number, after the last, sequence, offset

    def new(self, number: int) -> tuple[int, int]:
        self.sequences += number
        return self.sequences - number, number

    def put(self, length: int, run: tuple[int, int], gap: int) -> None:
        """Place a piece of this length into each sequence of the run."""
        first = self.taken[length]
        self.taken[length] += run[1]
        self.left[length] -= run[1]
        self.places.append((length, first, first + run[1], run[0], self.capacity - gap))

    def shelve(self, run: tuple[int, int], gap: int) -> None:
        if gap and run[1]:
            if not self.open[gap]:
                insort(self.gaps, gap)
            self.open[gap].append(run)

    def best_fit(self, length: int) -> None:
        """Place all pieces left of this length, each where the least space remains."""
        while (wanted := self.left[length]) > 0:
            at = bisect_left(self.gaps, length)
            if at < len(self.gaps):
                gap = self.gaps[at]
                first, number = self.open[gap].pop()
                if not self.open[gap]:
                    self.gaps.pop(at)
            else:
                gap = self.capacity
                first, number = self.new(-(-wanted // (gap // length)))
            used = min(wanted, number)
            self.shelve((first + used, number - used), gap)
            self.put(length, (first, used), gap)
            self.shelve((first, used), gap - length)


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Where the pieces of each length go, given how many there are; and the number of sequences."""
    return min((_plan(counts, capacity, share) for share in LARGE_SHARES), key=lambda plan: plan[1])


def _plan(counts: dict[int, int], capacity: int, large_share: float) -> tuple[list[tuple[int, int, int, int, int]], int]:
    plan = _Plan(capacity, counts)
    large = [(n, counts[n]) for n in sorted(counts, reverse=True) if capacity * large_share <= n < capacity and counts[n]]
    groups = _equal_groups(large, GROUPS)
    for configuration, number in _configurations([g[0][0] for g in groups], [sum(n for _, n in g) for g in groups], capacity):
        runs = [(*plan.new(number), capacity)]
        for group in configuration:
            filled = []
            for first, number_, gap in runs:  # pieces of several lengths may stand for one size
                while number_:
                    length, n = groups[group][-1]
                    used = min(n, number_)
                    plan.put(length, (first, used), gap)
                    filled.append((first, used, gap - length))
                    first, number_ = first + used, number_ - used
                    groups[group][-1] = (length, n - used)
                    if n == used:
                        groups[group].pop()
            runs = filled
        for first, number_, gap in runs:
            plan.shelve((first, number_), gap)
    for length in sorted(counts, reverse=True):
        plan.best_fit(length)
    return plan.places, plan.sequences


def _equal_groups(sizes: list[tuple[int, int]], number: int) -> list[list[tuple[int, int]]]:
    """Cut (length, count) pairs into groups of equal total count, in order."""
    most = -(-sum(n for _, n in sizes) // number) if sizes else 0
    groups, room = [], 0
    for length, n in sizes:
        while n:
            if not room:
                groups.append([])
                room = most
            used = min(n, room)
            groups[-1].append((length, used))
            n, room = n - used, room - used
    return groups


def _configurations(sizes: list[int], counts: list[int], capacity: int) -> list[tuple[list[int], int]]:
    """Which sizes to put together and how often, to use the fewest sequences; whole multiples only.

    Column generation: configurations enter as long as a knapsack finds one whose sizes
    are worth more than a sequence at current prices.
    """
    if not sizes:
        return []
    basis = np.diag([float(capacity // s) for s in sizes])
    amount = np.array(counts, float) / basis.diagonal()
    for _ in range(50 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        column = _best_configuration(sizes, prices, capacity)
        if prices @ column <= 1 + 1e-9:
            break
        change = np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, amount / np.maximum(change, 1e-9), np.inf)
        out = int(ratio.argmin())
        amount = np.maximum(0, amount - ratio[out] * change)
        amount[out], basis[:, out] = ratio[out], column
    chosen = ((basis[:, k].astype(int), int(amount[k] + 1e-9)) for k in range(len(sizes)))
    return [([g for g, n in enumerate(column) for _ in range(n)], number) for column, number in chosen if number]


def _best_configuration(sizes: list[int], prices: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable sizes that fit one sequence."""
    worth, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    size = np.array(sizes)
    order = np.argsort(size)
    size, value = size[order], prices[order]
    for room in range(int(size[0]), capacity + 1):
        fits = int(np.searchsorted(size, room, side="right"))
        options = worth[room - size[:fits]] + value[:fits]
        best = int(options.argmax())
        if options[best] > worth[room - 1] + 1e-12:
            worth[room], last[room] = options[best], best
        else:
            worth[room] = worth[room - 1]
    column, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            column[order[last[room]]] += 1
            room -= int(size[last[room]])
    return column


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``doc_id``, ``piece`` and ``length``."""
    pieces = pieces.drop("sequence_id", "offset").checkpoint()  # tokenized once
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row per length
    places, _ = plan_sequences(counts, capacity)

    # Number the pieces of each length: within slices of them, then after the slices before.
    n_slices = max(_LEAST_WINDOWS, sum(counts.values()) // _ROWS_PER_WINDOW)
    sliced = pieces.withColumn("_slice", F.pmod(F.xxhash64(*pieces.columns), F.lit(n_slices)))
    before = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy("length", "_slice").agg(F.count(F.lit(1)).alias("_n")).select(
        "length", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = Window.partitionBy("length", "_slice").orderBy(*(c for c in pieces.columns if c != "length"))
    numbered = sliced.withColumn("_own", F.row_number().over(own)).join(starts, ["length", "_slice"]).withColumn(
        "_number", F.col("_before") + F.col("_own") - 1)

    # A few ranges for each possible length, however many pieces there are.
    ranges = pieces.sparkSession.createDataFrame(places, "length long, _first long, _after long, _sequence long, offset long")
    return numbered.join(F.broadcast(ranges), "length").where("_number >= _first and _number < _after").select(
        *pieces.columns, (F.col("_sequence") + F.col("_number") - F.col("_first")).alias("sequence_id"), "offset")
