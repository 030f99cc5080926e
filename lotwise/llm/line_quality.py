"""Keep or drop documents by how much of them reads as content, line by line.

A linear-chain conditional random field labels every line of a text as content or
boilerplate; Viterbi decoding finds the best label sequence, and the share of the
text's characters on content lines decides whether the document stays. Plain counts
(words, symbols, repeated lines and passages) reject the worst documents before that.

The field is trained on a bounded sample of documents labelled good or bad as a whole:
every line takes its document's label, and the chain and the line features sort out
which lines earned it.

Defined results: a null or empty text has zero counts, fails the base rules and is not
kept. Repeated rows are judged each on their own. Columns other than the id and the
text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.words import (
    SPACED_CASED, blocks, hash_strings, mix, per_text, split_words, text_bytes, text_column,
    whole_windows, window_hashes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_CONTENT_SHARE = 0.5
#: Labelled documents that the field is trained on, at most.
TRAINING_DOCUMENTS = 2000
#: Longer line sequences are trained on in pieces of this many lines.
TRAINING_LINES = 16

_FEATURES = 9


class LineModel(NamedTuple):
    """Weights of the line features for "content", and the score of each pair of neighbouring labels."""

    weights: np.ndarray
    transitions: np.ndarray


class TextLines(NamedTuple):
    counts: dict[str, np.ndarray]  # per text
    features: np.ndarray  # per line that has a word
    chars: np.ndarray  # code points in words, per such line
    first: np.ndarray  # where each text's such lines begin


def _has(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


def read_lines(texts: pa.Array) -> TextLines:
    """Counts of each text and features of each of its lines."""
    lists = pc.split_pattern(texts, "\n")
    lines, line_first = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    words = split_words(lines, SPACED_CASED)
    word_first = words.first[line_first]  # per text
    lengths = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)[words.codes]
    data, starts = text_bytes(lines)
    count = lambda characters: np.diff(np.searchsorted(np.flatnonzero(_has(characters)[data]), starts))
    symbols = count(SYMBOLS)

    n_words = np.diff(words.first)
    filled = n_words > 0
    text_of_line = np.repeat(np.arange(len(texts)), np.diff(line_first))
    same = lines.dictionary_encode().indices.to_numpy().astype(np.int64) + text_of_line * (len(lines) + 1)
    earliest = np.zeros(len(lines), bool)
    earliest[np.unique(same, return_index=True)[1]] = True
    repeated_line = filled & ~earliest

    counts = {
        "n_words": np.diff(word_first),
        "word_chars": per_text(lengths, word_first),
        "n_symbols": per_text(symbols, line_first),
        "n_dup_lines": per_text(repeated_line, line_first),
        "n_repeat_words": per_text(_in_repeated_windows(hash_strings(words.vocabulary)[words.codes], word_first), word_first),
    }

    spread = np.sort(np.repeat(np.arange(len(lines)), n_words) * (len(words.vocabulary) + 1) + words.codes)
    fresh = np.ones(len(spread), bool)
    fresh[1:] = spread[1:] != spread[:-1]
    chars = per_text(lengths, words.first)
    size, n = np.maximum(1, np.diff(starts)), np.maximum(1, n_words)
    last = data[np.maximum(starts[1:] - 1, 0)[filled]] if len(data) else np.zeros(0, np.uint8)
    features = np.column_stack([
        np.ones(filled.sum()),
        np.log1p(n_words[filled]) / 4,
        np.minimum(1, 2 * symbols[filled] / size[filled]),
        count(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")[filled] / size[filled],
        count(b"0123456789")[filled] / size[filled],
        np.minimum(1, 2 * count(b"!")[filled] / size[filled]),
        1 - per_text(fresh, words.first)[filled] / n[filled],
        repeated_line[filled],
        _has(b".!?")[last],
    ])
    return TextLines(counts, features, chars[filled], np.concatenate(([0], np.cumsum(filled)))[line_first])


def _in_repeated_windows(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which words lie in a window that the same text holds twice or more."""
    begins = whole_windows(first, REPEAT_WINDOW)
    text = np.searchsorted(first, begins, side="right").astype(np.uint64)
    keys = window_hashes(hashes, REPEAT_WINDOW)[begins] ^ mix(text)
    ordered = np.sort(keys)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    edges = np.zeros(len(hashes) + 1, np.int64)
    if len(repeated):
        place = np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)
        hit = begins[repeated[place] == keys]
        edges[hit] += 1
        edges[hit + REPEAT_WINDOW] -= 1
    return np.cumsum(edges)[:-1] > 0


def _padded(first: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Line numbers as a matrix, one row for each sequence of at most TRAINING_LINES lines."""
    begins = np.concatenate([np.arange(a, z, TRAINING_LINES) for a, z in zip(first[:-1], first[1:])] or [np.zeros(0, int)])
    ends = np.minimum(begins + TRAINING_LINES, np.append(begins[1:], total))
    at = begins[:, None] + np.arange(TRAINING_LINES)
    return np.minimum(at, max(0, total - 1)), at < ends[:, None]


def fit_line_model(features: np.ndarray, labels: np.ndarray, first: np.ndarray, steps: int = 100) -> LineModel:
    """Maximise the likelihood of the line labels by gradient ascent on forward-backward marginals."""
    at, there = _padded(first, len(features))
    x, y = features[at], labels[at].astype(np.int64)
    weights, moves = np.zeros(features.shape[1]), np.zeros((2, 2))
    state = [np.zeros(weights.size + 4), np.zeros(weights.size + 4)]
    seen_moves = np.zeros((2, 2))
    both = there[:, 1:] & there[:, :-1]
    np.add.at(seen_moves, (y[:, :-1][both], y[:, 1:][both]), 1)
    total = max(1, there.sum())
    for step in range(1, steps + 1):
        scores = np.zeros((*at.shape, 2))
        scores[..., 1] = x @ weights
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, at.shape[1]):
            into = np.logaddexp(ahead[:, t - 1, 0, None] + moves[0], ahead[:, t - 1, 1, None] + moves[1])
            ahead[:, t] = np.where(there[:, t, None], scores[:, t] + into, ahead[:, t - 1])
        for t in range(at.shape[1] - 2, -1, -1):
            after = behind[:, t + 1] + scores[:, t + 1]
            out = np.logaddexp(moves[:, 0] + after[:, 0, None], moves[:, 1] + after[:, 1, None])
            behind[:, t] = np.where(there[:, t + 1, None], out, 0)
        whole = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None]
        content = np.exp(ahead[..., 1] + behind[..., 1] - whole)
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (behind + scores)[:, 1:, None, :] - whole[..., None, None])
        up = np.concatenate([
            np.einsum("nt,ntf->f", np.where(there, y - content, 0), x),
            (seen_moves - np.einsum("nt,ntij->ij", both, np.where(both[..., None, None], pairs, 0))).ravel(),
        ]) / total - 1e-4 * np.concatenate([weights, moves.ravel()])
        state[0] = 0.9 * state[0] + 0.1 * up
        state[1] = 0.99 * state[1] + 0.01 * up**2
        change = 0.1 * state[0] / (1 - 0.9**step) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
        weights, moves = weights + change[:-4], moves + change[-4:].reshape(2, 2)
    return LineModel(weights, moves)


def label_lines(features: np.ndarray, first: np.ndarray, model: LineModel) -> np.ndarray:
    """The best label sequence of each text, 1 for content; all texts advance one line at a time."""
    scores, labels = features @ model.weights, np.zeros(len(features), np.int64)
    came = np.zeros((len(features), 2), np.int64)
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = first[:-1][order], lengths[order]
    going = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")  # texts with over t lines
    if not len(going):
        return labels
    best = np.stack([np.zeros(going[0]), scores[begins[: going[0]]]], axis=1)
    for t in range(1, len(going)):
        at = begins[: going[t]] + t
        routes = best[: going[t], :, None] + model.transitions
        came[at] = routes.argmax(axis=1)
        best[: going[t]] = routes.max(axis=1)
        best[: going[t], 1] += scores[at]
    now = best.argmax(axis=1)
    for t in range(len(going) - 1, -1, -1):
        at = begins[: going[t]] + t
        labels[at] = now[: going[t]]
        now[: going[t]] = came[at, now[: going[t]]]
    return labels


def train_line_model(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit the field on at most ``most`` labelled documents, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Only line features reach the driver.
    """
    picked = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            lines = read_lines(text_column(batch, "text"))
            parts = [lines.features[a:z].astype(np.float32).tobytes() for a, z in zip(lines.first[:-1], lines.first[1:])]
            yield pa.record_batch([batch.column(0), pa.array(parts, pa.binary())], names=["quality", "features"])

    rows = (
        docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(F.col("quality").cast("int"), "text")
        .mapInArrow(read, "quality int, features binary").toArrow()
    )
    parts = [np.frombuffer(p, np.float32).reshape(-1, _FEATURES) for p in rows.column("features").to_pylist()]
    if not parts:
        return LineModel(np.eye(1, _FEATURES)[0], np.zeros((2, 2)))
    sizes = [len(p) for p in parts]
    return fit_line_model(np.concatenate(parts).astype(float), np.repeat(rows.column("quality").to_numpy(), sizes),
                          np.concatenate(([0], np.cumsum(sizes))))


def judge_lines(docs: DataFrame, model: LineModel) -> DataFrame:
    """Per document: its counts, the share of its characters on content lines, and whether it is kept."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            lines = read_lines(text_column(batch, "text"))
            n = lines.counts
            content = label_lines(lines.features, lines.first, model)
            share = per_text(content * lines.chars, lines.first) / np.maximum(1, n["word_chars"])
            failed = (n["n_words"] < MIN_WORDS) | (100 * n["n_repeat_words"] > MAX_REPEATED_PERCENT * n["n_words"])
            kept = ~failed & (share >= MIN_CONTENT_SHARE)
            yield pa.record_batch(
                [batch.column(0), *(pa.array(v.astype(np.int64)) for v in n.values()), pa.array(failed), pa.array(kept), pa.array(share)],
                names=["doc_id", *n, "base_failed", "kept", "content_share"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        judge,
        f"doc_id {id_type}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, content_share double",
    )
