"""Score documents for toxicity and point at the sentences that cause it.

Multiple-instance learning: only whole documents are labelled, so a document counts as
toxic if at least one of its sentences is. Each sentence gets a logistic score from its
words and word parts (languages that compound words hide an insult inside longer ones); noisy-or
(one minus the product of "not toxic") joins them to the document's score, and the weights are
fitted so that these joint scores match the labels. A sentence without any telling word part
can't be toxic, so a text doesn't become so by being long.

Defined results: a null, empty or wordless text has no sentences and scores 0. Repeated
rows are scored alike. Columns other than the id and the text are never read.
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
    ALPHANUMERIC, blocks, hash_strings, per_text, split_words, text_bytes, text_column, whole_windows,
    window_hashes,
)

THRESHOLD = 0.7
#: Labelled documents that the weights are fitted on, at most.
TRAINING_DOCUMENTS = 6000
#: Labelled documents that the word parts are selected on, at most; they hold the former.
SELECTION_DOCUMENTS = 60_000
#: Word parts that weigh in a score, at most; the ones most typical of toxic documents.
MAX_FEATURES = 4000
#: Least log-likelihood ratio between toxic and other documents that lets a word part weigh in.
MIN_EVIDENCE = 15.0
#: Lengths of the word parts, in bytes; a word's start counts as one.
PART_LENGTHS = (5, 6)

_ENDS = b".!?\n"
_SENTENCES = bytes(10 if b in _ENDS else 32 if b == 10 else b for b in range(256))


class ToxicityModel(NamedTuple):
    """Weights of the word parts with these hashes (ascending), and of a sentence as such."""

    parts: np.ndarray
    weights: np.ndarray
    bias: float


class Sentences(NamedTuple):
    """The sentences of a block of texts and their distinct words, as numbers in ``vocabulary``."""

    vocabulary: pa.Array
    word: np.ndarray
    sentence: np.ndarray  # the sentence of each word
    first: np.ndarray  # where each text's sentences begin
    starts: np.ndarray  # the first byte of each sentence in the block, and the end of the last


def read_sentences(texts: pa.Array) -> Sentences:
    data, starts = text_bytes(texts)
    ended = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(starts.tobytes()), pa.py_buffer(data.tobytes().translate(_SENTENCES)))
    lists = pc.split_pattern(ended, "\n")
    sentences, first = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    words = split_words(sentences, ALPHANUMERIC)
    size = len(words.vocabulary) + 1
    distinct = np.sort(words.texts() * size + words.codes)
    fresh = np.ones(len(distinct), bool)
    fresh[1:] = distinct[1:] != distinct[:-1]
    sentence, word = np.divmod(distinct[fresh], size)
    # Sentences of one text are one byte apart, the last of a text touches the next text's first.
    lengths = pc.binary_length(sentences).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    lengths[first[1:] - 1] -= 1
    return Sentences(words.vocabulary, word, sentence, first, np.concatenate(([0], np.cumsum(lengths))))


def word_parts(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word and of its parts, and the word that each belongs to."""
    data, starts = text_bytes(vocabulary.cast(pa.large_string()))
    marked = np.insert(data, starts[:-1], ord("^")).astype(np.uint64)
    first = starts + np.arange(len(starts))
    parts, words = [hash_strings(vocabulary)], [np.arange(len(vocabulary))]
    for length in PART_LENGTHS:
        at = whole_windows(first, length)
        parts.append(window_hashes(marked, length)[at])
        words.append(np.searchsorted(first, at, side="right") - 1)
    return np.concatenate(parts), np.concatenate(words)


def _evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log-likelihood ratio of a part being likelier in toxic documents; 0 if it isn't."""
    share = (toxic + clean) / (n_toxic + n_clean)
    def fit(k: np.ndarray, n: int, p: np.ndarray) -> np.ndarray:
        p = np.clip(p, 1e-12, 1 - 1e-12)
        return k * np.log(p) + (n - k) * np.log(1 - p)
    gain = fit(toxic, n_toxic, toxic / n_toxic) + fit(clean, n_clean, clean / n_clean) - fit(toxic, n_toxic, share) - fit(clean, n_clean, share)
    return np.where(toxic * n_clean > clean * n_toxic, 2 * gain, 0)


def fit_weights(labels: np.ndarray, sentence_first: np.ndarray, sentence: np.ndarray, part: np.ndarray,
                n_parts: int, steps: int = 200) -> tuple[np.ndarray, float]:
    """Fit the weights of word parts so that noisy-or over each document's sentences matches its label."""
    n_sentences = int(sentence_first[-1])
    doc = np.repeat(np.arange(len(labels)), np.diff(sentence_first))
    toxic = labels[doc] == 1
    telling = np.bincount(sentence, minlength=n_sentences) > 0
    theta = np.zeros(n_parts + 1)
    theta[-1] = -5.0
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = theta[-1] + np.bincount(sentence, theta[part], n_sentences)
        total = np.bincount(doc, np.where(telling, np.logaddexp(0, z), 0), len(labels))  # -log P(no sentence is toxic)
        pull = 1 / np.maximum(np.expm1(np.minimum(total, 500)), 1e-6)  # for toxic documents, shared out over their sentences
        slope = telling * np.where(toxic, -pull[doc], 1.0) / (1 + np.exp(-z))
        down = np.append(np.bincount(part, slope[sentence], n_parts), slope.sum()) / len(labels)
        down[:-1] += 1e-5 * theta[:-1]
        mean = 0.9 * mean + 0.1 * down
        spread = 0.99 * spread + 0.01 * down**2
        theta -= 0.15 * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-7)
    return theta[:-1], float(theta[-1])


def _select_parts(labelled: DataFrame) -> np.ndarray:
    """Hashes of the word parts most typical of toxic documents, ascending; none if only one label occurs."""
    n_toxic, n_clean = labelled.select(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") != 1)).first()
    if not n_toxic or not n_clean:
        return np.zeros(0, np.uint64)

    def count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            found = read_sentences(text_column(batch, "text"))
            part, word = word_parts(found.vocabulary)
            order = np.argsort(word, kind="stable")
            part, first = part[order], np.searchsorted(word[order], np.arange(len(found.vocabulary) + 1))
            distinct, code = np.unique(part, return_inverse=True)
            at = np.searchsorted(found.sentence, found.first)
            counts = np.zeros((2, len(distinct)), np.int64)
            for toxic, a, z in zip(batch.column(0).to_numpy() == 1, at[:-1], at[1:]):
                words = np.unique(found.word[a:z])
                counts[int(toxic), np.unique(code[_ranges(first[words], first[words + 1])])] += 1
            yield pa.record_batch([pa.array(distinct.view(np.int64)), pa.array(counts[1]), pa.array(counts[0])], names=["part", "in_toxic", "in_clean"])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = _evidence(batch.column(1).to_numpy(), batch.column(2).to_numpy(), n_toxic, n_clean)
            yield pa.record_batch([batch.column(0), pa.array(evidence)], names=["part", "evidence"])

    best = (
        labelled.mapInArrow(count_parts, "part long, in_toxic long, in_clean long")
        .groupBy("part").agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
        .where("in_toxic > 0").mapInArrow(weigh, "part long, evidence double")
        .where(F.col("evidence") >= MIN_EVIDENCE).orderBy(F.desc("evidence"), "part").limit(MAX_FEATURES)
    )
    return np.sort(best.select("part").toArrow().column(0).to_numpy().view(np.uint64))


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS,
                   most_selecting: int = SELECTION_DOCUMENTS) -> ToxicityModel:
    """Select word parts on at most ``most_selecting`` labelled documents, picked by a hash of their id, and fit their weights on ``most``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) of the documents that may be learned
    from. Only places of selected word parts reach the driver, no texts.
    """
    known = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    )
    order = F.xxhash64("doc_id"), F.col("doc_id")
    picked = known.orderBy(*order).limit(max(most, most_selecting)).checkpoint()
    labelled, sample = (
        docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("toxic", "text") for some in (picked, picked.orderBy(*order).limit(most)))
    parts = _select_parts(labelled)

    def read_sentence_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            found = read_sentences(text_column(batch, "text"))
            sentence, part = _sentence_parts(found, parts)
            at = np.searchsorted(sentence, found.first)
            cut = lambda values: pa.array([values[a:z].astype(np.int32).tobytes() for a, z in zip(at[:-1], at[1:])], pa.binary())
            yield pa.record_batch(
                [batch.column(0), pa.array(np.diff(found.first)), cut(sentence - np.repeat(found.first[:-1], np.diff(at))), cut(part)],
                names=["toxic", "n_sentences", "sentence", "part"])

    rows = sample.mapInArrow(read_sentence_parts, "toxic int, n_sentences long, sentence binary, part binary").toArrow()
    label = rows.column("toxic").to_numpy()
    if not len(parts) or (label == 1).all() or (label != 1).all():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -5.0)
    first = np.concatenate(([0], np.cumsum(rows.column("n_sentences").to_numpy()))).astype(np.int64)
    sentence = np.concatenate([np.frombuffer(x.as_py(), np.int32) + a for x, a in zip(rows.column("sentence"), first)])
    part = np.concatenate([np.frombuffer(x.as_py(), np.int32) for x in rows.column("part")]).astype(np.int64)
    return ToxicityModel(parts, *fit_weights(label, first, sentence, part, len(parts)))


def _ranges(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """begin[0]..end[0]-1, begin[1]..end[1]-1, ..."""
    length = end - begin
    return np.arange(length.sum()) - np.repeat(np.cumsum(length) - length - begin, length)


def _sentence_parts(found: Sentences, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sentences that hold any of these parts, ascending, and the part's number; once per word."""
    hashes, word = word_parts(found.vocabulary)
    place, there = _find(parts, hashes)
    order = np.argsort(word[there], kind="stable")
    part, word = place[there][order], word[there][order]
    first = np.searchsorted(word, np.arange(len(found.vocabulary) + 1))
    begin, end = first[found.word], first[found.word + 1]
    return np.repeat(found.sentence, end - begin), part[_ranges(begin, end)]


def _find(known: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word stands among the known ones, and whether it is one of them."""
    if not len(known):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    place = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return place, known[place] == words


def score_texts(texts: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, pa.Array]:
    """The score of each text, and the byte ranges of its sentences that are toxic by themselves."""
    found = read_sentences(texts)
    sentence, part = _sentence_parts(found, model.parts)
    z = model.bias + np.bincount(sentence, model.weights[part], int(found.first[-1]))
    telling = np.bincount(sentence, minlength=len(z)) > 0
    total = np.concatenate(([0.0], np.cumsum(np.where(telling, np.logaddexp(0, z), 0))))[found.first]
    bad = telling & (z > 0)
    text = np.repeat(np.arange(len(texts)), np.diff(found.first))[bad]
    begin = found.starts[found.first[:-1]][text]
    spans = pa.StructArray.from_arrays(
        [pa.array(found.starts[:-1][bad] - begin), pa.array(found.starts[1:][bad] - begin)], names=["start", "end"])
    offsets = np.concatenate(([0], np.cumsum(per_text(bad, found.first)))).astype(np.int32)
    return np.clip(-np.expm1(-np.diff(total)), 0, 1), pa.ListArray.from_arrays(offsets, spans)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``score`` of each document, and its ``offending`` sentences."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            yield pa.record_batch([batch.column(0), *score_texts(text_column(batch, "text"), model)], names=["doc_id", "score", "offending"])

    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {id_type}, score double, offending array<struct<start: long, end: long>>")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            yield batch.filter(pa.array(score_texts(text_column(batch, "text"), model)[0] < threshold))

    return docs.mapInArrow(keep, docs.schema)
