"""Whole-column word splitting and hashing for Arrow batches of texts.

Texts are handled as columns: one byte translation, one split and one dictionary per
block, so that everything after it works on integer arrays instead of Python strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once inside a task; a longer text makes a block of its own.
BLOCK_BYTES = 2 << 20

WHITE_SPACE = b"\t\n\x0b\x0c\r "
_MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def byte_table(is_separator: Callable[[int], bool], lower: bool = True) -> bytes:
    """A translation table: separators become spaces, A-Z become lower case if wanted."""
    return bytes(
        32 if is_separator(b) else b + 32 if lower and 65 <= b <= 90 else b for b in range(256)
    )


#: Words are runs of anything but ASCII white space.
SPACED = byte_table(lambda b: b in WHITE_SPACE)
SPACED_CASED = byte_table(lambda b: b in WHITE_SPACE, lower=False)
#: Words are runs of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = byte_table(lambda b: b < 128 and not chr(b).isalnum())


class Words(NamedTuple):
    """Words of a block of texts: ``codes`` index ``vocabulary``; text i has words first[i]:first[i+1]."""

    codes: np.ndarray
    vocabulary: pa.Array
    first: np.ndarray

    def texts(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A text column with nulls read as empty texts."""
    return pc.fill_null(batch.column(batch.schema.get_field_index(name)).cast(pa.large_string()), "")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each begins (one more than texts)."""
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[starts[0] : starts[-1]], starts - starts[0]


def blocks(batches: Iterable[pa.RecordBatch], name: str, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of text, and at least one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(name))), 0)
        total = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        row = 0
        while row < batch.num_rows:
            before = total[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(total, before + most, side="right")))
            yield batch.slice(row, end - row)
            row = end
    pa.default_memory_pool().release_unused()  # workers live on between tasks


def split_words(texts: pa.Array, table: bytes = SPACED) -> Words:
    data, starts = text_bytes(texts)
    translated = pa.py_buffer(data.tobytes().translate(table))
    clean = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(starts.tobytes()), translated)
    lists = pc.ascii_split_whitespace(clean)
    words, first = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    first = first - (first[0] if len(first) else 0)
    filled = pc.greater(pc.binary_length(words), 0)
    if len(words) and not pc.all(filled).as_py():  # white space at the edges of a text leaves empty words
        kept = filled.to_numpy(zero_copy_only=False)
        first = np.concatenate(([0], np.cumsum(kept)))[first]
        words = words.filter(filled)
    coded = words.dictionary_encode()
    return Words(coded.indices.to_numpy().astype(np.int64), coded.dictionary, first)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each input bit moves all output bits."""
    values = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def powers(count: int, base: int = _MULTIPLIER) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    out = np.full(count, np.uint64(base))
    out[:1] = 1
    return np.multiply.accumulate(out)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every task."""
    data, starts = text_bytes(strings.cast(pa.large_string()))
    lengths = np.diff(starts)
    out = np.zeros(len(lengths), np.uint64)
    if len(data):
        place = np.arange(len(data)) - np.repeat(starts[:-1], lengths)
        letters = mix(np.arange(1, 257, dtype=np.uint64))[data]
        filled = lengths > 0
        out[filled] = np.add.reduceat(letters * powers(int(lengths.max()))[place], starts[:-1][filled])
    return mix(out + lengths.astype(np.uint64))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` values; runs may cross texts, see ``whole_windows``."""
    count = max(0, len(values) - width + 1)
    out = np.zeros(count, np.uint64)
    for k in range(width):
        out *= np.uint64(_MULTIPLIER)
        out += values[k : k + count]
    return mix(out)


def whole_windows(first: np.ndarray, width: int) -> np.ndarray:
    """The first word of each window of ``width`` words that lies in one text."""
    total = int(first[-1])
    if total < width:
        return np.zeros(0, np.int64)
    inside = np.ones(total - width + 1, bool)
    for end in range(1, width):
        at = first[1:-1] - end
        inside[at[(at >= 0) & (at < len(inside))]] = False
    return np.flatnonzero(inside)


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of the values of each text, given where each text begins."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[first[1:]] - total[first[:-1]]
