"""Multinomial naive Bayes for many classes and wide vocabularies.

A dense model has a weight for each class and slot. Most levels never meet most classes,
so this one keeps only the sums that aren't zero: Spark adds them up, and they grow with the
pairs of class and level that occur. One is added to every sum, as usual, so a pair that
never occurred has a logarithm of zero and costs nothing.

Features are numbers that aren't negative, and indices that each stand for a one in the slot
of their level. An index beyond the column's levels stands for a missing or unseen value.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.operators.slot_regression import row_blocks, slot_numbers

#: Rows are scored so many at a time that rows times classes stay near this number.
BLOCK_SCORES = 500_000


@dataclass
class SparseBayes:
    label: str
    numeric: Sequence[str]
    indexed: Sequence[str]
    widths: Sequence[int]
    prior: np.ndarray  # by class
    total: np.ndarray  # by class, the logarithm of its sums' sum
    first: np.ndarray  # by slot, where its classes begin
    classes: np.ndarray
    logs: np.ndarray

    def _scores(self, rows: pa.RecordBatch) -> np.ndarray:
        scores, size = np.tile(self.prior, (rows.num_rows, 1)), np.zeros(rows.num_rows)

        def weights(slots: np.ndarray) -> np.ndarray:
            out = np.zeros((len(slots), len(self.prior)))
            for row, slot in zip(out, slots):
                if slot >= 0:
                    own = slice(self.first[slot], self.first[slot + 1])
                    row[self.classes[own]] = self.logs[own]
            return out

        for i, c in enumerate(self.numeric):
            x = rows.column(c).to_numpy(zero_copy_only=False)
            scores += x[:, None] * weights(np.array([i]))
            size += x
        for slots in slot_numbers(rows, self.indexed, self.widths, len(self.numeric)):
            levels, place = np.unique(slots, return_inverse=True)
            scores += weights(levels)[place]
            size += slots >= 0
        return scores - size[:, None] * self.total

    def predict(self, df: DataFrame) -> DataFrame:
        """The label and the likeliest class (``prediction``) of every row."""
        step = max(1, BLOCK_SCORES // len(self.prior))

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [self._scores(batch.slice(at, step)).argmax(axis=1) for at in range(0, batch.num_rows, step)]
                if found:
                    yield pa.record_batch([batch.column(self.label), np.concatenate(found).astype(float)], names=["label", "prediction"])

        return df.select(self.label, *self.numeric, *self.indexed).mapInArrow(choose, "label double, prediction double")


def fit_sparse_bayes(df: DataFrame, label: str, n_classes: int, numeric: Sequence[str], indexed: Sequence[str], widths: Sequence[int]) -> SparseBayes:
    """Fit on rows whose ``label`` is the number of their class."""
    width = len(numeric) + sum(widths)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_blocks(batches):
            kind = rows.column(label).to_numpy().astype(np.int64)
            classes, n = np.unique(kind, return_counts=True)
            pairs, values = [width * n_classes + classes], [n]  # the slot after the last one counts rows
            for i, c in enumerate(numeric):
                pairs.append(i * n_classes + classes)
                values.append(np.bincount(kind, rows.column(c).to_numpy(), n_classes)[classes])
            for slots in slot_numbers(rows, indexed, widths, len(numeric)):
                met, n = np.unique((slots * n_classes + kind)[slots >= 0], return_counts=True)
                pairs.append(met)
                values.append(n)
            yield pa.record_batch([np.concatenate(pairs), np.concatenate(values).astype(float)], names=["pair", "value"])

    sums = df.select(label, *numeric, *indexed).mapInArrow(add_up, "pair long, value double").groupBy("pair").agg(F.sum("value").alias("value")).toArrow()
    pairs, values = (sums.column(c).to_numpy() for c in ("pair", "value"))
    order = np.argsort(pairs)
    (slots, classes), values = np.divmod(pairs[order], n_classes), values[order]
    inner = slots < width
    rows = np.bincount(classes[~inner], values[~inner], n_classes)
    total = np.bincount(classes[inner], values[inner], n_classes)
    return SparseBayes(
        label, numeric, indexed, widths, np.log(rows + 1) - np.log(rows.sum() + n_classes), np.log(total + width),
        np.searchsorted(slots, np.arange(width + 1)), classes[inner].astype(np.int32), np.log(values[inner] + 1))
