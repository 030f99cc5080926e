"""Scoring and explaining exported tree ensembles (one row per leaf in ``model_trees``).

A leaf is reached by a listing that meets every condition on its path; a prediction is the
sum of the values of the leaves reached. A condition that is null, lacks a part, or does not
fit its feature is never met, nor is one on a feature that the listing lacks.

* ``tree_prediction`` turns the paths back into nested cases, one for each tree, so a row
  only evaluates the conditions on its own way down, inside the JVM.
* ``tree_attributions`` gives exact Shapley values against a whole background table. What a
  leaf adds depends only on which features meet its conditions. So one pass counts, per leaf,
  how many background rows meet which, the counts give the values of every such pattern, and a
  second pass looks up each listing's own patterns. No listing is paired with a background row.

Only one version's leaves and counts pass through the driver; they grow with the model, not
with the listings.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from math import factorial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions import listing as L

LEAF_KEYS = ["model_name", "version", "tree", "leaf"]
_OPPOSITE = {"<=": ">", ">": "<=", "=": "!=", "!=": "="}
_COMPARE = {"<=": operator.le, ">": operator.gt, "=": operator.eq, "!=": operator.ne}


class Condition(NamedTuple):
    feature: str
    op: str
    operand: float | str


class Leaf(NamedTuple):
    tree: int
    value: float
    path: tuple[Condition, ...]


def _condition(c) -> Condition | None:
    """A stored condition, or none if it can never be met."""
    if c is None:
        return None
    numeric = c["feature"] in L.NUMERIC_FEATURES and c["op"] in ("<=", ">")
    textual = c["feature"] in L.CATEGORICAL_FEATURES and c["op"] in ("=", "!=")
    operand = c["threshold"] if numeric else c["level"] if textual else None
    return None if operand is None else Condition(c["feature"], c["op"], operand)


def read_leaves(trees: DataFrame, model_name: str, version: int) -> list[Leaf]:
    """The leaves of one version that a listing can reach, copies left out."""
    rows = (
        trees.where((F.col("model_name") == model_name) & (F.col("version") == version))
        .dropDuplicates(LEAF_KEYS).where("path is not null and value is not null").select("tree", "value", "path").collect()
    )
    leaves = [(r["tree"], r["value"], tuple(map(_condition, r["path"]))) for r in rows]
    return sorted((Leaf(*leaf) for leaf in leaves if None not in leaf[2]), key=repr)


def _met(c: Condition) -> Column:
    value, operand = F.col(c.feature), F.lit(c.operand)
    return {"<=": value <= operand, ">": value > operand, "=": value == operand, "!=": value != operand}[c.op]


def _cases(leaves: Sequence[Leaf], depth: int = 0) -> Column:
    """The sum of the leaves reached, given that their first ``depth`` conditions are met."""
    total = F.lit(float(sum(leaf.value for leaf in leaves if len(leaf.path) == depth)))
    branches: dict[Condition, list[Leaf]] = {}
    for leaf in leaves:
        if len(leaf.path) > depth:
            branches.setdefault(leaf.path[depth], []).append(leaf)
    while branches:
        condition, below = branches.popitem()
        case = F.when(_met(condition), _cases(below, depth + 1))
        opposite = condition._replace(op=_OPPOSITE[condition.op])
        if opposite in branches:
            case = case.when(_met(opposite), _cases(branches.pop(opposite), depth + 1))
        total = total + case.otherwise(0.0)
    return total


def tree_prediction(leaves: Sequence[Leaf]) -> Column:
    """The price that an ensemble predicts for a row with the listing features."""
    total = F.lit(0.0)
    for tree in sorted({leaf.tree for leaf in leaves}):
        total = total + _cases([leaf for leaf in leaves if leaf.tree == tree])
    return total


class _Patterns:
    """Which conditions of each leaf a batch of listings meets, feature by feature.

    The features on a leaf's path are numbered; a pattern has a bit for each whose conditions
    are all met. Leaf i has ``2**len(features[i])`` patterns, counted from ``first[i]``.
    """

    def __init__(self, leaves: Sequence[Leaf]):
        self.values = np.array([leaf.value for leaf in leaves])
        self.features, self.tests = [], {}
        for leaf in leaves:
            tests: dict[str, frozenset[Condition]] = {}
            for c in leaf.path:
                tests[c.feature] = tests.get(c.feature, frozenset()) | {c}
            self.features.append([(L.MODEL_FEATURES.index(f), test) for f, test in tests.items()])
            self.tests.update((test, f) for f, test in tests.items())
        self.columns = sorted(set(self.tests.values()))
        sizes = np.array([1 << len(f) for f in self.features], np.int64)
        self.first = np.concatenate(([0], np.cumsum(sizes)))

    def of(self, rows: pd.DataFrame) -> Iterator[np.ndarray]:
        """For each leaf, every row's pattern. Conditions are tested once for each distinct value."""
        values = {f: pd.factorize(rows[f]) for f in self.columns}
        met = {}
        for test, feature in self.tests.items():
            codes, distinct = values[feature]
            fits = np.ones(len(distinct) + 1, np.int64)
            fits[-1] = 0  # missing values have the code -1
            for c in test:
                fits[:-1] &= _COMPARE[c.op](distinct, c.operand)
            met[test] = fits[codes]
        for features in self.features:
            pattern = np.zeros(len(rows), np.int64)
            for bit, (_, test) in enumerate(features):
                pattern += met[test] << bit
            yield pattern


def _shapley_weights(k: int) -> np.ndarray:
    """What the worth of each set of k players adds to each player's Shapley value."""
    out = np.zeros((1 << k, k))
    for members in range(1 << k):
        size = members.bit_count()
        for player in range(k):
            if members >> player & 1:
                out[members, player] = factorial(size - 1) * factorial(k - size) / factorial(k)
            else:
                out[members, player] = -factorial(size) * factorial(k - size - 1) / factorial(k)
    return out


def _pattern_values(value: float, counts: np.ndarray) -> np.ndarray:
    """The Shapley values of a leaf's features for a listing of each pattern.

    With the features of a set taken from the listing, the leaf is reached by the background
    rows that meet the conditions on all others, if the listing meets those of the set.
    """
    k = len(counts).bit_length() - 1
    every = np.arange(1 << k)
    share = np.array([counts[(every & others) == others].sum() for others in every]) / max(1, counts.sum())
    worth = np.where(every[None, :] & ~every[:, None], 0.0, share[(every.size - 1) ^ every][None, :]) * value
    return worth @ _shapley_weights(k)


def pattern_counts(rows: DataFrame, patterns: _Patterns) -> np.ndarray:
    """How many rows have each pattern of each leaf, counted in one pass."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(patterns.first[-1], np.int64)
        for batch in batches:
            for first, end, pattern in zip(patterns.first, patterns.first[1:], patterns.of(batch)):
                total[first:end] += np.bincount(pattern, minlength=end - first)
        yield pd.DataFrame({"place": np.flatnonzero(total), "n": total[total > 0]})

    sums = rows.select(*L.MODEL_FEATURES).mapInPandas(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(patterns.first[-1], np.int64)
    counts[sums["place"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    return counts


def tree_attributions(rows: DataFrame, background: DataFrame, leaves: Sequence[Leaf], key: str = L.KEY) -> DataFrame:
    """``key``, ``feature`` and ``phi`` for every row and listing feature.

    A row's values add up to its prediction less the mean prediction of the background.
    """
    patterns = _Patterns(leaves)
    counts = pattern_counts(background, patterns)
    tables = [np.ascontiguousarray(_pattern_values(v, counts[a:z]).T) for v, a, z in zip(patterns.values, patterns.first, patterns.first[1:])]

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            phi = np.zeros((len(L.MODEL_FEATURES), len(batch)))
            for features, table, pattern in zip(patterns.features, tables, patterns.of(batch)):
                for column, (feature, _) in enumerate(features):
                    phi[feature] += table[column].take(pattern)
            yield pd.DataFrame({key: batch[key], **dict(zip((f"_{f}" for f in L.MODEL_FEATURES), phi))})

    key_type = rows.schema[key].dataType.simpleString()
    wide = rows.select(key, *L.MODEL_FEATURES).mapInPandas(explain, f"`{key}` {key_type}, " + ", ".join(f"_{f} double" for f in L.MODEL_FEATURES))
    return wide.withColumnsRenamed({f"_{f}": f for f in L.MODEL_FEATURES}).unpivot(key, L.MODEL_FEATURES, "feature", "phi")
