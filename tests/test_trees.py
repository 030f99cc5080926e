import itertools
import random
from math import factorial

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lotwise.functions import listing as L
from lotwise.operators import trees
from lotwise.operators.trees import read_leaves, tree_attributions, tree_prediction

ROWS = "uid string, Mileage int, YOM int, Make string, Used string, City string, Color string, Transmission string, Model string, Area string"
LEAVES = "model_name string, version int, tree int, leaf int, value double, path array<struct<feature string, op string, threshold double, level string>>"
MAKES, AREAS = ("Toyota", "toyota", "Lada", ""), (" Yaba", "Yaba", " Ikeja")


def made_up_listings(n, seed):
    draw = random.Random(seed)
    some = lambda *values: None if draw.random() < 0.05 else draw.choice(values)
    return [(f"{seed}-{i}", some(*range(0, 90, 10)), some(*range(2000, 2012)), some(*MAKES), some("Brand New", "Used"), some("Lagos", "Abuja"),
             some("Red", "Other"), some("Manual", "Automatic"), some("A", "B"), some(*AREAS)) for i in range(n)]


def made_up_forest(seed):
    """Trees of complementary conditions, some on one feature twice, and leaves with broken conditions."""
    draw, rows = random.Random(seed), [("m", 3, 0, 0, 500.0, []), ("m", 2, 0, 0, 9.0, [])]

    def grow(tree, path):
        if len(path) == 4 or (path and draw.random() < 0.2):
            rows.append(("m", 3, tree, len(rows), draw.uniform(-50, 90), path))
            return
        feature = draw.choice(L.MODEL_FEATURES[:3] + ["Area"])
        if feature in L.NUMERIC_FEATURES:
            operand, ops = (float(draw.choice((30, 45, 2005))), None), ("<=", ">")
        else:
            operand, ops = (None, draw.choice(MAKES if feature == "Make" else AREAS)), ("=", "!=")
        for op in ops:
            grow(tree, [*path, (feature, op, *operand)])

    for tree in range(1, 6):
        grow(tree, [])
    broken = [None, ("Make", "<=", 1.0, None), ("Make", "=", 1.0, None), ("YOM", "=", None, "x"), ("YOM", ">", None, "x"), ("uid", "=", None, "x"),
              (None, "=", None, "x"), ("Make", None, None, "x")]
    rows += [("m", 3, 9, i, 1000.0, [c]) for i, c in enumerate(broken)] + [("m", 3, 9, 99, 1000.0, None)]
    return rows + rows[:3]


def predict(row, leaves):
    """Walk every path of every leaf."""
    total, known = 0.0, set()
    for _, version, tree, leaf, value, path in leaves:
        if version != 3 or path is None or (tree, leaf) in known:
            continue
        known.add((tree, leaf))
        for c in path:
            x = row.get(c[0]) if c and c[0] in L.MODEL_FEATURES else None
            numeric = c and c[0] in L.NUMERIC_FEATURES
            met = x is not None and (
                (numeric and c[2] is not None and ((c[1] == "<=" and x <= c[2]) or (c[1] == ">" and x > c[2])))
                or (not numeric and c[3] is not None and ((c[1] == "=" and x == c[3]) or (c[1] == "!=" and x != c[3]))))
            if not met:
                break
        else:
            total += value
    return total


@pytest.fixture(scope="module")
def forest(spark):
    rows = made_up_forest(4)
    return rows, read_leaves(spark.createDataFrame(rows, LEAVES), "m", 3)


def as_dicts(rows):
    names = [c.split()[0] for c in ROWS.split(", ")]
    return [dict(zip(names, r)) for r in rows]


def test_predictions_equal_a_walk_of_all_paths(spark, forest):
    listings = made_up_listings(400, 1)
    scored = spark.createDataFrame(listings, ROWS).select("uid", tree_prediction(forest[1]).alias("p"))
    assert {r["uid"]: r["p"] for r in scored.collect()} == pytest.approx({r["uid"]: predict(r, forest[0]) for r in as_dicts(listings)})


def test_attributions_equal_enumeration_of_all_feature_sets(spark, forest):
    listings, background = made_up_listings(6, 2), made_up_listings(25, 3)
    background += background[:5]
    found = tree_attributions(spark.createDataFrame(listings, ROWS), spark.createDataFrame(background, ROWS), forest[1])
    phi = {(r["uid"], r["feature"]): r["phi"] for r in found.collect()}
    assert len(phi) == 9 * len(listings)
    used = ["Mileage", "YOM", "Make", "Area"]  # the features on the paths; others add nothing to any set
    others = as_dicts(background)
    for row in as_dicts(listings):
        worth = {}
        for n in range(len(used) + 1):
            for chosen in itertools.combinations(used, n):
                mixed = ({**b, **{f: row[f] for f in chosen}} for b in others)
                worth[frozenset(chosen)] = sum(predict(m, forest[0]) for m in mixed) / len(others)
        for f in L.MODEL_FEATURES:
            weight = lambda s: factorial(len(s)) * factorial(len(used) - len(s) - 1) / factorial(len(used))
            expected = sum(weight(s) * (worth[s | {f}] - worth[s]) for s in worth if f not in s) if f in used else 0
            assert phi[row["uid"], f] == pytest.approx(expected, abs=1e-6)


def test_versions_without_leaves_predict_nothing(spark):
    leaves = read_leaves(spark.createDataFrame([], LEAVES), "m", 1)
    rows = spark.createDataFrame(made_up_listings(2, 1), ROWS)
    assert leaves == [] and {r[0] for r in rows.select(tree_prediction(leaves)).collect()} == {0.0}
    assert tree_attributions(rows, rows, leaves).agg(F.max(F.abs("phi"))).first()[0] == 0


def test_conditions_are_tested_once_for_each_distinct_value(monkeypatch):
    tested = []
    monkeypatch.setitem(trees._COMPARE, "=", lambda values, operand: tested.append(len(values)) or values == operand)
    leaf = trees.Leaf(0, 1.0, (trees.Condition("Make", "=", "Lada"),))
    found, = trees._Patterns([leaf]).of(pd.DataFrame({"Make": ["Lada", "Toyota", None] * 100}))
    assert found.tolist() == [1, 0, 0] * 100 and tested == [2]
