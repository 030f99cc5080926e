import random

import pytest

from lotwise.operators.comparables import comparable_prices
from lotwise.plans.listings import raw_listings


def test_comparables_equal_brute_force_with_many_ties(spark):
    draw = random.Random(1)
    rows = [(str(i), draw.choice("AB"), draw.choice("xX"), draw.choice((2001, 2002, 2003, 2004, 2010)), draw.randrange(5)) for i in range(120)] + [("z", "C", "x", 1900, 7)]
    found = comparable_prices(spark.createDataFrame(rows, "uid string, Make string, Model string, YOM int, Price bigint"))
    expected = set()
    for r in rows:
        others = sorted(o[4] for o in rows if o[0] != r[0] and o[1:3] == r[1:3] and abs(o[3] - r[3]) <= 1)
        expected.add((*r, len(others), sum(p < r[4] for p in others), others[(len(others) - 1) // 2] if others else None))
    assert set(map(tuple, found.collect())) == expected
