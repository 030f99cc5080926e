import random
from collections import Counter

from pyspark.sql import functions as F

from lotwise.llm.spelling import group_spellings, words_of


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(words):
    counts = {w: n for w, n in Counter(w for w in words if w).items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * counts[w]:
            form[w] = best
    rows = set()
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w))))
    return rows


def found(spark, words):
    return set(map(tuple, group_spellings(spark.createDataFrame([(w,) for w in words], "word string")).collect()))


def test_groups_equal_brute_force(spark):
    # Made-up words over few letters, so that anagrams, repeated letters and near words abound.
    draw = random.Random(3)
    words = ["".join(draw.choices("abé", k=draw.choice((4, 5, 6, 7)))) for _ in range(12_000)]
    words += ["colour"] * 50 + ["color"] * 20 + ["colr"] * 9 + ["colou"] * 5 + [None, "", "x" * 20_000] * 4 + ["x" * 19_999] * 9
    expected = brute_force(words)
    assert any(form != root for _, form, root, *_ in expected if form)
    assert found(spark, words) == expected


def test_no_words(spark):
    assert found(spark, []) == set()


def test_words_are_runs_of_latin_letters(spark):
    text = "Don't STOPK the ÉTÉ-x9y\n"  # with a Kelvin sign, which is no Latin letter
    rows = spark.createDataFrame([(text,), ("Plain ASCII",), (None,)], "t string").select(words_of(F.col("t"))).collect()
    assert [r[0] for r in rows] == [["don", "t", "stop", "the", "ÉtÉ", "x", "y"], ["plain", "ascii"], None]
