"""Fingerprints of texts that don't depend on the order of their paragraphs.

Every paragraph is hashed to a wide vector of small numbers. A text's fingerprint is the
sum of its paragraphs' vectors, lane by lane, modulo powers of two. So a fingerprint can
be updated without the text: add the vector of a new paragraph, subtract that of a
deleted one (``combine``).

A vector has two parts. ``EXACT`` lanes hold hash bits of the whole paragraph and decide
whether two texts have the same paragraphs. The other lanes count, bit by bit, the hashes
of the paragraph's neighbouring word pairs. Counts of unlike texts are independent, so the
correlation of two fingerprints estimates how many word pairs the texts share
(``likeness``), give or take 0.09.

Defined results: paragraphs are the parts between line feeds, empty ones included, so a
null or empty text has one empty paragraph. Rows with equal keys are one text and their
paragraphs add up. The hashes are fast, not secret: don't use them against forgers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lanes of 32 bits that are taken from whole paragraphs.
EXACT = 8
#: Lanes that count word pairs; each hash of a pair has a bit for 64 of them.
COUNTING = 128
_HALF = (1 << 32) - 1


def _wrapped(number: Column) -> Column:
    """A number modulo 2**32, between -2**31 and 2**31 - 1."""
    return ((number + F.lit(1 << 31)).bitwiseAND(F.lit(_HALF)) - F.lit(1 << 31)).cast("int")


def fingerprints(texts: DataFrame, keys: Sequence[str], text: str = "text") -> DataFrame:
    """The keys of each text and its ``fingerprint``, an array of numbers."""
    whole, hashes = [f"_p{i}" for i in range(EXACT // 2)], [f"_h{i}" for i in range(COUNTING // 64)]
    paragraphs = texts.select(*keys, F.explode(F.split(F.coalesce(text, F.lit("")), "\n", -1)).alias("_paragraph"))
    words = paragraphs.select(
        *keys, *(F.xxhash64(F.lit(i), "_paragraph").alias(p) for i, p in enumerate(whole)),
        F.filter(F.split("_paragraph", r"\s+"), lambda w: w != "").alias("_words"))
    following = F.slice("_words", F.lit(2), F.greatest(F.size("_words"), F.lit(1)))
    pairs = words.select(*keys, *whole, F.posexplode_outer(F.zip_with("_words", following, lambda w, after: F.xxhash64(w, after))).alias("_at", "_h0"))
    # A paragraph counts once, with its first pair or with none.
    hashed = pairs.select(
        *keys, *(F.when(F.coalesce(F.col("_at") == 0, F.lit(True)), F.col(p)).alias(p) for p in whole), "_h0",
        *(F.when(F.col("_h0").isNotNull(), F.xxhash64(F.lit(i), "_h0")).alias(h) for i, h in enumerate(hashes) if i))
    sums = {f"{p}_{half}": F.sum(F.shiftrightunsigned(p, 32 * half).bitwiseAND(F.lit(_HALF))) for p in whole for half in (0, 1)}
    # Bits k and k + 32 of a hash are counted in the two halves of one number.
    sums |= {f"{h}_{k}": F.sum(F.shiftrightunsigned(h, k).bitwiseAND(F.lit((1 << 32) + 1))) for h in hashes for k in range(32)}
    totals = hashed.groupBy(*keys).agg(F.count("_h0").alias("_n"), *(s.alias(name) for name, s in sums.items()))
    ones = [F.shiftrightunsigned(f"{h}_{k}", 32 * half).bitwiseAND(F.lit(_HALF)) for h in hashes for k in range(32) for half in (0, 1)]
    surplus = [F.coalesce(2 * n - F.col("_n"), F.lit(0)) for n in ones]
    return totals.select(*keys, F.array(*map(_wrapped, [*(F.col(s) for s in sums if s.startswith("_p")), *surplus])).alias("fingerprint"))


def combine(fingerprint: Column, other: Column, remove: bool = False) -> Column:
    """The fingerprint of a text after the other's paragraphs are added, or taken away."""
    sign = F.lit(-1 if remove else 1).cast("long")
    return F.zip_with(fingerprint, other, lambda a, b: _wrapped(a + sign * b))


def likeness(fingerprint: Column, other: Column) -> Column:
    """From 0 for texts with nothing in common to 1 for texts with the same paragraphs."""
    def product(a: Column, b: Column) -> Column:
        lanes = (F.slice(f, EXACT + 1, COUNTING).cast("array<double>") for f in (a, b))
        return F.aggregate(F.zip_with(*lanes, lambda x, y: x * y), F.lit(0.0), lambda total, p: total + p)

    both = product(fingerprint, fingerprint) + product(other, other)
    shared = F.when(both > 0, 2 * product(fingerprint, other) / both).otherwise(0.0)
    return F.when(fingerprint == other, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), shared)))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as a string that is equal for equal fingerprints only."""
    pairs = (F.shiftleft(fingerprint[i].cast("long"), 32).bitwiseOR(fingerprint[i + 1].cast("long").bitwiseAND(F.lit(_HALF)))
             for i in range(0, EXACT + COUNTING, 2))
    return F.base64(F.unhex(F.concat(*(F.lpad(F.hex(n), 16, "0") for n in pairs))))
