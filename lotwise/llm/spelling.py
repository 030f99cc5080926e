"""Find spelling variants: which rare words are a commoner word but for one letter.

Words are compared as multisets of letters, seen as binary vectors with one dimension for
each occurrence of a letter. One inserted, deleted or replaced letter changes at most two
dimensions. So with every dimension as a partition of its own, two such words agree on all
partitions but two, and enumerating the words' letters with one left out gives exact
signatures that any two of them share. Signatures also hold the first or last half of the
word, one of which an edit leaves alone, so few other words share them. Candidates come
from an equi-join of signatures and are verified by edit distance.

Defined results: a word's form is its near word with the highest count, if that is at least
``DOMINANCE`` times its own; of several the first in code-point order. Its root is reached
by going from form to form. Null and too short words are left out, repeated rows are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shorter words have too many near words that mean something else.
MIN_CHARS = 5
#: Rarer words are left out.
MIN_COUNT = 3
#: How many times commoner than a word its form must be.
DOMINANCE = 2
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The runs of Latin letters in a text, with A to Z in lower case."""
    only_ascii = F.octet_length(text) == F.length(text)
    lowered = F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.regexp_extract_all(lowered, F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def _signed(counts: DataFrame) -> DataFrame:
    """The signatures of each word: its letters, or all but one, with a half of the word.

    ``without`` is the letter left out. Two different multisets of letters have at most one
    signature multiset in common for which these differ, so no pair is found twice.
    """
    letters = F.array_sort(F.split("word", ""))
    each = counts.select("word", "n", F.array_join(letters, "").alias("letters"), F.explode(F.array_append(F.array_distinct(letters), "")).alias("without"))
    at = F.instr("letters", F.col("without"))
    rest = F.concat(F.substring(F.col("letters"), F.lit(1), at - 1), F.substring(F.col("letters"), at + 1, F.length("letters")))
    each = each.select("word", "n", "without", F.when(F.col("without") == "", F.col("letters")).otherwise(rest).alias("kept"))
    size = F.ceil(F.length("kept") / 2).cast("int")
    return each.select(
        "word", "n", "without", F.left("word", size).alias("head"),
        F.posexplode(F.array(F.left("word", size), F.right("word", size))).alias("half", "part"), "kept",
    ).select("word", "n", "without", "head", "half", F.xxhash64("half", "kept", "part").alias("signature"))


def near_words(counts: DataFrame) -> DataFrame:
    """Pairs of words, with their counts, that are one edit apart; each pair in both orders."""
    signed = _signed(counts)
    one, other = (signed.select("signature", "half", *(F.col(c).alias(f"{side}_{c}") for c in ("word", "n", "without", "head"))) for side in "ab")
    # Words with equal first halves meet there only.
    met_before = (F.col("half") == 1) & (F.col("a_head") == F.col("b_head"))
    pairs = one.join(other, ["signature", "half"]).where((F.col("a_without") < F.col("b_without")) & ~met_before)
    near = pairs.where(F.levenshtein("a_word", "b_word", 1) == 1)
    order = lambda a, b: F.struct(F.col(f"{a}_word").alias("word"), F.col(f"{b}_word").alias("other"), F.col(f"{b}_n").alias("other_n"))
    return near.select(F.explode(F.array(order("a", "b"), order("b", "a"))).alias("p")).select("p.*")


def _roots(forms: DataFrame) -> DataFrame:
    """Where each word gets to by following forms. Each pass doubles the steps taken."""
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = reached.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        reached = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reached


def group_spellings(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, dominance: float = DOMINANCE) -> DataFrame:
    """Per distinct ``word``: its count ``n``, ``n_near`` near words, ``form`` with ``form_n``, and ``root``.

    ``words`` has one row for each time a word occurs.
    """
    counts = words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count).checkpoint()
    near = near_words(counts).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best"))
    found = counts.join(near, "word", "left")
    is_form = -F.col("best.rank") >= dominance * F.col("n")
    found = found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.other")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n")).checkpoint()
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
