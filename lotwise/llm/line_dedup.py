"""Remove lines that repeat an earlier line of any document, exactly or but for one edit.

Two lines are one edit apart if deleting one character from each leaves the same text, or
deleting one from the longer leaves the shorter. So every line could be joined with
others on hashes of its deletion variants. Most lines have no near copy at all: one edit
leaves either the first or the last half of a line as it is, so only lines that share a
half with a different line emit variants, and only for the other half.

Defined results: a line's place is its document's id, then its number. A line goes if any
earlier line is equal or one edit away, whether or not that one stays. Lines under
``min_chars`` characters only go if an earlier one is equal, as one edit makes a different
word of a short line; with 0, an edit is allowed in every line. Blank lines stay; they part paragraphs. Rows that share an id share
their places, so they don't displace each other. Rows without an id or a text are left as
they are. All columns stay; ``n_lines`` and ``n_removed`` replace columns of the same names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Unless told otherwise, shorter lines have no near copies, only exact ones.
MIN_CHARS = 20
#: Half-line keys are sent to every task up to this many (16 MB); beyond it they are joined by shuffle.
MAX_BROADCAST_KEYS = 1_000_000
#: Halves are cut at multiples of this, so that lines one character apart nearly always cut alike.
_STEP = 8


def _places(docs: DataFrame) -> DataFrame:
    """Every line that isn't blank, with its place and a 128-bit key."""
    line = F.col("line")
    return (
        docs.where("doc_id is not null and text is not null")
        .select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("number", "line"))
        .where(line.rlike(r"\S"))
        .select(F.struct("doc_id", "number").alias("place"), "line", F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b")).alias("key"))
    )


def _halves(line: Column) -> Column:
    """Keys of a line's first and last half, for lines of its own length and one less."""
    def half(length: Column, last: bool) -> Column:
        size = (F.floor(length / (2 * _STEP)) * _STEP).cast("int")
        part = F.right(line, size) if last else F.left(line, size)
        return F.struct(F.xxhash64(F.lit(last), size, part).alias("half"), size.alias("size"), F.lit(last).alias("last"))
    n = F.length(line)
    same_cut = [half(n, last) for last in (False, True)]
    return F.when(n % (2 * _STEP) == 0, F.array(*same_cut, *(half(n - 1, last) for last in (False, True)))).otherwise(F.array(*same_cut))


def near_copies(places: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The keys of lines that have an earlier line one edit away."""
    places = places.where(F.length("line") >= min_chars)
    halves = places.select("key", "line", "place", F.explode(_halves(F.col("line"))).alias("h")).select("key", "line", "place", "h.*")
    shared = halves.groupBy("half").agg(F.min("key.a").alias("low"), F.max("key.a").alias("high")).where("low != high").select("half").checkpoint()
    if shared.count() <= MAX_BROADCAST_KEYS:
        shared = F.broadcast(shared)
    lines = (
        halves.join(shared, "half", "left_semi")
        .groupBy("key", "line", "size", "last").agg(F.min("place").alias("place"))
    )
    # The kept half ends at ``size`` from the front or the back; the edit lies in the rest.
    n, at = F.length("line"), F.col("at")
    first = F.when(F.col("last"), 1).otherwise(F.col("size") + 1)
    final = F.when(F.col("last"), n - F.col("size")).otherwise(n)
    shorter = F.concat(F.expr("left(line, at - 1)"), F.expr("substring(line, at + 1)"))
    emitted = lines.select("key", "line", "place", F.explode(F.sequence(first, final)).alias("at")).select(
        "key", "place", "at", F.xxhash64(shorter).alias("variant"))
    whole = lines.select("key", "place", F.lit(0).alias("at"), F.xxhash64(F.col("line")).alias("variant"))
    variants = emitted.union(whole)

    # At most one line for each character at each position shares a variant, so these windows stay small.
    by_variant, by_place = Window.partitionBy("variant"), Window.partitionBy("variant", "at")
    found = F.struct("place", "key")
    replaced, deleted, inserted = (
        F.min(found).over(by_place), F.min(F.when(at == 0, found)).over(by_variant), F.min(F.when(at > 0, found)).over(by_variant))
    pairs = (
        variants.withColumn("earlier", F.when(at > 0, F.least(replaced, deleted)).otherwise(inserted))
        .where(F.col("earlier.place") < F.col("place"))
        .select("key", F.col("earlier.key").alias("other")).distinct()
    )
    texts = lines.groupBy("key").agg(F.first("line").alias("line"))
    others = texts.select(F.col("key").alias("other"), F.col("line").alias("other_line"))
    return (
        pairs.join(texts, "key").join(others, "other")
        .where((F.levenshtein("line", "other_line") == 1)).select("key").distinct()
    )


def _without(lines: Column, removed: Column) -> Column:
    """The text of ``lines`` but for the numbers in ``removed``, in time that grows with their number."""
    numbers = F.sequence(F.lit(0), F.size(lines) - 1)
    # Each line's number, doubled, and odd where it goes.
    marks = F.sort_array(F.concat(
        F.transform(F.array_except(numbers, removed), lambda i: 2 * i), F.transform(removed, lambda i: 2 * i + 1)))
    return F.array_join(F.zip_with(lines, marks, lambda line, mark: F.when(mark % 2 == 0, line)), "\n")


def remove_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Documents without the lines that an earlier line makes superfluous."""
    docs = docs.drop("n_lines", "n_removed")
    places = _places(docs)
    earliest = places.groupBy("key").agg(F.min("place").alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1").select("key", "earliest")
    near = near_copies(places, min_chars).withColumn("near", F.lit(True))
    superfluous = earliest.join(near, "key", "full")
    removed = (
        places.select("key", "place").join(superfluous, "key")
        .where("near or place != earliest")
        .groupBy("place.doc_id").agg(F.collect_set("place.number").alias("removed"))
    )
    joined = docs.select("doc_id", F.struct("*").alias("doc")).join(removed, "doc_id", "left")
    text, lines = F.col("doc.text"), F.split("doc.text", "\n", -1)
    kept = F.when(F.col("removed").isNull(), text).otherwise(_without(lines, F.col("removed")))
    return joined.select(
        *(kept.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"))
