import random

from pyspark.sql import functions as F

from lotwise.llm.fingerprints import as_text, combine, fingerprints, likeness


def rows_with(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def by_id(frame):
    return {r["doc_id"]: r["fingerprint"] for r in frame.collect()}


def test_equal_paragraphs_in_any_order_have_equal_fingerprints(spark):
    texts = ["one two\nthree\nfour five", "three\nfour five\none two", "one two\nthree", "one two\nthree\nthree",
             "three one two\nfour five", None, "", "\n", "x " * 50_000, "x " * 50_001]
    found = by_id(fingerprints(rows_with(spark, texts), ["doc_id"]).withColumn("fingerprint", as_text(F.col("fingerprint"))))
    assert found[0] == found[1] and found[5] == found[6]
    assert len(set(found.values())) == len(texts) - 2


def test_paragraphs_can_be_added_and_taken_away(spark):
    found = fingerprints(rows_with(spark, ["a b c\nd e", "f g h\n\ni", "a b c\nd e\nf g h\n\ni"]), ["doc_id"])
    first, second, both = (found.where(f"doc_id = {i}").select(F.col("fingerprint").alias(n)) for i, n in enumerate("xyz"))
    row = first.join(second).join(both).select(
        (combine(F.col("x"), F.col("y")) == F.col("z")).alias("added"), (combine(F.col("z"), F.col("y"), remove=True) == F.col("x")).alias("removed")).first()
    assert row["added"] and row["removed"]


def test_rows_of_one_key_are_one_text(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "c d e"), (2, "c d e\na b"), (None, "a")], "doc_id long, text string")
    found = by_id(fingerprints(rows, ["doc_id"]))
    assert found[1] == found[2] and None in found


def test_likeness_estimates_the_share_of_common_word_pairs(spark):
    draw = random.Random(5)
    words = [str(draw.random()) for _ in range(3000)]
    texts = [" ".join(words[:1000]), " ".join(words[500:1500]), " ".join(words[2000:]), " ".join(words[:1000])]
    found = fingerprints(rows_with(spark, texts), ["doc_id"])
    other = found.select(F.col("doc_id").alias("other"), F.col("fingerprint").alias("g"))
    alike = {(r[0], r[1]): r[2] for r in found.join(other).select("doc_id", "other", likeness(F.col("fingerprint"), F.col("g"))).collect()}
    assert abs(alike[0, 1] - 0.5) < 0.3 and alike[0, 2] < 0.3 and alike[0, 3] == 1
    assert all(alike[a, b] == alike[b, a] for a, b in alike)


def test_no_texts(spark):
    assert fingerprints(rows_with(spark, []), ["doc_id"]).count() == 0
