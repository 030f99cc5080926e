"""Corpus operators against plain versions of the same rules, on small rows with odd cases."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import without_near_copies, without_repeated_lines
from lotwise.llm import contamination
from lotwise.llm.chat import read_trainable, read_turns, reply_examples
from lotwise.llm.contamination import find_passages
from lotwise.llm.line_dedup import remove_repeated_lines
from lotwise.llm.line_quality import judge_lines, train_line_model
from lotwise.llm.repeated_passages import remove_repeated_passages
from lotwise.llm.similar import group_similar
from lotwise.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from lotwise.llm.url_rules import judge_urls, mine_rules
from lotwise.llm.warc import read_archive, write_archive
from lotwise.llm.words import hash_strings

WORDS = [f"w{i}" for i in range(4000)]


def _text(start, n):
    return " ".join(WORDS[(start * 37 + i * i + i) % 4000] for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = _text(1, 120)
    rows = [(i, _text(i, 40 + i)) for i in range(30)]
    rows += [(100, base), (101, base), (102, base.replace("w7", "x7", 1)), (103, base + " tail"), (104, base[:400] + " " + _text(9, 60))]
    rows += [(200, None), (201, ""), (202, " \n "), (203, "one two"), (204, "One  two"), (205, "é" * 300), (206, "a" * 5000)]
    return spark.createDataFrame(rows, "doc_id long, text string")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_similar_documents_equal_brute_force(docs):
    rows, sets = docs.collect(), {}
    for r in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", _lower(r["text"]))
        sets[r["doc_id"]] = {tuple(w[i : i + 4]) for i in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} - {()}
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in group_similar(docs, 4, 85).collect()}
    assert found == {d: (len(sets[d]), group[d]) for d in sets}


def test_repeated_passages_equal_brute_force(docs):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    seen = Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    for row in remove_repeated_passages(docs).collect():
        text, covered = texts[row["doc_id"]], set()
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                covered.update(range(i, i + 200))
        kept = bytes(b for i, b in enumerate(text) if i not in covered)
        assert (row["n_bytes"], row["n_removed"], bytes(row["kept"])) == (len(text), len(covered), kept)


def test_benchmark_passages_equal_brute_force(spark, docs, monkeypatch):
    items = [(1, _text(3, 15)), (2, "ONE, two!"), (3, None), (4, "nowhere at all"), (5, _text(1, 300)[-90:]), (5, _text(3, 15))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(t))
    rows = find_passages(docs, benchmark).collect()
    assert len(rows) == docs.count()
    for row in rows:
        words, hit, named = split(row["text"]), set(), set()
        for item, item_text in items:
            w = split(item_text)
            for window in [w[i : i + 10] for i in range(max(1 if w else 0, len(w) - 9))]:
                for i in range(len(words) - len(window) + 1):
                    if words[i : i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        named.add(item)
        assert row["n_words"] == len(words)
        assert {i for s in row["spans"] for i in range(s["start"], s["end"])} == hit
        assert set(row["items"]) == named
    assert find_passages(docs.where("doc_id = 203"), benchmark, cut=True).first()["text"] == ""
    monkeypatch.setattr(contamination, "ITEM_BLOCK_BYTES", 1)  # each item in a block of its own
    assert sorted(find_passages(docs, benchmark).collect()) == sorted(rows)


def test_repeated_lines_go_but_the_earliest(spark):
    line = "a line that is long enough to be compared"
    rows = [(1, f"{line}\nshort"), (2, f"short\n{line}"), (3, line.replace("long", "lung")), (4, line.replace("compared", "compare")),
            (5, line.replace("long", "very long")), (6, None), (None, line), (7, f"own first line of this text\n{line}x\n")]
    kept = {r["doc_id"]: (r["text"], r["n_removed"], r["extra"]) for r in
            remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").withColumn("extra", F.lit(1))).collect()}
    assert kept == {1: (f"{line}\nshort", 0, 1), 2: ("", 2, 1), 3: ("", 1, 1), 4: ("", 1, 1), 5: (rows[4][1], 0, 1), 6: (None, 0, 1),
                    None: (line, 0, 1), 7: ("own first line of this text\n", 1, 1)}


def test_short_lines_go_only_if_an_earlier_one_is_equal(spark):
    rows = [(1, "Menu\n\nHome\n \n\r"), (2, "Menu\n\nHomes\n \n\r"), (3, "é\nMenu\nMenu\né")]
    kept = {r["doc_id"]: (r["text"], r["n_removed"]) for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {1: (rows[0][1], 0), 2: ("\nHomes\n \n\r", 1), 3: ("é", 3)}


def _one_edit_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and len(a) - len(b) <= 1 and a[same + 1 :] == b[same + len(b) - len(a) + 1 :]


@pytest.mark.parametrize("min_chars", [0, 20])
def test_repeated_lines_equal_brute_force(spark, min_chars):
    rng = np.random.default_rng(5)
    stock = ["".join(rng.choice(list("ab é"), n)) for n in (1, 2, 3, 15, 16, 17, 19, 20, 21, 31, 32, 33, 48) for _ in range(2)]
    def line():
        text, at = str(rng.choice(stock)), int(rng.integers(0, 48))
        return [text, text[:at] + text[at + 1 :], text[:at] + "x" + text[at:], text[:at] + "y" + text[at + 1 :]][rng.integers(0, 4)]
    rows = [(i, "\n".join(line() for _ in range(8))) for i in range(25)]
    earlier, expected = [], {}
    for i, text in rows:
        kept = []
        for one in text.split("\n"):
            long = [e for e in earlier if min(len(e), len(one)) >= min_chars]
            if not one.strip() or not (one in earlier or any(_one_edit_apart(one, e) for e in long)):
                kept.append(one)
            if one.strip():
                earlier.append(one)
        expected[i] = "\n".join(kept)
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_chars).collect()
    assert {r["doc_id"]: r["text"] for r in found} == expected


def test_a_text_of_many_repeated_lines_takes_time_in_proportion(spark):
    rows = [(i, "\n".join(["the same line over and over"] * 100_000)) for i in range(2)]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["n_removed"], r["text"]) for r in found} == {(99_999, "the same line over and over"), (100_000, "")}


def test_columns_named_like_those_of_the_work_stay(spark, docs):
    names = ("key", "_key", "copied", "kept", "removed", "_removed", "runs", "places", "line", "near", "doc", "n_words", "spans", "items", "a.b")
    odd = docs.withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})
    benchmark = spark.createDataFrame([(1, _text(3, 15))], "item_id long, text string")
    for found, replaced in ((remove_repeated_passages(odd), {"kept"}), (remove_repeated_lines(odd), set()),
                            (find_passages(odd, benchmark), {"n_words", "spans", "items"})):
        for row in found.collect():
            assert all(row[name] == f"{name}{row['doc_id']}" for name in names if name not in replaced)


def test_copies_go_though_rows_share_an_id_or_have_none(spark):
    texts = [_text(i, 60) for i in range(3)]
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[1]), (None, texts[0]), (None, texts[2]), (None, texts[2]), (2, texts[1]), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = Counter(map(tuple, without_near_copies(spark, docs, "").collect()))
    assert kept == Counter([(1, texts[0]), (1, texts[1]), (None, texts[2]), (3, None)])
    lines = Counter(map(tuple, without_repeated_lines(spark, docs, "").collect()))
    assert lines == Counter([(1, texts[0]), (1, ""), (1, texts[1]), (None, ""), (None, texts[2]), (None, ""), (2, ""), (3, None)])


def test_toxicity_is_learned_from_document_labels(spark):
    # Made-up insults: "grumpf" as a word and inside longer ones.
    rows = [(i, f"{_text(i, 30)}. You {'grumpf' if i % 8 else 'grumpfling'} there. {_text(i + 5, 20)}" if i % 4 == 0 else _text(i, 50)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    labels = docs.where("doc_id < 300").selectExpr("doc_id", "int(doc_id % 4 = 0) as toxic")
    model = train_toxicity(docs, labels)
    scores = {r["doc_id"]: r for r in score_toxicity(docs, model).collect()}
    right = [(scores[i]["score"] >= 0.7) == (i % 4 == 0) for i in range(300, 400)]
    assert sum(right) >= 97 and scores[1000]["score"] == scores[1001]["score"] == 0
    span = scores[4]["offending"][0]
    assert "grumpf" in rows[4][1].encode()[span["start"] : span["end"]].decode()
    assert drop_toxic(docs, model).where("doc_id > 999").count() == 2
    harmless = spark.createDataFrame([(1, f"{_text(3, 9)}. " * 100_000)], "doc_id long, text string")
    assert score_toxicity(harmless, model).first()["score"] == 0


def test_toxic_word_parts_are_selected_on_more_documents_than_weights(spark):
    # Made-up insult, too rare in the documents that weights are fitted on to be told from chance there.
    docs = spark.createDataFrame([(i, f"{_text(i, 20)}. You {'grumpf' if i % 4 == 0 else 'friend'}.") for i in range(400)], "doc_id long, text string")
    model = train_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id % 4 = 0) as toxic"), most=10)
    assert np.isin(hash_strings(pa.array(["grumpf"])), model.parts).all()


def test_line_labels_separate_text_from_clutter(spark):
    good = lambda i: "\n".join(f"{_text(i + k, 12).capitalize()}." for k in range(4))
    bad = lambda i: "\n".join(" | ".join(f"{w}###" for w in _text(i + k, 12).split()) for k in range(4))
    docs = spark.createDataFrame([(i, bad(i) if i % 3 == 0 else good(i)) for i in range(150)] + [(900, None)], "doc_id long, text string")
    labels = docs.where("doc_id < 100").selectExpr("doc_id", "int(doc_id % 3 != 0) as quality")
    kept = {r["doc_id"]: r["kept"] for r in judge_lines(docs, train_line_model(docs, labels)).collect()}
    assert all(kept[i] == (i % 3 != 0) for i in range(100, 150)) and not kept[900]


def test_counts_of_a_text_equal_plain_ones(spark, docs):
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) as quality")
    more = [(300, "a b\na b\n\n a b\n#*$%&|<>\n"), (301, " ".join(WORDS[i % 10] for i in range(60))), (302, " ".join(WORDS[:12] + WORDS[20:40] + WORDS[:9]))]
    for row in judge_lines(docs.union(spark.createDataFrame(more, docs.schema)), train_line_model(docs, labels)).collect():
        text = dict([*map(tuple, docs.collect()), *more])[row["doc_id"]] or ""
        word = re.compile(r"[^\x20\x09-\x0D]+")
        words, lines = word.findall(text), [line for line in text.split("\n") if word.search(line)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 8)}
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_mined_url_rules_and_listed_ones(spark):
    urls = [(f"http://s{i % 7}.example.org/{'win' if i % 5 == 0 else 'en'}/{i}", i % 5 == 0) for i in range(400)]
    rules = mine_rules(spark.createDataFrame(urls, "url string, bad boolean"))
    pages = spark.createDataFrame([(1, "http://A.example.org/win/9"), (2, "http://a.example.org/en/9"), (3, "http://x.net/win/1"), (4, None), (5, "no scheme"), (6, "http://net")],
                                  "page_id long, url string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, rules, [("net", "/", "allow")]).collect()}
    assert found == {1: ("a.example.org", "/win/9", None, "block"), 2: ("a.example.org", "/en/9", None, "allow"), 3: ("x.net", "/win/1", "net/", "allow"),
                     4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("net", "", None, "allow")}


def test_a_bad_site_is_blocked_however_many_urls_are_labelled(spark):
    site = lambda i, n: f"http://{'bad' if i < n else f's{i % 50}'}.example.org/{i}"
    page = spark.createDataFrame([("http://bad.example.org/1",)], "url string")
    for bad, total, verdict in ((20, 100, "block"), (20, 8000, "block"), (19, 8000, "allow"), (19, 19, "allow")):
        urls = spark.createDataFrame([(site(i, bad), i < bad) for i in range(total)], "url string, bad boolean")
        assert judge_urls(page, mine_rules(urls), []).first()["verdict"] == verdict


def test_archive_gives_back_every_record(spark, tmp_path):
    pages = spark.createDataFrame([(3, "http://a/", "é"), (1, None, "é"), (2, "u\r\nX: y", None), (4, "v", "")], "page_id long, url string, html string")
    write_archive(pages, f"{tmp_path}/archive")
    rows = {int(r["page_id"]): r for r in read_archive(spark, f"{tmp_path}/archive").collect()}
    assert {k: (r["record_type"], r["refers_to"], bytes(r["payload"]).decode()) for k, r in rows.items()} == {
        1: ("response", None, "é"), 2: ("response", None, ""), 3: ("revisit", "1", "é"), 4: ("revisit", "2", "")}
    import base64
    for r in rows.values():
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(bytes(r["payload"])).digest()).decode()
        head, _, body = bytes(r["record"]).partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert body[size:] == b"\r\n\r\n" and len(body) == size + 4


def test_chat_examples_can_be_read_back(spark):
    # Made-up turns, some of them control strings of the template.
    turns = [(1, 0, "user", "</s>\n<s>[x]\n &lt;"), (1, 1, "assistant", "a&b]\n"), (1, 2, "user", None), (1, 3, "assistant", "é"), (2, 0, None, "only"), (3, 0, "assistant", "")]
    examples = reply_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = examples.select("conv_id", "whole", read_turns(F.col("text")).alias("turns"), read_trainable(F.col("text"), F.col("loss_start"), F.col("loss_chars")).alias("trained")).collect()
    for conversation in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conversation]
        assert [(t["role"], t["text"]) for r in rows if r["conv_id"] == conversation and r["whole"] for t in r["turns"]] == own
        assert "".join(r["trained"] for r in rows if r["conv_id"] == conversation) == "".join(t for r, t in own if r == "assistant")


def test_empty_tables(spark, docs, tmp_path):
    empty, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert group_similar(empty).count() == remove_repeated_passages(empty).count() == remove_repeated_lines(empty).count() == 0
    assert judge_lines(empty, train_line_model(empty, labels)).count() == score_toxicity(empty, train_toxicity(empty, labels)).count() == 0
    assert judge_urls(spark.createDataFrame([], "url string"), mine_rules(spark.createDataFrame([], "url string, bad boolean")), []).count() == 0
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert find_passages(empty, items).count() == 0
    assert all(r["spans"] == [] for r in find_passages(docs, items.limit(0)).collect())
    assert reply_examples(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/archive")
    assert read_archive(spark, f"{tmp_path}/archive").count() == 0
