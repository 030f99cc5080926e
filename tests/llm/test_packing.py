"""Token pieces must equal what the tokenizer gives for whole texts, and fill sequences without gaps."""

import zlib

import numpy as np
from tokenizers import Tokenizer

from lotwise.llm.packing import pack, plan_sequences, tokenize_pieces

# Made up for the test: control tokens, accents that only compose in lower case, odd white space.
TEXTS = [
    "The end. Of it!! a.b c,", None, "", " \n ", "H̱ J̌. <|endoftext|>. X<|ENDOFTEXT|> it's dogs' I'M.", "word). (word.",
    "Été naïve x. 中文。 1234. A1!", "long word. " * 3000, "*** a***\tb&&&\r\n##", "end.", "next",
]


def test_pieces_equal_whole_text_tokens_and_fill_sequences(spark, tokenizer_file):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(0, TEXTS[0])], "doc_id long, text string")
    rows = pack(tokenize_pieces(docs, tokenizer_file)).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    for number, text in [*enumerate(TEXTS), (0, TEXTS[0])]:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], np.uint32)
        expected += [(number, i // 2048, i, len(ids[i : i + 2048]), zlib.crc32(ids[i : i + 2048].tobytes())) for i in range(0, len(ids), 2048)]
    assert sorted(tuple(r)[:5] for r in rows) == sorted(expected)
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_empty_table(spark, tokenizer_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(tokenize_pieces(docs, tokenizer_file)).collect() == []


def test_plan_places_every_piece_once_and_wastes_little():
    rng = np.random.default_rng(5)
    for lengths in (rng.integers(1, 2049, 20000), rng.integers(500, 800, 20000), np.full(7, 2048), np.full(9, 1025)):
        values, counts = np.unique(lengths, return_counts=True)
        wanted = dict(zip(values.tolist(), counts.tolist()))
        places, n_sequences = plan_sequences(wanted)
        placed, used = {}, {}
        for length, first, after, sequence, offset in places:
            placed.setdefault(length, []).append((first, after))
            for k in range(after - first):
                used.setdefault(sequence + k, []).append((offset, length))
        for length, count in wanted.items():
            assert [n for a, z in sorted(placed[length]) for n in range(a, z)] == list(range(count))
        assert len(used) == n_sequences
        assert all(sum(x[1] for x in one) <= 2048 for one in used.values())
        least = max(-(-int(lengths.sum()) // 2048), int((lengths > 1024).sum()))
        assert n_sequences <= 1.05 * least + 1
