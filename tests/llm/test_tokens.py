"""Tokenising and packing against the tokenizers' own results."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from sheetfold.llm.packing import WordCodec, best_two_fit, pack_documents, token_pieces
from sheetfold.llm.pieces import PieceCodec, encode_pieces
from sheetfold.llm.tokenfiles import tokenizer_file
from tests.llm.conftest import by_key

ODD = ["", " ", "  ", "a ", " a", "a  b", "\n", "a\n b▁c ▁ ", "\x00a \x00", "<s> </s>", "日本語 é", "a\tb", " " * 40 + "a"]


def test_pieces_equal_the_library_on_random_texts():
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        codec = PieceCodec(file.read())
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choice(" \n▁abé日<s>/.A") for _ in range(draw.randint(0, 12))) for _ in range(2000)]
    for text, (ids, decoded) in zip(texts, codec.encode(texts), strict=True):
        expected = [*library.encode(text), library.eos_id()]
        assert ids.tolist() == expected
        assert decoded == library.decode(expected)


def test_pieces_of_null_repeated_and_missing_rows(texts):
    rows = encode_pieces(texts([(1, None), (2, "a b"), (2, "a b"), (None, "")]), tokenizer_file("piece_bpe_32k.model")).collect()
    assert sorted((len(r["ids"]), r["decoded"]) for r in rows) == [(1, ""), (1, ""), (3, "a b"), (3, "a b")]
    assert encode_pieces(texts([]), tokenizer_file("piece_bpe_32k.model")).count() == 0


def test_packing_places_every_piece_once_without_gaps(texts):
    draw = random.Random(2)
    docs = [(i, " ".join(draw.choice(["the", "cat,", "naïve", "x1"]) for _ in range(draw.choice([3, 50, 700, 5000])))) for i in range(60)]
    docs += [(100, None), (101, ""), (100, None)]
    rows = pack_documents(texts(docs)).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    expected = []
    for key, text in docs:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [(key, n, s, len(ids[s : s + 2048]), zlib.crc32(ids[s : s + 2048].tobytes())) for n, s in enumerate(range(0, len(ids), 2048))]
    assert sorted(tuple(r)[:5] for r in rows) == sorted(expected)
    sequences = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    assert pack_documents(texts([])).count() == 0


def test_word_parts_give_the_ids_of_whole_texts():
    path = tokenizer_file("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        codec = WordCodec(file.read())
    draw = random.Random(3)
    marks = ["<|endoftext|>", "<|ENDOFTEXT|>b,", "it's", "don't'", "H\u0331a", "İ.", "ΑΣ.", "\u0958,", "École!", "a),", "12,3", "...", "x_", "\ty\r", "日本語。", "", "\n"]
    texts = ["", *marks, *("".join(draw.choice([*marks, " ", "a", "."]) for _ in range(draw.randint(0, 9))) for _ in range(2000))]
    expected = [x.ids for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in codec.encode(pa.array(texts, pa.large_string()))] == expected


def test_two_smaller_documents_replace_the_smallest_one():
    counts = np.zeros(11, int)
    counts[[6, 3, 2]] = 1, 1, 2  # greedy: 6 + 3, and a gap of 1 that 6 + 2 + 2 fills
    assert best_two_fit(counts, 10) == [([6, 2, 2], 1), ([3], 1)]


def test_piece_ids_are_returned_on_request(texts):
    rows = by_key(token_pieces(texts([(1, "the cat")]), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True))
    assert rows[1]["length"] == len(rows[1]["ids"]) and rows[1]["ids"][-1] == 0
