import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from rivulet.llm import sentence_pieces
from rivulet.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts():
    rng = random.Random(1)
    parts = ["a", "b", " ", "\n", "th", "e", "in", "▁", "中", "é", "ing", "  ", "0", "1", "=", "==", "🙂", "\t", "<s>"]
    made = ["".join(rng.choice(parts) for _ in range(rng.randrange(50))) for _ in range(3000)]
    return [*made, "", " ", "\n", "      ", "aaaaaaaaa aaaa", "    def f(x):\n        return x\n\n\n  1", "x" * 20_000, "wort " * 20_000]


def test_ids_equal_the_library_and_restore_the_text(model):
    codec, library = PieceCodec(model), SentencePieceProcessor(model_file=model)
    for text, found in zip(texts(), codec.encode(texts())):
        ids = np.frombuffer(found, codec.kind)
        assert ids.tolist() == library.encode(text), text[:80]
        assert codec.decode(ids) == text.replace("▁", " ")


def test_columns_with_odd_rows(spark, model):
    rows = [(1, "Hello wörld"), (1, "Hello wörld"), (2, None), (3, ""), (4, " a  b ")]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS ids")
    found = decode_pieces(encode_pieces(table, model), model).collect()
    assert sorted((r.doc_id, r.text) for r in found) == [(1, "Hello wörld"), (1, "Hello wörld"), (2, ""), (3, ""), (4, " a  b ")]
    assert encode_pieces(table.limit(0), model).count() == 0
    at_once = encode_pieces(table, model, decoded="back").collect()
    assert sorted((r.doc_id, r.ids, r.back) for r in at_once) == sorted((r.doc_id, r.ids, r.text) for r in found)


def test_memory_stays_bounded_with_ever_new_words(model, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "REMEMBERED", 3000)
    monkeypatch.setattr(sentence_pieces, "COMPARED", 2000)
    codec, library, rng = PieceCodec(model), SentencePieceProcessor(model_file=model), random.Random(2)
    for _ in range(20):
        text = " ".join("".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(1000))
        assert np.frombuffer(codec.encode([text])[0], codec.kind).tolist() == library.encode(text)
        assert len(codec.words) <= 4100 and codec.follows.cache_info().currsize <= 2300


def test_short_words_are_encoded_together(model, monkeypatch):
    rng, library = random.Random(3), SentencePieceProcessor(model_file=model)
    text = " ".join("".join(rng.choices("aeinrstheßéE,.1", k=rng.randrange(1, 25))) for _ in range(20_000))
    codec = PieceCodec(model)
    assert np.frombuffer(codec.encode([text])[0], codec.kind).tolist() == library.encode(text)
    assert codec.follows.cache_info().misses == 0  # no pair of pieces was looked at by itself
    monkeypatch.setattr(sentence_pieces, "TOGETHER", 8)
    longer = PieceCodec(model)
    assert longer.encode([text]) == codec.encode([text])
