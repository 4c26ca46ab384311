import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rivulet.llm import token_files
from rivulet.llm.token_files import WordEncoder, read_file, read_token_files, write_token_files


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts():
    rng = random.Random(8)
    words = ["Straße", "don't", "end.", "été,", "12,5", "...", "a b", "<|endoftext|>", "Σας.", "̈x", "x\ty", "中文。", "it's,", "İ.", "\x1c", "🙂,"]
    made = [(i * 3, rng.choice([" ", "  ", "\n"]).join(rng.choice(words) for _ in range(rng.randrange(60)))) for i in range(400)]
    return made + [(5000, None), (5001, ""), (5002, "wort " * 30_000), (5003, "x" * 5000), (6, "twice"), (-4, "below zero")]


def test_round_trip_equals_the_tokenizer(spark, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 4000)
    rows = texts()
    random.Random(1).shuffle(rows)
    folder = str(tmp_path / "ids")
    files = write_token_files(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS key", "2 AS frame"), folder, tokenizer, 1)
    assert files.count() > 3
    found = sorted(tuple(r) for r in read_token_files(files, folder).collect())
    plain = Tokenizer.from_file(tokenizer)
    expected = [(i, [*plain.encode(text or "", add_special_tokens=False).ids, 1]) for i, text in rows]
    described = sorted((i, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, ids in expected)
    assert sorted((i, n, crc) for i, _, n, crc in found) == described
    at = 0
    for _, start, n, _ in sorted(found, key=lambda r: r[1]):
        assert start == at
        at += n
    assert [r[0] for r in sorted(found, key=lambda r: r[1])] == sorted(i for i, _ in rows)
    first = files.orderBy("file").first()
    dictionary = (tmp_path / "ids" / "dictionary").read_bytes()
    ((key, ids),) = read_file(first.path, dictionary, slice(0, 1))
    assert key == -4 and ids.tolist() == dict(expected)[-4]
    with pytest.raises(ValueError):
        next(read_file(first.path, b"other"))


def test_empty_table(spark, tokenizer, tmp_path):
    folder = str(tmp_path / "none")
    files = write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, tokenizer, 1)
    assert read_token_files(files, folder).count() == 0


def test_words_of_letters_skip_cleaning_and_cutting(tokenizer):
    encoder, asked = WordEncoder(tokenizer), []
    plain = encoder.tokenizer

    class Watched:
        def encode_batch_fast(self, words, **options):
            asked.extend(words)
            return plain.encode_batch_fast(words, **options)

    encoder.tokenizer = Watched()
    texts = ["The END, the end. don't", None, "Été\nthe  Straße \u212a Σας,", "", "end"]
    found = encoder.encode(pa.array(texts))
    assert [np.frombuffer(f, encoder.kind).tolist() for f in found] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert set(asked) == {"", ".", ",", "don't", "\u212a", "Σας"}
