import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rivulet.llm import hidden_states
from rivulet.llm.hidden_states import HiddenStates, Lexicon, document_likelihood, score_texts, train, word_counts


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


def make(rng, n):
    pools = [[f"{kind}{i}" for i in range(40)] for kind in ("al", "be", "co")]
    return [" ".join(rng.choice(pools[i % 3]) for _ in range(rng.randrange(3, 90))) for i in range(n)]


def test_document_scores(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(hidden_states, "FREQUENT", 50)
    texts = [*make(random.Random(2), 300), None, "", "never seen before", "AL1 al1 \n al2"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    out = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    seen = Counter(t for text, held in zip(texts, out) if not held for t in tokens(text))
    total = sum(seen.values())
    rows = {r.doc_id: r for r in document_likelihood(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        r, own = rows[i], tokens(text)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out[i], len(own), sum(seen[t] > 0 for t in own), total)
        assert math.isclose(r.base_score, sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in own), rel_tol=1e-9)
    held = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_score_is_the_sum_over_state_paths(spark, monkeypatch):
    monkeypatch.setattr(hidden_states, "FREQUENT", 4)
    counts = word_counts(spark.createDataFrame([("a a b c d e",), ("b a f",)], "text string"))
    lexicon = Lexicon.of(counts)
    rng = np.random.default_rng(0)
    emit, steps = rng.random((lexicon.symbols, 3)), rng.random((3, 3))
    model = HiddenStates(np.array([0.2, 0.3, 0.5]), steps / steps.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    rare = [r for r in counts.collect() if np.int64(r.word).astype(np.uint64) not in lexicon.words]
    texts = ["a", "f", "new", "a c f"]
    found = {r.text: r.score for r in score_texts(spark.createDataFrame([(t,) for t in texts], "text string"), counts, lexicon, model, key="text").collect()}
    for text in texts:
        ((_, _, tokens_, kinds, _),) = hidden_states._tokens(pa.array([text]))
        total = 0.0
        for path in np.ndindex(*[3] * len(tokens_)):
            weight = model.start[path[0]]
            for i, (state, token, kind) in enumerate(zip(path, tokens_, kinds)):
                weight *= model.steps[path[i - 1], state] if i else 1
                frequent = np.flatnonzero(lexicon.words == token)
                weight *= model.emit[frequent[0] if len(frequent) else len(lexicon.words) + kind, state]
                if not len(frequent):
                    own = sum(r.n for r in rare if np.int64(r.word).astype(np.uint64) == token)
                    weight *= (own + 1) / (sum(r.n + 1 for r in rare if r.kind == kind) + 1)
            total += weight
        assert found[text] == pytest.approx(math.log10(total), rel=1e-9)


def test_empty_training_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    counts = word_counts(none.select("text"))
    lexicon = Lexicon.of(counts)
    model = train(none.select("text"), lexicon, rounds=1)
    (row,) = score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), counts, lexicon, model).collect()
    assert row.n_known == 0 and row.base_score == 0 and row.score < 0


@pytest.mark.parametrize("window", [1, 4, 64])
def test_expected_counts_equal_path_sums(monkeypatch, window):
    monkeypatch.setattr(hidden_states, "WINDOW", window)
    rng = np.random.default_rng(3)
    emit, steps, start = rng.random((5, 2)), rng.random((2, 2)), np.array([0.3, 0.7])
    symbols = rng.integers(0, 5, 10)
    first = np.isin(np.arange(10), [0, 3, 9])
    total = hidden_states._expected(HiddenStates(start, steps, emit), symbols, first)
    emissions, moves, starts = np.zeros((5, 2)), np.zeros((2, 2)), np.zeros(2)
    for a, b in ((0, 3), (3, 9), (9, 10)):
        paths = [(p, start[p[0]] * np.prod([emit[s, q] for s, q in zip(symbols[a:b], p)]) * np.prod([steps[x, y] for x, y in zip(p, p[1:])])) for p in np.ndindex(*[2] * (b - a))]
        whole = sum(w for _, w in paths)
        for path, weight in paths:
            starts[path[0]] += weight / whole
            for symbol, state in zip(symbols[a:b], path):
                emissions[symbol, state] += weight / whole
            for x, y in zip(path, path[1:]):
                moves[x, y] += weight / whole
    assert np.allclose(total, np.concatenate([emissions.ravel(), moves.ravel(), starts]))
