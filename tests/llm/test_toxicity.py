import random
import tracemalloc

import numpy as np
import pyarrow as pa

from rivulet.llm.toxicity import fit_on_labels, fit_tagger, toxicity

# Word lists made up for the test: "grub..." words stand for insults.
CLEAN = [f"{a}{b}" for a in ("tal", "mer", "son", "vik", "ora") for b in ("en", "a", "um", "is", "ot", "el")]
BAD = [f"grub{b}" for b in ("en", "a", "um", "is", "ot", "el", "ix", "os")]


def corpus(rng, n):
    rows = []
    for i in range(n):
        words = [rng.choice(CLEAN) for _ in range(rng.randrange(5, 60))]
        toxic = i % 3 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(BAD[:6]).upper()
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_finds_unseen_toxic_texts_and_their_spans(spark):
    rows = corpus(random.Random(1), 300)
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    tagger = fit_on_labels(table.drop("toxic"), table.select("doc_id", "toxic"))
    fresh = [(i, text) for i, text, _ in corpus(random.Random(2), 90)]
    odd = [(1000, None), (1001, ""), (1002, "?! ..."), (1003, "é Grubix! grubos, talen"), (1004, "grubos " + "talen " * 50_000)]
    scored = spark.createDataFrame(fresh + odd, "doc_id long, text string").select("doc_id", "text", toxicity(tagger)("text").alias("t"))
    rows = {r.doc_id: r for r in scored.collect()}
    assert [rows[i].t.score >= 0.5 for i in range(90)] == [i % 3 == 0 for i in range(90)]
    for i in range(0, 90, 3):
        (span,) = rows[i].t.spans
        assert rows[i].text[span.first : span.after].startswith("GRUB")
    assert [rows[i].t.score for i in (1000, 1001, 1002)] == [0, 0, 0]
    assert [rows[1003].text[s.first : s.after] for s in rows[1003].t.spans] in (["Grubix! grubos"], ["Grubix", "grubos"])
    assert rows[1004].t.score >= 0.5 and rows[1004].t.spans[0].after == 6


def test_long_texts_train_the_tagger_too(spark):
    rows = [(i, f"{text} {'talen meren ' * 1500}", toxic) for i, text, toxic in corpus(random.Random(5), 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    tagger = fit_on_labels(table.drop("toxic"), table.select("doc_id", "toxic"))
    assert [r.t.score >= 0.5 for r in table.orderBy("doc_id").select(toxicity(tagger)("text").alias("t")).collect()] == [i % 3 == 0 for i in range(60)]


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "grubel talen"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    tagger = fit_on_labels(docs, labels)
    assert all(r.t.score < 0.5 for r in docs.select(toxicity(tagger)("text").alias("t")).collect())


def test_fitting_needs_little_memory_beside_the_texts():
    texts = pa.array([f"{text} " * 100 for _, text, _ in corpus(random.Random(7), 500)])
    tracemalloc.start()
    try:
        fit_tagger(texts, np.arange(500) % 3 == 0, rounds=1)
        assert tracemalloc.get_traced_memory()[1] < 12 * texts.nbytes
    finally:
        tracemalloc.stop()
