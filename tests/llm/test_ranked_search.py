import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from rivulet.llm import ranked_search
from rivulet.llm.ranked_search import Postings, best_of, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(documents, queries, k):
    counts = [(key, Counter(terms(text))) for key, text in documents]
    counts = [(key, c) for key, c in counts if c]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    for item, text in queries:
        found = []
        for key, c in counts:
            size = 50 + (50 * sum(c.values()) * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * size)) for t in {*terms(text)} if c[t])
            if score > 0:
                found.append((-score, key))
        for rank, (score, key) in enumerate(sorted(found)[:k], 1):
            yield item, rank, key, -score


def rows(rng, n):
    words = ["Alpha", "beta", "ÄRA", "ära", "x1", "of", "of", "of", "the", "the", "rare%d"]
    text = lambda size: " ".join(w % rng.randrange(40) if "%" in w else w for w in rng.choices(words, k=size))
    return [(i, text(rng.randrange(0, 40))) for i in range(n)]


@pytest.mark.parametrize("postings", [60, 1 << 21])
def test_equals_scoring_every_document(spark, monkeypatch, postings):
    monkeypatch.setattr(ranked_search, "FIRST_READ", 2)
    rng = random.Random(postings)
    documents = rows(rng, 400) + [(1000 + i, "Alpha of the rare7, rare7") for i in range(60)]
    documents += [(2000, None), (2001, ""), (2002, "?!"), (2003, "alpha " * 50_000 + "rare1")]
    queries = rows(rng, 15) + [(50, None), (51, "unheard"), (52, "alpha-RARE7"), (53, "the")]
    rng.shuffle(documents)
    docs = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 AS key", "2 AS score", "3 AS name").repartition(5)
    found = search(docs, spark.createDataFrame(queries, "item_id long, text string").selectExpr("*", "7 AS rank"), 9, query_key="item_id")
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(expected(documents, queries, 9))


def test_queries_in_several_passes_and_text_keys(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 40)
    documents = [(f"d{i}", text) for i, text in rows(random.Random(3), 80)]
    queries = [(f"q{i}", text) for i, text in rows(random.Random(4), 6)]
    found = search(spark.createDataFrame(documents, "doc_id string, text string"), spark.createDataFrame(queries, "item_id string, text string"), 5, query_key="item_id")
    assert sorted(map(tuple, found.collect())) == sorted(expected(documents, queries, 5))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert search(none, some.withColumnRenamed("doc_id", "q"), 3, query_key="q").count() == 0
    assert search(some, none.withColumnRenamed("doc_id", "q"), 3, query_key="q").count() == 0


def test_reading_stops_early_when_the_best_are_sure(monkeypatch):
    monkeypatch.setattr(ranked_search, "FIRST_READ", 4)
    n = 4000
    scores = np.arange(n, 0, -1, dtype=np.int64) ** 2
    read = []

    class Watched(np.ndarray):
        def __getitem__(self, at):
            if isinstance(at, slice):
                read.append(at.stop - at.start)
            return np.asarray(self)[at]

    index = Postings.of(np.repeat([0, 1], n), np.tile(np.arange(n), 2), np.tile(scores, 2), 2)
    index.documents = index.documents.view(Watched)
    found, sums = best_of(index, n, np.array([0, 1]), 3)
    assert {*found} >= {0, 1, 2} and sums.max() == 2 * n * n
    assert sum(read) < n / 10
