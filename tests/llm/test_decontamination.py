import random
import re

from rivulet.llm.decontamination import benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, window=10):
    out = []
    for doc_id, text in docs:
        words, hit, found = split(text), set(), set()
        for item_id, item in items:
            own = split(item)
            size = min(window, len(own))
            wanted = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1):
                if size and tuple(words[i : i + size]) in wanted:
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return sorted(out)


def test_matches_brute_force_on_shared_passages(spark):
    rng = random.Random(3)
    vocabulary = ["a", "b", "Zug", "über", "x1", "the", "of"]
    draw = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(draw(rng.choice([3, 9, 10, 11, 25])))) for i in range(12)] + [(90, None), (91, " ?! "), (92, "the of")]
    docs = []
    for i in range(60):
        body = draw(rng.choice([0, 4, 12, 60]))
        for _ in range(rng.randrange(3)):
            at, words = rng.randrange(len(body) + 1), rng.choice(items[:12])[1].split()
            start = rng.randrange(len(words))
            body[at:at] = words[start : start + rng.randrange(1, 14)]
        docs.append((i, " - ".join(body).upper() if i % 7 == 0 else ", ".join(body)))
    docs += [(100, None), (101, ""), (102, "...")]
    got = benchmark_overlap(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS item", "1 AS key", "2 AS n_words"),
        spark.createDataFrame(items, "item_id int, text string").selectExpr("*", "'y' AS doc_id"),
    )
    assert sorted((r.doc_id, r.n_words, r.n_hit, list(r["items"])) for r in got.collect()) == expected(docs, items)


def test_equal_items_are_all_listed_and_empty_tables_work(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"so {passage} it"), (1, "other"), (2, "w1 w2")], "doc_id long, text string")
    items = spark.createDataFrame([(10, passage), (9, passage), (9, passage), (None, passage)], "item_id int, text string")
    rows = sorted((r.doc_id, r.n_words, r.n_hit, list(r["items"])) for r in benchmark_overlap(docs, items).collect())
    assert rows == [(1, 1, 12, ["10", "9"]), (1, 14, 12, ["10", "9"]), (2, 2, 0, [])]
    assert [r.n_hit for r in benchmark_overlap(docs, items.limit(0)).collect()] == [0, 0, 0]
    assert benchmark_overlap(docs.limit(0), items).count() == 0
