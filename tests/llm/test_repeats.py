import random

from rivulet.llm import repeats
from rivulet.llm.repeats import repeated_windows, without_repeats


def covered(docs, length):
    """Brute force: bytes of each document in a window that starts earlier too."""
    seen, out = set(), {}
    for doc, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = set()
        for s in range(len(data) - length + 1):
            window = data[s : s + length]
            if window in seen:
                gone.update(range(s, s + length))
            seen.add(window)
        out[doc] = gone
    return out


def corpus(rng):
    alphabet = "abcdeé \n"
    draw = lambda n: "".join(rng.choice(alphabet) for _ in range(n))
    shared = [draw(rng.randrange(15, 80)) for _ in range(6)]
    docs = []
    for i in range(80):
        text = "".join(rng.choice([draw(rng.randrange(30)), rng.choice(shared)]) for _ in range(rng.randrange(6)))
        if docs and i % 4 == 0:
            text = list(rng.choice(docs)[1] or "x")
            for _ in range(rng.randrange(4)):
                text[rng.randrange(len(text))] = rng.choice(alphabet)
            text = "".join(text)
        docs.append((i, text))
    return docs + [(500, None), (501, ""), (502, "ab" * 400), (503, "z" * 19), (504, "z" * 20), (505, "z" * 21)]


def found(spark, docs, length, gram):
    out = {doc: set() for doc, _ in docs}
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    for r in repeated_windows(table, length=length, gram=gram).collect():
        out[r.doc].update(range(r.start, r.start + r.n + length - 1))
    return out


def test_covered_bytes_equal_brute_force(spark):
    docs = corpus(random.Random(2))
    assert found(spark, docs, 20, 7) == covered(docs, 20)


def test_long_texts_are_cut_into_stretches(spark):
    rng = random.Random(6)
    long = "".join(rng.choice("abcdefgh") for _ in range(2_500_000))
    docs = [(1, long), (2, long[1_048_500:1_048_700] + "-" + long[:120]), (3, "-" + long[2_000_000:2_000_099])]
    out = found(spark, docs, 100, 48)
    assert not out[1] and not out[3]
    assert out[2] == set(range(200)) | set(range(201, 321))


def test_texts_keep_first_occurrences_and_other_columns(spark):
    passage = "Ein längerer Abschnitt, der in mehreren Texten steht und überall gleich ist. " * 2
    docs = [(1, "A " + passage, "x"), (2, passage + "B", "y"), (3, None, "z"), (4, "short", None), (4, "short", None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, runs string").selectExpr("*", "1 AS start", "2 AS doc", "3 AS kept")
    rows = sorted(without_repeats(table).collect(), key=lambda r: r.doc_id)
    assert [(r.doc_id, r.text, r.runs, r.start, r.doc, r.kept) for r in rows] == [
        (1, "A " + passage, "x", 1, 2, 3), (2, "B", "y", 1, 2, 3), (3, None, "z", 1, 2, 3), (4, "short", None, 1, 2, 3), (4, "short", None, 1, 2, 3),
    ]
    assert without_repeats(table.limit(0)).count() == 0
