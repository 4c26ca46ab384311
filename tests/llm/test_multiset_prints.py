import hashlib
import random

from pyspark.sql import functions as F

from rivulet.llm.multiset_prints import combined, compare_with_next, fingerprint, likeness


def texts(rng):
    line = lambda: " ".join(rng.choice(["Äpfel", "of", "the", "run", "🙂", "x"]) + str(rng.randrange(50)) for _ in range(rng.randrange(4, 20)))
    return ["\n".join(line() for _ in range(rng.randrange(1, 12))) for _ in range(120)] + [None, "", "a", "\n", "ab\n", "wort " * 40_000]


def test_edited_texts_and_likeness(spark):
    rows = [(i * 7 - 50, t) for i, t in enumerate(texts(random.Random(3)))]
    shuffled = random.Random(4).sample(rows, len(rows))
    table = spark.createDataFrame(shuffled, "doc_id long, text string").selectExpr("*", "1 AS key", "'x' AS role")
    found = {r.doc_id: r for r in compare_with_next(table).collect()}
    assert len(found) == len(rows)
    order = sorted(rows, reverse=True)
    high = 0
    for at, (i, text) in enumerate(order):
        text, after = text or "", order[(at + 1) % len(order)][1] or ""
        n = len(text) // 3
        edited = text[: len(text) - n] + after[:n]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (found[i].fingerprint == found[i].edited_fingerprint) == (sorted(text.split("\n")) == sorted(edited.split("\n")))
        if len(text) > 400:
            assert found[i].near_next < 0.4 < found[i].near_edited
            high += 1
    assert high > 40


def test_sums_ignore_order_and_allow_edits(spark):
    lines = [("eins zwei drei vier", "fünf sechs\nsieben acht neun", "zehn")]
    table = spark.createDataFrame(lines, "a string, b string, c string")
    both = lambda *parts: fingerprint(F.concat_ws("\n", *parts))
    row = table.select(
        (both("a", "b") == both("b", "a")).alias("order"),
        (combined(fingerprint("a"), fingerprint("b")) == both("a", "b")).alias("put_in"),
        (combined(both("a", "b", "c"), fingerprint("b"), -1) == both("c", "a")).alias("taken_out"),
        (fingerprint("a") == fingerprint("c")).alias("different"),
        likeness(fingerprint("a"), fingerprint("a")).alias("same"),
    ).first()
    assert row.order and row.put_in and row.taken_out and not row.different and row.same == 1


def test_repeated_rows_one_row_and_no_row(spark):
    table = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (1, None)], "doc_id long, text string")
    assert sorted(r.n_chars for r in compare_with_next(table).collect()) == [0, 5, 5]
    (only,) = compare_with_next(spark.createDataFrame([(4, "abcdef")], "doc_id long, text string")).collect()
    assert only.edited_sha256 == hashlib.sha256(b"abcdab").hexdigest() and only.near_next == 1
    assert compare_with_next(table.limit(0)).count() == 0
