import random

import numpy as np
import pytest

from rivulet.llm import similar
from rivulet.llm.components import connected
from rivulet.llm.similar import near_duplicates


def shingles(text, n=5):
    words = (text or "").encode().lower().split()
    if len(words) < n:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def expected(docs):
    sets = {i: shingles(text) for i, text in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 4 * both >= 3 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return words


@pytest.mark.parametrize("block,sifted", [(4096, 1 << 21), (5, 2000)])
def test_groups_equal_brute_force(spark, monkeypatch, block, sifted):
    monkeypatch.setattr(similar, "BLOCK", block)
    monkeypatch.setattr(similar, "_SIFTED", sifted)
    rng = random.Random(9)
    word = lambda: f"w{rng.randrange(3000)}"
    passage, docs = [word() for _ in range(60)], []
    for size in (6, 9, 20, 40, 66, 90, 130, 300, 400):
        base = [word() for _ in range(size)]
        if size > 60:
            base[:60] = passage
        copies = [edited(rng, base, rng.randrange(0, max(2, size // 12))) for _ in range(25)]
        copies += [c[: -rng.randrange(1, 1 + size // 5)] for c in copies[:8]]
        docs += [" ".join(c) for c in copies]
    docs += [" ".join(passage + [word() for _ in range(rng.randrange(5, 90))]) for _ in range(60)]
    docs += [None, "", " \n", "one two", "ONE  two", "one two three", "a b c d e", "a b c d e a b c d e"]
    docs = [(i * 2, text) for i, text in enumerate(docs)]
    rng.shuffle(docs)
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(6).selectExpr("*", "1 AS set", "'x' AS key")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table).collect()}
    assert found == expected(docs)


def test_sketches_keep_every_similar_pair():
    rng = np.random.default_rng(3)
    for size in (1, 4, 7, 40, 85, 300, 341, 1000, 2731):
        hashes = rng.integers(0, 1 << 64, 3 * size, np.uint64)
        # The largest difference that still makes a similar pair: one set within the other, or both with some of their own.
        within, apart = -(-3 * size // 4), size // 7
        sets = [hashes[:size], hashes[:within], hashes[apart : size + apart]]
        unlike = [rng.integers(0, 1 << 64, size, np.uint64) for _ in range(20 if size > 7 else 0)]
        for other in sets[1:]:
            pair = [sets[0], other, *unlike]
            sizes = np.array([len(one) for one in pair])
            kept = similar.with_company(sizes, similar.sketched(np.concatenate(pair), sizes))
            assert kept[:2].all() and not kept[2:].any()


def test_sets_alike_get_one_hub_wherever_they_meet(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 64, 300, np.uint64)
    sets = [base, base[:295], base[5:], base[3:298], *(rng.integers(0, 1 << 64, 300, np.uint64) for _ in range(3))]
    sizes = np.array([len(one) for one in sets])
    sketches = zip(range(len(sets)), sizes.tolist(), map(bytearray, similar.sketched(np.concatenate(sets), sizes)))
    # All meet at hubs 0, 1 and 6; sets 4 to 6 resemble none.
    members = [(own, hub) for hub in (0, 1, 6) for own in range(len(sets)) if own != hub]
    found = similar._promising(spark.createDataFrame(members, "set long, hub long"), spark.createDataFrame(list(sketches), "set long, size long, sketch binary")).collect()
    assert sorted((r.set, r.hub) for r in found) == [(1, 0), (2, 0), (3, 0)]


def test_packed_shingles_keep_six_bytes():
    values = np.random.default_rng(1).integers(0, 1 << 64, 50, np.uint64)
    assert (similar._unpacked(similar._packed(values)) == values >> np.uint64(16)).all()


def grouped(spark, parts):
    """Groups found in a table whose partitions hold the given rows."""
    rows = spark.sparkContext.parallelize(parts, len(parts)).flatMap(list)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}


def test_copies_among_few_and_many_texts(spark):
    rng = random.Random(4)
    text = lambda size: [f"w{rng.randrange(3000)}" for _ in range(size)]
    bases, docs = [text(size) for size in (3, 30, 90, 200)], []
    for others in (0, 2, 40, 700):
        part = [" ".join(text(12)) for _ in range(others)]
        part += [" ".join(edited(rng, base, len(base) // 90)) for base in (bases if others else bases[-1:])]
        docs.append([(1000 * len(docs) + i, t) for i, t in enumerate(part)])
    assert grouped(spark, docs) == expected(sum(docs, []))


def test_lone_text_just_below_a_band_limit(spark):
    # 255 and 257 shingles, 220 of them shared; the larger text has copies, so what is shared is common.
    shared = [f"s{i}" for i in range(224)]
    smaller, larger = (" ".join(shared + [f"{kind}{i}" for i in range(n)]) for kind, n in (("a", 35), ("b", 37)))
    docs = [(i, text) for i, text in enumerate([smaller] + [larger] * 7)]
    assert grouped(spark, [[row] for row in docs]) == expected(docs) == {i: (257 if i else 255, 0) for i in range(8)}


def test_repeated_rows_and_empty_table(spark):
    table = spark.createDataFrame([(5, "a b c d e f"), (5, "a b c d e f"), (3, "A b c d e f"), (9, None)], "doc_id long, text string")
    assert sorted(tuple(r) for r in near_duplicates(table).collect()) == [(3, 2, 3), (5, 2, 3), (5, 2, 3), (9, 0, 9)]
    assert near_duplicates(table.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (103, 101), (7, 7)]
    found = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 103: 100}
