import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rivulet.llm.manifest import levels_above, prove, record_hash


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes, at, digest):
    """Siblings of one node up to the top, and the top if the node had this digest."""
    nodes, beside = [*nodes], []
    nodes[at] = digest
    while len(nodes) > 1:
        run = at - at % 3
        beside += [x for i, x in enumerate(nodes[run : run + 3], run) if i != at]
        nodes = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        at //= 3
    return beside, nodes[0]


def expected(rows):
    groups = defaultdict(list)
    for group, key, leaf, replaced in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups[group].append((key, leaf, replaced or leaf))
    tops = [climb([r[1] for r in own], 0, own[0][1])[1] for own in groups.values()]
    root = climb(tops, 0, tops[0])[1]
    for place, own in enumerate(groups.values()):
        leaves = [r[1] for r in own]
        for at, (key, leaf, replaced) in enumerate(own):
            below, changed = climb(leaves, at, replaced)
            above, folded = climb(tops, place, changed)
            yield key, leaf, tops[place], root, sha(*below, *above), folded, folded == root


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_equals_a_tree_hashed_anew_for_every_record(spark, levels):
    rng = random.Random(levels)
    names = ["hot"] * 6 + [None, "", "é", "z", "日本", "\U0001f600", "single"]
    rows = [(rng.choice(names[:-1]), i, sha(str(i)), rng.choice([None, sha(str(i)), sha("new", str(i))])) for i in range(160)]
    rows += [("single", 500, sha("a"), sha("b")), ("hot", None, sha("n"), None), ("hot", 7, sha("7"), None), ("hot", 7, sha("7"), None)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "source string, doc_id long, leaf string, replaced string").selectExpr("*", "1 AS n", "2 AS size", "3 AS key")
    found = [tuple(r) for r in prove(df, "source", "doc_id", levels=levels).collect()]
    assert sorted(found, key=repr) == sorted(expected(rows), key=repr)


def test_one_record_is_its_own_root_and_none_give_none(spark):
    kind = "source string, doc_id long, leaf string, replaced string"
    (row,) = prove(spark.createDataFrame([("a", 1, sha("x"), None)], kind), "source", "doc_id").collect()
    assert row.root == row.subroot == row.leaf == sha("x") and row.proof_sha256 == sha() and row.verified
    assert prove(spark.createDataFrame([], kind), "source", "doc_id").count() == 0


def test_record_hash_counts_bytes_and_tells_null_from_empty(spark):
    df = spark.createDataFrame([(12, None, "é\n"), (None, "", "x" * 300_000)], "a long, b string, c string")
    found = [r[0] for r in df.select(record_hash(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert found == [sha("2:12", "-", "3:é\n"), sha("-", "0:", "300000:", "x" * 300_000)]


def test_levels():
    assert [levels_above(n) for n in (0, 1, 2, 3, 4, 9, 10, 27, 28)] == [0, 0, 1, 1, 2, 2, 3, 3, 4]
