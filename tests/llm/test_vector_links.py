import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import vector_links
from rivulet.llm.vector_links import Rotations, near_vectors

KIND = "vec_id long, embedding array<float>"


def expected(rows, similar=0.9):
    """Every pair compared, and what is linked joined up."""
    usable = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    links, root = {i: 0 for i, _ in rows}, {i: i for i, _ in rows}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for at, (i, v) in enumerate(usable):
        for j, w in usable[:at]:
            if len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= similar:
                links[i] += 1
                links[j] += 1
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return sorted((i, links[i], top(i), top(i) == i) for i, _ in rows)


def near(rng, v, cosine):
    """A vector with exactly this cosine to a unit vector."""
    other = rng.normal(size=len(v))
    other -= (other @ v) * v
    return cosine * v + np.sqrt(1 - cosine**2) * other / np.linalg.norm(other)


def unit(rng, size):
    v = rng.normal(size=size)
    return v / np.linalg.norm(v)


@pytest.mark.parametrize("block", [16, 1024])
def test_equals_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_links, "BLOCK", block)
    rng = np.random.default_rng(block)
    vectors = [unit(rng, 48) * rng.uniform(0.1, 9) for _ in range(300)]
    centre = unit(rng, 48)
    vectors += [near(rng, centre, 0.97) for _ in range(90)]
    vectors += [near(rng, v / np.linalg.norm(v), 0.95) for v in vectors[:60]]
    vectors += [vectors[0]] * 40 + [vectors[395]] * 3
    rows = [(i * 3, np.float32(v).tolist()) for i, v in enumerate(vectors)]
    inf, nan = float("inf"), float("nan")
    rows += [(-1, None), (-2, []), (-3, [0.0] * 48), (-4, [None] + [1.0] * 47), (-5, [nan] * 48), (-6, [inf] + [1.0] * 47), (-7, [1.0]), (-8, [2.0]), (-9, [-1.0])]
    df = spark.createDataFrame(rows, KIND).selectExpr("*", "1 AS id", "2 AS weight", "3 AS links").repartition(5)
    found = near_vectors(df, recall=0.99999)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_pairs_at_the_threshold_are_found(spark):
    rng = np.random.default_rng(5)
    ones = [unit(rng, 64) for _ in range(3000)]
    rows = [(i, v.tolist()) for i, v in enumerate(ones)] + [(i + 10_000, near(rng, v, 0.9001).tolist()) for i, v in enumerate(ones)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    linked = found.where("vec_id >= 10000 AND component_id = vec_id - 10000 AND n_links = 1").count()
    assert linked >= 0.97 * len(ones)


def test_estimates_are_unbiased_and_spread_as_stated():
    rng = np.random.default_rng(2)
    turns = Rotations(10**6, 64, 0.9, 0.99)
    one = np.array([unit(rng, 64) for _ in range(1500)])
    other = np.array([near(rng, v, 0.9) for v in one])
    found = turns.may_be_similar(turns.codes(np.vstack([one, other])), 0.9)
    pairs = np.arange(1500)
    assert found[pairs, pairs + 1500].mean() > 0.999
    assert found[:1500, :1500].mean() < 0.01


def test_many_tables_for_many_vectors():
    few, many = (Rotations(n, 64, 0.9, 0.99) for n in (10**4, 10**9))
    assert few.tables < many.tables < 60
    assert (2 * many.width) ** many.parts * vector_links.BUCKET >= 10**9


def test_rows_without_key_and_empty_table(spark):
    rows = spark.createDataFrame([(None, [1.0, 0.0]), (None, [1.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.01])], KIND)
    found = near_vectors(rows).orderBy(F.asc_nulls_first("vec_id"), "n_links").collect()
    assert [tuple(r) for r in found] == [(None, 0, None, True)] * 2 + [(2, 1, 2, True)] * 2
    assert near_vectors(spark.createDataFrame([], KIND)).count() == 0
