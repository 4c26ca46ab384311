import random

import numpy as np

from rivulet.llm.quality import STATISTICS, fit_discriminant, quality, text_statistics


def text(rng, good):
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(20, 90))]
    if good:
        return ". ".join(" ".join(words[i : i + 9]).capitalize() for i in range(0, len(words), 9))
    return rng.choice([" | ".join(words), " ".join(words[:2] * 30), "!! ".join(w.upper() for w in words)])


def rows(spark, seed, n=300):
    rng = random.Random(seed)
    made = [(i, text(rng, i % 4 > 0), int(i % 4 > 0)) for i in range(n)]
    return spark.createDataFrame(made, "doc_id long, text string, label int").withColumn("statistics", text_statistics("text"))


def test_held_out_accuracy_and_odd_texts(spark):
    model = fit_discriminant(rows(spark, 1))
    scored = rows(spark, 2).select("label", quality(model)("statistics").alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.label for r in scored]) > 0.97
    odd = spark.createDataFrame([(None,), ("",), (" \n",), ("a",), ("wort " * 60_000,)], "text string")
    for r in odd.select(quality(model)(text_statistics("text")).alias("score")).collect():
        assert 0 <= r.score <= 1


def test_one_class_or_none_gives_a_constant(spark):
    table = rows(spark, 3, 12)
    assert fit_discriminant(table.where("label = 1")) == 1.0
    assert fit_discriminant(table.limit(0)) == 0.5
    assert fit_discriminant(table.selectExpr("statistics", "CAST(null AS int) AS label")) == 0.5


def test_statistics_by_hand(spark):
    (row,) = spark.createDataFrame([("AB ab #1 c",)], "text string").select(text_statistics("text").alias("s")).collect()
    found = dict(zip(STATISTICS, row.s))
    assert np.isclose(found["share_upper"] ** 2, 0.2) and np.isclose(found["share_blank"] ** 2, 0.3)
    assert np.isclose(found["log_words"], np.log(5)) and np.isclose(found["repeated_next"] ** 2, 0.25)
    assert np.isclose(found["marked_words"] ** 2, 0.25)
