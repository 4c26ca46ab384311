import random

import corpus_pipeline


def test_each_stage_removes_what_it_should(spark, tmp_path):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(6))
    text = lambda n: " ".join(word() for _ in range(n))
    clean = [text(80) for _ in range(40)]
    item, passage = text(15), text(30)
    # "grub..." stands for an insult, made up for the test.
    toxic = [f"{text(30)} grubix {text(20)}" for _ in range(20)]
    copies = [clean[0], clean[1].upper(), clean[2] + " " + word()]
    leaks = [f"{text(40)} {item}"]
    repeats = [f"{text(40)} {passage}", f"{text(40)} {passage} {text(3)}"]
    texts = [*clean, *toxic, *copies, *leaks, *repeats, "", None]
    rows = [(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    marks = [(i, int(40 <= i < 60)) for i in range(60)]
    spark.createDataFrame(marks, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {r.doc_id: r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(kept) == [*range(40), 64, 65, 66, 67]
    assert all(kept[i] == clean[i] for i in range(40))
    assert kept[64] == texts[64] and passage not in kept[65] and len(kept[65]) < len(texts[65]) - 150
