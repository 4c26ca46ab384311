import random
import re

from rivulet.llm.licences import NOTICES, scan_licences

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def named(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    places = [(i, label) for i in range(len(words)) for phrase, label in PHRASES.items() if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_named_licences_match_brute_force(spark):
    rng = random.Random(4)
    pool = ["MIT", "License", "apache", "general", "Public", "LICENSE", "ÖL", "the", "mıt", "licenses"]
    texts = [(i, rng.choice([" ", ", ", "\n-"]).join(rng.choice(pool) for _ in range(rng.randrange(40)))) for i in range(200)]
    texts += [(900, None), (901, ""), (902, " .. "), (903, "mit license " * 3000)]
    found = {r.doc_id: r for r in scan_licences(spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 AS n_words", "'x' AS word")).collect()}
    assert len(found) == len(texts)
    for i, text in texts:
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == named(text)
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert r.score == 1.0 if r.n_base else 0 <= r.score < 1.01


def test_quoted_notices_are_found_and_lone_words_are_not(spark):
    texts = [(i, f"Some text. {n.words.upper()} and more") for i, n in enumerate(NOTICES)]
    texts.append((100, "a person can obtain binary software in source forms for any purpose by cc"))
    found = {r.doc_id: r for r in scan_licences(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    for i, notice in enumerate(NOTICES):
        assert notice.label in found[i].labels.split(","), notice
    assert found[100].labels == "" and found[100].score == 0


def test_empty_table(spark):
    assert scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
