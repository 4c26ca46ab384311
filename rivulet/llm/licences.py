"""Licence notices in documents, found through a positional index of rare words.

Every notice template is indexed by word and place. Document frequencies of the
templates' words, counted over all documents, tell which are rare; a document is looked
up by the rarest words and the key phrase of each template. Hits that agree on where the
notice would start are one candidate, which counts if its whole key phrase stands there
and at least half of the rare words do. Everything is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import fold_ascii, read_documents, written

#: Bytes between words: anything that is not a letter, a digit or beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Rare words looked up for each template.
RARE_WORDS = 4


@dataclass(frozen=True)
class Notice:
    """A licence's notice as lower-case words, and the phrase in it that must be there."""

    label: str
    words: str
    key: str


#: Phrases that name a licence: any place where one stands gives its label.
NAMES = (
    Notice("mit", "mit license", "mit license"),
    Notice("apache", "apache license", "apache license"),
    Notice("gpl", "general public license", "general public license"),
)

#: Standard notices of common licences, with the phrase that tells them apart.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "person obtaining a copy of this software"),
    Notice("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at", "except in compliance with the license"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "gnu general public license"),
    Notice("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation", "lesser general public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "source and binary forms"),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "distribute this software for any purpose"),
    Notice("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4"),
)


def words_in(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(fold_ascii(text.cast("string")), F.lit("")), BETWEEN_WORDS), "")


def _postings(notices: tuple[Notice, ...], seen: dict[str, int]) -> list[tuple]:
    """``(notice number, word, place, in key)`` for each notice's key and rarest words."""
    rows = []
    for number, notice in enumerate(notices):
        words, key = notice.words.split(), notice.key.split()
        start = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        rare = sorted(set(words), key=lambda w: (seen.get(w, 0), w))[:RARE_WORDS]
        in_key = range(start, start + len(key))
        rows += [(number, word, place, place in in_key) for place, word in enumerate(words) if word in rare or place in in_key]
    return rows


def licence_places(documents: DataFrame, seen: dict[str, int], notices: tuple[Notice, ...], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where notices stand: the document key, ``notice`` (its number), ``place``, ``likeness``.

    ``place`` is the word the key phrase starts at, ``likeness`` the share of the notice's
    looked-up words found at their places.
    """
    postings = _postings(notices, seen)
    # A notice needs its whole key phrase, so texts without the key's rarest word are out.
    needed = {min(n.key.split(), key=lambda w: (seen.get(w, 0), w)) for n in notices}
    likely = documents.where(" OR ".join(f"contains(lower(`{text}`), '{w}')" for w in sorted(needed)))
    index = documents.sparkSession.createDataFrame(postings, "notice int, word string, at int, in_key boolean")
    sizes = index.groupBy("notice").agg(
        F.count("*").alias("asked"), F.sum(F.col("in_key").cast("int")).alias("key_words"), F.min(F.when(F.col("in_key"), F.col("at"))).alias("key_at")
    )
    asked = [(sorted(set(n.key.split())), sorted({p[1] for p in postings if p[0] == i})) for i, n in enumerate(notices)]
    strings = lambda words: F.array(*(F.lit(w) for w in words))
    wanted = F.array(*(F.struct(strings(key_words).alias("key"), strings(words).alias("asked")) for key_words, words in asked))
    # Only notices whose key words all occur somewhere in the text are looked up in it.
    possible = F.filter(wanted, lambda n: F.size(F.array_except(n.key, F.col("present"))) == 0)
    places = F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("pos")))
    # Passing values through inline keeps the optimizer from copying their expressions
    # into every lambda that uses them.
    words = likely.select(F.col(key).alias("key"), F.inline(F.array(F.struct(words_in(F.col(text)).alias("words")))))
    present = F.array_intersect("words", strings(sorted({w for key_words, _ in asked for w in key_words})))
    return (
        words.select("key", F.inline(F.array(F.struct("words", present.alias("present")))))
        .select("key", F.inline(F.array(F.struct("words", F.flatten(F.transform(possible, lambda n: n.asked)).alias("lookup")))))
        .where(F.size("lookup") > 0)
        .select("key", F.explode(F.filter(places, lambda h: F.array_contains(F.col("lookup"), h.word))).alias("hit"))
        .select("key", "hit.*")
        .join(F.broadcast(index), "word")
        .groupBy("key", "notice", (F.col("pos") - F.col("at")).alias("start"))
        .agg(F.count_distinct("at").alias("found"), F.count_distinct(F.when(F.col("in_key"), F.col("at"))).alias("key_found"))
        .join(F.broadcast(sizes), "notice")
        .where((F.col("key_found") == F.col("key_words")) & (F.col("found") - F.col("key_found") >= (F.col("asked") - F.col("key_words")) / 2))
        .select(F.col("key").alias(key), "notice", (F.col("start") + F.col("key_at")).cast("long").alias("place"), (F.col("found") / F.col("asked")).alias("likeness"))
    )


def scan_licences(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences named or quoted in each document, one row per document row.

    ``n_base`` counts the places where a licence is named (``first_word`` and
    ``last_word``: the first and last of them), with ``base_labels``; ``labels`` adds
    those of quoted notices. ``score`` is 1 where a licence is named, else the likeness
    of the best notice, else 0.

    A null or empty text has no words. Rows that repeat a key are taken as copies of one
    text. Other columns are not read.
    """
    notices = NAMES + NOTICES
    vocabulary = F.array(*(F.lit(w) for w in sorted({w for n in notices for w in n.words.split()})))
    counted = written(
        documents.select(F.col(key), words_in(F.col(text)).alias("words")).select(key, F.size("words").cast("long").alias("n_words"), F.array_intersect("words", vocabulary).alias("present")),
        "licence-words",
    )
    seen = {r.word: r.n for r in counted.select(F.explode("present").alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()}
    label = F.element_at(F.array(*(F.lit(n.label) for n in notices)), F.col("notice") + 1)
    named = F.col("notice") < len(NAMES)
    joined = lambda labels: F.array_join(F.sort_array(labels), ",")
    found = (
        licence_places(documents, seen, notices, key, text)
        .groupBy(F.col(key).alias("found_key"))
        .agg(
            F.count_if(named).alias("n_base"),
            F.min(F.when(named, F.col("place"))).alias("first_word"),
            F.max(F.when(named, F.col("place"))).alias("last_word"),
            joined(F.collect_set(F.when(named, label))).alias("base_labels"),
            joined(F.collect_set(label)).alias("labels"),
            F.max(F.when(named, 1.0).otherwise(F.col("likeness"))).alias("score"),
        )
    )
    return counted.join(found, F.col(key) == F.col("found_key"), "left").select(
        key,
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return scan_licences(read_documents(spark, folder))
