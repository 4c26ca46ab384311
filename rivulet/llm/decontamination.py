"""Find benchmark passages in documents by winnowed fingerprints.

Both sides are cut into words, and the smallest hash of ``GRAM`` consecutive words in
every window is kept, so any shared window of ``window`` words shares a kept hash at
the same place. A bit table of the benchmark's fingerprints, of fixed size, lets tasks
drop document fingerprints that cannot match; the rest are joined with the benchmark's
and each hit is extended word by word in both directions. Extended matches of a whole
window or more mark their words.

Benchmark items shorter than the window, down to one word, are one window each and are
looked up at every document position by a hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import KeyFilter, read_documents, tidy, written
from rivulet.llm.words import LETTERED, Words, grams, lists, mix, words_of

WINDOW = 10
GRAM = 5


def _winnowed(words: Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the smallest gram of each window (the first of equals)."""
    hashes = grams(words.hashes, gram)
    starts = np.flatnonzero(np.arange(len(words.hashes)) + window <= words.text_end())
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    count = len(words.hashes) - window + 1
    least, where = hashes[:count].copy(), np.zeros(count, np.int64)
    for k in range(1, window - gram + 1):
        ahead = hashes[k : k + count]
        lower = ahead < least
        least[lower] = ahead[lower]
        where[lower] = k
    at = np.unique(starts + where[starts])
    return at, hashes[at]


def _around(words: Words, at: np.ndarray, before: int, after: int) -> np.ndarray:
    """Hashes of the words from ``before`` to ``after`` places from each position, 0 outside the text."""
    text = words.text_of_word()
    places = at[:, None] + np.arange(-before, after)
    inside = (places >= 0) & (places < len(words.hashes))
    places = np.clip(places, 0, max(0, len(words.hashes) - 1))
    return np.where(inside & (text[places] == text[at][:, None]), words.hashes[places], np.uint64(0))


def _hits(words: Words, window: int, gram: int, short: list[int], keep) -> dict[str, np.ndarray]:
    """Fingerprints of the texts that ``keep`` lets pass, with the words around them.

    ``size`` is the number of words a match must have: the window, or all words of a
    short item.
    """
    at, keys = _winnowed(words, window, gram)
    parts = [(at, keys, np.full(len(at), window))]
    ends = words.text_end()
    for n in short:
        whole = grams(words.hashes, n)
        fits = np.flatnonzero(np.arange(len(whole)) + n <= ends[: len(whole)])
        parts.append((fits, mix(whole[fits] + np.uint64(n)), np.full(len(fits), n)))
    at, keys, size = (np.concatenate(x) for x in zip(*parts))
    kept = keep(keys)
    at, keys, size = at[kept], keys[kept], size[kept]
    order = np.argsort(at, kind="stable")
    at, keys, size = at[order], keys[order], size[order]
    text = words.text_of_word()[at] if len(at) else at
    return {"text": text, "at": at - words.first[text], "key": keys, "size": size, "around": _around(words, at, window - gram, window)}


_HIT = "array<struct<key: long, at: int, size: int, around: array<long>>>"


def _scan(table: DataFrame, key: str, text: str, window: int, gram: int, short: list[int] | None, keep=None) -> DataFrame:
    """Per row: its key, its number of words and its fingerprints that pass ``keep``.

    With ``short`` None the table is the benchmark: every fingerprint is kept, and a
    text below the window is one fingerprint of all its words.
    """
    schema = f"row_key {table.schema[key].dataType.simpleString()}, n_words long, hits {_HIT}"
    everything = lambda keys: np.ones(len(keys), bool)

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, words in words_of(batch.column(1), LETTERED):
                counts = np.diff(words.first)
                hits = _hits(words, window, gram, short or [], keep or everything)
                if short is None:
                    hits = _with_short_items(words, hits, counts, window, gram)
                around = hits["around"].view(np.int64)
                structs = pa.StructArray.from_arrays(
                    [
                        pa.array(hits["key"].view(np.int64)),
                        pa.array(hits["at"].astype(np.int32)),
                        pa.array(hits["size"].astype(np.int32)),
                        lists(around.ravel(), np.full(len(around), around.shape[1])),
                    ],
                    ["key", "at", "size", "around"],
                )
                per_text = np.bincount(hits["text"], minlength=b - a)
                offsets = pa.array(np.concatenate([[0], np.cumsum(per_text)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(counts.astype(np.int64)), pa.ListArray.from_arrays(offsets, structs)],
                    ["row_key", "n_words", "hits"],
                )

    return table.select(F.col(key), F.col(text).cast("string")).mapInArrow(run, schema)


def _with_short_items(words: Words, hits: dict, counts: np.ndarray, window: int, gram: int) -> dict:
    """Add one fingerprint of all words for each text of fewer words than the window."""
    low = np.flatnonzero((counts > 0) & (counts < window))
    keys = np.zeros(len(low), np.uint64)
    for i, text in enumerate(low):
        own = words.hashes[words.first[text] : words.first[text + 1]]
        keys[i] = mix(grams(own, len(own)) + np.uint64(len(own)))[0]
    joined = {
        "text": np.concatenate([hits["text"], low]),
        "at": np.concatenate([hits["at"], np.zeros(len(low), np.int64)]),
        "key": np.concatenate([hits["key"], keys]),
        "size": np.concatenate([hits["size"], counts[low]]),
        "around": np.concatenate([hits["around"], _around(words, words.first[low], window - gram, window)]),
    }
    order = np.argsort(joined["text"], kind="stable")
    return {name: values[order] for name, values in joined.items()}


def _extended(window: int, gram: int) -> str:
    """SQL for the run of equal words around a fingerprint: its first and last place."""
    before = window - gram
    same = "transform(sequence(1, size(around)), i -> around[i - 1] = item_around[i - 1] AND around[i - 1] != 0)"
    left = f"array_position(reverse(slice({same}, 1, {before})), false)"
    right = f"array_position(slice({same}, {before + 1}, {window}), false)"
    return (
        f"struct(CAST(at - IF({left} = 0, {before}, {left} - 1) AS INT) AS first, "
        f"CAST(at + IF({right} = 0, {window}, {right} - 1) - 1 AS INT) AS last)"
    )


def benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, doc_key: str = "doc_id", item_key: str = "item_id", text: str = "text", window: int = WINDOW, gram: int = GRAM
) -> DataFrame:
    """Words of each document that lie in a benchmark window, and the items they come from.

    Returns one row per document row: the key, ``n_words``, ``spans`` (array of
    ``first``/``last`` word places, overlapping ones not merged), ``n_hit`` (distinct
    words in spans) and ``items`` (sorted distinct item keys, as strings).

    * A null or wordless text has no words and no spans; a wordless item never occurs.
    * Items with equal texts all count; items without a key mark words but are not listed.
    * Rows that repeat a document key each return what all rows of that key hit.
    * Other columns of either table, whatever their names, are not read.
    """
    items = written(_scan(benchmark, item_key, text, window, gram, None), "benchmark-prints")
    prints = items.select(F.col("row_key").cast("string").alias("item"), F.explode("hits").alias("h")).select(
        "item", F.col("h.key").alias("key"), F.col("h.size").alias("item_size"), F.col("h.around").alias("item_around")
    )
    known = KeyFilter(prints, "key")
    short = [r[0] for r in prints.where(F.col("item_size") < window).select("item_size").distinct().collect()]
    docs = written(_scan(documents, doc_key, text, window, gram, short, known.may_hold), "document-prints")
    found = (
        docs.select("row_key", F.explode("hits").alias("h"))
        .select("row_key", "h.*")
        .join(prints, "key")
        .where(F.col("size") == F.col("item_size"))
        .select("row_key", "item", "size", "at", F.expr(_extended(window, gram)).alias("run"))
        .withColumn("run", F.when(F.col("size") < window, F.struct(F.col("at").alias("first"), (F.col("at") + F.col("size") - 1).alias("last"))).otherwise(F.col("run")))
        .where(F.col("run.last") - F.col("run.first") + 1 >= F.col("size"))
        .groupBy("row_key")
        .agg(F.collect_set("run").alias("spans"), F.sort_array(F.collect_set("item")).alias("items"))
        .withColumnRenamed("row_key", "found_key")
    )
    return docs.join(found, F.col("row_key") == F.col("found_key"), "left").select(
        F.col("row_key").alias(doc_key),
        "n_words",
        F.coalesce("spans", F.expr("CAST(array() AS array<struct<first: int, last: int>>)")).alias("spans"),
        F.coalesce(F.expr("size(array_distinct(flatten(transform(spans, s -> sequence(s.first, s.last)))))"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.expr("CAST(array() AS array<string>)")).alias("items"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is copied from the benchmark table, and from which items."""
    found = benchmark_overlap(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
