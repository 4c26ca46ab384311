"""Ranked search for words: the best documents of a corpus for each of many queries.

A document's score is the sum, over the query's distinct terms, of the term's weight times
a saturating share of its occurrences, in whole numbers (see ``Corpus``). All documents are
scored with statistics of the whole corpus.

Every task holds some documents as posting lists, each sorted by what its term adds to a
score, and answers all queries on them by reading the lists from the top (``best_of``, the
"no random access" method): what has been read of a document bounds its score from below,
and the places reached in the other lists bound it from above. Reading ends when every
document that can still be among the best has one exact score. The best of each task are
then ranked together.

Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.tables import read_documents, written
from rivulet.llm.words import LETTERED, lists, words_of

#: Bytes of query text that are answered at a time; more queries take further passes.
QUERY_BYTES = 8 << 20
#: Postings that a task holds at a time.
POSTINGS = 1 << 21
#: Entries read from each list before the scores are first looked at; doubled every time.
FIRST_READ = 256


@dataclass(frozen=True)
class Corpus:
    """Documents with at least one term, and all their terms with repeats."""

    documents: int
    terms: int

    def weight(self, holding: int) -> int:
        """Of a term that ``holding`` documents hold."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holding + 1)))

    def share(self, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a document of ``length`` terms gets of the weight of a term that it holds ``times`` times."""
        size = 100 - 50 + (50 * length * self.documents) // self.terms
        return (1_000_000_000 * times) // (1000 * times + 20 * size)


def query_terms(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """All distinct terms in ascending order, and each text's as places among them."""
    own = [np.unique(words.hashes[words.first[i] : words.first[i + 1]]) for _, _, words in words_of(texts, LETTERED) for i in range(len(words.first) - 1)]
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *own]))
    return terms, [np.searchsorted(terms, found) for found in own]


def postings(documents: DataFrame, terms: np.ndarray, key: str, text: str) -> DataFrame:
    """``key``, ``length`` (terms with repeats) and, for the given terms, ``held`` and ``times``.

    Documents without any term are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, words in words_of(batch.column(1), LETTERED):
                place = np.minimum(np.searchsorted(terms, words.hashes), max(0, len(terms) - 1))
                known = terms[place] == words.hashes if len(terms) else np.zeros(len(place), bool)
                pairs, times = np.unique(words.text_of_word()[known] * len(terms) + place[known], return_counts=True)
                owner, held = np.divmod(pairs, max(1, len(terms)))
                counts, length = np.bincount(owner, minlength=b - a), np.diff(words.first)
                found = pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(length, pa.int64()), lists(held, counts, pa.int32()), lists(times, counts, pa.int32())],
                    ["key", "length", "held", "times"],
                )
                yield found.filter(pa.array(length > 0))

    kind = f"key {documents.schema[key].dataType.simpleString()}, length long, held array<int>, times array<int>"
    return documents.select(F.col(key), F.col(text).cast("string")).mapInArrow(run, kind)


@dataclass
class Postings:
    """For each term, documents and what the term adds to their scores, the largest first."""

    first: np.ndarray
    documents: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, documents: np.ndarray, scores: np.ndarray, n_terms: int) -> Postings:
        order = np.lexsort((-scores, terms))
        return cls(np.searchsorted(terms[order], np.arange(n_terms + 1)), documents[order], scores[order])


def best_of(index: Postings, n_documents: int, query: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``k`` best for a query, and their exact scores.

    Holds every document that scores as much as the k-th best, ties included, if that is
    at least ``least``.
    """
    at, ends = index.first[query].copy(), index.first[query + 1]
    low = np.zeros(n_documents, np.int64)
    unread = np.ones((n_documents, len(query)), bool)
    step = FIRST_READ
    while True:
        for i in np.flatnonzero(at < ends):
            upto = min(at[i] + step, ends[i])
            documents = index.documents[at[i] : upto]
            low[documents] += index.scores[at[i] : upto]
            unread[documents, i] = False
            at[i] = upto
        # A list's next entry bounds what it can still add; one read to its end adds nothing.
        more = at < ends
        following = np.where(more, index.scores[np.minimum(at, len(index.scores) - 1)], 0) if len(index.scores) else np.zeros(len(query), np.int64)
        bar = max(least, int(np.partition(low, n_documents - k)[n_documents - k])) if n_documents > k else least
        high = low + unread @ following
        within = np.flatnonzero(high >= bar)
        if (high[within] == low[within]).all():
            return within, low[within]
        step *= 2


def _ranked(found: DataFrame, k: int, within: list[str]) -> DataFrame:
    order = Window.partitionBy(*within).orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _answers(documents: DataFrame, queries: pa.Table, k: int, key: str, text: str) -> DataFrame:
    """``query`` (its row in ``queries``), ``rank``, ``key`` and ``score``."""
    terms, asked = query_terms(queries["text"])
    rows = written(postings(documents, terms, key, text), "search-postings")
    size = rows.agg(F.count("*").alias("documents"), F.coalesce(F.sum("length"), F.lit(0)).alias("terms")).first()
    corpus = Corpus(size.documents, size.terms)
    # At most one row per query term, of which there are few megabytes.
    holding = rows.select(F.explode("held").alias("term")).groupBy("term").count().toPandas()
    weights = np.zeros(len(terms), np.int64)
    weights[holding["term"]] = [corpus.weight(n) for n in holding["count"]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.ones(len(asked), np.int64)
        for table in _pieces(batches):
            keys, held, times = table["key"], table["held"], table["times"]
            counts = pc.list_value_length(held).to_numpy()
            owner = np.repeat(np.arange(len(table)), counts)
            term, times = (c.combine_chunks().flatten().to_numpy() for c in (held, times))
            scores = weights[term] * corpus.share(times.astype(np.int64), table["length"].to_numpy()[owner])
            index = Postings.of(term, owner, scores, len(terms))
            place = np.empty(len(table), np.int64)
            place[pc.sort_indices(keys, null_placement="at_start").to_numpy()] = np.arange(len(table))
            for number, query in enumerate(asked):
                found, scores = best_of(index, len(table), query, k, least[number])
                order = np.lexsort((place[found], -scores))[:k]
                if not len(order):
                    continue
                if len(order) == k:
                    least[number] = scores[order[-1]]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(order), number)), keys.take(pa.array(found[order])).combine_chunks(), pa.array(scores[order])], ["query", "key", "score"])

    found = rows.mapInArrow(run, f"query long, key {rows.schema['key'].dataType.simpleString()}, score long")
    # First among neighbouring tasks, so that no query's candidates of all tasks meet at once.
    some = _ranked(found.withColumn("part", F.spark_partition_id() % 1024), k, ["query", "part"])
    return _ranked(some, k, ["query"]).select("query", "rank", "key", "score")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task in tables of about ``POSTINGS`` postings."""
    kept, size = [], 0
    for batch in batches:
        kept.append(batch)
        size += len(batch) + len(batch.column("held").flatten())
        if size >= POSTINGS:
            yield pa.Table.from_batches(kept)
            kept, size = [], 0
    if kept:
        yield pa.Table.from_batches(kept)


def search(documents: DataFrame, queries: DataFrame, k: int, *, query_key: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``k`` best documents of every query with a score above 0, fewer if there are fewer.

    Columns: ``query_key``, ``rank`` from 1, ``key`` and ``score``; equal scores are ranked by
    ascending key. Null and empty texts hold no terms: as documents they are never found
    and don't count, as queries they find nothing. Rows that share a key are documents,
    or queries, of their own. ``queries`` are read ``QUERY_BYTES`` at a time.
    """
    asked = written(queries.select(F.col(query_key).alias("name"), F.col("text").cast("string").alias("text")), "search-queries")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // QUERY_BYTES + 1
    answers = None
    for part in range(passes):
        own = asked.where(F.pmod(F.xxhash64("name", "text"), F.lit(passes)) == part).toArrow()
        names = asked.sparkSession.createDataFrame(own.select(["name"]).append_column("query", pa.array(range(len(own)), pa.int64())), f"name {asked.schema['name'].dataType.simpleString()}, query long")
        found = _answers(documents, own, k, key, text).join(names, "query").select(F.col("name").alias(query_key), "rank", F.col("key").alias(key), "score")
        answers = found if answers is None else answers.union(found)
    return answers


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that come closest to each benchmark item in its own words."""
    return search(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), 50, query_key="item_id")
