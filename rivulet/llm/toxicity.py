"""Toxic spans by a linear-chain conditional random field over words.

Documents carry only a toxic / clean mark, so tokens are labelled from it first: in a
toxic text, the words that set toxic texts apart most strongly are its toxic tokens; a
clean text has none. A two-tag chain is then fitted to the labelled tokens; it has a
weight for each word, for each word beginning and for staying toxic. Applied to a text,
forward-backward gives each token's probability of being toxic; the document score is
that of its most suspicious token, and runs of tokens above one half are the offending
spans.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.chains import filtered, smoothed
from rivulet.llm.tables import held_out, read_documents, tidy
from rivulet.llm.words import LETTERED, Words, lists, words_of

#: Labelled texts used for fitting, of each kind: a bounded sample taken by a hash of the id.
SAMPLE = 1500
THRESHOLD = 0.5
#: Weight of a word for the toxic tag before anything is known of it.
PRIOR = -6.0
#: Lengths in bytes of word beginnings that are features too, for words never seen.
STEM_BYTES = (4, 6)
#: Longest change of a weight in one round of fitting, for words and then stems.
LONGEST_STEP = (0.2, 1.5, 0.4)


@dataclass
class Tagger:
    """Weights of the chain: ``weights`` of the words and stems in ``known`` (sorted hashes)."""

    known: np.ndarray
    weights: np.ndarray
    stay: float  # weight of going from toxic to toxic

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Weights of both tags for tokens given by their features, one row of each kind."""
        score = np.full(features.shape[1], PRIOR)
        if len(self.known):
            for kind in features:
                at = np.minimum(np.searchsorted(self.known, kind), len(self.known) - 1)
                score += np.where(self.known[at] == kind, self.weights[at], 0.0)
        emit = np.ones((len(score), 2))
        emit[:, 1] = np.exp(np.clip(score, -30, 30))
        return emit

    def toxic_probability(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        step = np.exp([[0.0, 0.0], [0.0, self.stay]])
        emit = self.emissions(features)
        ahead, _ = filtered(step, np.ones(2), emit, first)
        back, _ = filtered(step.T, np.ones(2), emit[::-1], np.roll(first, -1)[::-1])
        both = ahead * back[::-1] / emit
        return both[:, 1] / both.sum(axis=1)


def _features(words: Words) -> np.ndarray:
    return np.stack([words.hashes, *(words.stems(n) for n in STEM_BYTES)])


def _first_tokens(counts: np.ndarray) -> np.ndarray:
    first = np.zeros(int(counts.sum()), bool)
    at = np.cumsum(counts) - counts
    first[at[counts > 0]] = True
    return first


@dataclass
class _Part:
    """Some whole training texts: numbers of each token's word and stems, tokens per text, marks of the texts."""

    features: list[np.ndarray]
    counts: np.ndarray
    toxic: np.ndarray

    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


def _numbered(texts: pa.ChunkedArray, toxic: np.ndarray) -> tuple[list[np.ndarray], list[_Part]]:
    """The sorted hashes of each kind of feature, and the texts with features numbered by them."""
    parts, hashes = [], []
    for a, b, words in words_of(texts, LETTERED):
        kinds = [np.unique(kind, return_inverse=True) for kind in _features(words)]
        hashes.append([own for own, _ in kinds])
        parts.append(_Part([at.astype(np.int32) for _, at in kinds], np.diff(words.first), toxic[a:b]))
    known = [np.unique(np.concatenate(kind)) for kind in zip(*hashes)]
    for part, own in zip(parts, hashes):
        part.features = [np.searchsorted(k, h).astype(np.int32)[at] for k, h, at in zip(known, own, part.features)]
    return known, parts


def _odds(parts: list[_Part], kind: int, n: int) -> np.ndarray:
    """Per feature: log odds of its occurring in a toxic text against a clean one.

    A feature of fewer than three toxic texts tells nothing.
    """
    seen = np.zeros((2, n))
    for part in parts:
        size = max(1, len(part.counts))
        pairs = np.unique(part.features[kind] * np.int64(size) + part.text())
        for mark in (0, 1):
            seen[mark] += np.bincount(pairs[part.toxic[pairs % size] == mark] // size, minlength=n)
    texts = np.bincount(np.concatenate([part.toxic for part in parts]), minlength=2)
    odds = np.log((seen[1] + 0.5) / (texts[1] + 1)) - np.log((seen[0] + 0.5) / (texts[0] + 1))
    return np.where(seen[1] >= 3, odds, 0.0)


def label_tokens(part: _Part, odds: list[np.ndarray]) -> np.ndarray:
    """Mark, in each toxic text, the tokens that are the most telling of it.

    Tokens within a factor of three of their text's most telling one are marked.
    """
    own = np.maximum.reduce([o[at] for o, at in zip(odds, part.features)])
    text, best = part.text(), np.full(len(part.counts), -np.inf)
    np.maximum.at(best, text, own)
    return part.toxic[text] & (own > np.log(3)) & (own >= best[text] - np.log(3))


def fit_tagger(texts: pa.Array, toxic: np.ndarray, rounds: int = 15, penalty: float = 0.1) -> Tagger:
    """Fit the chain to texts marked toxic or not, by penalised likelihood.

    Repeated texts count once, so a copied page cannot make its own words suspicious.
    Without toxic or without clean texts, no token is ever tagged. The recursions run over
    a few whole texts at a time; of all of them, only the numbers of their features are held.
    """
    table = pa.table({"text": texts, "toxic": pa.array(toxic)}).group_by("text").aggregate([("toxic", "max")])
    toxic = table["toxic_max"].to_numpy().astype(bool)
    known, parts = _numbered(table["text"], toxic)
    if not toxic.any() or toxic.all() or not sum(int(part.counts.sum()) for part in parts):
        return Tagger(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    odds = [_odds(parts, kind, len(k)) for kind, k in enumerate(known)]
    tags = [label_tokens(part, odds) for part in parts]
    firsts = [_first_tokens(part.counts) for part in parts]
    stayed = float(sum((tag[1:] & tag[:-1] & ~first[1:]).sum() for tag, first in zip(tags, firsts)))

    # Newton steps on each weight by itself, shortened the more the rarer its feature, so
    # that short stems explain what they can and unseen words with them are caught too.
    # Going into the toxic tag is already weighed by the words, so the steps between tags
    # keep one free weight: staying in it.
    weights, stay = [np.zeros(len(k)) for k in known], 0.0
    for _ in range(rounds):
        step = np.exp([[0.0, 0.0], [0.0, stay]])
        slopes, bends, expected = [np.zeros(len(k)) for k in known], [np.zeros(len(k)) for k in known], 0.0
        for part, tag, first in zip(parts, tags, firsts):
            if not len(tag):
                continue
            score = PRIOR + sum(weight[at] for weight, at in zip(weights, part.features))
            emit = np.stack([np.ones(len(score)), np.exp(np.clip(score, -30, 30))], axis=1)
            marginals, steps, _ = smoothed(step, np.ones(2), emit, first)
            p = marginals[:, 1]
            expected += steps[1, 1]
            for slope, bend, at in zip(slopes, bends, part.features):
                slope += np.bincount(at, tag - p, len(slope))
                bend += np.bincount(at, p * (1 - p), len(bend))
        for longest, weight, slope, bend in zip(LONGEST_STEP, weights, slopes, bends):
            weight += np.clip((slope - penalty * weight) / (len(known) * bend + penalty), -longest, longest)
        stay += np.clip((stayed - expected - stay) / (expected + 1), -0.5, 0.5)
    known, weight = np.concatenate(known), np.concatenate(weights)
    telling = np.flatnonzero(np.abs(weight) > 0.01)
    order = telling[np.argsort(known[telling])]
    return Tagger(known[order], weight[order], stay)


def fit_on_labels(documents: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0, sample: int = SAMPLE) -> Tagger:
    """Fit on at most ``sample`` toxic and ``sample`` clean rows outside the held-out fold.

    Rows are taken in the order of a hash of ``doc_id``; null marks are passed over.
    """
    marked = labels.where(~held_out(F.col("doc_id"), folds, fold)).select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    taken = [marked.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for kind in (True, False)]
    # At most 2 * sample ids, so the texts stay where they are.
    both = documents.select("doc_id", F.col("text").cast("string")).join(F.broadcast(taken[0].unionByName(taken[1])), "doc_id")
    both = both.select("text", "toxic").toArrow()
    return fit_tagger(both["text"].combine_chunks().cast(pa.string()), both["toxic"].to_numpy().astype(bool))


def toxicity(tagger: Tagger) -> Callable:
    """Column function: text -> struct(score, spans), spans as character offsets.

    A null, empty or wordless text scores 0 and has no spans.
    """

    @F.arrow_udf("score double, spans array<struct<first: int, after: int>>")
    @tidy
    def scored(texts: pa.Array) -> pa.Array:
        scores, firsts, afters, spans = [np.zeros(0)], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for a, b, words in words_of(texts, LETTERED):
            counts = np.diff(words.first)
            score, found = np.zeros(b - a), np.zeros(b - a, np.int64)
            if len(words.hashes):
                first = _first_tokens(counts)
                p = tagger.toxic_probability(_features(words), first)
                score[counts > 0] = np.maximum.reduceat(p, words.first[:-1][counts > 0])
                hit = p >= THRESHOLD
                opens = np.flatnonzero(hit & (first | ~np.roll(hit, 1)))
                closes = np.flatnonzero(hit & (np.roll(first, -1) | ~np.roll(hit, -1)))
                if len(opens):
                    # Continuation bytes of UTF-8 are not characters of their own.
                    chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                    text = words.text_of_word()[opens]
                    origin = chars[words.offsets[text]]
                    firsts.append((chars[words.starts[opens]] - origin).astype(np.int32))
                    afters.append((chars[words.ends[closes]] - origin).astype(np.int32))
                    found = np.bincount(text, minlength=b - a)
            scores.append(score)
            spans.append(found)
        ranges = pa.StructArray.from_arrays([pa.array(np.concatenate(firsts)), pa.array(np.concatenate(afters))], ["first", "after"])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), lists(ranges, np.concatenate(spans))], ["score", "spans"])

    return scored


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled rows of four folds in five."""
    docs = read_documents(spark, folder)
    tagger = fit_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = docs.select("doc_id", toxicity(tagger)("text").alias("found"))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id"), 5, 0).alias("held_out"),
        F.col("found.score").alias("score"),
        (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"),
        F.col("found.spans").alias("spans"),
    )
