"""Text quality by a regularised quadratic discriminant over document statistics.

Each text becomes a short vector of statistics. Labelled documents give one mean and one
covariance per class, summed over partitions; covariances are shrunk towards their
common average and its diagonal. A text's score is the posterior of the good class,
from the difference of two Mahalanobis log-densities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import held_out, read_documents, written
from rivulet.llm.words import SPACED, Words, lists, words_of

KEEP = 0.3

# Classes of bytes whose shares of a text are statistics.
_KINDS = ("lower", "upper", "digit", "blank", "line", "shout", "stop", "sign", "beyond")
_KIND = np.full(256, _KINDS.index("sign"))
_KIND[ord("a") : ord("z") + 1] = _KINDS.index("lower")
_KIND[ord("A") : ord("Z") + 1] = _KINDS.index("upper")
_KIND[ord("0") : ord("9") + 1] = _KINDS.index("digit")
_KIND[[ord(c) for c in " \t\r\v\f"]] = _KINDS.index("blank")
_KIND[ord("\n")] = _KINDS.index("line")
_KIND[[ord(c) for c in "!?"]] = _KINDS.index("shout")
_KIND[[ord(c) for c in ".,;:'\"-()"]] = _KINDS.index("stop")
_KIND[128:] = _KINDS.index("beyond")

STATISTICS = (*(f"share_{kind}" for kind in _KINDS[1:]), "log_words", "word_bytes", "repeated_next", "repeated_pairs", "marked_words")


def _statistics(words: Words) -> np.ndarray:
    """One row per text. Shares are taken as square roots, which evens out their spread."""
    texts, sizes = len(words.offsets) - 1, np.diff(words.offsets)
    owner = np.repeat(np.arange(texts), sizes)
    kinds = np.bincount(owner * len(_KINDS) + _KIND[words.data], minlength=texts * len(_KINDS)).reshape(texts, -1)
    counts, text = np.diff(words.first), words.text_of_word()
    share = lambda flags, of: np.sqrt(np.bincount(text[: len(flags)][flags], minlength=texts) / np.maximum(of, 1))
    same_text = text[1:] == text[:-1]
    again = same_text & (words.hashes[1:] == words.hashes[:-1])
    pairs = words.hashes[:-1] * np.uint64(3) + words.hashes[1:] + text[:-1].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(pairs, kind="stable")
    repeated = np.zeros(len(pairs), bool)
    repeated[order[1:]] = pairs[order[1:]] == pairs[order[:-1]]
    # Words that hold or are a sign such as # or |.
    signs = np.concatenate([[0], np.cumsum(_KIND[words.data] == _KINDS.index("sign"))])
    marked = signs[words.ends] > signs[words.starts]
    return np.column_stack(
        [
            np.sqrt(kinds[:, 1:] / np.maximum(sizes, 1)[:, None]),
            np.log1p(counts),
            np.log1p(sizes / np.maximum(counts, 1)),
            share(again, counts),
            share(repeated & same_text, counts),
            share(marked, counts),
        ]
    )


def text_statistics(text: str) -> Column:
    """The ``STATISTICS`` of a text column; null counts as empty."""

    def found(texts: pa.Array) -> pa.Array:
        rows = np.concatenate([np.zeros((0, len(STATISTICS))), *(_statistics(words) for _, _, words in words_of(texts, SPACED))])
        return lists(rows.ravel(), np.full(len(rows), len(STATISTICS)))

    return F.arrow_udf(found, "array<double>")(text)


@dataclass
class Discriminant:
    """Means, inverted Cholesky factors and log weights of the classes 0 and 1."""

    means: np.ndarray
    whiteners: np.ndarray
    weights: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Posterior of class 1."""
        density = [w - 0.5 * (((rows - mean) @ whiten.T) ** 2).sum(axis=1) for mean, whiten, w in zip(self.means, self.whiteners, self.weights)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def moments(rows: DataFrame) -> DataFrame:
    """Sums over ``statistics`` by ``label``: count, values and products, one row per entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            values = batch.column("statistics").flatten().to_numpy().reshape(len(labels), -1)
            for label in np.unique(labels):
                own = np.column_stack([np.ones((labels == label).sum()), values[labels == label]])
                sums[int(label)] = sums.get(int(label), 0) + own.T @ own
        for label, total in sums.items():
            flat = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(flat), label, np.int32)), pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat)], ["label", "entry", "value"])

    return rows.select(F.col("label").cast("int"), "statistics").mapInArrow(run, "label int, entry int, value double").groupBy("label", "entry").agg(F.sum("value").alias("value"))


def fit_discriminant(rows: DataFrame, shrink: float = 0.1, ridge: float = 0.02) -> Discriminant | float:
    """Fit to rows of ``statistics`` and ``label`` (0 or 1; others are passed over).

    Class covariances move by ``shrink`` towards their weighted average, whose diagonal
    is mixed in by ``ridge``. With a class missing the result is the share of label 1
    (one half without any labels), a score for every text.
    """
    table = moments(rows.where(F.col("label").isin(0, 1))).toPandas().sort_values("entry")
    size = len(STATISTICS) + 1
    sums = {label: own["value"].to_numpy().reshape(size, size) for label, own in table.groupby("label")}
    if len(sums) < 2:
        return float(next(iter(sums))) if sums else 0.5
    counts = np.array([sums[c][0, 0] for c in (0, 1)])
    means = np.array([sums[c][0, 1:] / sums[c][0, 0] for c in (0, 1)])
    spreads = np.array([sums[c][1:, 1:] / sums[c][0, 0] - np.outer(m, m) for c, m in zip((0, 1), means)])
    common = np.tensordot(counts / counts.sum(), spreads, 1)
    floor = ridge * np.diag(np.diag(common)) + 1e-4 * np.eye(size - 1)
    factors = [np.linalg.cholesky((1 - shrink) * own + shrink * common + floor) for own in spreads]
    weights = np.log(counts / counts.sum()) - np.array([np.log(np.diag(f)).sum() for f in factors])
    return Discriminant(means, np.array([np.linalg.inv(f) for f in factors]), weights)


def quality(model: Discriminant | float) -> Callable:
    """Column function: ``statistics`` -> probability of the good class."""

    @F.arrow_udf("double")
    def scored(statistics: pa.Array) -> pa.Array:
        if isinstance(model, float):
            return pa.array(np.full(len(statistics), model))
        return pa.array(model.probability(statistics.flatten().to_numpy().reshape(len(statistics), -1)))

    return scored


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled rows of four folds in five."""
    rows = written(read_documents(spark, folder).select("doc_id", text_statistics("text").alias("statistics")), "text-statistics")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = fit_discriminant(rows.join(labels.where(~held_out(F.col("doc_id"), 5, 0)), "doc_id"))
    return rows.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), quality(model)("statistics").alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP).cast("int")
    )
