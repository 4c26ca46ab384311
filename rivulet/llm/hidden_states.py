"""A hidden Markov language model over words, trained and applied on Spark.

Every token is emitted by one of a few latent states. The symbols are the most frequent
words and, for all others, classes of words that begin alike; within a class, a word's
share comes from its count. Baum-Welch runs over all training texts: each round, tasks add
up the expected emissions and steps of their texts, and the sums give the next model. A
text's score is its exact likelihood by the scaled forward recursion.

Word counts are a table joined by word, not a dictionary in memory: only the frequent
words, a fixed number, travel to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.chains import filtered
from rivulet.llm.sums import summed
from rivulet.llm.tables import held_out, read_documents, written
from rivulet.llm.words import SPACED, lists, pieces, words_of

STATES = 8
FREQUENT = 1 << 15
CLASSES = 1 << 12
ROUNDS = 6
#: Tokens per training window; windows advance together, and the result is the same for any size.
WINDOW = 256

#: Stands for the end of a text; no word hashes to it but by chance.
END = np.uint64(0xE4D0F7E47)


def _tokens(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per piece: rows, tokens with an end after each text, their classes, tokens per text."""
    for a, b, words in words_of(texts, SPACED):
        ends = words.first[1:]
        kinds = (words.stems(3) % np.uint64(CLASSES)).astype(np.int32)
        yield a, b, np.insert(words.hashes, ends, END), np.insert(kinds, ends, 0), np.diff(words.first) + 1


def word_counts(texts: DataFrame) -> DataFrame:
    """``word``, ``kind`` (its class) and ``n`` over a text column; the end counts as a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(tokens, kinds) for _, _, tokens, kinds, _ in _tokens(batch.column(0))]
            if parts:
                tokens, kinds = (np.concatenate(p) for p in zip(*parts))
                word, at, n = np.unique(tokens, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(kinds[at]), pa.array(n)], ["word", "kind", "n"])

    return texts.mapInArrow(run, "word long, kind int, n long").groupBy("word").agg(F.min("kind").alias("kind"), F.sum("n").alias("n"))


@dataclass
class Lexicon:
    """The frequent words (sorted hashes) and their counts; other words are told by class."""

    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> Lexicon:
        top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).select("word", "n").toPandas()
        words = top["word"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(words)
        return cls(words[order], top["n"].to_numpy(np.int64)[order])

    @property
    def symbols(self) -> int:
        return len(self.words) + CLASSES

    def symbol(self, tokens: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """Number of each token's symbol; from ``len(words)`` on they are classes."""
        if not len(self.words):
            return kinds.astype(np.int64)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[at] == tokens, at, len(self.words) + kinds)


@dataclass
class HiddenStates:
    start: np.ndarray
    steps: np.ndarray
    emit: np.ndarray  # symbols x states


def _borders(model: HiddenStates, emit: np.ndarray, fresh: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each window is entered with: the states before it, and the weights behind it."""
    steps, rows, k = emit.shape
    effect = np.broadcast_to(np.eye(k, dtype=emit.dtype), (rows, k, k)).copy()
    for t in range(steps):
        after = (effect.reshape(-1, k) @ model.steps).reshape(rows, k, k)
        new = np.flatnonzero(fresh[t])
        if len(new):
            after[new] = effect[new].sum(axis=2, keepdims=True) * model.start
        after *= emit[t][:, None, :]
        if t % 4 == 3 or t == steps - 1:
            after /= after.max(axis=(1, 2), keepdims=True)
        effect = after
    entry, behind = np.empty_like(emit[0]), np.ones_like(emit[0])
    entry[0] = model.start
    for b in range(1, rows):
        state = entry[b - 1] @ effect[b - 1]
        entry[b] = state / state.sum()
    for b in range(rows - 1, 0, -1):
        weight = effect[b] @ behind[b]
        behind[b - 1] = weight / weight.sum()
    return entry, behind


def _expected(model: HiddenStates, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Expected emissions, steps and starts of consecutive whole texts, as one array.

    Tokens are cut into windows that advance together, forward and back, each from the
    states that its neighbours lead to.
    """
    k = len(model.start)
    if not len(symbols):
        return np.zeros(model.emit.size + k * k + k)
    rows = -(-len(symbols) // WINDOW)
    fill = rows * WINDOW - len(symbols)
    # Step t of all windows lies together; ``held`` is false behind the last token.
    turned = lambda values, end: np.ascontiguousarray(np.concatenate([values, np.full(fill, end, values.dtype)]).reshape(rows, WINDOW).T)
    symbols, fresh, held = turned(symbols, 0), turned(first, True), turned(np.ones(len(symbols), bool), False)
    # Only the ratio between states matters; scaled, products stay in range.
    emit, start, onward = (model.emit / model.emit.max(axis=1, keepdims=True))[symbols], model.start, model.steps
    entry, back = _borders(model, emit, fresh)
    ahead = np.empty_like(emit)
    for t in range(WINDOW):
        np.matmul(ahead[t - 1] if t else entry, onward, out=ahead[t])
        ahead[t][fresh[t]] = start
        ahead[t] *= emit[t]
        ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
    steps, shares = np.zeros((k, k)), np.empty_like(emit)
    for t in range(WINDOW - 1, -1, -1):
        np.multiply(ahead[t], back, out=shares[t])
        shares[t] /= shares[t].sum(axis=1, keepdims=True)
        before = ahead[t - 1] if t else entry
        back *= emit[t]
        weight = ((before @ onward) * back).sum(axis=1, keepdims=True)
        weight[fresh[t] | ~held[t]] = np.inf
        steps += before.T @ (back / weight)
        back = back @ onward.T
        back[fresh[t]] = 1
        back /= back.sum(axis=1, keepdims=True)
    shares[~held] = 0
    starts = shares[fresh].sum(axis=0, dtype=float)
    symbols, shares = symbols.ravel(), shares.reshape(-1, k)
    order = np.argsort(symbols, kind="stable")
    opens = np.flatnonzero(np.append(True, np.diff(symbols[order]) != 0))
    emissions = np.zeros((len(model.emit), k))
    emissions[symbols[order][opens]] = np.add.reduceat(shares[order], opens, axis=0)
    return np.concatenate([emissions.ravel(), (onward * steps).ravel(), starts])


def _first(counts: np.ndarray) -> np.ndarray:
    first = np.zeros(int(counts.sum()), bool)
    first[np.cumsum(counts) - counts] = True
    return first


def coded(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Each text of a column as its tokens' symbol numbers, the end included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, tokens, kinds, counts in _tokens(batch.column(0)):
                yield pa.RecordBatch.from_arrays([lists(lexicon.symbol(tokens, kinds).astype(np.int32), counts)], ["symbols"])

    return texts.mapInArrow(run, "symbols array<int>")


def train(texts: DataFrame, lexicon: Lexicon, states: int = STATES, rounds: int = ROUNDS, seed: int = 1) -> HiddenStates:
    """Baum-Welch over all rows of a text column, from states that differ by chance.

    Texts are turned into symbols once, which all rounds read. Every symbol keeps a small
    share in every state, so unseen ones have a probability.
    """
    size = lexicon.symbols
    kind = np.uint16 if size <= 1 << 16 else np.int64
    texts = written(coded(texts, lexicon), "text-symbols")
    emit = np.random.default_rng(seed).uniform(0.5, 1.5, (size, states))
    model = HiddenStates(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), emit / emit.sum(axis=0))
    for _ in range(rounds):
        # Single precision is enough for expected counts.
        short = HiddenStates(*(part.astype(np.float32) for part in (model.start, model.steps, model.emit)))

        def parts(batch: pa.RecordBatch, model: HiddenStates = short) -> Iterator[np.ndarray]:
            counts = pa.compute.list_value_length(batch.column(0)).to_numpy()
            symbols, ends = batch.column(0).flatten().to_numpy().astype(kind), np.cumsum(counts)
            for a, b in pieces(np.append(0, ends), 1 << 18):
                yield _expected(model, symbols[ends[a] - counts[a] : ends[b - 1]], _first(counts[a:b]))

        total = summed(texts, size * states + states * states + states, parts)
        emit, steps, start = total[: size * states].reshape(size, states), total[size * states : -states].reshape(states, states), total[-states:]
        common = (emit.sum(axis=1, keepdims=True) + 0.5) / (emit.sum() + 0.5 * size)
        emit = emit + 0.01 * common * emit.sum() / states + 1e-6
        steps, start = steps + 0.1, start + 0.1
        model = HiddenStates(start / start.sum(), steps / steps.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return model


def score_texts(documents: DataFrame, counts: DataFrame, lexicon: Lexicon, model: HiddenStates, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of every row's text, its end included.

    ``counts`` are the training words. Returns the key, ``n_tokens``, ``n_known`` (tokens
    with a count), ``base_score`` (each token by its count plus one, one place kept for
    all unknown words) and ``score``, the model's. A null text is an end alone; rows that
    repeat a key are scored each by itself.
    """
    total = counts.agg(F.sum("n"), F.count("*")).first()
    tokens_seen, words_seen = total[0] or 0, total[1]
    base = tokens_seen + words_seen + 1
    frequent = documents.sparkSession.createDataFrame([(int(w),) for w in lexicon.words.view(np.int64)], "word long")
    rare = written(counts.join(F.broadcast(frequent), "word", "left_anti"), "rare-words")
    kinds = {r.kind: r.n for r in rare.groupBy("kind").agg((F.sum("n") + F.count("*")).alias("n")).collect()}
    within = np.log10(np.array([kinds.get(c, 0) + 1 for c in range(CLASSES)], float))
    known_share = np.log10((lexicon.counts + 1) / base)
    kind = documents.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, tokens, classes, sizes in _tokens(batch.column(1)):
                symbols, first = lexicon.symbol(tokens, classes), _first(sizes)
                opens, text_of = np.flatnonzero(first), np.repeat(np.arange(b - a), sizes)
                _, factors = filtered(model.steps, model.start, model.emit[symbols], first)
                other = symbols >= len(lexicon.words)
                # A rare word's count is looked up later; until then it counts as unseen.
                chain = np.log10(factors) - np.where(other, within[classes], 0.0)
                plain = np.full(len(tokens), -np.log10(base))
                plain[~other] = known_share[symbols[~other]]
                counts_of = np.bincount(text_of[other], minlength=b - a)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(a, b - a),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(np.bincount(text_of[~other], minlength=b - a)),
                        pa.array(np.add.reduceat(plain, opens)),
                        pa.array(np.add.reduceat(chain, opens)),
                        lists(tokens[other].view(np.int64), counts_of),
                    ],
                    ["key", "n_tokens", "n_frequent", "base", "chain", "rare"],
                )

    scored = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(run, f"key {kind}, n_tokens long, n_frequent long, base double, chain double, rare array<long>")
    rows = written(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    looked_up = rows.select("row", F.explode("rare").alias("word")).join(rare, "word").groupBy("row").agg(F.count("*").alias("n"), F.sum(F.log10(F.col("n") + 1)).alias("gain"))
    gain, n = F.coalesce("gain", F.lit(0.0)), F.coalesce("n", F.lit(0))
    return rows.drop("rare").join(looked_up, "row", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("n_frequent") + n).alias("n_known"), (F.col("base") + gain).alias("base_score"), (F.col("chain") + gain).alias("score")
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learned from six folds in seven."""
    documents = read_documents(spark, folder)
    texts = documents.where(~held_out(F.col("doc_id"), 7, 2)).select(F.col("text").cast("string"))
    counts = written(word_counts(texts), "word-counts")
    lexicon = Lexicon.of(counts)
    scored = score_texts(documents, counts, lexicon, train(texts, lexicon))
    seen = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return scored.select("doc_id", held_out(F.col("doc_id"), 7, 2).alias("held_out"), "n_tokens", "n_known", F.lit(seen).cast("long").alias("train_tokens"), "base_score", "score")
