"""Exact repeats of long byte strings across a corpus, by refining buckets of substrings.

As in suffix sorting by bucket refinement, substrings start in coarse buckets by a short
string they hold, and only buckets with company are looked at more closely:

1. Every window of ``length`` bytes is represented by its anchor, the ``GRAM``-byte string
   of smallest hash in it. Equal windows have equal anchors at equal places. Consecutive
   windows with one anchor form a run, so a text has one run per few dozen bytes.
2. Runs are bucketed by anchor and sorted by all the bytes their windows span. Equal runs
   repeat each other; a run alone in its bucket repeats nothing.
3. Runs that share an anchor but differ somewhere are opened: their single windows are
   bucketed in the same way.

Repeats within one batch are settled before anything is shuffled, so a passage that most
documents hold costs a row per batch, not per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import read_documents, split_by_keys, tidy, written
from rivulet.llm.words import PIECE_BYTES, byte_sums, mix, substrings, text_bytes

LENGTH = 100
GRAM = 48

# Low bits of a window's smallest hash hold its place, so that one minimum gives both.
_PLACE = np.uint64((1 << 24) - 1)
_ROW = "bucket long, class long, doc long, start long, n int, settled boolean"


def _stretches(bounds: np.ndarray, length: int) -> Iterator[tuple[int, int, int, int]]:
    """``(first text, end text, from byte, to byte)`` of about a megabyte each.

    A longer text is cut into stretches that overlap by less than one window.
    """
    at, n = 0, len(bounds) - 1
    while at < n:
        if bounds[at + 1] - bounds[at] > PIECE_BYTES:
            for start in range(int(bounds[at]), int(bounds[at + 1]) - length + 1, PIECE_BYTES):
                yield at, at + 1, start, min(start + PIECE_BYTES + length - 1, int(bounds[at + 1]))
            at += 1
            continue
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + PIECE_BYTES, "right")) - 1)
        yield at, end, int(bounds[at]), int(bounds[end])
        at = end


def _runs(data: np.ndarray, ends: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: anchor hash, hash of all their bytes, first start, count.

    ``ends`` are the ends of the texts in ``data``; no window crosses one.
    """
    if len(data) < length:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    sums = byte_sums(data)
    places = np.arange(len(data) - gram + 1)
    grams = substrings(sums, places, places + gram)
    least, span, width = (grams & ~_PLACE) | places.astype(np.uint64), 1, length - gram + 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if width > span:
        least = np.minimum(least[: len(least) - width + span], least[width - span :])
    anchor = (least & _PLACE).astype(np.int64)
    sizes = np.diff(ends, prepend=0)
    start = np.flatnonzero(np.arange(len(anchor)) + length <= np.repeat(ends, sizes)[: len(anchor)])
    if not len(start):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    anchor = anchor[start]
    opens = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)))
    first, last = start[opens], start[np.append(opens[1:], len(start)) - 1]
    anchor = anchor[opens]
    shape = ((anchor - first) * length + last - first).astype(np.uint64)
    return grams[anchor], mix(substrings(sums, first, last + length) + shape), first, last - first + 1


def _settled_here(buckets: np.ndarray, classes: np.ndarray, docs: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Rows of one batch; all but the first of each class are known repeats already."""
    order = np.lexsort((starts, docs, classes))
    same = np.append(False, classes[order][1:] == classes[order][:-1])
    settled = np.zeros(len(order), bool)
    settled[order] = same
    # Known repeats need no bucket; they are spread over all tasks.
    buckets = np.where(settled, mix(docs.astype(np.uint64) + buckets), buckets)
    arrays = [buckets.view(np.int64), classes.view(np.int64), docs, starts, counts.astype(np.int32), settled]
    return pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], ["bucket", "class", "doc", "start", "n", "settled"])


def _anchored(documents: DataFrame, key: str, text: str, length: int, gram: int) -> DataFrame:
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            data, bounds = text_bytes(batch.column(1))
            parts = []
            for a, b, low, high in _stretches(bounds, length):
                ends = np.minimum(bounds[a + 1 : b + 1], high) - low
                anchors, classes, first, counts = _runs(data[low:high], ends, length, gram)
                own = a + np.searchsorted(ends, first, "right")
                parts.append((anchors, classes, keys[own], first + low - bounds[own], counts))
            if parts:
                yield _settled_here(*(np.concatenate(column) for column in zip(*parts)))

    return documents.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(run, _ROW)


def _refined(rows: DataFrame) -> DataFrame:
    """Sort each bucket and tell repeats from rows to look at more closely.

    Returns ``doc``, ``start``, ``n`` and ``open``: false for rows whose class has an
    earlier row, true for the first rows of classes that share their bucket. Rows alone
    in their bucket are dropped. Buckets are streamed, never held.
    """

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # of the rows before: bucket, class, and the place of the class's first row
        waiting = None  # the first row of the latest bucket, until a second class shows up
        for batch in batches:
            bucket, kind, doc, start, n, settled = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(6))
            if not len(bucket):
                continue
            new_bucket = np.append(last is None or bucket[0] != last[0], bucket[1:] != bucket[:-1])
            new_class = new_bucket | np.append(last is None or kind[0] != last[1], kind[1:] != kind[:-1])
            firsts = np.flatnonzero(new_class)
            lead = np.maximum.accumulate(np.where(new_class, np.arange(len(doc)), -1))
            first_doc = np.where(lead >= 0, doc[lead], last[2] if last else 0)
            first_start = np.where(lead >= 0, start[lead], last[3] if last else 0)
            repeat = settled | (~new_class & ((doc != first_doc) | (start != first_start)))
            opened = np.zeros(len(doc), bool)
            if len(firsts):
                alone = new_bucket[firsts]
                opened[firsts] = ~alone | np.append(~alone[1:], False)
                if waiting is not None and not alone[0]:
                    yield pa.RecordBatch.from_arrays([pa.array([value]) for value in (*waiting, True)], ["doc", "start", "n", "open"])
                waiting = (doc[firsts[-1]], start[firsts[-1]], n[firsts[-1]]) if alone[-1] else None
            opened &= ~settled
            last = (bucket[-1], kind[-1], first_doc[-1], first_start[-1])
            kept = np.flatnonzero(repeat | opened)
            yield pa.RecordBatch.from_arrays([pa.array(a[kept]) for a in (doc, start, n, opened)], ["doc", "start", "n", "open"])

    order = ["bucket", "class", "doc", "start"]
    return rows.repartition("bucket").sortWithinPartitions(*order).mapInArrow(run, "doc long, start long, n int, open boolean")


def _by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("runs"))


def _with_runs(documents: DataFrame, runs: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Documents that may have runs joined with them, and those that have none."""
    listed = written(_by_document(runs), "repeat-runs")
    maybe, clean = split_by_keys(documents.withColumn(key, F.col(key).cast("long")), listed, "doc", key)
    return maybe.join(listed, F.col(key) == F.col("doc"), "left").drop("doc"), clean


def _places(runs: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Row and start of every window in a column of runs."""
    row = np.repeat(np.arange(len(runs)), pa.compute.fill_null(pa.compute.list_value_length(runs), 0).to_numpy())
    flat = runs.flatten()
    start, n = flat.field("start").to_numpy(), flat.field("n").to_numpy()
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.repeat(row, n), np.repeat(start, n) + within


def _windows(found: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """The single windows of the documents' ``runs``, each bucketed by all its bytes."""

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            data, bounds = text_bytes(batch.column(1))
            row, start = _places(batch.column(2))
            at = bounds[row] + start
            order = np.argsort(at, kind="stable")
            row, start, at = row[order], start[order], at[order]
            parts = []
            for _, _, low, high in _stretches(bounds, length):
                a, b = np.searchsorted(at, [low, high - length + 1])
                if b > a:
                    hashes = mix(substrings(byte_sums(data[low:high]), at[a:b] - low, at[a:b] - low + length))
                    parts.append((hashes, keys[row[a:b]], start[a:b]))
            if parts:
                hashes, docs, starts = (np.concatenate(column) for column in zip(*parts))
                yield _settled_here(hashes, hashes, docs, starts, np.ones(len(hashes), np.int32))

    return found.where(F.col("runs").isNotNull()).select(F.col(key).cast("long"), F.col(text).cast("string"), "runs").mapInArrow(run, _ROW)


def repeated_windows(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Windows of ``length`` bytes that also start earlier: in a smaller key, or before in the same text.

    Returns ``doc``, ``start`` and ``n``: the windows at ``start`` and the n - 1 places after
    it are repeats. Rows may overlap. Texts are compared as UTF-8 bytes through 64-bit hashes.
    """
    runs = written(_refined(_anchored(documents, key, text, length, gram)), "repeat-buckets")
    unclear, _ = _with_runs(documents, runs.where("open"), key)
    windows = _refined(_windows(unclear, key, text, length))
    return runs.where("NOT open").drop("open").unionByName(windows.where("NOT open").drop("open"))


def _covered(runs: pa.ListArray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Which bytes of the batch's texts lie in the given windows."""
    row = np.repeat(np.arange(len(runs)), pa.compute.fill_null(pa.compute.list_value_length(runs), 0).to_numpy())
    flat = runs.flatten()
    at = bounds[row] + flat.field("start").to_numpy()
    change = np.zeros(bounds[-1] + 1, np.int32)
    np.add.at(change, at, 1)
    np.add.at(change, at + flat.field("n").to_numpy() + length - 1, -1)
    return np.cumsum(change)[:-1] > 0


def _apply(documents: DataFrame, length: int, gram: int, change, kind: str) -> DataFrame:
    """``documents`` (``key``, ``text`` and ``rest``) with a column ``kept``: what ``change(data, covered, bounds)`` makes of them."""
    found, clean = _with_runs(documents, repeated_windows(documents, "key", "text", length, gram), "key")

    @tidy
    def of(texts: pa.Array, runs: pa.ListArray | None) -> pa.Array:
        data, bounds = text_bytes(texts)
        covered = np.zeros(len(data), bool) if runs is None else _covered(runs, bounds, length)
        return change(data, covered, bounds)

    with_runs = F.arrow_udf(lambda texts, runs: of(texts, runs), kind)(F.col("text").cast("string"), F.col("runs"))
    without = F.arrow_udf(lambda texts: of(texts, None), kind)(F.col("text").cast("string"))
    return found.withColumn("kept", with_runs).drop("runs").unionByName(clean.withColumn("kept", without))


def without_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``documents`` with every repeated string of ``length`` bytes or more cut out of ``text``.

    A string's first occurrence stays. Characters of which a part is cut go whole. Null
    texts stay null; rows that repeat a key count as one document, so they keep their text.
    """

    def cut(data: np.ndarray, covered: np.ndarray, bounds: np.ndarray) -> pa.Array:
        return pa.array([data[a:b][~covered[a:b]].tobytes().decode(errors="ignore") for a, b in zip(bounds[:-1], bounds[1:])], pa.string())

    # Other columns travel inside one, so that no name can clash.
    rest = F.struct(F.lit(0).alias("none"), *(F.col(c) for c in documents.columns if c not in (key, text)))
    changed = _apply(documents.select(F.col(key).alias("key"), F.col(text).alias("text"), rest.alias("rest")), length, gram, cut, "string")
    own = {key: F.col("key"), text: F.when(F.col("text").isNotNull(), F.col("kept"))}
    return changed.select([own.get(c, F.col("rest")[c]).alias(c) for c in documents.columns])


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What exact 100-byte repeats would take from every document, and the hash of the rest."""
    def describe(data: np.ndarray, covered: np.ndarray, bounds: np.ndarray) -> pa.Array:
        rows = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            gone = covered[a:b]
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
            rows.append({"n_bytes": int(b - a), "n_removed": int(gone.sum()), "n_spans": spans, "kept_sha256": hashlib.sha256(data[a:b][~gone]).hexdigest()})
        return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]))

    documents = read_documents(spark, folder).select(F.col("doc_id").alias("key"), "text")
    kind = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return _apply(documents, LENGTH, GRAM, describe, kind).select(F.col("key").alias("doc_id"), "kept.*")
