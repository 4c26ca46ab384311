"""Document fingerprints as sums of vectors hashed from paragraphs.

Each paragraph (a line) is hashed to a wide vector, and a document's fingerprint is the sum
of its paragraphs' vectors modulo powers of two. The sum does not depend on their order, and
a paragraph is put in or taken out by adding or subtracting its vector.

A vector has two parts. ``EXACT`` lanes of 64 bits hold a random number per paragraph and
tell whether two documents have the same paragraphs. ``NEAR`` lanes of 32 bits count the
paragraph's word triples with random signs; their inner product estimates how many triples
two documents share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rivulet.llm.tables import read_documents, written
from rivulet.llm.words import SPACED, byte_sums, mix, pieces, split_words, substrings, text_bytes

EXACT, NEAR = 16, 256

_LANES = mix(np.arange(1, EXACT + 1, dtype=np.uint64))
_ODD = np.uint64(0x9FB21C651E98DF25)


def vectors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact and near lanes of each text in ``data``."""
    texts = len(bounds) - 1
    breaks = np.flatnonzero(data == ord("\n")) + 1
    # An empty text has one empty paragraph, as has a text that ends with a line break.
    starts = np.concatenate([bounds[:-1], breaks])
    owner = np.concatenate([np.arange(texts), np.searchsorted(bounds, breaks - 1, "right") - 1])
    order = np.lexsort((starts, owner))
    starts, owner = starts[order], owner[order]
    last = np.append(owner[1:] != owner[:-1], True)
    ends = np.where(last, bounds[owner + 1], np.append(starts[1:], 0) - 1)
    sums = byte_sums(data)
    one = substrings(sums, starts, ends) + (ends - starts).astype(np.uint64)
    exact = np.add.reduceat(mix(one[:, None] * _ODD + _LANES), np.searchsorted(owner, np.arange(texts)), axis=0) if texts else np.zeros((0, EXACT), np.uint64)

    words = split_words(data, np.append(np.unique(starts), len(data)), SPACED)
    triple, line_end = mix(words.hashes), words.text_end()
    for ahead in (1, 2):
        near = np.arange(len(triple) - ahead)
        near = near[near + ahead < line_end[near]]
        triple[near] = triple[near] * _ODD + words.hashes[near + ahead]
    triple = mix(triple)
    text = np.searchsorted(bounds, words.starts, "right") - 1
    sign = 1.0 - 2.0 * (triple >> np.uint64(63)).astype(float)
    lanes = np.bincount(text * NEAR + (triple % np.uint64(NEAR)).astype(np.int64), sign, texts * NEAR)
    return exact, lanes.reshape(texts, NEAR).astype(np.int64).astype(np.int32)


def _packed(exact: np.ndarray, near: np.ndarray) -> list[bytes]:
    return [a.tobytes() + b.tobytes() for a, b in zip(exact.astype("<u8"), near.astype("<i4"))]


def _written_out(exact: np.ndarray, near: np.ndarray) -> list[str]:
    return [packed.hex() for packed in _packed(exact, near)]


def _read_in(prints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(prints.to_pylist())), np.uint8).reshape(len(prints), EXACT * 8 + NEAR * 4)
    return raw[:, : EXACT * 8].copy().view("<u8"), raw[:, EXACT * 8 :].copy().view("<i4")


def _likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Shared triples of two documents over the mean of their own, from 0 to 1."""
    a, b = a.astype(float), b.astype(float)
    size = (a * a).sum(axis=1) + (b * b).sum(axis=1)
    same = (a == b).all(axis=1)
    return np.where(same, 1.0, np.clip(2 * (a * b).sum(axis=1) / np.maximum(size, 1), 0, 1))


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text column as hexadecimal digits; null counts as empty."""

    def run(texts: pa.Array) -> pa.Array:
        data, bounds = text_bytes(texts)
        return pa.array([p for a, b in pieces(bounds) for p in _written_out(*vectors(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]))], pa.string())

    return F.arrow_udf(run, "string")(text)


def combined(a: Column | str, b: Column | str, times: int = 1) -> Column:
    """Fingerprint of a document with b's paragraphs put in (``times=-1``: taken out)."""

    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        (one, near), (other, far) = _read_in(a), _read_in(b)
        return pa.array(_written_out(one + other * np.uint64(times % (1 << 64)), near + far * np.int32(times)), pa.string())

    return F.arrow_udf(run, "string")(a, b)


def likeness(a: Column | str, b: Column | str) -> Column:
    """How much two fingerprinted documents share, from 0 to 1."""
    return F.arrow_udf(lambda a, b: pa.array(_likeness(_read_in(a)[1], _read_in(b)[1])), "double")(a, b)


# Hashes are bytes until the end, which halves what is written in between.
_HASHES = ("edited_sha256", "fingerprint", "edited_fingerprint")
_RESULT = "key long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


def _compare(keys: list[int], texts: list[bytes], of: np.ndarray, after: np.ndarray) -> dict[str, list]:
    """Compare texts ``of`` with their edited form and with the text ``after`` each."""
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first = np.searchsorted(chars, bounds)
    n = np.diff(first)
    swapped = n[of] // 3
    cut, taken = chars[first[of] + n[of] - swapped], chars[first[after] + np.minimum(swapped, n[after])]
    edited = [texts[i][: c - bounds[i]] + texts[j][: t - bounds[j]] for i, j, c, t in zip(of, after, cut, taken)]
    exact, near = vectors(data, bounds)
    ends = np.concatenate([[0], np.cumsum([len(t) for t in edited])]).astype(np.int64)
    edited_exact, edited_near = vectors(np.frombuffer(b"".join(edited), np.uint8), ends)
    return {
        "key": [keys[i] for i in of],
        "n_chars": n[of],
        "edited_sha256": [hashlib.sha256(t).digest() for t in edited],
        "fingerprint": _packed(exact[of], near[of]),
        "edited_fingerprint": _packed(edited_exact, edited_near),
        "near_edited": _likeness(near[of], edited_near),
        "near_next": _likeness(near[of], near[after]),
    }


def compare_with_next(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each document, a version with its last third replaced, and the next document.

    Documents follow each other by descending key, the first after the last; equal keys in
    the order of their texts. The last third (in characters) is replaced by the first as
    many of the next document, or all it has. Null texts count as empty.

    Texts are moved once, into ranges of keys. Only the first and last document of each
    range meet a neighbour from another.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[int, bytes] | None = None
        edge = lambda role, row: {"role": [role], "key": [row[0]], "text": [row[1]]}
        for batch in batches:
            keys = batch.column(0).to_pylist()
            texts = batch.column(1)
            for a, b in pieces(text_bytes(texts)[1]):
                rows = [(k, (t or "").encode()) for k, t in zip(keys[a:b], texts.slice(a, b - a).to_pylist())]
                if held is None:
                    yield shaped(edge(1, rows[0]))
                else:
                    rows = [held, *rows]
                held = rows[-1]
                if len(rows) > 1:
                    at = np.arange(len(rows) - 1)
                    yield shaped(_compare([r[0] for r in rows], [r[1] for r in rows], at, at + 1))
        if held is not None:
            yield shaped(edge(2, held))

    kinds = pa.schema(
        [("role", pa.int32()), ("text", pa.binary()), ("key", pa.int64()), ("n_chars", pa.int64())]
        + [(c, pa.binary()) for c in _HASHES]
        + [(c, pa.float64()) for c in ("near_edited", "near_next")]
    )

    def shaped(columns: dict) -> pa.RecordBatch:
        size = len(columns["key"])
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in kinds], schema=kinds)

    ordered = documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text")).repartitionByRange(F.desc("key")).sortWithinPartitions(F.desc("key"), "text")
    rows = written(ordered.mapInArrow(run, f"role int, text binary, {_RESULT}"), "fingerprints")

    # Two rows per range of many documents, so one task can line them up.
    edges = rows.where("role IS NOT NULL").select("role", "key")
    line = W.orderBy(F.desc("key"), "role")
    following = edges.withColumn("next", F.coalesce(F.lead("key").over(line), F.max("key").over(W.partitionBy()))).where("role = 2").select("key", "next")
    opening = rows.where("role = 1").select(F.col("key").alias("next"), F.col("text").alias("next_text"))
    border = rows.where("role = 2").select("key", "text").join(following, "key").join(opening, "next").select("key", "text", "next_text")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = _compare([row["key"]], [row["text"], row["next_text"]], np.array([0]), np.array([1]))
                yield shaped(found).select([f.name for f in kinds][2:])

    every = rows.where("role IS NULL").drop("role", "text").unionByName(border.mapInArrow(meet, _RESULT))
    return every.withColumns({name: F.lower(F.hex(name)) for name in _HASHES}).withColumnRenamed("key", key)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited version and the next document."""
    return compare_with_next(read_documents(spark, folder))
