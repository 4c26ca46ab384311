"""Words of whole texts as arrays of 64-bit hashes, computed without per-word Python.

A text column arrives as one Arrow buffer. Word limits come from a table of byte
classes, and each word's hash is a difference of prefix sums of a polynomial over its
bytes (A-Z count as a-z), so the cost is a few array operations per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# One batch is cut into pieces of about this many bytes, which bounds a worker's
# memory; a longer text is one piece.
PIECE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0xD6E8FEB86659FD93

_byte = np.arange(256)
_white = (_byte == 0x20) | ((_byte >= 0x09) & (_byte <= 0x0D))
_alnum = ((_byte >= 0x30) & (_byte <= 0x39)) | ((_byte >= 0x41) & (_byte <= 0x5A)) | ((_byte >= 0x61) & (_byte <= 0x7A))

#: Bytes of words that end at ASCII white space: [^\x20\x09-\x0D]+
SPACED = ~_white
#: Bytes of words of letters, digits and non-ASCII characters: [^\x00-\x2F\x3A-\x60\x7B-\x7F]+
LETTERED = _alnum | (_byte >= 0x80)

_folded = np.where((_byte >= 0x41) & (_byte <= 0x5A), _byte + 32, _byte)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_EXACT_VALUE = mix(_byte.astype(np.uint64) * _BASE + np.uint64(2))
_BYTE_VALUE = mix(_folded.astype(np.uint64) * _BASE + np.uint64(1))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, step in (("up", _STEP), ("down", pow(_STEP, -1, 1 << 64))):
            steps = np.full(n, step, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def byte_sums(data: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    """Prefix sums from which ``substrings`` tells the hash of any part of ``data``."""
    up, _ = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_EXACT_VALUE if values is None else values)[data] * up[: len(data)], out=sums[1:])
    return sums


def substrings(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to its end, the same wherever they stand."""
    _, down = _power_tables(len(sums))
    found = (sums[ends] - sums[starts]) * down[starts]
    found ^= found >> np.uint64(32)
    found *= _BASE
    return found


@dataclass
class Words:
    """Words of consecutive texts: ``hashes[first[i]:first[i + 1]]`` belong to text i."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray  # byte offsets within ``data``
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray  # of each text within ``data``
    sums: np.ndarray  # prefix sums of the bytes' polynomial

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def stems(self, n: int) -> np.ndarray:
        """Hash of the first ``n`` bytes of each word, unlike that of any whole word."""
        _, down = _power_tables(len(self.data) + 1)
        ends = np.minimum(self.starts + n, self.ends)
        return mix((self.sums[ends] - self.sums[self.starts]) * down[self.starts] ^ _BASE)

    def text_end(self) -> np.ndarray:
        """For each word, the index after the last word of its text."""
        return np.repeat(self.first[1:], np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each text in them (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def pieces(bounds: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes; every range has at least one text."""
    at, n = 0, len(bounds) - 1
    while at < n:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield at, min(end, n)
        at = end


def split_words(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray) -> Words:
    """Words of the texts in ``data``; ``letters`` tells which bytes belong to words."""
    inside = letters[data]
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    start[cuts] = inside[cuts]
    end[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    sums = byte_sums(data, _BYTE_VALUE)
    _, down = _power_tables(len(sums))
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends, data, bounds, sums)


def words_of(texts: pa.Array, letters: np.ndarray) -> Iterator[tuple[int, int, Words]]:
    """``(from_row, to_row, words)`` for pieces of a text column, whole texts each."""
    data, bounds = text_bytes(texts)
    for a, b in pieces(bounds):
        yield a, b, split_words(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a], letters)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each word on; the last n - 1 entries are missing."""
    count = max(0, len(hashes) - n + 1)
    out = np.full(count, n, np.uint64)
    for k in range(n):
        out *= np.uint64(_STEP)
        out += hashes[k : k + count]
    return mix(out)


def lists(values: np.ndarray | pa.Array, counts: np.ndarray, kind: pa.DataType | None = None) -> pa.ListArray:
    """Consecutive runs of ``values`` as one list per count."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    values = values if isinstance(values, pa.Array) else pa.array(values, kind)
    return pa.ListArray.from_arrays(pa.array(offsets), values)
